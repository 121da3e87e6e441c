"""Plain Python that does one thing after another, for the set-based jobs to be compared with."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from copy import deepcopy
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

from tablewright import schema
from tablewright.dialects import Dialect
from tablewright.schema import Field
from tablewright.shop import SHOP
from tests.support import NOW

SPECS = {spec.name: spec for spec in SHOP}
ROW_IMAGE_COLUMNS = ("order_id", "product_id", "quantity", "unit_price")

# Each table's rows by key.
State = dict[str, dict[int, dict]]


class ConstraintViolation(Exception):
    """A value breaks the rule that is the exception's message."""


def parse_cell(text: str | int | None, field: Field) -> object:
    if text == "DEFAULT":
        text = NOW if field.default is schema.NOW else field.default
    if text is None and field.required:
        raise ConstraintViolation("not_null")
    if not isinstance(text, str):
        return text
    if field.type.typeName() == "string":
        if field.limit and len(text.rstrip(" ")) > field.limit:
            raise ConstraintViolation("length")
        return text[: field.limit]
    value = _parse(text.strip(" "), field) if text.isascii() else None
    if value is None:
        raise ConstraintViolation("type")
    return value


def _parse(text: str, field: Field) -> object:
    kind = field.type.typeName()
    if kind == "boolean":
        return {
            "true": True,
            "t": True,
            "1": True,
            "false": False,
            "f": False,
            "0": False,
        }.get(text.lower())
    if kind == "integer" and re.fullmatch(r"[+-]?\d+", text):
        return int(text) if -(2**31) <= int(text) < 2**31 else None
    if kind == "decimal" and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", text):
        cents = Decimal(text).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=len(text) + 5)
        )
        return cents if abs(cents) < 10 ** (field.type.precision - 2) else None
    if kind == "timestamp_ntz" and re.fullmatch(
        r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,7})?", text
    ):
        try:
            return datetime(
                *map(int, re.split(r"\D", text[:19])), int(text[20:26].ljust(6, "0"))
            )
        except ValueError:
            return None
    return None


def compared(text: str, dialect: Dialect) -> str:
    if dialect.ignores_case:
        text = text.rstrip(" ").casefold()
    if dialect.ignores_accents:
        text = "".join(
            letter
            for letter in unicodedata.normalize("NFD", text)
            if not unicodedata.combining(letter)
        )
    return text


def build_initial_state(data: dict[str, list[dict]]) -> State:
    return {
        name: {row[spec.key]: dict(row) for row in data[name]}
        for name, spec in SPECS.items()
    }


def table_to_multiset(state: State, table: str) -> Counter:
    return Counter(
        tuple(row[name] for name in SPECS[table].columns)
        for row in state[table].values()
    )


def get_valid_edits(edits: list[dict]) -> list[dict]:
    """The well-formed edits in order, each with its `key` and converted `value`."""
    sound = []
    for edit in sorted(edits, key=lambda edit: edit["edit_seq"]):
        spec = SPECS.get(edit["table_name"])
        if (
            edit["op"] not in ("update", "delete", "guard")
            or not spec
            or not spec.editable
        ):
            continue
        fields = {field.name: field for field in spec.editable}
        try:
            value = (
                None
                if edit["op"] == "delete"
                else parse_cell(edit["edit_value"], fields[edit["column_name"]])
            )
        except (ConstraintViolation, KeyError):
            continue
        if edit["op"] == "guard" or edit[spec.key] is not None:
            sound.append(edit | {"key": edit[spec.key], "value": value})
    return sound


def delete(state: State, table: str, key: int) -> bool:
    """Delete a row with all that hangs on it. False if that is refused."""
    if key not in state[table]:
        return True
    if table == "products" and any(
        line["product_id"] == key for line in state["order_items"].values()
    ):
        return False
    del state[table][key]
    child = {"customers": "orders", "orders": "order_items"}.get(table)
    if child:
        for child_key in [
            k for k, row in state[child].items() if row[SPECS[table].key] == key
        ]:
            delete(state, child, child_key)
    return True


@dataclass
class Deployment:
    report: list[tuple]
    # The state before the first pending changeset and after each one.
    states: list[State]


def deploy(data: dict[str, list[dict]], database_id: str) -> Deployment:
    state = build_initial_state(data)
    result = Deployment([], [deepcopy(state)])
    for number in sorted({edit["changeset_no"] for edit in data["changelog"]}):
        edits = [edit for edit in data["changelog"] if edit["changeset_no"] == number]
        runs = [
            run
            for run in data["ledger"]
            if (run["database_id"], run["changeset_no"]) == (database_id, number)
        ]
        ran = {run["checksum"] for run in runs}
        if not ran or any(
            edit["run_on_change"] and edit["checksum"] not in ran for edit in edits
        ):
            counts = _run_changeset(state, get_valid_edits(edits))
            exec_type = "MARK_RAN" if counts is None else "RERAN" if ran else "EXECUTED"
            result.report.append((number, exec_type, *(counts or (0, 0, 0))))
            result.states.append(deepcopy(state))
    return result


def _run_changeset(state: State, edits: list[dict]) -> tuple[int, int, int] | None:
    for guard in (
        edit for edit in edits if edit["op"] == "guard" and edit["value"] is not None
    ):
        if any(
            row[guard["column_name"]] == guard["value"]
            for row in state[guard["table_name"]].values()
        ):
            return None
    updated = set()
    refused = set()
    rows_before = sum(map(len, state.values()))
    for edit in edits:
        if edit["op"] == "update" and (
            row := state[edit["table_name"]].get(edit["key"])
        ):
            row |= {edit["column_name"]: edit["value"], "updated_at": NOW}
            updated.add((edit["table_name"], edit["key"]))
    for edit in sorted(edits, key=lambda edit: edit["table_name"] == "products"):
        if edit["op"] == "delete" and not delete(
            state, edit["table_name"], edit["key"]
        ):
            refused.add(edit["key"])
    return len(updated), rows_before - sum(map(len, state.values())), len(refused)


class Replay:
    """Runs every statement of the feeds, leaving the tables in `state`."""

    def __init__(self, data: dict[str, list[dict]], dialect: Dialect):
        self.dialect = dialect
        self.state: State = {name: {} for name in SPECS}
        known_changes = [
            row
            for row in data["line_changes"]
            if row["op"] in ("insert", "update", "delete")
        ]
        self.last_key = {
            "customers": max(
                (row["customer_id"] for row in data["customers"]), default=0
            ),
            "order_items": max(
                (row["order_item_id"] for row in data["order_items"] + known_changes),
                default=0,
            ),
        }
        for table, rows in build_initial_state(data).items():
            for key, row in sorted(rows.items()):
                if self.fits(table, row):
                    self.state[table][key] = row
        for staged in sorted(data["staged_rows"], key=lambda row: row["staged_id"]):
            self.insert(staged)
        for edit in get_valid_edits(data["changelog"]):
            self.edit(edit)
        for _, change in sorted(
            {row["change_seq"]: row for row in data["line_changes"]}.items()
        ):
            self.change_line(change)
        for _, change in sorted(
            {
                (row["changed_at"], row["change_id"]): row
                for row in data["stock_changes"]
            }.items()
        ):
            self.change_stock(change)
        if dialect.whole_seconds:
            for row in (row for rows in self.state.values() for row in rows.values()):
                for name in [
                    name for name, value in row.items() if isinstance(value, datetime)
                ]:
                    row[name] = (row[name] + timedelta(milliseconds=500)).replace(
                        microsecond=0
                    )

    def fits(self, table: str, row: dict) -> bool:
        if table == "customers":
            email = compared(row["email"], self.dialect)
            return all(
                compared(other["email"], self.dialect) != email
                for other in self.state[table].values()
            )
        return all(
            row[link.column] in self.state[link.parent.name]
            for link in SPECS[table].foreign_keys
        )

    def insert(self, staged: dict) -> None:
        table = staged["table_name"]
        try:
            spec = SPECS[table]
            row = {
                field.name: parse_cell(staged[field.name], field)
                for field in spec.supplied
            }
        except (ConstraintViolation, KeyError):
            return
        if not self.fits(table, row) or row.get(spec.key) in self.state[table]:
            return
        if spec.issues_keys:
            row[spec.key] = self.last_key[table] = self.last_key[table] + 1
        self.state[table][row[spec.key]] = row | {"updated_at": NOW}
        if table == "order_items":
            self.refresh(row["order_id"])

    def edit(self, edit: dict) -> None:
        row = self.state[edit["table_name"]].get(edit["key"])
        if edit["op"] == "delete":
            delete(self.state, edit["table_name"], edit["key"])
        elif edit["op"] == "update" and row:
            stamp = NOW
            if self.dialect.stamps_only_changes:
                changed = row[edit["column_name"]] != edit["value"]
                stamp = edit["new_updated_at"] or (
                    NOW if changed else row["updated_at"]
                )
            row |= {edit["column_name"]: edit["value"], "updated_at": stamp}

    def change_line(self, change: dict) -> None:
        lines = self.state["order_items"]
        key = change["order_item_id"]
        op = change["op"]
        image = {name: change[name] for name in ROW_IMAGE_COLUMNS}
        if op == "delete" and key in lines:
            self.refresh(lines.pop(key)["order_id"])
        elif op == ("update" if key in lines else "insert") and self.fits(
            "order_items", image
        ):
            lines[key] = (
                lines.get(
                    key, {"order_item_id": key, "created_at": change["changed_at"]}
                )
                | image
            )
            self.refresh(image["order_id"])

    def refresh(self, order_id: int) -> None:
        lines = [
            line
            for line in self.state["order_items"].values()
            if line["order_id"] == order_id
        ]
        total = sum(line["quantity"] * line["unit_price"] for line in lines)
        if self.dialect.maintains_totals and abs(total) < 10**10:
            self.state["orders"][order_id] |= {"total_amount": total, "updated_at": NOW}

    def change_stock(self, change: dict) -> None:
        product = self.state["products"].get(change["product_id"])
        delta = change["quantity_change"]
        if (
            product
            and delta is not None
            and -(2**31) <= product["stock_quantity"] + delta < 2**31
        ):
            product |= {
                "stock_quantity": product["stock_quantity"] + delta,
                "updated_at": NOW,
            }
