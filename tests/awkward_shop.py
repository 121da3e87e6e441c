"""Edge-case data for a small shop whose tables satisfy only primary key and NOT NULL constraints.

It includes orphaned rows, negative and sparse keys, a hot key with a third of the rows, boundary and
out-of-range values, and inconsistent change feeds. All names, addresses and password hashes are synthetic,
and the invalid values are intentional.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal
from random import Random

NAMES = [
    "Roy",
    "roy",
    "ROY ",
    " Roy",
    "Róy",
    "RÓY",
    "Иванов",
    "иванов ",
    "",
    " ",
    "🌿",
    "ﬧ",
    "NULL",
    "x" * 100,
]
PHONES = [
    None,
    None,
    None,
    "",
    "000-000",
    "555-1",
    "555-1 ",
    "555-2",
    "555-3",
    "1" * 20,
]
STATUSES = [
    "pending",
    "pending",
    "paid",
    "shipped",
    "delivered",
    "Pending",
    "pending ",
    "",
    "s" * 25,
]
PRODUCT_NAMES = [
    "Mug",
    "Mug ",
    "mug",
    "Mu%",
    "M_g",
    "",
    "🌿 Fern",
    "ﬧ",
    "Éclair",
    " Lamp",
    "n" * 230,
]
DESCRIPTIONS = [
    None,
    "",
    "NULL",
    "\\N",
    '""',
    'say "hi", ok',
    "a\r\nb\rc\nd",
    " \t",
    "ends in \\",
    "#1",
    "d" * 40_000,
]
PRICES = [
    Decimal(text)
    for text in (
        "0.00",
        "-0.50",
        "4.50",
        "4.50",
        "19.99",
        "7.25",
        "1.00",
        "99999999.99",
    )
]
QUANTITIES = [1, 1, 1, 2, 2, 3, 7, 0, -1, -4, 60, 60, -60]
EXTREME_INTS = [2**31 - 1, -(2**31)]
TIMES = [
    datetime(1969, 12, 31, 23, 59, 58, 500_000),
    datetime(2022, 12, 31, 23, 59, 59, 999_999),
    datetime(2023, 1, 1),
    datetime(2023, 3, 12, 2, 30, 0, 499_999),
    datetime(2023, 10, 1),
    datetime(2023, 11, 5, 1, 30, 0, 500_000),
    datetime(2023, 11, 5, 4, 45),
    datetime(2023, 12, 30, 23, 59, 59, 999_999),
    datetime(2023, 12, 31),
]

# Raw string values for each data type, as (valid, invalid) pairs.
INT_CELLS = (
    ["1", " +007 ", "-3", "2", "2147483647"],
    ["", "2.7", "1e3", "2147483648", "1\n", "\t1", "٣", "9" * 50],
)
DECIMAL_CELLS = (
    ["4.5", "4.5000", " 1.005", "-.005", "+5.", "0.00499", "99999999.994"],
    ["", ".", "1,5", "1e2", "NaN", "9999999999.995", "- 1", "9" * 50],
)
BOOLEAN_CELLS = (
    ["true", " T ", "1", "FALSE", "f", "0", "DEFAULT"],
    ["", "yes", "y", "2", "default", "falſe"],
)
TIME_CELLS = (
    [
        "2023-03-12 02:30:00",
        " 2024-02-29T23:59:59.9999999 ",
        "0001-01-01 00:00:00.5",
        "DEFAULT",
    ],
    [
        "2023-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2023-01-01",
        "2023-01-01 24:00:00",
        "2023-01-01 00:00:60",
    ]
    + [
        "2023-01-01 00:00:00Z",
        "2023-01-01 00:00:00.",
        "2023-01-01t00:00:00",
        "2023-01-01 00:00:00.12345678",
    ],
)
NAME_CELLS = (
    [*NAMES, "y" * 99 + "   ", "🌿" * 100, " DEFAULT"],
    ["z" * 101, " " * 100 + "z"],
)
EDGE_CASE_EMAIL_CELLS = [None, "DEFAULT", "e" * 321, "e" * 320, "e" * 320 + " "]
CELLS_BY_COLUMN = {
    "first_name": NAME_CELLS,
    "last_name": NAME_CELLS,
    "phone": ([*PHONES, "DEFAULT", "2" * 20 + "  "], ["3" * 21]),
    "product_name": (PRODUCT_NAMES[:-1], PRODUCT_NAMES[-1:]),
    "description": ([*DESCRIPTIONS[:-1], "DEFAULT"], []),
    "status": ([*STATUSES[:-1], "DEFAULT", "paid" + " " * 20], STATUSES[-1:]),
    "price": DECIMAL_CELLS,
    "unit_price": DECIMAL_CELLS,
    "total_amount": DECIMAL_CELLS,
    "quantity": INT_CELLS,
    "stock_quantity": INT_CELLS,
    "is_active": BOOLEAN_CELLS,
    "order_date": TIME_CELLS,
    "created_at": TIME_CELLS,
}
EDITABLE_COLUMNS = {
    "customers": ["first_name", "last_name", "phone"],
    "orders": ["status"],
    "products": ["product_name", "description", "price", "is_active"],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    return _EdgeCaseBuilder(seed).tables()


class _EdgeCaseBuilder:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice
        sizes = {
            "customer_id": 40,
            "product_id": 40,
            "order_id": 120,
            "order_item_id": 300,
        }
        self.keys = {name: self.new_keys(size) for name, size in sizes.items()}

    def new_keys(self, count: int) -> list[int]:
        return [
            *self.random.sample(range(-10, count + count // 4), count - 1),
            5_000_000_000,
        ]

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def key(
        self, column: str, unknown: float = 0.05, null: float = 0.0, hot: float = 0.33
    ) -> int | None:
        if self.chance(null):
            return None
        if self.chance(unknown):
            return 5_000_000_000 + self.random.randint(1, 12)
        return (
            self.keys[column][0] if self.chance(hot) else self.pick(self.keys[column])
        )

    def email(self) -> str:
        return self.pick(
            [
                "ann{}@x.test",
                "ANN{}@x.test",
                "ánn{}@x.test",
                "ann{}@x.test ",
                " ann{}@x.test",
            ]
        ).format(self.random.randrange(50))

    def quantity(self) -> int:
        return self.pick(EXTREME_INTS if self.chance(0.01) else QUANTITIES)

    def january(self) -> datetime:
        return datetime(2024, 1, 1) + timedelta(hours=12 * self.random.randrange(28))

    def cell(self, column: str, broken: float = 0.06) -> str | None:
        valid_values, invalid_values = CELLS_BY_COLUMN[column]
        return self.pick(
            [*invalid_values, None, "DEFAULT"] if self.chance(broken) else valid_values
        )

    def image(self) -> dict:
        # Half of the products are rarely ordered, so deleting orders can leave them unreferenced.
        allow_rare = self.chance(0.08)
        product_id = (
            self.key("product_id", unknown=0.3)
            if allow_rare
            else self.pick(self.keys["product_id"][:20])
        )
        return {
            "order_id": self.key("order_id"),
            "product_id": (
                self.keys["product_id"][0] if self.chance(0.33) else product_id
            ),
            "quantity": self.quantity(),
            "unit_price": self.pick(PRICES),
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.random.sample(rows, len(rows) // 10)
            + [rows[0]] * (len(rows) // 3)
        )
        self.random.shuffle(rows)
        return rows

    def stored(self, key_column: str, **columns) -> list[dict]:
        columns = {"created_at": TIMES, "updated_at": TIMES, **columns}
        return [
            {key_column: key}
            | {
                name: source() if callable(source) else self.pick(source)
                for name, source in columns.items()
            }
            for key in self.keys[key_column]
        ]

    def tables(self) -> dict[str, list[dict]]:
        order_items = [item | self.image() for item in self.stored("order_item_id")]
        return {
            "customers": self.stored(
                "customer_id",
                first_name=NAMES,
                last_name=NAMES,
                email=self.email,
                phone=PHONES,
            ),
            "products": self.stored(
                "product_id",
                product_name=PRODUCT_NAMES,
                description=DESCRIPTIONS,
                price=PRICES,
                stock_quantity=[0, -3, 5, 40, 150, 150, *EXTREME_INTS],
                is_active=[True, True, True, False],
            ),
            "orders": self.stored(
                "order_id",
                customer_id=lambda: self.key("customer_id"),
                order_date=TIMES,
                total_amount=PRICES,
                status=STATUSES,
            ),
            "order_items": order_items,
            "line_changes": self.with_copies(self.line_changes(order_items)),
            "stock_changes": self.with_copies(
                [self.stock_change(key) for key in self.new_keys(300)]
            ),
            "requests": [self.request(key) for key in self.new_keys(700)],
            "staged_rows": [self.staged_row(key) for key in self.new_keys(600)],
            "changelog": self.changelog(),
            "ledger": self.ledger(),
            "users": [self.user(key) for key in self.new_keys(60)],
            "user_sessions": self.with_copies([self.session() for _ in range(60)]),
            "signups": [self.signup(key) for key in self.new_keys(80)],
        }

    def line_changes(self, order_items: list[dict]) -> list[dict]:
        state = {
            item["order_item_id"]: {name: item[name] for name in self.image()}
            for item in order_items
        }
        changes = []
        for sequence in sorted(self.new_keys(400)):
            item_id = self.key("order_item_id", unknown=0.25)
            op = self.pick(
                [
                    "insert",
                    "insert",
                    "update",
                    "update",
                    "update",
                    "delete",
                    "delete",
                    "UPDATE",
                ]
            )
            before_image = (
                state[item_id]
                if item_id in state and self.chance(0.8)
                else self.image()
            )
            state[item_id] = (
                before_image if op == "delete" or self.chance(0.2) else self.image()
            )
            old_values = {
                f"old_{name}": value
                for name, value in before_image.items()
                if op == "update" and self.chance(0.97)
            }
            timestamps = {"changed_at": self.january(), "received_at": self.january()}
            changes.append(
                {"change_seq": sequence, "op": op, "order_item_id": item_id}
                | state[item_id]
                | old_values
                | timestamps
            )
        return changes

    def stock_change(self, key: int) -> dict:
        return {
            "change_id": key,
            "product_id": self.key("product_id", null=0.05),
            "quantity_change": self.pick([*QUANTITIES, *EXTREME_INTS, None]),
            "changed_at": self.january(),
            "received_at": self.january(),
        }

    def request(self, key: int) -> dict:
        search_texts = {
            "email": self.email(),
            "last_name": self.pick(NAMES),
            "product_name": self.pick(PRODUCT_NAMES)[: self.pick([0, 1, 2, 3, 4, 220])],
            "customer_orders": self.pick(STATUSES),
        }
        kind = self.pick(
            [
                *search_texts,
                "order_total",
                "order_lines",
                "rekey",
                "ping",
                *["stock_check"] * 6,
            ]
        )
        return {
            "request_id": key,
            "kind": kind,
            "customer_id": self.key("customer_id", null=0.1),
            "new_customer_id": self.key("customer_id", unknown=0.5, null=0.1),
            "order_id": self.key("order_id", null=0.1),
            "product_id": self.key("product_id", null=0.15),
            "quantity": None if self.chance(0.1) else self.quantity(),
            "search_text": None if self.chance(0.1) else search_texts.get(kind),
            "requested_at": self.january(),
        }

    def staged_row(self, key: int) -> dict:
        table = self.pick(
            ["customers", "products", "orders", "order_items"] * 5 + ["Orders"]
        )
        return {
            "staged_id": key,
            "batch_id": 0 if self.chance(0.33) else key // 8,
            "source_dialect": self.pick(["postgres", "mysql", "sqlserver"]),
            "table_name": table,
            "customer_id": self.key("customer_id", unknown=0.3, null=0.03),
            "order_id": self.key(
                "order_id", unknown=0.6 if table == "orders" else 0.15, null=0.03
            ),
            "product_id": self.key(
                "product_id", unknown=0.4 if table == "products" else 0.1, null=0.03
            ),
            "email": (
                self.pick(EDGE_CASE_EMAIL_CELLS) if self.chance(0.1) else self.email()
            ),
        } | {column: self.cell(column) for column in CELLS_BY_COLUMN}

    def changelog(self) -> list[dict]:
        edits = []
        for _ in range(260):
            table = self.pick(list(EDITABLE_COLUMNS))
            column = self.pick(EDITABLE_COLUMNS[table])
            op = (
                "delete"
                if self.chance(0.5 if table == "products" else 0.15)
                else "update"
            )
            hot_key_rate = 0.33 if op == "update" else 0.02
            edits.append(
                {
                    "changeset_no": self.random.randint(1, 8),
                    "op": "merge" if self.chance(0.02) else op,
                    "table_name": "order_items" if self.chance(0.02) else table,
                    "column_name": (
                        self.pick([None, "email"]) if self.chance(0.04) else column
                    ),
                    "edit_value": self.cell(column, broken=0.15),
                    "new_updated_at": self.pick([None, None, None, TIMES[5]]),
                }
                | {
                    name: self.key(name, null=0.03, hot=hot_key_rate)
                    for name in ("customer_id", "order_id", "product_id")
                }
            )
        edits += self.guards_and_what_turns_them()
        for edit, sequence in zip(edits, self.new_keys(len(edits))):
            checksum = self.pick(["a", "b"]) if edit["changeset_no"] == 2 else "a"
            edit |= {
                "edit_seq": sequence,
                "checksum": checksum,
                "run_on_change": edit["changeset_no"] in (2, 3),
            }
        return edits

    def guards_and_what_turns_them(self) -> list[dict]:
        """Generate updates that write a per-changeset marker, and guards triggered by other changesets' markers."""
        edits = [
            {
                "changeset_no": 5,
                "op": "guard",
                "table_name": "customers",
                "column_name": "phone",
            }
        ]
        for changeset in range(1, 10):
            base_edit = {
                "table_name": "orders",
                "column_name": "status",
                "changeset_no": changeset,
            }
            order_id = self.key("order_id", hot=0.1)
            edits.append(
                base_edit
                | {
                    "op": "update",
                    "order_id": order_id,
                    "edit_value": f"mark {changeset}",
                }
            )
            conflicting_changeset = self.pick(
                [changeset - 1, changeset - 1, changeset, changeset + 1]
            )
            edits += [
                base_edit
                | {"op": "guard", "edit_value": f"mark {conflicting_changeset}"}
                for _ in range(2)
            ]
        price_guard = {"op": "guard", "table_name": "products", "column_name": "price"}
        edits.append(price_guard | {"changeset_no": 4, "edit_value": " 4.500"})
        edits.append(price_guard | {"changeset_no": 6, "edit_value": "x"})
        return edits

    def ledger(self) -> list[dict]:
        runs = [
            ("postgres-prod-shop", 1, "old"),
            ("postgres-prod-shop", 2, "a"),
            ("postgres-prod-shop", 2, "a"),
        ]
        runs += [
            ("mysql-../odd name", 3, "old"),
            ("mysql-../odd name", 5, "a"),
            ("mysql-../odd name", 77, "a"),
        ]
        runs += [
            ("mysql-done-shop", changeset, checksum)
            for changeset in range(1, 10)
            for checksum in "ab"
        ]
        return [
            {
                "ledger_id": key,
                "database_id": database,
                "changeset_no": changeset,
                "checksum": checksum,
                "exec_type": self.pick(["EXECUTED", "RERAN", "MARK_RAN"]),
                "executed_at": self.pick(TIMES),
            }
            for key, (database, changeset, checksum) in enumerate(runs)
        ]

    def user(self, key: int) -> dict:
        utc_timestamps = [None, *(time.replace(tzinfo=timezone.utc) for time in TIMES)]
        return {
            "user_id": key,
            "username": self.pick(
                [
                    *NAMES,
                    "DEFAULT",
                    "x" * 100 + "  ",
                    "x" * 101,
                    f"user{key}",
                    f"user{key}",
                ]
            ),
            "email": self.pick([self.email(), "e" * 400]),
            "password_hash": "made-up",
            "profile": self.pick([None, "", "{}", '{"locale": "sv"}', "[1,]"]),
            "created_at": self.pick(utc_timestamps),
            "updated_at": self.pick(utc_timestamps),
        }

    def signup(self, key: int) -> dict:
        usernames = [
            None,
            "DEFAULT",
            "Roy",
            "u" * 255 + " ",
            "u" * 255,
            "u" * 256,
            *map(str, range(25)),
        ]
        return {
            "signup_id": key,
            "username": self.pick(usernames),
            "email": self.pick(
                [*EDGE_CASE_EMAIL_CELLS, self.email(), *map(str, range(25))]
            ),
            "password_hash": None if self.chance(0.05) else "made-up",
        }

    def session(self) -> dict:
        expiries = [
            datetime(2024, 1, 15) + timedelta(microseconds=offset)
            for offset in (-1, 0, 1, 10**11)
        ]
        return {
            "session_id": self.random.randrange(40),
            "user_id": self.pick([None, 1, 1, 2, 3, 999]),
            "expires_at": self.pick([None, *expiries]),
        }
