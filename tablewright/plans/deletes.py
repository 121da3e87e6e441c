"""Delete rows by key while preserving referential integrity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tablewright.operators.cascades import (
    REMOVED_AT,
    validate_restricted_deletes,
    mark_removals,
)
from tablewright.operators.joins import union_all
from tablewright.plans.numbering import last_keys
from tablewright.plans.violations import REFUSED_DELETES, require_no_violations
from tablewright.schema import TableSpec, find_referencing_tables
from tablewright.shop import SHOP
from tablewright.sources.database import Database
from tablewright.sources.scratch import ScratchSpace


def delete_cascading(
    database: Database,
    spec: TableSpec,
    keys: DataFrame,
    specs: Sequence[TableSpec] = SHOP,
) -> DataFrame:
    """Delete the rows matching `keys` and cascade to their dependent rows, atomically across all tables.

    Returns the `table_name` and `row_key` of each deleted row, and the key that caused its delete as `deleted_with`.
    """
    cascade_specs = _find_cascade_tables(spec, specs)
    if any(
        not fk.cascade
        for table in cascade_specs
        for _, fk in find_referencing_tables(table, specs)
    ):
        raise ValueError(
            f"deletes from {spec.name} can be refused; use delete_unreferenced"
        )
    # Use each key as its own step id, so a deleted row's step identifies the delete it cascaded from.
    deletes = {spec.name: keys.select(spec.key, col(spec.key).alias("step"))}
    tables = database.read_all(table.name for table in cascade_specs)
    with ScratchSpace(database.spark) as scratch:
        remaining, deleted = database.write_split(
            mark_removals(tables, cascade_specs, deletes, scratch),
            col(REMOVED_AT).isNull(),
        )
    database.publish(
        replace={
            name: folder.only(tables[name].columns)
            for name, folder in remaining.items()
        },
        values=last_keys(database, cascade_specs),
    )
    return union_all(
        deleted[table.name]
        .read(database.spark)
        .select(lit(table.name), table.key, REMOVED_AT)
        .toDF("table_name", "row_key", "deleted_with")
        for table in cascade_specs
    )


def delete_unreferenced(
    database: Database,
    spec: TableSpec,
    keys: DataFrame,
    specs: Sequence[TableSpec] = SHOP,
    strict: bool = False,
) -> DataFrame:
    """Delete the rows matching `keys` that no other row references, and return the outcome for each key.

    With `strict`, any refused delete raises `ConstraintViolation` and nothing is deleted.
    """
    referencing_tables = find_referencing_tables(spec, specs)
    if not referencing_tables or any(fk.cascade for _, fk in referencing_tables):
        raise ValueError(
            f"deletes from {spec.name} cascade or are never refused; use delete_cascading"
        )
    table = database.read(spec.name)
    references = union_all(
        database.read(child.name).select(fk.column).toDF(spec.key)
        for child, fk in referencing_tables
    )
    outcomes = validate_restricted_deletes(keys.select(spec.key), table, references)
    outcomes = database.write(REFUSED_DELETES, outcomes).read(database.spark)
    refused = outcomes.filter(col("outcome") == "refused")
    if strict:
        require_no_violations(refused, f"some {spec.name} are still referred to")
    remaining = table.join(
        outcomes.filter(col("outcome") == "deleted"), spec.key, "left_anti"
    )
    database.publish(
        replace={spec.name: remaining, REFUSED_DELETES: refused},
        values=last_keys(database, [spec]),
    )
    return outcomes


def _find_cascade_tables(
    spec: TableSpec, specs: Sequence[TableSpec]
) -> list[TableSpec]:
    cascade_specs = [spec]
    for child in specs:
        if any(fk.cascade and fk.parent in cascade_specs for fk in child.foreign_keys):
            cascade_specs.append(child)
    return cascade_specs
