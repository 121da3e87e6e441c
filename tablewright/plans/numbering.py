"""Identity keys and sequences whose state persists across runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tablewright.operators.joins import union_all
from tablewright.operators.ordered import number_rows
from tablewright.schema import TableSpec
from tablewright.session import map_concurrently
from tablewright.shop import NumberSequence
from tablewright.sources.database import Database
from tablewright.sources.scratch import ScratchSpace


def last_issued(column: str) -> str:
    """Return the name of the database value that stores the last key or sequence number issued for `column`."""
    return f"last_issued.{column}"


def max_across_frames(column: str, *dfs: DataFrame) -> int | None:
    return union_all(df.select(column) for df in dfs).agg(F.max(column)).first()[0]


def get_key_high_water_mark(
    database: Database, spec: TableSpec, *extra_dfs: DataFrame
) -> int:
    """Return the highest key ever issued, currently stored or present in `extra_dfs`, or 0 if there is none."""
    candidates = [
        max_across_frames(spec.key, database.read(spec.name), *extra_dfs),
        database.value(last_issued(spec.key)),
    ]
    return max((key for key in candidates if key is not None), default=0)


def last_keys(database: Database, specs: Sequence[TableSpec]) -> dict[str, int]:
    """Return the key high-water marks to publish with a delete, so that deleted keys are never reused."""
    identity_specs = [spec for spec in specs if spec.issues_keys]
    keys = map_concurrently(
        database.spark,
        lambda spec: get_key_high_water_mark(database, spec),
        identity_specs,
    )
    return {last_issued(spec.key): key for spec, key in zip(identity_specs, keys)}


def assign_sequence_numbers(
    database: Database,
    sequence: NumberSequence,
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Assign sequence numbers to the unnumbered rows of `df`, and return all rows ever numbered with their `run_no`.

    The numbers and the sequence's last value are published atomically, so there are no gaps or duplicates.
    """
    table = f"issued_{sequence.column}s"
    run_counter_name = f"runs.{sequence.column}"
    initial_offset = sequence.start - 1
    offset = max(
        database.value(last_issued(sequence.column), initial_offset), initial_offset
    )
    run_no = database.value(run_counter_name, 0) + 1
    with ScratchSpace(database.spark) as scratch:
        if table in database:
            df = scratch.keep(database.unrecorded(table, df, key))
        numbered, last_number = number_rows(df, order_by, sequence.column, offset)
        database.publish(
            append={table: numbered.withColumn("run_no", lit(run_no))},
            values={
                last_issued(sequence.column): last_number,
                run_counter_name: run_no,
            },
        )
    return database.read(table)
