"""Load staged rows into a Spark catalog table.

The catalog cannot update two tables atomically, so a load first records its validation results and generated keys
in a write-ahead log, then appends the logged rows that are missing from the table. If a load is interrupted
between the two steps, the next load completes it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tablewright.functions.times import moment
from tablewright.operators.constraints import conform_to_spec, faulty, filter_valid_rows
from tablewright.operators.inserts import validate_inserts
from tablewright.operators.joins import union_all
from tablewright.operators.ordered import number_rows
from tablewright.plans.numbering import max_across_frames
from tablewright.schema import UPDATED_AT_COLUMN, Tables, TableSpec
from tablewright.sources.named_tables import CatalogTable
from tablewright.sources.scratch import ScratchSpace

LOG_SUFFIX = "load_log"
REJECTED_SUFFIX = "rejected"


def load_named_table(
    table: CatalogTable,
    staged: DataFrame,
    spec: TableSpec,
    parents: Tables,
    now: datetime,
) -> None:
    """Append the unprocessed staged rows for `spec` that satisfy all of its constraints.

    Table columns not declared in `spec` are passed through from the staged column of the same name, if any.
    A view named after the table plus `REJECTED_SUFFIX` exposes the rejected rows as staged, with their `rule`.
    """
    log = table.companion(LOG_SUFFIX)
    columns = table.read().columns
    load_no = (log.exists() and max_across_frames("load_no", log.read())) or 0
    if load_no:
        _append_logged(table, log, load_no, spec.key)

    passthrough = [
        name
        for name in columns
        if name in staged.columns and name not in ("staged_id", *spec.columns)
    ]
    unprocessed = log.unrecorded(
        staged.filter(col("table_name") == spec.name), "staged_id"
    )
    conformed = conform_to_spec(
        unprocessed,
        spec,
        now,
        keep=["staged_id", *passthrough, struct("*").alias("raw")],
    )
    with ScratchSpace(table.spark) as scratch:
        validated = scratch.keep(
            validate_inserts(
                conformed, spec, {**parents, spec.name: table.read()}, "staged_id"
            )
        )
        accepted = filter_valid_rows(validated).drop("raw")
        if spec.issues_keys:
            accepted = number_rows(
                accepted,
                ["staged_id"],
                spec.key,
                max_across_frames(spec.key, table.read()) or 0,
            ).rows
        if spec.stamped:
            accepted = accepted.withColumn(
                UPDATED_AT_COLUMN, moment(now, spec[UPDATED_AT_COLUMN].type)
            )
        log_entries = union_all(
            [accepted, faulty(validated).select("staged_id", "raw", "rule")],
            fill_missing=True,
        )
        for name, data_type in (
            log_entries.select(passthrough).dtypes if log.exists() else []
        ):
            log.add_column(name, data_type)
        log.append(log_entries.withColumn("load_no", lit(load_no + 1)))
    rejected_query = f"SELECT raw.*, rule FROM {log.name} WHERE rule IS NOT NULL"
    table.spark.sql(
        f"CREATE VIEW IF NOT EXISTS {table.companion(REJECTED_SUFFIX).name} AS {rejected_query}"
    )
    _append_logged(table, log, load_no + 1, spec.key)


def _append_logged(
    table: CatalogTable, log: CatalogTable, load_no: int, key: str
) -> None:
    logged = filter_valid_rows(log.read().filter(col("load_no") == load_no))
    missing = table.unrecorded(
        logged.select(
            [name for name in table.read().columns if name in logged.columns]
        ),
        key,
    )
    if not missing.isEmpty():
        table.append(missing)
