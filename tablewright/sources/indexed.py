"""Data-skipping lookups on tables stored as a single copy, clustered for all their indexes.

Each zone is a partition directory, and a small zone map stores its min/max for every clustered column. A batch of
requests is matched against the zone map, and the result drives dynamic partition pruning. Small value sets
are also pushed down to the Parquet reader, which skips row groups using their statistics and Bloom filters.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from math import ceil
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import StructType

from tablewright.dialects import POSTGRES, Dialect
from tablewright.functions.text import comparison_key
from tablewright.operators.joins import lookup_join
from tablewright.operators.zones import (
    ZONE_COLUMN,
    Layout,
    prefix_upper_bound,
    folded,
    folded_column_name,
    partition_into_zones,
    overlapping_zones,
    zone_map,
)
from tablewright.session import map_concurrently
from tablewright.sources.database import Database
from tablewright.sources.files import ParquetFolder

FILE_BYTES = 128 * 2**20

# Tables that need more than MAX_ZONES files get multiple files per zone.
MIN_ZONES = 16
MAX_ZONES = 20_000

# The pushdown limit is the table's file count, clamped to these bounds; more values would match most files.
# Bloom filters are sized so the combined false positive rate per row group at that limit is READ_IN_VAIN.
MIN_PUSHED_VALUES = 1000
MAX_PUSHED_VALUES = 20_000
READ_IN_VAIN = 0.1

# Types that round-trip through Python without loss.
_PUSHED_TYPES = ("string", "bigint", "int")


def apply_index_layouts(
    database: Database, layouts: Mapping[str, Layout], min_zones: int = MIN_ZONES
) -> None:
    """Rewrite tables with the given layouts and commit them atomically. Readers use the old files until then.

    Data and schema are unchanged, so other jobs can read and write these tables as usual. Lookups remain correct
    after later writes, but scan all rows written since; use `refresh_layouts` to recluster them.
    """
    staged = map_concurrently(
        database.spark,
        lambda table: _write(database, table, layouts[table], min_zones),
        layouts,
    )
    database.publish(
        rearrange={table: folder for table, (folder, _) in zip(layouts, staged)},
        values={
            _layout_property_key(table): metadata
            for table, (_, metadata) in zip(layouts, staged)
        },
    )


def refresh_layouts(database: Database, stale_share: float = 0.1) -> list[str]:
    """Recluster tables whose fraction of unclustered bytes exceeds `stale_share`, and return their names."""
    stale_layouts = {}
    for table in database.table_names:
        if metadata := database.value(_layout_property_key(table)):
            new_paths = [
                path
                for path in database.paths(table)
                if path != metadata["rows"]["path"]
            ]
            if new_paths and sum(
                map(database.files.size, new_paths)
            ) > stale_share * database.size(table):
                stale_layouts[table] = Layout(**metadata["declared"])
    if stale_layouts:
        apply_index_layouts(database, stale_layouts)
    return list(stale_layouts)


class IndexedTable:
    """Lookups on a table or index. Without a layout, they return the same rows using a full scan.

    Zone files are listed once per instance, so reuse the instance across lookups.
    """

    def __init__(self, database: Database, table: str):
        self.database, self.table = database, table
        self._layout: dict[str, Any] = database.value(_layout_property_key(table), {})
        self._zoned = self._folder("rows") if self._layout else None
        self._types = dict(self._table_with(self._zoned).dtypes)

    def equal_to(
        self,
        column: str,
        requests: DataFrame,
        request_col: str | None = None,
        dialect: Dialect = POSTGRES,
    ) -> DataFrame:
        """Return rows where `column` equals any request's `request_col`, which defaults to the same column name."""
        values = requests.select(
            col(request_col or column).try_cast(self._types[column]).alias(column)
        ).dropna()
        is_exact = self._types[column] != "string" or not dialect.ignores_case
        if column in self._layout.get("lenient", []):
            probes_df = values.select(folded(column))
            candidates_df = self._within(
                folded_column_name(column),
                probes_df.select("*", "*"),
                self._among_few(probes_df),
            )
        elif is_exact:
            candidates_df = self._within(column, values.select("*", "*")).filter(
                self._among_few(values)
            )
        else:
            candidates_df = self.database.read(self.table)
        join_key = (
            col(column) if is_exact else comparison_key(col(column), dialect)
        ).alias("_compared")
        matched_df = lookup_join(
            candidates_df.select("*", join_key),
            values.select(join_key).distinct(),
            "_compared",
            "left_semi",
        )
        return matched_df.drop("_compared")

    def between(self, column: str, start: Column, end: Column) -> DataFrame:
        """Return rows where `start <= column < end`. Both bounds must be constant expressions."""
        candidates_df = self._within(
            column, self.database.spark.range(1, numPartitions=1).select(start, end)
        )
        return candidates_df.filter((col(column) >= start) & (col(column) < end))

    def near_prefixes(
        self, column: str, requests: DataFrame, prefix_col: str
    ) -> DataFrame:
        """Return candidate rows from the zones where `column` may start with any request's `prefix_col`."""
        return self._within(
            column, requests.select(prefix_col, prefix_upper_bound(col(prefix_col)))
        )

    def _within(
        self, column: str, ranges_df: DataFrame, condition: Column | str = "true"
    ) -> DataFrame:
        """Read the table, pruning zones that overlap no range and applying `condition` to clustered rows only."""
        layout, scan = self._layout, self._zoned
        if column in layout.get("clustered", []):
            zone_map_df = self._folder("zone_map").select(ZONE_COLUMN, f"{column}.*")
            matched_zones_df = overlapping_zones(
                zone_map_df, layout["zones"], ranges_df.toDF("low", "high")
            )
            scan = scan.join(broadcast(matched_zones_df), ZONE_COLUMN, "left_semi")
        return self._table_with(scan and scan.filter(condition))

    def _table_with(self, scan: DataFrame | None) -> DataFrame:
        """Read the table, including later writes, with `scan` substituted for its clustered files."""
        return self.database.read(
            self.table, scan and {self._layout["rows"]["path"]: scan}
        )

    def _folder(self, name: str) -> DataFrame:
        metadata = self._layout[name]
        return ParquetFolder(
            metadata["path"], StructType.fromJson(metadata["schema"])
        ).read(self.database.spark)

    def _among_few(self, values: DataFrame) -> Column:
        """Build an IN predicate from a single-column DataFrame, or literal true if its size or type prevents pushdown."""
        ((name, data_type),) = values.dtypes
        if data_type not in _PUSHED_TYPES:
            return lit(True)
        max_values = self._layout.get("pushed_values", MIN_PUSHED_VALUES)
        distinct_values = [value for (value,) in values.distinct().take(max_values + 1)]
        return (
            col(name).isin(distinct_values)
            if len(distinct_values) <= max_values
            else lit(True)
        )


def _layout_property_key(table: str) -> str:
    return f"layout.{table}"


def _write(
    database: Database, table: str, declared: Layout, min_zones: int
) -> tuple[ParquetFolder, dict[str, Any]]:
    df = database.read(table)
    path = database.new_path(table)
    row_count = df.count()
    num_files = max(ceil(database.size(table) / FILE_BYTES), min_zones)
    num_zones = min(num_files, MAX_ZONES)
    lenient_cols = list(declared.lenient)
    layout = declared.in_files()
    zoned_df = partition_into_zones(
        df.select("*", *map(folded, lenient_cols)),
        layout,
        row_count,
        num_zones,
        ceil(num_files / num_zones),
    )
    pushdown_limit = min(max(num_files, MIN_PUSHED_VALUES), MAX_PUSHED_VALUES)
    bloom_options = _bloom_filter_options(
        layout, ceil(row_count / num_files), READ_IN_VAIN / pushdown_limit
    )
    zoned_df.write.options(**bloom_options).parquet(path, partitionBy=ZONE_COLUMN)
    zone_map_folder = database.write(
        table,
        zone_map(
            ParquetFolder(path, zoned_df.schema).read(database.spark),
            layout.leading_columns,
        ),
    )
    return ParquetFolder(path, df.schema), {
        "rows": {"path": path, "schema": zoned_df.schema.jsonValue()},
        "zone_map": {
            "path": zone_map_folder.path,
            "schema": zone_map_folder.schema.jsonValue(),
        },
        "declared": asdict(declared),
        "zones": num_zones,
        "clustered": layout.leading_columns if row_count else [],
        "lenient": lenient_cols,
        "pushed_values": pushdown_limit,
    }


def _bloom_filter_options(
    layout: Layout, rows_per_file: int, false_positive_rate: float
) -> dict[str, Any]:
    options = {"parquet.bloom.filter.max.bytes": FILE_BYTES}
    for column in layout.filtered:
        settings = {
            "enabled": True,
            "expected.ndv": max(rows_per_file, 1),
            "fpp": false_positive_rate,
        }
        options |= {
            f"parquet.bloom.filter.{name}#{column}": value
            for name, value in settings.items()
        }
    return options
