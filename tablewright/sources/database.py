"""A set of Parquet tables with atomic multi-table commits.

Parquet files are immutable and have no transaction support, so a job writes to new directories and
then commits a small manifest that lists the directories of each table:

    <root>/tables/<table>/<folder>/             Parquet files, never modified or deleted
    <root>/versions/<number>/manifest.json      each table's directories, plus metadata values

Readers use the latest manifest, so they never see partial writes, and earlier versions stay readable.
"""

from __future__ import annotations

import json
from bisect import bisect
from collections.abc import Callable, Collection, Iterable, Mapping
from contextlib import suppress
from itertools import takewhile
from threading import RLock
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from tablewright.operators.diffs import apply_diff, diff_schema, pack_as_struct
from tablewright.operators.indexes import Index
from tablewright.operators.joins import latest_per_key, filter_unprocessed, union_all
from tablewright.session import map_concurrently
from tablewright.sources.files import FileSystem, ParquetFolder, unique_name

# When a table has more directories than this, its most recent ones are compacted.
MAX_FOLDERS = 16

MAX_ATTEMPTS = 5

# Metadata key for the index definitions, stored by index name.
INDEXES = "indexes"

Result = TypeVar("Result")


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. None of this job's changes are visible; refresh and retry."""


TableContents = Mapping[str, DataFrame | ParquetFolder]


class Database:
    """A snapshot of the tables under `root`: the latest version when opened, or the last one this instance committed."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.absolute(root)
        self._turn = RLock()
        self._load(self._latest_version() if version is None else version)

    def refresh(self) -> None:
        """Load the latest version, picking up commits from other writers."""
        self._load(self._latest_version())

    def run_on_latest(self, job: Callable[[], Result]) -> Result:
        """Run a job against the latest version, retrying on write conflicts.

        Threads that share this instance must publish through this method, which serializes them with a lock.
        """
        with self._turn:
            for _ in range(MAX_ATTEMPTS - 1):
                self.refresh()
                with suppress(ConcurrentWriteError):
                    return job()
            self.refresh()
            return job()

    def as_of(self, version: int) -> Database:
        return Database(self.spark, self.root, version)

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    @property
    def table_names(self) -> list[str]:
        return list(self._tables)

    def value(self, name: str, default: Any = None) -> Any:
        """Return a committed metadata value, such as the last number issued by a sequence."""
        return self._values.get(name, default)

    def indexes(self, table: str) -> list[Index]:
        return [
            Index.from_json(spec)
            for spec in self.value(INDEXES, {}).values()
            if spec["table"] == table
        ]

    def read(
        self, table: str, scan_overrides: Mapping[str, DataFrame] | None = None
    ) -> DataFrame:
        """Read a table. `scan_overrides` maps directory paths to pruned scans to use instead of full scans."""
        entry = self._entry(table)
        folders = entry["folders"]
        base_paths = [
            folder["path"]
            for folder in takewhile(lambda folder: not folder["diff"], folders)
        ]
        schema = StructType.fromJson(entry["schema"])
        scans = (
            (scan_overrides or {}).get(path)
            or ParquetFolder(path, schema).read(self.spark)
            for path in base_paths
        )
        base_df = union_all(scan.select(schema.names) for scan in scans)
        if len(base_paths) == len(folders):
            return base_df
        return apply_diff(
            base_df,
            self._as_one_diff(schema, folders[len(base_paths) :]),
            schema.names[0],
        )

    def fetch(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Look up rows by distinct keys. Unlike a join with `read`, this applies diffs only to the matching rows."""
        entry = self._entry(table)
        schema = StructType.fromJson(entry["schema"])
        matched_df = self._as_one_diff(schema, entry["folders"], keys_df)
        return matched_df.filter(col("new").isNotNull()).select(
            schema.names[0], "new.*"
        )

    def folder(self, table: str) -> ParquetFolder:
        """Return the table's only directory, or raise LookupError if it has several."""
        entry = self._entry(table)
        folder, *extra_folders = entry["folders"]
        if extra_folders:
            raise LookupError(
                f"{table} has been appended to or patched, so it is no longer one folder"
            )
        return ParquetFolder(folder["path"], StructType.fromJson(entry["schema"]))

    def paths(self, table: str) -> list[str]:
        return [folder["path"] for folder in self._entry(table)["folders"]]

    def size(self, table: str) -> int:
        return sum(map(self.files.size, self.paths(table)))

    def unrecorded(self, table: str, rows: DataFrame, key: str) -> DataFrame:
        """Return the `rows` whose key is not in the table, or all of them if the table does not exist yet."""
        return (
            filter_unprocessed(rows, self.read(table), key) if table in self else rows
        )

    def read_all(self, tables: Iterable[str]) -> dict[str, DataFrame]:
        return {table: self.read(table) for table in tables}

    def create_views(self) -> None:
        """Register each table in this version as a temp view of the same name."""
        for table in self._tables:
            self.read(table).createOrReplaceTempView(table)

    def new_path(self, table: str) -> str:
        return f"{self.root}/tables/{table}/{unique_name('rows')}"

    def write(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> ParquetFolder:
        """Stage rows in a new directory. They are not visible to readers until it is published."""
        return ParquetFolder.write(rows, self.new_path(table), partition_by)

    def write_all(
        self, dfs: Mapping[str, DataFrame], partition_by: str | None = None
    ) -> dict[str, ParquetFolder]:
        staged = map_concurrently(
            self.spark, lambda table: self.write(table, dfs[table], partition_by), dfs
        )
        return dict(zip(dfs, staged))

    def write_split(
        self, dfs: Mapping[str, DataFrame], condition: Column
    ) -> tuple[dict[str, ParquetFolder], dict[str, ParquetFolder]]:
        """Write matching and non-matching rows to separate partitions, evaluating each DataFrame only once."""
        split_col = when(condition, "in").otherwise("out")
        staged = self.write_all(
            {table: df.withColumn("side", split_col) for table, df in dfs.items()},
            "side",
        )

        def ensure_partition(table: str, name: str) -> ParquetFolder:
            path = f"{staged[table].path}/side={name}"
            self.files.make_folder(path)
            return ParquetFolder(path, dfs[table].schema)

        return {table: ensure_partition(table, "in") for table in dfs}, {
            table: ensure_partition(table, "out") for table in dfs
        }

    def publish(
        self,
        replace: TableContents | None = None,
        append: TableContents | None = None,
        patch: TableContents | None = None,
        values: Mapping[str, Any] | None = None,
        rearrange: TableContents | None = None,
        drop: Collection[str] = (),
    ) -> None:
        """Stage any unwritten DataFrames, then commit all changes atomically.

        `replace` overwrites a table's data and schema, and `append` adds rows; both create the table if needed.
        `patch` takes diffs keyed by the table's first column, and writes only the changed rows. `rearrange`
        swaps in new files containing the same rows. Each operation is also applied to the table's indexes.
        """
        by_mode = {
            "rearrange": rearrange,
            "replace": replace,
            "append": append,
            "patch": patch,
        }
        changes = [
            (mode, table, data)
            for mode, contents in by_mode.items()
            for table, data in (contents or {}).items()
        ]
        tables = {
            table: entry for table, entry in self._tables.items() if table not in drop
        }
        while changes:
            staged = map_concurrently(
                self.spark, self._written, [(table, data) for _, table, data in changes]
            )
            batch, changes = changes, []
            for (mode, table, _), folder in zip(batch, staged):
                tables[table] = self._after(mode, table, tables.get(table), folder)
                data = ParquetFolder(
                    folder.path, StructType.fromJson(tables[table]["schema"])
                )
                changes += [
                    self._index_change(mode, index, data)
                    for index in self.indexes(table)
                    if index.name in tables
                ]
        self._commit(tables, {**self._values, **(values or {})})

    def compact(self, table: str) -> None:
        """Rewrite a table and its indexes into one directory each, so reads no longer need to apply diffs."""
        self.publish(rearrange={table: self.read(table)})

    def unchanged_since(self, version: int, tables: Iterable[str]) -> bool:
        """Return whether these tables have had no writes since `version`, ignoring layout-only rewrites."""
        return all(
            self._entry(table).get("written_in", self.version) <= version
            for table in tables
        )

    def _after(
        self, mode: str, table: str, entry: dict | None, folder: ParquetFolder
    ) -> dict:
        new_folder = {"path": self.files.absolute(folder.path), "diff": mode == "patch"}
        if mode == "rearrange":
            return {**entry, "folders": [new_folder]}
        if mode == "replace" or (mode == "append" and not entry):
            return {
                "schema": folder.schema.jsonValue(),
                "folders": [new_folder],
                "written_in": self.version + 1,
            }
        return {
            **self._with_folder(table, entry or self._entry(table), new_folder),
            "written_in": self.version + 1,
        }

    def _index_change(
        self, mode: str, index: Index, staged: ParquetFolder
    ) -> tuple[str, str, DataFrame]:
        if mode == "patch":
            return (
                mode,
                index.name,
                index.changes(
                    ParquetFolder(staged.path, diff_schema(staged.schema)).read(
                        self.spark
                    )
                ),
            )
        return (
            mode,
            index.name,
            index.entries(staged.read(self.spark).select(staged.schema.names)),
        )

    def _entry(self, table: str) -> dict:
        if table not in self._tables:
            raise LookupError(
                f"version {self.version} of {self.root} has no table {table!r}"
            )
        return self._tables[table]

    def _written(self, item: tuple[str, DataFrame | ParquetFolder]) -> ParquetFolder:
        table, data = item
        return data if isinstance(data, ParquetFolder) else self.write(table, data)

    def _as_one_diff(
        self, schema: StructType, folders: list[dict], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest state of each key across `folders`, optionally restricted to `keys_df`."""
        key = schema.names[0]
        diffs = [
            (
                ParquetFolder(folder["path"], diff_schema(schema))
                .only([key, "new"])
                .read(self.spark)
                if folder["diff"]
                else pack_as_struct(
                    ParquetFolder(folder["path"], schema)
                    .read(self.spark)
                    .select(schema.names),
                    key,
                    "new",
                )
            )
            for folder in folders
        ]
        history_df = union_all(
            diff.withColumn("folder_no", lit(folder_no))
            for folder_no, diff in enumerate(diffs)
        )
        if keys_df is not None:
            history_df = history_df.join(keys_df, key, "left_semi")
        return (
            latest_per_key(history_df, key, "folder_no")
            if len(diffs) > 1
            else history_df
        ).drop("folder_no")

    def _with_folder(self, table: str, entry: dict, new_folder: dict) -> dict:
        folders = [*entry["folders"], new_folder]
        if len(folders) > MAX_FOLDERS:
            # Skip directories larger than all later ones combined, to limit write amplification in long streams.
            sizes = [self.files.size(folder["path"]) for folder in folders]
            merge_start = 1
            while merge_start < len(folders) - 2 and sizes[merge_start] > sum(
                sizes[merge_start + 1 :]
            ):
                merge_start += 1
            folders[merge_start:] = [
                self._merged(
                    table, StructType.fromJson(entry["schema"]), folders[merge_start:]
                )
            ]
        return {**entry, "folders": folders}

    def _merged(self, table: str, schema: StructType, folders: list[dict]) -> dict:
        has_diff = any(folder["diff"] for folder in folders)
        if has_diff:
            merged_df = self._as_one_diff(schema, folders)
        else:
            merged_df = self.spark.read.schema(schema).parquet(
                *(folder["path"] for folder in folders)
            )
        return {"path": self.write(table, merged_df).path, "diff": has_diff}

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/versions/{version}/manifest.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self.files.exists(self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect(range(1, upper_bound), False, lo=upper_bound // 2, key=is_missing)

    def _load(self, version: int) -> None:
        manifest = (
            json.loads(self.files.read_text(self._manifest_path(version)))
            if version
            else {}
        )
        self.version, self._tables, self._values = (
            version,
            manifest.get("tables", {}),
            manifest.get("values", {}),
        )

    def _commit(self, tables: dict, values: dict) -> None:
        version = self.version + 1
        staging_dir = f"{self.root}/versions/{unique_name('_draft')}"
        manifest = json.dumps(
            {"draft": staging_dir, "tables": tables, "values": values}, indent=1
        )
        self.files.write_text(f"{staging_dir}/manifest.json", manifest)
        # A directory rename never overwrites files in an existing directory, so only one of
        # several concurrent writers reads back its own manifest.
        self.files.rename(staging_dir, f"{self.root}/versions/{version}")
        if self.files.read_text(self._manifest_path(version)) != manifest:
            raise ConcurrentWriteError(
                f"version {version} of {self.root} was published by another writer"
            )
        self.version, self._tables, self._values = version, tables, values
