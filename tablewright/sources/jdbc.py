"""Parallel JDBC reads and writes for relational database tables."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager, suppress
from dataclasses import dataclass, field
from itertools import pairwise
from math import ceil
from typing import Any
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.schema import NOW, Field, TableSpec
from tablewright.session import is_local
from tablewright.sources.files import ParquetFolder, TemporaryFolder
from tablewright.sources.scratch import ScratchSpace, local_folder

log = logging.getLogger(__name__)

# Spark config prefix for the default connection (url, user, password, and driver for the
# JDBC driver class) and for write tuning (writers, rowsPerCommit).
SETTINGS_PREFIX = "spark.tablewright.jdbc."

MAX_LOAD_ATTEMPTS = 3
ROWS_PER_COMMIT = 500_000
_ROWS_PER_ROUND_TRIP = "10000"
_HISTOGRAM_BINS = 256

# Spark-to-SQL type mappings per platform, where the names differ. Strings map to the unbounded text type.
_TYPE_NAMES = {
    "derby": {"string": "CLOB", "timestamp_ntz": "TIMESTAMP"},
    "postgresql": {"string": "TEXT", "timestamp_ntz": "TIMESTAMP(6)"},
    "mysql": {"string": "LONGTEXT", "timestamp_ntz": "DATETIME(6)"},
    "sqlserver": {
        "string": "NVARCHAR(MAX)",
        "timestamp_ntz": "DATETIME2(6)",
        "boolean": "BIT",
    },
    "oracle": {
        "string": "CLOB",
        "timestamp_ntz": "TIMESTAMP(6)",
        "boolean": "NUMBER(1)",
        "bigint": "NUMBER(19)",
    },
}

_VARCHAR_TYPES = {"sqlserver": "NVARCHAR({})", "oracle": "VARCHAR2({} CHAR)"}

# A temporary database needs no log file or disk syncs, and its writers can wait on locks indefinitely.
_EMBEDDED_SETTINGS = {
    "derby.stream.error.method": "java.io.Writer.nullWriter",
    "derby.system.durability": "test",
    "derby.storage.pageCacheSize": "20000",
    "derby.locks.waitTimeout": "-1",
}


@dataclass(frozen=True, repr=False)
class Connection:
    """JDBC connection settings. `properties` (user, password, etc.) are passed to the driver unchanged."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict)

    @property
    def platform(self) -> str:
        return self.url.split(":")[1]

    def __repr__(self) -> str:
        # Omit the URL and properties, since either may contain a password.
        return f"Connection({self.platform})"


@contextmanager
def connection_or_default(
    spark: SparkSession, connection: Connection | None = None
) -> Iterator[Connection]:
    """Yield `connection`, falling back to the Spark config and then to a temporary embedded database."""
    settings = {
        name: spark.conf.get(SETTINGS_PREFIX + name, None)
        for name in ("url", "user", "password", "driver")
    }
    if connection:
        yield connection
    elif url := settings.pop("url"):
        yield Connection(
            url, {name: value for name, value in settings.items() if value is not None}
        )
    else:
        with embedded_database(spark) as embedded:
            yield embedded


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Connection]:
    """Start a temporary Derby database in the driver JVM. It opens no port, so it only works in local mode."""
    if not is_local(spark):
        raise ValueError(
            f"executors cannot reach an embedded database; set {SETTINGS_PREFIX}url"
        )
    # Derby cannot open distributed file system URIs, and local disk is sufficient in local mode.
    folder = TemporaryFolder(spark, f"file:{local_folder().name}")
    path = folder.path.removeprefix("file:")
    system = spark._jvm.java.lang.System
    driver_manager = spark._jvm.java.sql.DriverManager
    url = f"jdbc:derby:{path}/database"
    # Derby reads these system properties at startup. Clear them afterwards so other databases are unaffected.
    with ExitStack() as stack:
        for name, value in _EMBEDDED_SETTINGS.items():
            if system.getProperty(name) is None:
                system.setProperty(name, value)
                stack.callback(system.clearProperty, name)
        driver_manager.getConnection(f"{url};create=true").close()
    try:
        yield Connection(url)
    finally:
        # Derby throws an exception to signal a clean shutdown.
        with suppress(Py4JJavaError):
            driver_manager.getConnection(f"{url};shutdown=true")
        folder.remove()


class RemoteTable:
    """A relational database table described by a `TableSpec`."""

    def __init__(self, spark: SparkSession, connection: Connection, spec: TableSpec):
        jvm_tz = spark._jvm.java.util.TimeZone.getDefault()
        if jvm_tz.getRawOffset() or not jvm_tz.toZoneId().getRules().isFixedOffset():
            raise ValueError(
                f"JDBC would shift timestamps in {jvm_tz.getID()}; run the JVMs with -Duser.timezone=UTC"
            )
        self.spark = spark
        self.connection = connection
        self.spec = spec

    def create_if_absent(
        self, foreign_keys: bool = True, all_rules: bool = False
    ) -> None:
        with self._connect() as conn:
            metadata = conn.getMetaData()
            name = (
                self.spec.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.spec.name
            )
            with closing(
                metadata.getTables(conn.getCatalog(), conn.getSchema(), name, None)
            ) as result_set:
                if result_set.next():
                    return
            statement = build_create_table_sql(
                self.spec, self.connection.platform, foreign_keys, all_rules
            )
            conn.createStatement().execute(statement)

    def load(self, df: DataFrame, writers: int | None = None) -> None:
        """Insert rows whose key is not already in the table. `writers` defaults to the Spark config value.

        Each writer commits one bounded key range at a time. If a task fails just after committing, Spark's retry
        hits duplicate key errors, so a failed load is retried with only the missing rows.
        """
        writers = writers or self._setting(
            "writers", max(self.spark.sparkContext.defaultParallelism, 2)
        )
        key = self.spec.key
        for attempt in range(1, MAX_LOAD_ATTEMPTS + 1):
            is_empty = self._numbers(f"SELECT MIN({key}) FROM {self.spec.name}") == [
                [None]
            ]
            missing_df = (
                df
                if is_empty
                else df.join(self.read(writers).select(key), key, "left_anti")
            )
            try:
                return self._insert(missing_df.select(self.spec.columns), writers)
            except Py4JJavaError:
                if attempt == MAX_LOAD_ATTEMPTS:
                    raise
                log.warning(
                    "attempt %d to load %s failed; loading what is missing",
                    attempt,
                    self.spec.name,
                )

    def read(self, num_partitions: int) -> DataFrame:
        """Read the table in `num_partitions` balanced key ranges and cast columns to their declared types."""
        key = self.spec.key
        bounds = self._range_bounds(num_partitions)
        predicates = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        ]
        predicates = (
            [f"{key} < {bounds[0]}", *predicates, f"{key} >= {bounds[-1]}"]
            if bounds
            else ["1 = 1"]
        )
        properties = {
            **self.connection.properties,
            "fetchsize": _ROWS_PER_ROUND_TRIP,
            "preferTimestampNTZ": "true",
        }
        df = self.spark.read.jdbc(
            self.connection.url,
            self.spec.name,
            predicates=predicates,
            properties=properties,
        )
        return df.select(
            [
                col(column.name).cast(column.type).alias(column.name)
                for column in self.spec.fields
            ]
        )

    def row_count(self) -> int:
        return self._numbers(f"SELECT COUNT(*) FROM {self.spec.name}")[0][0]

    def key_sum(self) -> int:
        """Sum the keys in the database, as a cheap checksum for validating a load."""
        return (
            self._numbers(
                f"SELECT SUM(CAST({self.spec.key} AS DECIMAL(31, 0))) FROM {self.spec.name}"
            )[0][0]
            or 0
        )

    def _insert(self, df: DataFrame, writers: int) -> None:
        """Insert in batches of `writers` tasks to limit transaction size, since Spark commits once per task."""
        key = self.spec.key
        properties = {**self.connection.properties, "batchsize": _ROWS_PER_ROUND_TRIP}
        with ScratchSpace(self.spark) as scratch:
            batches = [scratch.keep(df)]
            num_batches = ceil(
                batches[0].count()
                / (writers * self._setting("rowsPerCommit", ROWS_PER_COMMIT))
            )
            if num_batches > 1:
                files = scratch.keep(
                    batches[0].repartitionByRange(num_batches, key)
                ).inputFiles()
                batches = (
                    ParquetFolder(unquote(file), df.schema).read(self.spark)
                    for file in sorted(files)
                )
            for batch_df in batches:
                sorted_df = batch_df.repartitionByRange(
                    writers, key
                ).sortWithinPartitions(key)
                sorted_df.write.jdbc(
                    self.connection.url,
                    self.spec.name,
                    mode="append",
                    properties=properties,
                )

    def _range_bounds(self, num_partitions: int) -> list[int]:
        """Compute equi-depth partition bounds from a key histogram. Equal widths would be skewed by gaps in the keys."""
        ((min_key, max_key),) = self._numbers(
            f"SELECT MIN({self.spec.key}), MAX({self.spec.key}) FROM {self.spec.name}"
        )
        bins = (
            self._histogram(min_key, max_key)
            if num_partitions > 1 and min_key is not None
            else []
        )
        rows_per_partition = max(sum(count for _, _, count in bins) / num_partitions, 1)
        bounds, rows_seen = [], 0
        while bins and len(bounds) < num_partitions - 1:
            low, high, count = bins.pop()
            target_rank = (len(bounds) + 1) * rows_per_partition
            if rows_seen >= target_rank:
                bounds.append(low)
                target_rank += rows_per_partition
            # Subdivide a bin only if it is large and contains a partition boundary.
            if (
                rows_seen < target_rank < rows_seen + count
                and count > rows_per_partition / 10
                and low < high
            ):
                bins += self._histogram(low, high)
            else:
                rows_seen += count
        return bounds

    def _histogram(self, low: int, high: int) -> list[list[int]]:
        """Return the min key, max key and row count of each equal-width bin, in descending key order."""
        table = self.spec.name
        key = self.spec.key
        width = (high - low) // _HISTOGRAM_BINS + 1
        remainder = (
            f"{key} % {width}"
            if self.connection.platform == "sqlserver"
            else f"MOD({key}, {width})"
        )
        subquery = f"SELECT {key}, {key} - {remainder} AS cell FROM {table} WHERE {key} BETWEEN {low} AND {high}"
        return sorted(
            self._numbers(
                f"SELECT MIN({key}), MAX({key}), COUNT(*) FROM ({subquery}) k GROUP BY cell"
            )
        )[::-1]

    def _numbers(self, query: str) -> list[list[int | None]]:
        with self._connect() as conn, closing(
            conn.createStatement().executeQuery(query)
        ) as result_set:
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            rows = []
            while result_set.next():
                rows.append(
                    [
                        text and int(text)
                        for text in map(result_set.getString, column_indexes)
                    ]
                )
        return rows

    def _setting(self, name: str, default: int) -> int:
        return int(self.spark.conf.get(SETTINGS_PREFIX + name, str(default)))

    def _connect(self) -> closing[Any]:
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.connection.properties.items():
            properties.setProperty(name, value)
        if class_name := self.connection.properties.get("driver"):
            # Classes from JARs added to Spark are visible only to the thread's context class loader.
            loader = (
                self.spark._jvm.java.lang.Thread.currentThread().getContextClassLoader()
            )
            return closing(
                loader.loadClass(class_name)
                .newInstance()
                .connect(self.connection.url, properties)
            )
        return closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(
                self.connection.url, properties
            )
        )


def build_create_table_sql(
    spec: TableSpec, platform: str, foreign_keys: bool = True, all_rules: bool = False
) -> str:
    """Build platform-specific CREATE TABLE DDL with NOT NULL, primary key and foreign key constraints.

    `all_rules` adds length limits, defaults and unique constraints, which existing rows may violate.
    """

    def build_column_ddl(column: Field) -> str:
        type_name = column.type.simpleString()
        parts = [column.name, _TYPE_NAMES[platform].get(type_name, type_name.upper())]
        if all_rules and column.limit:
            # On Derby, Spark binds null strings as null CLOBs, which a VARCHAR column would reject.
            default_type = (
                "CLOB({})"
                if platform == "derby" and not column.required
                else "VARCHAR({})"
            )
            parts[1] = _VARCHAR_TYPES.get(platform, default_type).format(column.limit)
        if all_rules and column.default is not None:
            parts.append(f"DEFAULT {_to_sql_literal(column.default, platform)}")
        return " ".join(parts) + (" NOT NULL" if column.required else "")

    parts = [*map(build_column_ddl, spec.fields), f"PRIMARY KEY ({spec.key})"]
    parts += [f"UNIQUE ({column})" for column in spec.unique if all_rules]
    for fk in spec.foreign_keys if foreign_keys else ():
        on_delete = " ON DELETE CASCADE" if fk.cascade else ""
        parts.append(
            f"FOREIGN KEY ({fk.column}) REFERENCES {fk.parent.name} ({fk.parent.key}){on_delete}"
        )
    return f"CREATE TABLE {spec.name} ({', '.join(parts)})"


def _to_sql_literal(value: object, platform: str) -> str:
    if value is NOW:
        return "CURRENT_TIMESTAMP(6)" if platform == "mysql" else "CURRENT_TIMESTAMP"
    if isinstance(value, bool):
        return (
            str(int(value))
            if "boolean" in _TYPE_NAMES[platform]
            else str(value).upper()
        )
    return (
        "'{}'".format(value.replace("'", "''"))
        if isinstance(value, str)
        else str(value)
    )
