"""Parquet tables in the Spark catalog that can be queried by name and support adding columns without a rewrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from tablewright.operators.joins import filter_unprocessed


def create_namespace(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a catalog database if it does not exist. `location` defaults to the Spark warehouse directory."""
    location_clause = f" LOCATION {_to_sql_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)}{location_clause}"
    )


class CatalogTable:
    """A table in the catalog database `namespace`. It need not exist yet. Concurrent writes are not supported."""

    def __init__(self, spark: SparkSession, namespace: str, table: str):
        self.spark = spark
        self.namespace = namespace
        self.table = table
        self.name = f"{_quote_identifier(namespace)}.{_quote_identifier(table)}"

    def companion(self, suffix: str) -> CatalogTable:
        return CatalogTable(self.spark, self.namespace, f"{self.table}_{suffix}")

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def create(self, df: DataFrame) -> None:
        """Create the table from `df` if it does not exist. It is registered only after the write completes."""
        df.write.saveAsTable(self.name, format="parquet", mode="ignore")

    def add_column(self, name: str, data_type: str, default: str | None = None) -> bool:
        """Add a nullable column if it is missing, and return whether it was added. This is a metadata-only change.

        Existing rows, and rows appended without the column, read as the constant SQL expression `default`,
        or null if none is given. Raises TypeError if the column already exists with a different type.
        """
        expected_type = DataType.fromDDL(data_type)
        existing_type = {
            field.name.lower(): field.dataType for field in self.read().schema
        }.get(name.lower())
        if existing_type is None:
            default_clause = "" if default is None else f" DEFAULT {default}"
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMN {_quote_identifier(name)} {data_type}{default_clause}"
            )
        elif existing_type != expected_type:
            raise TypeError(
                f"{self.name} already has the column {name}, as {existing_type.simpleString()}"
            )
        return existing_type is None

    def append(self, df: DataFrame) -> None:
        """Append rows as new files, matching columns by name. Create the table if it does not exist."""
        if self.exists():
            self.spark.sql(
                f"INSERT INTO {self.name} BY NAME SELECT * FROM {{rows}}", rows=df
            )
        else:
            self.create(df)

    def unrecorded(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of `df` whose key is not in the table."""
        return filter_unprocessed(df, self.read(), key) if self.exists() else df


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
