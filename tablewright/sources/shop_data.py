"""Read the order database and its feeds from a folder with one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tablewright import shop
from tablewright.schema import TableSpec
from tablewright.sources.database import Database
from tablewright.sources.files import ParquetFolder
from tablewright.sources.scratch import new_output_folder

# Each table's file name and schema. Schemas are never inferred from the files.
DATASETS: dict[str, tuple[str, StructType]] = {
    **{spec.name: (f"shop_{spec.name}", spec.schema) for spec in shop.SHOP},
    "users": ("app_users", shop.USERS.schema),
    "signups": ("staged_users", shop.SIGNUPS_SCHEMA),
    "user_sessions": ("user_sessions", shop.SESSIONS_SCHEMA),
    "line_changes": ("order_item_changes", shop.LINE_CHANGES_SCHEMA),
    "stock_changes": ("stock_changes", shop.STOCK_CHANGES_SCHEMA),
    "requests": ("app_requests", shop.REQUESTS_SCHEMA),
    "staged_rows": ("staged_rows", shop.STAGED_ROWS_SCHEMA),
    "changelog": ("changelog_edits", shop.CHANGELOG_SCHEMA),
    "ledger": ("changeset_ledger", shop.LEDGER_SCHEMA),
}


class ShopData:
    """Read-only access to the tables in `path`, e.g. `data["orders"]`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __getitem__(self, table: str) -> DataFrame:
        return self.folder(table).read(self.spark)

    def folder(self, table: str) -> ParquetFolder:
        file_name, schema = DATASETS[table]
        return ParquetFolder(f"{self.path}/{file_name}.parquet", schema)

    def shop_tables(self) -> dict[str, DataFrame]:
        return {spec.name: self[spec.name] for spec in shop.SHOP}

    def requests(self, kind: str) -> DataFrame:
        return self["requests"].filter(col("kind") == kind)

    def staged(self, spec: TableSpec) -> DataFrame:
        return self["staged_rows"].filter(col("table_name") == spec.name)

    def working_copy(self, *tables: str) -> Database:
        """Create a database in the shared folder, initialized with a shallow clone of the given tables.

        Jobs only ever add folders, so the clone can reference the original files instead of copying them.
        """
        database = Database(self.spark, new_output_folder(self.spark, "database"))
        database.publish(replace={table: self.folder(table) for table in tables})
        return database
