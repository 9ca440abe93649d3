"""Writing and reading the audit tables in a warehouse folder.

A table is a folder under one root, ``<root>/<layer>/<table>``, which must be
storage every executor reaches (the shared folder of the cluster). Each write
goes to a new Parquet folder inside it and counts only once it is complete and
noted in the table's list of versions. So a failed write leaves the table as it
was, and a job may read the table that it replaces. A version is made up of one or
more of these folders: an append adds one and leaves the others alone.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from claimwise.session import scratch_path


_VERSIONS = "number long, folders array<string>"


class Warehouse:
    """A folder of Parquet tables addressed as ``layer/table``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse under the cluster's shared folder."""
        return cls(spark, scratch_path(spark, name))

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _version(self, table: str) -> Row | None:
        """The last complete version: its number and folders."""
        try:
            versions = self.spark.read.schema(_VERSIONS).parquet(f"{self.path(table)}/versions")
            return versions.orderBy("number", ascending=False).first()
        except AnalysisException:
            return None

    def _write(self, df: DataFrame, table: str, keep: bool) -> DataFrame:
        version, folder = self._version(table), f"data-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path(table)}/{folder}")
        folders = [*(version.folders if version and keep else []), folder]
        noted = self.spark.createDataFrame([(version.number + 1 if version else 0, folders)], _VERSIONS)
        noted.coalesce(1).write.mode("append").parquet(f"{self.path(table)}/versions")
        return self.read(table)

    def exists(self, table: str) -> bool:
        return self._version(table) is not None

    def read(self, table: str) -> DataFrame:
        version = self._version(table)
        if version is None:
            raise ValueError(f"no table {table} in {self.root}")
        return self.spark.read.parquet(*(f"{self.path(table)}/{x}" for x in version.folders))

    def overwrite(self, df: DataFrame, table: str) -> DataFrame:
        """Replace a table with ``df`` and return the stored table; if the write fails, the old one stays."""
        return self._write(df, table, keep=False)

    def append(self, df: DataFrame, table: str) -> DataFrame:
        """Add the rows of ``df``, writing only these, and return the stored table; columns are matched by name."""
        rows = df.select(*self.read(table).columns) if self.exists(table) else df
        return self._write(rows, table, keep=True)

    def create_if_missing(self, table: str, schema: T.StructType) -> bool:
        """Create an empty typed table unless one exists; True if created."""
        if self.exists(table):
            return False
        self.overwrite(self.spark.createDataFrame([], schema), table)
        return True


def land(df: DataFrame, spark: SparkSession, warehouse: str | None, table: str) -> DataFrame:
    """Write ``df`` as ``table`` of the warehouse (a fresh one if none is named) and return the stored table."""
    wh = Warehouse(spark, warehouse) if warehouse else Warehouse.fresh(spark)
    return wh.overwrite(df, table)
