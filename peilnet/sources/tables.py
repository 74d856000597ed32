"""Reading the landed tables of one delivery folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peilnet.schemas import table_schema

# CSV sheets keep every cell: spaces at either end stay, and an empty text ("") differs from no value.
SHEET_WRITE = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
SHEET_READ = {**SHEET_WRITE, "nullValue": "\x00"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table, read as Parquet under its declared schema (columns pruned and filters pushed by Spark)."""
    return spark.read.schema(table_schema(name)).parquet(table_path(tables_dir, name))


class Tables:
    """The landed tables of one folder, read lazily by name; some may be replaced by frames."""

    def __init__(self, spark: SparkSession, tables_dir: str, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self._frames = dict(frames or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in self._frames:
            return self._frames[name]
        return read_table(self.spark, self.tables_dir, name)

    def replaced(self, **frames: DataFrame) -> "Tables":
        """The same tables with the named ones replaced, e.g. the measurements of one micro-batch."""
        return Tables(self.spark, self.tables_dir, {**self._frames, **frames})
