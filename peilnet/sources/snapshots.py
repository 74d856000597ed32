"""Table snapshots: keyed change sets (upsert, patch, delete) applied to a table as a new snapshot.

A change set row is ``(key, seq, kind, row, fields)``: ``kind`` is ``upsert`` (``row`` is the whole new row),
``patch`` (``row`` holds the values of the columns named in ``fields``) or ``delete``. Changes of one key
apply in ``seq`` order. The result is one aggregation per key with partial aggregation, so a hot key never
gathers its changes in one place, and applying the same change set twice gives the same table.

A table that is patched often is kept in buckets of its key. Each version names, for every bucket, the version that wrote
it last. New changes rewrite only the buckets they touch, beside the old ones, and count once the version is recorded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.utils import AnalysisException

UPSERT, PATCH, DELETE = "upsert", "patch", "delete"
_BASE = "base"


def change_set(rows: DataFrame, key: str, kind: str, seq: int | Column, columns: list[str],
               fields: list[str] | None = None) -> DataFrame:
    """Changes of one kind built from a frame holding the key and the changed columns."""
    seq_col = seq if isinstance(seq, Column) else F.lit(seq)
    present = set(rows.columns)
    row = F.struct(*[(F.col(c) if c in present and kind != DELETE else F.lit(None)).alias(c) for c in columns])
    names = F.array(*[F.lit(f) for f in (fields or [])]).cast("array<string>")
    return rows.select(F.col(key).alias(key), seq_col.cast("long").alias("seq"), F.lit(kind).alias("kind"),
                       row.alias("row"), names.alias("fields"))


def apply_changes(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The table after a change set: deleted keys gone, upserts whole, patches field by field."""
    columns = [c for c in table.columns if c != key]
    row_type = StructType([StructField(c, table.schema[c].dataType) for c in columns])
    base = table.select(F.col(key), F.lit(-1).cast("long").alias("seq"), F.lit(_BASE).alias("kind"),
                        F.struct(*columns).alias("row"), F.array().cast("array<string>").alias("fields"))
    ordered = changes.select(key, "seq", "kind", F.col("row").cast(row_type).alias("row"), "fields")
    everything = base.unionByName(ordered)
    whole = F.col("kind").isin(_BASE, UPSERT, DELETE)
    aggs = [F.max_by(F.col("kind") != DELETE, F.when(whole, F.col("seq"))).alias("_exists")]
    for c in columns:
        sets_c = whole | ((F.col("kind") == PATCH) & F.array_contains("fields", c))
        aggs.append(F.max_by(F.col("row").getField(c), F.when(sets_c, F.col("seq"))).alias(c))
    merged = everything.groupBy(key).agg(*aggs)
    return merged.where(F.col("_exists")).select(key, *columns)


def write_snapshot(df: DataFrame, path: str, source_path: str | None = None) -> str:
    """Write a snapshot to a new folder; never over the table it was derived from."""
    if source_path is not None and path.rstrip("/") == source_path.rstrip("/"):
        raise ValueError("a snapshot is never written over its input")
    df.write.mode("overwrite").parquet(path)
    return path


VERSIONS_DDL = "bucket int, written int, buckets int, version int"


def _versions(spark: SparkSession, path: str) -> DataFrame | None:
    """The buckets of a table's latest version, or None before the first."""
    try:
        versions = spark.read.schema(VERSIONS_DDL).parquet(f"{path}/versions")
    except AnalysisException:
        return None
    return versions.where(F.col("version") == versions.agg(F.max("version")).first()[0])


def _write_version(spark: SparkSession, rows: DataFrame, path: str, version: int, buckets: int, others: DataFrame | None) -> None:
    """Write the rows of some buckets and record the version; ``others`` are the buckets that stay as they are."""
    folder = f"{path}/rows/written={version}"
    rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder)
    written = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"), F.lit(version).alias("written"))
    if others is not None:
        written = others.select("bucket", "written").unionByName(written.join(others, "bucket", "left_anti"))
    written.withColumn("buckets", F.lit(buckets)).coalesce(1).write.mode("overwrite").parquet(f"{path}/versions/version={version}")


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")


def create_buckets(table: DataFrame, key: str, path: str, buckets: int = 256) -> None:
    """Keep a table in buckets of its key, as version 0 in a new folder.

    A bucket is the least that a change rewrites; some hundred megabytes make a good one.
    """
    _write_version(table.sparkSession, table.select("*", _bucket(key, buckets)), path, 0, buckets, None)


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """The latest version of a table kept in buckets, with the column ``bucket``."""
    return spark.read.parquet(f"{path}/rows").join(F.broadcast(_versions(spark, path).select("bucket", "written")),
                                                   ["bucket", "written"], "left_semi").drop("written")


def change_buckets(spark: SparkSession, path: str, changes: DataFrame, key: str) -> list[int]:
    """Apply a change set as a new version; returns the buckets that were rewritten, none if nothing changes."""
    versions = _versions(spark, path)
    current = versions.first()
    keyed = changes.select("*", _bucket(key, current.buckets))
    touched = sorted(row.bucket for row in keyed.select("bucket").distinct().collect())
    if touched:
        rows = read_buckets(spark, path).where(F.col("bucket").isin(touched)).drop("bucket")
        changed = apply_changes(rows, changes, key).select("*", _bucket(key, current.buckets))
        _write_version(spark, changed, path, current.version + 1, current.buckets, versions.where(~F.col("bucket").isin(touched)))
    return touched
