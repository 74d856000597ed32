"""Bulk-upload bundles: per-key data files paired with their upload metadata in a manifest.

Row counts per key come first (one partial aggregation); each key then gets as many salt values as it
needs files of ``rows_per_file`` rows, and the rows are shuffled once on (key, salt) and written with
``partitionBy``. A small key stays in one file, a hot key is spread over many tasks. The counts also make
the manifest, joined to each key's metadata.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peilnet.session import materialize
from peilnet.sources.tables import SHEET_WRITE

BUNDLE_KEY = "bundle_key"


def write_bundle_files(rows: DataFrame, key: Column, folder: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Write the rows of every key to ``folder/bundle_key=<key>/`` as CSV with a header; returns counts."""
    # The rows are computed once; counts, files and the manifest all start from what was kept of them.
    keyed = materialize(rows.withColumn(BUNDLE_KEY, key))
    counts = materialize(keyed.groupBy(BUNDLE_KEY).agg(F.count(F.lit(1)).alias("rows")))
    spreads = counts.select(BUNDLE_KEY, F.greatest(F.lit(1), F.ceil(F.col("rows") / F.lit(rows_per_file)))
                            .cast("long").alias("_spread"))
    salted = keyed.join(spreads, BUNDLE_KEY).withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.col("_spread")))
    (salted.repartition(BUNDLE_KEY, "_salt").drop("_salt", "_spread").write.mode("overwrite")
     .partitionBy(BUNDLE_KEY).options(**SHEET_WRITE).csv(folder))
    return counts


def manifest(kind: str, counts: DataFrame, metadata: DataFrame, folder: str, role: str) -> DataFrame:
    """Manifest rows: bundle kind, key, file role, the data folder of the key, its row count and metadata."""
    return counts.join(metadata, BUNDLE_KEY, "left").select(
        F.lit(kind).alias("bundle_kind"), BUNDLE_KEY, F.lit(role).alias("file_role"),
        F.concat(F.lit(f"{folder}/{BUNDLE_KEY}="), F.col(BUNDLE_KEY)).alias("data_folder"), "rows", "metadata")
