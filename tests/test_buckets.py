"""Tables kept in buckets: changes rewrite only what they touch."""

import functools
import os

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from peilnet.schemas import MEASUREMENT_COLUMNS
from peilnet.sources.snapshots import (DELETE, PATCH, UPSERT, apply_changes, change_buckets, change_set, create_buckets,
                                       read_buckets)


@pytest.fixture()
def table(spark, scratch):
    rows = spark.range(5000).select(F.col("id").alias("key"), (F.col("id") % 7).alias("a"), F.lit("x").alias("b"))
    create_buckets(rows, "key", f"{scratch}/table", 64)
    return rows


def changes_of(spark):
    kinds = [(PATCH, ["b"], [(key, None, "new") for key in range(10)]), (DELETE, None, [(3, None, None), (9999, None, None)]),
             (UPSERT, None, [(7000, 1, "y")])]
    parts = [change_set(spark.createDataFrame(rows, "key long, a long, b string"), "key", kind, at, ["a", "b"], fields)
             for at, (kind, fields, rows) in enumerate(kinds)]
    typed = "key long, seq long, kind string, row struct<a: long, b: string>, fields array<string>"
    return functools.reduce(DataFrame.unionByName, [part.to(StructType.fromDDL(typed)) for part in parts])


def test_a_small_patch_rewrites_only_its_buckets(spark, scratch, table):
    changes = changes_of(spark)
    touched = change_buckets(spark, f"{scratch}/table", changes, "key")
    written = [name for name in os.listdir(f"{scratch}/table/rows/written=1") if name.startswith("bucket=")]
    assert 0 < len(touched) <= 12 and {int(name[7:]) for name in written} <= set(touched)
    expected, found = apply_changes(table, changes, "key"), read_buckets(spark, f"{scratch}/table").drop("bucket")
    assert expected.exceptAll(found).count() == found.exceptAll(expected).count() == 0
    assert change_buckets(spark, f"{scratch}/table", changes.limit(0), "key") == []


def test_a_stopped_change_does_not_count(spark, scratch, table, monkeypatch):
    write = DataFrameWriter.parquet

    def stop_after_rows(writer, path, **options):
        write(writer, path, **options)
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(DataFrameWriter, "parquet", stop_after_rows)
        change_buckets(spark, f"{scratch}/table", changes_of(spark), "key")
    assert read_buckets(spark, f"{scratch}/table").drop("bucket").exceptAll(table).count() == 0
    change_buckets(spark, f"{scratch}/table", changes_of(spark), "key")
    assert read_buckets(spark, f"{scratch}/table").where("b = 'new'").count() == 9
