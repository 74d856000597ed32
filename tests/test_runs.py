"""Job runs write outboxes, rejects and snapshots; reruns add nothing."""

import json

from pyspark.sql import functions as F

from peilnet.plans import runs as R
from peilnet.sources.tables import read_table, table_path


def test_repairs_twice_change_nothing_further(spark, sf_small, scratch):
    once = R.run_repairs(spark, table_path(sf_small, "upload_tasks"), f"{scratch}/once")
    twice = R.run_repairs(spark, once, f"{scratch}/twice")
    a, b = spark.read.parquet(once), spark.read.parquet(twice)
    assert a.count() == b.count() == read_table(spark, sf_small, "upload_tasks").count()
    assert a.exceptAll(b).count() == 0


def test_purge_removes_only_invalid_processing_tasks(spark, sf_small, scratch):
    out = R.run_purge(spark, table_path(sf_small, "upload_tasks"), f"{scratch}/purged")
    before = read_table(spark, sf_small, "upload_tasks")
    removed = before.where((F.col("status") == "PROCESSING") & (F.col("log") == "XML is not valid")).count()
    assert spark.read.parquet(out).count() == before.count() - removed


def test_backfill_keeps_every_location(spark, sf_small, scratch):
    out = R.run_backfill(spark, sf_small, f"{scratch}/locations")
    snap = spark.read.parquet(out)
    assert snap.count() == read_table(spark, sf_small, "locations").count()
    for r in snap.where(F.col("extra_metadata").contains("gldIdImbro")).collect():
        assert "bro" in json.loads(r.extra_metadata)
