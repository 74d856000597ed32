"""Level-addition documents: qualifying locations, document content, and invariance to session settings."""

import json

from pyspark.sql import functions as F

from peilnet.operators import measurements as M
from peilnet.plans import levels as L
from peilnet.sources.tables import Tables


def test_results_do_not_depend_on_time_zone_or_partitioning(spark, sf_small):
    base = L.due_documents(spark, sf_small, size=10).collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = L.due_documents(spark, sf_small, size=10).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert sorted(map(tuple, base)) == sorted(map(tuple, other))


def test_level_addition_documents(spark, sf_small):
    tasks = L.level_addition_tasks(Tables(spark, sf_small), prefix="GMW", kvk="12345678", project_number="7",
                                   size=25).collect()
    assert tasks
    for t in tasks:
        assert t.location_code.startswith("GMW")
        doc = json.loads(t.sourcedocument_data)
        meta = json.loads(t.metadata)
        assert len(doc["timeValuePairs"]) == t.pair_count <= 25
        assert doc["beginPosition"] == t.begin_position and doc["endPosition"] == t.end_position
        assert doc["investigatorKvk"] == "12345678" and t.project_number == "7"
        assert all(doc[k].startswith("_") for k in ("observationId", "observationProcessId", "measurementTimeseriesId"))
        assert meta["broId"] == t.gld_bro_id and meta["qualityRegime"] == "IMBRO"
        assert meta["requestReference"].startswith(f"{t.gld_bro_id}: IMBRO ")
        expected_status = "voorlopig" if doc["observationType"] == "reguliereMeting" else None
        assert doc["validationStatus"] == expected_status
        times = [p["time"] for p in doc["timeValuePairs"]]
        assert len(times) == len(t.members)


def test_task_keys_are_stable_across_runs(spark, sf_small):
    tables = Tables(spark, sf_small)
    first = {(r.series_id, r.procedure_idx, r.chunk): r.task_key
             for r in L.level_addition_tasks(tables, size=25).collect()}
    second = {(r.series_id, r.procedure_idx, r.chunk): r.task_key
              for r in L.level_addition_tasks(tables, size=25).collect()}
    assert first == second and len(set(first.values())) == len(first)


def test_only_locations_with_one_series_per_type_qualify(spark, sf_small):
    tables = Tables(spark, sf_small)
    chosen = {r.series_id for r in L.level_series(tables.locations, tables.timeseries).collect()}
    delivered = {r.series_id for r in L.level_addition_tasks(tables).select("series_id").distinct().collect()}
    assert delivered <= chosen
    several = (tables.timeseries.where(F.col("observation_type").isin(28, 911))
               .groupBy("location_code", "observation_type").count().where("count > 1")
               .join(tables.timeseries, ["location_code", "observation_type"]).select("series_id").collect())
    assert not {r.series_id for r in several} & delivered


def test_censored_measurements_go_out_only_when_asked(spark, sf_small):
    plain = L.chunk_documents(spark, sf_small)
    kept = L.chunk_documents(spark, sf_small, keep_censored=True)
    plain_pairs = plain.select(F.explode("pairs").alias("p"))
    kept_pairs = kept.select(F.explode("pairs").alias("p"))
    assert plain_pairs.where("p.value IS NULL").count() == 0
    censored = kept_pairs.where("p.value IS NULL").collect()
    assert censored and all(r.p.censor_reason is not None for r in censored)
    for r in censored:
        if r.p.censor_reason == "onbekend":
            assert r.p.censoring_limitvalue is None
    assert kept_pairs.count() == plain_pairs.count() + len(censored)


def test_large_tables_are_dealt_out_in_parts_of_one_size(spark, monkeypatch):
    monkeypatch.setattr(M, "PART_ROWS", 100)
    kept = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for parts in (kept + 5, 3 * kept):
        rows = spark.range(parts * 100 - 50).select(
            (F.col("id") / 2).cast("long").alias("measurement_id"), F.col("id").cast("string").alias("last_modified"),
            F.lit(None).cast("timestamp_ntz").alias("landed_at"))
        newest = M.current_versions(rows)
        used = newest.select(F.spark_partition_id().alias("part"), "measurement_id")
        assert used.agg(F.count_distinct("measurement_id"), F.count("*")).first()[:] == (parts * 50 - 25,) * 2
        assert used.select("part").distinct().count() > kept
