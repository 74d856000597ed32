"""Chunk numbering: the bucketed plan equals a brute-force numbering over whole groups, with a hot series."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from peilnet.operators.measurements import assign_chunks, assign_procedures, current_versions, procedure_intervals


def _matched(spark):
    base = dt.datetime(2024, 1, 1)
    rows = []
    mid = 0
    # made-up series: series 1 is hot and dense, series 2 sparse, with repeated times broken by id
    for i in range(900):
        mid += 1
        rows.append((mid, 1, 0, base + dt.timedelta(minutes=7 * i)))
    for i in range(40):
        mid += 1
        rows.append((mid, 2, 0, base + dt.timedelta(days=3 * i)))
        mid += 1
        rows.append((mid, 2, 0, base + dt.timedelta(days=3 * i)))
    rows.append((mid + 1, 3, 1, base))
    return spark.createDataFrame(rows, "measurement_id long, series_id long, procedure_idx int, utc_time timestamp_ntz")


def test_bucketed_numbering_equals_whole_group_numbering(spark):
    matched = _matched(spark)
    whole = Window.partitionBy("series_id", "procedure_idx").orderBy("utc_time", "measurement_id")
    expected = {(r.measurement_id, r.p) for r in matched.select(
        "measurement_id", F.row_number().over(whole).alias("p")).collect()}
    rows = assign_chunks(matched, size=13).select("measurement_id", "position", "chunk").collect()
    assert {(r.measurement_id, r.position) for r in rows} == expected
    assert all(r.chunk == (r.position - 1) // 13 for r in rows)


def test_chunks_keep_every_row_and_respect_the_size(spark):
    got = assign_chunks(_matched(spark), size=100)
    sizes = got.groupBy("series_id", "procedure_idx", "chunk").count().collect()
    assert max(r["count"] for r in sizes) <= 100
    assert sum(r["count"] for r in sizes) == _matched(spark).count()


def test_closed_intervals_match_a_shared_boundary_twice(spark):
    series = spark.createDataFrame([(1, '{"bro": {"procedure": [{"start": "2024-01-01T00:00:00Z", '
                                        '"eind": "2024-04-01T00:00:00Z"}, {"start": "2024-04-01T00:00:00Z", '
                                        '"eind": "None"}]}}'),
                                    (2, '{"bro": {"procedure": {"start": "2024-01-01T00:00:00Z", "eind": null}}}'),
                                    (3, '{"bro": {"procedure": []}}'), (4, '{"bro": {}}')],
                                   "series_id long, extra_metadata string")
    procedures = procedure_intervals(series)
    assert procedures.count() == 3
    m = spark.createDataFrame([(1, 1, dt.datetime(2024, 4, 1)), (2, 1, dt.datetime(2024, 2, 1)),
                               (3, 2, dt.datetime(4000, 1, 1)), (4, 3, dt.datetime(2024, 2, 1))],
                              "measurement_id long, series_id long, utc_time timestamp_ntz")
    got = sorted((r.measurement_id, r.procedure_idx) for r in assign_procedures(m, procedures).collect())
    assert got == [(1, 0), (1, 1), (2, 0), (3, 0)]


def test_current_versions_keep_the_newest(spark):
    rows = [(1, "2024-01-01T00:00:00Z", 1.0, "a"), (1, "2024-01-02T00:00:00Z", 2.0, "b"),
            (1, "2024-01-02T00:00:00Z", 2.0, "b"), (2, "2024-01-01T00:00:00Z", 3.0, "c")]
    df = spark.createDataFrame(rows, "measurement_id long, last_modified string, value double, comment string") \
        .withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
    got = sorted((r.measurement_id, r.value) for r in current_versions(df).collect())
    assert got == [(1, 2.0), (2, 3.0)]


def test_an_old_reading_before_dense_new_ones_is_numbered_by_days(spark):
    # made-up series: one row in 1950, then 2,000 rows within ten days of 2024
    rows = [(0, dt.datetime(1950, 1, 1))] + [(i, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=7 * i)) for i in range(1, 2001)]
    matched = spark.createDataFrame(rows, "measurement_id long, utc_time timestamp_ntz").withColumns(
        {"series_id": F.lit(1).cast("long"), "procedure_idx": F.lit(0)})
    got = assign_chunks(matched, size=700)
    assert sorted((r.measurement_id, r.position, r.chunk) for r in got.collect()) == [
        (i, i + 1, i // 700) for i in range(2001)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "row_number()" in line and "Window [" in line]
    assert windows and all("_day" in line.split("row_number()")[1] for line in windows)
