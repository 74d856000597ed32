"""Column functions on small rows built here, including the odd ones."""

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F
from peilnet.functions.text import all_dates, date_part, decimal_text, quoted_list, tube_code
from peilnet.functions.timetext import local_time_text, seconds_between, strict_utc


def test_strict_utc_accepts_only_the_exact_form(spark):
    texts = ["2024-03-31T01:00:00Z", "2024-03-31T01:00:00.000Z", "2024-03-31 01:00:00", "2024-02-30T00:00:00Z",
             "", None, "2024-3-31T01:00:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_utc("t")).collect()]
    assert got == [dt.datetime(2024, 3, 31, 1, 0), None, None, None, None, None, None]


def _expected_local(moment: dt.datetime) -> str:
    local = moment.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo("Europe/Amsterdam"))
    text = local.strftime("%Y-%m-%dT%H:%M:%S%z")
    return text[:22] + ":" + text[22:]


def test_local_time_matches_zoneinfo_across_clock_changes_and_session_zones(spark):
    start = dt.datetime(2024, 3, 30, 22, 0)
    moments = [start + dt.timedelta(minutes=30 * i) for i in range(12)]
    autumn = dt.datetime(2024, 10, 26, 22, 0)
    moments += [autumn + dt.timedelta(minutes=30 * i) for i in range(12)]
    df = spark.createDataFrame([(m,) for m in moments], "u timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "Europe/Amsterdam", "America/New_York"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r[0] for r in df.select(local_time_text("u")).collect()]
            assert got == [_expected_local(m) for m in moments], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_october_hour_repeats_with_two_offsets(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 10, 27, 0, 30),), (dt.datetime(2024, 10, 27, 1, 30),)],
                               "u timestamp_ntz")
    got = [r[0] for r in df.orderBy("u").select(local_time_text("u")).collect()]
    assert got == ["2024-10-27T02:30:00+02:00", "2024-10-27T02:30:00+01:00"]


def test_quoted_lists(spark):
    cases = {"['a', 'b']": ["a", "b"], '["a", \'b\']': ["a", "b"], "[ 'a' , 'b' ]": ["a", "b"], "[]": [],
             "['a']": ["a"], "('a', 'b')": None, "None": None, "['a', 'b',]": None, "'a', 'b'": None,
             "['a' 'b']": None, "[1, 2]": None}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.v for r in df.select("t", quoted_list("t").alias("v")).collect()}
    assert got == {**cases, None: None}


def test_text_helpers(spark):
    df = spark.createDataFrame([("GMW000000000001", 7, 92993.3, "a 2024-01-02 b 2023-12-31 c 2024-01-02",
                                 "2021-03-15 00:00:00")], "g string, t bigint, x double, e string, d string")
    row = df.select(tube_code("g", "t"), decimal_text("x"), decimal_text(F.lit(5.0)), all_dates("e"),
                    date_part("d"), date_part(F.lit("2021-03-15T10:00:00"))).first()
    assert list(row) == ["GMW000000000001-007", "92993.3", "5.0", ["2024-01-02", "2023-12-31", "2024-01-02"],
                         "2021-03-15", "2021-03-15"]
    nulls = df.select(tube_code(F.lit(None).cast("string"), "t")).first()[0]
    assert nulls is None


def test_seconds_between_floors(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 9, 59, 58, 500000), dt.datetime(2024, 1, 2, 10, 0, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(seconds_between("a", "b")).first()[0] == 86401


def test_conform_reads_either_spelling_at_every_depth(spark):
    from pyspark.sql.types import StructType
    from peilnet.functions.conform import conform, type_errors
    dtype = StructType.fromDDL("event_date string, well_head_protector string, monitoring_tubes "
                               "array<struct<tube_number:bigint,variable_diameter:string,tube_top_position:double>>")
    docs = ['{"eventDate": "2023-10-01", "monitoringTubes": [{"tubeNumber": 1, "tubeTopPosition": "10.5"}], '
            '"unknown": {"deep": 1}}',
            '{"event_date": "2023-10-02", "eventDate": "2023-10-03", "monitoring_tubes": '
            '[{"tube_number": 2.0, "variable_diameter": "nee"}, {"tube_number": 2.5}]}',
            '{"eventDate": 5, "monitoringTubes": "none"}']
    df = spark.createDataFrame([(d,) for d in docs], "doc string")
    out = df.select(conform("doc", dtype, {"monitoring_tubes[].variable_diameter": "ja"}).alias("c"),
                    type_errors("doc", dtype).alias("e")).collect()
    first, second, third = out
    assert first.c.event_date == "2023-10-01" and first.c.well_head_protector is None
    assert [tuple(t) for t in first.c.monitoring_tubes] == [(1, "ja", 10.5)]
    assert second.c.event_date == "2023-10-03"
    assert [tuple(t) for t in second.c.monitoring_tubes] == [(2, "nee", None), (None, "ja", None)]
    assert [(e.path, e.rule) for e in second.e] == [("monitoring_tubes[1].tube_number", "type")]
    assert third.c.event_date == "5" and third.c.monitoring_tubes is None
    assert [(e.path, e.rule) for e in third.e] == [("monitoring_tubes", "type")]
