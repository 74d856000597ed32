"""Property tests: column functions and chunk numbering against plain Python statements of the same rules."""

import datetime as dt
from zoneinfo import ZoneInfo

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from peilnet.functions.timetext import local_time_text
from peilnet.operators.measurements import assign_chunks


def _status(flag):
    if flag is None:
        return "nogNietBeoordeeld"
    for name, bound in (("goedgekeurd", 2), ("onbeslist", 5), ("afgekeurd", 8), ("nogNietBeoordeeld", 100),
                        ("onbekend", 200)):
        if flag < bound:
            return name
    return "Invalid value"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2040, 12, 31)),
                min_size=1, max_size=200))
def test_local_time_text_matches_zoneinfo(spark, moments):
    moments = [m.replace(microsecond=0) for m in moments]
    df = spark.createDataFrame([(i, m) for i, m in enumerate(moments)], "i int, u timestamp_ntz")
    got = [r.t for r in df.orderBy("i").select(local_time_text("u").alias("t")).collect()]
    expected = []
    for m in moments:
        text = m.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo("Europe/Amsterdam")).strftime("%Y-%m-%dT%H:%M:%S%z")
        expected.append(text[:22] + ":" + text[22:])
    assert got == expected


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 1), st.integers(0, 5000)), min_size=1, max_size=300),
       st.integers(1, 40))
def test_chunk_numbering_matches_whole_group_numbering(spark, rows, size):
    base = dt.datetime(2024, 1, 1)
    data = [(i, s, p, base + dt.timedelta(minutes=m)) for i, (s, p, m) in enumerate(rows)]
    df = spark.createDataFrame(data, "measurement_id long, series_id long, procedure_idx int, utc_time timestamp_ntz")
    whole = Window.partitionBy("series_id", "procedure_idx").orderBy("utc_time", "measurement_id")
    expected = {(r.measurement_id, r.p, (r.p - 1) // size)
                for r in df.select("measurement_id", F.row_number().over(whole).alias("p")).collect()}
    got = {(r.measurement_id, r.position, r.chunk)
           for r in assign_chunks(df, size=size).collect()}
    assert got == expected


_change = st.tuples(st.sampled_from(["upsert", "patch_a", "patch_b", "delete"]), st.integers(0, 5),
                    st.integers(0, 9), st.integers(0, 9))


@settings(max_examples=4, deadline=None)
@given(st.dictionaries(st.integers(0, 5), st.tuples(st.integers(0, 9), st.integers(0, 9)), max_size=6),
       st.lists(_change, max_size=25))
def test_change_sets_match_a_sequential_fold(spark, table, changes):
    from peilnet.sources.snapshots import DELETE, PATCH, UPSERT, change_set
    from peilnet.sources.snapshots import apply_changes as apply
    state = {k: list(v) for k, v in table.items()}
    for kind, key, a, b in changes:
        if kind == "upsert":
            state[key] = [a, b]
        elif kind == "delete":
            state.pop(key, None)
        elif key in state:
            state[key][0 if kind == "patch_a" else 1] = a if kind == "patch_a" else b
    base = spark.createDataFrame([(k, a, b) for k, (a, b) in table.items()], "k int, a int, b int")
    parts = []
    for seq, (kind, key, a, b) in enumerate(changes):
        row = spark.createDataFrame([(key, a, b)], "k int, a int, b int")
        if kind == "upsert":
            parts.append(change_set(row, "k", UPSERT, seq, ["a", "b"]))
        elif kind == "delete":
            parts.append(change_set(row.select("k"), "k", DELETE, seq, ["a", "b"]))
        else:
            parts.append(change_set(row, "k", PATCH, seq, ["a", "b"], ["a" if kind == "patch_a" else "b"]))
    if not parts:
        return
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    got = {r.k: [r.a, r.b] for r in apply(base, merged, "k").collect()}
    assert got == state


_json_value = st.recursive(
    st.one_of(st.none(), st.booleans(), st.integers(-1000, 1000), st.text("abcxyz", max_size=5)),
    lambda children: st.one_of(st.lists(children, max_size=3),
                               st.dictionaries(st.sampled_from(["a", "b", "c", "d"]), children, max_size=3)),
    max_leaves=8)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.dictionaries(st.sampled_from(["a", "b", "c", "d"]), _json_value, max_size=4), min_size=1,
                max_size=20))
def test_json_patches_match_dictionary_edits(spark, docs):
    import json as _json

    from peilnet.functions.jsondoc import patch_document
    sets = {"a": "set", "c.n": 7}
    removes = ["b"]
    expected = []
    for doc in docs:
        edited = {k: v for k, v in doc.items() if k not in ("a", "b")}
        edited["a"] = "set"
        child = doc.get("c")
        child = dict(child) if isinstance(child, dict) else {}
        child["n"] = 7
        edited["c"] = child
        expected.append(edited)
    df = spark.createDataFrame([(i, _json.dumps(d)) for i, d in enumerate(docs)], "i int, doc string")
    got = [_json.loads(r.p) for r in df.orderBy("i").select(patch_document("doc", sets, removes).alias("p")).collect()]
    assert got == expected
