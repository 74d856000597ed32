"""Dossier jobs on sheets and tasks made up for the tests."""

import json

from pyspark.sql import functions as F

from peilnet.plans import dossiers as D
from peilnet.schemas import table_schema
from peilnet.sources.tables import Tables


def fake_tables(spark, **frames):
    """Tables served from frames built in the test."""
    return Tables(spark, "unused").replaced(**frames)


def test_duplicate_pairs_from_list_cells(spark):
    cells = ["['T1', 'C1', 'C2']", '["T2", "C3"]', "['T3']", "('T4', 'C4')", "None", "['T5', 'C5',]", "T6, C6",
             None, "['T1', 'C1', 'C2']"]
    sheet = spark.createDataFrame([(c,) for c in cells], table_schema("duplicate_sheet"))
    got = sorted(tuple(r) for r in D.pairs_of(sheet).select("target_id", "current_id", "position").collect())
    assert got == [("T1", "C1", 1), ("T1", "C1", 1), ("T1", "C2", 2), ("T1", "C2", 2), ("T2", "C3", 1)]


def _task(uuid, bro_id, metadata, status="COMPLETED", rtype="GLD_Addition"):
    return (uuid, "GLD", "1", rtype, "registration", status, "", 100.0, bro_id, None, None, metadata, '{"x": 1}',
            None, None, "o")


def test_merge_emits_a_delete_then_a_registration_per_task(spark):
    sheet = spark.createDataFrame([("['GLDT', 'GLDC', 'GLDN']",)], table_schema("duplicate_sheet"))
    observations = spark.createDataFrame([("GLDC", "o1", "t", "b", "e"), ("GLDC", "o1", "t", "b", "e")],
                                         table_schema("observations"))
    meta = '{"requestReference": "GLDC: IMBRO GLD_Addition", "qualityRegime": "IMBRO", "broId": "GLDC"}'
    tasks = spark.createDataFrame([_task("u1", "GLDC", meta), _task("u2", "GLDC", meta, status="FAILED"),
                                   _task("u3", "GLDN", meta)], table_schema("upload_tasks"))
    merged = D.merge_tasks(fake_tables(spark, duplicate_sheet=sheet, observations=observations, upload_tasks=tasks))
    rows = sorted(merged.collect(), key=lambda r: (r.source_uuid, r.step))
    assert [(r.source_uuid, r.step, r.request_type) for r in rows] == [
        ("u1", 1, "delete"), ("u1", 2, "registration"), ("u2", 1, "delete"), ("u2", 2, "registration")]
    first, second = json.loads(rows[0].metadata), json.loads(rows[1].metadata)
    assert first["correctionReason"] == "eigenCorrectie" and first["broId"] == "GLDC"
    assert "correctionReason" not in second and second["broId"] == "GLDT"
    assert second["requestReference"] == "GLDT: IMBRO GLD_Addition"
    assert all(r.status == "PENDING" and r.bro_id == "" for r in rows)
    listed = [r.broId for r in D.delete_list(fake_tables(spark, duplicate_sheet=sheet)).collect()]
    assert listed == ["GLDC", "GLDN"]


def test_dossier_starts_choose_an_action_per_row(spark):
    sheet = spark.createDataFrame([("A", "GMW1", 1, 1, "['N1']", 7), ("B", "GMW1", 2, 1, "[]", 7),
                                   ("C", "GMW1", 3, 1, "['N2']", 7), ("D", None, None, 1, "['N3']", 7)],
                                  table_schema("start_sheet"))
    tasks = spark.createDataFrame([
        _task("s1", "GLD9", "{}", rtype="GLD_StartRegistration"),
        _task("s2", "GLD5", "{}", rtype="GLD_StartRegistration")], table_schema("upload_tasks"))
    tasks = tasks.withColumn("sourcedocument_data", F.lit('{"object_id_accountable_party": "C"}'))
    planned = {r.objectIdAccountableParty: r for r in D.start_plan(
        fake_tables(spark, start_sheet=sheet, upload_tasks=tasks)).collect()}
    assert planned["A"].action == "new" and planned["B"].action == "no_nets"
    assert planned["C"].action == "registered" and planned["C"].broId == "GLD5"
    new = D.start_tasks(D.start_plan(fake_tables(spark, start_sheet=sheet, upload_tasks=tasks))).collect()
    assert [json.loads(r.sourcedocument_data)["objectIdAccountableParty"] for r in new] == ["A"]


def test_backfill_patches_only_locations_with_a_bro_object(spark, sf_small):
    for r in D.backfill_dossier_ids(spark, sf_small).collect():
        meta = json.loads(r.extra_metadata)
        assert meta["bro"][r.id_key] == r.gld_bro_id
    for r in D.backfill_location_gld_ids(spark, sf_small).collect():
        assert json.loads(r.extra_metadata)["bro"]["broid_gld_imbro"] == r.gld_bro_id


def test_closure_documents(spark):
    rows = spark.createDataFrame([("GLD1", "2024-05-01"), ("GLD2", None)], "gld_bro_id string, event_date string")
    got = {r.gld_bro_id: r for r in D.closure_documents(rows).collect()}
    assert json.loads(got["GLD1"].sourcedocument_data) == {"eventDate": "2024-05-01"} and got["GLD1"].errors == []
    assert [(e.path, e.rule) for e in got["GLD2"].errors] == [("event_date", "required")]
