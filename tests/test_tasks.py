"""Task jobs on stored tasks made up for the tests: repairs, change sets, JSON patches, conformance."""

import json

from pyspark.sql import functions as F

from peilnet.functions.jsondoc import patch_document
from peilnet.plans import tasks as T
from peilnet.schemas import REGISTRATION_TYPES
from peilnet.sources.snapshots import DELETE, PATCH, UPSERT, apply_changes, change_set
from peilnet.sources.tables import read_table

TASK_DDL = ("uuid string, bro_domain string, project_number string, registration_type string, request_type string, "
            "status string, log string, progress double, bro_id string, bro_errors string, bro_delivery_url string, "
            "metadata string, sourcedocument_data string")


def _task(uuid, status="FAILED", errors=None, metadata='{"requestReference": "r", "qualityRegime": "IMBRO"}',
          doc='{"eventDate": "2020-01-01", "extra": {"k": [1, null]}}', rtype="GMW_Shift", log="x"):
    return (uuid, "GMW", "1", rtype, "registration", status, log, 50.0, None, errors, None, metadata, doc)


# Registry error texts below are made up for the test.
ORDER = "Het event mag niet voor de laatst geregistreerde gebeurtenis liggen (laatste: 2024-05-23)."
DATE = "De gebeurtenisdatum 2024-10-03 moet liggen na of op de inrichtingsdatum 2022-05-27 van de put."
DATE_ONE = "Datum 2025-10-16: de gebeurtenis moet liggen na of op de inrichtingsdatum."
DUP = "Dit brondocument is al eerder via het bronhouderportaal aangeleverd aan de BRO"


def test_repair_rules_fire_independently(spark):
    rows = [_task("a", errors=ORDER), _task("b", errors=DATE), _task("c", errors=DATE_ONE),
            _task("d", errors=f"['{ORDER}', '{DUP}']"), _task("e", errors=None), _task("f", status="COMPLETED",
                                                                                    errors=DUP)]
    repaired = {r.uuid: r for r in T.repaired_tasks(spark.createDataFrame(rows, TASK_DDL)).collect()}
    assert set(repaired) == {"a", "b", "d"}
    assert repaired["a"].rules == ["order"] and repaired["a"].request_type == "insert"
    assert json.loads(repaired["a"].metadata)["correctionReason"] == "eigenCorrectie"
    assert repaired["b"].rules == ["date"] and repaired["b"].event_date == "2022-05-27"
    assert json.loads(repaired["b"].sourcedocument_data)["extra"] == {"k": [1, None]}
    assert repaired["d"].rules == ["order", "duplicate"]
    assert (repaired["d"].status, repaired["d"].progress, repaired["d"].log) == ("COMPLETED", 100.0, "")


def test_change_sets_apply_in_order_and_twice_is_the_same(spark):
    table = spark.createDataFrame([("a", "PENDING", 1.0), ("b", "FAILED", 2.0), ("c", "DONE", 3.0)],
                                  "uuid string, status string, progress double")
    cols = ["status", "progress"]
    patch = change_set(spark.createDataFrame([("a", "PROCESSING")], "uuid string, status string"), "uuid", PATCH,
                       1, cols, ["status"])
    delete = change_set(spark.createDataFrame([("b",)], "uuid string"), "uuid", DELETE, 2, cols)
    upsert = change_set(spark.createDataFrame([("d", "NEW", 9.0), ("a", "RESET", 0.0)],
                                              "uuid string, status string, progress double"), "uuid", UPSERT, 3, cols)
    late_patch = change_set(spark.createDataFrame([("a", 5.0)], "uuid string, progress double"), "uuid", PATCH, 4,
                            cols, ["progress"])
    changes = patch.unionByName(delete).unionByName(upsert).unionByName(late_patch)
    once = apply_changes(table, changes, "uuid")
    expected = {("a", "RESET", 5.0), ("c", "DONE", 3.0), ("d", "NEW", 9.0)}
    assert {tuple(r) for r in once.collect()} == expected
    assert {tuple(r) for r in apply_changes(once, changes, "uuid").collect()} == expected


def test_patch_document_sets_nested_keys_and_keeps_the_rest(spark):
    doc = '{"a": 1, "b": null, "c": {"d": [1, 2.5, "x"], "e": "keep"}, "z": "drop"}'
    df = spark.createDataFrame([(doc,), ("[1, 2]",)], "doc string")
    out = df.select(patch_document("doc", {"c.new": "v", "n.m": 3, "a": F.lit("one")}, ["z", "c.e"]).alias("p"))
    first, second = [r.p for r in out.collect()]
    assert json.loads(first) == {"a": "one", "b": None, "c": {"d": [1, 2.5, "x"], "new": "v"}, "n": {"m": 3}}
    assert second is None


def test_conform_reads_either_spelling_and_coerces(spark):
    docs = ['{"objectIdAccountableParty": "A", "object_id_accountable_party": "B", "gmwBroId": "G", '
            '"tubeNumber": "3", "groundwaterMonitoringNets": ["N1"], "junk": 1}',
            '{"object_id_accountable_party": "C", "gmw_bro_id": "H", "tube_number": 2.0, '
            '"groundwater_monitoring_nets": ["N", 1]}',
            '{"objectIdAccountableParty": null, "object_id_accountable_party": "D", "tubeNumber": 2.5, '
            '"groundwaterMonitoringNets": []}']
    rows = [_task(str(i), doc=d, rtype="GLD_StartRegistration") for i, d in enumerate(docs)]
    got = {r.uuid: tuple(r)[1:] for r in T.conform_start_registrations(spark.createDataFrame(rows, TASK_DDL)).collect()}
    assert got == {"0": ("A", "G", 3, ["N1"]), "1": ("C", "H", 2, None), "2": (None, None, None, [])}


def test_addition_defaults_are_stable_and_distinct(spark, sf_small):
    first = {r.uuid: r for r in T.addition_defaults(spark, sf_small).collect()}
    second = {r.uuid: r for r in T.addition_defaults(spark, sf_small).collect()}
    assert first == second
    ids = [getattr(r, f) for r in first.values()
           for f in ("observation_id", "observation_process_id", "measurement_timeseries_id")]
    assert len(ids) == len(set(ids))
    for r in first.values():
        if r.observation_type == "controlemeting":
            assert r.validation_status is None


def test_wire_payload_has_exactly_the_envelope_keys(spark, sf_small):
    for row in T.upload_tasks_json(spark, sf_small).collect():
        payload = json.loads(row.payload)
        assert set(payload) == {"bro_domain", "project_number", "registration_type", "request_type",
                                "sourcedocument_data", "metadata"}
        assert set(payload["metadata"]) == {"requestReference", "deliveryAccountableParty", "qualityRegime",
                                            "broId", "correctionReason"}


def test_stored_documents_survive_the_wire_form(spark, sf_small):
    stored = {r.uuid: r.sourcedocument_data for r in read_table(spark, sf_small, "upload_tasks").collect()}
    for row in T.upload_tasks_json(spark, sf_small).collect():
        assert json.loads(row.payload)["sourcedocument_data"] == json.loads(stored[row.uuid])


def test_stuck_tasks_respect_the_reference_moment(spark, sf_small):
    import datetime as dt
    moment = dt.datetime(2024, 1, 1)
    got = T.stuck_tasks(spark, sf_small, as_of=moment).collect()
    assert all(r.updated_at < moment and r.status in ("PENDING", "PROCESSING") for r in got)
    assert all(r.age_seconds > 45 for r in got)


def test_envelope_validation_flags_unknown_values(spark):
    rows = [_task("ok"), ("bad", "INVALID", "1", "FRD_StartRegistration", "upsert", "PENDING", "", 0.0, None, None,
                          None, '{"qualityRegime": "IMBRO/B", "correctionReason": "eigenCorrectie"}', "{}")]
    df = spark.createDataFrame(rows, TASK_DDL)
    got = {r.uuid: [(e.path, e.rule) for e in r.errors] for r in
           df.select("uuid", T.envelope_errors(df).alias("errors")).collect()}
    assert got["ok"] == []
    assert got["bad"] == [("bro_domain", "enum"), ("metadata.quality_regime", "enum"),
                          ("metadata.request_reference", "required"), ("registration_type", "enum"),
                          ("request_type", "enum")]


def test_stored_tasks_of_an_unknown_registration_type_are_invalid(spark, sf_mid):
    checked = T.task_validation(spark, sf_mid)
    for r in checked.collect():
        paths = {(e.path, e.rule) for e in r.errors}
        known = r.registration_type in REGISTRATION_TYPES
        assert (("registration_type", "enum") in paths) == (r.registration_type is not None and not known)
        assert r.valid == (len(r.errors) == 0)
