"""Documents checked against the catalogue of records: every field left out, nulled or of a wrong type."""

import copy
import json

import pytest
from pyspark.sql import functions as F

from peilnet.functions.jsondoc import camel
from peilnet.functions.recordcheck import document_errors
from peilnet.plans import documents as D
from peilnet.plans.runs import run_document_validation
from peilnet.records import RECORDS, document_records, fields
from peilnet.sources.tables import Tables

SAMPLES = {"string": "tekst", "text": 3, "long": "7", "double": 1.5}


def check(spark, rows):
    """Errors as (path, rule) sets of made-up documents, given as (registration type, JSON text)."""
    frame = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "i int, kind string, text string")
    found = frame.repartition(4).withColumn("document", F.try_parse_json("text")).select(
        "i", document_errors("document", "kind").alias("errors")).orderBy("i").collect()
    return [{tuple(e) for e in row.errors} for row in found]


def sample(record):
    """A made-up document in which every field has a value."""
    found = {}
    for field in fields(record):
        values = [sample(field.type) if field.type in RECORDS else SAMPLES[field.type] for _ in range(2)]
        found[camel(field.name)] = values if field.many else values[0]
    return found


def variants(document, record, prefix="", top=None, at=()):
    """Copies of a document with one field changed, and the error that each must give."""
    top = document if top is None else top

    def changed(name, *value):
        copied = copy.deepcopy(top)
        node = copied
        for step in at:
            node = node[step]
        node.pop(name)
        if value:
            node[name] = value[0]
        return copied

    for field in fields(record):
        name, path = camel(field.name), prefix + field.name
        yield changed(name), set() if field.mark in ("?", "=") else {(path, "missing")}
        yield changed(name, None), set() if field.mark in ("?", "~") else {(path, "null")}
        yield changed(name, True), {(path, "type")}
        if field.type in RECORDS:
            inner, steps = (document[name][1], (name, 1)) if field.many else (document[name], (name,))
            yield from variants(inner, field.type, f"{path}{'[1]' if field.many else ''}.", top, at + steps)


def test_every_field_of_every_record(spark):
    assert len(document_records()) == 29
    rows, expected = [], []
    for kind, record in document_records().items():
        good = sample(record)
        for document, errors in [(good, set()), *variants(good, record)]:
            rows.append((kind, json.dumps(document)))
            expected.append(errors)
    for row, found, wanted in zip(rows, check(spark, rows), expected, strict=True):
        assert found == wanted, row


@pytest.mark.parametrize("kind, text, errors", [
    ("GMW_Owner", '{"event_date": "2024-01-01", "owner": "1", "other": null}', set()),
    ("GMW_Owner", '{"eventDate": null, "event_date": "2024-01-01", "owner": 1}', {("event_date", "null"), ("owner", "type")}),
    ("GMW_Insertion", '{}', {(f.name, "missing") for f in fields("GMWInsertion")}),
    ("GLD_StartRegistration", '{"gmwBroId": "GMW1", "tubeNumber": 1.5, "groundwaterMonitoringNets": ["a", 2, null]}',
     {("tube_number", "type"), ("groundwater_monitoring_nets[1]", "type"), ("groundwater_monitoring_nets[2]", "type")}),
    ("GMW_TubeStatus", '{"eventDate": "x", "monitoringTubes": [{"tubeNumber": 2.0, "tubeStatus": "a"}, null]}',
     {("monitoring_tubes[1]", "type")}),
    ("GMW_TubeStatus", '{"eventDate": "x", "monitoringTubes": []}', set()),
    ("GLD_Closure", "no json", {("document", "type")}), ("GLD_Closure", None, {("document", "type")}),
    ("GLD_Closure", "[]", {("document", "type")}), ("Other", "{}", {("registration_type", "enum")}),
    (None, "{}", {("registration_type", "enum")})])
def test_documents_by_hand(spark, kind, text, errors):
    assert check(spark, [(kind, text)]) == [errors]


@pytest.mark.parametrize("build", [D.well_event_documents, D.network_documents, D.water_quality_documents, D.resistance_documents])
def test_built_documents_fit_their_record(spark, sf_small, build):
    built = build(spark, sf_small).withColumn("document", F.try_parse_json("sourcedocument_data"))
    errors = built.select("*", document_errors("document", "registration_type").alias("found"))
    assert errors.count() > 0 and errors.where("valid != (size(found) = 0)").count() == 0


def test_stored_documents_are_split(spark, sf_small, scratch):
    paths = run_document_validation(spark, sf_small, scratch)
    valid, quarantine = (spark.read.parquet(paths[name]) for name in ("valid", "quarantine"))
    assert valid.count() > 0 and quarantine.where("size(errors) > 0").count() == quarantine.count() > 0
    assert valid.count() + quarantine.count() == Tables(spark, sf_small).upload_tasks.count()
