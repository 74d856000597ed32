"""Deliveries that follow earlier ones: nothing goes out twice, failures and corrections go out again."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from peilnet.plans.dossiers import closure_tasks
from peilnet.plans.levels import level_additions
from peilnet.sources.tables import Tables, read_table


def test_dossiers_of_removed_wells_are_closed_once(spark, sf_small):
    tables = Tables(spark, sf_small)
    # made-up removals: GMW1 twice, GMW2 later, both with dossier D1; D2 is closed already
    events = spark.createDataFrame([("GMW1", "2024-03-01"), ("GMW1", "2024-01-01"), ("GMW2", "2024-02-01"), ("GMW3", None)],
                                   "gmw_bro_id string, event_date string").withColumn("event_type", F.lit("GMW_Removal"))
    named = [("GMW1-001", "D1"), ("GMW2-001", "D1"), ("GMW2-002", "D2"), ("GMW3-001", "D3"), ("GMW1-1", "D4")]
    locations = spark.createDataFrame([(c, f'{{"bro": {{"broid_gld_imbro": "{d}"}}}}') for c, d in named],
                                      "code string, extra_metadata string")
    stored = tables.upload_tasks.limit(1).withColumns({
        "registration_type": F.lit("GLD_Closure"), "request_type": F.lit("registration"), "status": F.lit("COMPLETED"),
        "metadata": F.lit('{"broId": "D2"}')})
    due = closure_tasks(tables.replaced(well_events=events, locations=locations, upload_tasks=stored)).collect()
    assert [(r.gld_bro_id, r.gmw_bro_id, r.event_date, r.sourcedocument_data) for r in due] == [
        ("D1", "GMW2", "2024-02-01", '{"eventDate":"2024-02-01"}')]
