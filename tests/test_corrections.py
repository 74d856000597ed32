"""Corrections after delivery, and wells brought up to date by their events."""

import json

from pyspark.sql import functions as F
from peilnet.plans.corrections import current_well_state, events_of_unknown_wells
from peilnet.plans.runs import run_current_wells, run_replacements
from peilnet.sources.tables import Tables, read_table


def test_the_latest_value_of_each_field_counts(spark, sf_small, scratch):
    for name in ("wells", "tubes"):
        read_table(spark, sf_small, name).write.parquet(f"{scratch}/{name}.parquet")
    well, tube = spark.read.parquet(f"{scratch}/tubes.parquet").join(
        read_table(spark, sf_small, "wells").select(F.col("bro_id").alias("gmw_bro_id")), "gmw_bro_id").select(
        "gmw_bro_id", "tube_number").first()
    # made-up events: a later null, a later event without a date, one after the date asked for, a tie on the date
    events = [(1, 1, "GMW_Owner", well, "2024-01-01", "A", None, None), (2, 1, "GMW_Owner", well, "2024-02-01", None, None, None),
              (3, 1, "GMW_Owner", well, None, "B", None, None), (4, 1, "GMW_Owner", well, "2026-01-01", "C", None, None),
              (5, 1, "GMW_TubeStatus", well, "2024-01-05", None, tube, "eerst"), (6, 2, "GMW_TubeStatus", well, "2024-01-05", None, tube, "dan"),
              (6, 1, "GMW_TubeStatus", well, "2024-01-05", None, tube, "tussen"), (7, 1, "GMW_Removal", well, None, None, None, None),
              (8, 1, "GMW_Owner", "GMW-unknown", "2024-01-01", "D", None, None)]
    made = spark.createDataFrame(events * 2, "event_id long, line long, event_type string, gmw_bro_id string, event_date string, "
                                             "owner string, tube_number long, tube_status string")
    landed = read_table(spark, sf_small, "well_events").limit(0).unionByName(made, allowMissingColumns=True)
    landed.write.parquet(f"{scratch}/well_events.parquet")
    state = {(r.gmw_bro_id, r.tube_number): r for r in current_well_state(spark, scratch).collect()}
    found = state.pop((well, tube))
    assert (found.owner, found.tube_status, found.removed, found.last_event) == ("A", "dan", False, "2024-02-01")
    registered = {r.uuid: r.tube_status for r in read_table(spark, sf_small, "tubes").collect()}
    assert all(r.tube_status == registered[r.uuid] for r in state.values())
    assert {r.owner for r in current_well_state(spark, scratch, "2026-06-01").where(F.col("gmw_bro_id") == well).collect()} == {"C"}
    assert [r.event_id for r in events_of_unknown_wells(Tables(spark, scratch)).collect()] == [8]
    paths = run_current_wells(spark, scratch, f"{scratch}/out")
    assert spark.read.parquet(paths["state"]).count() == len(state) + 1 and spark.read.parquet(paths["quarantine"]).count() == 1
