"""Document builders: each type's wire form, nesting order, defaults and validation."""

import json

from pyspark.sql import functions as F

from peilnet.operators import documents as D
from peilnet.plans import documents as P
from peilnet.schemas import ELECTRODE_DDL


def test_well_events_nest_tubes_apply_defaults_and_validate(spark):
    key = "gmw_bro_id string, registration_type string, event_date string"
    events = spark.createDataFrame([("W", "GMW_GroundLevel", "2024-01-01", 1.5, "m", None),
                                    ("W", "GMW_Lengthening", "2024-01-02", None, None, "kap"),
                                    ("W", "GMW_Owner", "2024-01-03", None, None, None),
                                    ("W", "GMW_ElectrodeStatus", "2024-01-04", None, None, None)],
                                   f"{key}, ground_level_position double, ground_level_positioning_method string, "
                                   "well_head_protector string")
    tubes = spark.createDataFrame([("W", "GMW_Lengthening", "2024-01-02", 2, 3.0, "m", 1.0),
                                   ("W", "GMW_Lengthening", "2024-01-02", 1, 3.5, "m", None)],
                                  f"{key}, tube_number bigint, tube_top_position double, "
                                  "tube_top_positioning_method string, plain_tube_part_length double")
    electrodes = spark.createDataFrame([("W", "GMW_ElectrodeStatus", "2024-01-04", 1, "zand", "ok", 0.5)],
                                       f"{key}, electrode_number bigint, electrode_packing_material string, "
                                       "electrode_status string, electrode_position double")
    docs = {r.registration_type: r for r in D.well_event_documents(events, tubes, electrodes).collect()}
    ground = json.loads(docs["GMW_GroundLevel"].sourcedocument_data)
    assert ground == {"eventDate": "2024-01-01", "wellStability": "stabielNAP", "groundLevelStable": "nee",
                      "groundLevelPosition": 1.5, "groundLevelPositioningMethod": "m"}
    lengthening = json.loads(docs["GMW_Lengthening"].sourcedocument_data)
    assert [t["tubeNumber"] for t in lengthening["monitoringTubes"]] == [1, 2]
    assert all(t["variableDiameter"] == "ja" for t in lengthening["monitoringTubes"])
    assert [(e.path, e.rule) for e in docs["GMW_Lengthening"].errors] == [
        ("monitoring_tubes[0].plain_tube_part_length", "required")]
    assert [(e.path, e.rule) for e in docs["GMW_Owner"].errors] == [("owner", "required")]
    assert docs["GMW_ElectrodeStatus"].errors == []


def test_four_electrode_configurations(spark):
    cables = [(1, [(n, "z", "ok", None) for n in (4, 1, 3, 2, 5)]), (2, [(1, "z", "ok", None)]), (3, None)]
    df = spark.createDataFrame([(cables,)], f"c array<struct<cable_number:bigint,electrodes:array<{ELECTRODE_DDL}>>>")
    got = df.select(D.four_electrode_configurations(F.col("c")).alias("x")).first().x
    assert [(g.current_e1_electrode_number, g.measurement_e1_electrode_number, g.measurement_e2_electrode_number,
             g.current_e2_electrode_number) for g in got] == [(1, 2, 3, 4), (2, 3, 4, 5)]


def test_water_quality_nests_three_levels(spark):
    samples = spark.createDataFrame([("s1", "o", "m", None, "GMW1", 1, "2024-01-01T10:00:00", "std", "pomp")],
                                    "sample_id string, object_id_accountable_party string, "
                                    "quality_control_method string, groundwater_monitoring_nets array<string>, "
                                    "gmw_bro_id string, tube_number bigint, sampling_date_time string, "
                                    "sampling_standard string, pump_type string")
    fm = spark.createDataFrame([("s1", 2, "C", 10.5, "ok"), ("s1", 1, "pH", 7.0, "ok")],
                               "sample_id string, parameter bigint, unit string, field_measurement_value double, "
                               "quality_control_status string")
    an = spark.createDataFrame([("s1", "K1", "2024-01-02", "t", "v", "Fe", "mg", 1.0, None, None, "ok"),
                                ("s1", "K1", "2024-01-02", "t", "v", "Cl", "mg", 2.0, "<", "0.1", "ok"),
                                ("s1", "K2", "2024-01-03", "t", "v", "Na", "mg", 3.0, None, None, "ok")],
                               "sample_id string, responsible_laboratory_kvk string, analysis_date string, "
                               "analytical_technique string, valuation_method string, parameter string, unit string, "
                               "analysis_measurement_value double, limit_symbol string, reporting_limit string, "
                               "quality_control_status string")
    doc = json.loads(D.water_quality_documents(samples, fm, an).first().sourcedocument_data)
    assert [m["parameter"] for m in doc["fieldResearch"]["fieldMeasurements"]] == [1, 2]
    labs = doc["laboratoryAnalyses"]
    assert [lab["responsibleLaboratoryKvk"] for lab in labs] == ["K1", "K2"]
    assert [a["parameter"] for a in labs[0]["analysisProcesses"][0]["analyses"]] == ["Cl", "Fe"]


def test_registered_document_jobs_run(spark, sf_small):
    for job in (P.well_event_documents, P.network_documents, P.water_quality_documents, P.resistance_documents):
        rows = job(spark, sf_small).collect()
        assert rows and all(json.loads(r.sourcedocument_data) is not None for r in rows)
        assert all(r.valid == (len(r.errors) == 0) for r in rows)


def test_network_events_and_empty_incomplete_dates(spark):
    events = spark.createDataFrame([("N1", "GMN_MeasuringPointEndDate", None, "", "2024", "P1", "GMW1", 1, None),
                                    ("N1", "GMN_Closure", None, None, None, None, None, None, "2025-01-01"),
                                    ("N1", "GMN_TubeReference", "2024-02-02", None, None, "P1", None, 1, None)],
                                   "network_id string, registration_type string, event_date string, year_month string, "
                                   "year string, measuring_point_code string, bro_id string, tube_number bigint, "
                                   "end_date_monitoring string")
    docs = {r.registration_type: r for r in D.network_event_documents(events).collect()}
    end = json.loads(docs["GMN_MeasuringPointEndDate"].sourcedocument_data)
    assert end["yearMonth"] is None and end["year"] == "2024" and docs["GMN_MeasuringPointEndDate"].errors == []
    assert json.loads(docs["GMN_Closure"].sourcedocument_data) == {"endDateMonitoring": "2025-01-01"}
    assert [(e.path, e.rule) for e in docs["GMN_TubeReference"].errors] == [("bro_id", "required")]
