"""Declared schemas of the landed tables. Inputs are always read with these, never inferred."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql.types import StructType

ELECTRODE_DDL = ("struct<electrode_number:bigint,electrode_packing_material:string,"
                 "electrode_status:string,electrode_position:double>")
CABLE_DDL = f"struct<cable_number:bigint,electrodes:array<{ELECTRODE_DDL}>>"

MEASUREMENT_COLUMNS = ["measurement_id", "series_id", "time", "value", "validation_code", "detection_limit",
                       "flag", "comment", "last_modified", "landed_at"]

TABLE_DDL: dict[str, str] = {
    "measurements": (
        "measurement_id bigint, series_id bigint, time string, value double, validation_code string, "
        "detection_limit string, flag int, comment string, last_modified string, landed_at timestamp_ntz"),
    "timeseries": (
        "series_id bigint, code string, uuid string, url string, location_code string, "
        "observation_type int, extra_metadata string"),
    "locations": "code string, uuid string, url string, name string, extra_metadata string, row_ord bigint",
    "wells": (
        "uuid string, bro_id string, row_ord bigint, object_id_accountable_party string, delivery_context string, "
        "construction_standard string, initial_function string, nitg_code string, ground_level_stable string, "
        "well_stability string, owner string, maintenance_responsible_party string, well_head_protector string, "
        "well_construction_date string, delivered_location string, horizontal_positioning_method string, "
        "local_vertical_reference_point string, offset double, vertical_datum string, "
        "ground_level_position double, ground_level_positioning_method string, data_owner string, "
        "updated_at timestamp_ntz"),
    "tubes": (
        "uuid string, gmw_bro_id string, tube_number bigint, tube_type string, artesian_well_cap_present string, "
        "sediment_sump_present string, number_of_geo_ohm_cables bigint, tube_top_diameter bigint, "
        "variable_diameter string, tube_status string, tube_top_position double, "
        "tube_top_positioning_method string, tube_packing_material string, tube_material string, glue string, "
        "screen_length double, screen_protection string, sock_material string, plain_tube_part_length double, "
        f"sediment_sump_length double, geo_ohm_cables array<{CABLE_DDL}>"),
    "well_sheet": (
        "row_ord bigint, putnaam string, kader_aanlevering string, kwaliteitsnorminrichting string, "
        "initiele_functie string, maaiveld_stabiel string, putstabiliteit string, beschermconstructie string, "
        "methode_coordinatenbepaling string, methode_maaiveldpositiebepaling string, inrichtingsdatum string, "
        "x_coordinaat_rd double, y_coordinaat_rd double, maaiveldpositie_m_nap double, filternummer bigint, "
        "buis_type string, drukdop string, voorzien_van_zandvang string, variabele_diameter string, "
        "buis_status string, methode_positiebepaling_bovenkantbuis string, aanvulmateriaal_buis string, "
        "materiaal_peilbuis string, lijm string, kousmateriaal string, diameter_bovenkantbuis_mm bigint, "
        "positie_bovenkantbuis_m_nap double, filterlengte_m double, lengte_stijgbuisdeel_m double, "
        "zandvanglengte_m double"),
    "upload_tasks": (
        "uuid string, bro_domain string, project_number string, registration_type string, request_type string, "
        "status string, log string, progress double, bro_id string, bro_errors string, bro_delivery_url string, "
        "metadata string, sourcedocument_data string, created_at timestamp_ntz, updated_at timestamp_ntz, "
        "data_owner string"),
    "task_history": "uuid string, task_key string, status string, bro_id string, observed_at timestamp_ntz",
    "observations": (
        "gld_bro_id string, observation_id string, observation_type string, begin_position string, "
        "end_position string"),
    "move_sheet": "internal_id string, gmw string, old_date string, new_date string",
    "duplicate_sheet": "broId string",
    "start_sheet": (
        "objectIdAccountableParty string, gmwBroId string, tubeNumber bigint, deliveryAccountableParty bigint, "
        "groundwaterMonitoringNets string, projectNumber bigint"),
    "outbox": (
        "task_key string, step int, bro_domain string, project_number string, registration_type string, "
        "request_type string, metadata string, sourcedocument_data string, written_at timestamp_ntz"),
    "delivery_members": (
        "task_key string, measurement_id bigint, last_modified string, procedure_idx int"),
    "well_events": (
        "event_id bigint, line bigint, event_type string, gmw_bro_id string, event_date string, "
        "well_stability string, ground_level_stable string, ground_level_position double, "
        "ground_level_positioning_method string, owner string, maintenance_responsible_party string, "
        "well_head_protector string, tube_number bigint, tube_status string, tube_top_position double, "
        "tube_top_positioning_method string, tube_top_diameter bigint, variable_diameter string, "
        "tube_material string, glue string, plain_tube_part_length double, inserted_part_length double, "
        "inserted_part_diameter bigint, inserted_part_material string, electrode_number bigint, "
        "electrode_packing_material string, electrode_status string, electrode_position double"),
    "registry_records": (
        "record_id bigint, line bigint, record_type string, object_id_accountable_party string, "
        "groundwater_monitoring_nets array<string>, gmw_bro_id string, tube_number bigint, gmn_bro_id string, "
        "event_date string, year_month string, year string, void_reason string, name string, delivery_context "
        "string, monitoring_purpose string, groundwater_aspect string, measuring_point_code string, "
        "quality_control_method string, sampling_date_time string, sampling_operator string, "
        "sampling_standard string, pump_type string, primary_colour string, secondary_colour string, "
        "colour_strength string, abnormality_in_cooling string, abnormality_in_device string, "
        "polluted_by_engine string, filter_aerated string, ground_water_level_dropped_too_much string, "
        "abnormal_filter string, sample_aerated string, hose_reused string, temperature_difficult_to_measure "
        "string, responsible_laboratory_kvk string, date string, analytical_technique string, "
        "valuation_method string, parameter bigint, unit string, field_measurement_value double, "
        "analysis_measurement_value double, limit_symbol string, reporting_limit string, "
        "quality_control_status string, measurement_configuration_id string, measurement_e1_cable_number "
        "bigint, measurement_e1_electrode_number bigint, measurement_e2_cable_number bigint, "
        "measurement_e2_electrode_number bigint, current_e1_cable_number bigint, current_e1_electrode_number "
        "bigint, current_e2_cable_number bigint, current_e2_electrode_number bigint, "
        "instrument_configuration_id string, relative_position_transmitter_coil string, "
        "relative_position_primary_receiver_coil string, secondary_receiver_coil_available string, "
        "relative_position_secondary_receiver_coil string, coil_frequency_known string, coil_frequency "
        "bigint, instrument_length bigint, measurement_date string, measurement_operator_kvk string, "
        "determination_procedure string, evaluation_procedure string, value double, configuration string, "
        "measurement_evaluation_procedure string, measurement_series_count bigint, measurement_series_values "
        "string, related_instrument_configuration_id string, calculation_operator_kvk string, "
        "calculation_evaluation_procedure string, calculation_count bigint, calculation_values string"),
}


def table_schema(name: str) -> StructType:
    """The declared schema of a landed table."""
    return StructType.fromDDL(TABLE_DDL[name])


@lru_cache(maxsize=None)
def ddl_type(ddl: str) -> StructType:
    """A struct type from its DDL text (parsed by Spark on first use, so importing needs no session)."""
    return StructType.fromDDL(ddl)


# Value lists of the upload model, as the registry defines them.
QUALITY_REGIMES = ["IMBRO", "IMBRO/A"]
CORRECTION_REASONS = ["eigenCorrectie", "bronhouder", "kwaliteitsregime", "inOnderzoek"]
BRO_DOMAINS = ["GMW", "GMN", "GAR", "GLD", "FRD"]
REQUEST_TYPES = ["registration", "replace", "insert", "move", "delete"]
REGISTRATION_TYPES = [
    "GMW_Construction",
    "GMW_ElectrodeStatus",
    "GMW_GroundLevel",
    "GMW_GroundLevelMeasuring",
    "GMW_Insertion",
    "GMW_Lengthening",
    "GMW_Maintainer",
    "GMW_Owner",
    "GMW_Positions",
    "GMW_PositionsMeasuring",
    "GMW_Removal",
    "GMW_Shift",
    "GMW_Shortening",
    "GMW_TubeStatus",
    "GMW_WellHeadProtector",
    "GMN_Startregistration",
    "GMN_MeasuringPoint",
    "GMN_MeasuringPointEndDate",
    "GMN_TubeReference",
    "GMN_Closure",
    "GAR",
    "GLD_StartRegistration",
    "GLD_Addition",
    "GLD_Closure",
]
