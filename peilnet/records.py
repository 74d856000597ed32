"""The documents that the registry takes, field by field.

A field is written as ``name type``, with a mark for what may be left out:

- no mark: the document must hold a value;
- ``?``: the value may be null or absent;
- ``~``: the value may be null, but the field must be there;
- ``=``: the field may be absent, as the registry has a default for it, but not null.

``text`` is a string or a number. ``[X]`` is a list of X. A capital begins the name of another record.
"""

from __future__ import annotations

import re
from typing import NamedTuple

_EVENT = "event_date string"
_GROUND_LEVEL = "ground_level_position double, ground_level_positioning_method string"
_TUBE_TOP = "tube_number long, tube_top_position double, tube_top_positioning_method string"
_MEASURING_POINT = "measuring_point_code string, bro_id string, tube_number long"
_START = "object_id_accountable_party string?, groundwater_monitoring_nets [string]?, gmw_bro_id string, tube_number long"

RECORDS: dict[str, str] = {
    # Monitoring networks
    "MeasuringPoint": _MEASURING_POINT,
    "GMNStartregistration": "object_id_accountable_party string, name string, delivery_context string, monitoring_purpose string, "
                            "groundwater_aspect string, start_date_monitoring string, measuring_points [MeasuringPoint]",
    "GMNMeasuringPoint": f"{_EVENT}, {_MEASURING_POINT}",
    "GMNMeasuringPointEndDate": f"event_date string~, year_month string~, year string~, void_reason string~, {_MEASURING_POINT}",
    "GMNTubeReference": f"{_EVENT}, {_MEASURING_POINT}",
    "GMNClosure": "end_date_monitoring string",
    # Wells
    "Electrode": "electrode_number long, electrode_packing_material string, electrode_status string, electrode_position double~",
    "GeoOhmCable": "cable_number long, electrodes [Electrode]~",
    "MonitoringTube": "tube_number long, tube_type string, artesian_well_cap_present string, sediment_sump_present string, "
                      "number_of_geo_ohm_cables long=, tube_top_diameter long?, variable_diameter string?, tube_status string, "
                      "tube_top_position double, tube_top_positioning_method string, tube_packing_material string, "
                      "tube_material string, glue string, screen_length double, screen_protection string?, sock_material string, "
                      "plain_tube_part_length double, sediment_sump_length double?, geo_ohm_cables [GeoOhmCable]?",
    "GMWConstruction": "object_id_accountable_party string, delivery_context string, construction_standard string, "
                       "initial_function string, nitg_code string, number_of_monitoring_tubes long, ground_level_stable string, "
                       "well_stability string?, owner string?, maintenance_responsible_party string?, well_head_protector string, "
                       "well_construction_date string, delivered_location string, horizontal_positioning_method string, "
                       "local_vertical_reference_point string, offset double, vertical_datum string, "
                       "ground_level_position double?, ground_level_positioning_method string, "
                       "monitoring_tubes [MonitoringTube], date_to_be_corrected string?",
    # Events of a well
    "GMWElectrodeStatus": f"{_EVENT}, electrodes [Electrode]",
    "GMWGroundLevel": f"{_EVENT}, well_stability string=, ground_level_stable string=, {_GROUND_LEVEL}",
    "GMWGroundLevelMeasuring": f"{_EVENT}, {_GROUND_LEVEL}",
    "GMWInsertion": f"{_EVENT}, {_TUBE_TOP}, inserted_part_length double, inserted_part_diameter long, "
                    "inserted_part_material string",
    "TubeLengthening": f"{_TUBE_TOP}, variable_diameter string=, tube_top_diameter long?, tube_material string?, glue string?, "
                       "plain_tube_part_length double",
    "GMWLengthening": f"{_EVENT}, well_head_protector string?, monitoring_tubes [TubeLengthening]",
    "GMWMaintainer": f"{_EVENT}, maintenance_responsible_party string",
    "GMWOwner": f"{_EVENT}, owner string",
    "TubePositions": _TUBE_TOP,
    "GMWPositions": f"{_EVENT}, well_stability string=, ground_level_stable string=, {_GROUND_LEVEL}, "
                    "monitoring_tubes [TubePositions]",
    "GMWPositionsMeasuring": f"{_EVENT}, monitoring_tubes [TubePositions], ground_level_position double?, "
                             "ground_level_positioning_method string?",
    "GMWRemoval": _EVENT,
    "GMWShift": f"{_EVENT}, {_GROUND_LEVEL}",
    "TubeShortening": f"{_TUBE_TOP}, plain_tube_part_length double",
    "GMWShortening": f"{_EVENT}, well_head_protector string?, monitoring_tubes [TubeShortening]",
    "TubeStatus": "tube_number long, tube_status string",
    "GMWTubeStatus": f"{_EVENT}, monitoring_tubes [TubeStatus]",
    "GMWWellHeadProtector": f"{_EVENT}, well_head_protector string",
    # Water quality
    "FieldMeasurement": "parameter long, unit string, field_measurement_value double, quality_control_status string",
    "FieldResearch": "sampling_date_time string, sampling_operator string?, sampling_standard string, pump_type string, "
                     "primary_colour string?, secondary_colour string?, colour_strength string?, abnormality_in_cooling string, "
                     "abnormality_in_device string, polluted_by_engine string, filter_aerated string, "
                     "ground_water_level_dropped_too_much string, abnormal_filter string, sample_aerated string, "
                     "hose_reused string, temperature_difficult_to_measure string, field_measurements [FieldMeasurement]?",
    "Analysis": "parameter text, unit string, analysis_measurement_value double, limit_symbol string?, reporting_limit text?, "
                "quality_control_status string",
    "AnalysisProcess": "date string, analytical_technique string, valuation_method string, analyses [Analysis]",
    "LaboratoryAnalysis": "responsible_laboratory_kvk string?, analysis_processes [AnalysisProcess]=",
    "GAR": "object_id_accountable_party string, quality_control_method string, groundwater_monitoring_nets [string]?, "
           "gmw_bro_id string, tube_number long, field_research FieldResearch, laboratory_analyses [LaboratoryAnalysis]?",
    # Level dossiers
    "GLDStartRegistration": _START,
    "TimeValuePair": "time string, value double?, status_quality_control string=, censor_reason string?, "
                     "censoring_limitvalue double?",
    "GLDAddition": "date string?, observation_id string?, observation_process_id string?, measurement_timeseries_id string?, "
                   "validation_status string?, investigator_kvk string, observation_type string, evaluation_procedure string, "
                   "measurement_instrument_type string, process_reference string, air_pressure_compensation_type string?, "
                   "begin_position string, end_position string, result_time string?, time_value_pairs [TimeValuePair]",
    "GLDClosure": _EVENT,
    # Formation resistance
    "FRDStartRegistration": _START,
    "MeasurementConfiguration": "measurement_configuration_id string, measurement_e1_cable_number long, "
                                "measurement_e1_electrode_number long, measurement_e2_cable_number long, "
                                "measurement_e2_electrode_number long, current_e1_cable_number long, "
                                "current_e1_electrode_number long, current_e2_cable_number long, "
                                "current_e2_electrode_number long",
    "FRDGEMMeasurementConfiguration": "measurement_configurations [MeasurementConfiguration]",
    "FRDEMMInstrumentConfiguration": "instrument_configuration_id string, relative_position_transmitter_coil text, "
                                     "relative_position_primary_receiver_coil text, secondary_receiver_coil_available string, "
                                     "relative_position_secondary_receiver_coil text?, coil_frequency_known string, "
                                     "coil_frequency long?, instrument_length long",
    "FRDEMMMeasurement": "measurement_date string, measurement_operator_kvk string, determination_procedure string, "
                         "measurement_evaluation_procedure string, measurement_series_count long, "
                         "measurement_series_values string, related_instrument_configuration_id string, "
                         "calculation_operator_kvk string, calculation_evaluation_procedure string, calculation_count long, "
                         "calculation_values string",
    "GemMeasurement": "value double, unit string, configuration string",
    "CalculatedResistance": "calculation_operator_kvk string, evaluation_procedure string, element_count long, values string",
    "FRDGEMMeasurement": "measurement_date string, measurement_operator_kvk string, determination_procedure string, "
                         "evaluation_procedure string, measurements [GemMeasurement], "
                         "related_calculated_apparent_formation_resistance CalculatedResistance?",
}


class Field(NamedTuple):
    name: str
    type: str
    mark: str
    many: bool


def fields(record: str) -> list[Field]:
    """The fields of a record, in order."""
    found = []
    for text in RECORDS[record].split(", "):
        name, kind = text.split(" ")
        mark = kind[-1] if kind[-1] in "?~=" else ""
        kind = kind.removesuffix(mark)
        found.append(Field(name, kind.strip("[]"), mark, kind.startswith("[")))
    return found


def document_records() -> dict[str, str]:
    """Registration type to record, for every document that stands on its own.

    A type puts an underscore after the domain, and after the method of a resistance measurement.
    """
    kinds = {name: re.match("(GMN|GMW|GAR|GLD|FRD)(GEM|EMM)?(.*)", name) for name in RECORDS}
    return {"_".join(filter(None, kind.groups())): name for name, kind in kinds.items() if kind}
