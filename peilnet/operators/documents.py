"""Document builders for well events, monitoring networks, water quality and formation resistance.

Each builder takes flat rows (one per document and one per nested item), nests the items with ordered
``collect_list`` per document key, and returns one row per document with its type, camelCase JSON and
validation errors. Documents of different types share one table through their JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peilnet.functions.jsondoc import wire_json
from peilnet.operators.validation import ERROR_DDL, element_errors, errors_column, required, required_fields
from peilnet.schemas import ELECTRODE_DDL, ddl_type

# Well events ---------------------------------------------------------------------------------------------

# The dated well events: registration type, the well fields each carries (with defaults where the record
# has one), and the tube fields of events that list tubes.
POSITIONS_TUBE = "tube_number bigint, tube_top_position double, tube_top_positioning_method string"
WELL_EVENTS: dict[str, dict] = {
    "GMW_GroundLevel": {"fields": ["well_stability", "ground_level_stable", "ground_level_position",
                                   "ground_level_positioning_method"],
                        "defaults": {"well_stability": "stabielNAP", "ground_level_stable": "nee"},
                        "required": ["ground_level_position", "ground_level_positioning_method"]},
    "GMW_GroundLevelMeasuring": {"fields": ["ground_level_position", "ground_level_positioning_method"],
                                 "required": ["ground_level_position", "ground_level_positioning_method"]},
    "GMW_Insertion": {"fields": ["tube_number", "tube_top_position", "tube_top_positioning_method",
                                 "inserted_part_length", "inserted_part_diameter", "inserted_part_material"],
                      "required": ["tube_number", "tube_top_position", "tube_top_positioning_method",
                                   "inserted_part_length", "inserted_part_diameter", "inserted_part_material"]},
    "GMW_Maintainer": {"fields": ["maintenance_responsible_party"], "required": ["maintenance_responsible_party"]},
    "GMW_Owner": {"fields": ["owner"], "required": ["owner"]},
    "GMW_Removal": {"fields": [], "required": []},
    "GMW_Shift": {"fields": ["ground_level_position", "ground_level_positioning_method"],
                  "required": ["ground_level_position", "ground_level_positioning_method"]},
    "GMW_WellHeadProtector": {"fields": ["well_head_protector"], "required": ["well_head_protector"]},
    "GMW_Lengthening": {"fields": ["well_head_protector"],
                        "tubes": ("tube_number bigint, variable_diameter string, tube_top_diameter bigint, "
                                  "tube_top_position double, tube_top_positioning_method string, tube_material string, "
                                  "glue string, plain_tube_part_length double"),
                        "tube_defaults": {"variable_diameter": "ja"},
                        "tube_required": ["tube_number", "tube_top_position", "tube_top_positioning_method",
                                          "plain_tube_part_length"],
                        "required": ["monitoring_tubes"]},
    "GMW_Shortening": {"fields": ["well_head_protector"],
                       "tubes": ("tube_number bigint, tube_top_position double, tube_top_positioning_method string, "
                                 "plain_tube_part_length double"),
                       "tube_required": ["tube_number", "tube_top_position", "tube_top_positioning_method",
                                         "plain_tube_part_length"],
                       "required": ["monitoring_tubes"]},
    "GMW_Positions": {"fields": ["well_stability", "ground_level_stable", "ground_level_position",
                                 "ground_level_positioning_method"],
                      "defaults": {"well_stability": "nee", "ground_level_stable": "instabiel"},
                      "tubes": POSITIONS_TUBE,
                      "tube_required": ["tube_number", "tube_top_position", "tube_top_positioning_method"],
                      "required": ["ground_level_position", "ground_level_positioning_method", "monitoring_tubes"]},
    "GMW_PositionsMeasuring": {"fields": ["ground_level_position", "ground_level_positioning_method"],
                               "tubes": POSITIONS_TUBE,
                               "tube_required": ["tube_number", "tube_top_position", "tube_top_positioning_method"],
                               "required": ["monitoring_tubes"]},
    "GMW_TubeStatus": {"fields": [], "tubes": "tube_number bigint, tube_status string",
                       "tube_required": ["tube_number", "tube_status"], "required": ["monitoring_tubes"]},
    "GMW_ElectrodeStatus": {"fields": [], "electrodes": True, "required": ["electrodes"]},
}
WELL_EVENT_FIELD_TYPES = {
    "well_stability": "string", "ground_level_stable": "string", "ground_level_position": "double",
    "ground_level_positioning_method": "string", "tube_number": "bigint", "tube_top_position": "double",
    "tube_top_positioning_method": "string", "inserted_part_length": "double", "inserted_part_diameter": "bigint",
    "inserted_part_material": "string", "maintenance_responsible_party": "string", "owner": "string",
    "well_head_protector": "string"}
ELECTRODE_REQUIRED = ["electrode_number", "electrode_packing_material", "electrode_status"]


def _ddl_fields(ddl: str) -> list[tuple[str, str]]:
    return [tuple(part.strip().split(" ", 1)) for part in ddl.split(", ")]


def well_event_documents(events: DataFrame, tube_rows: DataFrame, electrode_rows: DataFrame,
                         key: tuple[str, ...] = ("gmw_bro_id", "registration_type", "event_date")) -> DataFrame:
    """One document per event, told apart by the columns of ``key`` (by default well, type and date).

    ``events``: ``gmw_bro_id, registration_type, event_date`` and the well-level fields. ``tube_rows`` and
    ``electrode_rows`` carry the same keys plus tube or electrode fields; they are nested into the
    events that list tubes or electrodes, ordered by tube or electrode number.
    """
    tubes = (tube_rows.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct(
        *[F.col(c) for c in tube_rows.columns if c not in key]))).alias("_tubes")))
    electrodes = (electrode_rows.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct(
        F.col("electrode_number"), F.col("electrode_packing_material"), F.col("electrode_status"),
        F.col("electrode_position")))).alias("_electrodes")))
    joined = events.join(tubes, [*key], "left").join(electrodes, [*key], "left")
    present = set(events.columns)
    json_expr, error_expr = None, None
    for kind, spec in WELL_EVENTS.items():
        document, errors = _well_event(kind, spec, present, set(tube_rows.columns))
        is_kind = F.col("registration_type") == kind
        json_expr = F.when(is_kind, document) if json_expr is None else json_expr.when(is_kind, document)
        error_expr = F.when(is_kind, errors) if error_expr is None else error_expr.when(is_kind, errors)
    unknown = F.array(F.struct(F.lit("registration_type").alias("path"), F.lit("enum").alias("rule")))
    return joined.select(*key, json_expr.alias("sourcedocument_data"),
                         error_expr.otherwise(unknown.cast(ERROR_DDL)).alias("errors"))


def _well_event(kind: str, spec: dict, present: set[str], tube_present: set[str]) -> tuple[Column, Column]:
    """The wire JSON and the errors of one well-event type, over the joined event row."""
    fields: list[Column] = [F.col("event_date").cast("string").alias("event_date")]
    ddl_parts = ["event_date string"]
    for name in spec["fields"]:
        value = F.col(name) if name in present else F.lit(None)
        if name in spec.get("defaults", {}):
            value = F.coalesce(value, F.lit(spec["defaults"][name]))
        fields.append(value.cast(WELL_EVENT_FIELD_TYPES[name]).alias(name))
        ddl_parts.append(f"{name} {WELL_EVENT_FIELD_TYPES[name]}")
    checks: list = [required("event_date", F.col("event_date"))]
    if "tubes" in spec:
        tube_struct = _tube_builder(_ddl_fields(spec["tubes"]), spec.get("tube_defaults", {}), tube_present)
        nested = F.when(F.col("_tubes").isNotNull(), F.transform("_tubes", tube_struct))
        fields.append(nested.alias("monitoring_tubes"))
        ddl_parts.append(f"monitoring_tubes array<struct<{spec['tubes']}>>")
        checks.append(element_errors(nested, "monitoring_tubes",
                                     lambda t, p, req=spec["tube_required"]: required_fields(t, req, p)))
    if spec.get("electrodes"):
        fields.append(F.col("_electrodes").alias("electrodes"))
        ddl_parts.append(f"electrodes array<{ELECTRODE_DDL}>")
        checks.append(element_errors(F.col("_electrodes"), "electrodes",
                                     lambda e, p: required_fields(e, ELECTRODE_REQUIRED, p)))
    doc = F.struct(*fields)
    checks.extend(required(n, doc.getField(n)) for n in spec["required"])
    doc_type = ddl_type(", ".join(_ddl_to_struct_fields(ddl_parts)))
    return wire_json(doc.cast(doc_type), doc_type), errors_column(*checks)


def _tube_builder(tube_fields: list[tuple[str, str]], defaults: dict[str, str], present: set[str]):
    """A one-argument function building an event's tube struct (with defaults) from a tube row; fields the
    tube rows lack are null."""
    def build(t: Column) -> Column:
        def value(n: str) -> Column:
            given = t.getField(n) if n in present else F.lit(None)
            return F.coalesce(given, F.lit(defaults[n])) if n in defaults else given
        return F.struct(*[value(n).cast(tp).alias(n) for n, tp in tube_fields])
    return build


def _ddl_to_struct_fields(parts: list[str]) -> list[str]:
    """Field DDL with nested struct fields written as ``name:type`` where Spark requires it."""
    fixed = []
    for part in parts:
        name, kind = part.split(" ", 1)
        if kind.startswith("array<struct<") and ":" not in kind:
            inner = kind[len("array<struct<"):-2]
            kind = "array<struct<" + ",".join(f"{n}:{t}" for n, t in _ddl_fields(inner)) + ">>"
        fixed.append(f"{name} {kind}")
    return fixed



# Monitoring networks -------------------------------------------------------------------------------------

NETWORK_DDL = ("object_id_accountable_party string, name string, delivery_context string, monitoring_purpose string, "
               "groundwater_aspect string, start_date_monitoring string, "
               "measuring_points array<struct<measuring_point_code:string,bro_id:string,tube_number:bigint>>")
NETWORK_REQUIRED = ["object_id_accountable_party", "name", "delivery_context", "monitoring_purpose",
                    "groundwater_aspect", "start_date_monitoring", "measuring_points"]
POINT_REQUIRED = ["measuring_point_code", "bro_id", "tube_number"]
POINT_EVENT_DDL = "event_date string, measuring_point_code string, bro_id string, tube_number bigint"
END_DATE_DDL = ("event_date string, year_month string, year string, void_reason string, measuring_point_code string, "
                "bro_id string, tube_number bigint")
CLOSURE_DDL = "end_date_monitoring string"


def network_start_documents(networks: DataFrame, points: DataFrame) -> DataFrame:
    """``GMN_Startregistration`` per network with its measuring points ordered by code.

    ``networks``: ``network_id`` and the network fields; ``points``: ``network_id, measuring_point_code,
    bro_id, tube_number``.
    """
    nested = points.groupBy("network_id").agg(F.array_sort(F.collect_list(F.struct(
        "measuring_point_code", "bro_id", F.col("tube_number").cast("long").alias("tube_number")))).alias("_points"))
    joined = networks.join(nested, "network_id", "left")
    doc_type = ddl_type(NETWORK_DDL)
    doc = F.struct(*[F.col(f.name) if f.name != "measuring_points" else F.col("_points").alias("measuring_points")
                     for f in doc_type.fields]).cast(doc_type)
    checks = [required(n, doc.getField(n)) for n in NETWORK_REQUIRED]
    checks.append(element_errors(doc.getField("measuring_points"), "measuring_points",
                                 lambda p, base: required_fields(p, POINT_REQUIRED, base)))
    return joined.select("network_id", F.lit("GMN_Startregistration").alias("registration_type"),
                         wire_json(doc, doc_type).alias("sourcedocument_data"), errors_column(*checks).alias("errors"))


def _incomplete_date(name: str, value: Column) -> Column:
    """Incomplete dates (year-month, year) are text; an empty one is no date at all."""
    return F.nullif(value.cast("string"), F.lit("")) if name in ("year_month", "year") else value


def network_event_documents(events: DataFrame) -> DataFrame:
    """Flat network events as documents: ``GMN_MeasuringPoint``, ``GMN_TubeReference``,
    ``GMN_MeasuringPointEndDate`` and ``GMN_Closure`` (one row each, keyed by ``network_id``)."""
    present = set(events.columns)
    out = None
    for kind, ddl, needed in [("GMN_MeasuringPoint", POINT_EVENT_DDL, ["event_date", *POINT_REQUIRED]),
                              ("GMN_TubeReference", POINT_EVENT_DDL, ["event_date", *POINT_REQUIRED]),
                              ("GMN_MeasuringPointEndDate", END_DATE_DDL, POINT_REQUIRED),
                              ("GMN_Closure", CLOSURE_DDL, ["end_date_monitoring"])]:
        doc_type = ddl_type(ddl)
        doc = F.struct(*[_incomplete_date(f.name, F.col(f.name) if f.name in present else F.lit(None))
                         .cast(f.dataType).alias(f.name) for f in doc_type.fields])
        rows = events.where(F.col("registration_type") == kind).select(
            "network_id", "registration_type", wire_json(doc, doc_type).alias("sourcedocument_data"),
            errors_column(*[required(n, doc.getField(n)) for n in needed]).alias("errors"))
        out = rows if out is None else out.unionByName(rows)
    return out


# Water quality -------------------------------------------------------------------------------------------

FIELD_RESEARCH_TEXT = ["sampling_date_time", "sampling_operator", "sampling_standard", "pump_type", "primary_colour",
                       "secondary_colour", "colour_strength", "abnormality_in_cooling", "abnormality_in_device",
                       "polluted_by_engine", "filter_aerated", "ground_water_level_dropped_too_much",
                       "abnormal_filter", "sample_aerated", "hose_reused", "temperature_difficult_to_measure"]
FIELD_RESEARCH_REQUIRED = ["sampling_date_time", "sampling_standard", "pump_type", "abnormality_in_cooling",
                           "abnormality_in_device", "polluted_by_engine", "filter_aerated",
                           "ground_water_level_dropped_too_much", "abnormal_filter", "sample_aerated", "hose_reused",
                           "temperature_difficult_to_measure"]
FIELD_MEASUREMENT_DDL = "parameter:bigint,unit:string,field_measurement_value:double,quality_control_status:string"
ANALYSIS_DDL = ("parameter:string,unit:string,analysis_measurement_value:double,limit_symbol:string,"
                "reporting_limit:string,quality_control_status:string")
PROCESS_DDL = f"date:string,analytical_technique:string,valuation_method:string,analyses:array<struct<{ANALYSIS_DDL}>>"
LAB_DDL = f"responsible_laboratory_kvk:string,analysis_processes:array<struct<{PROCESS_DDL}>>"
GAR_DDL = ("object_id_accountable_party string, quality_control_method string, groundwater_monitoring_nets array<string>, "
           "gmw_bro_id string, tube_number bigint, field_research struct<"
           + ",".join(f"{n}:string" for n in FIELD_RESEARCH_TEXT)
           + f",field_measurements:array<struct<{FIELD_MEASUREMENT_DDL}>>>, "
           f"laboratory_analyses array<struct<{LAB_DDL}>>")
PROCESS_REQUIRED = ["date", "analytical_technique", "valuation_method"]
ANALYSIS_REQUIRED = ["parameter", "unit", "analysis_measurement_value", "quality_control_status"]
GAR_REQUIRED = ["object_id_accountable_party", "quality_control_method", "gmw_bro_id", "tube_number", "field_research"]


def _laboratory_errors(laboratory: Column, base: Column) -> list:
    def process_errors(process: Column, base: Column) -> list:
        analyses = element_errors(process.getField("analyses"), F.concat(base, F.lit("analyses")),
                                  lambda a, p: required_fields(a, ANALYSIS_REQUIRED, p))
        return [*required_fields(process, PROCESS_REQUIRED, base), analyses]

    return [element_errors(laboratory.getField("analysis_processes"), F.concat(base, F.lit("analysis_processes")), process_errors)]


def water_quality_documents(samples: DataFrame, field_measurements: DataFrame, analyses: DataFrame) -> DataFrame:
    """One ``GAR`` document per sample: field research with its field measurements, and laboratories with
    their analysis processes and analyses (three ordered nesting levels)."""
    fm = field_measurements.groupBy("sample_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("parameter").cast("long").alias("parameter"), "unit", "field_measurement_value",
        "quality_control_status"))).alias("_fm"))
    per_process = analyses.groupBy("sample_id", "responsible_laboratory_kvk", "analysis_date", "analytical_technique",
                                   "valuation_method").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("parameter").cast("string").alias("parameter"), "unit", "analysis_measurement_value",
            "limit_symbol", F.col("reporting_limit").cast("string").alias("reporting_limit"),
            "quality_control_status"))).alias("analyses"))
    per_lab = per_process.groupBy("sample_id", "responsible_laboratory_kvk").agg(
        F.array_sort(F.collect_list(F.struct(F.col("analysis_date").cast("string").alias("date"),
                                             "analytical_technique", "valuation_method", "analyses")))
        .alias("analysis_processes"))
    labs = per_lab.groupBy("sample_id").agg(F.array_sort(F.collect_list(F.struct(
        "responsible_laboratory_kvk", "analysis_processes"))).alias("_labs"))
    joined = samples.join(fm, "sample_id", "left").join(labs, "sample_id", "left")
    present = set(samples.columns)
    research = F.struct(*[(F.col(n) if n in present else F.lit(None)).cast("string").alias(n)
                          for n in FIELD_RESEARCH_TEXT], F.col("_fm").alias("field_measurements"))
    doc_type = ddl_type(GAR_DDL)
    doc = F.struct(F.col("object_id_accountable_party"), F.col("quality_control_method"),
                   F.col("groundwater_monitoring_nets"), F.col("gmw_bro_id"),
                   F.col("tube_number").cast("long").alias("tube_number"), research.alias("field_research"),
                   F.col("_labs").alias("laboratory_analyses")).cast(doc_type)
    checks = [required(n, doc.getField(n)) for n in GAR_REQUIRED]
    checks += required_fields(doc.getField("field_research"), FIELD_RESEARCH_REQUIRED, F.lit("field_research."))
    checks.append(element_errors(doc.getField("field_research").getField("field_measurements"),
                                 "field_research.field_measurements",
                                 lambda m, p: required_fields(m, ["parameter", "unit", "field_measurement_value",
                                                                  "quality_control_status"], p)))
    checks.append(element_errors(doc.getField("laboratory_analyses"), "laboratory_analyses", _laboratory_errors))
    return joined.select("sample_id", F.lit("GAR").alias("registration_type"),
                         wire_json(doc, doc_type).alias("sourcedocument_data"), errors_column(*checks).alias("errors"))


# Formation resistance ------------------------------------------------------------------------------------

FRD_START_DDL = ("object_id_accountable_party string, groundwater_monitoring_nets array<string>, gmw_bro_id string, "
                 "tube_number bigint")
CONFIGURATION_FIELDS = ["measurement_configuration_id", "measurement_e1_cable_number",
                        "measurement_e1_electrode_number", "measurement_e2_cable_number",
                        "measurement_e2_electrode_number", "current_e1_cable_number", "current_e1_electrode_number",
                        "current_e2_cable_number", "current_e2_electrode_number"]
CONFIGURATION_DDL = "measurement_configurations array<struct<" + ",".join(
    f"{n}:{'string' if n.endswith('_id') else 'bigint'}" for n in CONFIGURATION_FIELDS) + ">>"
GEM_MEASUREMENT_DDL = ("measurement_date string, measurement_operator_kvk string, determination_procedure string, "
                       "evaluation_procedure string, measurements array<struct<value:double,unit:string,"
                       "configuration:string>>, related_calculated_apparent_formation_resistance struct<"
                       "calculation_operator_kvk:string,evaluation_procedure:string,element_count:bigint,values:string>")
EMM_INSTRUMENT_DDL = ("instrument_configuration_id string, relative_position_transmitter_coil string, "
                      "relative_position_primary_receiver_coil string, secondary_receiver_coil_available string, "
                      "relative_position_secondary_receiver_coil string, coil_frequency_known string, "
                      "coil_frequency bigint, instrument_length bigint")
EMM_MEASUREMENT_DDL = ("measurement_date string, measurement_operator_kvk string, determination_procedure string, "
                       "measurement_evaluation_procedure string, measurement_series_count bigint, "
                       "measurement_series_values string, related_instrument_configuration_id string, "
                       "calculation_operator_kvk string, calculation_evaluation_procedure string, "
                       "calculation_count bigint, calculation_values string")


def resistance_start_documents(tubes: DataFrame) -> DataFrame:
    """``FRD_StartRegistration`` per tube: object id, nets, well and tube number."""
    doc_type = ddl_type(FRD_START_DDL)
    doc = F.struct(F.col("object_id_accountable_party"), F.col("groundwater_monitoring_nets"), F.col("gmw_bro_id"),
                   F.col("tube_number").cast("long").alias("tube_number")).cast(doc_type)
    checks = [required(n, doc.getField(n)) for n in ("gmw_bro_id", "tube_number")]
    return tubes.select("document_key", F.lit("FRD_StartRegistration").alias("registration_type"),
                        wire_json(doc, doc_type).alias("sourcedocument_data"), errors_column(*checks).alias("errors"))


def four_electrode_configurations(cables: Column) -> Column:
    """Wenner-style configurations of a tube's cables: for every run of four consecutive electrodes on one
    cable, current through the outer pair and potential measured over the inner pair."""
    def per_cable(cable: Column) -> Column:
        electrodes = F.array_sort(F.coalesce(cable.getField("electrodes"), F.array().cast(f"array<{ELECTRODE_DDL}>")))
        starts = F.when(F.size(electrodes) >= 4, F.sequence(F.lit(0), F.size(electrodes) - 4)) \
            .otherwise(F.array().cast("array<int>"))
        number = cable.getField("cable_number")

        def window(i: Column) -> Column:
            def nr(k: int) -> Column:
                return F.get(electrodes, i + k).getField("electrode_number")
            return F.struct(
                F.format_string("C%d-E%d-%d", number, nr(0), nr(3)).alias("measurement_configuration_id"),
                number.alias("measurement_e1_cable_number"), nr(1).alias("measurement_e1_electrode_number"),
                number.alias("measurement_e2_cable_number"), nr(2).alias("measurement_e2_electrode_number"),
                number.alias("current_e1_cable_number"), nr(0).alias("current_e1_electrode_number"),
                number.alias("current_e2_cable_number"), nr(3).alias("current_e2_electrode_number"))
        return F.transform(starts, window)

    return F.flatten(F.transform(F.coalesce(F.array_sort(cables), F.array().cast(
        f"array<struct<cable_number:bigint,electrodes:array<{ELECTRODE_DDL}>>>")), per_cable))


def resistance_listed_configuration_documents(configurations: DataFrame) -> DataFrame:
    """``FRD_GEM_MeasurementConfiguration`` per ``document_key`` from one row per configuration."""
    doc_type = ddl_type(CONFIGURATION_DDL)
    listed = configurations.groupBy("document_key").agg(
        F.array_sort(F.collect_list(F.struct(*CONFIGURATION_FIELDS))).alias("measurement_configurations"))
    doc = F.struct("measurement_configurations").cast(doc_type)
    return listed.select(
        "document_key", F.lit("FRD_GEM_MeasurementConfiguration").alias("registration_type"),
        wire_json(doc, doc_type).alias("sourcedocument_data"), errors_column(element_errors(
            F.col("measurement_configurations"), "measurement_configurations",
            lambda c, p: required_fields(c, CONFIGURATION_FIELDS, p))).alias("errors"))


def resistance_configuration_documents(tubes: DataFrame) -> DataFrame:
    """``FRD_GEM_MeasurementConfiguration`` per tube with cables: the four-electrode configurations."""
    doc_type = ddl_type(CONFIGURATION_DDL)
    configurations = four_electrode_configurations(F.col("geo_ohm_cables"))
    doc = F.struct(configurations.alias("measurement_configurations")).cast(doc_type)
    checks = [required("measurement_configurations", F.when(F.size(configurations) > 0, configurations))]
    return tubes.select("document_key", F.lit("FRD_GEM_MeasurementConfiguration").alias("registration_type"),
                        wire_json(doc, doc_type).alias("sourcedocument_data"), errors_column(*checks).alias("errors"))


def resistance_measurement_documents(gem: DataFrame | None = None, emm_instruments: DataFrame | None = None,
                                     emm_measurements: DataFrame | None = None) -> DataFrame | None:
    """Flat geo-electric and electromagnetic rows as documents; calculated values are passed through."""
    parts = []
    for rows, kind, ddl in [(gem, "FRD_GEM_Measurement", GEM_MEASUREMENT_DDL),
                            (emm_instruments, "FRD_EMM_InstrumentConfiguration", EMM_INSTRUMENT_DDL),
                            (emm_measurements, "FRD_EMM_Measurement", EMM_MEASUREMENT_DDL)]:
        if rows is None:
            continue
        doc_type = ddl_type(ddl)
        present = set(rows.columns)
        doc = F.struct(*[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in doc_type.fields])
        needed = [f.name for f in doc_type.fields if f.name not in (
            "related_calculated_apparent_formation_resistance", "relative_position_secondary_receiver_coil",
            "coil_frequency")]
        parts.append(rows.select("document_key", F.lit(kind).alias("registration_type"),
                                 wire_json(doc, doc_type).alias("sourcedocument_data"),
                                 errors_column(*[required(n, doc.getField(n)) for n in needed]).alias("errors")))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
