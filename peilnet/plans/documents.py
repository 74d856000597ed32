"""Registry documents for what has happened: well events, network changes, water samples and resistance.

The landed tables hold one row per list item of an event or record, else one row. A document carries all
rows of its event or record, and comes with its validation result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peilnet.operators import documents as D
from peilnet.sources.tables import Tables

TUBE_EVENTS = ["GMW_Positions", "GMW_PositionsMeasuring", "GMW_TubeStatus", "GMW_Lengthening", "GMW_Shortening"]
TUBE_FIELDS = ["tube_number", "tube_top_position", "tube_top_positioning_method", "tube_status", "variable_diameter",
               "tube_top_diameter", "tube_material", "glue", "plain_tube_part_length"]
ELECTRODE_FIELDS = ["electrode_number", "electrode_packing_material", "electrode_status", "electrode_position"]


def _finish(documents: DataFrame) -> DataFrame:
    return documents.select("document_key", "registration_type", "sourcedocument_data",
                            (F.size("errors") == 0).alias("valid"), "errors")


def _first_lines(rows: DataFrame, key: str) -> DataFrame:
    """One row per document: its first line, which carries the fields that all lines share."""
    others = [c for c in rows.columns if c != key]
    return rows.groupBy(key).agg(F.min_by(F.struct(*others), "line").alias("_first")).select(key, "_first.*")


def well_event_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per dated well event, all fourteen types; tubes and electrodes nested."""
    lines = Tables(spark, tables_dir).well_events.dropDuplicates(["event_id", "line"]).withColumnRenamed(
        "event_type", "registration_type")
    key = ["event_id", "registration_type"]
    documents = D.well_event_documents(
        _first_lines(lines, "event_id"), lines.where(F.col("registration_type").isin(*TUBE_EVENTS)).select(*key, *TUBE_FIELDS),
        lines.where("registration_type = 'GMW_ElectrodeStatus'").select(*key, *ELECTRODE_FIELDS), tuple(key))
    return _finish(documents.withColumn("document_key", F.col("event_id").cast("string")))


def _records(spark: SparkSession, tables_dir: str, prefix: str) -> DataFrame:
    records = Tables(spark, tables_dir).registry_records
    return records.where(F.col("record_type").startswith(prefix)).dropDuplicates(["record_id", "line"])


def network_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network starts with their measuring points, added points, end dates, tube references and closures."""
    lines = _records(spark, tables_dir, "GMN_").withColumnsRenamed(
        {"record_id": "network_id", "record_type": "registration_type"}).drop("bro_id")
    lines = lines.withColumn("bro_id", F.col("gmw_bro_id"))
    starts = lines.where("registration_type = 'GMN_Startregistration'")
    networks = _first_lines(starts, "network_id").withColumn("start_date_monitoring", F.col("event_date"))
    changes = lines.where("registration_type != 'GMN_Startregistration'").withColumn(
        "end_date_monitoring", F.col("event_date"))
    documents = D.network_start_documents(networks, starts.select(
        "network_id", "measuring_point_code", "bro_id", "tube_number")).unionByName(D.network_event_documents(changes))
    return _finish(documents.withColumnRenamed("network_id", "document_key"))


def water_quality_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per groundwater sample, with its field measurements and its laboratories' analyses."""
    lines = _records(spark, tables_dir, "GAR").withColumnRenamed("record_id", "sample_id")
    documents = D.water_quality_documents(
        _first_lines(lines.where("record_type = 'GAR'"), "sample_id"), lines.where("record_type = 'GAR_FieldMeasurement'"),
        lines.where("record_type = 'GAR_Analysis'").withColumnRenamed("date", "analysis_date"))
    return _finish(documents.withColumnRenamed("sample_id", "document_key"))


def resistance_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Formation-resistance starts, geo-electric configurations and measurements, and electromagnetic
    instruments and measurements."""
    lines = _records(spark, tables_dir, "FRD_").withColumnRenamed("record_id", "document_key")

    def of(kind: str) -> DataFrame:
        return lines.where(F.col("record_type") == f"FRD_{kind}")

    values = of("GemMeasurement").groupBy("document_key").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("line", "value", "unit", "configuration"))),
        lambda m: F.struct(m["value"], m["unit"], m["configuration"])).alias("measurements"))
    calculated = F.struct("calculation_operator_kvk", F.col("calculation_evaluation_procedure").alias("evaluation_procedure"),
                          F.col("calculation_count").alias("element_count"), F.col("calculation_values").alias("values"))
    gem = _first_lines(of("GemMeasurement"), "document_key").join(values, "document_key").withColumn(
        "related_calculated_apparent_formation_resistance",
        F.when(F.col("calculation_operator_kvk").isNotNull(), calculated))
    measured = D.resistance_measurement_documents(
        gem, _first_lines(of("EmmInstrumentConfiguration"), "document_key"), _first_lines(of("EmmMeasurement"), "document_key"))
    return _finish(D.resistance_start_documents(_first_lines(of("StartRegistration"), "document_key"))
                   .unionByName(D.resistance_listed_configuration_documents(of("GemMeasurementConfiguration")))
                   .unionByName(measured))
