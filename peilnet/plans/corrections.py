"""What has changed since a document was delivered or a well was registered, and the corrections this calls for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peilnet.functions.jsondoc import either_key, has_key, patch_document, stable_key, wire_json
from peilnet.operators import measurements as M
from peilnet.plans.levels import TVP_DDL
from peilnet.plans.tasks import resolve_outcomes
from peilnet.schemas import ddl_type
from peilnet.sources.tables import Tables

AS_OF = "2025-12-31"


# Level additions -----------------------------------------------------------------------------------------

def corrected_additions(tables: Tables, members: DataFrame | None = None) -> DataFrame:
    """Delivered tasks with a measurement that was corrected since and whose present version no task carries yet.

    One row per task: task_key, ``changed`` (how many such measurements) and ``rows`` (the present version of each of
    its measurements, in order of time). ``members`` defaults to the landed delivery log. Members and versions are
    joined and compared on the measurement, a near-unique key; a document's rows are bounded by its chunk.
    """
    members = tables.delivery_members if members is None else members
    present = M.with_utc_time(M.current_versions(tables.measurements)).select(
        "measurement_id", F.col("last_modified").alias("present"), "utc_time", M.time_value_pair().alias("pair"))
    joined = members.join(present, "measurement_id").withColumn("carried", F.max(
        F.col("last_modified") == F.col("present")).over(Window.partitionBy("measurement_id")))
    delivered = resolve_outcomes(tables.task_history).where("delivered").select("task_key")
    changed = (F.col("present") > F.col("last_modified")) & ~F.col("carried")
    row = F.struct("utc_time", "measurement_id", F.col("present").alias("last_modified"), "procedure_idx", "pair")
    return joined.join(delivered, "task_key", "left_semi").groupBy("task_key").agg(
        F.size(F.collect_set(F.when(changed, F.col("measurement_id")))).cast("long").alias("changed"),
        F.array_sort(F.collect_set(row)).alias("rows")).where("changed > 0")


def _usable(rows: Column) -> Column:
    """The rows that can be delivered: with a value and a well-formed time."""
    return F.filter(rows, lambda r: r["utc_time"].isNotNull() & r["pair"]["value"].isNotNull())


def replacement_additions(tables: Tables, members: DataFrame | None = None) -> DataFrame:
    """A replace task for each corrected document of the outbox, in outbox form, with the ``members`` it carries.

    The document keeps its content but for its pairs, and their count where it holds one. Its key follows from the
    replaced task and the new pairs, so the same corrections always give the same task.
    """
    stored = tables.outbox.dropDuplicates(["task_key"])
    found = corrected_additions(tables, members).join(stored, "task_key").withColumn("rows", _usable(F.col("rows")))
    pairs = F.transform("rows", lambda r: r["pair"]).cast(f"array<{TVP_DDL}>")
    document = patch_document("sourcedocument_data", {"timeValuePairs": F.parse_json(
        wire_json(pairs, ddl_type(f"pairs array<{TVP_DDL}>")["pairs"].dataType))})
    counted = patch_document(document, {"timeValuePairsCount": F.size("rows")})
    return found.select(
        F.col("task_key").alias("replaced_key"), stable_key(F.lit("replace"), F.col("task_key"), pairs).alias("task_key"),
        either_key("metadata", "bro_id").alias("bro_id"), "changed", F.lit(1).alias("step"), "bro_domain", "project_number",
        "registration_type", F.lit("replace").alias("request_type"),
        patch_document("metadata", {"correctionReason": "eigenCorrectie"}).alias("metadata"),
        F.when(has_key("sourcedocument_data", "timeValuePairsCount"), counted).otherwise(document).alias("sourcedocument_data"),
        pairs.alias("pairs"), F.transform("rows", lambda r: F.struct(
            r["measurement_id"].alias("measurement_id"), r["last_modified"].alias("last_modified"),
            r["procedure_idx"].alias("procedure_idx"))).alias("members"))


def replace_additions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which delivered level additions to replace, and the present values of all their measurements."""
    tasks = replacement_additions(Tables(spark, tables_dir))
    return tasks.select(F.col("replaced_key").alias("task_key"), "bro_id", "request_type",
                        F.lit("eigenCorrectie").alias("correction_reason"), "changed", F.transform("pairs", lambda p: F.struct(
                            p["time"].alias("time"), p["value"].alias("value"),
                            p["status_quality_control"].alias("status_quality_control"))).alias("pairs"))


# Wells ---------------------------------------------------------------------------------------------------

WELL_FIELDS = ["owner", "maintenance_responsible_party", "well_head_protector", "ground_level_position"]
TUBE_FIELDS = ["tube_status", "tube_top_position"]


def _latest(fields: list[str]) -> list[Column]:
    """Per field its last value that is not null, by date, event and line."""
    return [F.max_by(name, F.when(F.col(name).isNotNull(), F.struct("event_date", "event_id", "line"))).alias(f"new_{name}")
            for name in fields]


def current_well_state(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every registered tube and its well as they are on a date, with all events up to then applied.

    An event changes a field only where it holds a value. Events without a date, or after ``as_of``, do not count. Each
    field is one aggregation, so a well with very many events is combined before it is shuffled.
    """
    tables = Tables(spark, tables_dir)
    events = tables.well_events.where(F.col("event_date") <= as_of)
    of_well = events.groupBy("gmw_bro_id").agg(
        *_latest(WELL_FIELDS), F.max(F.col("event_type") == "GMW_Removal").alias("removed"), F.max("event_date").alias("last_event"))
    of_tube = events.where("tube_number IS NOT NULL").groupBy("gmw_bro_id", "tube_number").agg(*_latest(TUBE_FIELDS))
    wells = tables.wells.groupBy(F.col("bro_id").alias("gmw_bro_id")).agg(
        F.min_by(F.struct(*WELL_FIELDS), "row_ord").alias("well")).select("gmw_bro_id", "well.*")
    tubes = tables.tubes.select("uuid", "gmw_bro_id", "tube_number", *TUBE_FIELDS).dropDuplicates(["uuid"])
    joined = tubes.join(wells, "gmw_bro_id").join(of_well, "gmw_bro_id", "left").join(of_tube, ["gmw_bro_id", "tube_number"], "left")
    fields = {name: F.coalesce(f"new_{name}", name).alias(name) for name in WELL_FIELDS + TUBE_FIELDS}
    return joined.select("uuid", "gmw_bro_id", "tube_number", *fields.values(),
                         F.coalesce("removed", F.lit(False)).alias("removed"), "last_event")


def events_of_unknown_wells(tables: Tables) -> DataFrame:
    """Well events, each line once, whose well is not registered."""
    known = tables.wells.select(F.col("bro_id").alias("gmw_bro_id"))
    return tables.well_events.dropDuplicates(["event_id", "line"]).join(known, "gmw_bro_id", "left_anti")
