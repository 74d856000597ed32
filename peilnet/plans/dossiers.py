"""Level dossiers: duplicate merges, start registrations from the sheet and dossier ids written back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from peilnet.functions.jsondoc import either_key, json_text, patch_document, stable_key, wire_json
from peilnet.functions.text import TUBE_CODE_PATTERN, quoted_list, tube_code
from peilnet.operators.validation import errors_column, required, split_valid
from peilnet.plans.tasks import reset, whole_number
from peilnet.schemas import ddl_type
from peilnet.session import job_folder
from peilnet.sources.tables import SHEET_READ, SHEET_WRITE, Tables

START_DOCUMENT_DDL = (
    "object_id_accountable_party string, groundwater_monitoring_nets array<string>, gmw_bro_id string, "
    "tube_number bigint")
START_METADATA_DDL = (
    "request_reference string, delivery_accountable_party string, bro_id string, quality_regime string, "
    "correction_reason string")


def sheet_order(df: DataFrame) -> DataFrame:
    """Add ``sheet_row``: the row's place in the landed sheet (file, then row within the file).

    A frame that was not read from files is numbered in its reading order instead.
    """
    landed = F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return df.withColumn("sheet_row", landed)
    except AnalysisException:
        return df.withColumn("sheet_row", F.struct(F.lit("").alias("file"),
                                                   F.monotonically_increasing_id().alias("row")))


def pairs_of(sheet: DataFrame) -> DataFrame:
    """Duplicate-sheet lists as (target, current, position) rows; malformed or one-element lists give none."""
    ids = quoted_list(F.col("broId"))
    listed = sheet_order(sheet).select("sheet_row", ids.alias("_ids"))
    exploded = listed.select("sheet_row", F.get("_ids", 0).alias("target_id"),
                             F.posexplode(F.slice("_ids", 2, F.greatest(F.size("_ids") - 1, F.lit(1))))
                             .alias("_pos", "current_id"))
    return exploded.select(
        "sheet_row", "target_id", "current_id", (F.col("_pos") + 1).cast("int").alias("position"))


def duplicate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dossier to merge with the dossier it merges into, from the duplicate sheet."""
    return pairs_of(Tables(spark, tables_dir).duplicate_sheet).select("target_id", "current_id", "position")


def observed_ids(observations: DataFrame) -> DataFrame:
    """Dossier ids that have at least one observation in the registry."""
    return observations.select(F.col("gld_bro_id")).distinct()


def with_observation_flag(ids: DataFrame, observations: DataFrame) -> DataFrame:
    seen = observed_ids(observations).withColumn("has_observations", F.lit(True))
    return (ids.join(seen, ids["current_id"] == seen["gld_bro_id"], "left").drop("gld_bro_id")
            .withColumn("has_observations", F.coalesce("has_observations", F.lit(False))))


def split_by_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct duplicate dossiers, split by whether the registry holds observations for them."""
    t = Tables(spark, tables_dir)
    ids = pairs_of(t.duplicate_sheet).select("current_id").distinct()
    return with_observation_flag(ids, t.observations).select("current_id", "has_observations")


def addition_tasks(tasks: DataFrame) -> DataFrame:
    return tasks.where(F.col("registration_type") == "GLD_Addition")


def duplicate_dossier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merge target: duplicates, how many have observations, and how many addition tasks must move."""
    t = Tables(spark, tables_dir)
    pairs = with_observation_flag(pairs_of(t.duplicate_sheet).select("target_id", "current_id").distinct(),
                                  t.observations)
    additions = addition_tasks(t.upload_tasks).select(F.col("bro_id").alias("current_id"),
                                                      F.col("uuid").alias("task_uuid"))
    moved = pairs.where("has_observations").join(additions, "current_id").groupBy("target_id").agg(
        F.count_distinct("task_uuid").alias("addition_tasks"))
    counts = pairs.groupBy("target_id").agg(
        F.count_distinct("current_id").alias("duplicates"),
        F.count_distinct(F.when(F.col("has_observations"), F.col("current_id"))).alias("with_observations"))
    return (counts.join(moved, "target_id", "left")
            .select("target_id", "duplicates", "with_observations",
                    F.coalesce("addition_tasks", F.lit(0)).cast("long").alias("addition_tasks")))


def merge_tasks(tables: Tables) -> DataFrame:
    """Two reset tasks per addition task of each moved duplicate: a delete, then a registration under the
    target id. Only duplicates with observations are moved; repeated sheet pairs repeat their tasks."""
    pairs = with_observation_flag(pairs_of(tables.duplicate_sheet), tables.observations).where("has_observations")
    additions = addition_tasks(tables.upload_tasks)
    joined = pairs.join(additions, pairs["current_id"] == additions["bro_id"])
    reset_cols = reset(additions).columns
    task = joined.select("current_id", "target_id", "sheet_row", "position", F.col("uuid").alias("source_uuid"),
                         *[c for c in reset_cols if c not in ("source_uuid",) and c in additions.columns
                           and c not in ("status", "log", "progress", "bro_id", "bro_delivery_url")])
    delete = task.select(
        "*", F.lit(1).alias("step"), F.lit("delete").alias("new_request_type"),
        patch_document("metadata", {"correctionReason": "eigenCorrectie"}).alias("new_metadata"))
    reference = either_key("metadata", "request_reference")
    register = task.select(
        "*", F.lit(2).alias("step"), F.lit("registration").alias("new_request_type"),
        patch_document("metadata", {"requestReference": F.replace(reference, F.col("current_id"), F.col("target_id")),
                                    "broId": F.col("target_id")}, ["correctionReason"]).alias("new_metadata"))
    both = delete.unionByName(register)
    return both.select(
        "source_uuid", F.col("step").cast("int").alias("step"), "current_id", "target_id", "sheet_row", "position",
        "bro_domain", "project_number", "registration_type", F.col("new_request_type").alias("request_type"),
        F.lit("PENDING").alias("status"), F.lit("").alias("log"), F.lit(0.0).alias("progress"),
        F.lit("").alias("bro_id"), "bro_errors", F.lit("").alias("bro_delivery_url"),
        F.col("new_metadata").alias("metadata"), "sourcedocument_data")


def merge_dossiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete-then-register task pairs moving the additions of duplicate dossiers to their target."""
    merged = merge_tasks(Tables(spark, tables_dir))
    return merged.select(
        "source_uuid", "step", "current_id", "target_id", "request_type",
        json_text("metadata", "broId").alias("bro_id_in_metadata"),
        json_text("metadata", "correctionReason").alias("correction_reason"), "metadata", "sourcedocument_data")


def delete_list(tables: Tables) -> DataFrame:
    """Every current id of the duplicate sheet, in sheet order (repeats kept), under the header ``broId``."""
    return pairs_of(tables.duplicate_sheet).select("sheet_row", "position", F.col("current_id").alias("broId"))


def write_delete_sheet(tables: Tables, folder: str) -> str:
    """Write the delete list as a CSV sheet with the header ``broId``, rows in sheet order.

    The rows are sorted globally before writing, so the part files, read in name order, keep that order.
    """
    (delete_list(tables).orderBy("sheet_row", "position").select("broId")
     .write.mode("overwrite").options(**SHEET_WRITE).csv(folder))
    return folder


def write_sheet(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The duplicate dossier ids to delete, written as the one-column CSV sheet ``broId`` and read back."""
    folder = out_dir or job_folder(spark, "write_sheet", tables_dir)
    write_delete_sheet(Tables(spark, tables_dir), folder)
    return read_delete_sheet(spark, folder)


def read_delete_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The written sheet in its order: by file name, then by place in the file."""
    rows = spark.read.schema("broId string").options(**SHEET_READ).csv(folder)
    return (rows.select("broId", F.col("_metadata.file_name").alias("_file"),
                        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_row"))
            .orderBy("_file", "_block", "_row").select("broId"))


def registered_starts(tasks: DataFrame) -> DataFrame:
    """Stored dossier start registrations keyed by object id (camelCase key, else snake_case)."""
    start = tasks.where(F.col("registration_type") == "GLD_StartRegistration")
    key = either_key("sourcedocument_data", "object_id_accountable_party")
    return start.select(key.alias("_object_id"), F.col("uuid").alias("task_uuid"), "bro_id", "status",
                        "updated_at", "metadata", "sourcedocument_data")


def attach_registered_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The start sheet left-joined to stored start registrations on the object id, with their registry ids."""
    t = Tables(spark, tables_dir)
    sheet = t.start_sheet
    starts = registered_starts(t.upload_tasks).select("_object_id", "task_uuid", "bro_id", "status")
    joined = sheet.join(starts, sheet["objectIdAccountableParty"] == starts["_object_id"], "left")
    return joined.select("objectIdAccountableParty", "gmwBroId", "tubeNumber", "task_uuid", "bro_id", "status")


def sheet_nets(text: Column) -> Column:
    """Monitoring nets of a sheet cell: a quoted list; null, ``[]`` or malformed text is none (null)."""
    nets = quoted_list(text)
    return F.when(F.size(nets) > 0, nets)


def start_documents(sheet: DataFrame) -> DataFrame:
    """Dossier start-registration documents from the start sheet, with errors for missing well or tube."""
    doc = F.struct(F.col("objectIdAccountableParty").alias("object_id_accountable_party"),
                   sheet_nets(F.col("groundwaterMonitoringNets")).alias("groundwater_monitoring_nets"),
                   F.col("gmwBroId").alias("gmw_bro_id"),
                   F.col("tubeNumber").cast("long").alias("tube_number")).cast(ddl_type(START_DOCUMENT_DDL))
    errors = errors_column(required("gmw_bro_id", F.col("gmwBroId")), required("tube_number", F.col("tubeNumber")))
    return sheet_order(sheet).select("*", doc.alias("_doc"), errors.alias("errors"))


def dossier_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level dossier start documents for sheet rows naming a well and tube; the others are rejected."""
    valid, _ = split_valid(start_documents(Tables(spark, tables_dir).start_sheet))
    return valid.select("_doc.object_id_accountable_party", "_doc.gmw_bro_id", "_doc.tube_number",
                        "_doc.groundwater_monitoring_nets")


CLOSURE_DDL = "event_date string"


def closure_documents(closures: DataFrame) -> DataFrame:
    """Level dossier closure documents from rows ``(gld_bro_id, event_date)``; a missing date is rejected."""
    doc_type = ddl_type(CLOSURE_DDL)
    doc = F.struct(F.col("event_date").cast("string").alias("event_date"))
    return closures.select("gld_bro_id", F.lit("GLD_Closure").alias("registration_type"),
                           wire_json(doc, doc_type).alias("sourcedocument_data"),
                           errors_column(required("event_date", F.col("event_date"))).alias("errors"))


DEFAULT_PROJECT = "0"


def closure_tasks(tables: Tables) -> DataFrame:
    """A closure task for each level dossier of a removed well that no task has closed yet.

    A well's first dated removal counts; a dossier of several removed wells is closed with the last of them.
    """
    removed = tables.well_events.where((F.col("event_type") == "GMW_Removal") & F.col("event_date").isNotNull()).groupBy(
        "gmw_bro_id").agg(F.min("event_date").alias("event_date"))
    named = tables.locations.select(F.regexp_extract("code", r"^(.*)-[0-9]{3}$", 1).alias("gmw_bro_id"),
                                    F.get_json_object("extra_metadata", "$.bro.broid_gld_imbro").alias("gld_bro_id"))
    closed = tables.upload_tasks.where(
        (F.col("registration_type") == "GLD_Closure") & (F.col("request_type") == "registration")
        & ~F.col("status").eqNullSafe("FAILED")).select(json_text("metadata", "broId").alias("gld_bro_id"))
    # The latest date first, then the smallest well id.
    due = (named.where("gld_bro_id is not null").join(removed, "gmw_bro_id").join(closed, "gld_bro_id", "left_anti")
           .groupBy("gld_bro_id", "event_date").agg(F.min("gmw_bro_id").alias("gmw_bro_id"))
           .groupBy("gld_bro_id").agg(F.max(F.struct("event_date", "gmw_bro_id")).alias("last"))
           .select("gld_bro_id", "last.gmw_bro_id", "last.event_date"))
    documents = closure_documents(due).select("gld_bro_id", "sourcedocument_data")
    metadata = F.struct(F.concat_ws(" ", "gld_bro_id", F.lit("GLD_Closure")).alias("request_reference"),
                        F.lit(None).cast("string").alias("delivery_accountable_party"), F.col("gld_bro_id").alias("bro_id"),
                        F.lit("IMBRO").alias("quality_regime"), F.lit(None).cast("string").alias("correction_reason"))
    return due.join(documents, "gld_bro_id").select(
        "gld_bro_id", "gmw_bro_id", "event_date", F.lit("GLD").alias("bro_domain"),
        F.lit("GLD_Closure").alias("registration_type"), F.lit("registration").alias("request_type"),
        F.lit("IMBRO").alias("quality_regime"), F.lit(DEFAULT_PROJECT).alias("project_number"),
        stable_key(F.lit("GLD_Closure"), F.col("gld_bro_id"), F.col("event_date")).alias("task_key"),
        wire_json(metadata, ddl_type(START_METADATA_DDL)).alias("metadata"), "sourcedocument_data")


def dossier_closures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The level dossiers of removed wells that are still to close, dated on the removal."""
    return closure_tasks(Tables(spark, tables_dir)).select(
        "gld_bro_id", "gmw_bro_id", "event_date", "bro_domain", "registration_type", "request_type", "quality_regime")


def start_plan(tables: Tables, project_number: str | None = None) -> DataFrame:
    """Each start-sheet row with the action to take and the id of an earlier registration.

    ``registered`` when a stored start registration carries the row's object id (its id is the smallest
    completed one), ``no_nets`` when the row names no monitoring nets, else ``new``.
    """
    sheet = start_documents(tables.start_sheet)
    starts = registered_starts(tables.upload_tasks)
    earlier = starts.groupBy("_object_id").agg(
        F.min(F.when(F.col("status") == "COMPLETED", F.col("bro_id"))).alias("broId"))
    joined = sheet.join(earlier, sheet["objectIdAccountableParty"] == earlier["_object_id"], "left")
    action = (F.when(F.col("_object_id").isNotNull(), F.lit("registered"))
              .when(F.col("_doc.groundwater_monitoring_nets").isNull(), F.lit("no_nets"))
              .otherwise(F.lit("new")))
    return joined.select("*", action.alias("action"))


def start_tasks(planned: DataFrame, project_number: str | None = None) -> DataFrame:
    """Upload tasks for the rows to register: one dossier start registration each, regime IMBRO."""
    new = planned.where((F.col("action") == "new") & (F.size("errors") == 0))
    # Equal sheet rows are told apart by a count, so the key does not depend on where a row stands.
    new = new.withColumn("occurrence", F.row_number().over(Window.partitionBy("_doc").orderBy("sheet_row")))
    project = F.coalesce(F.lit(project_number).cast("string") if project_number is not None else F.lit(None),
                         F.col("projectNumber").cast("string"), F.lit(DEFAULT_PROJECT))
    party = F.col("deliveryAccountableParty").cast("string")
    metadata = F.struct(F.concat_ws(" ", F.col("objectIdAccountableParty"), F.lit("GLD_StartRegistration"))
                        .alias("request_reference"), party.alias("delivery_accountable_party"),
                        F.lit(None).cast("string").alias("bro_id"), F.lit("IMBRO").alias("quality_regime"),
                        F.lit(None).cast("string").alias("correction_reason"))
    return new.select(
        stable_key(F.lit("GLD_StartRegistration"), F.col("_doc"), F.col("occurrence")).alias("task_key"),
        F.lit(1).alias("step"), F.lit("GLD").alias("bro_domain"), project.alias("project_number"),
        F.lit("GLD_StartRegistration").alias("registration_type"), F.lit("registration").alias("request_type"),
        wire_json(metadata, ddl_type(START_METADATA_DDL)).alias("metadata"),
        wire_json(F.col("_doc"), ddl_type(START_DOCUMENT_DDL)).alias("sourcedocument_data"))


START_SHEET_COLUMNS = ["objectIdAccountableParty", "gmwBroId", "tubeNumber", "deliveryAccountableParty",
                       "groundwaterMonitoringNets", "projectNumber"]


def dossier_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every start-sheet row with the registered id (if any) and the action: registered, no_nets or new."""
    planned = start_plan(Tables(spark, tables_dir))
    return planned.select(*START_SHEET_COLUMNS, "broId", "action")


def completed_starts(tasks: DataFrame) -> DataFrame:
    """Completed dossier start registrations with an id, with the tube location code they name."""
    start = tasks.where((F.col("status") == "COMPLETED") & (F.col("registration_type") == "GLD_StartRegistration")
                        & F.col("bro_id").isNotNull())
    tube = whole_number(either_key("sourcedocument_data", "tube_number"))
    return start.select(tube_code(either_key("sourcedocument_data", "gmw_bro_id"), tube).alias("code"),
                        "bro_id", "updated_at", either_key("metadata", "quality_regime").alias("quality_regime"),
                        "uuid")


def has_bro_object(meta: Column) -> Column:
    return F.coalesce(F.get_json_object(meta, "$.bro").startswith("{"), F.lit(False))


def latest_per(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row with the latest ``updated_at`` per key (ties broken by uuid), by one aggregation."""
    best = F.max(F.struct("updated_at", "uuid", "bro_id"))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, F.col("_best.bro_id").alias("bro_id"))


def dossier_id_patches(tables: Tables) -> DataFrame:
    """Per location and id key (``gldIdImbro`` for IMBRO, else ``gldIdImbroA``): the id of the latest
    completed start registration of that tube, with the patched location metadata."""
    starts = completed_starts(tables.upload_tasks).withColumn(
        "id_key", F.when(F.col("quality_regime") == "IMBRO", F.lit("gldIdImbro")).otherwise(F.lit("gldIdImbroA")))
    latest = latest_per(starts.where(F.col("code").isNotNull()), ["code", "id_key"])
    locations = tables.locations.where(has_bro_object(F.col("extra_metadata"))).select("code", "extra_metadata")
    matched = latest.join(locations, "code")
    patched = F.when(F.col("id_key") == "gldIdImbro",
                     patch_document("extra_metadata", {"bro.gldIdImbro": F.col("bro_id")})) \
        .otherwise(patch_document("extra_metadata", {"bro.gldIdImbroA": F.col("bro_id")}))
    return matched.select("code", "id_key", F.col("bro_id").alias("gld_bro_id"), patched.alias("extra_metadata"))


def backfill_dossier_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed dossier start registrations written into the metadata of their locations."""
    return dossier_id_patches(Tables(spark, tables_dir))


def location_id_patches(tables: Tables) -> DataFrame:
    """Per location code: the latest completed start registration's id under ``bro.broid_gld_imbro``."""
    starts = completed_starts(tables.upload_tasks).where(F.col("code").isNotNull())
    latest = latest_per(starts, ["code"])
    locations = tables.locations.where(has_bro_object(F.col("extra_metadata"))).select("code", "extra_metadata")
    matched = latest.join(locations, "code")
    return matched.select("code", F.col("bro_id").alias("gld_bro_id"),
                          patch_document("extra_metadata", {"bro.broid_gld_imbro": F.col("bro_id")})
                          .alias("extra_metadata"))


def backfill_location_gld_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dossier ids written into locations under the key the delivery job reads."""
    return location_id_patches(Tables(spark, tables_dir))


def dossier_location_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dossier id named in location metadata, with its location, well, tube and sharing count."""
    locations = Tables(spark, tables_dir).locations
    named = locations.select("code", F.get_json_object("extra_metadata", "$.bro.broid_gld_imbro").alias("gld_bro_id")) \
        .where(F.col("gld_bro_id").isNotNull())
    counts = named.groupBy("gld_bro_id").agg(F.count(F.lit(1)).alias("locations_for_dossier"))
    well = F.regexp_extract("code", TUBE_CODE_PATTERN, 1)
    tube = F.regexp_extract("code", TUBE_CODE_PATTERN, 2)
    return named.join(counts, "gld_bro_id").select(
        "code", "gld_bro_id", F.when(well != "", well).alias("gmw_bro_id"),
        F.when(tube != "", tube.cast("long")).alias("tube_number"), "locations_for_dossier")

