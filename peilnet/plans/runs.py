"""Job runs that write their results: outbox tasks, rejects, quarantines, sheets and new snapshots.

Each run takes the landed tables and an output folder, writes below it and returns the paths it wrote.
Outbox writes skip tasks already present, and snapshots go to new folders, so a rerun adds nothing and
never overwrites an input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peilnet.functions.jsondoc import patch_document, stable_key, wire_json
from peilnet.plans import corrections as C
from peilnet.plans import dossiers as D
from peilnet.plans import tasks as T
from peilnet.plans import wells as P
from peilnet.schemas import ddl_type
from peilnet.session import materialize
from peilnet.sources.outbox import read_members, write_outbox
from peilnet.sources.snapshots import DELETE, PATCH, apply_changes, change_set
from peilnet.sources.tables import SHEET_WRITE, Tables

METADATA_DDL = ("request_reference string, delivery_accountable_party string, bro_id string, quality_regime string, "
                "correction_reason string")


def _metadata(reference: Column, party: Column, bro_id: Column, regime: Column, reason: Column) -> Column:
    record = F.struct(reference.alias("request_reference"), party.alias("delivery_accountable_party"),
                      bro_id.alias("bro_id"), regime.alias("quality_regime"), reason.alias("correction_reason"))
    return wire_json(record, ddl_type(METADATA_DDL))


def _none() -> Column:
    return F.lit(None).cast("string")


def run_well_registrations(spark: SparkSession, tables_dir: str, out_dir: str, kvk: str = P.DEFAULT_KVK,
                           project_number: str = P.DEFAULT_PROJECT) -> dict[str, str]:
    """Registration tasks of the valid sheet wells to the outbox; invalid wells, with their errors, to rejects.
    One invalid well never stops the others."""
    checked = P.checked_sheet_wells(Tables(spark, tables_dir).well_sheet, kvk).cache()
    valid, rejects = checked.where(F.size("errors") == 0), checked.where(F.size("errors") > 0)
    tasks = P.registration_tasks(valid, kvk, project_number).withColumn(
        "metadata", _metadata(F.col("request_reference"), F.lit(kvk), _none(), F.lit("IMBRO"), _none()))
    paths = {"outbox": f"{out_dir}/outbox", "rejects": f"{out_dir}/rejects"}
    write_outbox(spark, tasks, paths["outbox"])
    rejects.select(F.col("object_id_accountable_party").alias("putnaam"), "first_row_ord", "errors") \
        .write.mode("overwrite").parquet(paths["rejects"])
    checked.unpersist()
    return paths


def run_well_moves(spark: SparkSession, tables_dir: str, out_dir: str, kvk: str = P.DEFAULT_KVK,
                   project_number: str = P.DEFAULT_PROJECT) -> dict[str, str]:
    """Move tasks to the outbox; move-sheet rows naming unknown wells to the quarantine."""
    tasks, unknown = P.move_tasks(Tables(spark, tables_dir), kvk, project_number)
    tasks = tasks.withColumn("metadata", _metadata(
        F.concat(F.lit("move "), F.col("gmw_bro_id")), F.lit(kvk), F.col("gmw_bro_id"), F.col("quality_regime"),
        F.col("correction_reason")))
    paths = {"outbox": f"{out_dir}/outbox", "quarantine": f"{out_dir}/quarantine"}
    write_outbox(spark, tasks, paths["outbox"])
    unknown.write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def run_well_replacements(spark: SparkSession, tables_dir: str, out_dir: str, kvk: str = P.DEFAULT_KVK,
                          project_number: str = P.DEFAULT_PROJECT,
                          request_reference: str = P.DEFAULT_REPLACE_REFERENCE) -> dict[str, str]:
    """Replace tasks to the outbox; rebuilt wells failing validation to rejects."""
    tasks, rejects = P.replacement_tasks(Tables(spark, tables_dir), kvk, project_number, request_reference)
    tasks = tasks.withColumn("metadata", _metadata(
        F.col("request_reference"), F.lit(kvk), F.col("bro_id"), F.col("quality_regime"), F.col("correction_reason")))
    paths = {"outbox": f"{out_dir}/outbox", "rejects": f"{out_dir}/rejects"}
    write_outbox(spark, tasks, paths["outbox"])
    rejects.select("bro_id", "errors").write.mode("overwrite").parquet(paths["rejects"])
    return paths


def run_assembled_wells(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Rebuilt construction documents of valid wells, the invalid ones with errors, and tubes of unknown wells."""
    tables = Tables(spark, tables_dir)
    rebuilt = P.rebuilt_wells(tables).select(
        "bro_id", wire_json(F.col("_doc"), ddl_type(P.W.CONSTRUCTION_DDL)).alias("sourcedocument_data"), "errors")
    paths = {name: f"{out_dir}/{name}" for name in ("documents", "rejects", "quarantine")}
    rebuilt.where(F.size("errors") == 0).drop("errors").write.mode("overwrite").parquet(paths["documents"])
    rebuilt.where(F.size("errors") > 0).write.mode("overwrite").parquet(paths["rejects"])
    P.unknown_well_tubes(tables).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def run_tube_validation(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Stored tubes split into a valid table and a rejects table with every error."""
    checked = P.tube_validation(Tables(spark, tables_dir).tubes.dropDuplicates())
    paths = {"valid": f"{out_dir}/valid", "rejects": f"{out_dir}/rejects"}
    checked.where(F.size("errors") == 0).drop("errors").write.mode("overwrite").parquet(paths["valid"])
    checked.where(F.size("errors") > 0).select("uuid", "gmw_bro_id", "tube_number", "errors") \
        .write.mode("overwrite").parquet(paths["rejects"])
    return paths


def run_merge_dossiers(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Delete-then-register task pairs to the outbox (``step`` orders them) and the delete-list sheet."""
    tables = Tables(spark, tables_dir)
    # Repeated pairs of the sheet are told apart by a count, so a key does not depend on where its row stands.
    repeats = Window.partitionBy("source_uuid", "target_id", "step").orderBy("sheet_row", "position")
    merged = D.merge_tasks(tables).withColumn("occurrence", F.row_number().over(repeats)).withColumn(
        "task_key", stable_key(F.lit("merge"), F.col("source_uuid"), F.col("target_id"), F.col("occurrence")))
    paths = {"outbox": f"{out_dir}/outbox", "sheet": f"{out_dir}/delete_sheet"}
    write_outbox(spark, merged, paths["outbox"])
    D.write_delete_sheet(tables, paths["sheet"])
    return paths


def run_dossier_starts(spark: SparkSession, tables_dir: str, out_dir: str,
                       project_number: str | None = None) -> dict[str, str]:
    """Start registrations of new sheet rows to the outbox; the sheet written back with ``broId`` and action."""
    planned = D.start_plan(Tables(spark, tables_dir)).cache()
    paths = {"outbox": f"{out_dir}/outbox", "sheet": f"{out_dir}/start_sheet"}
    write_outbox(spark, D.start_tasks(planned, project_number), paths["outbox"])
    (planned.orderBy("sheet_row").select(*D.START_SHEET_COLUMNS, "broId", "action")
     .write.mode("overwrite").options(**SHEET_WRITE).csv(paths["sheet"]))
    planned.unpersist()
    return paths


def repaired_snapshot(tasks: DataFrame) -> DataFrame:
    """Stored tasks with the repair rules applied as field patches (other fields and tasks unchanged)."""
    repaired = T.repaired_tasks(tasks)
    columns = [c for c in tasks.columns if c != "uuid"]
    return apply_changes(tasks, change_set(repaired, "uuid", PATCH, 1, columns, T.REPAIR_FIELDS), "uuid")


def run_repairs(spark: SparkSession, tasks_path: str, out_path: str) -> str:
    """Write the repaired upload-task snapshot to a new folder; running it on its own output changes nothing."""
    if tasks_path.rstrip("/") == out_path.rstrip("/"):
        raise ValueError("a snapshot is never written over its input")
    repaired_snapshot(spark.read.parquet(tasks_path)).write.mode("overwrite").parquet(out_path)
    return out_path


def run_purge(spark: SparkSession, tasks_path: str, out_path: str) -> str:
    """Write an upload-task snapshot without the processing tasks whose XML was invalid."""
    if tasks_path.rstrip("/") == out_path.rstrip("/"):
        raise ValueError("a snapshot is never written over its input")
    tasks = spark.read.parquet(tasks_path)
    columns = [c for c in tasks.columns if c != "uuid"]
    deletes = change_set(T.invalid_tasks(tasks).select("uuid"), "uuid", DELETE, 1, columns)
    apply_changes(tasks, deletes, "uuid").write.mode("overwrite").parquet(out_path)
    return out_path


def backfilled_locations(tables: Tables) -> DataFrame:
    """Locations with both kinds of dossier-id patches applied (other keys and locations unchanged)."""
    locations = tables.locations
    keyed = D.dossier_id_patches(tables).groupBy("code").pivot("id_key", ["gldIdImbro", "gldIdImbroA"]) \
        .agg(F.first("gld_bro_id"))
    read_ids = D.location_id_patches(tables).select("code", F.col("gld_bro_id").alias("_read_id"))
    joined = locations.join(keyed, "code", "left").join(read_ids, "code", "left")
    meta = F.col("extra_metadata")
    meta = F.when(F.col("gldIdImbro").isNotNull(), patch_document(meta, {"bro.gldIdImbro": F.col("gldIdImbro")})) \
        .otherwise(meta)
    meta = F.when(F.col("gldIdImbroA").isNotNull(),
                  patch_document(meta, {"bro.gldIdImbroA": F.col("gldIdImbroA")})).otherwise(meta)
    meta = F.when(F.col("_read_id").isNotNull(),
                  patch_document(meta, {"bro.broid_gld_imbro": F.col("_read_id")})).otherwise(meta)
    return joined.select(*[meta.alias(c) if c == "extra_metadata" else F.col(c) for c in locations.columns])


def run_backfill(spark: SparkSession, tables_dir: str, out_path: str) -> str:
    """Write a new locations snapshot carrying the dossier ids of completed start registrations."""
    backfilled_locations(Tables(spark, tables_dir)).write.mode("overwrite").parquet(out_path)
    return out_path


def run_dossier_closures(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Closures of removed wells' level dossiers to the outbox."""
    paths = {"outbox": f"{out_dir}/outbox"}
    write_outbox(spark, D.closure_tasks(Tables(spark, tables_dir)), paths["outbox"])
    return paths


def run_document_validation(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Stored tasks whose document fits its record, and the others, with path and rule of every error."""
    checked = T.checked_documents(Tables(spark, tables_dir).upload_tasks).cache()
    paths = {"valid": f"{out_dir}/valid", "quarantine": f"{out_dir}/quarantine"}
    checked.where(F.size("errors") == 0).drop("errors").write.mode("overwrite").parquet(paths["valid"])
    checked.where(F.size("errors") > 0).write.mode("overwrite").parquet(paths["quarantine"])
    checked.unpersist()
    return paths


def run_replacements(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Replace tasks for corrected level additions to the outbox, with the measurement versions they carry.

    What earlier runs into ``out_dir`` have sent counts as carried, so a second run adds nothing.
    """
    tables = Tables(spark, tables_dir)
    paths = {"outbox": f"{out_dir}/outbox", "members": f"{out_dir}/members"}
    sent = read_members(spark, paths["members"], paths["outbox"])
    members = tables.delivery_members if sent is None else tables.delivery_members.unionByName(sent)
    tasks = materialize(C.replacement_additions(tables, members))
    carried = tasks.select("task_key", F.explode("members").alias("m")).select("task_key", "m.*")
    write_outbox(spark, tasks, paths["outbox"], carried, paths["members"])
    return paths


def run_current_wells(spark: SparkSession, tables_dir: str, out_dir: str, as_of: str = C.AS_OF) -> dict[str, str]:
    """The present state of registered wells and tubes; events of unknown wells go to the quarantine."""
    paths = {"state": f"{out_dir}/state", "quarantine": f"{out_dir}/quarantine"}
    C.current_well_state(spark, tables_dir, as_of).write.mode("overwrite").parquet(paths["state"])
    C.events_of_unknown_wells(Tables(spark, tables_dir)).write.mode("overwrite").parquet(paths["quarantine"])
    return paths
