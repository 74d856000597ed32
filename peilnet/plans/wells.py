"""Wells: registration from the sheet, rebuilding registered wells, moves, replacements and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peilnet.functions.jsondoc import stable_key, wire_json
from peilnet.operators import wells as W
from peilnet.operators.validation import errors_column, split_valid
from peilnet.schemas import ddl_type
from peilnet.sources.tables import Tables

DEFAULT_KVK = "00000000"
DEFAULT_PROJECT = "0"
DEFAULT_REPLACE_REFERENCE = "GMW correctie"
TUBE_OUTPUT = ["row_ord", "putnaam", "tube_number", "tube_type", "artesian_well_cap_present",
               "sediment_sump_present", "number_of_geo_ohm_cables", "tube_top_diameter", "variable_diameter",
               "tube_status", "tube_top_position", "tube_top_positioning_method", "tube_packing_material",
               "tube_material", "glue", "screen_length", "sock_material", "plain_tube_part_length",
               "sediment_sump_length"]


def sheet_tubes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sheet row as a monitoring tube: minimum lengths, zero sump as none, no cables."""
    sheet = Tables(spark, tables_dir).well_sheet
    return sheet.select("row_ord", "putnaam", *W.sheet_tube_columns()).select(*TUBE_OUTPUT)


def date_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet construction dates as the text the well document carries."""
    sheet = Tables(spark, tables_dir).well_sheet
    return sheet.select("row_ord", W.construction_date_text(F.col("inrichtingsdatum")).alias("well_construction_date"))


def business_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object id, NITG code and coordinate text of each sheet row."""
    sheet = Tables(spark, tables_dir).well_sheet
    return sheet.select("row_ord", F.col("putnaam").alias("object_id_accountable_party"),
                        W.nitg_code(F.col("putnaam")).alias("nitg_code"),
                        W.delivered_location(F.col("x_coordinaat_rd"), F.col("y_coordinaat_rd"))
                        .alias("delivered_location"))


SHEET_WELL_OUTPUT = ["object_id_accountable_party", "nitg_code", "delivery_context", "construction_standard",
                     "initial_function", "ground_level_stable", "well_stability", "well_head_protector",
                     "well_construction_date", "delivered_location", "horizontal_positioning_method",
                     "ground_level_position", "ground_level_positioning_method", "owner",
                     "local_vertical_reference_point", "vertical_datum", "offset", "number_of_monitoring_tubes"]


def sheet_wells(spark: SparkSession, tables_dir: str, kvk: str = DEFAULT_KVK) -> DataFrame:
    """Sheet rows grouped into wells, with the tube numbers in row order."""
    wells = W.sheet_wells(Tables(spark, tables_dir).well_sheet, kvk)
    return wells.select(*SHEET_WELL_OUTPUT, F.transform("monitoring_tubes", lambda t: t.getField("tube_number"))
                        .alias("tube_numbers"))


def checked_sheet_wells(sheet: DataFrame, kvk: str) -> DataFrame:
    """Sheet wells with their construction document and its errors; a row without a name is a well of its
    own that fails on its object id."""
    named = W.sheet_wells(sheet, kvk)
    named = named.withColumn("_doc", W.construction_document(named))
    unnamed_rows = sheet.where(F.col("putnaam").isNull())
    unnamed = W.sheet_wells(unnamed_rows.withColumn("putnaam", F.concat(F.lit("\u0000"), F.col("row_ord"))), kvk)
    # The missing name is the one error of naming: the code derived from it is not reported a second time.
    unnamed = (unnamed.withColumn("object_id_accountable_party", F.lit(None).cast("string"))
               .withColumn("nitg_code", F.lit("")))
    unnamed = unnamed.withColumn("_doc", W.construction_document(unnamed))
    both = named.unionByName(unnamed)
    return both.withColumn("errors", W.construction_errors(F.col("_doc")))


def sheet_rejects(spark: SparkSession, tables_dir: str, kvk: str = DEFAULT_KVK) -> DataFrame:
    """Sheet wells that cannot be registered, with every error found."""
    checked = checked_sheet_wells(Tables(spark, tables_dir).well_sheet, kvk)
    _, rejects = split_valid(checked)
    return rejects.select(F.col("object_id_accountable_party").alias("putnaam"), "first_row_ord", "errors")


def registration_tasks(wells: DataFrame, kvk: str, project_number: str) -> DataFrame:
    """Valid sheet wells as construction registration tasks."""
    return wells.select(
        "object_id_accountable_party", F.col("object_id_accountable_party").alias("request_reference"),
        "nitg_code", "number_of_monitoring_tubes", F.lit(kvk).alias("delivery_accountable_party"),
        F.lit(str(project_number)).alias("project_number"), F.lit("GMW").alias("bro_domain"),
        F.lit("GMW_Construction").alias("registration_type"), F.lit("registration").alias("request_type"),
        F.lit("IMBRO").alias("quality_regime"),
        stable_key(F.lit("GMW_Construction"), F.lit("registration"), F.col("object_id_accountable_party"),
                   F.col("_doc")).alias("task_key"),
        wire_json(F.col("_doc"), ddl_type(W.CONSTRUCTION_DDL)).alias("sourcedocument_data"))


def well_registrations(spark: SparkSession, tables_dir: str, kvk: str = DEFAULT_KVK,
                       project_number: str = DEFAULT_PROJECT) -> DataFrame:
    """One construction registration task per valid sheet well; invalid wells are left to the rejects."""
    checked = checked_sheet_wells(Tables(spark, tables_dir).well_sheet, kvk)
    valid, _ = split_valid(checked)
    return registration_tasks(valid, kvk, project_number)


def nest_tubes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tubes with cables and electrodes normalised and sorted, with their counts (landed copies once)."""
    tubes = Tables(spark, tables_dir).tubes.dropDuplicates()
    cables = W.normalise_cables(F.col("geo_ohm_cables"))
    electrodes = F.aggregate(F.coalesce(cables, F.array().cast(f"array<{W.CABLE_DDL}>")), F.lit(0).cast("long"),
                             lambda acc, c: acc + F.size(c.getField("electrodes")))
    return tubes.select("uuid", "gmw_bro_id", "tube_number",
                        F.coalesce(F.size(cables), F.lit(0)).cast("long").alias("cable_count"),
                        electrodes.alias("electrode_count"), cables.alias("geo_ohm_cables"))


def tube_validation(tubes: DataFrame) -> DataFrame:
    """Each stored tube with its errors at every depth (paths 0-based, in stored order)."""
    record = F.struct(*[F.col(c) for c in W.TUBE_FIELDS])
    return tubes.select("*", errors_column(*W.tube_errors(record)).alias("errors"))


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered tubes checked against the tube record; valid flag and errors per tube."""
    checked = tube_validation(Tables(spark, tables_dir).tubes.dropDuplicates())
    return checked.select("uuid", (F.size("errors") == 0).alias("valid"), "errors")


def rebuilt_wells(tables: Tables) -> DataFrame:
    """Registered wells rebuilt with their tubes, with the document and its errors."""
    wells = W.assemble_wells(tables.wells, tables.tubes)
    return (wells.withColumn("_doc", W.construction_document(wells))
            .withColumn("errors", W.construction_errors(F.col("_doc"))))


def unknown_well_tubes(tables: Tables) -> DataFrame:
    """Tubes whose well id names no registered well (quarantined)."""
    return tables.tubes.join(tables.wells.select(F.col("bro_id").alias("gmw_bro_id")), "gmw_bro_id", "left_anti")


def assemble_wells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registered well rebuilt with its tubes as a construction document."""
    wells = W.assemble_wells(Tables(spark, tables_dir).wells, Tables(spark, tables_dir).tubes)
    return wells.select("bro_id", "object_id_accountable_party", "nitg_code", "well_construction_date",
                        "delivered_location", "number_of_monitoring_tubes",
                        F.transform("monitoring_tubes", lambda t: t.getField("tube_number")).alias("tube_numbers"))


def first_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first registry record per well id by landing order."""
    return W.first_records(Tables(spark, tables_dir).wells).select("bro_id", "uuid", "row_ord")


def candidates(moves: DataFrame) -> DataFrame:
    """Move-sheet rows for wells (id starts with GMW) whose internal id ends in -1, that suffix stripped once."""
    keep = (F.coalesce(F.col("gmw").startswith("GMW"), F.lit(False))
            & F.coalesce(F.col("internal_id").endswith("-1"), F.lit(False)))
    return moves.where(keep).select(F.regexp_replace("internal_id", "-1$", "").alias("internal_id"),
                                    "gmw", "old_date", "new_date")


def move_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move-sheet rows that correct a well's dates."""
    return candidates(Tables(spark, tables_dir).move_sheet)


def move_tasks(tables: Tables, kvk: str, project_number: str) -> tuple[DataFrame, DataFrame]:
    """Move tasks for the candidates whose well is registered, and the candidates naming unknown wells."""
    wells = W.assemble_wells(tables.wells, tables.tubes)
    moves = candidates(tables.move_sheet)
    known = moves.join(wells, moves["gmw"] == wells["bro_id"])
    unknown = moves.join(wells.select("bro_id"), moves["gmw"] == wells["bro_id"], "left_anti")
    moved = (known.withColumn("object_id_accountable_party", F.col("internal_id"))
             .withColumn("well_construction_date", F.col("new_date"))
             .withColumn("date_to_be_corrected", F.col("old_date")))
    doc = W.construction_document(moved)
    tasks = moved.select(
        F.col("gmw").alias("gmw_bro_id"), "object_id_accountable_party", "well_construction_date",
        "date_to_be_corrected", "number_of_monitoring_tubes", F.lit("GMW").alias("bro_domain"),
        F.lit("GMW_Construction").alias("registration_type"), F.lit("move").alias("request_type"),
        F.lit("IMBRO").alias("quality_regime"), F.lit("eigenCorrectie").alias("correction_reason"),
        F.lit(kvk).alias("delivery_accountable_party"), F.lit(str(project_number)).alias("project_number"),
        stable_key(F.lit("move"), F.col("gmw"), doc).alias("task_key"),
        wire_json(doc, ddl_type(W.CONSTRUCTION_DDL)).alias("sourcedocument_data"))
    return tasks, unknown


def well_moves(spark: SparkSession, tables_dir: str, kvk: str = DEFAULT_KVK,
               project_number: str = DEFAULT_PROJECT) -> DataFrame:
    """Move tasks correcting the construction date of registered wells listed in the move sheet."""
    tasks, _ = move_tasks(Tables(spark, tables_dir), kvk, project_number)
    return tasks.select("gmw_bro_id", "object_id_accountable_party", "well_construction_date",
                        "date_to_be_corrected", "number_of_monitoring_tubes", "registration_type", "request_type",
                        "quality_regime", "correction_reason", "delivery_accountable_party", "sourcedocument_data")


def replacement_tasks(tables: Tables, kvk: str, project_number: str,
                      request_reference: str) -> tuple[DataFrame, DataFrame]:
    """Replace tasks for valid rebuilt wells that carry a NITG code, and the wells failing validation."""
    rebuilt = rebuilt_wells(tables).where(F.col("nitg_code").isNotNull())
    valid, rejects = split_valid(rebuilt)
    code = F.when(F.col("nitg_code") != "", F.col("nitg_code")).otherwise(F.col("bro_id"))
    replaced = (valid.withColumn("object_id_accountable_party", F.concat(F.lit("Correctie_"), code))
                .withColumn("nitg_code", F.lit(None).cast("string")))
    doc = W.construction_document(replaced)
    tasks = replaced.select(
        "bro_id", "object_id_accountable_party", "nitg_code", "number_of_monitoring_tubes",
        F.lit("GMW").alias("bro_domain"), F.lit("GMW_Construction").alias("registration_type"),
        F.lit("replace").alias("request_type"), F.lit("IMBRO/A").alias("quality_regime"),
        F.lit("inOnderzoek").alias("correction_reason"), F.lit(kvk).alias("delivery_accountable_party"),
        F.lit(str(project_number)).alias("project_number"), F.lit(request_reference).alias("request_reference"),
        stable_key(F.lit("replace"), F.col("bro_id"), doc).alias("task_key"),
        wire_json(doc, ddl_type(W.CONSTRUCTION_DDL)).alias("sourcedocument_data"))
    return tasks, rejects


def well_replacements(spark: SparkSession, tables_dir: str, kvk: str = DEFAULT_KVK,
                      project_number: str = DEFAULT_PROJECT,
                      request_reference: str = DEFAULT_REPLACE_REFERENCE) -> DataFrame:
    """Replace tasks under IMBRO/A for registered wells with a NITG code: correction id set, code cleared."""
    tasks, _ = replacement_tasks(Tables(spark, tables_dir), kvk, project_number, request_reference)
    return tasks.select("bro_id", "object_id_accountable_party", "nitg_code", "number_of_monitoring_tubes",
                        "registration_type", "request_type", "quality_regime", "correction_reason",
                        "sourcedocument_data")


def well_tube_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered wells checked against their tube records and monitored locations."""
    t = Tables(spark, tables_dir)
    known = t.wells.select(F.col("bro_id").alias("gmw_bro_id")).distinct().withColumn("known", F.lit(True))
    tubes = t.tubes.groupBy("gmw_bro_id").agg(
        F.count(F.lit(1)).alias("tube_records"), F.count_distinct("tube_number").alias("distinct_tube_numbers"),
        F.max("tube_number").alias("max_tube_number"))
    well_of_code = F.regexp_extract("code", r"^(.+)-[0-9]{3}$", 1)
    located = (t.locations.select(well_of_code.alias("gmw_bro_id")).where(F.col("gmw_bro_id") != "")
               .groupBy("gmw_bro_id").agg(F.count(F.lit(1)).alias("locations")))
    ids = known.select("gmw_bro_id").unionByName(tubes.select("gmw_bro_id")).distinct()
    return (ids.join(known, "gmw_bro_id", "left").join(tubes, "gmw_bro_id", "left")
            .join(located, "gmw_bro_id", "left")
            .select("gmw_bro_id", F.coalesce("known", F.lit(False)).alias("known"),
                    F.coalesce("tube_records", F.lit(0)).cast("long").alias("tube_records"),
                    F.coalesce("distinct_tube_numbers", F.lit(0)).cast("long").alias("distinct_tube_numbers"),
                    "max_tube_number", F.coalesce("locations", F.lit(0)).cast("long").alias("locations")))


def sheet_vs_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each sheet well name is already registered as a well's object id, and under which ids."""
    t = Tables(spark, tables_dir)
    names = t.well_sheet.where(F.col("putnaam").isNotNull()).select("putnaam").distinct()
    registered = t.wells.select(F.col("object_id_accountable_party").alias("putnaam"), "bro_id")
    ids = (names.join(registered, "putnaam", "left").groupBy("putnaam")
           .agg(F.array_sort(F.collect_set("bro_id")).alias("bro_ids")))
    return ids.select("putnaam", (F.size("bro_ids") > 0).alias("registered"), "bro_ids")
