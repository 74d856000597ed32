"""Level measurements: pending rows, procedures, chunks and the level-addition documents built from them."""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peilnet.functions.jsondoc import stable_key, stable_uuid, wire_json
from peilnet.functions.quality import censor_reason, censoring_limit, quality_status as status_of
from peilnet.functions.timetext import LOCAL_ZONE, local_time_text as local_text, utc_date_text
from peilnet.operators import measurements as M
from peilnet.operators.validation import element_errors, errors_column, required, split_valid
from peilnet.schemas import MEASUREMENT_COLUMNS, ddl_type
from peilnet.sources.tables import Tables

LEVEL_TYPES = (28, 911)
DEFAULT_KVK = "00000000"
DEFAULT_PROJECT = "0"
PROCEDURE_COLUMNS = ["series_id", "procedure_idx", "start_time", "end_time", "observation_type",
                     "process_reference", "evaluation_procedure", "measurement_instrument_type",
                     "air_pressure_compensation_type"]


def pending_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current measurements not yet delivered: code not exactly ``V`` and a value present. Columns unchanged."""
    m = Tables(spark, tables_dir).measurements
    return M.current_versions(m).where(M.is_pending()).select(*MEASUREMENT_COLUMNS)


def quality_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry quality-control status of each current measurement, from its flag."""
    m = M.current_versions(Tables(spark, tables_dir).measurements)
    return m.select("measurement_id", "flag", status_of("flag").alias("status_quality_control"))


def series_limits(tables: Tables) -> DataFrame:
    """Censoring limits per series, from the location its ``location_code`` names (small: one row per series)."""
    limits = M.location_limits(tables.locations, require_dossier=False)
    return (tables.timeseries.select("series_id", "location_code")
            .join(limits, F.col("location_code") == F.col("code"), "left")
            .select("series_id", "upper_limit", "lower_limit"))


def censoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Censoring reason and limit of every current measurement; null values are kept here."""
    t = Tables(spark, tables_dir)
    m = M.current_versions(t.measurements)
    joined = m.join(series_limits(t), "series_id", "left")
    reason = censor_reason(F.col("value"), status_of("flag"), F.col("detection_limit"))
    return joined.select("measurement_id", reason.alias("censor_reason"),
                         censoring_limit(reason, F.col("upper_limit"), F.col("lower_limit"))
                         .alias("censoring_limitvalue"))


def local_time_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current measurement's UTC time and its Europe/Amsterdam text with offset."""
    m = M.with_utc_time(M.current_versions(Tables(spark, tables_dir).measurements))
    return m.select("measurement_id", "utc_time", local_text("utc_time").alias("local_time"))


def time_value_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deliverable measurement as a registry time-value pair."""
    t = Tables(spark, tables_dir)
    m = M.deliverable(t.measurements).join(series_limits(t), "series_id", "left")
    pair = M.time_value_pair(F.col("upper_limit"), F.col("lower_limit"))
    return m.select("measurement_id", pair.alias("p")).select("measurement_id", "p.*")


def procedure_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One closed interval per procedure of every series, with its five attributes."""
    return M.procedure_intervals(Tables(spark, tables_dir).timeseries).select(*PROCEDURE_COLUMNS)


def location_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dossier id and censoring limits of each location that names a dossier."""
    return M.location_limits(Tables(spark, tables_dir).locations)


def level_series(locations: DataFrame, timeseries: DataFrame) -> DataFrame:
    """Locations paired with their level series (types 28, 911), kept where exactly one series exists."""
    series = (timeseries.where(F.col("observation_type").isin(*LEVEL_TYPES))
              .select("series_id", "location_code", "observation_type"))
    joined = series.join(locations.select("code"), F.col("location_code") == F.col("code"))
    return (joined.groupBy("code", "observation_type")
            .agg(F.count(F.lit(1)).alias("_series"), F.min("series_id").alias("series_id"))
            .where(F.col("_series") == 1).drop("_series"))


def unique_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(location, level type) pairs with exactly one series, and that series."""
    t = Tables(spark, tables_dir)
    return level_series(t.locations, t.timeseries).select("code", "observation_type", "series_id")


def matched_measurements(tables: Tables, newest_only: bool = True, keep_censored: bool = False) -> DataFrame:
    """Deliverable measurements joined to every procedure of their series whose closed interval holds them."""
    return M.assign_procedures(M.deliverable(tables.measurements, newest_only, keep_censored),
                               M.procedure_intervals(tables.timeseries))


def chunked(tables: Tables, size: int, newest_only: bool = True, keep_censored: bool = False,
            carried: DataFrame | None = None) -> DataFrame:
    """Matched measurements numbered into chunks (see :func:`peilnet.operators.measurements.assign_chunks`),
    without the matches that an earlier task still carries."""
    matched = matched_measurements(tables, newest_only, keep_censored)
    if carried is not None:
        matched = matched.join(carried, ["measurement_id", "last_modified", "procedure_idx"], "left_anti")
    return M.assign_chunks(matched, size)


def assign_procedures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deliverable measurement with each procedure whose closed interval holds its time."""
    matched = matched_measurements(Tables(spark, tables_dir))
    return matched.select("measurement_id", "series_id", "procedure_idx", F.col("utc_time").alias("time"))


def assign_chunks(spark: SparkSession, tables_dir: str, size: int = M.DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Position and chunk number of each match within its (series, procedure), ordered by time then id."""
    chunks = chunked(Tables(spark, tables_dir), size)
    return chunks.select("measurement_id", "series_id", "procedure_idx", "chunk", "position")


def due_documents(spark: SparkSession, tables_dir: str, size: int = M.DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Which delivery documents are due: one summary row per chunk of every series and procedure."""
    chunks = chunked(Tables(spark, tables_dir), size)
    ordered = F.struct("utc_time", "measurement_id", local_text("utc_time").alias("local"))
    return (chunks.groupBy("series_id", "procedure_idx", "chunk")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.min("utc_time").alias("first_time"),
                 F.max("utc_time").alias("last_time"),
                 F.count_if(F.col("flag") < 2).alias("approved"),
                 M.ordered_field(F.collect_list(ordered), "local").alias("local_times")))


TVP_DDL = ("struct<time:string,value:double,status_quality_control:string,censor_reason:string,"
           "censoring_limitvalue:double>")


def chunk_rows(tables: Tables, size: int, newest_only: bool = True, keep_censored: bool = False,
               carried: DataFrame | None = None) -> DataFrame:
    """One row per chunk with its bounds, procedure attributes, pairs in order and its member versions."""
    chunks = chunked(tables, size, newest_only, keep_censored, carried)
    pair = M.time_value_pair()
    if keep_censored:  # only a measurement without a value has a censoring limit
        chunks = chunks.join(series_limits(tables), "series_id", "left")
        pair = M.time_value_pair(F.col("upper_limit"), F.col("lower_limit"))
    keyed = F.struct("utc_time", "measurement_id", "last_modified", F.col("time").alias("time_text"),
                     pair.alias("pair"))
    docs = (chunks.groupBy("series_id", "procedure_idx", "chunk")
            .agg(F.array_sort(F.collect_list(keyed)).alias("_rows"),
                 F.min("utc_time").alias("first_time"), F.max("utc_time").alias("last_time")))
    procedures = M.procedure_intervals(tables.timeseries)
    docs = docs.join(procedures, ["series_id", "procedure_idx"])
    last = F.element_at("_rows", -1)
    return docs.select(
        "series_id", "procedure_idx", "chunk", "first_time", "last_time",
        F.size("_rows").cast("long").alias("pair_count"),
        utc_date_text("last_time").alias("date"),
        utc_date_text("first_time").alias("begin_position"),
        utc_date_text("last_time").alias("end_position"),
        last.getField("time_text").alias("result_time"),
        "observation_type", "evaluation_procedure", "measurement_instrument_type", "process_reference",
        "air_pressure_compensation_type", "start_text", "end_text",
        F.transform("_rows", lambda r: r.getField("pair")).alias("pairs"),
        F.transform("_rows", lambda r: F.struct(r.getField("measurement_id").alias("measurement_id"),
                                                r.getField("last_modified").alias("last_modified")))
        .alias("members"),
    )


def _validation_status(observation_type):
    return F.when(observation_type == "reguliereMeting", F.lit("voorlopig")).otherwise(F.lit(None).cast("string"))


def chunk_documents(spark: SparkSession, tables_dir: str, kvk: str = DEFAULT_KVK,
                    size: int = M.DEFAULT_CHUNK_SIZE,
                    keep_censored: bool = False) -> DataFrame:
    """One level-addition document per chunk: dates, procedure attributes, investigator and ordered pairs.

    With ``keep_censored`` measurements without a value go out too, with their censoring reason and limit.
    """
    docs = chunk_rows(Tables(spark, tables_dir), size, keep_censored=keep_censored)
    return docs.select(
        "series_id", "procedure_idx", "chunk", "date", "begin_position", "end_position", "result_time",
        "observation_type", "evaluation_procedure", "measurement_instrument_type", "process_reference",
        "air_pressure_compensation_type", F.lit(kvk).alias("investigator_kvk"),
        _validation_status(F.col("observation_type")).alias("validation_status"),
        F.col("pairs").cast(f"array<{TVP_DDL}>").alias("pairs"))


ADDITION_DDL = (
    "date string, observation_id string, observation_process_id string, measurement_timeseries_id string, "
    "validation_status string, investigator_kvk string, observation_type string, evaluation_procedure string, "
    "measurement_instrument_type string, process_reference string, air_pressure_compensation_type string, "
    f"begin_position string, end_position string, result_time string, time_value_pairs array<{TVP_DDL}>")
METADATA_DDL = (
    "request_reference string, delivery_accountable_party string, bro_id string, quality_regime string, "
    "correction_reason string")

ADDITION_REQUIRED = ["investigator_kvk", "observation_type", "evaluation_procedure",
                     "measurement_instrument_type", "process_reference", "begin_position", "end_position",
                     "time_value_pairs"]


def addition_errors(doc: Column) -> Column:
    """Errors of a level-addition document against its record: required fields and each pair's time."""
    singles = [required(name, doc.getField(name)) for name in ADDITION_REQUIRED]
    pairs = element_errors(doc.getField("time_value_pairs"), "time_value_pairs",
                           lambda p, base: [required(F.concat(base, F.lit("time")), p.getField("time"))])
    return errors_column(*singles, pairs)


def run_stamp(run_time: _dt.datetime | None = None) -> str:
    """The run time as Europe/Amsterdam wall time followed by a literal ``Z``, as request references carry it."""
    moment = run_time or _dt.datetime.now(_dt.timezone.utc)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=_dt.timezone.utc)
    return moment.astimezone(ZoneInfo(LOCAL_ZONE)).strftime("%Y-%m-%dT%H:%M:%SZ")


def level_addition_tasks(tables: Tables, prefix: str = "", kvk: str = DEFAULT_KVK,
                         project_number: str = DEFAULT_PROJECT, run_time: _dt.datetime | None = None,
                         size: int = M.DEFAULT_CHUNK_SIZE, newest_only: bool = True,
                         keep_censored: bool = False, carried: DataFrame | None = None) -> DataFrame:
    """All level-addition documents of qualifying locations, with task key, envelope, JSON and errors.

    A location qualifies when its code starts with ``prefix`` and it names a dossier; each of its level
    types needs exactly one series. Qualifying series are chosen on the small tables before the
    measurements are touched, so only their rows are joined and chunked; Spark broadcasts the chosen ids
    while they are within its limit. ``carried`` (measurement_id, last_modified, procedure_idx) names matches
    that are not to be sent again.
    """
    locations = M.location_limits(tables.locations).where(F.col("code").startswith(prefix))
    pairs = level_series(locations.select("code"), tables.timeseries)
    chosen = pairs.join(locations, "code").select(
        F.col("code").alias("location_code"), "series_id", "gld_bro_id", "upper_limit", "lower_limit")
    measurements = tables.measurements.join(chosen.select("series_id"), "series_id", "left_semi")
    scoped = tables.replaced(measurements=measurements)
    docs = chunk_rows(scoped, size, newest_only, keep_censored, carried).join(
        chosen.select("series_id", "location_code", "gld_bro_id"), "series_id")
    doc = F.struct(
        F.col("date"), F.lit(None).cast("string").alias("observation_id"),
        F.lit(None).cast("string").alias("observation_process_id"),
        F.lit(None).cast("string").alias("measurement_timeseries_id"),
        _validation_status(F.col("observation_type")).alias("validation_status"),
        F.lit(kvk).alias("investigator_kvk"), "observation_type", "evaluation_procedure",
        "measurement_instrument_type", "process_reference", "air_pressure_compensation_type",
        "begin_position", "end_position", "result_time", F.col("pairs").alias("time_value_pairs"),
    ).cast(ddl_type(ADDITION_DDL))
    keyed = docs.withColumn("_doc", doc).withColumn(
        "task_key", stable_key(F.lit("GLD_Addition"), F.col("gld_bro_id"), F.col("series_id"),
                               F.col("procedure_idx"), F.col("chunk"), F.col("_doc")))
    filled = keyed.withColumn("_doc", F.col("_doc").withField("observation_id", F.concat(
        F.lit("_"), stable_uuid(F.col("task_key"), "observation")))
        .withField("observation_process_id", F.concat(F.lit("_"), stable_uuid(F.col("task_key"), "process")))
        .withField("measurement_timeseries_id", F.concat(F.lit("_"), stable_uuid(F.col("task_key"), "series"))))
    reference = F.concat(F.col("gld_bro_id"), F.lit(": IMBRO "), F.coalesce("observation_type", F.lit("None")),
                         F.lit(" "), F.coalesce("start_text", F.lit("None")), F.lit("-"),
                         F.coalesce("end_text", F.lit("None")), F.lit(" ("), F.lit(run_stamp(run_time)), F.lit(")"))
    metadata = F.struct(reference.alias("request_reference"), F.lit(kvk).alias("delivery_accountable_party"),
                        F.col("gld_bro_id").alias("bro_id"), F.lit("IMBRO").alias("quality_regime"),
                        F.lit(None).cast("string").alias("correction_reason"))
    return filled.select(
        "location_code", "series_id", "procedure_idx", "chunk", "gld_bro_id", "first_time", "last_time",
        "pair_count", "begin_position", "end_position", "observation_type",
        F.col("_doc.validation_status").alias("validation_status"),
        F.lit("GLD").alias("bro_domain"), F.lit("GLD_Addition").alias("registration_type"),
        F.lit("registration").alias("request_type"), F.lit("IMBRO").alias("quality_regime"),
        F.lit(str(project_number)).alias("project_number"), "task_key",
        wire_json(F.col("_doc"), ddl_type(ADDITION_DDL)).alias("sourcedocument_data"),
        wire_json(metadata, ddl_type(METADATA_DDL)).alias("metadata"),
        addition_errors(F.col("_doc")).alias("errors"),
        "members",
    )


LEVEL_ADDITION_COLUMNS = [
    "location_code", "series_id", "procedure_idx", "chunk", "gld_bro_id", "first_time", "last_time",
    "pair_count", "begin_position", "end_position", "observation_type", "validation_status", "bro_domain",
    "registration_type", "request_type", "quality_regime", "project_number", "task_key",
    "sourcedocument_data", "metadata"]


def level_additions(spark: SparkSession, tables_dir: str, prefix: str = "", kvk: str = DEFAULT_KVK,
                    project_number: str = DEFAULT_PROJECT, run_time: _dt.datetime | None = None,
                    size: int = M.DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Level-addition upload tasks of the locations with a code prefix: one valid document per chunk."""
    tasks = level_addition_tasks(Tables(spark, tables_dir), prefix, kvk, project_number, run_time, size)
    valid, _ = split_valid(tasks)
    return valid.select(*LEVEL_ADDITION_COLUMNS)


def boundary_double_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliverable measurements that fall in two or more procedures of their series (shared closed bounds)."""
    matched = matched_measurements(Tables(spark, tables_dir))
    return (matched.groupBy("measurement_id", "series_id", F.col("utc_time").alias("time"))
            .agg(F.count(F.lit(1)).cast("int").alias("procedure_count"),
                 F.array_sort(F.collect_list("procedure_idx")).alias("procedure_idxs"))
            .where(F.col("procedure_count") >= 2))


def series_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: pending, delivered and null-valued current measurements, and the time range to deliver."""
    t = Tables(spark, tables_dir)
    m = M.with_utc_time(M.current_versions(t.measurements))
    pending = M.is_pending()
    per_series = m.groupBy("series_id").agg(
        F.count_if(pending).alias("pending"),
        F.count_if(F.col("validation_code").eqNullSafe(F.lit("V"))).alias("delivered"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min(F.when(pending, F.col("utc_time"))).alias("oldest_pending"),
        F.max(F.when(pending, F.col("utc_time"))).alias("newest_pending"))
    series = t.timeseries.select("series_id").distinct()
    return series.join(per_series, "series_id", "left").select(
        "series_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("pending", "delivered", "null_values")],
        "oldest_pending", "newest_pending")


def measurement_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current measurements per series and quality status: rows, missing values, detection limits, delivered."""
    m = M.current_versions(Tables(spark, tables_dir).measurements)
    return (m.groupBy("series_id", status_of("flag").alias("status_quality_control"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("null_values"),
                 F.count_if(F.col("detection_limit").isNotNull()).alias("with_detection_limit"),
                 F.count_if(F.col("validation_code").eqNullSafe(F.lit("V"))).alias("delivered")))


def late_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending measurements older than the newest delivered time of their series (they arrived late)."""
    m = M.with_utc_time(M.current_versions(Tables(spark, tables_dir).measurements)).where(
        F.col("utc_time").isNotNull())
    delivered = (m.where(F.col("validation_code").eqNullSafe(F.lit("V"))).groupBy("series_id")
                 .agg(F.max("utc_time").alias("latest_delivered")))
    return (m.where(M.is_pending()).join(delivered, "series_id")
            .where(F.col("utc_time") < F.col("latest_delivered"))
            .select("measurement_id", "series_id", F.col("utc_time").alias("time"), "latest_delivered", "landed_at"))


def procedure_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps and overlaps between consecutive procedures of each series, with the measurements a gap loses."""
    t = Tables(spark, tables_dir)
    p = M.procedure_intervals(t.timeseries).select("series_id", "procedure_idx", "start_time", "end_time")
    nxt = p.select("series_id", (F.col("procedure_idx") - 1).alias("procedure_idx"),
                   F.col("start_time").alias("next_start"))
    pairs = p.join(nxt, ["series_id", "procedure_idx"])
    kind = (F.when(F.col("end_time") < F.col("next_start"), F.lit("gap"))
            .when(F.col("next_start") < F.col("end_time"), F.lit("overlap")))
    found = pairs.select("series_id", "procedure_idx", kind.alias("kind"),
                         F.least("end_time", "next_start").alias("from_time"),
                         F.greatest("end_time", "next_start").alias("to_time")).where(F.col("kind").isNotNull())
    gaps = found.where(F.col("kind") == "gap")
    m = M.with_utc_time(M.current_versions(t.measurements)).where(F.col("utc_time").isNotNull()) \
        .join(gaps.select("series_id").distinct(), "series_id", "left_semi")
    lost = (gaps.alias("g").join(m.alias("m"), (F.col("g.series_id") == F.col("m.series_id"))
                                 & (F.col("m.utc_time") > F.col("g.from_time"))
                                 & (F.col("m.utc_time") < F.col("g.to_time")))
            .groupBy("g.series_id", "g.procedure_idx").agg(F.count(F.lit(1)).alias("measurements")))
    return (found.join(lost, ["series_id", "procedure_idx"], "left")
            .select("series_id", "procedure_idx", "kind", "from_time", "to_time",
                    F.coalesce("measurements", F.lit(0)).cast("long").alias("measurements")))


def skipped_locations(spark: SparkSession, tables_dir: str, prefix: str = "") -> DataFrame:
    """Per location with the prefix and level type: whether the delivery job can use it, or why not."""
    t = Tables(spark, tables_dir)
    locations = t.locations.where(F.col("code").startswith(prefix)).select(
        "code", F.get_json_object("extra_metadata", "$.bro.broid_gld_imbro").alias("gld_bro_id"))
    types = locations.withColumn("observation_type", F.explode(F.array(*[F.lit(x) for x in LEVEL_TYPES])))
    series = (t.timeseries.where(F.col("observation_type").isin(*LEVEL_TYPES))
              .select(F.col("location_code").alias("code"), "observation_type", "series_id",
                      (F.coalesce(F.size(F.from_json(F.get_json_object("extra_metadata", "$.bro.procedure"),
                                                    M.PROCEDURE_DDL)), F.lit(0)) > 0).alias("_has_proc")))
    counted = series.groupBy("code", "observation_type").agg(
        F.count(F.lit(1)).alias("_n"), F.min("series_id").alias("series_id"),
        F.max(F.col("_has_proc").cast("int")).alias("_proc"))
    joined = types.join(counted, ["code", "observation_type"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    reason = (F.when(F.col("gld_bro_id").isNull(), F.lit("no_dossier_id"))
              .when(n == 0, F.lit("no_series")).when(n > 1, F.lit("several_series"))
              .when(F.col("_proc") == 0, F.lit("no_procedure")).otherwise(F.lit("ok")))
    return joined.select("code", "observation_type", reason.alias("reason"),
                         F.when(n == 1, F.col("series_id")).alias("series_id"))
