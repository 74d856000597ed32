"""Stored upload tasks: status resolution, totals, repairs, purges, resets and the wire form of a task."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peilnet.functions.jsondoc import KEEP_NULLS, camel, either_key, json_text, patch_document, stable_uuid
from peilnet.functions.text import all_dates
from peilnet.functions.timetext import seconds_between
from peilnet.sources.tables import Tables

DELIVERED_STATUSES = ("COMPLETED", "UNFINISHED")
OPEN_STATUSES = ("PENDING", "PROCESSING")
# Registry error phrases that the three repair rules look for.
ORDER_PHRASE = "mag niet voor de laatst geregistreerde gebeurtenis"
DATE_PHRASE = "moet liggen na of op de inrichtingsdatum"
DUPLICATE_PHRASE = "Dit brondocument is al eerder via het bronhouderportaal aangeleverd aan de BRO"
INVALID_XML_LOG = "XML is not valid"
DEFAULT_MAX_AGE_SECONDS = 45
SERVER_FIELDS = ("uuid", "created_at", "updated_at", "data_owner")


def resolve_outcomes(history: DataFrame) -> DataFrame:
    """Latest status and first registry id per task from a status history.

    One partial-then-final aggregation per ``uuid``: arrival order and repeated rows do not matter.
    """
    first_id = F.min(F.when(F.col("bro_id").isNotNull(), F.struct("observed_at", "bro_id")))
    latest = F.max(F.struct("observed_at", "status"))
    return (history.groupBy("uuid")
            .agg(F.min("task_key").alias("task_key"), latest.alias("_latest"), first_id.alias("_first"),
                 F.max("observed_at").alias("last_observed"))
            .select("uuid", "task_key", F.col("_latest.status").alias("status"),
                    F.col("_first.bro_id").alias("bro_id"),
                    F.col("_latest.status").isin(*DELIVERED_STATUSES).alias("delivered"), "last_observed"))


def task_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each task's latest status, first registry id, delivered flag and last observation."""
    return resolve_outcomes(Tables(spark, tables_dir).task_history)


def _pair_count() -> Column:
    return F.coalesce(json_text("sourcedocument_data", "timeValuePairsCount").try_cast("long"), F.lit(0))


def delivery_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs and distinct dossiers delivered by completed level-addition tasks (one row)."""
    tasks = Tables(spark, tables_dir).upload_tasks.where(
        (F.col("status") == "COMPLETED") & (F.col("registration_type") == "GLD_Addition"))
    return tasks.agg(F.count(F.lit(1)).alias("tasks"), F.sum(_pair_count()).cast("long").alias("pairs"),
                     F.count_distinct("bro_id").alias("dossiers")).select(
        "tasks", F.coalesce("pairs", F.lit(0).cast("long")).alias("pairs"), "dossiers")


def delivered_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level dossier: delivered addition tasks, pairs and the covered date range."""
    tasks = Tables(spark, tables_dir).upload_tasks.where(
        (F.col("registration_type") == "GLD_Addition") & F.col("status").isin(*DELIVERED_STATUSES)
        & F.col("bro_id").isNotNull())
    return (tasks.groupBy(F.col("bro_id").alias("gld_bro_id"))
            .agg(F.count(F.lit(1)).alias("tasks"), F.sum(_pair_count()).cast("long").alias("pairs"),
                 F.min(json_text("sourcedocument_data", "beginPosition")).alias("first_begin"),
                 F.max(json_text("sourcedocument_data", "endPosition")).alias("last_end")))


def task_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tasks counted per domain, registration type and status."""
    return (Tables(spark, tables_dir).upload_tasks.groupBy("bro_domain", "registration_type", "status")
            .agg(F.count(F.lit(1)).alias("tasks"), F.min("created_at").alias("first_created"),
                 F.max("updated_at").alias("last_updated")))


def stuck_tasks(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | None = None,
                max_age_seconds: int = DEFAULT_MAX_AGE_SECONDS) -> DataFrame:
    """Pending or processing tasks not updated for longer than ``max_age_seconds`` before ``as_of``.

    Without ``as_of`` the newest ``updated_at`` in the table is the reference moment (a scalar subquery).
    """
    tasks = Tables(spark, tables_dir).upload_tasks
    if as_of is None:
        tasks = tasks.withColumn("_as_of", tasks.agg(F.max("updated_at")).scalar())
    else:
        stamp = as_of.astimezone(_dt.timezone.utc).replace(tzinfo=None) if as_of.tzinfo else as_of
        tasks = tasks.withColumn("_as_of", F.lit(stamp).cast("timestamp_ntz"))
    age = seconds_between("updated_at", "_as_of")
    return (tasks.where(F.col("status").isin(*OPEN_STATUSES))
            .select("uuid", "status", "registration_type", "updated_at", age.alias("age_seconds"),
                    (F.col("updated_at") < F.col("_as_of") - F.make_dt_interval(secs=F.lit(max_age_seconds)))
                    .alias("_stale"))
            .where("_stale").drop("_stale"))


def rule_flags(errors: Column) -> tuple[Column, Column, Column]:
    """Which repair rules a registry error text fires: order, date (phrase and two dates), duplicate."""
    order = F.coalesce(errors.contains(ORDER_PHRASE), F.lit(False))
    date = F.coalesce(errors.contains(DATE_PHRASE) & (F.size(all_dates(errors)) >= 2), F.lit(False))
    duplicate = F.coalesce(errors.contains(DUPLICATE_PHRASE), F.lit(False))
    return order, date, duplicate


def failed_task_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed tasks counted per repair rule they fire, with ``none`` for those that fire none."""
    failed = Tables(spark, tables_dir).upload_tasks.where(F.col("status") == "FAILED")
    order, date, duplicate = rule_flags(F.col("bro_errors"))
    counts = failed.agg(F.count_if(order).alias("order"), F.count_if(date).alias("date"),
                        F.count_if(duplicate).alias("duplicate"),
                        F.count_if(~(order | date | duplicate)).alias("none"))
    return counts.select(F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"`{n}`").alias("tasks"))
                                             for n in ("order", "date", "duplicate", "none")])).alias("r")
                         ).select("r.rule", "r.tasks")


def repaired_tasks(tasks: DataFrame) -> DataFrame:
    """Failed tasks with every repair rule applied; only tasks where some rule fires.

    Carries the resulting envelope fields and the patched ``metadata`` and ``sourcedocument_data``.
    """
    order, date, duplicate = rule_flags(F.col("bro_errors"))
    second_date = F.get(all_dates(F.col("bro_errors")), 1)
    failed = tasks.where(F.col("status") == "FAILED").select(
        "*", order.alias("_order"), date.alias("_date"), duplicate.alias("_dup"), second_date.alias("_second"))
    fired = failed.where(F.col("_order") | F.col("_date") | F.col("_dup"))
    metadata = F.when(F.col("_order"), patch_document("metadata", {"correctionReason": "eigenCorrectie"})) \
        .otherwise(F.col("metadata"))
    document = F.when(F.col("_date"), patch_document("sourcedocument_data", {"eventDate": F.col("_second")})) \
        .otherwise(F.col("sourcedocument_data"))
    return fired.select(
        "uuid",
        F.array_compact(F.array(F.when(F.col("_order"), F.lit("order")), F.when(F.col("_date"), F.lit("date")),
                                F.when(F.col("_dup"), F.lit("duplicate")))).alias("rules"),
        F.when(F.col("_order"), F.lit("insert")).otherwise(F.col("request_type")).alias("request_type"),
        F.when(F.col("_order"), F.lit("eigenCorrectie"))
         .otherwise(either_key("metadata", "correction_reason")).alias("correction_reason"),
        F.when(F.col("_date"), F.col("_second"))
         .otherwise(either_key("sourcedocument_data", "event_date")).alias("event_date"),
        F.when(F.col("_dup"), F.lit("COMPLETED")).otherwise(F.col("status")).alias("status"),
        F.when(F.col("_dup"), F.lit(100.0)).otherwise(F.col("progress")).alias("progress"),
        F.when(F.col("_dup"), F.lit("")).otherwise(F.col("log")).alias("log"),
        metadata.alias("metadata"), document.alias("sourcedocument_data"),
    )


def repair_failed_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed tasks repaired by the order, date and duplicate rules, with the rules that fired."""
    return repaired_tasks(Tables(spark, tables_dir).upload_tasks).select(
        "uuid", "rules", "request_type", "correction_reason", "event_date", "status", "progress", "log")


def invalid_tasks(tasks: DataFrame) -> DataFrame:
    """Processing tasks whose log is exactly the invalid-XML message."""
    return tasks.where((F.col("status") == "PROCESSING") & (F.col("log") == INVALID_XML_LOG))


def purge_invalid_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processing tasks whose log says the XML is not valid, listed for removal."""
    return invalid_tasks(Tables(spark, tables_dir).upload_tasks).select("uuid", "registration_type", "created_at")


def reset(tasks: DataFrame) -> DataFrame:
    """Stored tasks as fresh submissions: server fields dropped, delivery state cleared, old uuid kept."""
    return tasks.select(
        F.col("uuid").alias("source_uuid"), "bro_domain", "project_number", "registration_type", "request_type",
        F.lit("PENDING").alias("status"), F.lit("").alias("log"), F.lit(0.0).alias("progress"),
        F.lit("").alias("bro_id"), "bro_errors", F.lit("").alias("bro_delivery_url"), "metadata",
        "sourcedocument_data")


def reset_tasks(spark: SparkSession, tables_dir: str, uuids: list[str] | None = None) -> DataFrame:
    """Fresh submissions of the chosen stored tasks (all by default)."""
    tasks = Tables(spark, tables_dir).upload_tasks
    if uuids is not None:
        tasks = tasks.where(F.col("uuid").isin(list(uuids)))
    return reset(tasks)


def select_records(df: DataFrame, equalities: dict[str, str] | None = None, prefixes: dict[str, str] | None = None,
                   not_null: list[str] | None = None, key: tuple[str, str] | None = None) -> DataFrame:
    """AND of exact equalities, prefixes and not-null tests, or one key lookup; a null never matches."""
    if key is not None:
        return df.where(F.col(key[0]) == key[1])
    cond = F.lit(True)
    for column, value in (equalities or {}).items():
        cond = cond & F.coalesce(F.col(column) == value, F.lit(False))
    for column, prefix in (prefixes or {}).items():
        cond = cond & F.coalesce(F.col(column).startswith(prefix), F.lit(False))
    for column in not_null or []:
        cond = cond & F.col(column).isNotNull()
    return df.where(cond)


def filter_records(spark: SparkSession, tables_dir: str,
                   equalities: dict[str, str] | None = None, bro_id_prefix: str | None = None,
                   not_null: list[str] | None = None, uuid: str | None = None) -> DataFrame:
    """Tasks selected by equalities, a registry-id prefix and not-null tests (or one uuid), projected.

    By default: completed level-addition tasks.
    """
    if equalities is None and uuid is None and bro_id_prefix is None and not_null is None:
        equalities = {"status": "COMPLETED", "registration_type": "GLD_Addition"}
    tasks = Tables(spark, tables_dir).upload_tasks
    chosen = select_records(tasks, equalities, {"bro_id": bro_id_prefix} if bro_id_prefix is not None else None,
                            not_null, ("uuid", uuid) if uuid is not None else None)
    return chosen.select("uuid", "status", "registration_type", "bro_id")


def error_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every date in each task's registry error text, and the second of them."""
    tasks = Tables(spark, tables_dir).upload_tasks.where(F.col("bro_errors").isNotNull())
    dates = all_dates(F.col("bro_errors"))
    return tasks.select("uuid", dates.alias("dates"), F.get(dates, 1).alias("second_date"))


METADATA_FIELDS = ("request_reference", "delivery_accountable_party", "quality_regime", "bro_id",
                   "correction_reason")


def wire_payload(tasks: DataFrame) -> Column:
    """The upload wire JSON of a stored task: snake_case envelope, camelCase metadata, document as stored."""
    metadata = F.struct(*[either_key("metadata", f).alias(camel(f)) for f in METADATA_FIELDS])
    return F.to_json(F.struct(
        "bro_domain", "project_number", "registration_type", "request_type",
        F.try_parse_json("sourcedocument_data").alias("sourcedocument_data"), metadata.alias("metadata")),
        KEEP_NULLS)


def upload_tasks_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored task printed as the wire JSON of an upload."""
    tasks = Tables(spark, tables_dir).upload_tasks
    return tasks.select("uuid", wire_payload(tasks).alias("payload"))


def whole_number(text: Column) -> Column:
    """A whole number held as a JSON integer, float or text; anything else null."""
    exact = text.try_cast("decimal(38,10)")
    return F.when(exact == F.floor(exact), exact.try_cast("long"))


def string_list(text: Column) -> Column:
    """A JSON list of strings (possibly empty); any other JSON gives null."""
    v = F.try_parse_json(text)
    return F.when(F.schema_of_variant(v).isin("ARRAY<STRING>", "ARRAY<VOID>"),
                  F.try_variant_get(v, "$", "array<string>"))


def conform_start_registrations(tasks: DataFrame) -> DataFrame:
    """Stored dossier start registrations conformed to the typed record."""
    start = tasks.where(F.col("registration_type") == "GLD_StartRegistration")
    doc = "sourcedocument_data"
    return start.select(
        "uuid",
        either_key(doc, "object_id_accountable_party").alias("object_id_accountable_party"),
        either_key(doc, "gmw_bro_id").alias("gmw_bro_id"),
        whole_number(either_key(doc, "tube_number")).alias("tube_number"),
        string_list(either_key(doc, "groundwater_monitoring_nets")).alias("groundwater_monitoring_nets"))


def conform_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored start-registration documents conformed: either key spelling, unknown keys dropped, types coerced."""
    return conform_start_registrations(Tables(spark, tables_dir).upload_tasks)


def addition_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored level additions with missing observation ids generated and the default validation status."""
    tasks = Tables(spark, tables_dir).upload_tasks.where(F.col("registration_type") == "GLD_Addition")
    doc = "sourcedocument_data"
    kind = either_key(doc, "observation_type")
    status = either_key(doc, "validation_status")

    def given_or_new(field: str, role: str) -> Column:
        given = either_key(doc, field)
        return F.when(given.isNotNull() & (given != ""), given).otherwise(
            F.concat(F.lit("_"), stable_uuid(F.col("uuid"), role)))

    validation = (F.when(kind == "controlemeting", F.lit(None).cast("string"))
                  .when((kind == "reguliereMeting") & (status.isNull() | (status == "")), F.lit("onbekend"))
                  .otherwise(status))
    return tasks.select("uuid", kind.alias("observation_type"), validation.alias("validation_status"),
                        given_or_new("observation_id", "observation"),
                        given_or_new("observation_process_id", "process"),
                        given_or_new("measurement_timeseries_id", "series")).toDF(
        "uuid", "observation_type", "validation_status", "observation_id", "observation_process_id",
        "measurement_timeseries_id")


# Example patch applied by the registered patch job: mark a correction in the metadata, drop the
# stored registry id, and record the request as reviewed inside the document.
DEFAULT_METADATA_SETS = {"correctionReason": "eigenCorrectie"}
DEFAULT_METADATA_REMOVES = ["broId"]
DEFAULT_DOCUMENT_SETS = {"review.status": "checked"}


def patch_json(spark: SparkSession, tables_dir: str,
               metadata_sets: dict[str, object] | None = None, metadata_removes: list[str] | None = None,
               document_sets: dict[str, object] | None = None,
               document_removes: list[str] | None = None) -> DataFrame:
    """Set or remove (nested) keys of every task's metadata and document, keeping all other keys."""
    if metadata_sets is None and metadata_removes is None and document_sets is None and document_removes is None:
        metadata_sets, metadata_removes = DEFAULT_METADATA_SETS, DEFAULT_METADATA_REMOVES
        document_sets = DEFAULT_DOCUMENT_SETS
    tasks = Tables(spark, tables_dir).upload_tasks
    return tasks.select("uuid", patch_document("metadata", metadata_sets, metadata_removes).alias("metadata"),
                        patch_document("sourcedocument_data", document_sets, document_removes)
                        .alias("sourcedocument_data"))




TASK_CHANGE_COLUMNS = ["uuid", "status", "log", "progress", "request_type", "bro_id", "metadata",
                       "sourcedocument_data"]
REPAIR_FIELDS = ["request_type", "status", "progress", "log", "metadata", "sourcedocument_data"]


def daily_changes(tasks: DataFrame) -> DataFrame:
    """The corrections of one run as a change set: purged tasks deleted, repaired tasks patched, and
    failed tasks that no rule repairs upserted as fresh submissions under their own uuid."""
    from peilnet.sources.snapshots import DELETE, PATCH, UPSERT, change_set
    columns = [c for c in tasks.columns if c != "uuid"]
    deletes = change_set(invalid_tasks(tasks).select("uuid"), "uuid", DELETE, 1, columns)
    repaired = repaired_tasks(tasks)
    patches = change_set(repaired, "uuid", PATCH, 2, columns, REPAIR_FIELDS)
    unrepaired = tasks.where(F.col("status") == "FAILED").join(repaired.select("uuid"), "uuid", "left_anti")
    fresh = reset(unrepaired).withColumnRenamed("source_uuid", "uuid")
    upserts = change_set(fresh.join(tasks.select("uuid", *[c for c in columns if c not in fresh.columns]), "uuid"),
                         "uuid", UPSERT, 3, columns)
    return deletes.unionByName(patches).unionByName(upserts)


def apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored tasks after one run's change set (deletes, patches, upserts) as a new snapshot."""
    from peilnet.sources.snapshots import apply_changes as apply
    tasks = Tables(spark, tables_dir).upload_tasks
    return apply(tasks, daily_changes(tasks), "uuid").select(*TASK_CHANGE_COLUMNS)


def envelope_errors(tasks: DataFrame) -> Column:
    """Errors of a stored task against the upload model: required envelope and metadata fields, and the
    value lists of domain, registration type, request type, quality regime and correction reason."""
    from peilnet.operators.validation import errors_column, required, rule_error
    from peilnet.schemas import (BRO_DOMAINS, CORRECTION_REASONS, QUALITY_REGIMES, REGISTRATION_TYPES,
                                 REQUEST_TYPES)

    def enum(path: str, value: Column, allowed: list[str]) -> Column:
        return rule_error(path, value.isNotNull() & ~value.isin(*allowed), "enum")

    reference = either_key("metadata", "request_reference")
    regime = either_key("metadata", "quality_regime")
    reason = either_key("metadata", "correction_reason")
    checks = [required(c, F.col(c)) for c in ("bro_domain", "project_number", "registration_type", "request_type",
                                               "sourcedocument_data")]
    checks += [required("metadata.request_reference", reference), required("metadata.quality_regime", regime),
               enum("bro_domain", F.col("bro_domain"), BRO_DOMAINS),
               enum("registration_type", F.col("registration_type"), REGISTRATION_TYPES),
               enum("request_type", F.col("request_type"), REQUEST_TYPES),
               enum("metadata.quality_regime", regime, QUALITY_REGIMES),
               enum("metadata.correction_reason", reason, CORRECTION_REASONS)]
    return errors_column(*checks)


def task_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored upload tasks checked against the upload model: valid flag and every error with its path."""
    tasks = Tables(spark, tables_dir).upload_tasks
    checked = tasks.select("uuid", "bro_domain", "registration_type", envelope_errors(tasks).alias("errors"))
    return checked.select("uuid", "bro_domain", "registration_type", (F.size("errors") == 0).alias("valid"),
                          "errors")


def checked_documents(tasks: DataFrame) -> DataFrame:
    """Stored tasks with the ``errors`` of their document against the record of its registration type."""
    from peilnet.functions.recordcheck import document_errors
    parsed = tasks.withColumn("_document", F.try_parse_json("sourcedocument_data"))
    return parsed.withColumn("errors", document_errors("_document", "registration_type")).drop("_document")


def validate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document checked against its record, at every depth: what is missing, null or of a wrong type."""
    checked = checked_documents(Tables(spark, tables_dir).upload_tasks)
    return checked.select("uuid", "registration_type", (F.size("errors") == 0).alias("valid"), "errors")
