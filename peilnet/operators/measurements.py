"""Measurement operators: current versions, the pending test, procedure intervals and skew-safe chunking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peilnet.functions.quality import censor_reason, censoring_limit, quality_status
from peilnet.functions.timetext import OPEN_END, lenient_utc, local_time_text, strict_utc

DEFAULT_CHUNK_SIZE = 7000
#: One task brings together the versions of about so many rows.
PART_ROWS = 500_000

PROCEDURE_DDL = ("array<struct<start:string,eind:string,observationtype:string,processreference:string,"
                 "evaluationprocedure:string,measurementinstrumenttype:string,"
                 "airpressurecompensationtype:string>>")
PROCEDURE_KEY = ["series_id", "procedure_idx"]


def dealt_by_measurement(measurements: DataFrame) -> DataFrame:
    """The same rows; a table too large for the session's shuffle partitions is dealt out by ``measurement_id``.

    Each part then has about ``PART_ROWS`` rows, so a task's share doesn't grow with the table. Rows are counted
    for this, which takes no more than the footers of Parquet files.
    """
    parts = measurements.count() // PART_ROWS + 1
    if parts <= int(measurements.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return measurements
    return measurements.repartition(parts, "measurement_id")


def current_versions(measurements: DataFrame) -> DataFrame:
    """The newest landed version of each measurement: greatest ``last_modified``; exact repeats collapse.

    ``row_number() == 1`` lets Spark insert a partial group limit before its own shuffle, so repeated versions are
    dropped map-side; in tables that are dealt out first, they are dropped after it.
    """
    newest_first = Window.partitionBy("measurement_id").orderBy(
        F.col("last_modified").desc(), F.col("landed_at").desc())
    return (dealt_by_measurement(measurements).withColumn("_version_rank", F.row_number().over(newest_first))
            .where(F.col("_version_rank") == 1).drop("_version_rank"))


def is_pending(validation_code: Column | str = "validation_code", value: Column | str = "value") -> Column:
    """Not yet delivered: the code is not exactly ``V`` (a null code is not ``V``) and the value is present."""
    code = F.col(validation_code) if isinstance(validation_code, str) else validation_code
    val = F.col(value) if isinstance(value, str) else value
    return ~code.eqNullSafe(F.lit("V")) & val.isNotNull()


def with_utc_time(measurements: DataFrame) -> DataFrame:
    """Add ``utc_time``, parsed from ``time`` only in the exact form ``yyyy-MM-ddTHH:mm:ssZ``."""
    return measurements.withColumn("utc_time", strict_utc("time"))


def deliverable(measurements: DataFrame, newest_only: bool = True, keep_censored: bool = False) -> DataFrame:
    """Pending measurements whose time text is well formed, with ``utc_time``.

    By default only the current version of each measurement counts; with ``newest_only=False`` every landed
    version is tested on its own (as an incremental run sees them). With ``keep_censored`` measurements
    without a value are delivered too, as censored pairs.
    """
    versions = current_versions(measurements) if newest_only else measurements
    undelivered = ~F.col("validation_code").eqNullSafe(F.lit("V"))
    test = undelivered if keep_censored else is_pending()
    return with_utc_time(versions).where(test & F.col("utc_time").isNotNull())


def procedure_intervals(timeseries: DataFrame) -> DataFrame:
    """One row per procedure of each series: its 0-based position, closed UTC interval and five attributes.

    ``bro.procedure`` may be one object or a list; an absent or empty one gives no row. An open end (text
    ``None`` or null) becomes 5000-01-01.
    """
    raw = F.get_json_object("extra_metadata", "$.bro.procedure")
    exploded = timeseries.select("series_id", F.posexplode(F.from_json(raw, PROCEDURE_DDL)).alias("procedure_idx", "p"))
    eind = F.col("p.eind")
    return exploded.select(
        "series_id", "procedure_idx",
        lenient_utc("p.start").alias("start_time"),
        F.when(eind.isNull() | (eind == "None"), F.lit(OPEN_END).cast("timestamp_ntz"))
         .otherwise(lenient_utc(eind)).alias("end_time"),
        F.col("p.observationtype").alias("observation_type"),
        F.col("p.processreference").alias("process_reference"),
        F.col("p.evaluationprocedure").alias("evaluation_procedure"),
        F.col("p.measurementinstrumenttype").alias("measurement_instrument_type"),
        F.col("p.airpressurecompensationtype").alias("air_pressure_compensation_type"),
        F.col("p.start").alias("start_text"),
        eind.alias("end_text"),
    )


def assign_procedures(measurements: DataFrame, procedures: DataFrame) -> DataFrame:
    """Interval join: each measurement pairs with every procedure of its series whose closed interval holds it.

    An equi-join on ``series_id`` with the range as a residual condition; adaptive execution broadcasts the
    procedures when they are small and splits a skewed series otherwise. A measurement on a shared boundary
    matches twice.
    """
    p = procedures.select("series_id", "procedure_idx", "start_time", "end_time")
    m = measurements.alias("m")
    return (m.join(p.alias("p"), (F.col("m.series_id") == F.col("p.series_id"))
                   & F.col("m.utc_time").between(F.col("p.start_time"), F.col("p.end_time")), "inner")
            .select("m.*", F.col("p.procedure_idx")))


def assign_chunks(matched: DataFrame, size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Number the rows of each (series, procedure) by (utc_time, measurement_id) and cut runs of ``size``.

    Adds ``position`` (1-based) and ``chunk`` (0-based). A single series may hold a large share of all rows,
    dense in some years and sparse in others. So rows are numbered within each calendar day, and the exact
    counts of the days before it are added: no task sorts more of a series at once than one day.
    """
    day_key = [*PROCEDURE_KEY, "_day"]
    dated = matched.withColumn("_day", F.to_date("utc_time"))
    counts = dated.groupBy(*day_key).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*PROCEDURE_KEY).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*day_key, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    in_day = Window.partitionBy(*day_key).orderBy("utc_time", "measurement_id")
    numbered = dated.withColumn("_n", F.row_number().over(in_day)).join(offsets, day_key)
    position = (F.col("_offset") + F.col("_n")).cast("long")
    return (numbered.withColumn("position", position)
            .withColumn("chunk", F.floor((F.col("position") - 1) / F.lit(size)).cast("long"))
            .drop("_day", "_n", "_offset"))


def location_limits(locations: DataFrame, require_dossier: bool = True) -> DataFrame:
    """Each location's level dossier id and censoring limits.

    ``upper_limit`` is the first history entry's ``referenceLevel``, ``lower_limit`` is ``filterBottomDepth``.
    With ``require_dossier`` a location without a dossier id gives no row.
    """
    meta = F.col("extra_metadata")
    gld = F.get_json_object(meta, "$.bro.broid_gld_imbro")
    kind = F.get_json_object(meta, "$.bro")
    parsed = F.from_json(kind, "struct<broid_gld_imbro:string,filterBottomDepth:double,"
                               "temporal_data:array<struct<referenceLevel:double>>>")
    limits = locations.select("code", gld.alias("gld_bro_id"), parsed.alias("_bro"))
    if require_dossier:
        limits = limits.where(F.col("gld_bro_id").isNotNull())
    return (limits.select("code", "gld_bro_id",
                    F.get(F.col("_bro.temporal_data"), 0).getField("referenceLevel").alias("upper_limit"),
                    F.col("_bro.filterBottomDepth").alias("lower_limit")))


def time_value_pair(upper_limit: Column | None = None, lower_limit: Column | None = None) -> Column:
    """A registry time-value pair: local time text, value, quality status, censoring reason and limit."""
    status = quality_status("flag")
    reason = censor_reason(F.col("value"), status, F.col("detection_limit"))
    upper = upper_limit if upper_limit is not None else F.lit(None).cast("double")
    lower = lower_limit if lower_limit is not None else F.lit(None).cast("double")
    return F.struct(
        local_time_text("utc_time").alias("time"),
        F.col("value").alias("value"),
        status.alias("status_quality_control"),
        reason.alias("censor_reason"),
        censoring_limit(reason, upper, lower).alias("censoring_limitvalue"),
    )


def ordered_field(rows: Column, field: str) -> Column:
    """Project one field out of an array of structs sorted on their leading fields."""
    return F.transform(F.array_sort(rows), lambda r: r.getField(field))
