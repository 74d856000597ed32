"""Reconciliation reports: how late measurements land, and where each level dossier stands in delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peilnet.functions.jsondoc import json_text
from peilnet.functions.timetext import seconds_between
from peilnet.operators import measurements as M
from peilnet.plans.levels import LEVEL_TYPES
from peilnet.plans.tasks import DELIVERED_STATUSES
from peilnet.sources.tables import Tables

LATE_AFTER_SECONDS = 86_400


def landing_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: how long current measurements took to land after their time (hours), and how many
    landed more than a day late (those go out in a later document)."""
    m = M.with_utc_time(M.current_versions(Tables(spark, tables_dir).measurements)).where(
        F.col("utc_time").isNotNull())
    lag = seconds_between("utc_time", "landed_at")
    return (m.groupBy("series_id")
            .agg(F.count(F.lit(1)).alias("measurements"),
                 F.round(F.avg(lag) / 3600, 6).alias("avg_hours"),
                 F.round(F.max(lag) / 3600, 6).alias("max_hours"),
                 F.count_if(lag > LATE_AFTER_SECONDS).alias("late_over_day")))


def dossier_delivery_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level dossier named by a location: its level series, the measurements still to deliver, and the
    addition tasks delivered or failed with the last delivered date."""
    t = Tables(spark, tables_dir)
    dossiers = M.location_limits(t.locations).select(F.col("code").alias("location_code"), "gld_bro_id")
    series = (t.timeseries.where(F.col("observation_type").isin(*LEVEL_TYPES)).select("series_id", "location_code")
              .join(dossiers, "location_code"))
    pending = (M.deliverable(t.measurements).groupBy("series_id")
               .agg(F.count(F.lit(1)).alias("_pending"), F.min("utc_time").alias("_oldest")))
    per_dossier_series = (series.join(pending, "series_id", "left").groupBy("gld_bro_id")
                          .agg(F.count_distinct("series_id").alias("series"),
                               F.coalesce(F.sum("_pending"), F.lit(0)).cast("long").alias("pending"),
                               F.min("_oldest").alias("oldest_pending")))
    locations = dossiers.groupBy("gld_bro_id").agg(F.count(F.lit(1)).alias("locations"))
    additions = t.upload_tasks.where((F.col("registration_type") == "GLD_Addition") & F.col("bro_id").isNotNull())
    delivered = F.col("status").isin(*DELIVERED_STATUSES)
    tasks = additions.groupBy(F.col("bro_id").alias("gld_bro_id")).agg(
        F.count_if(delivered).alias("tasks_delivered"), F.count_if(F.col("status") == "FAILED").alias("tasks_failed"),
        F.max(F.when(delivered, json_text("sourcedocument_data", "endPosition"))).alias("last_delivered_end"))
    return (locations.join(per_dossier_series, "gld_bro_id", "left").join(tasks, "gld_bro_id", "left")
            .select("gld_bro_id", "locations", F.coalesce("series", F.lit(0)).cast("long").alias("series"),
                    F.coalesce("pending", F.lit(0)).cast("long").alias("pending"), "oldest_pending",
                    F.coalesce("tasks_delivered", F.lit(0)).cast("long").alias("tasks_delivered"),
                    F.coalesce("tasks_failed", F.lit(0)).cast("long").alias("tasks_failed"), "last_delivered_end"))


def _pair_utc(text: Column) -> Column:
    """UTC time of a registry pair's local time text ``yyyy-MM-ddTHH:mm:ss+HH:00``."""
    wall = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    offset = F.substring(text, 20, 3).try_cast("int")
    return wall - F.make_dt_interval(hours=F.coalesce(offset, F.lit(0)))


def _month(ntz: Column) -> Column:
    """``yyyy-MM`` of a ``timestamp_ntz`` taken from its text, so no session time zone is involved."""
    return F.substring(ntz.cast("string"), 1, 7)


def dossier_delivery_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level dossier and UTC month: pairs delivered by completed or unfinished addition tasks, and
    measurements of the dossier's level series still pending, to see which months are behind."""
    t = Tables(spark, tables_dir)
    dossiers = M.location_limits(t.locations).select(F.col("code").alias("location_code"), "gld_bro_id")
    series = (t.timeseries.where(F.col("observation_type").isin(*LEVEL_TYPES)).select("series_id", "location_code")
              .join(dossiers, "location_code").select("series_id", "gld_bro_id"))
    pending = (M.deliverable(t.measurements).join(series, "series_id")
               .select("gld_bro_id", _month(F.col("utc_time")).alias("month"),
                       F.lit(1).alias("pending"), F.lit(0).alias("delivered_pairs")))
    delivered_tasks = t.upload_tasks.where((F.col("registration_type") == "GLD_Addition")
                                           & F.col("status").isin(*DELIVERED_STATUSES) & F.col("bro_id").isNotNull())
    pairs = delivered_tasks.select(F.col("bro_id").alias("gld_bro_id"), F.explode(F.from_json(
        json_text("sourcedocument_data", "timeValuePairs"), "array<struct<time:string>>")).alias("p"))
    delivered = (pairs.select("gld_bro_id", _month(_pair_utc(F.col("p.time"))).alias("month"),
                              F.lit(0).alias("pending"), F.lit(1).alias("delivered_pairs"))
                 .where(F.col("month").isNotNull()))
    return (pending.unionByName(delivered).groupBy("gld_bro_id", "month")
            .agg(F.sum("pending").cast("long").alias("pending"),
                 F.sum("delivered_pairs").cast("long").alias("delivered_pairs")))
