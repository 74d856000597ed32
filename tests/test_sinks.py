"""Sinks and sources: the idempotent outbox, snapshots, the delete-list sheet, page files and sheet exports."""

import json
import os

from pyspark.sql import functions as F
from peilnet.plans.dossiers import read_delete_sheet, start_plan, start_tasks, write_delete_sheet
from peilnet.sources.tables import SHEET_READ, SHEET_WRITE, Tables, read_table


def test_delete_list_sheet_keeps_its_order_over_part_files(spark, sf_small, scratch):
    # made-up sheet: many short lists, so the sorted sheet is written in several part files
    lists = spark.range(3000).select(F.concat(F.lit("['GLD1', 'GLD"), F.col("id").cast("string"), F.lit("']")).alias("broId"))
    lists.coalesce(1).write.parquet(f"{scratch}/lists")
    tables = Tables(spark, sf_small).replaced(duplicate_sheet=spark.read.parquet(f"{scratch}/lists"))
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_delete_sheet(tables, f"{scratch}/sheet")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    assert len([f for f in os.listdir(f"{scratch}/sheet") if f.startswith("part-")]) > 1
    assert [r.broId for r in read_delete_sheet(spark, f"{scratch}/sheet").collect()] == [f"GLD{i}" for i in range(3000)]


def test_sheets_keep_spaces_and_empty_texts(spark, scratch):
    rows = [("B1 ", 1), (" B2", 2), ("", 3), (None, 4), ("B3", 5)]
    spark.createDataFrame(rows, "name string, n int").coalesce(1).write.options(**SHEET_WRITE).csv(f"{scratch}/cells")
    back = spark.read.schema("name string, n int").options(**SHEET_READ).csv(f"{scratch}/cells")
    assert sorted((r.n, r.name) for r in back.collect()) == [(n, name) for name, n in rows]


def test_start_and_merge_keys_survive_landing_the_sheets_again(spark, sf_small, scratch):
    def land(name, again):
        sheet = read_table(spark, sf_small, name).coalesce(1)
        if again:  # a new file with a row above the others
            sheet = spark.createDataFrame([tuple([None] * len(sheet.columns))], sheet.schema).unionByName(sheet).coalesce(1)
        sheet.write.parquet(f"{scratch}/{name}-{again}")
        return spark.read.parquet(f"{scratch}/{name}-{again}")

    keys = []
    for again in (False, True):
        tables = Tables(spark, sf_small).replaced(start_sheet=land("start_sheet", again))
        keys.append(sorted(r.task_key for r in start_tasks(start_plan(tables)).select("task_key").collect()))
    assert keys[0] == keys[1] and len(set(keys[0])) == len(keys[0])
