"""Command line: run one job over a folder of landed tables and write its results.

    python -m peilnet deliver-levels /data/landed /data/out --kvk 12345678 --prefix GMW
    python -m peilnet register-wells /data/landed /data/out --kvk 12345678 --project 1201
    python -m peilnet report due_documents /data/landed /data/out/due
"""

from __future__ import annotations

import argparse

from peilnet.plans import delivery, runs
from peilnet.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="peilnet")
    parser.add_argument("--master", default="local[*]")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("deliver-levels", "register-wells", "move-wells", "replace-wells", "merge-dossiers",
                 "start-dossiers", "rebuild-wells", "validate-tubes", "validate-documents", "replace-levels", "update-wells",
                 "backfill-locations"):
        job = sub.add_parser(name)
        job.add_argument("tables_dir")
        job.add_argument("out_dir")
        job.add_argument("--kvk", default="00000000")
        job.add_argument("--project", default="0")
        job.add_argument("--prefix", default="")
        job.add_argument("--keep-censored", action="store_true",
                         help="deliver measurements without a value as censored pairs")
    for name in ("stream-statuses", "stream-measurements", "stream-additions"):
        stream = sub.add_parser(name, help="process every newly landed file once, then stop")
        stream.add_argument("landed_path")
        stream.add_argument("work_dir")
        stream.add_argument("--tables-dir", default=None)
        stream.add_argument("--kvk", default="00000000")
        stream.add_argument("--project", default="0")
        stream.add_argument("--prefix", default="")
    compact = sub.add_parser("compact-measurements")
    compact.add_argument("work_dir")
    report = sub.add_parser("report", help="write one read-only job's result as Parquet")
    report.add_argument("name")
    report.add_argument("tables_dir")
    report.add_argument("out_dir")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.job == "report":
        from peilnet.plans import corrections, documents, dossiers, levels, reconcile, tasks, wells
        for module in (levels, corrections, tasks, wells, dossiers, documents, reconcile, delivery):
            if hasattr(module, args.name):
                getattr(module, args.name)(spark, args.tables_dir).write.mode("overwrite").parquet(args.out_dir)
                break
        else:
            raise SystemExit(f"unknown job {args.name}")
        return
    if args.job.startswith("stream-") or args.job == "compact-measurements":
        from peilnet.streaming import jobs as streams
        if args.job == "stream-statuses":
            streams.run_task_status_stream(spark, args.landed_path, args.work_dir)
        elif args.job == "stream-measurements":
            streams.run_measurement_upserts(spark, args.landed_path, args.work_dir)
        elif args.job == "stream-additions":
            streams.run_incremental_additions(spark, args.tables_dir, args.landed_path, args.work_dir, args.prefix,
                                              args.kvk, args.project)
        else:
            print(f"compacted up to batch {streams.compact_measurements(spark, args.work_dir)}")
        return
    if args.job == "deliver-levels":
        written = delivery.deliver_level_additions(spark, args.tables_dir, args.out_dir, args.prefix, args.kvk,
                                                   args.project, keep_censored=args.keep_censored)
    elif args.job == "register-wells":
        written = runs.run_well_registrations(spark, args.tables_dir, args.out_dir, args.kvk, args.project)
    elif args.job == "move-wells":
        written = runs.run_well_moves(spark, args.tables_dir, args.out_dir, args.kvk, args.project)
    elif args.job == "replace-wells":
        written = runs.run_well_replacements(spark, args.tables_dir, args.out_dir, args.kvk, args.project)
    elif args.job == "merge-dossiers":
        written = runs.run_merge_dossiers(spark, args.tables_dir, args.out_dir)
    elif args.job == "start-dossiers":
        written = runs.run_dossier_starts(spark, args.tables_dir, args.out_dir, args.project)
    elif args.job == "rebuild-wells":
        written = runs.run_assembled_wells(spark, args.tables_dir, args.out_dir)
    elif args.job == "validate-tubes":
        written = runs.run_tube_validation(spark, args.tables_dir, args.out_dir)
    elif args.job == "validate-documents":
        written = runs.run_document_validation(spark, args.tables_dir, args.out_dir)
    elif args.job == "replace-levels":
        written = runs.run_replacements(spark, args.tables_dir, args.out_dir)
    elif args.job == "update-wells":
        written = runs.run_current_wells(spark, args.tables_dir, args.out_dir)
    else:
        written = {"locations": runs.run_backfill(spark, args.tables_dir, f"{args.out_dir}/locations")}
    for name, path in written.items():
        print(f"{name}: {path}")


if __name__ == "__main__":
    main()
