"""The command line runs a read-only job and a delivery run over one folder."""

from peilnet.__main__ import main


def test_report_and_run(spark, sf_small, scratch, capsys):
    main(["report", "series_backlog", sf_small, f"{scratch}/backlog"])
    assert spark.read.parquet(f"{scratch}/backlog").count() > 0
    main(["register-wells", sf_small, f"{scratch}/wells", "--kvk", "12345678"])
    printed = capsys.readouterr().out
    assert "outbox:" in printed and "rejects:" in printed
