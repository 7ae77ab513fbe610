"""The stored weekly report over several deliveries; all lines are made up."""

import datetime as dt

from shoplens.plans import weekly_report as wr
from shoplens.schema import CSV_HEADER, EVENT_SCHEMA


def delivery(spark, *lines):
    rows = [("new.csv", i, line) for i, line in enumerate([CSV_HEADER, *lines], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def line(day: str, kind: str, product: int = 1) -> str:
    return f"{day} 12:00:00 UTC,{kind},{product},7,a.b,,1.00,5,s"


def test_a_refresh_makes_up_for_one_that_failed_after_the_merge(spark, tmp_dir, monkeypatch):
    table, report = f"{tmp_dir}/events", f"{tmp_dir}/report"
    wr.start_report(spark, spark.createDataFrame([(dt.datetime(2026, 10, 5), "view", 1, 7, None, None, None, 5, "s")], EVENT_SCHEMA), table, report)
    new = delivery(spark, line("2026-10-06", "cart"))
    with monkeypatch.context() as patch:
        patch.setattr(wr, "_update_report", lambda *_: None)
        wr.refresh_report(spark, new, table, report, f"{tmp_dir}/rejected-1")
    assert [tuple(r)[1:3] for r in wr.read_report(spark, report).collect()] == [(1, 0)]
    wr.refresh_report(spark, new, table, report, f"{tmp_dir}/rejected-2")
    assert [tuple(r)[1:] for r in wr.read_report(spark, report).collect()] == [(1, 1, 0, 100.0, 0.0, 1)]


def test_empty_log_and_empty_delivery(spark, tmp_dir):
    table, report = f"{tmp_dir}/events", f"{tmp_dir}/report"
    wr.start_report(spark, spark.createDataFrame([], EVENT_SCHEMA), table, report)
    wr.refresh_report(spark, delivery(spark), table, report, f"{tmp_dir}/rejected")
    assert wr.read_report(spark, report).collect() == []
