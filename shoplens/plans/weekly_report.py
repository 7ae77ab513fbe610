"""A stored weekly cart-tracking report, kept up to date as deliveries arrive.

The report is a small table that only ever grows: a refresh appends the weeks
whose figures have changed, with the next version number, and readers take the
latest version of each week. Nothing is overwritten, so a reader never meets a
half-written report and old figures stay available.

A refresh merges the delivery into the event table and then counts every week
that the delivery touches, from that table alone. So it can be run again after a
failure at any point, and a second run with the same files changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import count_step, pct, week_start
from shoplens.runtime import new_run_dir
from shoplens.schema import CART, PURCHASE, VIEW
from shoplens.sources import delivery
from shoplens.sources.event_table import EVENT_TABLE_SCHEMA, new_events, write_event_table
from shoplens.sources.tables import EVENT_DROPS, read_events, read_table

#: Tells rows that a delivery has added from those the log began with.
DELIVERED = "delivered"
COUNTS = ["views", "carts", "purchases", "added_events"]
REPORT_SCHEMA = T.StructType([T.StructField("week", T.DateType()), *[T.StructField(c, T.LongType()) for c in COUNTS], T.StructField("version", T.LongType())])


def _read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(T.StructType([*EVENT_TABLE_SCHEMA.fields, T.StructField(DELIVERED, T.BooleanType())])).parquet(table_dir)


def _versions(spark: SparkSession, report_dir: str) -> DataFrame:
    try:
        return spark.read.schema(REPORT_SCHEMA).parquet(report_dir)
    except AnalysisException:  # no report yet
        return spark.createDataFrame([], REPORT_SCHEMA)


def _latest(versions: DataFrame) -> DataFrame:
    row = F.max_by(F.struct(*COUNTS), "version").alias("row")
    return versions.groupBy("week").agg(row).select("week", "row.*")


def _update_report(spark: SparkSession, table_dir: str, report_dir: str, weeks: list | None = None) -> None:
    """Count the given weeks (all, if None) of the event table and append those
    that differ from the report. Only the days of these weeks are read."""
    table = _read_table(spark, table_dir)
    week = week_start("event_date", is_date=True)
    if weeks is not None:
        table = table.where(week.isin(weeks))
    counts = table.groupBy(week.alias("week")).agg(
        count_step(VIEW).alias("views"),
        count_step(CART).alias("carts"),
        count_step(PURCHASE).alias("purchases"),
        F.count_if(DELIVERED).alias("added_events"),
    )
    versions = _versions(spark, report_dir)
    version = (versions.agg(F.max("version")).first()[0] or 0) + 1
    changed = counts.exceptAll(_latest(versions)).withColumn("version", F.lit(version).cast("long"))
    # A row per week: one file, which appears in the report as a whole.
    rows = changed.coalesce(1).cache()
    if not rows.isEmpty():
        rows.write.mode("append").parquet(report_dir)
    rows.unpersist()


def start_report(spark: SparkSession, log: DataFrame, table_dir: str, report_dir: str) -> None:
    """Write the log as an event table and the report on all its weeks."""
    write_event_table(log.withColumn(DELIVERED, F.lit(False)), table_dir, extra=[DELIVERED])
    _update_report(spark, table_dir, report_dir)


def refresh_report(spark: SparkSession, lines: DataFrame, table_dir: str, report_dir: str, rejected_dir: str) -> None:
    """Bring event table and report up to date with delivery lines (``file_name``,
    ``line_no``, ``line``). Invalid lines go to ``rejected_dir``, a new folder."""
    parsed = delivery.parse_event_lines(lines)
    delivery.rejected_lines(parsed).write.parquet(rejected_dir)
    rows = delivery.valid_events(parsed, with_source=False)
    added = new_events(_read_table(spark, table_dir), rows, log_day_column="event_date").withColumn(DELIVERED, F.lit(True))
    write_event_table(added, table_dir, mode="append", extra=[DELIVERED])
    # All weeks of the delivery, not only those with new rows: an earlier run may have failed after the merge.
    weeks = [row[0] for row in rows.select(week_start("event_time")).distinct().collect()]
    if weeks:
        _update_report(spark, table_dir, report_dir, weeks)


def read_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """The report as it stands: steps, their ratios and added events per week."""
    return _latest(_versions(spark, report_dir)).select(
        "week",
        "views",
        "carts",
        "purchases",
        pct("carts", "views", 2).alias("carts_per_view_pct"),
        pct("purchases", "views", 2).alias("purchases_per_view_pct"),
        "added_events",
    )


def refresh_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly report on the event log after the delivery files are merged."""
    out = new_run_dir(spark, "weekly-report")
    table_dir, report_dir = f"{out}/events", f"{out}/report"
    start_report(spark, read_events(spark, data_dir), table_dir, report_dir)
    refresh_report(spark, read_table(spark, data_dir, EVENT_DROPS), table_dir, report_dir, f"{out}/rejected")
    return read_report(spark, report_dir)
