"""Load jobs: delivery CSV to typed tables, sampling, merging, layout.

Jobs that persist data write under a fresh folder of the cluster's
checkpoint directory (see ``shoplens.runtime``) and return the written
table read back, so what they return is what a later job would read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplens.operators.funnel import abandoned_cart_sessions, session_trails
from shoplens.operators.retention import settled_retention
from shoplens.operators.sampling import user_sample
from shoplens.schema import EVENT_COLUMNS, EVENT_SCHEMA
from shoplens.runtime import new_run_dir
from shoplens.sources import delivery
from shoplens.sources.event_table import (
    merge_into_event_table,
    read_event_table,
    read_sessions,
    write_event_table,
)
from shoplens.sources.tables import EVENT_DROPS, EVENT_EXPORTS, read_events, read_table, table_path, table_scan

SOURCE_COLUMNS = ["file_name", "line_no"]


def _parsed_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.parse_event_lines(read_table(spark, data_dir, EVENT_DROPS))


def ingest_lines(spark: SparkSession, lines: DataFrame, out_dir: str, sample: bool = False) -> tuple[str, str]:
    """Tolerant ingest: valid rows to ``<out_dir>/events`` (partitioned by
    UTC day, with file and line), invalid lines to ``<out_dir>/rejected``.
    Returns both paths."""
    parsed = delivery.parse_event_lines(lines)
    events_dir, rejected_dir = f"{out_dir}/events", f"{out_dir}/rejected"
    valid = delivery.valid_events(parsed)
    if sample:
        valid = user_sample(valid)
    write_event_table(valid, events_dir, extra=SOURCE_COLUMNS)
    delivery.rejected_lines(parsed).write.mode("errorifexists").parquet(rejected_dir)
    return events_dir, rejected_dir


def load_event_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict load of the clean export files: any malformed line fails the job
    and no table is committed; otherwise the typed event table."""
    out = new_run_dir(spark, "event-csv")
    parsed = delivery.parse_event_lines(read_table(spark, data_dir, EVENT_EXPORTS))
    write_event_table(delivery.strict_events(parsed), out)
    return read_event_table(spark, out)


def ingest_event_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tolerant ingest of the delivery files; returns the written valid rows."""
    out = new_run_dir(spark, "ingest")
    events_dir, _ = ingest_lines(spark, read_table(spark, data_dir, EVENT_DROPS), out)
    schema = T.StructType([*EVENT_SCHEMA.fields, T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())])
    return spark.read.schema(schema).parquet(events_dir).select(*EVENT_COLUMNS, *SOURCE_COLUMNS)


def load_raw_csv_file(spark: SparkSession, path: str) -> DataFrame:
    """Tolerant load of a headed CSV file of any size: the valid rows as written
    to the event table, each with its line number. Invalid lines are quarantined
    beside it."""
    out = new_run_dir(spark, "raw-file")
    events_dir, _ = ingest_lines(spark, delivery.lines_from_files(spark, path), out)
    schema = T.StructType([T.StructField("line_no", T.LongType()), *EVENT_SCHEMA.fields])
    return spark.read.schema(schema).parquet(events_dir).select("line_no", *EVENT_COLUMNS)


def rejected_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of the delivery ingest: invalid data lines and reasons."""
    return delivery.rejected_lines(_parsed_drops(spark, data_dir))


def load_sampled_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse deliveries, quarantine bad lines, keep the user sample and
    write the day-partitioned table; returns it read back."""
    out = new_run_dir(spark, "sampled-load")
    events_dir, _ = ingest_lines(spark, read_table(spark, data_dir, EVENT_DROPS), out, sample=True)
    return read_event_table(spark, events_dir, with_date=True)


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_sample(read_events(spark, data_dir))


def write_event_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log as the day-partitioned table; returns it read back."""
    out = new_run_dir(spark, "event-table")
    write_event_table(read_events(spark, data_dir), out)
    return read_event_table(spark, out, with_date=True)


def read_event_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the whole stored event log with its declared schema."""
    return table_scan(spark, table_path(data_dir, "shop_events"))


def merge_event_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay the log out as the event table, then upsert the valid delivery
    rows it lacks; returns the merged table. Merging the same files again
    adds nothing."""
    out = new_run_dir(spark, "merged-table")
    write_event_table(read_events(spark, data_dir), out)
    merge_into_event_table(spark, out, delivery.valid_events(_parsed_drops(spark, data_dir), with_source=False))
    return read_event_table(spark, out)


def abandoned_session_trails(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Every event of the ``k`` sessions with the largest abandoned carts, looked up
    in the stored event table."""
    out = new_run_dir(spark, "event-table")
    write_event_table(read_events(spark, data_dir), out)
    table = read_event_table(spark, out).where("user_session IS NOT NULL")
    rows = abandoned_cart_sessions(table, k).collect()  # k rows
    sessions = spark.createDataFrame(rows, "user_session string, cart_events long")
    return session_trails(read_sessions(spark, out, [row[0] for row in rows]), sessions)


def retention_with_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of new users over the log and all later deliveries. Invalid delivery
    lines are set aside as a table of their own."""
    lines = read_table(spark, data_dir, EVENT_DROPS).unionByName(read_table(spark, data_dir, EVENT_EXPORTS))
    parsed = delivery.parse_event_lines(lines)
    delivery.rejected_lines(parsed).write.parquet(f"{new_run_dir(spark, 'retention')}/rejected")
    return settled_retention(read_events(spark, data_dir).unionByName(delivery.valid_events(parsed, with_source=False)))
