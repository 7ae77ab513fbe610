"""Incremental analyses over the event stream.

Each running analysis has three parts:

- ``<name>_updates(stream)``: a keyed streaming aggregate whose state (in
  Spark's state store, under the checkpoint) survives restarts;
- ``start_<name>(stream, state_dir)``: starts it, writing updates to a
  changelog under ``state_dir`` (see ``shoplens.streaming.changelog``);
- ``read_<name>(spark, state_dir)``: the analysis over the current state.

No watermark is set, so late and repeated rows are always folded in and the
result equals the batch analysis over all rows received. The state is the
analysis' own grain (distinct week-type-user triples, sessions, user time
buckets), never raw events.

Deduplication and the delivery ingest append rows instead; they use the
exactly-once Parquet file sink.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import count_step, has_step, utc_hour, week_start
from shoplens.schema import CART, EVENT_COLUMNS, EVENT_SCHEMA, PURCHASE, VIEW


def _changelog(state_dir: str) -> str:
    return f"{state_dir}/changelog"


def _checkpoint(state_dir: str) -> str:
    return f"{state_dir}/checkpoint"


# --- events and distinct users per week / hour and type -------------------------

_PERIOD_USER_SCHEMA = {
    "week": T.StructType(
        [
            T.StructField("week", T.DateType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("events", T.LongType()),
        ]
    ),
    "hour": T.StructType(
        [
            T.StructField("hour", T.TimestampType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("events", T.LongType()),
        ]
    ),
}


def weekly_activity_updates(stream: DataFrame) -> DataFrame:
    """Rows per (week, event type, user): the state behind weekly events
    and exact distinct users."""
    return stream.groupBy(week_start("event_time").alias("week"), "event_type", "user_id").agg(
        F.count("*").alias("events")
    )


def hourly_type_updates(stream: DataFrame) -> DataFrame:
    """Rows per (UTC hour, event type, user)."""
    return stream.groupBy(utc_hour("event_time").alias("hour"), "event_type", "user_id").agg(
        F.count("*").alias("events")
    )


# --- activity windows -------------------------------------------------------------

_BUCKET_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("bucket", T.LongType()),
        T.StructField("first_time", T.TimestampType()),
        T.StructField("last_time", T.TimestampType()),
        T.StructField("events", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("carts", T.LongType()),
        T.StructField("purchases", T.LongType()),
    ]
)


# --- sessions: abandoned carts and the funnel ----------------------------------------

_CART_SCHEMA = T.StructType(
    [
        T.StructField("user_session", T.StringType()),
        T.StructField("cart_events", T.LongType()),
        T.StructField("purchases", T.LongType()),
        T.StructField("last_event_time", T.TimestampType()),
    ]
)

_FLAG_SCHEMA = T.StructType(
    [
        T.StructField("user_session", T.StringType()),
        T.StructField("viewed", T.IntegerType()),
        T.StructField("carted", T.IntegerType()),
        T.StructField("purchased", T.IntegerType()),
    ]
)


def abandoned_cart_updates(stream: DataFrame) -> DataFrame:
    return (
        stream.where(F.col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(
            count_step(CART).alias("cart_events"),
            count_step(PURCHASE).alias("purchases"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def session_flag_updates(stream: DataFrame) -> DataFrame:
    return stream.groupBy("user_session").agg(
        has_step(VIEW).alias("viewed"),
        has_step(CART).alias("carted"),
        has_step(PURCHASE).alias("purchased"),
    )


# --- appending streams ------------------------------------------------------------


def start_deduplicate_events(stream: DataFrame, state_dir: str, available_now: bool = True):
    """Pass each distinct row once. The state holds the rows seen (NULL
    equal to NULL); the file sink commits each batch exactly once."""
    q = (
        stream.select(*EVENT_COLUMNS)
        .dropDuplicates(EVENT_COLUMNS)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{state_dir}/rows")
        .option("checkpointLocation", _checkpoint(state_dir))
    )
    q = q.trigger(availableNow=True).start() if available_now else q.start()
    if available_now:
        q.awaitTermination()
    return q


def read_deduplicate_events(spark: SparkSession, state_dir: str) -> DataFrame:
    return _read_file_sink(spark, f"{state_dir}/rows", EVENT_SCHEMA)


_INGESTED_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields
    + [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("event_date", T.DateType()),
    ]
)

_REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def read_delivery_ingest(spark: SparkSession, state_dir: str) -> DataFrame:
    """Valid rows ingested so far, with their file and line."""
    df = _read_file_sink(spark, f"{state_dir}/events", _INGESTED_SCHEMA)
    return df.select(*EVENT_COLUMNS, "file_name", "line_no")


def read_delivery_rejects(spark: SparkSession, state_dir: str) -> DataFrame:
    return _read_file_sink(spark, f"{state_dir}/rejected", _REJECTED_SCHEMA)


def _read_file_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


# Reference SQL for the final states, for testing against DuckDB.
HOURLY_TYPE_COUNTS_SQL = """
SELECT CAST(date_trunc('hour', timezone('UTC', event_time)) AS TIMESTAMP) AS hour, event_type,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM shop_events GROUP BY 1, 2 ORDER BY 1, 2
"""

ABANDONED_CART_STATE_SQL = """
SELECT user_session, count(*) FILTER (WHERE event_type = 'cart') AS cart_events,
       max(event_time) AS last_event_time
FROM shop_events WHERE user_session IS NOT NULL GROUP BY user_session
HAVING count(*) FILTER (WHERE event_type = 'cart') > 0
   AND count(*) FILTER (WHERE event_type = 'purchase') = 0
"""
