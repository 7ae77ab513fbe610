"""Reading the shop's stored tables.

Tables live as Parquet under one folder, one ``<name>.parquet`` per table.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan,
so an analysis that needs three columns reads three columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.schema import EVENT_COLUMNS, EVENT_SCHEMA

SHOP_EVENTS = "shop_events"
PRODUCT_CATALOG = "product_catalog"
EVENT_DROPS = "event_drops"
EVENT_EXPORTS = "event_exports"
SESSION_CONTEXT = "session_context"
AB_ASSIGNMENTS = "ab_assignments"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def conform_events(df: DataFrame) -> DataFrame:
    """Select the nine event columns with their declared types and order.

    A table stored with exactly the declared schema is returned as it is:
    the casting projection would change nothing, and building it costs the
    driver a round trip per column on every analysis.
    """
    if df.schema == EVENT_SCHEMA:
        return df
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA.fields]
    )


def read_events(spark: SparkSession, data_dir: str, name: str = SHOP_EVENTS) -> DataFrame:
    """The event log of a data folder, with the declared nine-column schema."""
    return conform_events(read_table(spark, data_dir, name))


def table_scan(
    spark: SparkSession,
    source: str,
    *,
    fmt: str = "parquet",
    jdbc_options: dict | None = None,
) -> DataFrame:
    """Read a whole stored event table for distributed analysis.

    ``source`` is a path (Parquet, ORC, Delta-less folders), a catalog table
    name (``fmt='table'``) or a JDBC table (``fmt='jdbc'``). For JDBC, pass
    ``jdbc_options`` with at least ``url``; give ``partitionColumn``
    (e.g. ``user_id``), ``lowerBound``, ``upperBound`` and ``numPartitions``
    so that executors read disjoint key ranges in parallel instead of one
    connection pulling the table.
    """
    if fmt == "table":
        df = spark.table(source)
    elif fmt == "jdbc":
        opts = dict(jdbc_options or {})
        opts.setdefault("dbtable", source)
        df = spark.read.format("jdbc").options(**opts).load()
    else:
        df = spark.read.format(fmt).load(source)
    return conform_events(df)


__all__ = [
    "AB_ASSIGNMENTS",
    "EVENT_COLUMNS",
    "EVENT_DROPS",
    "PRODUCT_CATALOG",
    "SESSION_CONTEXT",
    "SHOP_EVENTS",
    "conform_events",
    "read_events",
    "read_table",
    "table_path",
    "table_scan",
]
