"""Intermediate tables that outlive the executors that wrote them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.runtime import new_run_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read
    it back: later steps start from files, whichever executors are lost."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
