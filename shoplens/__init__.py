"""shoplens: product analytics over e-commerce clickstream logs, built on Spark.

Every analysis is a lazy ``DataFrame -> DataFrame`` function made of Spark
built-ins, so the same code runs on a sample on a laptop or on a full event
log on a cluster. The packages are:

- ``shoplens.functions``: column helpers (UTC days, weeks and hours, exact
  percentages, half-away-from-zero rounding, step predicates).
- ``shoplens.sources``: reading tables, parsing delivery CSV lines,
  writing the day-partitioned event table, merging new deliveries.
- ``shoplens.operators``: profiling, tracking-quality checks, funnels,
  product rankings, retention, streaks, user profiles, experiments and the
  purchase-propensity model.
- ``shoplens.streaming``: the incremental (Structured Streaming) forms of
  the ingest and of the running aggregates.
- ``shoplens.plans``: whole jobs that read a folder of tables and run one
  analysis, ready to schedule.
"""

from shoplens.schema import EVENT_COLUMNS, EVENT_SCHEMA

__all__ = ["EVENT_COLUMNS", "EVENT_SCHEMA"]
__version__ = "0.1.0"
