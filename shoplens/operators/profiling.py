"""Table profiling: preview, column types, summaries, NULLs, frequencies.

Each profile is one aggregate over the table followed by an unpivot of a
single row, so rows stay on the executors and only summaries come back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.quantiles import exact_percentiles
from shoplens.schema import NUMERIC_EVENT_COLUMNS


def _unpivot_row(one_row: DataFrame, rows: Sequence[tuple[str, Sequence[tuple[str, Column]]]]) -> DataFrame:
    """Turn a one-row aggregate into one row per named group of fields."""
    structs = [
        F.struct(F.lit(name).alias("column_name"), *[c.alias(alias) for alias, c in fields])
        for name, fields in rows
    ]
    return one_row.select(F.inline(F.array(*structs)))


def preview(ev: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """Any ``n`` rows of the log (all columns), to eyeball its shape.

    Pass ``order_by`` when the result is compared; without it Spark returns
    whichever rows the first tasks produce, reading no more than needed.
    """
    if order_by:
        return ev.orderBy(*order_by).limit(n)
    return ev.limit(n)


def column_info(df: DataFrame) -> DataFrame:
    """Type and non-null count of every column, with the row count."""
    fields = df.schema.fields
    agg = df.agg(F.count("*").alias("_rows"), *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    return _unpivot_row(
        agg,
        [
            (
                f.name,
                [
                    ("data_type", F.lit(f.dataType.simpleString())),
                    ("non_null_count", F.col(f"_nn{i}")),
                    ("row_count", F.col("_rows")),
                ],
            )
            for i, f in enumerate(fields)
        ],
    )


COLUMN_INFO_SQL = """
SELECT column_name, data_type, non_null_count, (SELECT count(*) FROM shop_events) AS row_count FROM (
  SELECT 'event_time' AS column_name, 'timestamp' AS data_type, count(event_time) AS non_null_count FROM shop_events
  UNION ALL SELECT 'event_type', 'string', count(event_type) FROM shop_events
  UNION ALL SELECT 'product_id', 'bigint', count(product_id) FROM shop_events
  UNION ALL SELECT 'category_id', 'bigint', count(category_id) FROM shop_events
  UNION ALL SELECT 'category_code', 'string', count(category_code) FROM shop_events
  UNION ALL SELECT 'brand', 'string', count(brand) FROM shop_events
  UNION ALL SELECT 'price', 'decimal(18,2)', count(price) FROM shop_events
  UNION ALL SELECT 'user_id', 'bigint', count(user_id) FROM shop_events
  UNION ALL SELECT 'user_session', 'string', count(user_session) FROM shop_events
)
"""


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column, zeros included. Empty strings are not
    NULL; floating columns also count NaN as missing."""
    def missing(f: T.StructField) -> Column:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            return c.isNull() | F.isnan(c)
        return c.isNull()

    fields = df.schema.fields
    agg = df.agg(*[F.count_if(missing(f)).alias(f"_n{i}") for i, f in enumerate(fields)])
    return _unpivot_row(agg, [(f.name, [("null_count", F.col(f"_n{i}"))]) for i, f in enumerate(fields)])


NULL_COUNTS_SQL = """
SELECT column_name, CAST(null_count AS BIGINT) AS null_count FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE event_time IS NULL) AS event_time,
                  count(*) FILTER (WHERE event_type IS NULL) AS event_type,
                  count(*) FILTER (WHERE product_id IS NULL) AS product_id,
                  count(*) FILTER (WHERE category_id IS NULL) AS category_id,
                  count(*) FILTER (WHERE category_code IS NULL) AS category_code,
                  count(*) FILTER (WHERE brand IS NULL) AS brand,
                  count(*) FILTER (WHERE price IS NULL) AS price,
                  count(*) FILTER (WHERE user_id IS NULL) AS user_id,
                  count(*) FILTER (WHERE user_session IS NULL) AS user_session
           FROM shop_events)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
"""


def _mean(df: DataFrame, column: str) -> Column:
    kind = df.schema[column].dataType
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        return F.avg(column)
    scale = kind.scale if isinstance(kind, T.DecimalType) else 0
    return F.try_divide(F.sum(F.col(column).cast(T.DecimalType(38, scale))).cast("double"), F.count(column))


def describe_columns(df: DataFrame, columns: Sequence[str] = tuple(NUMERIC_EVENT_COLUMNS)) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of numeric
    columns, ids included, over their non-NULL values.

    The mean of integers and decimals divides an exact sum by the count, so
    19-digit ids do not lose digits in a running floating sum. Quartiles interpolate
    linearly between order statistics (position ``q * (count - 1)``) and are
    exact; they come from ``exact_percentiles``, which never gathers a
    column's distinct values in one task (ids can have billions).
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"_c{i}"),
            _mean(df, c).alias(f"_mean{i}"),
            F.stddev_samp(x).cast("double").alias(f"_std{i}"),
            F.min(x).cast("double").alias(f"_min{i}"),
            F.max(x).cast("double").alias(f"_max{i}"),
        ]
    stats = _unpivot_row(
        df.agg(*aggs),
        [
            (
                c,
                [
                    ("count", F.col(f"_c{i}")),
                    ("mean", F.col(f"_mean{i}")),
                    ("std", F.col(f"_std{i}")),
                    ("min", F.col(f"_min{i}")),
                    ("max", F.col(f"_max{i}")),
                ],
            )
            for i, c in enumerate(columns)
        ],
    )
    quartiles = None
    for c in columns:
        q = exact_percentiles(df, c, [0.25, 0.5, 0.75]).select(
            F.lit(c).alias("column_name"),
            F.col("p0").alias("p25"),
            F.col("p1").alias("p50"),
            F.col("p2").alias("p75"),
        )
        quartiles = q if quartiles is None else quartiles.unionByName(q)
    return stats.join(quartiles, "column_name").select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def _describe_sql(c: str) -> str:
    return (
        f"SELECT '{c}' AS column_name, count({c}) AS count, CAST(avg({c}) AS DOUBLE) AS mean, "
        f"CAST(stddev_samp({c}) AS DOUBLE) AS std, CAST(min({c}) AS DOUBLE) AS min, "
        f"quantile_cont(CAST({c} AS DOUBLE), 0.25) AS p25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS p50, "
        f"quantile_cont(CAST({c} AS DOUBLE), 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM shop_events"
    )


DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(_describe_sql(c) for c in NUMERIC_EVENT_COLUMNS)


def approx_column_quartiles(
    df: DataFrame, columns: Sequence[str] = tuple(NUMERIC_EVENT_COLUMNS), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quartiles of numeric columns with fixed memory.

    Each quartile is an observed value whose rank is within
    ``count / accuracy`` of the exact rank (Greenwald-Khanna sketches,
    merged across partitions). Counts are exact.
    """
    aggs = []
    for i, c in enumerate(columns):
        aggs += [
            F.count(c).alias(f"_c{i}"),
            F.percentile_approx(F.col(c), [0.25, 0.5, 0.75], accuracy).alias(f"_q{i}"),
        ]
    agg = df.agg(*aggs)
    return _unpivot_row(
        agg,
        [
            (
                c,
                [
                    ("count", F.col(f"_c{i}")),
                    ("p25", F.col(f"_q{i}")[0].cast("double")),
                    ("p50", F.col(f"_q{i}")[1].cast("double")),
                    ("p75", F.col(f"_q{i}")[2].cast("double")),
                ],
            )
            for i, c in enumerate(columns)
        ],
    )


def value_counts(df: DataFrame, column: str = "event_type") -> DataFrame:
    """Rows per distinct non-NULL value of one column (compared exactly),
    largest first, then value."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count("*").alias("count"))
        .orderBy(F.desc("count"), F.asc("value"))
    )


VALUE_COUNTS_SQL = """
SELECT event_type AS value, count(*) AS count FROM shop_events
WHERE event_type IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
"""
