"""The event log checked and priced against the product catalog.

The catalog holds one row per product, so its size follows the assortment,
not the traffic. The log is first reduced with a partial aggregate to one
row per distinct (product, attributes) or (category, product, price)
combination, then joined to the catalog on the product id. The join moves
a few rows per product instead of raw events, and a best-selling product is
one row rather than a hot key. Spark broadcasts the catalog side when its
measured size is under the broadcast threshold and sort-merges it otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import count_step, is_step, pct, week_start
from shoplens.functions.sql import pct_sql
from shoplens.schema import PURCHASE, VIEW

PRODUCT = "product_id"

# Names of the catalog checks, in report order.
CATALOG_CHECKS = [
    "product_not_in_catalog",
    "category_id_differs",
    "category_code_differs",
    "brand_differs",
]


def catalog_mismatches(ev: DataFrame, catalog: DataFrame) -> DataFrame:
    """Log rows that disagree with the catalog, one row per check.

    A row fails ``product_not_in_catalog`` when its product has no catalog
    row; a row of a listed product fails ``category_id_differs``,
    ``category_code_differs`` or ``brand_differs`` when that attribute is
    not the catalog's (NULL equals NULL, NULL differs from a value).
    Columns: ``check_name, rows, failing_rows, failing_pct``; ``rows``
    counts the whole log.
    """
    attrs = ["category_id", "category_code", "brand"]
    per_combo = ev.groupBy(PRODUCT, *attrs).agg(F.count("*").alias("n"))
    listed = catalog.select(
        PRODUCT,
        F.lit(True).alias("listed"),
        *[F.col(a).alias(f"catalog_{a}") for a in attrs],
    )
    j = per_combo.join(listed, PRODUCT, "left")
    is_listed = F.col("listed").isNotNull()

    def rows_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    totals = j.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        rows_where(~is_listed).alias(CATALOG_CHECKS[0]),
        *[
            rows_where(is_listed & ~F.col(a).eqNullSafe(F.col(f"catalog_{a}"))).alias(name)
            for a, name in zip(attrs, CATALOG_CHECKS[1:])
        ],
    )
    checks = F.array(
        *[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("failing_rows")) for name in CATALOG_CHECKS]
    )
    long = totals.select("rows", F.inline(checks))
    return long.select(
        "check_name",
        "rows",
        "failing_rows",
        pct("failing_rows", "rows", 2).alias("failing_pct"),
    )


def _cents(c: str) -> Column:
    return (F.col(c) * 100).cast("long")


def weekly_discount_by_category(ev: DataFrame, catalog: DataFrame) -> DataFrame:
    """Money-weighted discount from list price beside conversion, per category and
    week: whether prices began to drift, and whether shoppers followed.

    Counts views and purchases of rows with a category code. Revenues cover the
    purchases with a price and a listed product; ``discount_pct`` is negative where
    more than list price was paid. The log is reduced to products' weeks before the
    catalog joins.
    """
    week = week_start("event_time").alias("week")
    rows = ev.where((is_step(VIEW) | is_step(PURCHASE)) & F.col("category_code").isNotNull())
    priced = is_step(PURCHASE) & F.col("price").isNotNull()
    weekly = rows.groupBy(week, "category_code", PRODUCT).agg(
        count_step(VIEW).alias("views"), count_step(PURCHASE).alias("purchases"), F.count_if(priced).alias("priced"), F.sum(F.when(priced, F.col("price"))).alias("paid")
    )
    listed = weekly.join(catalog.select(PRODUCT, "list_price"), PRODUCT, "left")
    paid = F.when(F.col("list_price").isNotNull(), F.col("paid"))
    none = F.lit(0).cast("decimal(28,2)")
    sums = listed.groupBy("week", "category_code").agg(
        F.sum("views").alias("views"),
        F.sum("purchases").alias("purchases"),
        F.coalesce(F.sum(paid).cast("decimal(28,2)"), none).alias("paid_revenue"),
        F.coalesce(F.sum(F.col("list_price") * F.col("priced")).cast("decimal(28,2)"), none).alias("list_revenue"),
    )
    cents = {c: (F.col(c) * 100).cast("long") for c in ("paid_revenue", "list_revenue")}
    discount = pct(cents["list_revenue"] - cents["paid_revenue"], cents["list_revenue"], 2)
    return sums.select(
        "week", "category_code", "views", "purchases", pct("purchases", "views", 2).alias("conversion_pct"), "paid_revenue", "list_revenue", discount.alias("discount_pct")
    ).orderBy("week", "category_code")


def purchase_price_vs_list(ev: DataFrame, catalog: DataFrame) -> DataFrame:
    """Price paid against list price, per category of the purchase rows.

    Purchase rows with a price and a listed product; the NULL category is a
    group of its own. ``revenue`` and ``list_revenue`` sum paid and list
    prices; ``discount_pct`` is the list-price share given away, money
    weighted and computed exactly in cents (2 places); ``below_list_pct`` is
    the share of purchases paid below list (1 place). Ordered by discount,
    highest first, then category with NULL last.
    """
    bought = (
        ev.where(is_step(PURCHASE) & F.col("price").isNotNull())
        .groupBy("category_code", PRODUCT, "price")
        .agg(F.count("*").alias("n"))
    )
    j = bought.join(catalog.select(PRODUCT, "list_price"), PRODUCT)
    n = F.col("n")
    agg = j.groupBy("category_code").agg(
        F.sum(n).alias("purchases"),
        F.sum(F.col("price") * n).cast("decimal(38,2)").alias("revenue"),
        F.sum(F.col("list_price") * n).cast("decimal(38,2)").alias("list_revenue"),
        F.sum((_cents("list_price") - _cents("price")) * n).alias("gap_cents"),
        F.sum(_cents("list_price") * n).alias("list_cents"),
        F.sum(F.when(F.col("price") < F.col("list_price"), n).otherwise(0)).alias("below_list"),
    )
    return agg.select(
        "category_code",
        "purchases",
        "revenue",
        "list_revenue",
        pct("gap_cents", "list_cents", 2).alias("discount_pct"),
        pct("below_list", "purchases", 1).alias("below_list_pct"),
    ).orderBy(F.desc_nulls_last("discount_pct"), F.asc_nulls_last("category_code"))


# --- reference SQL -------------------------------------------------------------

CATALOG_MISMATCHES_SQL = f"""
WITH j AS (
  SELECT e.category_id, e.category_code, e.brand, c.product_id IS NOT NULL AS listed,
         c.category_id AS c_id, c.category_code AS c_code, c.brand AS c_brand
  FROM shop_events e LEFT JOIN product_catalog c ON c.product_id = e.product_id
), t AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE NOT listed) AS f1,
         count(*) FILTER (WHERE listed AND category_id IS DISTINCT FROM c_id) AS f2,
         count(*) FILTER (WHERE listed AND category_code IS DISTINCT FROM c_code) AS f3,
         count(*) FILTER (WHERE listed AND brand IS DISTINCT FROM c_brand) AS f4
  FROM j
), l AS (
  SELECT 'product_not_in_catalog' AS check_name, rows, f1 AS failing_rows FROM t
  UNION ALL SELECT 'category_id_differs', rows, f2 FROM t
  UNION ALL SELECT 'category_code_differs', rows, f3 FROM t
  UNION ALL SELECT 'brand_differs', rows, f4 FROM t
)
SELECT check_name, rows, failing_rows, {pct_sql('failing_rows', 'rows', 2)} AS failing_pct FROM l
"""

PURCHASE_PRICE_VS_LIST_SQL = f"""
WITH b AS (
  SELECT e.category_code, e.price, c.list_price
  FROM shop_events e JOIN product_catalog c ON c.product_id = e.product_id
  WHERE e.event_type = 'purchase' AND e.price IS NOT NULL
), a AS (
  SELECT category_code, count(*) AS purchases,
         sum(price) AS revenue, sum(list_price) AS list_revenue,
         sum(CAST(list_price * 100 AS BIGINT) - CAST(price * 100 AS BIGINT)) AS gap_cents,
         sum(CAST(list_price * 100 AS BIGINT)) AS list_cents,
         count(*) FILTER (WHERE price < list_price) AS below_list
  FROM b GROUP BY category_code
)
SELECT category_code, purchases, revenue, list_revenue,
       {pct_sql('gap_cents', 'list_cents', 2)} AS discount_pct,
       {pct_sql('below_list', 'purchases', 1)} AS below_list_pct
FROM a
ORDER BY discount_pct DESC NULLS LAST, category_code NULLS LAST
"""
