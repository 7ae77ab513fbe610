"""The event log checked and priced against the catalog, on small tables.

All logs and catalog rows here are made up for the test.
"""

import datetime as dt
from decimal import Decimal

from shoplens.operators import catalog
from shoplens.schema import EVENT_SCHEMA

T0 = dt.datetime(2026, 10, 5, 9, 0, 0)
CATALOG_SCHEMA = (
    "product_id long, category_id long, category_code string, brand string, "
    "list_price decimal(18,2), listed_at timestamp"
)


def _log(spark, rows):
    full = [
        (T0, r.get("type", "purchase"), r["product"], r.get("cat", 7), r.get("code", "a.b"), r.get("brand", "acme"),
         r.get("price", Decimal("10.00")), 1, "s")
        for r in rows
    ]
    return spark.createDataFrame(full, EVENT_SCHEMA)


def _catalog(spark):
    return spark.createDataFrame(
        [
            (1, 7, "a.b", "acme", Decimal("10.00"), T0),
            (2, 7, "a.b", None, Decimal("20.00"), T0),
            (3, 8, None, "zeta", Decimal("4.00"), T0),
        ],
        CATALOG_SCHEMA,
    )


def test_mismatch_checks_count_rows_null_safely(spark):
    ev = _log(spark, [
        {"product": 1},                                   # agrees with the catalog
        {"product": 1, "cat": 9, "brand": None},          # other category id, NULL brand against a brand
        {"product": 2, "brand": None},                    # NULL brand equals the catalog's NULL
        {"product": 3, "cat": 8, "code": None, "brand": "Zeta"},  # NULL code equals NULL; brand differs by case
        {"product": 99},                                  # not in the catalog
        {"product": 99},
    ])
    got = {r.check_name: (r.rows, r.failing_rows, r.failing_pct) for r in catalog.catalog_mismatches(ev, _catalog(spark)).collect()}
    assert got == {
        "product_not_in_catalog": (6, 2, 33.33),
        "category_id_differs": (6, 1, 16.67),
        "category_code_differs": (6, 0, 0.0),
        "brand_differs": (6, 2, 33.33),
    }


def test_discount_is_money_weighted_and_exact(spark):
    ev = _log(spark, [
        {"product": 1, "price": Decimal("10.00")},
        {"product": 1, "price": Decimal("9.00")},
        {"product": 2, "price": Decimal("0.00")},
        {"product": 2, "price": None},                    # no price: left out
        {"product": 2, "type": "view", "price": Decimal("1.00")},
        {"product": 99, "price": Decimal("5.00")},        # not listed: left out
        {"product": 3, "cat": 8, "code": None, "price": Decimal("3.00")},
    ])
    got = [tuple(r) for r in catalog.purchase_price_vs_list(ev, _catalog(spark)).collect()]
    # a.b: paid 19.00 of 40.00 listed, so 52.5% given away; 2 of 3 below list
    assert got == [
        ("a.b", 3, Decimal("19.00"), Decimal("40.00"), 52.5, 66.7),
        (None, 1, Decimal("3.00"), Decimal("4.00"), 25.0, 100.0),
    ]
