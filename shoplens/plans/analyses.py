"""Scheduled analyses: read the tables of a data folder, run one analysis.

Every job takes ``(spark, data_dir)`` and returns a lazy DataFrame; the
caller decides whether to show, collect or write it. Parameters keep the
analyses' defaults; call the operators directly to change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import (
    activity,
    catalog,
    change_points,
    departments,
    experiments,
    funnel,
    landing,
    products,
    profiles,
    profiling,
    propensity,
    retention,
    sampling,
    scorecard,
    streaks,
    tracking,
)
from shoplens.sources.tables import AB_ASSIGNMENTS, PRODUCT_CATALOG, SESSION_CONTEXT, read_events, read_table


def _ev(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir)


# --- profiling ---------------------------------------------------------------


def preview_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.preview(_ev(spark, data_dir), 5)


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_info(_ev(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_columns(_ev(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(_ev(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_counts(_ev(spark, data_dir), "event_type")


def approx_column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_column_quartiles(_ev(spark, data_dir))


# --- tracking quality ----------------------------------------------------------


def weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.weekly_activity(_ev(spark, data_dir))


def approx_weekly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.approx_weekly_users(_ev(spark, data_dir))


def weekly_event_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.weekly_event_ratios(_ev(spark, data_dir))


def weekly_ratios_with_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.weekly_ratios_with_coverage(_ev(spark, data_dir))


def category_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.category_event_counts(_ev(spark, data_dir))


def zero_cart_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.zero_cart_categories(_ev(spark, data_dir))


def zero_cart_category_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.zero_cart_category_list(_ev(spark, data_dir))


def zero_cart_categories_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.zero_cart_categories_by_department(_ev(spark, data_dir))


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.category_conversion(_ev(spark, data_dir), min_views=1000)


def category_weekly_cart_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.category_weekly_cart_ratio(_ev(spark, data_dir))


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.deduplicate_events(_ev(spark, data_dir))


def catalog_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_mismatches(_ev(spark, data_dir), read_table(spark, data_dir, PRODUCT_CATALOG))


def event_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.event_validation_report(_ev(spark, data_dir))


# --- funnels -----------------------------------------------------------------


def session_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.session_flags(_ev(spark, data_dir))


def session_first_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.session_first_times(_ev(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.session_funnel(_ev(spark, data_dir))


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.category_funnel(_ev(spark, data_dir))


def traffic_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.traffic_concentration(_ev(spark, data_dir), focus="electronics.smartphone")


def funnel_on_cart_firing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_on_cart_firing_categories(_ev(spark, data_dir))


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.time_to_purchase(_ev(spark, data_dir))


def approx_time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.approx_time_to_purchase(_ev(spark, data_dir))


def abandoned_cart_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.abandoned_cart_sessions(_ev(spark, data_dir), k=20)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.session_summary(_ev(spark, data_dir))


def abnormal_cart_sessions_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = read_table(spark, data_dir, SESSION_CONTEXT)
    return funnel.abnormal_cart_sessions_by_source(_ev(spark, data_dir), ctx, min_carts=20)


def funnel_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = read_table(spark, data_dir, SESSION_CONTEXT)
    return landing.funnel_by_device(_ev(spark, data_dir), ctx)


def zero_cart_sessions_by_template(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = read_table(spark, data_dir, SESSION_CONTEXT)
    return landing.zero_cart_sessions_by_template(_ev(spark, data_dir), ctx)


def weekly_retention_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = read_table(spark, data_dir, SESSION_CONTEXT)
    return landing.weekly_retention_by_source(_ev(spark, data_dir), ctx)


def session_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return propensity.session_purchase_propensity(_ev(spark, data_dir))


# --- products ------------------------------------------------------------------


def product_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_purchases(_ev(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_products_per_category(_ev(spark, data_dir), n=3)


def thin_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.thin_categories(_ev(spark, data_dir), n=3)


def product_share_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_share_in_category(_ev(spark, data_dir), min_pct=10)


def purchase_price_vs_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.purchase_price_vs_list(_ev(spark, data_dir), read_table(spark, data_dir, PRODUCT_CATALOG))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.approx_top_products(_ev(spark, data_dir))


# --- retention -------------------------------------------------------------------


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.purchase_gaps(_ev(spark, data_dir))


def fastest_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.fastest_repeat_buyers(_ev(spark, data_dir), k=20)


def repeat_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.repeat_purchase_summary(_ev(spark, data_dir))


def user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.user_cohorts(_ev(spark, data_dir))


def active_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.active_weeks(_ev(spark, data_dir))


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.active_days(_ev(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.cohort_retention(_ev(spark, data_dir))


def cohort_retention_censoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.cohort_retention_censoring(_ev(spark, data_dir))


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.retention_matrix(_ev(spark, data_dir), weeks=4)


# --- streaks and profiles ----------------------------------------------------------


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaks.activity_streaks(_ev(spark, data_dir))


def longest_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaks.longest_streaks(_ev(spark, data_dir), k=20)


def median_longest_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaks.median_longest_streak(_ev(spark, data_dir))


def top_streak_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaks.top_streak_purchase_rate(_ev(spark, data_dir), k=20)


def streak_buyer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaks.streak_buyer_comparison(_ev(spark, data_dir), k=20)


def user_activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.activity_windows(_ev(spark, data_dir), gap_minutes=30)


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.user_activity_profile(_ev(spark, data_dir))


# --- experiments -------------------------------------------------------------------


def ab_test_proportions(spark: SparkSession, data_dir: str) -> DataFrame:
    assign = read_table(spark, data_dir, AB_ASSIGNMENTS)
    return experiments.ab_test_proportions(assign, _ev(spark, data_dir))


def cart_logging_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_points.cart_logging_breaks(_ev(spark, data_dir))


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.repurchase_curve(_ev(spark, data_dir))


def user_sample_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.user_sample_spread(_ev(spark, data_dir))


def infer_missing_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return departments.infer_missing_departments(_ev(spark, data_dir), read_table(spark, data_dir, PRODUCT_CATALOG))


def streak_buyer_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaks.streak_buyer_traits(_ev(spark, data_dir), read_table(spark, data_dir, SESSION_CONTEXT))


def weekly_discount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.weekly_discount_by_category(_ev(spark, data_dir), read_table(spark, data_dir, PRODUCT_CATALOG))


def cart_firing_by_template_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.cart_firing_by_template_and_category(_ev(spark, data_dir), read_table(spark, data_dir, SESSION_CONTEXT))


def bought_instead(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.bought_instead(_ev(spark, data_dir))


def conversion_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.conversion_change_drivers(_ev(spark, data_dir))


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard.category_scorecard(_ev(spark, data_dir))


def price_badge_cart_test(spark: SparkSession, data_dir: str) -> DataFrame:
    assign = read_table(spark, data_dir, AB_ASSIGNMENTS)
    return experiments.cart_rate_by_category(assign, _ev(spark, data_dir), "pdp_price_badge")
