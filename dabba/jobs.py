"""Runnable jobs: one function per analysis taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``.  Each
job reads the tables it needs with their declared schemas and returns the
analysis as a lazy DataFrame; the caller decides whether to collect, show or
write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dabba.plans import approx, baskets, delivery, forecast, kitchen, loading, loyalty, models, orders, profiles, promises, quality, spending, trends
from dabba.sources.schemas import ALL_TABLES
from dabba.sources.storage import shared_steps
from dabba.sources.tables import Tables
from dabba.sources.writers import job_output
from dabba.streaming.jobs import (
    stream_cashback_per_user,
    stream_daily_revenue,
    stream_delivered_items_by_type,
    stream_driver_success_rate,
    stream_first_purchases,
    stream_items_by_hour,
    stream_order_ingest,
    stream_orders_per_hour_window,
    stream_slow_pickups,
    stream_spend_per_user,
    stream_visit_days,
)

STREAMING_JOBS = [
    stream_cashback_per_user,
    stream_daily_revenue,
    stream_delivered_items_by_type,
    stream_driver_success_rate,
    stream_first_purchases,
    stream_items_by_hour,
    stream_order_ingest,
    stream_orders_per_hour_window,
    stream_slow_pickups,
    stream_spend_per_user,
    stream_visit_days,
]

# ---------------------------------------------------------------------------
# Delivery
# ---------------------------------------------------------------------------


def items_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.items_per_order(Tables(spark, data_dir).order_lines)


def total_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.total_items(Tables(spark, data_dir).order_lines)


def unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.unique_customers(Tables(spark, data_dir).order_lines)


def successful_orders_per_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.successful_orders_per_driver(Tables(spark, data_dir).deliveries)


def successful_orders_per_driver_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.successful_orders_per_driver_as_written(Tables(spark, data_dir).deliveries)


def delivered_items_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivery.delivered_items_by_type(t.order_lines, t.deliveries)


def customer_item_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivery.customer_item_mix(t.order_lines, t.menu)


def largest_delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivery.largest_delivered_orders(t.order_lines, t.deliveries)


def changes_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivery.changes_per_customer(t.order_lines, t.deliveries)


def exclusions_and_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivery.exclusions_and_extras(t.order_lines, t.deliveries)


def items_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.items_by_hour(Tables(spark, data_dir).order_lines)


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.orders_by_weekday(Tables(spark, data_dir).order_lines)


def avg_pickup_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivery.avg_pickup_minutes(t.order_lines, t.deliveries)


def prep_time_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivery.prep_time_by_order(t.order_lines, t.deliveries)


def avg_distance_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivery.avg_distance_per_customer(t.order_lines, t.deliveries)


def duration_unit_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.duration_unit_position(Tables(spark, data_dir).deliveries)


def delivery_time_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.delivery_time_spread(Tables(spark, data_dir).deliveries)


def delivery_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivery.delivery_speed(t.deliveries, t.order_lines)


def driver_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.driver_success_rate(Tables(spark, data_dir).deliveries)


def driver_speed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivery.driver_speed_summary(t.deliveries, t.order_lines)


def item_popularity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivery.item_popularity_by_hour(t.order_lines, t.menu)


def driver_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.driver_daily_load(Tables(spark, data_dir).deliveries)


def customer_reorder_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.customer_reorder_interval(Tables(spark, data_dir).order_lines)


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.cancellation_reasons(Tables(spark, data_dir).deliveries)


def peak_concurrent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.peak_concurrent_deliveries(Tables(spark, data_dir).deliveries)


def items_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.items_ordered_together(Tables(spark, data_dir).order_lines)


def daily_ingredient_use(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return kitchen.daily_ingredient_use(t.order_lines, t.deliveries, t.recipes, t.ingredients)


def kitchen_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return kitchen.kitchen_tickets(t.order_lines, t.menu, t.ingredients)


def cancellation_reasons_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivery.cancellation_reasons_by_month(t.deliveries, t.order_lines)


def pickup_minutes_by_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivery.pickup_minutes_by_backlog(t.order_lines, t.deliveries)


def prep_time_item_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivery.prep_time_item_correlation(t.order_lines, t.deliveries)


# ---------------------------------------------------------------------------
# Loyalty
# ---------------------------------------------------------------------------


def points_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.points_ledger(t.purchases, t.products, t.point_rules)


def user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.user_rfm_scores(t.purchases, t.products)


def points_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.points_statements(t.purchases, t.products, t.point_rules)


def membership_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return spending.membership_uplift(t.purchases, t.products, t.memberships)


def spend_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.spend_per_user(t.purchases, t.products)


def visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.visit_days(Tables(spark, data_dir).purchases)


def first_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.first_purchases(Tables(spark, data_dir).purchases)


def best_seller_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.best_seller_by_user(Tables(spark, data_dir).purchases)


def favourite_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.favourite_products(Tables(spark, data_dir).purchases)


def first_purchase_as_member(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.first_purchase_as_member(t.purchases, t.memberships)


def last_purchase_before_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.last_purchase_before_membership(t.purchases, t.memberships)


def last_purchase_before_membership_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.last_purchase_before_membership_strict(t.purchases, t.memberships)


def spend_before_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.spend_before_membership(t.purchases, t.memberships, t.products)


def cashback_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.cashback_per_user(t.purchases, t.products, t.point_rules)


def top_points_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.top_points_products(t.purchases, t.products, t.point_rules)


def first_year_points(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.first_year_points(t.purchases, t.memberships, t.products)


def first_year_points_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.first_year_points_per_user(t.purchases, t.memberships, t.products)


def rank_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.rank_transactions(Tables(spark, data_dir).purchases)


def rank_member_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.rank_member_transactions(t.purchases, t.memberships)


# ---------------------------------------------------------------------------
# Trends
# ---------------------------------------------------------------------------


def avg_purchase_value(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return trends.avg_purchase_value(t.purchases, t.products)


def format_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.format_item_names(Tables(spark, data_dir).menu)


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return trends.revenue_trend(t.purchases, t.products)


def top_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return trends.top_selling_products(t.purchases, t.products)


def order_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.order_frequency(Tables(spark, data_dir).purchases)


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.repeat_purchase_rate(Tables(spark, data_dir).purchases)


# ---------------------------------------------------------------------------
# Profiles and roll-ups
# ---------------------------------------------------------------------------


def driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profiles.driver_scorecard(t.drivers, t.deliveries, t.order_lines)


def customer_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profiles.customer_delivery_profile(t.order_lines, t.deliveries)


def monthly_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profiles.monthly_order_volume(t.order_lines, t.deliveries)


def recipe_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profiles.recipe_ingredients(t.recipes, t.menu, t.ingredients)


def popular_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profiles.popular_exclusions(t.order_lines, t.ingredients)


def drivers_without_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profiles.drivers_without_deliveries(t.drivers, t.deliveries)


def signup_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profiles.signup_to_first_purchase(t.app_users, t.purchases)


def member_spend_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profiles.member_spend_before_after(t.memberships, t.purchases, t.products)


def membership_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profiles.membership_cohort_revenue(t.memberships, t.purchases, t.products)


def duration_from_distance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.duration_from_distance_model(Tables(spark, data_dir).deliveries)


# ---------------------------------------------------------------------------
# Data quality
# ---------------------------------------------------------------------------


def delivery_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.delivery_text_profile(Tables(spark, data_dir).deliveries)


def orphan_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.orphan_deliveries(t.deliveries, t.order_lines)


def orders_without_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.orders_without_delivery(t.order_lines, t.deliveries)


def repeated_delivery_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_delivery_records(Tables(spark, data_dir).deliveries)


def conflicting_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conflicting_delivery_status(Tables(spark, data_dir).deliveries)


def unknown_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.unknown_menu_items(t.order_lines, t.menu)


def unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.unknown_products(t.purchases, t.products)


def purchases_before_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.purchases_before_signup(t.purchases, t.app_users)


def pickup_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.pickup_before_order(t.deliveries, t.order_lines)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.null_profile({name: t.get(name) for name in ALL_TABLES})


# ---------------------------------------------------------------------------
# Load, clean and publish (these write tables)
# ---------------------------------------------------------------------------


def load_delivery_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = job_output(spark, "load_delivery_tables", data_dir, out_dir)
    return loading.load_delivery_tables(spark, data_dir, out)


def load_loyalty_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = job_output(spark, "load_loyalty_tables", data_dir, out_dir)
    return loading.load_loyalty_tables(spark, data_dir, out)


def parse_user_signups(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = job_output(spark, "parse_user_signups", data_dir, out_dir)
    return loading.parse_user_signups(spark, Tables(spark, data_dir).app_users, out)


def clean_deliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = job_output(spark, "clean_deliveries", data_dir, out_dir)
    return loading.clean_deliveries(spark, Tables(spark, data_dir).deliveries, out)


def clean_order_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = job_output(spark, "clean_order_lines", data_dir, out_dir)
    return loading.clean_order_lines(spark, Tables(spark, data_dir).order_lines, out)


def order_facts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.order_facts(spark, t.order_lines, t.deliveries, job_output(spark, "order_facts", data_dir, out_dir))


def item_demand_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = job_output(spark, "item_demand_forecast", data_dir, out_dir)
    return forecast.item_demand_forecast(spark, Tables(spark, data_dir).order_lines, out)


def delivery_promise(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    out = job_output(spark, "delivery_promise", data_dir, out_dir)
    return promises.delivery_promise(spark, t.order_lines, t.deliveries, out)


def user_spend_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    out = job_output(spark, "user_spend_forecast", data_dir, out_dir)
    return spending.user_spend_forecast(spark, t.purchases, t.products, out)


DATA_CHECKS = [
    "orphan_deliveries",
    "orders_without_delivery",
    "repeated_delivery_records",
    "conflicting_delivery_status",
    "pickup_before_order",
    "unknown_menu_items",
    "unknown_products",
    "purchases_before_signup",
]


def quality_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every data check after a load, each to its own table, and return how many rows each found."""
    out = job_output(spark, "quality_run", data_dir, out_dir)
    builders = {name: (lambda f=globals()[name]: f(spark, data_dir)) for name in DATA_CHECKS}
    return loading.publish_answers(spark, builders, out).toDF("check_name", "n_findings")


DELIVERY_ANSWERS = [
    "items_per_order",
    "total_items",
    "unique_customers",
    "successful_orders_per_driver",
    "successful_orders_per_driver_as_written",
    "delivered_items_by_type",
    "customer_item_mix",
    "largest_delivered_orders",
    "changes_per_customer",
    "exclusions_and_extras",
    "items_by_hour",
    "orders_by_weekday",
    "avg_pickup_minutes",
    "prep_time_by_order",
    "avg_distance_per_customer",
    "duration_unit_position",
    "delivery_time_spread",
    "delivery_speed",
    "driver_success_rate",
]

LOYALTY_ANSWERS = [
    "spend_per_user",
    "visit_days",
    "first_purchases",
    "best_seller_by_user",
    "favourite_products",
    "first_purchase_as_member",
    "last_purchase_before_membership",
    "spend_before_membership",
    "cashback_per_user",
    "top_points_products",
    "first_year_points",
    "rank_transactions",
    "rank_member_transactions",
]


def delivery_answers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer every delivery question in one run, each written to its own table."""
    out = job_output(spark, "delivery_answers", data_dir, out_dir)
    builders = {name: (lambda f=globals()[name]: f(spark, data_dir)) for name in DELIVERY_ANSWERS}
    t = Tables(spark, data_dir)
    with shared_steps(*delivery.shared_by_answers(t.order_lines, t.deliveries)):
        return loading.publish_answers(spark, builders, out)


def loyalty_answers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer every loyalty question in one run, each written to its own table."""
    out = job_output(spark, "loyalty_answers", data_dir, out_dir)
    builders = {name: (lambda f=globals()[name]: f(spark, data_dir)) for name in LOYALTY_ANSWERS}
    t = Tables(spark, data_dir)
    with shared_steps(*loyalty.shared_by_answers(t.purchases, t.memberships)):
        return loading.publish_answers(spark, builders, out)


# ---------------------------------------------------------------------------
# Approximate answers
# ---------------------------------------------------------------------------


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_unique_customers(Tables(spark, data_dir).order_lines)


def approx_visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_visit_days(Tables(spark, data_dir).purchases)


def approx_pickup_minutes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return approx.approx_pickup_minutes_quantiles(t.order_lines, t.deliveries)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_products(Tables(spark, data_dir).purchases)


# ---------------------------------------------------------------------------
# Learned models
# ---------------------------------------------------------------------------


def cancellation_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return models.cancellation_classifier(t.order_lines, t.deliveries)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return models.product_recommendations(t.purchases, t.products)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return models.customer_segments(t.purchases, t.products, t.memberships)


def membership_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return models.membership_propensity(t.purchases, t.memberships, t.app_users)
