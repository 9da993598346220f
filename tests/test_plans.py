"""Invariants between analyses, and the shape of the physical plans Spark picks."""

import pytest
from pyspark.sql import functions as F

from dabba import jobs
from dabba.plans import delivery, loyalty
from dabba.sources.tables import Tables

EXACT = [
    "items_per_order", "total_items", "unique_customers", "successful_orders_per_driver",
    "delivered_items_by_type", "customer_item_mix", "largest_delivered_orders", "changes_per_customer",
    "exclusions_and_extras", "items_by_hour", "orders_by_weekday", "avg_pickup_minutes", "prep_time_by_order",
    "avg_distance_per_customer", "delivery_time_spread", "delivery_speed", "driver_success_rate",
    "spend_per_user", "visit_days", "first_purchases", "best_seller_by_user", "favourite_products",
    "first_purchase_as_member", "last_purchase_before_membership", "spend_before_membership",
    "cashback_per_user", "top_points_products", "first_year_points", "rank_transactions",
    "rank_member_transactions", "top_selling_products", "driver_scorecard", "customer_delivery_profile",
    "monthly_order_volume", "popular_exclusions", "membership_cohort_revenue", "null_profile",
]


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_unit_counts_agree(spark, odd):
    t = Tables(spark, odd)
    n = jobs.total_items(spark, odd).first()["n_items"]
    assert total(jobs.items_per_order(spark, odd), "n_items") == n
    assert total(jobs.orders_by_weekday(spark, odd), "n_items") == n
    assert total(jobs.items_by_hour(spark, odd), "n_items") == t.order_lines.count()
    delivered = delivery.delivered_lines(t.order_lines, t.deliveries)
    assert total(jobs.changes_per_customer(spark, odd), "n_items") == delivered.count()
    assert total(jobs.exclusions_and_extras(spark, odd), "n_items") == delivered.count()
    assert total(jobs.delivered_items_by_type(spark, odd), "n_items") == delivered.where("item_id IS NOT NULL").count()


def test_ranked_transactions_keep_every_purchase(spark, odd):
    n = Tables(spark, odd).purchases.count()
    assert jobs.rank_transactions(spark, odd).count() == n
    assert jobs.rank_member_transactions(spark, odd).count() == n


def test_results_do_not_depend_on_partitioning(spark, odd):
    t = Tables(spark, odd)
    for frame in (
        lambda p, m: loyalty.rank_member_transactions(p, m),
        lambda p, m: loyalty.first_purchases(p),
        lambda p, m: loyalty.favourite_products(p),
    ):
        a = sorted(map(tuple, frame(t.purchases, t.memberships).collect()), key=str)
        b = sorted(map(tuple, frame(t.purchases.repartition(7, "product_id"), t.memberships.repartition(3)).collect()), key=str)
        assert a == b
    a = sorted(map(tuple, delivery.avg_pickup_minutes(t.order_lines, t.deliveries).collect()), key=str)
    b = sorted(map(tuple, delivery.avg_pickup_minutes(t.order_lines.repartition(5), t.deliveries.repartition(3)).collect()), key=str)
    assert a == b


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", EXACT)
def test_no_python_or_nested_loops(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    df = jobs.drivers_without_deliveries(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(driver_id)]" in plan
    speed = jobs.delivery_speed(spark, sf0001)
    text = speed._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_id:bigint,item_id:bigint>" in text


def test_user_ranks_window_only_over_distinct_dates(spark, sf0001):
    """The per-user window sorts (user, date) counts, never the purchase rows themselves."""
    plan = jobs.rank_transactions(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    window_at = plan.find("Window [")
    assert window_at >= 0
    below = plan[window_at:]
    assert "Aggregate [user_id" in below


JOIN_HEAVY = [
    "delivered_items_by_type", "avg_pickup_minutes", "avg_distance_per_customer", "first_purchases",
    "favourite_products", "first_purchase_as_member", "last_purchase_before_membership", "rank_transactions",
    "rank_member_transactions", "spend_before_membership", "first_year_points", "cashback_per_user",
    "driver_scorecard", "customer_delivery_profile", "member_spend_before_after", "largest_delivered_orders",
]


@pytest.fixture
def without_broadcasts(spark):
    """Plan every join as a shuffle join, as on tables too large to broadcast."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
