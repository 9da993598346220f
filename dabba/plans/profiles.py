"""One-line-per-entity profiles and calendar roll-ups built from the base analyses.

Each profile combines several per-key aggregates with joins on the key; each
aggregate is computed in one pass over its table with map-side combining, so
the joins only ever see one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabba.functions.cleaning import (
    clean_exclusions,
    clean_extras,
    id_list,
    is_cancelled,
    mentions_cancellation,
    parse_distance_km,
    parse_duration_minutes,
)
from dabba.functions.dates import parse_mdy
from dabba.functions.numbers import ratio
from dabba.operators.dealing import parts_for
from dabba.plans.delivery import avg_distance_per_customer, avg_pickup_minutes, exact_moments
from dabba.plans.loyalty import priced


def driver_scorecard(drivers: DataFrame, deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """One line per registered driver: rows handled, successful orders, success rate, pickup minutes.

    Row counts, distinct successful orders and the success rate come from a
    single aggregation over deliveries; drivers without deliveries get 0 rows,
    0 orders and NULL rate and minutes.
    """
    per_driver = (
        deliveries.where(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.when(~is_cancelled("cancellation"), F.col("order_id"))).alias("n_orders"),
            ratio(F.count_if(~mentions_cancellation("cancellation")), F.count(F.lit(1))).alias("success_rate"),
        )
    )
    minutes = avg_pickup_minutes(lines, deliveries).where(F.col("driver_id").isNotNull())
    return (
        drivers.select("driver_id", "registered_on")
        .join(per_driver, "driver_id", "left")
        .join(minutes, "driver_id", "left")
        .select(
            "driver_id",
            "registered_on",
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
            "success_rate",
            "avg_minutes",
        )
    )


def customer_delivery_profile(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One line per customer: orders, units, delivered units, share of changed units, mean distance."""
    delivered_orders = (
        deliveries.where(~is_cancelled("cancellation")).select("order_id").distinct().withColumn("_dlv", F.lit(True))
    )
    flagged = (
        lines.where(F.col("customer_id").isNotNull())
        .join(delivered_orders, "order_id", "left")
        .withColumn("_dlv", F.coalesce("_dlv", F.lit(False)))
        .withColumn("_chg", clean_exclusions("exclusions").isNotNull() | clean_extras("extras").isNotNull())
    )
    per_customer = flagged.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.count("item_id").alias("n_items"),
        F.count_if("_dlv").alias("n_delivered"),
        F.count_if(F.col("_dlv") & F.col("_chg")).alias("_n_changed"),
    )
    km = avg_distance_per_customer(lines, deliveries).where(F.col("customer_id").isNotNull())
    return per_customer.join(km, "customer_id", "left").select(
        "customer_id",
        "n_orders",
        "n_items",
        "n_delivered",
        ratio("_n_changed", "n_delivered").alias("change_share"),
        "avg_km",
    )


def monthly_order_volume(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orders, units, delivered orders and cancelled orders per calendar month of ordering.

    Two aggregation levels instead of several distinct counts: first one row
    per (order, month) with its units and delivery status, then the month
    totals.  The first level is keyed by the order, so it reuses the join's
    partitioning on ``order_id``, and no line is ever duplicated.
    """
    parts = max(parts_for(lines), parts_for(deliveries))
    status = deliveries.select("order_id", "cancellation").repartition(parts, "order_id").groupBy("order_id").agg(
        F.max((~is_cancelled("cancellation")).cast("int")).alias("_ok"),
        F.max(is_cancelled("cancellation").cast("int")).alias("_cancel"),
    )
    dealt = lines.select("order_id", "item_id", "order_ts").repartition(parts, "order_id")
    per_order = dealt.join(status, "order_id", "left").groupBy(
        "order_id", F.year("order_ts").cast("int").alias("year"), F.month("order_ts").cast("int").alias("month")
    ).agg(
        F.count("item_id").alias("_units"),
        F.max("_ok").alias("_ok"),
        F.max("_cancel").alias("_cancel"),
    )
    return per_order.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("_units").cast("bigint").alias("n_items"),
        F.count_if(F.col("_ok") == 1).alias("n_delivered"),
        F.count_if(F.col("_cancel") == 1).alias("n_cancelled"),
    )


def recipe_ingredients(recipes: DataFrame, menu: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Each item's ingredient list expanded to one line per ingredient, with names."""
    pairs = recipes.select("item_id", F.explode(id_list("ingredient_ids", positive_only=False)).alias("ingredient_id"))
    return (
        pairs.join(menu.select("item_id", "item_name"), "item_id", "left")
        .join(ingredients.select("ingredient_id", "ingredient_name"), "ingredient_id", "left")
        .select("item_id", "ingredient_id", "item_name", "ingredient_name")
    )


def popular_exclusions(lines: DataFrame, ingredients: DataFrame) -> DataFrame:
    """How many lines left out, and how many added, each ingredient."""
    none = F.array().cast("array<bigint>")
    excluded = F.transform(
        F.coalesce(id_list("exclusions"), none), lambda i: F.struct(i.alias("id"), F.lit(True).alias("excluded"))
    )
    added = F.transform(
        F.coalesce(id_list("extras"), none), lambda i: F.struct(i.alias("id"), F.lit(False).alias("excluded"))
    )
    named = lines.select(F.explode(F.concat(excluded, added)).alias("m"))
    counts = named.groupBy(F.col("m.id").alias("ingredient_id")).agg(
        F.count_if(F.col("m.excluded")).alias("n_excluded"),
        F.count_if(~F.col("m.excluded")).alias("n_added"),
    )
    return ingredients.select("ingredient_id", "ingredient_name").join(counts, "ingredient_id", "left").select(
        "ingredient_id",
        "ingredient_name",
        F.coalesce("n_excluded", F.lit(0)).cast("bigint").alias("n_excluded"),
        F.coalesce("n_added", F.lit(0)).cast("bigint").alias("n_added"),
    )


def drivers_without_deliveries(drivers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Registered drivers never assigned a delivery, whatever its status."""
    assigned = deliveries.where(F.col("driver_id").isNotNull()).select("driver_id")
    return drivers.select("driver_id", "registered_on").join(assigned, "driver_id", "left_anti")


def parsed_signups(app_users: DataFrame) -> DataFrame:
    """app_users with the signup text parsed to a DATE and a validity flag."""
    parsed = parse_mdy("signed_up_on")
    return app_users.select(
        "user_id",
        parsed.alias("signed_up_on"),
        F.coalesce(parsed.isNotNull(), F.lit(False)).alias("valid"),
        F.col("signed_up_on").alias("raw_signed_up_on"),
    )


def parse_user_signups(app_users: DataFrame) -> DataFrame:
    """One row per user: the parsed signup DATE (NULL when invalid) and whether it parsed."""
    return parsed_signups(app_users).select("user_id", "signed_up_on", "valid")


def signup_to_first_purchase(app_users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Days from each user's valid signup date to their first dated purchase."""
    users = parsed_signups(app_users).where(F.col("valid")).select("user_id", "signed_up_on")
    first = purchases.where(F.col("sale_date").isNotNull()).groupBy("user_id").agg(
        F.min("sale_date").alias("first_purchase")
    )
    return users.join(first, "user_id", "inner").select(
        "user_id",
        "signed_up_on",
        "first_purchase",
        F.datediff("first_purchase", "signed_up_on").cast("int").alias("days_to_first"),
    )


def member_spend_before_after(memberships: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Per member: purchases and spend strictly before joining against from the joining date on."""
    members = memberships.where(F.col("member_since").isNotNull()).select("user_id", "member_since")
    rows = priced(purchases.where(F.col("sale_date").isNotNull()), products)
    joined = rows.join(members, "user_id", "inner")
    before = F.col("sale_date") < F.col("member_since")
    per_user = joined.groupBy("user_id").agg(
        F.count_if(before).alias("n_before"),
        F.sum(F.when(before, F.col("price"))).alias("spend_before"),
        F.count_if(~before).alias("n_after"),
        F.sum(F.when(~before, F.col("price"))).alias("spend_after"),
    )
    return members.join(per_user, "user_id", "left").select(
        "user_id",
        "member_since",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["n_before", "spend_before", "n_after", "spend_after"]],
    )


def membership_cohort_revenue(memberships: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Member revenue by joining month (cohort) and calendar months since joining."""
    members = memberships.where(F.col("member_since").isNotNull()).select("user_id", "member_since")
    rows = priced(purchases, products).join(members, "user_id", "inner").where(
        F.col("sale_date") >= F.col("member_since")
    )
    months = (F.year("sale_date") - F.year("member_since")) * 12 + (F.month("sale_date") - F.month("member_since"))
    return rows.groupBy(
        F.trunc("member_since", "month").alias("cohort"), months.cast("int").alias("months_since")
    ).agg(
        F.count_distinct("user_id").alias("n_buyers"),
        F.count(F.lit(1)).alias("n_purchases"),
        F.sum("price").alias("revenue"),
    )


def duration_from_distance_model(deliveries: DataFrame) -> DataFrame:
    """Least-squares line of delivery minutes on distance over delivered rows.

    Distances in millimetres are integers, so every moment is summed exactly
    (:func:`dabba.plans.delivery.exact_moments`); floating point is used once,
    at the end: with b = sxy / sxx per millimetre, slope = 1,000,000 b, intercept = (sum_y - b sum_x) / n and
    rmse = sqrt((syy - sxy b) / n^2).  NULL fit with fewer than two distinct
    distances (sxx = 0).
    """
    rows = deliveries.where(~is_cancelled("cancellation")).select(
        (parse_distance_km("distance") * 1_000_000).cast("bigint").alias("x"),
        parse_duration_minutes("duration").alias("y"),
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    m = rows.agg(*exact_moments(F.col("x"), F.col("y")))
    n, sxx, syy, sxy, sx, sy = (F.col(c).cast("double") for c in ("n", "sxx", "syy", "sxy", "sum_x", "sum_y"))
    ok = F.col("sxx") > 0
    b = sxy / sxx
    return m.select(
        F.col("n").cast("bigint").alias("n_rows"),
        F.when(ok, (sy - b * sx) / n).alias("intercept"),
        F.when(ok, b * F.lit(1e6)).alias("slope"),
        F.when(ok, F.sqrt(F.greatest((syy - sxy * b) / (n * n), F.lit(0.0)))).alias("rmse"),
    )
