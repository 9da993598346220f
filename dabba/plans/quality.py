"""Data-quality checks on incoming tables.

They find rows that break the assumptions of the analyses: deliveries without
order lines and the reverse, re-sent or conflicting delivery records, ids that
point nowhere, impossible time orderings and unparseable text.  None of them
changes data; they report it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabba.functions.cleaning import is_cancelled, parse_distance_km, parse_duration_minutes
from dabba.functions.dates import seconds_between
from dabba.plans.profiles import parsed_signups

DELIVERY_COLUMNS = ["order_id", "driver_id", "pickup_ts", "distance", "duration", "cancellation"]


def delivery_text_profile(deliveries: DataFrame) -> DataFrame:
    """Every raw spelling of distance and duration, how often it occurs and whether it parses.

    One scan: each row contributes one (column, value) pair per text column;
    the parse check then runs once per distinct spelling.
    """
    pairs = deliveries.select(
        F.explode(
            F.array(
                F.struct(F.lit("distance").alias("column_name"), F.col("distance").alias("raw_value")),
                F.struct(F.lit("duration").alias("column_name"), F.col("duration").alias("raw_value")),
            )
        ).alias("p")
    ).select("p.*")
    counts = pairs.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("n_rows"))
    parses = F.when(
        F.col("raw_value").isNotNull(),
        F.when(F.col("column_name") == "distance", parse_distance_km("raw_value").isNotNull()).otherwise(
            parse_duration_minutes("raw_value").isNotNull()
        ),
    )
    return counts.withColumn("parses", parses)


def orphan_deliveries(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Delivery rows whose order has no order lines, repeats included."""
    return deliveries.select(*DELIVERY_COLUMNS).join(lines.select("order_id"), "order_id", "left_anti")


def orders_without_delivery(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orders with lines but no delivery row at all, with line count and first order time."""
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("order_ts").alias("first_order_ts")
    )
    return per_order.join(deliveries.select("order_id"), "order_id", "left_anti")


def repeated_delivery_records(deliveries: DataFrame) -> DataFrame:
    """Orders with several delivery rows, telling exact re-sends from conflicting versions.

    Identical rows (NULL equal to NULL) collapse into one version; an order
    with more than one version has conflicting records.  Rows are mostly
    distinct, so combining them before a shuffle saves little: they are
    partitioned once by order, which serves both groupings without a second
    exchange.
    """
    versions = (
        deliveries.select(*DELIVERY_COLUMNS)
        .repartition("order_id")
        .groupBy(*DELIVERY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_order = versions.groupBy("order_id").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return per_order.where(F.col("n_rows") >= 2).withColumn("conflicting", F.col("n_versions") > 1)


def conflicting_delivery_status(deliveries: DataFrame) -> DataFrame:
    """Orders recorded both as cancelled and as not cancelled."""
    cancelled = is_cancelled("cancellation")
    per_order = deliveries.groupBy("order_id").agg(
        F.count_if(cancelled).alias("n_cancelled"), F.count_if(~cancelled).alias("n_not_cancelled")
    )
    return per_order.where((F.col("n_cancelled") > 0) & (F.col("n_not_cancelled") > 0))


def unknown_menu_items(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Ordered item ids missing from the menu, with line and order counts."""
    per_item = lines.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("order_id").alias("n_orders")
    )
    return per_item.join(menu.select("item_id"), "item_id", "left_anti")


def unknown_products(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Bought product ids missing from the product list, with purchase and buyer counts."""
    per_product = purchases.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_purchases"), F.count_distinct("user_id").alias("n_users")
    )
    return per_product.join(products.select("product_id"), "product_id", "left_anti")


def purchases_before_signup(purchases: DataFrame, app_users: DataFrame) -> DataFrame:
    """Purchases dated before the buyer's (valid) signup date."""
    users = parsed_signups(app_users).where(F.col("valid")).select("user_id", "signed_up_on")
    joined = purchases.where(F.col("sale_date").isNotNull()).join(users, "user_id", "inner")
    return joined.where(F.col("signed_up_on") > F.col("sale_date")).select(
        "user_id", "sale_date", "product_id", "signed_up_on"
    )


def pickup_before_order(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Delivery rows picked up before their order was placed, with the lead in seconds."""
    placed = lines.groupBy("order_id").agg(F.min("order_ts").alias("order_ts")).where(F.col("order_ts").isNotNull())
    picked = deliveries.where(F.col("pickup_ts").isNotNull()).select("order_id", "driver_id", "pickup_ts")
    joined = picked.join(placed, "order_id", "inner").where(F.col("pickup_ts") < F.col("order_ts"))
    return joined.select(
        "order_id",
        "driver_id",
        "pickup_ts",
        "order_ts",
        seconds_between("pickup_ts", "order_ts").alias("lead_seconds"),
    )


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and NULL count of every column of every table.

    Each table is scanned once: one aggregate row holding every column's NULL
    count, then unpivoted to one row per column.
    """
    parts = []
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns],
        )
        unpivoted = counts.unpivot("_rows", df.columns, "column_name", "n_null")
        parts.append(
            unpivoted.select(
                F.lit(name).alias("table_name"),
                F.col("column_name"),
                F.col("_rows").alias("n_rows"),
                F.col("n_null").cast("bigint").alias("n_null"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
