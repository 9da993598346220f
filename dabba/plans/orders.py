"""The base order table: one typed row per order, joined with its delivery record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.functions.cleaning import mentions_cancellation, parse_distance_km, parse_duration_minutes
from dabba.sources.writers import replace_table


def delivery_records(deliveries: DataFrame) -> DataFrame:
    """One typed row per delivered order, with ``n_records``, its number of different records.

    Rows equal in all columns are one record, so re-sent rows change nothing.
    Everything happens on one shuffle by order.  With several records the typed
    columns mix them and mean nothing.
    """
    records = deliveries.repartition("order_id").distinct()
    typed = records.select(
        "order_id",
        "driver_id",
        "pickup_ts",
        parse_distance_km("distance").cast("double").alias("distance_km"),
        parse_duration_minutes("duration").alias("duration_minutes"),
        mentions_cancellation("cancellation").alias("cancelled"),
    )
    columns = [F.max(c).alias(c) for c in typed.columns if c != "order_id"]
    return typed.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_records"), *columns)


def orders_with_delivery(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per order of ``lines``, with what its single delivery record says.

    ``status`` is 'none' without a record and 'conflict' with several, which
    leave the delivery columns NULL; else 'cancelled' or 'delivered'.
    ``customer_id`` is NULL unless the order's lines agree on one.
    """
    customer = F.when(F.min("customer_id") == F.max("customer_id"), F.min("customer_id"))
    orders = lines.groupBy("order_id").agg(
        customer.alias("customer_id"), F.min("order_ts").alias("ordered_at"), F.count("item_id").alias("n_items")
    )
    joined = orders.join(delivery_records(deliveries), "order_id", "left")
    single = F.col("n_records") == 1
    status = (
        F.when(F.col("n_records").isNull(), "none")
        .when(~single, "conflict")
        .when(F.col("cancelled"), "cancelled")
        .otherwise("delivered")
    )
    known = [F.when(single, F.col(c)).alias(c) for c in ("driver_id", "pickup_ts", "distance_km", "duration_minutes")]
    return joined.select("order_id", "customer_id", "ordered_at", "n_items", status.alias("status"), *known)


def order_facts(spark: SparkSession, lines: DataFrame, deliveries: DataFrame, out_dir: str) -> DataFrame:
    """Write ``orders`` and, in ``conflicting_deliveries``, all delivery rows of conflicting orders; return the orders."""
    replace_table(orders_with_delivery(lines, deliveries), f"{out_dir}/orders")
    orders = spark.read.parquet(f"{out_dir}/orders")
    conflicts = orders.where("status = 'conflict'").select("order_id")
    replace_table(deliveries.join(conflicts, "order_id", "left_semi"), f"{out_dir}/conflicting_deliveries")
    return orders
