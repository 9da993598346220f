"""Delivery times to promise when an order is placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dabba.functions.dates import minutes_crossed
from dabba.plans.orders import orders_with_delivery
from dabba.sources.storage import reliable_checkpoint
from dabba.sources.writers import replace_table

#: Share of orders that should arrive within the promised time.
KEPT = 0.9
#: Days held out to prove the promises.
PROOF_DAYS = 28
#: Orders that an hour needs for a promise of its own.
ENOUGH = 200
#: Promise before any order has been delivered.
FIRST_PROMISE = 60

ANY_HOUR = -1


def delivered_orders(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``(order_id, order_ts, total_minutes)`` of orders with one delivered record and known times."""
    orders = orders_with_delivery(lines, deliveries).where(
        "status = 'delivered' AND pickup_ts >= ordered_at AND duration_minutes > 0"
    )
    total = minutes_crossed("ordered_at", "pickup_ts") + F.col("duration_minutes")
    return orders.select("order_id", F.col("ordered_at").alias("order_ts"), total.alias("total_minutes"))


def promises(orders: DataFrame) -> DataFrame:
    """``(hour, promised_minutes)``: per hour of ordering, the whole minutes that ``KEPT`` of the orders needed at most.

    Of all whole minutes, the one whose share comes closest to ``KEPT``.  Orders are
    counted per minute first, so only these counts are sorted.  ``ANY_HOUR`` serves
    the hours with fewer than ``ENOUGH`` orders.
    """
    hours = F.explode(F.array(F.hour("order_ts"), F.lit(ANY_HOUR))).alias("hour")
    counts = orders.select(hours, "total_minutes").groupBy("hour", "total_minutes").agg(F.count(F.lit(1)).alias("n"))
    hour = Window.partitionBy("hour")
    upto = F.sum("n").over(hour.orderBy("total_minutes").rowsBetween(Window.unboundedPreceding, 0))
    all_orders = F.sum("n").over(hour)
    missed = counts.select("hour", "total_minutes", all_orders.alias("orders"), F.abs(upto / all_orders - KEPT).alias("off"))
    best = missed.groupBy("hour", "orders").agg(F.min(F.struct("off", "total_minutes")).alias("best"))
    enough = (F.col("orders") >= ENOUGH) | (F.col("hour") == ANY_HOUR)
    return best.where(enough).select("hour", F.col("best.total_minutes").alias("promised_minutes"))


def promised(orders: DataFrame, known: DataFrame) -> DataFrame:
    """``orders`` with the promise for their hour, else for any hour, from the table ``known``."""
    by_hour = known.where(F.col("hour") != ANY_HOUR)
    usual = known.where(F.col("hour") == ANY_HOUR).select("promised_minutes").scalar()
    joined = orders.withColumn("hour", F.hour("order_ts")).join(by_hour, "hour", "left").drop("hour")
    return joined.withColumn("promised_minutes", F.coalesce("promised_minutes", usual, F.lit(FIRST_PROMISE).cast("bigint")))


def delivery_promise(spark: SparkSession, lines: DataFrame, deliveries: DataFrame, out_dir: str) -> DataFrame:
    """Promises for the orders of the last four weeks, learned from earlier ones, next to the time they took.

    The promises for new orders, learned from all, are written to ``<out_dir>/promises``.
    """
    orders = reliable_checkpoint(delivered_orders(lines, deliveries))
    replace_table(promises(orders), f"{out_dir}/promises")
    first_day = F.date_sub(F.to_date(orders.agg(F.max("order_ts")).scalar()), PROOF_DAYS - 1)
    recent = F.to_date("order_ts") >= first_day
    return promised(orders.where(recent), promises(orders.where(~recent))).select(
        "order_id", "order_ts", "total_minutes", "promised_minutes"
    )
