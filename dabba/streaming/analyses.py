"""Streaming versions of the analyses, kept up to date as rows arrive.

Each analysis has two halves:

* ``start_<name>(...)`` builds and runs the streaming query from stream
  DataFrames (and fixed dimension tables), writing per-batch partials;
* ``<name>_table(spark, out_dir)`` reads the current result by folding the
  partials.

Once every row has arrived, in any order and however late, the result
equals the batch analysis over the whole table.  Restarting a stopped query
resumes from its checkpoint without losing or double-counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from dabba.functions.cleaning import is_cancelled, mentions_cancellation
from dabba.functions.dates import hour_bracket, minutes_crossed
from dabba.functions.numbers import ratio
from dabba.operators.ranking import first_per_group
from dabba.plans.loyalty import cashback_from_ledger, ledger_from_spend
from dabba.sources.schemas import ORDER_LINES
from dabba.streaming.runtime import compact_partials, pending_batches, read_partials, run_partials

# Pickups later than this many minute boundaries after ordering are slow.
SLOW_PICKUP_MINUTES = 60


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# ---------------------------------------------------------------------------
# Ingest
# ---------------------------------------------------------------------------


def start_order_ingest(lines: DataFrame, out_dir: str, checkpoint: str, *, once: bool = True):
    """Write order lines continuously to a table; every batch lands exactly once."""
    return run_partials(lines, lambda batch: batch, out_dir, checkpoint, once=once)


def order_ingest_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_partials(spark, out_dir, ORDER_LINES)


# ---------------------------------------------------------------------------
# Units per hour of day
# ---------------------------------------------------------------------------

_HOURS = _schema(("hour_bracket", StringType()), ("n_items", LongType()))


def start_items_by_hour(lines: DataFrame, out_dir: str, checkpoint: str, *, once: bool = True):
    def per_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy(hour_bracket("order_ts").alias("hour_bracket")).agg(F.count(F.lit(1)).alias("n_items"))

    return run_partials(lines, per_batch, out_dir, checkpoint, once=once)


def items_by_hour_table(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = read_partials(spark, out_dir, _HOURS)
    return parts.groupBy("hour_bracket").agg(F.sum("n_items").cast("bigint").alias("n_items"))


# ---------------------------------------------------------------------------
# Orders and units per one-hour window of order time
# ---------------------------------------------------------------------------

_WINDOW_UNITS = _schema(("window_start", TimestampNTZType()), ("n_items", LongType()))
_WINDOW_ORDERS = _schema(("window_start", TimestampNTZType()), ("n_orders", LongType()))


def _window_start(ts: str = "order_ts") -> F.Column:
    return F.window(ts, "1 hour").start


def start_orders_per_hour_window(lines: DataFrame, out_dir: str, checkpoint: str, *, once: bool = True):
    """Two queries over the same stream: units per window, and distinct orders per window.

    Distinct orders use Spark's deduplication state on (window, order), so an
    order whose lines arrive in several batches counts once.
    """
    timed = lines.where(F.col("order_ts").isNotNull())

    def units(batch: DataFrame) -> DataFrame:
        return batch.groupBy(_window_start().alias("window_start")).agg(F.count("item_id").alias("n_items"))

    pairs = timed.select(_window_start().alias("window_start"), "order_id").dropDuplicates(["window_start", "order_id"])

    def orders(batch: DataFrame) -> DataFrame:
        return batch.groupBy("window_start").agg(F.count(F.lit(1)).alias("n_orders"))

    q1 = run_partials(timed, units, f"{out_dir}/units", f"{checkpoint}/units", once=once)
    q2 = run_partials(pairs, orders, f"{out_dir}/orders", f"{checkpoint}/orders", once=once)
    return q1, q2


def orders_per_hour_window_table(spark: SparkSession, out_dir: str) -> DataFrame:
    units = read_partials(spark, f"{out_dir}/units", _WINDOW_UNITS).groupBy("window_start").agg(
        F.sum("n_items").alias("n_items")
    )
    orders = read_partials(spark, f"{out_dir}/orders", _WINDOW_ORDERS).groupBy("window_start").agg(
        F.sum("n_orders").alias("n_orders")
    )
    return orders.join(units, "window_start", "left").select(
        "window_start",
        F.col("n_orders").cast("bigint").alias("n_orders"),
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
    )


# ---------------------------------------------------------------------------
# Driver success rate
# ---------------------------------------------------------------------------

_SUCCESS = _schema(("driver_id", LongType()), ("n_ok", LongType()), ("n_rows", LongType()))


def start_driver_success_rate(deliveries: DataFrame, out_dir: str, checkpoint: str, *, once: bool = True):
    def per_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy("driver_id").agg(
            F.count_if(~mentions_cancellation("cancellation")).alias("n_ok"),
            F.count("driver_id").alias("n_rows"),
        )

    return run_partials(deliveries, per_batch, out_dir, checkpoint, once=once)


def driver_success_rate_table(spark: SparkSession, out_dir: str) -> DataFrame:
    totals = read_partials(spark, out_dir, _SUCCESS).groupBy("driver_id").agg(
        F.sum("n_ok").alias("n_ok"), F.sum("n_rows").alias("n_rows")
    )
    return totals.select("driver_id", ratio("n_ok", "n_rows").alias("success_rate"))


# ---------------------------------------------------------------------------
# Delivered units per item, both tables streaming
# ---------------------------------------------------------------------------

_ITEMS = _schema(("delivered", BooleanType()), ("order_id", LongType()), ("item_id", LongType()), ("n_items", LongType()))


def start_delivered_items_by_type(
    lines: DataFrame, deliveries: DataFrame, out_dir: str, checkpoint: str, *, once: bool = True
):
    """One query over the union of both streams.

    Each batch records its units per order and item, and which orders were
    delivered.  Both meet when the partials are folded, so a line may arrive
    before or after its delivery, and no executor has to hold either stream in
    memory.
    """
    ordered = lines.select(F.lit(False).alias("delivered"), "order_id", "item_id")
    delivered = deliveries.where(~is_cancelled("cancellation")).select(
        F.lit(True).alias("delivered"), "order_id", F.lit(None).cast("bigint").alias("item_id")
    )

    def per_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy("delivered", "order_id", "item_id").agg(F.count("item_id").alias("n_items"))

    both = ordered.unionByName(delivered).where(F.col("order_id").isNotNull())
    return run_partials(both, per_batch, out_dir, checkpoint, once=once)


def delivered_items_by_type_table(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = read_partials(spark, out_dir, _ITEMS)
    delivered = parts.where("delivered").select("order_id")
    units = parts.where("NOT delivered").join(delivered, "order_id", "left_semi")
    return units.groupBy("item_id").agg(F.sum("n_items").cast("bigint").alias("n_items"))


# ---------------------------------------------------------------------------
# Spend per user
# ---------------------------------------------------------------------------

_SPEND = _schema(("user_id", LongType()), ("total_spent", LongType()))


def start_spend_per_user(purchases: DataFrame, products: DataFrame, out_dir: str, checkpoint: str, *, once: bool = True):
    priced = purchases.join(products.select("product_id", "price"), "product_id", "inner")

    def per_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy("user_id").agg(F.sum("price").alias("total_spent"))

    return run_partials(priced, per_batch, out_dir, checkpoint, once=once)


def spend_per_user_table(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = read_partials(spark, out_dir, _SPEND)
    return parts.groupBy("user_id").agg(F.sum("total_spent").alias("total_spent"))


# ---------------------------------------------------------------------------
# Distinct purchase days per user
# ---------------------------------------------------------------------------

_DAYS = _schema(("user_id", LongType()), ("n_days", LongType()))


def start_visit_days(purchases: DataFrame, out_dir: str, checkpoint: str, *, once: bool = True):
    """Deduplicate (user, day) pairs in Spark state; each new pair adds one day."""
    pairs = purchases.select("user_id", "sale_date").dropDuplicates(["user_id", "sale_date"])

    def per_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy("user_id").agg(F.count("sale_date").alias("n_days"))

    return run_partials(pairs, per_batch, out_dir, checkpoint, once=once)


def visit_days_table(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = read_partials(spark, out_dir, _DAYS)
    return parts.groupBy("user_id").agg(F.sum("n_days").cast("bigint").alias("n_days"))


# ---------------------------------------------------------------------------
# First-day purchases per user
# ---------------------------------------------------------------------------

_FIRSTS = _schema(
    ("user_id", LongType()), ("sale_date", DateType()), ("product_id", LongType()), ("n", LongType())
)


def start_first_purchases(purchases: DataFrame, out_dir: str, checkpoint: str, *, once: bool = True):
    """Each batch keeps only its own first-day purchases per user, counted per product.

    The overall first day of a user is also the first day within any batch
    that holds it, so folding the batch partials loses nothing.
    """

    def per_batch(batch: DataFrame) -> DataFrame:
        first = first_per_group(batch, ["user_id"], "sale_date", ascending=True, nulls_first=True)
        return first.groupBy("user_id", "sale_date", "product_id").agg(F.count(F.lit(1)).alias("n"))

    return run_partials(purchases, per_batch, out_dir, checkpoint, once=once)


def first_purchases_table(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = read_partials(spark, out_dir, _FIRSTS)
    first = first_per_group(parts, ["user_id"], "sale_date", ascending=True, nulls_first=True)
    return first.select(
        "user_id",
        "sale_date",
        "product_id",
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n"))).alias("_unit"),
    ).select("user_id", "sale_date", "product_id", F.lit(1).cast("bigint").alias("rnk"))


# ---------------------------------------------------------------------------
# Loyalty points and cashback per user
# ---------------------------------------------------------------------------

_LEDGER_SPEND = _schema(("user_id", LongType()), ("product_id", LongType()), ("spend", LongType()))


def start_cashback_per_user(
    purchases: DataFrame, products: DataFrame, out_dir: str, checkpoint: str, *, once: bool = True
):
    """Partials hold spend per (user, product); points are derived only from the folded spend."""
    priced = purchases.join(products.select("product_id", "price"), "product_id", "inner")

    def per_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy("user_id", "product_id").agg(F.sum("price").alias("spend"))

    return run_partials(priced, per_batch, out_dir, checkpoint, once=once)


def cashback_per_user_table(spark: SparkSession, out_dir: str, point_rules: DataFrame) -> DataFrame:
    spend = read_partials(spark, out_dir, _LEDGER_SPEND).groupBy("user_id", "product_id").agg(
        F.sum("spend").alias("spend")
    )
    return cashback_from_ledger(ledger_from_spend(spend, point_rules))


# ---------------------------------------------------------------------------
# Units and revenue per sale day
# ---------------------------------------------------------------------------

_DAILY = _schema(("sale_date", DateType()), ("n_purchases", LongType()), ("revenue", LongType()))


def start_daily_revenue(purchases: DataFrame, products: DataFrame, out_dir: str, checkpoint: str, *, once: bool = True):
    priced = purchases.where(F.col("sale_date").isNotNull()).join(
        products.select("product_id", "price"), "product_id", "inner"
    )

    def per_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy("sale_date").agg(F.count(F.lit(1)).alias("n_purchases"), F.sum("price").alias("revenue"))

    return run_partials(priced, per_batch, out_dir, checkpoint, once=once)


def daily_revenue_table(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = read_partials(spark, out_dir, _DAILY)
    return parts.groupBy("sale_date").agg(
        F.sum("n_purchases").cast("bigint").alias("n_purchases"), F.sum("revenue").alias("revenue")
    )


# ---------------------------------------------------------------------------
# Slow pickups, both tables streaming
# ---------------------------------------------------------------------------

_PICKUPS = _schema(
    ("is_pickup", BooleanType()),
    ("order_id", LongType()),
    ("driver_id", LongType()),
    ("pickup_ts", TimestampNTZType()),
    ("order_ts", TimestampNTZType()),
    ("n", LongType()),
)


def start_slow_pickups(lines: DataFrame, deliveries: DataFrame, out_dir: str, checkpoint: str, *, once: bool = True):
    """One query over the union of both streams.

    Each batch records its picked-up delivery rows (counted per distinct row)
    and the earliest order time it saw per order.  An order's earliest time
    can only move earlier as lines arrive, so a pickup's lag only grows, and
    the fold of the partials gives the final answer whichever side came first.
    """
    placed = lines.select(
        F.lit(False).alias("is_pickup"),
        "order_id",
        F.lit(None).cast("bigint").alias("driver_id"),
        F.lit(None).cast("timestamp_ntz").alias("pickup_ts"),
        "order_ts",
    )
    picked = deliveries.where(F.col("pickup_ts").isNotNull()).select(
        F.lit(True).alias("is_pickup"),
        "order_id",
        "driver_id",
        "pickup_ts",
        F.lit(None).cast("timestamp_ntz").alias("order_ts"),
    )
    both = placed.unionByName(picked)

    def per_batch(batch: DataFrame) -> DataFrame:
        pickups = (
            batch.where("is_pickup")
            .groupBy("order_id", "driver_id", "pickup_ts")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(True).alias("is_pickup"), "order_id", "driver_id", "pickup_ts",
                    F.lit(None).cast("timestamp_ntz").alias("order_ts"), "n")
        )
        orders = (
            batch.where(~F.col("is_pickup") & F.col("order_ts").isNotNull())
            .groupBy("order_id")
            .agg(F.min("order_ts").alias("order_ts"))
            .select(F.lit(False).alias("is_pickup"), "order_id", F.lit(None).cast("bigint").alias("driver_id"),
                    F.lit(None).cast("timestamp_ntz").alias("pickup_ts"), "order_ts", F.lit(None).cast("bigint").alias("n"))
        )
        return pickups.unionByName(orders)

    return run_partials(both, per_batch, out_dir, checkpoint, once=once)


def slow_pickups_table(spark: SparkSession, out_dir: str, threshold: int = SLOW_PICKUP_MINUTES) -> DataFrame:
    parts = read_partials(spark, out_dir, _PICKUPS)
    pickups = parts.where("is_pickup").groupBy("order_id", "driver_id", "pickup_ts").agg(F.sum("n").alias("n"))
    placed = parts.where(~F.col("is_pickup")).groupBy("order_id").agg(F.min("order_ts").alias("order_ts"))
    lagged = pickups.join(placed, "order_id", "inner").withColumn("lag_minutes", minutes_crossed("order_ts", "pickup_ts"))
    slow = lagged.where(F.col("lag_minutes") > threshold)
    return slow.select(
        "order_id", "driver_id", "pickup_ts", "lag_minutes", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n"))).alias("_unit")
    ).drop("_unit")


# ---------------------------------------------------------------------------
# Compaction: each fold maps partials to equivalent partials of the same schema
# ---------------------------------------------------------------------------


def _fold_sum(keys: list[str], values: list[str]):
    def fold(parts: DataFrame) -> DataFrame:
        return parts.groupBy(*keys).agg(*[F.sum(v).cast("bigint").alias(v) for v in values])

    return fold


def _fold_first_purchases(parts: DataFrame) -> DataFrame:
    first = first_per_group(parts, ["user_id"], "sale_date", ascending=True, nulls_first=True)
    return first.groupBy("user_id", "sale_date", "product_id").agg(F.sum("n").cast("bigint").alias("n"))


def _fold_slow_pickups(parts: DataFrame) -> DataFrame:
    pickups = (
        parts.where("is_pickup")
        .groupBy("order_id", "driver_id", "pickup_ts")
        .agg(F.sum("n").cast("bigint").alias("n"))
        .select(F.lit(True).alias("is_pickup"), "order_id", "driver_id", "pickup_ts",
                F.lit(None).cast("timestamp_ntz").alias("order_ts"), "n")
    )
    placed = (
        parts.where(~F.col("is_pickup"))
        .groupBy("order_id")
        .agg(F.min("order_ts").alias("order_ts"))
        .select(F.lit(False).alias("is_pickup"), "order_id", F.lit(None).cast("bigint").alias("driver_id"),
                F.lit(None).cast("timestamp_ntz").alias("pickup_ts"), "order_ts", F.lit(None).cast("bigint").alias("n"))
    )
    return pickups.unionByName(placed)


# For each streaming analysis: (sub-folder of its output, partial schema, fold).
FOLDS = {
    "items_by_hour": [("", _HOURS, _fold_sum(["hour_bracket"], ["n_items"]))],
    "orders_per_hour_window": [
        ("units", _WINDOW_UNITS, _fold_sum(["window_start"], ["n_items"])),
        ("orders", _WINDOW_ORDERS, _fold_sum(["window_start"], ["n_orders"])),
    ],
    "driver_success_rate": [("", _SUCCESS, _fold_sum(["driver_id"], ["n_ok", "n_rows"]))],
    "delivered_items_by_type": [("", _ITEMS, _fold_sum(["delivered", "order_id", "item_id"], ["n_items"]))],
    "spend_per_user": [("", _SPEND, _fold_sum(["user_id"], ["total_spent"]))],
    "visit_days": [("", _DAYS, _fold_sum(["user_id"], ["n_days"]))],
    "first_purchases": [("", _FIRSTS, _fold_first_purchases)],
    "cashback_per_user": [("", _LEDGER_SPEND, _fold_sum(["user_id", "product_id"], ["spend"]))],
    "daily_revenue": [("", _DAILY, _fold_sum(["sale_date"], ["n_purchases", "revenue"]))],
    "slow_pickups": [("", _PICKUPS, _fold_slow_pickups)],
}


def compact(spark: SparkSession, analysis: str, out_dir: str, min_batches: int = 1) -> None:
    """Fold an analysis' partials into snapshots once ``min_batches`` new batches have accumulated."""
    for sub, schema, fold in FOLDS[analysis]:
        folder = f"{out_dir}/{sub}".rstrip("/")
        if pending_batches(spark, folder, schema) >= min_batches:
            compact_partials(spark, folder, schema, fold)
