"""Approximate answers with stated error bounds, cheap at any size.

* distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which are
  exact while a group holds few values and merge map-side, so one skewed key
  never gathers its values in one place;
* quantiles use Spark's mergeable quantile summaries (``percentile_approx``);
* heavy hitters use Spark's frequent-items sketch (``approx_top_k``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabba.operators.ranking import one_row_per_key
from dabba.plans.delivery import pickup_lag

# log2 of the HyperLogLog register count: 2**16 registers give a relative
# standard error near 0.4 %, so 2 % is five standard errors.
DISTINCT_LG_K = 16
# Per-user sketches: 2**12 registers, relative standard error near 1.6 %.
PER_USER_LG_K = 12
# Rank accuracy of percentile_approx: relative rank error 1 / accuracy.
QUANTILE_ACCURACY = 1000
# Share of purchases that makes a product heavily bought.
HEAVY_SHARE = 0.01
# Misra–Gries counters per task; estimates are low by at most N / (k + 1).
HEAVY_COUNTERS = 1000


def approx_distinct(c: F.Column, lg_k: int) -> F.Column:
    """HyperLogLog estimate of the distinct non-NULL values of a BIGINT/INT/STRING column; 0 when none."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)), F.lit(0)).cast("double")


def approx_unique_customers(lines: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated number of distinct non-NULL customers."""
    return lines.agg(approx_distinct(F.col("customer_id"), lg_k).alias("n_customers_est"))


def approx_visit_days(purchases: DataFrame, lg_k: int = PER_USER_LG_K) -> DataFrame:
    """Estimated distinct purchase days per user; 0 exactly when a user has no dated purchase."""
    return purchases.groupBy("user_id").agg(
        approx_distinct(F.unix_date("sale_date"), lg_k).alias("n_days_est")
    )


def approx_pickup_minutes_quantiles(
    lines: DataFrame, deliveries: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median and 90th percentile of pickup minutes per driver.

    Each picked-up order counts once: its smallest non-NULL lag, then the
    smallest driver.  Orders with only NULL lags are dropped.
    """
    joined = pickup_lag(lines, deliveries).where(F.col("lag").isNotNull()).select("order_id", "driver_id", "lag")
    kept = one_row_per_key(joined, ["order_id"], ["lag", "driver_id"])
    per_driver = kept.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.percentile_approx("lag", [0.5, 0.9], accuracy).alias("_q"),
    )
    return per_driver.select(
        "driver_id",
        "n_orders",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
    )


def approx_top_products(purchases: DataFrame, share: float = HEAVY_SHARE, k: int = HEAVY_COUNTERS) -> DataFrame:
    """Products bought in at least ``share`` of all purchases, found in one bounded-memory pass.

    Spark's frequent-items sketch keeps ``k`` counters; its counts are off by a
    small fraction of ``1 / k`` of all purchases at most.  Purchases without a
    product do not count.
    """
    known = purchases.where(F.col("product_id").isNotNull())
    most = int(1 / share) + 1
    found = known.agg(F.expr(f"approx_top_k(product_id, {most}, {k})").alias("top"), F.count("*").alias("n_total"))
    return found.select("n_total", F.explode("top").alias("top")).where(F.col("top.count") >= share * F.col("n_total")).select(
        F.col("top.item").alias("product_id"), F.col("top.count").alias("n_purchases_est")
    )
