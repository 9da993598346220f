"""Sales-trend analyses: average basket, monthly revenue, best sellers, visit frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dabba.operators.dealing import parts_for
from dabba.operators.ranking import rank_among, top_with_ties
from dabba.plans.loyalty import priced


def avg_purchase_value(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Mean list price of each user's purchases, not truncated."""
    return priced(purchases, products).groupBy("user_id").agg(F.avg("price").alias("avg_price"))


def format_item_names(menu: DataFrame) -> DataFrame:
    """Display labels: names trimmed and upper-cased (Unicode rules); NULL stays NULL."""
    return menu.select("item_id", F.upper(F.trim("item_name")).alias("label"))


def revenue_trend(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold and revenue for each calendar month of sale."""
    rows = priced(purchases, products)
    return rows.groupBy(
        F.year("sale_date").cast("int").alias("year"), F.month("sale_date").cast("int").alias("month")
    ).agg(F.count(F.lit(1)).alias("n_purchases"), F.sum("price").alias("revenue"))


def top_selling_products(purchases: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling products by units, with revenue, ties kept.

    Purchases are counted per product before the product table is joined, so
    the join sees one row per product.  Revenue is price times units, which is
    the sum of the price over the product's purchases.
    """
    units = purchases.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_purchases")
    )
    per_product = units.join(products.select("product_id", "product_name", "price"), "product_id", "inner").select(
        "product_id", "product_name", "n_purchases", (F.col("price") * F.col("n_purchases")).alias("revenue")
    )
    top = top_with_ties(per_product, "n_purchases", k)
    return rank_among(top, "n_purchases").select("product_id", "product_name", "n_purchases", "revenue", "rnk")


def order_frequency(purchases: DataFrame) -> DataFrame:
    """Purchases, distinct days and mean days between purchase days per user."""
    per_user = purchases.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.count_distinct("sale_date").alias("n_days"),
        F.min("sale_date").alias("_first"),
        F.max("sale_date").alias("_last"),
    )
    gap = F.when(
        F.col("n_days") >= 2,
        F.datediff("_last", "_first").cast("double") / (F.col("n_days") - 1).cast("double"),
    )
    return per_user.select("user_id", "n_purchases", "n_days", gap.alias("avg_gap_days"))


def repeat_purchase_rate(purchases: DataFrame, days: int = 90) -> DataFrame:
    """Share of each product's buyers who bought it again within ``days`` days.

    A buyer repeats when two of their distinct purchase dates of the product
    are at most ``days`` apart.  Gaps are taken between consecutive distinct
    dates of one (buyer, product), a group bounded by the calendar.
    """
    parts = parts_for(purchases)
    dated = (
        purchases.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("sale_date").isNotNull())
        .select("user_id", "product_id", "sale_date")
        .repartition(parts, "user_id", "product_id", "sale_date")
        .distinct()
        .repartition(parts, "user_id", "product_id")
    )
    w = Window.partitionBy("user_id", "product_id").orderBy("sale_date")
    gaps = dated.withColumn("_gap", F.datediff("sale_date", F.lag("sale_date").over(w)))
    per_buyer = gaps.groupBy("user_id", "product_id").agg(F.max(F.col("_gap") <= days).alias("_repeat"))
    return per_buyer.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_buyers"),
        F.count_if(F.col("_repeat")).alias("n_repeat_buyers"),
    ).withColumn("repeat_rate", F.col("n_repeat_buyers").cast("double") / F.col("n_buyers").cast("double"))
