"""What customers order together: pairs of menu items within one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Baskets with more distinct items than this are spread over tasks before their pairs are made.
WIDE_BASKET = 256


def item_baskets(lines: DataFrame) -> DataFrame:
    """Distinct sets of items ordered together, ``items`` in ascending order, with ``n_orders`` each.

    Most orders repeat a set that was ordered before, so pairs are made once
    per set and not once per order.
    """
    sets = lines.where(F.col("item_id").isNotNull()).groupBy("order_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("items")
    )
    return sets.groupBy("items").agg(F.count(F.lit(1)).alias("n_orders"))


def basket_pairs(baskets: DataFrame, wide: int = WIDE_BASKET) -> DataFrame:
    """``(item_a, item_b, n_orders)`` for every pair that occurs, ``item_a`` the smaller.

    A basket of ``d`` items makes ``d * (d - 1) / 2`` pairs.  Those of more than
    ``wide`` items are first cut into one row per item and shuffled by it, so
    that one huge order does not fill a task.
    """

    def heads(some: DataFrame) -> DataFrame:
        opened = some.select("n_orders", "items", F.posexplode("items").alias("at", "item_a"))
        rest = F.slice("items", F.col("at") + 2, F.size("items"))
        return opened.select("n_orders", "item_a", rest.alias("rest"))

    size = F.size("items")
    narrow, large = heads(baskets.where(size.between(2, wide))), heads(baskets.where(size > wide))
    spread = narrow.unionByName(large.repartition("item_a"))
    pairs = spread.select("n_orders", "item_a", F.explode("rest").alias("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(F.sum("n_orders").alias("n_orders"))


def items_ordered_together(lines: DataFrame, wide: int = WIDE_BASKET) -> DataFrame:
    """Confidence both ways and lift of every pair of items that an order contains together.

    An order contains an item once, however many units of it were ordered.
    Lift above 1 means that the pair is ordered more often than chance.
    """
    baskets = item_baskets(lines)
    single = baskets.select("n_orders", F.explode("items").alias("item_id")).groupBy("item_id").agg(
        F.sum("n_orders").alias("orders")
    )
    total = baskets.agg(F.sum("n_orders")).scalar()
    a = single.select(F.col("item_id").alias("item_a"), F.col("orders").alias("orders_a"))
    b = single.select(F.col("item_id").alias("item_b"), F.col("orders").alias("orders_b"))
    joined = basket_pairs(baskets, wide).join(a, "item_a").join(b, "item_b")
    confidence = F.col("n_orders") / F.col("orders_a")
    return joined.select(
        "item_a",
        "item_b",
        "n_orders",
        confidence.alias("confidence_ab"),
        (F.col("n_orders") / F.col("orders_b")).alias("confidence_ba"),
        (confidence / (F.col("orders_b") / total)).alias("lift"),
    )
