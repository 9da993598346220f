"""Loyalty-programme analyses: spend, visits, favourites, membership and points.

Purchases are a bag (identical rows are separate units bought the same day).
Membership never expires, and a purchase on the joining date counts both as
"on or after" and "on or before" joining unless a strict variant is asked for.

Per-user ranks use the skew-safe operators of :mod:`dabba.operators.ranking`,
so a heavy buyer's history is never sorted inside a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dabba.functions.numbers import int_div
from dabba.operators.ranking import first_per_group, most_frequent, rank_where, rank_within, row_counts, rows_below, top_with_ties
from dabba.operators.temporal import join_anchors, join_relative, join_within, nearest_events
from dabba.sources.storage import reliable_checkpoint

# Cash value of one loyalty point.
POINT_VALUE = 2.5
# Points per currency unit spent in the first year of membership.
FIRST_YEAR_RATE = 0.5

MEMBER_COLUMNS = ["user_id", "sale_date", "product_id", "member_since", "rnk"]


def shared_by_answers(purchases: DataFrame, memberships: DataFrame) -> list[DataFrame]:
    """Steps that several of the analyses below contain, worth computing once when all of them run."""
    days = row_counts(purchases, ["user_id", "sale_date"])
    return [
        days,
        row_counts(purchases, ["user_id", "product_id"]),
        join_anchors(purchases, memberships, "user_id"),
        join_anchors(days.select("user_id", "sale_date"), memberships, "user_id"),
    ]


def _one() -> F.Column:
    return F.lit(1).cast("bigint")


def priced(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases joined to their product's list price; unknown or NULL products drop out."""
    return purchases.join(products.select("product_id", "price"), "product_id", "inner")


def points_ledger(purchases: DataFrame, products: DataFrame, point_rules: DataFrame) -> DataFrame:
    """Spend per (user, product) and the points it earns under the product's rule.

    Spend is summed first and only then divided by the product's spend per
    point, truncated toward zero; dividing per sale or per user gives other
    numbers.  No rule, a zero rule or NULL spend give NULL points.

    A product listed more than once costs the sum of its prices.
    """
    counts = row_counts(purchases, ["user_id", "product_id"])
    prices = products.groupBy("product_id").agg(F.sum("price").alias("price"))
    spend = priced(counts, prices).select("user_id", "product_id", (F.col("_n") * F.col("price")).alias("spend"))
    return ledger_from_spend(spend, point_rules)


def ledger_from_spend(spend: DataFrame, point_rules: DataFrame) -> DataFrame:
    """Points for (user_id, product_id, spend) rows whose spend is already fully summed."""
    ledger = spend.join(point_rules.select("product_id", "spend_per_point"), "product_id", "left")
    return ledger.select(
        "user_id",
        "product_id",
        "spend",
        "spend_per_point",
        int_div("spend", "spend_per_point").alias("points"),
    )


def cashback_from_ledger(ledger: DataFrame, point_value: float = POINT_VALUE) -> DataFrame:
    """Points per user from a ledger, and their cash value."""
    per_user = ledger.groupBy("user_id").agg(F.sum("points").alias("points"))
    return per_user.withColumn("cashback", F.col("points").cast("double") * F.lit(point_value))


def spend_per_user(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Total list price of everything each user bought."""
    return priced(purchases, products).groupBy("user_id").agg(F.sum("price").alias("total_spent"))


def visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct purchase dates per user."""
    days = row_counts(purchases, ["user_id", "sale_date"])
    return days.groupBy("user_id").agg(F.count("sale_date").alias("n_days"))


def first_purchases(purchases: DataFrame) -> DataFrame:
    """Every purchase on each user's first date (a NULL date sorts first), repeats kept."""
    first = first_per_group(purchases, ["user_id"], "sale_date", ascending=True, nulls_first=True)
    return first.select("user_id", "sale_date", "product_id", _one().alias("rnk"))


def best_seller_by_user(purchases: DataFrame) -> DataFrame:
    """Times each user bought the single most purchased product (smallest id on ties)."""
    best = most_frequent(purchases, "product_id")
    return (
        purchases.where(F.col("product_id") == best)
        .groupBy("user_id")
        .agg(F.count("product_id").alias("n_purchases"))
    )


def favourite_products(purchases: DataFrame) -> DataFrame:
    """Each user's most purchased product or products, ties kept."""
    n_purchases = F.when(F.col("product_id").isNull(), 0).otherwise(F.col("_n")).alias("n_purchases")
    counts = row_counts(purchases, ["user_id", "product_id"]).select("user_id", "product_id", n_purchases)
    top = first_per_group(counts, ["user_id"], "n_purchases", ascending=False)
    return top.select("user_id", "product_id", "n_purchases", _one().alias("rnk"))


def first_purchase_as_member(purchases: DataFrame, memberships: DataFrame) -> DataFrame:
    """Each member's purchases on the first purchase date on or after joining."""
    found = nearest_events(purchases, memberships, "user_id", "sale_date", "member_since", direction="forward")
    return found.withColumn("rnk", _one()).select(*MEMBER_COLUMNS)


def last_purchase_before_membership(
    purchases: DataFrame, memberships: DataFrame, inclusive: bool = True
) -> DataFrame:
    """Each member's purchases on the last purchase date on or before joining.

    ``inclusive=False`` only looks strictly before the joining date.
    """
    found = nearest_events(
        purchases, memberships, "user_id", "sale_date", "member_since", direction="backward", inclusive=inclusive
    )
    return found.withColumn("rnk", _one()).select(*MEMBER_COLUMNS)


def last_purchase_before_membership_strict(purchases: DataFrame, memberships: DataFrame) -> DataFrame:
    return last_purchase_before_membership(purchases, memberships, inclusive=False)


def spend_before_membership(
    purchases: DataFrame, memberships: DataFrame, products: DataFrame, inclusive: bool = True
) -> DataFrame:
    """Count and value of each member's purchases up to (and including) the joining date."""
    before = join_relative(
        purchases, memberships, "user_id", "sale_date", "member_since", side="before", inclusive=inclusive
    )
    return (
        priced(before, products)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_purchases"), F.sum("price").alias("total_spent"))
    )


def cashback_per_user(
    purchases: DataFrame, products: DataFrame, point_rules: DataFrame, point_value: float = POINT_VALUE
) -> DataFrame:
    """Points each user collected and their cash value."""
    return cashback_from_ledger(points_ledger(purchases, products, point_rules), point_value)


def top_points_products(purchases: DataFrame, products: DataFrame, point_rules: DataFrame) -> DataFrame:
    """The product or products that earned the most points overall, ties kept."""
    ledger = points_ledger(purchases, products, point_rules)
    per_product = ledger.groupBy("product_id").agg(F.sum("points").alias("points"))
    return top_with_ties(per_product, "points", 1).withColumn("rnk", _one())


def first_year_points(
    purchases: DataFrame, memberships: DataFrame, products: DataFrame, rate: float = FIRST_YEAR_RATE, years: int = 1
) -> DataFrame:
    """Points on every purchase from joining to the first anniversary, both included."""
    within = join_within(purchases, memberships, "user_id", "sale_date", "member_since", years=years)
    return priced(within, products).select(
        "user_id",
        "sale_date",
        "product_id",
        "member_since",
        (F.col("price").cast("double") * F.lit(rate)).alias("points"),
    )


def first_year_points_per_user(
    purchases: DataFrame, memberships: DataFrame, products: DataFrame, rate: float = FIRST_YEAR_RATE
) -> DataFrame:
    """Total first-year points per member, to compare who earned most."""
    rows = first_year_points(purchases, memberships, products, rate)
    return rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_purchases"), F.sum("points").alias("points"))


def rank_transactions(purchases: DataFrame) -> DataFrame:
    """Dense rank of every purchase within its user by date, oldest first."""
    ranked = rank_within(purchases, ["user_id"], "sale_date", method="dense", ascending=True)
    return ranked.select("user_id", "sale_date", "product_id", "rnk")


def rank_member_transactions(purchases: DataFrame, memberships: DataFrame) -> DataFrame:
    """Rank purchases newest first; show the rank only for purchases made as a member.

    All of a user's purchases take part in the ranking (with gaps, NULL dates
    last); purchases before joining, or by non-members, get rank '0' and label
    'NA'.  Membership is looked up once per distinct (user, date), on the small
    table the ranks are computed from, before it is joined back to the purchases.
    """

    def with_membership(dates: DataFrame) -> DataFrame:
        return join_relative(dates, memberships, "user_id", "sale_date", "member_since", side="after", how="left")

    ranked = rank_within(
        purchases, ["user_id"], "sale_date", method="rank", ascending=False, nulls_first=False, annotate=with_membership
    )
    rnk = rank_where(F.col("member_since").isNotNull(), F.col("rnk"), otherwise="0")
    return ranked.select(
        "user_id",
        "sale_date",
        "product_id",
        "member_since",
        rnk.alias("rnk"),
    ).withColumn("rank_label", F.when(F.col("rnk") == "0", F.lit("NA")).otherwise(F.col("rnk")))


def buyer_totals(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Per buyer: days since the last purchase, distinct purchase days, and spend at list prices.

    Days count back from the latest purchase of all.  Unlisted and unpriced
    products add nothing to the spend, but their purchases count as visits.
    """
    dated = purchases.where(F.col("user_id").isNotNull() & F.col("sale_date").isNotNull())
    latest = dated.agg(F.max("sale_date")).scalar()
    bought = dated.join(products.select("product_id", "price"), "product_id", "left")
    daily = bought.groupBy("user_id", "sale_date").agg(F.sum("price").alias("spend"))
    return daily.groupBy("user_id").agg(
        F.date_diff(latest, F.max("sale_date")).alias("recency_days"),
        F.count(F.lit(1)).alias("n_days"),
        F.coalesce(F.sum("spend"), F.lit(0)).alias("spend"),
    )


def user_rfm_scores(purchases: DataFrame, products: DataFrame, levels: int = 5) -> DataFrame:
    """Score every buyer from 1 to ``levels`` on recency, frequency and spend.

    A score is 1 plus the whole part of ``levels`` times the share of buyers
    who are strictly worse, so equal buyers get equal scores.  It only rises
    with the value, so the least value of each score, ``levels`` rows a
    measure, is all that the buyers have to be compared with.
    """
    users = reliable_checkpoint(buyer_totals(purchases, products))
    measures = {"recency_score": -F.col("recency_days"), "frequency_score": F.col("n_days"), "spend_score": F.col("spend")}
    pairs = [F.struct(F.lit(name).alias("measure"), value.cast("bigint").alias("value")) for name, value in measures.items()]
    worse = rows_below(users.select(F.inline(F.array(*pairs))), ["measure"], "value")
    score = 1 + int_div(F.col("below") * levels, F.lit(users.count()))
    least = worse.groupBy("measure", score.alias("score")).agg(F.min("value").alias("value")).collect()

    def scored(name: str) -> F.Column:
        reached = [F.when(measures[name] >= row["value"], row["score"]) for row in least if row["measure"] == name]
        return F.array_max(F.array(F.lit(1), *reached)).cast("int").alias(name)

    return users.select("*", *[scored(name) for name in measures])


def points_statements(
    purchases: DataFrame, products: DataFrame, point_rules: DataFrame, point_value: float = POINT_VALUE
) -> DataFrame:
    """Monthly statement per user: points brought forward, earned and reached, and their value.

    Points come from the spend on a product since the first purchase, so spend
    that does not fill a point is carried on to later months.  Purchases are
    counted per month before anything is joined, and windows only see months.
    """
    dated = purchases.where(F.col("user_id").isNotNull() & F.col("sale_date").isNotNull())
    units = dated.groupBy("user_id", "product_id", F.trunc("sale_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    priced_units = units.join(products.select("product_id", "price"), "product_id", "left").join(
        point_rules.select("product_id", "spend_per_point"), "product_id", "left"
    )
    months = Window.partitionBy("user_id", "product_id").orderBy("month")
    spend = F.sum(F.col("n") * F.coalesce("price", F.lit(0)))
    reached = F.coalesce(int_div(spend.over(months.rowsBetween(Window.unboundedPreceding, 0)), "spend_per_point"), F.lit(0))
    earned = priced_units.withColumn("reached", reached)
    earned = earned.withColumn("earned", F.col("reached") - F.coalesce(F.lag("reached").over(months), F.lit(0)))
    monthly = earned.groupBy("user_id", "month").agg(F.sum("earned").alias("earned_points"))
    closing = F.sum("earned_points").over(Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return monthly.withColumn("closing_points", closing).select(
        "user_id",
        "month",
        (F.col("closing_points") - F.col("earned_points")).alias("opening_points"),
        "earned_points",
        "closing_points",
        (F.col("closing_points") * F.lit(point_value)).alias("closing_value"),
    )
