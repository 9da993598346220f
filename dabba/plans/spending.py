"""Spending over time: what membership changes, and what users will spend next."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.sources.storage import reliable_checkpoint
from dabba.sources.writers import replace_table

#: Days forecast at once, and days held out to prove the forecast.
AHEAD_DAYS = 90
#: Past windows of as many days, ending one window apart, from which the forecast is learned.
PAST_WINDOWS = 4


def daily_spend(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """``(user_id, sale_date, spend)`` at list prices; unlisted and unpriced products add 0."""
    dated = purchases.where(F.col("user_id").isNotNull() & F.col("sale_date").isNotNull())
    units = dated.groupBy("user_id", "sale_date", "product_id").agg(F.count(F.lit(1)).alias("n"))
    price = F.coalesce("price", F.lit(0))
    return units.join(products.select("product_id", "price"), "product_id", "left").groupBy("user_id", "sale_date").agg(
        F.sum(F.col("n") * price).alias("spend")
    )


def month_index(c: str) -> Column:
    """Months since year 0, so that months can be added and compared as numbers."""
    return F.year(c) * 12 + F.month(c) - 1


def membership_uplift(purchases: DataFrame, products: DataFrame, memberships: DataFrame, months: int = 12) -> DataFrame:
    """Change in yearly spend around joining, for members and for non-members over the same months.

    Per joining month: the ``months`` after it against those before it, as means
    over all who had bought even earlier.  The uplift is what members gained
    beyond non-members.  Users become one row per month first.  Non-members are
    then summed by their first month, as every joining month compares with all
    of them.
    """
    spend = daily_spend(purchases, products)
    monthly = spend.groupBy("user_id", month_index("sale_date").alias("month")).agg(F.sum("spend").alias("spend"))
    monthly = reliable_checkpoint(monthly)
    joined = memberships.select("user_id", month_index("member_since").alias("joined"), F.lit(True).alias("member"))
    users = monthly.groupBy("user_id").agg(F.min("month").alias("first")).join(joined, "user_id", "left")
    last = monthly.agg(F.max("month")).first()[0] or 0

    members = users.where((F.col("first") < F.col("joined") - months) & (F.col("joined") + months <= last))
    ahead = F.col("month") - F.col("joined")
    change = F.when(ahead.between(1, months), F.col("spend")).when(ahead.between(-months, -1), -F.col("spend")).otherwise(0)
    gained = monthly.join(members, "user_id").groupBy("user_id", "joined").agg(F.sum(change).alias("change"))
    by_joined = gained.groupBy("joined").agg(F.count(F.lit(1)).alias("n_members"), F.sum("change").alias("members_gain"))

    others = users.where("member IS NULL").select("user_id", "first")
    offsets = F.explode(F.array(*[F.lit(d) for d in range(-months, months + 1) if d]))
    sums = monthly.join(others, "user_id").groupBy("first", "month").agg(F.sum("spend").alias("spend"))
    around = sums.select("first", "month", "spend", offsets.alias("ahead")).withColumn("joined", F.col("month") - F.col("ahead"))
    around = around.where(F.col("first") < F.col("joined") - months)
    others_gain = around.groupBy("joined").agg(F.sum(F.signum("ahead").cast("bigint") * F.col("spend")).alias("others_gain"))
    started = others.groupBy("first").agg(F.count(F.lit(1)).alias("n")).where(F.col("first") + months + 1 <= last)
    compared = F.explode(F.sequence(F.col("first") + months + 1, F.lit(last))).alias("joined")
    n_others = started.select("n", compared).groupBy("joined").agg(F.sum("n").alias("n_others"))

    rows = by_joined.join(n_others, "joined").join(others_gain, "joined", "left")
    member_change = F.col("members_gain") / F.col("n_members")
    other_change = F.coalesce("others_gain", F.lit(0)) / F.col("n_others")
    return rows.select(
        F.make_date(F.floor(F.col("joined") / 12).cast("int"), (F.col("joined") % 12 + 1).cast("int"), F.lit(1)).alias("joined_month"),
        "n_members",
        "n_others",
        member_change.alias("member_change"),
        other_change.alias("other_change"),
        (member_change - other_change).alias("uplift"),
    )


def _paces(daily: DataFrame, cutoff: dt.date) -> DataFrame:
    """Spend of every earlier buyer per ``AHEAD_DAYS`` days, over several stretches that end before ``cutoff``."""
    age = F.date_diff(F.lit(cutoff), "sale_date")
    within = lambda days: F.sum(F.when(age <= days, F.col("spend")).otherwise(0)) * (AHEAD_DAYS / days)
    life = F.greatest(F.max(age), F.lit(AHEAD_DAYS))
    return daily.where(age > 0).groupBy("user_id").agg(
        within(AHEAD_DAYS).alias("last_window"),
        within(4 * AHEAD_DAYS).alias("last_year"),
        (F.sum("spend") * AHEAD_DAYS / life).alias("lifetime"),
    )


def _spent(daily: DataFrame, first_day: dt.date) -> DataFrame:
    """``(user_id, spend)`` within ``AHEAD_DAYS`` days from ``first_day`` on."""
    day = F.date_diff("sale_date", F.lit(first_day))
    return daily.where(day.between(0, AHEAD_DAYS - 1)).groupBy("user_id").agg(F.sum("spend").alias("spend"))


def spend_forecast(daily: DataFrame, first_day: dt.date) -> DataFrame:
    """``(user_id, forecast)`` for the ``AHEAD_DAYS`` days from ``first_day`` on, learned from the days before it.

    A linear regression weighs a user's recent, yearly and lifetime pace as they
    would have forecast the last ``PAST_WINDOWS`` windows best.  Before there is any
    such window, the lifetime pace is the forecast.
    """
    known = daily.where(F.col("sale_date") < F.lit(first_day))
    train = None
    for window in range(1, PAST_WINDOWS + 1):
        start = first_day - dt.timedelta(AHEAD_DAYS * window)
        rows = _paces(known, start).join(_spent(known, start), "user_id", "left").na.fill(0, ["spend"])
        train = rows if train is None else train.unionByName(rows)
    train = reliable_checkpoint(train)
    paces = _paces(known, first_day)
    if train.isEmpty():
        return paces.select("user_id", F.col("lifetime").cast("double").alias("forecast"))
    vectors = VectorAssembler(inputCols=["last_window", "last_year", "lifetime"], outputCol="features")
    model = LinearRegression(labelCol="spend", featuresCol="features", regParam=0.01).fit(vectors.transform(train))
    return model.transform(vectors.transform(paces)).select("user_id", F.greatest("prediction", F.lit(0.0)).alias("forecast"))


def user_spend_forecast(spark: SparkSession, purchases: DataFrame, products: DataFrame, out_dir: str) -> DataFrame:
    """Forecasts for the last 90 days next to what users spent; those for the next 90 days go to a table.

    The held-out days end with the latest purchase, and their forecasts are
    learned from earlier days only.  ``<out_dir>/next_days`` is learned from all days.
    """
    daily = reliable_checkpoint(daily_spend(purchases, products))
    coming = (daily.agg(F.max("sale_date")).first()[0] or dt.date(1970, 1, 1)) + dt.timedelta(1)
    held_out = coming - dt.timedelta(AHEAD_DAYS)
    replace_table(spend_forecast(daily, coming), f"{out_dir}/next_days")
    proof = spend_forecast(daily, held_out).join(_spent(daily, held_out), "user_id", "left")
    return proof.select("user_id", F.coalesce("spend", F.lit(0)).alias("spend"), "forecast")
