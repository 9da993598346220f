"""Daily demand per menu item, four weeks ahead.

Demand is taken as a level per item times a weekly pattern.  Both are means
over past days in which a week counts less the longer ago it is, so an item
needs one row of sums and no list of its days.  Days without sales need no
rows either: they add nothing to the sums, and how many days there were is
known from the item's first one.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.sources.storage import reliable_checkpoint
from dabba.sources.writers import replace_table

#: Days forecast at once, and days held out to prove the forecast.
HORIZON = 28

#: Weeks after which a week counts half.
HALF_LIVES = (4, 13, 104)
#: Units that an item must have sold per weekday for its own weekly pattern to count as much as that of all items.
PATTERN_UNITS = (1, 20, 400)
#: Days for which every item is taken to have sold like the average item, so that a new one does not start from a single day.
LEVEL_DAYS = 7

SETTINGS = tuple(itertools.product(HALF_LIVES, PATTERN_UNITS))


def daily_units(lines: DataFrame) -> DataFrame:
    """``(item_id, day, n_items)`` for every day on which an item was ordered."""
    known = lines.where(F.col("item_id").isNotNull() & F.col("order_ts").isNotNull())
    return known.groupBy("item_id", F.to_date("order_ts").alias("day")).agg(F.count(F.lit(1)).alias("n_items"))


def _weeks_known(age: Column, decay: Column, phase: int) -> Column:
    """Weighted number of past days of one weekday, for an item first sold ``age`` days before the forecast."""
    return (1 - F.pow(decay, F.floor((age + phase) / 7))) / (1 - decay)


def forecast(daily: DataFrame, first_day: dt.date, settings: tuple[tuple[int, int], ...]) -> DataFrame:
    """Expected units per item and day, ``HORIZON`` days from ``first_day`` on, learned from the days before it.

    Returns ``half_life``, ``pattern_units``, ``item_id``, ``day`` and ``forecast``, for each
    of the ``settings`` (half-life, pattern units).
    """
    age = F.date_diff(F.lit(first_day), "day")
    grid = F.array(*[F.struct(F.lit(h).alias("half_life"), F.lit(u).alias("pattern_units")) for h, u in settings])
    past = daily.where(age > 0).select("item_id", "n_items", age.alias("age"), F.inline(grid))
    decay = F.pow(F.lit(0.5), 1 / F.col("half_life"))
    weighted = F.col("n_items") * F.pow(decay, F.floor((F.col("age") - 1) / 7))
    keys = ["half_life", "pattern_units"]

    # Phase 0 is the weekday of first_day, phase 6 that of the day before it.
    phase = F.pmod(-F.col("age"), F.lit(7))
    items = past.groupBy(*keys, "item_id").agg(
        F.max("age").alias("age"),
        *[F.sum(F.when(phase == p, weighted).otherwise(0.0)).alias(f"units_{p}") for p in range(7)],
    )
    items = items.withColumns({f"weeks_{p}": _weeks_known(F.col("age"), decay, p) for p in range(7)})

    pooled = items.groupBy(*keys).agg(
        *[F.sum(f"units_{p}").alias(f"all_units_{p}") for p in range(7)],
        *[F.sum(f"weeks_{p}").alias(f"all_weeks_{p}") for p in range(7)],
    )
    total = lambda prefix: sum((F.col(f"{prefix}_{p}") for p in range(1, 7)), F.col(f"{prefix}_0"))
    usual = total("all_units") / total("all_weeks")
    level = (total("units") + LEVEL_DAYS * usual) / (total("weeks") + LEVEL_DAYS)

    def expected(p: int) -> Column:
        # A weekday that no item has seen yet is taken as an average one.
        factor = F.coalesce(F.try_divide(F.col(f"all_units_{p}"), F.col(f"all_weeks_{p}")) / usual, F.lit(1.0))
        prior = F.col("pattern_units")
        return (F.col(f"units_{p}") + prior * factor) / (F.col(f"weeks_{p}") + prior / F.col("level"))

    fitted = items.join(F.broadcast(pooled), keys).withColumn("level", level)
    week = F.array(*[expected(p) for p in range(7)])
    days = F.explode(F.sequence(F.lit(0), F.lit(HORIZON - 1)))
    ahead = fitted.select(*keys, "item_id", week.alias("week"), days.alias("ahead"))
    return ahead.select(
        *keys,
        "item_id",
        F.date_add(F.lit(first_day), F.col("ahead")).alias("day"),
        F.get("week", F.col("ahead") % 7).alias("forecast"),
    )


def compared(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Forecasts with the units that were ordered, 0 on days without an order."""
    return forecasts.join(daily, ["item_id", "day"], "left").withColumn("n_items", F.coalesce("n_items", F.lit(0)))


def best_settings(daily: DataFrame, first_day: dt.date) -> tuple[int, int]:
    """The settings that would have forecast the ``HORIZON`` days before ``first_day`` best."""
    known = daily.where(F.col("day") < F.lit(first_day))
    tried = compared(forecast(known, first_day - dt.timedelta(HORIZON), SETTINGS), known)
    errors = tried.groupBy("half_life", "pattern_units").agg(F.sum(F.pow(F.col("forecast") - F.col("n_items"), 2)).alias("error"))
    best = errors.orderBy("error", "half_life", "pattern_units").first()
    return (best["half_life"], best["pattern_units"]) if best else (HALF_LIVES[1], PATTERN_UNITS[1])


def item_demand_forecast(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Forecasts for the last four weeks next to what was ordered; those for the coming weeks go to a table.

    The held-out days end with the latest order.  Their forecasts, settings
    included, are learned from earlier days only.  The table
    ``<out_dir>/coming_weeks`` is learned from all days.  No orders give no rows.
    """
    daily = reliable_checkpoint(daily_units(lines))
    last = daily.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
    held_out = last - dt.timedelta(HORIZON - 1)
    coming = last + dt.timedelta(1)
    ahead = forecast(daily, coming, (best_settings(daily, coming),))
    replace_table(ahead.select("item_id", "day", "forecast"), f"{out_dir}/coming_weeks")
    proof = forecast(daily, held_out, (best_settings(daily, held_out),))
    return compared(proof, daily).select("item_id", "day", "n_items", "forecast")
