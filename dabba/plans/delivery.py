"""Delivery analyses: order volume, customisations, timing, distance and drivers.

Each analysis is a function from raw DataFrames to a result DataFrame; none
of them triggers an action.  Order lines are a bag: two identical lines are
two units ordered, so nothing here deduplicates them.

Every analysis keeps its own definition of "delivered", because the
business questions behind them use different ones: a delivery row whose
cancellation text is not a cancellation reason (``is_cancelled``), a row
whose text does not mention cancelling (``mentions_cancellation``), or a row
with a pickup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dabba.functions.cleaning import (
    clean_exclusions,
    clean_extras,
    is_cancelled,
    mentions_cancellation,
    parse_distance_km,
    parse_duration_minutes,
    unit_position,
)
from dabba.functions.dates import hour_bracket, minutes_crossed, weekday_name
from dabba.functions.numbers import int_div, ratio
from dabba.operators.intervals import open_at_start, peak_overlap
from dabba.operators.ranking import one_row_per_key, top_with_ties

# ---------------------------------------------------------------------------
# Shared derivations
# ---------------------------------------------------------------------------


def delivered_order_ids(deliveries: DataFrame) -> DataFrame:
    """Order ids that have at least one delivery row that is not cancelled."""
    return deliveries.where(~is_cancelled("cancellation")).select("order_id")


def delivered_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines whose order has a non-cancelled delivery row.

    A semi join: repeated delivery rows never multiply lines, and lines of
    orders without any delivery row are left out.
    """
    return lines.join(delivered_order_ids(deliveries), "order_id", "left_semi")


def customisation_flags(lines: DataFrame) -> DataFrame:
    """Add cleaned exclusions/extras and the change flags derived from them."""
    exc, ext = clean_exclusions("exclusions"), clean_extras("extras")
    return lines.withColumns(
        {
            "has_exclusions": exc.isNotNull(),
            "has_extras": ext.isNotNull(),
        }
    ).withColumns(
        {
            "change_status": F.when(F.col("has_exclusions") | F.col("has_extras"), F.lit("change")).otherwise(
                F.lit("no change")
            ),
            "has_both": F.col("has_exclusions") & F.col("has_extras"),
        }
    )


def delivered_units(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered lines with the change flags, read off the texts before lines move, so that texts stay behind."""
    flagged = customisation_flags(lines).select("order_id", "customer_id", "item_id", "change_status", "has_both")
    return delivered_lines(flagged, deliveries)


def pickup_lag(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines joined to every delivery row of their order that has a pickup time.

    Adds ``lag``, the minute boundaries crossed from ``order_ts`` to
    ``pickup_ts``.  Repeated delivery rows multiply joined rows; the join is
    on ``order_id`` alone, so later aggregations by order reuse its partitioning.
    """
    picked = deliveries.where(F.col("pickup_ts").isNotNull()).select(
        "order_id", "driver_id", "pickup_ts", "distance"
    )
    joined = lines.select("order_id", "customer_id", "item_id", "order_ts").join(picked, "order_id", "inner")
    return joined.withColumn("lag", minutes_crossed("order_ts", "pickup_ts"))


def picked_up_units(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The rows of :func:`pickup_lag` without the times that ``lag`` was computed from."""
    return pickup_lag(lines, deliveries).select("order_id", "customer_id", "item_id", "driver_id", "distance", "lag")


def first_pickup_per_order(lines: DataFrame, deliveries: DataFrame, with_distance: bool = False) -> DataFrame:
    """One joined row per picked-up order: smallest lag (NULL first), then customer, then driver.

    With ``with_distance`` the row also carries the parsed distance, and the
    smaller distance breaks any remaining tie so the kept distance is
    deterministic.  Without it, remaining ties cannot change lag or driver.
    """
    cols = ["order_id", "customer_id", "driver_id", "lag"]
    order = ["lag", "customer_id", "driver_id"]
    joined = picked_up_units(lines, deliveries)
    if with_distance:
        joined = joined.withColumn("distance_km", parse_distance_km("distance"))
        cols.append("distance_km")
        order.append("distance_km")
    return one_row_per_key(joined.select(*cols), ["order_id"], order)


def speeds(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Delivery rows with a distance text and at least one order line, with speed and unit count."""
    units = items_per_order(lines)
    rows = deliveries.where(F.col("distance").isNotNull()).select(
        "order_id",
        "driver_id",
        parse_distance_km("distance").alias("distance_km"),
        parse_duration_minutes("duration").alias("duration_minutes"),
    )
    joined = rows.join(units, "order_id", "inner")
    speed = F.try_divide(
        F.col("distance_km").cast("double"), F.nullif(F.col("duration_minutes"), F.lit(0)).cast("double")
    )
    return joined.withColumn("km_per_minute", speed)


def shared_by_answers(lines: DataFrame, deliveries: DataFrame) -> list[DataFrame]:
    """Steps that several of the analyses below contain, worth computing once when all of them run."""
    return [items_per_order(lines), delivered_units(lines, deliveries), picked_up_units(lines, deliveries)]


# ---------------------------------------------------------------------------
# Analyses
# ---------------------------------------------------------------------------


def items_per_order(lines: DataFrame) -> DataFrame:
    """Units (lines with an item) in each order, cancelled orders included."""
    return lines.groupBy("order_id").agg(F.count("item_id").alias("n_items"))


def total_items(lines: DataFrame) -> DataFrame:
    """Units ordered overall; 0 on an empty table."""
    return lines.agg(F.count("item_id").alias("n_items"))


def unique_customers(lines: DataFrame) -> DataFrame:
    """Distinct non-NULL customers who placed at least one line."""
    return lines.agg(F.count_distinct("customer_id").alias("n_customers"))


def successful_orders_per_driver(deliveries: DataFrame) -> DataFrame:
    """Distinct non-cancelled orders per driver (NULL driver its own row)."""
    kept = deliveries.where(~is_cancelled("cancellation"))
    return kept.groupBy("driver_id").agg(F.count_distinct("order_id").alias("n_orders"))


def successful_orders_per_driver_as_written(deliveries: DataFrame) -> DataFrame:
    """The per-driver count in its historical, literal form, kept for comparison with old reports.

    It filters with ``NOT IN`` (which also drops NULL cancellations) and counts
    distinct drivers, so every driver gets 1 and the NULL-driver row 0; use
    :func:`successful_orders_per_driver` for the number of orders.
    """
    text = F.lower(F.rtrim("cancellation"))
    kept = deliveries.where(F.col("cancellation").isNotNull() & ~text.isin("cancellation", "customer cancellation"))
    return kept.groupBy("driver_id").agg(F.count_distinct("driver_id").alias("n_orders"))


def delivered_items_by_type(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered units per item; items not on the menu still count."""
    return delivered_units(lines, deliveries).groupBy("item_id").agg(F.count("item_id").alias("n_items"))


def customer_item_mix(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Units per customer and menu item, with the item's name as stored.

    Aggregates first and joins the (small) menu afterwards, so the join sees
    one row per (customer, item) instead of one per line.
    """
    counts = lines.where(F.col("item_id").isNotNull()).groupBy("customer_id", "item_id").agg(
        F.count("item_id").alias("n_items")
    )
    return counts.join(menu.select("item_id", "item_name"), "item_id", "inner").select(
        "customer_id", "item_id", "n_items", "item_name"
    )


def largest_delivered_orders(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The delivered order or orders with the most units, ties kept, rank 1."""
    per_order = items_per_order(delivered_units(lines, deliveries))
    top = top_with_ties(per_order, "n_items", 1)
    return top.withColumn("rnk", F.lit(1).cast("bigint"))


def changes_per_customer(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered units per customer with and without any change."""
    units = delivered_units(lines, deliveries)
    return units.groupBy("customer_id", "change_status").agg(F.count(F.lit(1)).alias("n_items"))


def exclusions_and_extras(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered units with both an exclusion and an extra, against all others."""
    return delivered_units(lines, deliveries).groupBy("has_both").agg(F.count(F.lit(1)).alias("n_items"))


def items_by_hour(lines: DataFrame) -> DataFrame:
    """Lines per hour of day, labelled '9-10'; '-' for a missing order time."""
    return lines.groupBy(hour_bracket("order_ts").alias("hour_bracket")).agg(F.count(F.lit(1)).alias("n_items"))


def orders_by_weekday(lines: DataFrame) -> DataFrame:
    """Distinct orders and units per weekday name."""
    return lines.groupBy(weekday_name("order_ts").alias("weekday")).agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.count("item_id").alias("n_items"),
    )


def avg_pickup_minutes(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Truncated mean minutes from order to pickup per driver, each picked-up order once."""
    kept = first_pickup_per_order(lines, deliveries)
    return kept.groupBy("driver_id").agg(
        int_div(F.sum("lag"), F.count(F.lit(1))).alias("avg_minutes"),
    )


def prep_time_by_order(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per picked-up order: joined units and their truncated mean minutes to pickup."""
    joined = picked_up_units(lines, deliveries)
    return joined.groupBy("order_id").agg(
        F.count("item_id").alias("n_items"),
        int_div(F.sum("lag"), F.count("item_id")).alias("prep_minutes"),
    )


def avg_distance_per_customer(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean distance per customer over picked-up orders; a missing distance lowers the mean."""
    kept = first_pickup_per_order(lines, deliveries, with_distance=True)
    return kept.groupBy("customer_id").agg(
        ratio(F.sum("distance_km"), F.count(F.lit(1))).alias("avg_km"),
    )


def duration_unit_position(deliveries: DataFrame) -> DataFrame:
    """Where the unit of each duration text starts: position of its first 'm'."""
    return deliveries.select("duration", unit_position("duration").alias("unit_pos"))


def delivery_time_spread(deliveries: DataFrame) -> DataFrame:
    """Longest minus shortest parsed duration, cancelled rows included."""
    minutes = parse_duration_minutes("duration")
    return deliveries.agg((F.max(minutes) - F.min(minutes)).alias("spread_minutes"))


def delivery_speed(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Km per minute of each delivery with a distance, with its order's unit count."""
    return speeds(deliveries, lines).select("order_id", "driver_id", "km_per_minute", "n_items")


def driver_success_rate(deliveries: DataFrame) -> DataFrame:
    """Share of each driver's delivery rows whose text does not mention cancelling."""
    ok = ~mentions_cancellation("cancellation")
    return deliveries.groupBy("driver_id").agg(
        ratio(F.count_if(ok), F.count("driver_id")).alias("success_rate"),
    )


def driver_speed_summary(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Per driver: number of known speeds and their mean, lowest and highest."""
    known = speeds(deliveries, lines).where(F.col("km_per_minute").isNotNull())
    return known.groupBy("driver_id").agg(
        F.count("km_per_minute").alias("n_deliveries"),
        F.avg("km_per_minute").alias("avg_km_per_minute"),
        F.min("km_per_minute").alias("min_km_per_minute"),
        F.max("km_per_minute").alias("max_km_per_minute"),
    )


def exact_moments(x: F.Column, y: F.Column) -> list[F.Column]:
    """Aggregates n, centred co-moments n*Sum(xy) - Sum(x)Sum(y) etc. of two integer columns, exactly.

    Sums are taken in ``decimal(38,0)``, so no rounding or cancellation error
    arises and the result does not depend on the order rows are summed in.
    Returns ``[n, sxx, syy, sxy, sum_x, sum_y]`` as columns.
    """
    big = "decimal(38,0)"
    xd, yd = x.cast(big), y.cast(big)
    n = F.count(F.lit(1)).cast(big)
    sx, sy = F.sum(xd), F.sum(yd)
    return [
        n.alias("n"),
        (n * F.sum(xd * xd) - sx * sx).alias("sxx"),
        (n * F.sum(yd * yd) - sy * sy).alias("syy"),
        (n * F.sum(xd * yd) - sx * sy).alias("sxy"),
        sx.alias("sum_x"),
        sy.alias("sum_y"),
    ]


def prep_time_item_correlation(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Pearson correlation of unit count and preparation minutes over picked-up orders.

    Computed from exact integer moments, then once in floating point:
    sxy / sqrt(sxx * syy).  NULL with fewer than two orders or no variance.
    """
    per_order = prep_time_by_order(lines, deliveries).where(F.col("prep_minutes").isNotNull())
    m = per_order.agg(*exact_moments(F.col("n_items"), F.col("prep_minutes")))
    sxx, syy, sxy = (F.col(c).cast("double") for c in ("sxx", "syy", "sxy"))
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    return m.select(
        F.col("n").cast("bigint").alias("n_orders"),
        F.when(ok, sxy / F.sqrt(sxx * syy)).alias("correlation"),
    )


__all__ = [
    "avg_distance_per_customer",
    "avg_pickup_minutes",
    "changes_per_customer",
    "customer_item_mix",
    "customisation_flags",
    "delivered_items_by_type",
    "delivered_lines",
    "delivery_speed",
    "delivery_time_spread",
    "driver_speed_summary",
    "driver_success_rate",
    "duration_unit_position",
    "exclusions_and_extras",
    "first_pickup_per_order",
    "item_popularity_by_hour",
    "customer_reorder_interval",
    "cancellation_reasons",
    "driver_daily_load",
    "items_by_hour",
    "items_per_order",
    "largest_delivered_orders",
    "orders_by_weekday",
    "pickup_lag",
    "prep_time_by_order",
    "prep_time_item_correlation",
    "exact_moments",
    "speeds",
    "successful_orders_per_driver",
    "successful_orders_per_driver_as_written",
    "total_items",
    "unique_customers",
]


def item_popularity_by_hour(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Units of each menu item per hour of day, to plan kitchen stock for peak hours.

    Lines are counted per (item, hour bracket) first, then the (small) menu
    is joined for the name; items missing from the menu and NULL items give
    no row, lines with no order time fall in the '-' bracket.
    """
    counts = lines.where(F.col("item_id").isNotNull()).groupBy(
        "item_id", hour_bracket("order_ts").alias("hour_bracket")
    ).agg(F.count(F.lit(1)).alias("n_items"))
    return counts.join(menu.select("item_id", "item_name"), "item_id", "inner").select(
        "item_id", "item_name", "hour_bracket", "n_items"
    )


def driver_daily_load(deliveries: DataFrame) -> DataFrame:
    """Deliveries picked up, kilometres and mean parsed duration per driver and day of pickup.

    Counts every picked-up row of a known driver, repeats included; distances
    and durations that do not parse are skipped in the sum and the mean.
    """
    picked = deliveries.where(F.col("pickup_ts").isNotNull() & F.col("driver_id").isNotNull())
    return picked.groupBy("driver_id", F.to_date("pickup_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.sum(parse_distance_km("distance")).cast("double").alias("total_km"),
        F.avg(parse_duration_minutes("duration")).alias("avg_duration_minutes"),
    )


def customer_reorder_interval(lines: DataFrame) -> DataFrame:
    """Median days between a customer's consecutive order days, to time reminders.

    Works on each customer's distinct order days (a group bounded by the
    calendar, even for the largest customer); the median interpolates
    between the two middle gaps.  Customers with a single order day get no
    row; lines without customer or order time are ignored.
    """
    days = (
        lines.where(F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull())
        .select("customer_id", F.to_date("order_ts").alias("day"))
        .distinct()
    )
    w = Window.partitionBy("customer_id").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w))).where(F.col("gap").isNotNull())
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_gaps"),
        F.percentile(F.col("gap"), F.lit(0.5)).alias("median_gap_days"),
    )


# Reason families of cancellation texts, tested in this order on the
# lower-cased text: the first family whose words appear wins.
REASON_FAMILIES = (
    ("customer", ("customer",)),
    ("shop", ("shop", "restaurant")),
    ("rider", ("rider", "driver")),
)


def cancellation_family(c: str = "cancellation") -> F.Column:
    """Reason family of a text that mentions cancelling; NULL for texts that do not."""
    low = F.lower(F.col(c))
    family = F.lit("other")
    for name, words in reversed(REASON_FAMILIES):
        hit = F.lit(False)
        for word in words:
            hit = hit | low.contains(word)
        family = F.when(hit, F.lit(name)).otherwise(family)
    return F.when(mentions_cancellation(c), family)


def cancellation_reasons(deliveries: DataFrame) -> DataFrame:
    """Cancellation texts grouped into reason families, with rows and distinct orders per family."""
    tagged = deliveries.select("order_id", cancellation_family("cancellation").alias("family"))
    return tagged.where(F.col("family").isNotNull()).groupBy("family").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("order_id").alias("n_orders")
    )


def peak_concurrent_deliveries(deliveries: DataFrame) -> DataFrame:
    """Per driver, the most deliveries under way at one moment, and the first such moment.

    A high peak tells of an overloaded driver or of an account that several
    people share.  A delivery lasts from its pickup for its parsed duration;
    rows without driver, pickup or a duration of at least a minute are left
    out, and re-sent rows count once.
    """
    minutes = parse_duration_minutes("duration")
    known = F.col("driver_id").isNotNull() & F.col("pickup_ts").isNotNull() & (minutes >= 1)
    # A duration beyond 32 bits (4,000 years) outlasts every other delivery either way.
    length = F.make_dt_interval(mins=F.least(minutes, F.lit(2**31 - 1)).cast("int"))
    trips = deliveries.where(known).distinct().select(
        "driver_id", F.col("pickup_ts").alias("started"), (F.col("pickup_ts") + length).alias("ended")
    )
    return peak_overlap(trips, "driver_id").withColumnRenamed("n_intervals", "n_deliveries")


def cancellation_reasons_by_month(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Cancelled deliveries per month of ordering and reason family.

    An order belongs to the month of its earliest line.  Deliveries are counted
    per order before the months are joined, so lines never multiply them.
    """
    reason = cancellation_family("cancellation").alias("reason")
    cancelled = deliveries.select("order_id", reason).where("reason IS NOT NULL").groupBy("order_id", "reason").agg(
        F.count(F.lit(1)).alias("n")
    )
    placed = lines.groupBy("order_id").agg(F.min("order_ts").alias("placed"))
    return cancelled.join(placed, "order_id", "left").groupBy(
        F.year("placed").alias("year"), F.month("placed").alias("month"), "reason"
    ).agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_orders"))


def pickup_minutes_by_backlog(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean minutes from order to pickup, by the number of orders already waiting for theirs.

    Shows whether a backlog slows pickups down.  An order waits from its first
    line until its first pickup.
    """
    placed = lines.groupBy("order_id").agg(F.min("order_ts").alias("started"))
    picked = deliveries.groupBy("order_id").agg(F.min("pickup_ts").alias("ended"))
    waits = placed.join(picked, "order_id").where("started < ended").withColumn("minutes", minutes_crossed("started", "ended"))
    moments = open_at_start(waits, "minutes")
    return moments.groupBy(F.col("n_open").alias("n_waiting")).agg(
        F.sum("n_started").alias("n_orders"), (F.sum("minutes") / F.sum("n_started")).alias("avg_minutes")
    )
