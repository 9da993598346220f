"""Overlapping time intervals: how many are open at once, and when.

A sweep over sorted start and end events, cut into slots of time.  Each slot
is swept on its own and reduced to one row, and only those rows are chained
per key, so a key holding a third of all intervals is spread over its slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dabba.functions.dates import minute_index


def peak_overlap(
    intervals: DataFrame, key: str, start: str = "started", end: str = "ended", slot_minutes: int = 60
) -> DataFrame:
    """Per ``key``: number of intervals, most open at one moment, and the first such moment.

    Returns ``key``, ``n_intervals``, ``peak`` and ``peak_at``.  An interval
    holds its start but not its end, so one that starts exactly when another
    ends does not overlap it.  ``start`` and ``end`` are zone-free timestamps,
    never NULL, with ``start`` before ``end``.  ``slot_minutes`` only spreads
    the work; the result does not depend on it.
    """
    moves = intervals.select(
        key,
        F.explode(
            F.array(
                F.struct(F.col(start).alias("at"), F.lit(1).alias("step")),
                F.struct(F.col(end).alias("at"), F.lit(-1).alias("step")),
            )
        ).alias("move"),
    ).select(key, "move.*")
    slotted = moves.withColumn("slot", F.floor(minute_index("at") / slot_minutes))

    # At one moment the ends come first, so the running count never exceeds the true one.
    sweep = Window.partitionBy(key, "slot").orderBy("at", "step").rowsBetween(Window.unboundedPreceding, 0)
    slots = (
        slotted.withColumn("running", F.sum("step").over(sweep))
        .groupBy(key, "slot")
        .agg(
            F.count_if(F.col("step") > 0).alias("starts"),
            F.sum("step").alias("change"),
            F.min(F.struct((-F.col("running")).alias("below"), "at")).alias("top"),
        )
    )
    earlier = Window.partitionBy(key).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    chained = slots.withColumn("top", F.struct((F.col("top.below") - carried).alias("below"), "top.at"))
    peaks = chained.groupBy(key).agg(F.sum("starts").alias("n_intervals"), F.min("top").alias("top"))
    return peaks.select(key, "n_intervals", (-F.col("top.below")).alias("peak"), F.col("top.at").alias("peak_at"))


def open_at_start(intervals: DataFrame, measure: str, start: str = "started", end: str = "ended", slot_minutes: int = 60) -> DataFrame:
    """For every moment at which intervals start: how many others are open then.

    Returns ``n_open``, ``n_started`` and the sum of ``measure`` over the intervals
    that start.  Those starting or ending at that very moment are not open.
    All intervals share one timeline, so it is counted slot by slot, and only
    the slots' totals, one row each for as long as the calendar runs, are added
    up in one window.
    """
    moves = intervals.select(
        F.inline(
            F.array(
                F.struct(F.col(start).alias("at"), F.lit(1).alias("started"), F.lit(0).alias("ended"), F.col(measure).alias(measure)),
                F.struct(F.col(end).alias("at"), F.lit(0).alias("started"), F.lit(1).alias("ended"), F.lit(None).alias(measure)),
            )
        )
    )
    slot = F.floor(minute_index("at") / slot_minutes).alias("slot")
    moments = moves.groupBy(slot, "at").agg(F.sum("started").alias("n_started"), F.sum("ended").alias("n_ended"), F.sum(measure).alias(measure))
    change = F.sum(F.col("n_started") - F.col("n_ended"))
    before = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy("slot").agg(change.alias("change")).select("slot", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    inside = F.coalesce(change.over(Window.partitionBy("slot").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    swept = moments.withColumn("inside", inside).where("n_started > 0").join(carried, "slot")
    return swept.select((F.col("carried") + F.col("inside") - F.col("n_ended")).alias("n_open"), "n_started", measure)
