"""Joins of events to a per-key anchor date: after, before, within, nearest.

All of them are equi-joins on the key with a residual date condition, so
Spark plans a hash or sort-merge join (never a nested loop) and adaptive
execution can split a skewed key.  NULL keys or dates never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabba.functions.dates import add_years
from dabba.operators.ranking import first_per_group, row_counts


def join_anchors(events: DataFrame, anchors: DataFrame, key: str) -> DataFrame:
    """Events with every anchor of their key, as ``_e`` and ``_a``.

    The inner joins below start from it and then filter by date.  Spark moves that
    filter into the join; several analyses of the same events can also keep the
    joined rows and share them.
    """
    return events.alias("_e").join(anchors.alias("_a"), F.col(f"_e.{key}") == F.col(f"_a.{key}"))


def join_relative(
    events: DataFrame,
    anchors: DataFrame,
    key: str,
    time: str,
    anchor_time: str,
    *,
    side: str = "after",
    inclusive: bool = True,
    how: str = "inner",
) -> DataFrame:
    """Events on or after (``side="after"``) or on or before the key's anchor date.

    ``inclusive=False`` makes the comparison strict.  With ``how="left"`` the
    date condition sits inside the join, so unmatched events survive with
    NULL anchor columns.  The result has the event columns plus the anchor's
    non-key columns.
    """
    t, at = F.col(f"_e.{time}"), F.col(f"_a.{anchor_time}")
    if side == "after":
        cond = (t >= at) if inclusive else (t > at)
    elif side == "before":
        cond = (t <= at) if inclusive else (t < at)
    else:
        raise ValueError(f"unknown side {side!r}")
    if how == "inner":
        joined = join_anchors(events, anchors, key).where(cond)
    else:
        joined = events.alias("_e").join(anchors.alias("_a"), (F.col(f"_e.{key}") == F.col(f"_a.{key}")) & cond, how)
    extra = [c for c in anchors.columns if c != key]
    return joined.select("_e.*", *[F.col(f"_a.{c}") for c in extra])


def join_within(
    events: DataFrame,
    anchors: DataFrame,
    key: str,
    time: str,
    anchor_time: str,
    *,
    years: int = 1,
) -> DataFrame:
    """Events from the anchor date to the same date ``years`` later, both included."""
    t, at = F.col(f"_e.{time}"), F.col(f"_a.{anchor_time}")
    joined = join_anchors(events, anchors, key).where((t >= at) & (t <= add_years(at, years)))
    extra = [c for c in anchors.columns if c != key]
    return joined.select("_e.*", *[F.col(f"_a.{c}") for c in extra])


def nearest_events(
    events: DataFrame,
    anchors: DataFrame,
    key: str,
    time: str,
    anchor_time: str,
    *,
    direction: str = "forward",
    inclusive: bool = True,
) -> DataFrame:
    """As-of lookup keeping every event on the nearest date to the anchor.

    ``forward``: the earliest events on or after the anchor; ``backward``: the
    latest events on or before it.  Ties and repeats on that date are kept.

    The nearest date is found on the distinct (key, date) pairs of the
    events, which are few per key.  The events joined to their anchors are then
    cut down to it on (key, date), so a key with many events is spread over its
    dates rather than gathered in one task.
    """
    side = "after" if direction == "forward" else "before"
    dates = row_counts(events, [key, time]).select(key, time)
    nearest = first_per_group(
        join_relative(dates, anchors, key, time, anchor_time, side=side, inclusive=inclusive).select(key, time),
        [key],
        time,
        ascending=(direction == "forward"),
    )
    matched = join_relative(events, anchors, key, time, anchor_time, side=side, inclusive=inclusive)
    return matched.join(nearest, [key, time], "left_semi").select(*matched.columns)
