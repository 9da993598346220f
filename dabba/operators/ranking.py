"""Ranking and top-k operators that stay safe under heavy key skew.

A plain ``rank().over(Window.partitionBy(user))`` sorts every row of a group
inside one task, so one user holding a third of all rows would stall a job.
The operators here never do that:

* ranks within a group are computed over the *distinct* ordering values of
  the group (with their row counts), which are few (dates, counts), and then
  joined back to the rows on (group, value);
* "first/last value per group" is an aggregate (map-side combined) joined
  back to the rows;
* top-k over a whole frame takes a bounded ``orderBy().limit(k)`` to find the
  k-th value and filters with it as a scalar subquery, so no global window or
  single-partition sort of the whole frame is needed.

The one exception is :func:`one_row_per_key`, a plain ``row_number`` window,
meant for keys whose groups are small by nature (the lines of one order).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dabba.sources.storage import reliable_checkpoint


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def _order(c: Column, ascending: bool, nulls_first: bool) -> Column:
    if ascending:
        return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()
    return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()


def row_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The distinct values of ``columns``, NULLs included, with their number of rows as ``_n``.

    Analyses that start from the same counts of the same rows can keep and share them.
    """
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    *,
    method: str = "rank",
    ascending: bool = True,
    nulls_first: bool | None = None,
    out: str = "rnk",
    annotate: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``out``, the rank of ``value`` within each group of ``keys``.

    ``method`` is ``"rank"`` (ties share a rank, the next rank skips) or
    ``"dense"`` (no gaps).  NULL keys form their own group; a NULL value sorts
    first by default when ascending and last when descending (Spark's default).
    Every input row is kept, repeats included.  The result is a BIGINT.

    ``annotate`` may add columns to the small table of distinct (keys, value)
    ranks before it is joined back, for lookups that depend only on the key
    and the value (it must keep one row per (keys, value)).
    """
    if nulls_first is None:
        nulls_first = ascending
    keys = list(keys)
    counts = row_counts(df, [*keys, value])
    w = Window.partitionBy(*keys).orderBy(_order(F.col(value), ascending, nulls_first))
    if method == "dense":
        ranked = counts.withColumn(out, F.row_number().over(w).cast("bigint"))
    elif method == "rank":
        before = F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1))
        ranked = counts.withColumn(out, (F.coalesce(before, F.lit(0)) + 1).cast("bigint"))
    else:
        raise ValueError(f"unknown rank method {method!r}")
    ranked = ranked.drop("_n")
    if annotate is not None:
        ranked = annotate(ranked)
    extra = [c for c in ranked.columns if c not in (*keys, value)]
    r = ranked.alias("_r")
    joined = df.alias("_d").join(r, _null_safe_on(df.alias("_d"), r, [*keys, value]), "inner")
    return joined.select("_d.*", *[F.col(f"_r.{c}") for c in extra])


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    *,
    ascending: bool = True,
    nulls_first: bool | None = None,
) -> DataFrame:
    """Every row whose ``value`` is the first of its group, ties and repeats kept.

    Equivalent to ``rank() == 1`` over ``value`` within ``keys``, computed as a
    per-group aggregate joined back, so a huge group never lands in one task.
    """
    if nulls_first is None:
        nulls_first = ascending
    keys = list(keys)
    best = F.min(value) if ascending else F.max(value)
    ext = df.groupBy(*keys).agg(
        best.alias("_best"),
        F.max(F.col(value).isNull().cast("int")).alias("_has_null"),
    )
    if nulls_first:
        target = F.when(F.col("_has_null") == 0, F.col("_best"))
    else:
        target = F.col("_best")
    ext = ext.select(*keys, target.alias(value))
    e = ext.alias("_e")
    d = df.alias("_d")
    return d.join(e, _null_safe_on(d, e, [*keys, value]), "left_semi")


def top_with_ties(df: DataFrame, value: str, k: int = 1, *, ascending: bool = False) -> DataFrame:
    """Rows whose ``value`` ranks within the best ``k`` over the whole frame, ties kept.

    NULL values rank last.  If every value is NULL all rows tie at rank 1
    and all are returned.  Adds nothing; pair with :func:`rank_among` to get
    the rank itself.
    """
    c = F.col(value)
    ordered = c.asc() if ascending else c.desc()
    cut = df.where(c.isNotNull()).orderBy(ordered).limit(k)
    threshold = (cut.agg(F.max(value) if ascending else F.min(value))).scalar()
    keep = (c <= threshold) if ascending else (c >= threshold)
    return df.where(F.coalesce(keep, F.lit(threshold).isNull() & c.isNull()))


def rank_among(df: DataFrame, value: str, *, ascending: bool = False, out: str = "rnk") -> DataFrame:
    """Rank (with gaps) of ``value`` over the whole frame, for a frame already cut to the top k.

    The ranking runs over the distinct values only, which number at most k
    after :func:`top_with_ties`, and is joined back by value.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(_order(F.col(value), ascending, nulls_first=not ascending))
    before = F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select(value, (F.coalesce(before, F.lit(0)) + 1).cast("bigint").alias(out))
    r = F.broadcast(ranks).alias("_r")
    d = df.alias("_d")
    return d.join(r, _null_safe_on(d, r, [value]), "inner").select("_d.*", f"_r.{out}")


def most_frequent(df: DataFrame, column: str) -> Column:
    """The single most frequent non-NULL value of ``column``, smallest value on ties.

    Returned as a scalar-subquery column, evaluated once, for filters such as
    ``df.where(F.col(c) == most_frequent(df, c))``.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.desc("_n"), F.asc(column)).limit(1).select(column).scalar()


def one_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per key: the first by the ``order`` columns (``ROW_NUMBER() = 1``).

    Compares ``order`` column by column, ascending with NULLs first; the
    remaining columns break any tie, so the choice is deterministic.  Meant
    for keys with few rows each (the lines of one order): a window sorts
    each key's rows within its partition after one exchange on the key.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in [*order, *rest]])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def rank_where(cond: Column, rank: Column, otherwise: str = "NA") -> Column:
    """The rank as text where ``cond`` holds, else a placeholder label."""
    return F.when(cond, rank.cast("string")).otherwise(F.lit(otherwise))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    k: int = 1,
    *,
    method: str = "rank",
    ascending: bool = False,
) -> DataFrame:
    """Rows ranked within the best ``k`` of their group by ``value``, ties kept; adds ``rnk``."""
    ranked = rank_within(df, keys, value, method=method, ascending=ascending)
    return ranked.where(F.col("rnk") <= k)


def rows_below(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """How many rows of each group have a smaller ``value``: a cumulative distribution.

    Returns one row per (keys, value) with ``n``, its rows, and ``below``.
    Distinct values are spread by range and counted inside each range; the
    totals of the ranges, one small row each, are then added up.  So a group
    with any number of distinct values never lies in one window.  The ranges
    are cut from a sample, so they are written to the checkpoint folder before
    they are used: a recomputed task could otherwise cut them differently.
    """
    keys = list(keys)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    ranges = reliable_checkpoint(
        counts.repartitionByRange(*keys, value).withColumn("_range", F.spark_partition_id())
    )
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy(*keys, "_range").agg(F.sum("n").alias("_total"))
    offsets = totals.select(
        *keys,
        "_range",
        F.coalesce(F.sum("_total").over(before.partitionBy(*keys).orderBy("_range")), F.lit(0)).alias("_offset"),
    )
    inside = F.coalesce(F.sum("n").over(before.partitionBy(*keys, "_range").orderBy(value)), F.lit(0))
    r, o = ranges.withColumn("_inside", inside).alias("_r"), offsets.alias("_o")
    return r.join(o, _null_safe_on(r, o, [*keys, "_range"])).select(
        *[F.col(f"_r.{c}") for c in [*keys, value, "n"]], (F.col("_inside") + F.col("_offset")).alias("below")
    )
