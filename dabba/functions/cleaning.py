"""Column expressions that clean the free-text fields of the raw tables.

All of them are built from Spark's own expressions, so they run inside
whole-stage code generation, never in a Python worker, and one bad value
yields NULL instead of stopping a job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Cancellation texts (lower-cased, trailing spaces removed) that mark an order
# as cancelled.
CANCELLED_REASONS = ("cancellation", "customer cancellation")

# Spellings that mean "no exclusion": compared after removing trailing spaces.
# 'NaN' and 'NULL' written as text are real exclusions.
EMPTY_EXCLUSION_TOKENS = ("", "0")

# Spellings that mean "no extra": compared lower-cased, trailing spaces removed.
EMPTY_EXTRA_TOKENS = ("", "0", "nan", "null")

# A plain decimal number, optionally signed: "12", "12.5", ".5", "12.".
PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
# An optionally signed whole number.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"
# A positive whole number written without a sign.
UNSIGNED_INTEGER = r"^[0-9]+\z"

# Kilometres to the millimetre, so that sums of distances stay exact.
DISTANCE_TYPE = "decimal(24,6)"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_missing(c: ColumnLike, tokens: Iterable[str], ignore_case: bool = False) -> Column:
    """The text itself, or NULL when it is one of the spellings of "nothing".

    The comparison ignores trailing spaces and, when ``ignore_case``, case.
    """
    c = _col(c)
    probe = F.rtrim(c)
    if ignore_case:
        probe = F.lower(probe)
    return F.when(~probe.isin(list(tokens)), c)


def clean_exclusions(c: ColumnLike = "exclusions") -> Column:
    return normalize_missing(c, EMPTY_EXCLUSION_TOKENS)


def clean_extras(c: ColumnLike = "extras") -> Column:
    return normalize_missing(c, EMPTY_EXTRA_TOKENS, ignore_case=True)


def is_cancelled(c: ColumnLike = "cancellation", reasons: Iterable[str] = CANCELLED_REASONS) -> Column:
    """True when the text, lower-cased with trailing spaces removed, is a cancellation reason.

    NULL and any other text (leading spaces included) are not cancelled.
    """
    return F.coalesce(F.lower(F.rtrim(_col(c))).isin(list(reasons)), F.lit(False))


def mentions_cancellation(c: ColumnLike = "cancellation") -> Column:
    """True when the text contains 'cancel' in any case; NULL is false."""
    return F.coalesce(F.lower(_col(c)).contains("cancel"), F.lit(False))


def distance_text(c: ColumnLike = "distance") -> Column:
    """The distance text lower-cased, every 'km' removed, spaces trimmed."""
    return F.trim(F.replace(F.lower(_col(c)), F.lit("km"), F.lit("")))


def parse_distance_km(c: ColumnLike = "distance") -> Column:
    """Kilometres as an exact decimal, to the millimetre; NULL for anything that is not a plain number."""
    text = distance_text(c)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(DISTANCE_TYPE))


def duration_text(c: ColumnLike = "duration") -> Column:
    """The duration text lower-cased, cut before its first 'm' when it says 'min', trimmed."""
    low = F.lower(_col(c))
    head = F.when(low.contains("min"), F.left(low, F.instr(low, "m") - 1)).otherwise(low)
    return F.trim(head)


def parse_duration_minutes(c: ColumnLike = "duration") -> Column:
    """Whole minutes; NULL for '', 'soon', '1 hour', 'NaN' and other non-integers."""
    text = duration_text(c)
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast("bigint"))


def unit_position(c: ColumnLike = "duration") -> Column:
    """1-based position of the first 'm' or 'M'; 0 when absent, NULL for NULL."""
    return F.instr(F.lower(_col(c)), "m").cast("bigint")


def id_list(c: ColumnLike, positive_only: bool = True) -> Column:
    """Distinct ids named in a comma list such as '2, 6' or ' 4,26,32 ,'.

    Pieces are trimmed; only pieces made of digits name an id, so blanks,
    'NaN', 'NULL' and free text name none.  With ``positive_only`` a '0' names
    none either.  NULL text gives NULL.
    """
    pieces = F.transform(F.split(_col(c), ","), lambda p: F.trim(p))
    ids = F.transform(
        F.filter(pieces, lambda p: p.rlike(UNSIGNED_INTEGER)),
        lambda p: p.try_cast("bigint"),
    )
    keep = (lambda i: i > 0) if positive_only else (lambda i: i.isNotNull())
    return F.array_distinct(F.filter(ids, keep))
