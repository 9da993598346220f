"""Deals rows to as many partitions as their number asks for.

Spark sizes the partitions of a shuffle by their compressed bytes.  Rows of ids and
dates compress so well that one partition can hold tens of millions of them, and
the task that sorts or groups them needs gigabytes.  Where that matters, the
number of rows decides instead, so that a task's memory stays the same however
large the table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task sorts or groups at once.
TASK_ROWS = 1_000_000


def parts_for(table: DataFrame) -> int:
    """Partitions for the rows of ``table``, one per core at least.

    Counting a stored Parquet table reads only its footers.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // TASK_ROWS))
