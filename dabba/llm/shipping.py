"""Sends objects of this package to workers that do not have it, and rows in batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` pickled together with its classes; workers read it with ``pickle.loads``."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


@contextmanager
def batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Jobs run inside get their Arrow batches in about ``size`` bytes, or one row if that is larger.

    By default a batch has up to 64 MB.  Each Python worker holds two of them and its
    executor the buffers to write them, which adds up when rows carry whole texts.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(size))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
