"""Runnable streaming jobs taking ``(spark, data_dir)``.

Each job streams the raw table(s) of ``data_dir``, processes everything
available (``availableNow``), and returns the current result table.  Run it
again after new files land, or after a stop, and it resumes from its
checkpoint.  Outputs go under the session's storage, keyed by the input
folder; checkpoints under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dabba.sources.tables import Tables
from dabba.sources.writers import job_output, publish_version
from dabba.streaming import analyses as a
from dabba.streaming.runtime import stream_checkpoint, stream_table


# Fold partials into a snapshot once this many micro-batches have accumulated.
COMPACT_AFTER = 16


def job_paths(spark: SparkSession, job: str, data_dir: str, out_dir: str | None) -> tuple[str, str]:
    """Output and checkpoint folders of a job."""
    out = job_output(spark, job, data_dir, out_dir)
    return out, stream_checkpoint(spark, job, out)


def _published(result: DataFrame, out: str) -> DataFrame:
    """Store the current result as a new version of the table ``<out>/result`` and return it.

    Readers of the version before are not disturbed.
    """
    return publish_version(result, f"{out}/result")


def stream_order_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out, ck = job_paths(spark, "stream_order_ingest", data_dir, out_dir)
    a.start_order_ingest(stream_table(spark, data_dir, "order_lines"), out, ck)
    return a.order_ingest_table(spark, out)


def stream_items_by_hour(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out, ck = job_paths(spark, "stream_items_by_hour", data_dir, out_dir)
    a.start_items_by_hour(stream_table(spark, data_dir, "order_lines"), out, ck)
    a.compact(spark, "items_by_hour", out, COMPACT_AFTER)
    return _published(a.items_by_hour_table(spark, out), out)


def stream_orders_per_hour_window(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out, ck = job_paths(spark, "stream_orders_per_hour_window", data_dir, out_dir)
    a.start_orders_per_hour_window(stream_table(spark, data_dir, "order_lines"), out, ck)
    a.compact(spark, "orders_per_hour_window", out, COMPACT_AFTER)
    return _published(a.orders_per_hour_window_table(spark, out), out)


def stream_driver_success_rate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out, ck = job_paths(spark, "stream_driver_success_rate", data_dir, out_dir)
    a.start_driver_success_rate(stream_table(spark, data_dir, "deliveries"), out, ck)
    a.compact(spark, "driver_success_rate", out, COMPACT_AFTER)
    return _published(a.driver_success_rate_table(spark, out), out)


def stream_delivered_items_by_type(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out, ck = job_paths(spark, "stream_delivered_items_by_type", data_dir, out_dir)
    a.start_delivered_items_by_type(
        stream_table(spark, data_dir, "order_lines"), stream_table(spark, data_dir, "deliveries"), out, ck
    )
    a.compact(spark, "delivered_items_by_type", out, COMPACT_AFTER)
    return _published(a.delivered_items_by_type_table(spark, out), out)


def stream_spend_per_user(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out, ck = job_paths(spark, "stream_spend_per_user", data_dir, out_dir)
    a.start_spend_per_user(stream_table(spark, data_dir, "purchases"), Tables(spark, data_dir).products, out, ck)
    a.compact(spark, "spend_per_user", out, COMPACT_AFTER)
    return _published(a.spend_per_user_table(spark, out), out)


def stream_visit_days(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out, ck = job_paths(spark, "stream_visit_days", data_dir, out_dir)
    a.start_visit_days(stream_table(spark, data_dir, "purchases"), out, ck)
    a.compact(spark, "visit_days", out, COMPACT_AFTER)
    return _published(a.visit_days_table(spark, out), out)


def stream_first_purchases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out, ck = job_paths(spark, "stream_first_purchases", data_dir, out_dir)
    a.start_first_purchases(stream_table(spark, data_dir, "purchases"), out, ck)
    a.compact(spark, "first_purchases", out, COMPACT_AFTER)
    return _published(a.first_purchases_table(spark, out), out)


def stream_cashback_per_user(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out, ck = job_paths(spark, "stream_cashback_per_user", data_dir, out_dir)
    t = Tables(spark, data_dir)
    a.start_cashback_per_user(stream_table(spark, data_dir, "purchases"), t.products, out, ck)
    a.compact(spark, "cashback_per_user", out, COMPACT_AFTER)
    return _published(a.cashback_per_user_table(spark, out, t.point_rules), out)


def stream_daily_revenue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out, ck = job_paths(spark, "stream_daily_revenue", data_dir, out_dir)
    a.start_daily_revenue(stream_table(spark, data_dir, "purchases"), Tables(spark, data_dir).products, out, ck)
    a.compact(spark, "daily_revenue", out, COMPACT_AFTER)
    return _published(a.daily_revenue_table(spark, out), out)


def stream_slow_pickups(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out, ck = job_paths(spark, "stream_slow_pickups", data_dir, out_dir)
    a.start_slow_pickups(
        stream_table(spark, data_dir, "order_lines"), stream_table(spark, data_dir, "deliveries"), out, ck
    )
    a.compact(spark, "slow_pickups", out, COMPACT_AFTER)
    return _published(a.slow_pickups_table(spark, out), out)
