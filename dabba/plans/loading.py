"""Load, clean and publish jobs: they read raw tables and write tables.

Every job writes with Spark's commit protocol and in overwrite mode (or as a
new batch or partial), so running it twice, or again after a stop, leaves
the same tables.  Each returns a small DataFrame describing what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dabba.functions.cleaning import (
    clean_exclusions,
    clean_extras,
    is_cancelled,
    mentions_cancellation,
    parse_distance_km,
    parse_duration_minutes,
)
from dabba.functions.dates import hour_bracket, weekday_name
from dabba.plans.profiles import parsed_signups
from dabba.sources.delimited import RAW, read_delimited
from dabba.sources.partials import read_partials
from dabba.sources.schemas import DELIVERY_TABLES, LOYALTY_TABLES, MEMBERSHIPS, ORDER_LINES
from dabba.sources.tables import read_checked
from dabba.sources.writers import (
    append_batch,
    compact_earliest,
    merge_earliest,
    read_batches,
    replace_table,
)

SUMMARY = StructType([StructField("table_name", StringType()), StructField("n_rows", LongType())])
# Month-first timestamps as the ordering system writes them.
MONTH_FIRST_TIME = "MM-dd-yyyy[  ][ ]HH:mm:ss"
# Distances in the cleaned table have two decimals.
CLEAN_DISTANCE = "decimal(12,2)"
ANSWER_SUMMARY = StructType([StructField("analysis", StringType()), StructField("n_rows", LongType())])


def load_tables(
    spark: SparkSession, data_dir: str, out_dir: str, names: Iterable[str], parallelism: int = 4
) -> DataFrame:
    """Read each raw table with its declared schema and write it unchanged under ``out_dir``.

    No deduplication, trimming or NULL filling: identical order lines are
    separate units and dirty text is cleaned later.  A file whose columns do
    not read as the declared types fails the job.  Tables load concurrently.
    """

    def load(name: str) -> tuple[str, int]:
        return name.lower(), replace_table(read_checked(spark, data_dir, name), f"{out_dir}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        counts = list(pool.map(load, names))
    return spark.createDataFrame(counts, SUMMARY)


def load_delivery_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    return load_tables(spark, data_dir, out_dir, DELIVERY_TABLES)


def load_loyalty_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    return load_tables(spark, data_dir, out_dir, LOYALTY_TABLES)


def import_order_text(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Load order lines from delimited text with month-first timestamps; return the typed table.

    One or two spaces may stand before the time.  Records that cannot be read go
    to ``<out_dir>/order_lines_quarantine``: their raw text as ``record``, and what
    could be read of them.  They are counted while the table is written; only if
    there are any, the files are read again.
    """
    records = read_delimited(spark, path, ORDER_LINES, MONTH_FIRST_TIME)
    seen = Observation()
    counted = records.observe(seen, F.count(RAW).alias("unreadable"))
    counted.where(F.col(RAW).isNull()).drop(RAW).write.mode("overwrite").parquet(f"{out_dir}/order_lines")
    if seen.get["unreadable"]:
        unreadable = records.where(F.col(RAW).isNotNull())
    else:
        unreadable = spark.createDataFrame([], records.schema)
    replace_table(unreadable.withColumnRenamed(RAW, "record"), f"{out_dir}/order_lines_quarantine")
    return spark.read.schema(ORDER_LINES).parquet(f"{out_dir}/order_lines")


def cleaned_deliveries(deliveries: DataFrame) -> DataFrame:
    """Typed distance and duration and cancellation flags for every delivery row."""
    return deliveries.select(
        "order_id",
        "driver_id",
        "pickup_ts",
        parse_distance_km("distance").try_cast(CLEAN_DISTANCE).alias("distance_km"),
        parse_duration_minutes("duration").alias("duration_minutes"),
        is_cancelled("cancellation").alias("is_cancelled"),
        mentions_cancellation("cancellation").alias("mentions_cancel"),
    )


def delivery_quarantine(deliveries: DataFrame) -> DataFrame:
    """Delivery rows whose non-NULL distance or duration text does not parse, as received."""
    bad = (F.col("distance").isNotNull() & parse_distance_km("distance").try_cast(CLEAN_DISTANCE).isNull()) | (
        F.col("duration").isNotNull() & parse_duration_minutes("duration").isNull()
    )
    return deliveries.where(bad)


def clean_deliveries(spark: SparkSession, deliveries: DataFrame, out_dir: str) -> DataFrame:
    """Write the cleaned deliveries and a quarantine of unparseable rows; return the cleaned table."""
    replace_table(cleaned_deliveries(deliveries), f"{out_dir}/deliveries")
    replace_table(delivery_quarantine(deliveries), f"{out_dir}/deliveries_quarantine")
    return spark.read.parquet(f"{out_dir}/deliveries")


def cleaned_order_lines(lines: DataFrame) -> DataFrame:
    """Order lines with "nothing" spellings folded to NULL and change, hour and weekday columns."""
    exc, ext = clean_exclusions("exclusions"), clean_extras("extras")
    return lines.select(
        "order_id",
        "customer_id",
        "item_id",
        "order_ts",
        exc.alias("exclusions"),
        ext.alias("extras"),
        exc.isNotNull().alias("has_exclusions"),
        ext.isNotNull().alias("has_extras"),
        F.when(exc.isNotNull() | ext.isNotNull(), F.lit("change")).otherwise(F.lit("no change")).alias("change_status"),
        (exc.isNotNull() & ext.isNotNull()).alias("has_both"),
        hour_bracket("order_ts").alias("hour_bracket"),
        weekday_name("order_ts").alias("weekday"),
    )


def clean_order_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the cleaned order lines; return the written table."""
    replace_table(cleaned_order_lines(lines), f"{out_dir}/order_lines")
    return spark.read.parquet(f"{out_dir}/order_lines")


def parse_user_signups(spark: SparkSession, app_users: DataFrame, out_dir: str) -> DataFrame:
    """Write users with parsed signup dates, and quarantine rows whose text is not a valid date."""
    parsed = parsed_signups(app_users)
    replace_table(parsed.select("user_id", "signed_up_on", "valid"), f"{out_dir}/app_users")
    replace_table(
        parsed.where(~F.col("valid")).select("user_id", F.col("raw_signed_up_on").alias("signed_up_on")),
        f"{out_dir}/app_users_quarantine",
    )
    return spark.read.parquet(f"{out_dir}/app_users")


def publish_answers(
    spark: SparkSession, answers: dict[str, Callable[[], DataFrame]], out_dir: str, parallelism: int = 4
) -> DataFrame:
    """Compute each answer and write it to its own table named after it, replacing earlier runs.

    The answers are independent Spark jobs; up to ``parallelism`` of them are
    submitted at once from separate threads, so small answers do not wait for
    large ones and the cluster stays busy.
    """

    def publish(item: tuple[str, Callable[[], DataFrame]]) -> tuple[str, int]:
        name, build = item
        return name, replace_table(build(), f"{out_dir}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        counts = list(pool.map(publish, answers.items()))
    return spark.createDataFrame(counts, ANSWER_SUMMARY)


def append_batches(spark: SparkSession, batches: Iterable[tuple[str, DataFrame]], target: str, schema: StructType) -> DataFrame:
    """Append each (batch id, rows) to the target table exactly once; return the table."""
    for batch_id, rows in batches:
        append_batch(rows.select(*schema.fieldNames()), target, batch_id)
    return read_batches(spark, target, schema)


def upsert_memberships(spark: SparkSession, batches: Iterable[DataFrame], target: str) -> DataFrame:
    """Merge membership batches into one table keyed by user, keeping each first joining date.

    Each batch costs a write proportional to its size.  When all have been merged,
    they are folded into the stored table, which has one row per user; it is
    returned.
    """
    schema = StructType([MEMBERSHIPS["user_id"], MEMBERSHIPS["member_since"]])
    for batch in batches:
        merge_earliest(spark, target, batch.select("user_id", "member_since"), "user_id", "member_since")
    compact_earliest(spark, target, schema, "user_id", "member_since", min_batches=1)
    return read_partials(spark, target, schema)
