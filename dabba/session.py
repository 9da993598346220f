"""A SparkSession configured for these jobs.

On a cluster the session normally comes from the platform; this helper is
for local runs and tests.  It only sets what the jobs rely on: a UTC session
zone (order times are zone-free wall-clock values), adaptive execution with
skew-join splitting, and no web UI.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "dabba", **conf) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = {**DEFAULTS, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
