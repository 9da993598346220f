"""Scans of the raw tables.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``,
a single file or a folder of part files).  Each scan applies the declared
schema, so Spark never infers types and Catalyst can push filters and column
pruning down to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dabba.sources.schemas import ALL_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read one raw table with its declared schema; every row is kept as stored."""
    schema = schema or ALL_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_checked(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table whose file must have exactly the declared columns and types.

    A missing, renamed or differently typed column stops the job; it would
    otherwise read as NULL or be widened silently.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(table_path(data_dir, name)).schema}
    wrong = [f.name for f in ALL_TABLES[name] if stored.get(f.name) != f.dataType]
    if wrong or len(stored) != len(ALL_TABLES[name]):
        raise ValueError(f"{name} does not have its declared schema: {', '.join(wrong) or 'it has more columns'}")
    return read_table(spark, data_dir, name)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Give a frame exactly the declared columns, in order, with declared types.

    Columns are matched by name and cast; a value that cannot be cast fails the
    job (ANSI cast), so nothing is silently coerced to NULL.
    """
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy accessors for the raw tables of one data folder.

    ``Tables(spark, path).order_lines`` reads ``order_lines`` with its schema.
    Nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in ALL_TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)
