"""Delimited text files that keep every value exactly, with unreadable records set aside.

The format is comma-separated text with quoted fields: quotes inside a field
are doubled, line breaks may stand inside quotes, and an empty field without
quotes is NULL while a quoted one is an empty text.  Files end a record with a
line feed and have no header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

#: Column with the raw text of a record that could not be read, else NULL.
RAW = "_raw_record"

#: Stands for an unquoted empty field while parsing, so that a quoted one stays an empty text.
NULL_MARK = "\u0001null\u0001"


def read_delimited(spark: SparkSession, path: str, schema: StructType, timestamps: str) -> DataFrame:
    """Read text files with declared columns, plus ``RAW``.

    ``timestamps`` is the pattern of zone-free timestamp columns.  A record with
    a value that does not read as its column's type, or with too few or too
    many fields, has its text in ``RAW`` and does not stop the job.  A record may
    span lines, so one task reads a whole file: deliver many files, not one.
    """
    return (
        spark.read.schema(StructType([*schema.fields, StructField(RAW, StringType())]))
        .option("columnNameOfCorruptRecord", RAW)
        .option("columnPruning", "false")
        .option("enforceSchema", "true")
        .option("multiLine", "true")
        .option("lineSep", "\n")
        .option("escape", '"')
        .option("nullValue", NULL_MARK)
        .option("emptyValue", "")
        .option("timestampNTZFormat", timestamps)
        .csv(path)
    )
