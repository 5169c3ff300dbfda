"""The landing CSV: UTF-8, header line, ';' separator, no index column.

A field holding ';', a quote or a line break is quoted with quotes doubled.
Null and '' are both written as an empty field, so both read back as null.
Leading and trailing spaces are written as they are. Records may span
lines, so the reader runs in multi-line mode. One task reads such a file whole,
so the writer starts a new file after ``ROWS_PER_FILE`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from talentlake.schema import RAW_SCHEMA

ROWS_PER_FILE = 10_000

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}

_WRITE_OPTIONS = {
    **CSV_OPTIONS,
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_READ_OPTIONS = {
    **CSV_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_raw_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write posting rows as landing CSV into the folder ``path``."""
    df.write.mode(mode).options(**_WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_raw_csv(spark: SparkSession, path: str, schema: StructType | None = RAW_SCHEMA) -> DataFrame:
    """Read a landing CSV folder with a declared schema; ``schema=None`` infers types."""
    reader = spark.read.options(**_READ_OPTIONS)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)
