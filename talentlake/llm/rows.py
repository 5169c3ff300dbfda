"""Row numbers that let operators decide on slim tables and then drop rows of the full one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.sources.workspace import stored

ROW = "_row_no"


def numbered(df: DataFrame) -> DataFrame:
    """``df`` written once with a row number, so that every later read sees the same numbers."""
    return stored(df.sparkSession, df.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """The ``numbered`` rows whose number is not in ``gone``.

    ``gone`` is written first: Spark then knows its size, and sends it to
    every task if it is small instead of shuffling the texts.
    """
    gone = stored(rows.sparkSession, gone.select(ROW), "dropped-rows")
    return rows.join(gone, ROW, "left_anti").drop(ROW)
