"""Layer folders: landing and bronze as CSV, silver and gold as Parquet.

Every write replaces the folder's previous contents, never appends, so a
rerun of a stage leaves exactly one copy of its layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from talentlake.schema import RAW_SCHEMA
from talentlake.sources.csv import read_raw_csv, write_raw_csv


def write_layer(df: DataFrame, path: str) -> None:
    """Write a layer as unpartitioned Parquet, replacing the folder."""
    df.write.mode("overwrite").parquet(path)


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet layer with the schema stored in it."""
    return spark.read.parquet(path)


def land_batch(df: DataFrame, landing: str) -> None:
    """Publish an extracted batch to the landing folder as CSV, replacing the last one."""
    write_raw_csv(df, landing, mode="overwrite")


def promote_to_bronze(
    spark: SparkSession, landing: str, bronze: str, schema: StructType = RAW_SCHEMA
) -> DataFrame:
    """Copy the landing batch to the bronze folder, replacing bronze; landing stays.

    Rows are equal after the copy, not bytes. Returns bronze read back.
    """
    write_raw_csv(read_raw_csv(spark, landing, schema), bronze, mode="overwrite")
    return read_raw_csv(spark, bronze, schema)
