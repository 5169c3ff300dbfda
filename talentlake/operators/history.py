"""Versions of each posting over time, drawn up from its accepted pages in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.schema import POSTING_FIELDS

# The date text is left out: its relative wording changes from day to day.
VERSION_FIELDS = [c for c in POSTING_FIELDS if c != "data_publicacao"]


def _runs(states: DataFrame, *keys: str) -> DataFrame:
    """Neighbouring rows of one state, in order of ``page`` within ``keys``, as one row."""
    in_order = Window.partitionBy(*keys).orderBy("page")
    changed = ~F.col("state").eqNullSafe(F.lag("state").over(in_order))
    return (
        states.withColumn("changed", changed.cast("int"))
        .withColumn("run", F.sum("changed").over(in_order))
        .groupBy(*keys, "run")
        .agg(F.min("page").alias("page"), F.min("state").alias("state"), F.sum("fetches").alias("fetches"))
    )


def posting_versions(accepted: DataFrame) -> DataFrame:
    """One row per version of each url: url, version, valid_from, valid_to, fetches and the fields.

    A page starts a version if it is the url's first or differs from the page
    before in any of ``VERSION_FIELDS``. Pages are ordered by fetched_at, then page_id; rows
    of one page_id count once.

    Only fingerprints of the fields are sorted. Runs of equal pages are joined within each
    month and then over all months, so a url fetched very often is not sorted in one piece.
    The texts are joined to the versions at the end, once for each different state.
    """
    state = F.sha2(F.to_json(F.struct(*VERSION_FIELDS)), 256).alias("state")
    pages = (
        accepted.select("url", F.struct("fetched_at", "page_id").alias("page"), state)
        .groupBy("url", "page")
        .agg(F.min("state").alias("state"))
        .select("url", F.trunc("page.fetched_at", "month").alias("month"), "page", "state", F.lit(1).alias("fetches"))
    )
    versions = _runs(_runs(pages, "url", "month"), "url")
    in_order = Window.partitionBy("url").orderBy("page")
    texts = accepted.select(state, *VERSION_FIELDS).dropDuplicates(["state"])
    return (
        versions.select(
            "url",
            F.row_number().over(in_order).alias("version"),
            F.col("page.fetched_at").alias("valid_from"),
            F.lead("page.fetched_at").over(in_order).alias("valid_to"),
            "fetches",
            "state",
        )
        .join(texts, "state")
        .drop("state")
    )
