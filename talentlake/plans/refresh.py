"""The daily refresh: stored pages to gold in one call, resumable after a stop.

Stages run in order, each replacing its layer under one root folder:

    extract   pages -> numbered postings (Parquet) and quarantined rejects
    landing   postings -> landing CSV
    bronze    landing CSV -> bronze CSV, landing kept
    silver    bronze CSV (declared schema) -> silver Parquet
    gold      silver -> gold Parquet

After a stage succeeds a marker records it for the run key. A restart
skips the leading stages whose markers carry the same run key and reruns
everything from the first stage that did not finish, so a stopped run and
an uninterrupted one leave the same layers. A run that is complete is never
resumed; the next one starts afresh. Only the leading run of done
markers counts, so markers a rerun stage leaves behind further down are
never trusted. A stage that fails raises; the
later stages do not run.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.plans.extraction import extract_batch, landing_rows
from talentlake.plans.gold import build_gold
from talentlake.plans.silver import build_silver
from talentlake.schema import RAW_SCHEMA
from talentlake.sources.csv import read_raw_csv
from talentlake.sources.layers import land_batch, promote_to_bronze, read_layer, write_layer

STAGES = ("extract", "landing", "bronze", "silver", "gold")


def layer_paths(root: str) -> dict:
    root = root.rstrip("/")
    return {
        "work": f"{root}/work",
        "extract": f"{root}/extracted",
        "quarantine": f"{root}/work/quarantine",
        "landing": f"{root}/landing",
        "bronze": f"{root}/bronze",
        "silver": f"{root}/silver",
        "gold": f"{root}/gold",
        "markers": f"{root}/_stages",
    }


def _marker(spark: SparkSession, paths: dict, stage: str):
    try:
        rows = spark.read.parquet(f"{paths['markers']}/{stage}").collect()
    except AnalysisException:
        return None
    return rows[0].asDict() if rows else None


def _mark(spark: SparkSession, paths: dict, stage: str, run_key: str, state: str) -> None:
    marker = spark.createDataFrame([(stage, run_key, state)], "stage string, run_key string, state string")
    marker.coalesce(1).write.mode("overwrite").parquet(f"{paths['markers']}/{stage}")


def completed_stages(spark: SparkSession, root: str, run_key: str) -> list[str]:
    """Leading stages already done for ``run_key``."""
    paths = layer_paths(root)
    done = []
    for stage in STAGES:
        m = _marker(spark, paths, stage)
        if not m or m["run_key"] != run_key or m["state"] != "done":
            break
        done.append(stage)
    return done


def _run_stage(spark: SparkSession, stage: str, pages: DataFrame, paths: dict, as_of) -> None:
    if stage == "extract":
        rows, _ = extract_batch(spark, pages, paths["work"])
        write_layer(landing_rows(rows), paths["extract"])
    elif stage == "landing":
        land_batch(read_layer(spark, paths["extract"]), paths["landing"])
    elif stage == "bronze":
        promote_to_bronze(spark, paths["landing"], paths["bronze"], RAW_SCHEMA)
    elif stage == "silver":
        bronze = read_raw_csv(spark, paths["bronze"], RAW_SCHEMA)
        write_layer(build_silver(bronze, as_of), paths["silver"])
    elif stage == "gold":
        write_layer(build_gold(read_layer(spark, paths["silver"])), paths["gold"])
    else:
        raise ValueError(f"unknown stage {stage!r}")


def fingerprint(df: DataFrame) -> str:
    """Number of rows and a sum of their hashes over all columns; a repeated row counts each time."""
    rows, hashes = df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(20)"))).first()
    return f"{rows}/{hashes}"


def run_pipeline(
    spark: SparkSession,
    pages: DataFrame,
    root: str,
    as_of,
    run_key: str | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Run the refresh from ``pages`` to gold under ``root``; returns gold read back.

    ``run_key`` identifies the run (default: the as_of day and a fingerprint of the
    pages); markers of another key never count as done. Only a run that stopped is
    resumed: after a complete one every stage runs again. ``stop_after`` ends the
    run after the named stage, as a planned stop, and returns None.
    """
    key = str(run_key if run_key is not None else f"{as_of}/{fingerprint(pages)}")
    paths = layer_paths(root)
    done = completed_stages(spark, root, key)
    if len(done) == len(STAGES):
        done = []
    # What follows the first stage to run is outdated, whatever run it came from.
    for stage in STAGES[len(done) :]:
        if _marker(spark, paths, stage):
            _mark(spark, paths, stage, key, "outdated")
    for stage in STAGES:
        if stage in done:
            continue
        _run_stage(spark, stage, pages, paths, as_of)
        _mark(spark, paths, stage, key, "done")
        if stage == stop_after:
            return None
    return read_layer(spark, paths["gold"])
