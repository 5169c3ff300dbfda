"""Where jobs keep the folders they write.

Layers, quarantines, stream checkpoints and lineage cuts must live in a
folder every executor can reach. The session names it in
``spark.checkpoint.dir``; jobs read it from there. Only a local-mode session
without one gets a fresh private folder, so tests and notebooks run as-is.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up on first use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="talentlake-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder under the shared root that no earlier run has used."""
    return f"{shared_root(spark).rstrip('/')}/talentlake/{name}-{uuid.uuid4().hex[:12]}"


def layer_folder(spark: SparkSession, name: str) -> str:
    """The fixed folder of a named layer under the shared root; each build replaces it."""
    return f"{shared_root(spark).rstrip('/')}/talentlake/layers/{name}"


def stored(spark: SparkSession, df, name: str):
    """Write ``df`` once to a new folder under the shared root and read it back.

    Used where one intermediate result feeds several branches of a plan, so
    the branches scan stored columns instead of recomputing it; it also
    cuts the lineage.
    """
    path = new_run_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
