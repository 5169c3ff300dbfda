"""Session helpers: recommended settings and shipping this package to executors."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Adaptive execution picks join
# strategies from run-time sizes, splits skewed partitions and coalesces
# small ones; the rest keeps Arrow batches of large pages bounded.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.session.timeZone": "UTC",
}

_SHIPPED: set[str] = set()


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply ``RECOMMENDED_CONF`` to a session builder."""
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder


def ship_package(spark: SparkSession | None = None) -> None:
    """Make ``talentlake`` importable by Python workers, once per application.

    Python code that runs inside tasks (page parsing, accent folding) refers
    to this package by name. When the package is not installed on the
    executors, a zip of it is added to the session's Python files.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    fd, archive = tempfile.mkstemp(prefix="talentlake-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def prepare_workers(spark: SparkSession | None = None) -> None:
    """Ship this package, and send rows with long texts to Python in small batches.

    A Python worker holds a whole batch several times over, so its memory follows the rows of
    a batch. The session's own limit stays if it is lower.
    """
    spark = spark or SparkSession.getActiveSession()
    ship_package(spark)
    if spark is None:
        return
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(limit)) <= int(RECOMMENDED_CONF[limit]):
        spark.conf.set(limit, RECOMMENDED_CONF[limit])
