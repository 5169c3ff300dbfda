"""One complete record per job offer from postings that repeat it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions import text as T
from talentlake.operators.clean import string_columns
from talentlake.operators.similarity import THRESHOLD, similar_node_groups, similarity_nodes
from talentlake.sources.layers import read_layer, write_layer


def offer_place() -> Column:
    """Title, company and cleaned location as one text; null if one of them is missing or blank."""
    parts = [
        T.match_key("nome_vaga"),
        T.match_key("empresa"),
        T.match_key(T.normalize_location(T.fold_accents("localizacao"))),
    ]
    # concat is null as soon as one part is.
    return F.concat(*[F.concat(F.nullif(part, F.lit("")), F.lit("\x00")) for part in parts])


def unique_jobs(spark: SparkSession, df: DataFrame, work: str, threshold: float = THRESHOLD) -> DataFrame:
    """One row per job: its smallest id, ``copies`` (its different ids), and the other columns.

    Postings are copies when title, company and location agree but for case, accents and white
    space, and their descriptions are similar; chains of copies are one job. Each column takes its
    value from the smallest id that has one, so copies complete each other. '' counts as missing.
    Repeated rows of one id count once.

    Only ids with copies are joined back, and a job's rows are merged before they are shuffled.
    """
    texts = set(string_columns(df))
    rows = df.select(*[F.nullif(c, F.lit("")).alias(c) if c in texts else F.col(c) for c in df.columns])
    nodes, members = similarity_nodes(spark, rows, work, within=offer_place())
    groups = similar_node_groups(spark, nodes, work, threshold)
    labelled = members.join(groups, "node", "left").select("id", F.coalesce("component", "node").alias("job"))
    write_layer(labelled, f"{work}/labelled")
    labelled = read_layer(spark, f"{work}/labelled")
    sizes = labelled.groupBy("job").agg(F.count("*").alias("copies")).filter("copies > 1")
    write_layer(sizes, f"{work}/sizes")
    write_layer(labelled.join(read_layer(spark, f"{work}/sizes"), "job"), f"{work}/copies")
    found = rows.join(read_layer(spark, f"{work}/copies"), "id", "left")
    others = [c for c in df.columns if c != "id"]
    return (
        found.groupBy(F.coalesce("job", "id").alias("job"))
        .agg(
            F.coalesce(F.max("copies"), F.lit(1).cast("long")).alias("copies"),
            *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("id"))).alias(c) for c in others],
        )
        .withColumnRenamed("job", "id")
    )
