"""Prepares ``documents`` for training a language model, stage by stage.

Toxic texts go first, so that they cannot be the copy that stays; then exact
and near copies; what is left is mixed by source and turned into token ids.
Each stage's result is written to the session's shared folder and read again
by the next one, so a lost executor costs at most the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.llm import bpe, chunk_dedup, jobs, mixing, near_dedup, toxicity
from talentlake.sources.tables import read_table
from talentlake.sources.workspace import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are likelier harmless than toxic."""
    model = jobs.toxicity_model(docs, read_table(spark, folder, "labels"))
    return toxicity.score(docs, model).filter(F.col("toxicity") < 0.5).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return chunk_dedup.drop_equal_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources mixed by weight 5, 2 and 1; documents taken repeatedly appear repeatedly."""
    return mixing.mix(docs, weights=(5, 2, 1), max_epochs=3)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix."""
    slim = docs.select("doc_id", "source", "text")
    return bpe.encode(slim, jobs.rank_path()).select(
        "doc_id", "source", F.size("token_ids").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
