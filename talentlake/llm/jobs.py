"""Corpus jobs: each applies one operator to a whole stored table.

``folder`` holds the tables as ``{name}.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.llm import (
    bpe,
    chunk_dedup,
    infill,
    language_model,
    line_dedup,
    mixing,
    near_dedup,
    passages,
    phrases,
    toxicity,
    url_filter,
    vectors,
)
from talentlake.llm import personal_data as personal_data_finder
from talentlake.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Which sites a crawl may keep, by host and beginning of the path.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def rank_path(tokenizers: str | None = None) -> str:
    """The rank file in a folder of tokenizers, by default the one TOKENIZER_DIR names."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and fingerprint both, to compare tokenizer versions."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, rank_path(tokenizers)).drop("text")
    return bpe.decode(encoded, rank_path(tokenizers)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text, and which one stays."""
    return chunk_dedup.equal_text_groups(read_table(spark, folder, "documents"))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many lines it loses because ten or more documents have them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs, min_docs=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document gives to a mix of the sources by weight 5, 2, 1, no source over three times."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.repetitions(docs, weights=(5, 2, 1), max_epochs=3).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that are near copies of each other, and which one stays."""
    return near_dedup.near_copy_classes(read_table(spark, folder, "documents"))


def fold(doc_id: str = "doc_id") -> Column:
    """Documents are dealt into five folds by their id, to hold some out from learning."""
    return F.crc32(F.col(doc_id).cast("string")) % 5


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model learnt from the labelled documents outside fold 0."""
    known = toxicity.pick_labels(labels.filter(fold() != 0).select("doc_id", "toxic"), "doc_id")
    return toxicity.fit(docs.select("doc_id", "text").join(known, "doc_id").select("text", "toxic"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; those of fold 0 are held out, to measure accuracy on them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id",
        F.coalesce(fold() == 0, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "toxic_marks",
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps when passages of 50 bytes or more that an earlier one has are cut."""
    return passages.drop_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learnt from all but fold 1."""
    docs = read_table(spark, folder, "documents")
    return language_model.score_texts(docs, train=fold() != 1).select(
        "doc_id",
        (~F.col("train")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return vectors.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it stands."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data_finder.find(docs, personal_data_finder.train(docs)).drop("text")

    def told(column: str) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id",
        *[
            F.expr(f"size(filter(base_spans, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}")
            for kind in personal_data_finder.KINDS
        ],
        F.sha2(told("base_spans"), 256).alias("base_sha256"),
        told("spans").alias("spans"),
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url may stay, by the site rules or else by its words."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge(pages, SITE_RULES, url_filter.fit(pages, SITE_RULES)).select(
        "page_id", "host", "path", "rule", "verdict", "blocking"
    )


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, folder, "documents"), min_count=30, absorb_percent=80, top=2000)


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and fingerprints of it and of the text rebuilt."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return infill.fill_in_middle(docs).select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("infill", 256).alias("output_sha256"),
        F.sha2(infill.restored(), 256).alias("restored_sha256"),
    )
