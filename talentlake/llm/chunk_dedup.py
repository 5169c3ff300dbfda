"""Exact duplicates by content-defined chunk recipes.

A text is cut after words whose hash falls in one of ``WORDS_PER_CHUNK``
classes, so equal passages are cut alike wherever they stand. Each chunk is
reduced to a 64-bit hash and a SHA-256. The chunk table gives every different
SHA-256 its own identifier, so two chunks never share one by a clash of
hashes. A text becomes the ordered list of its chunks' identifiers, and only
these short lists are shuffled and compared, never the texts.

Two texts are equal when they are identical after each run of white space
(space, tab to carriage return) became one space. Of equal texts the row with
the smallest doc_id stays (a null id comes last; of repeated rows, one stays).
A null text counts as an empty one; empty texts equal each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.llm.rows import ROW, numbered, without
from talentlake.sources.workspace import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORDS_PER_CHUNK = 64


def recipes(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with ``text_sha256`` and ``chunks`` (hash and SHA-256 of each, in order) for the text."""
    others = [c for c in df.columns if c != text]
    return (
        df.withColumn("_text", F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, " "))
        .withColumn("_words", F.split("_text", " "))
        .withColumn(
            "_cuts",  # numbers of words before each cut, from 0 to all
            F.expr(
                f"""array_distinct(concat(array(0),
                      filter(transform(_words, (w, i) -> IF(pmod(xxhash64(w), {WORDS_PER_CHUNK}) = 0, i + 1, 0)),
                             n -> n > 0),
                      array(size(_words))))"""
            ),
        )
        .withColumn(
            "_parts",
            F.expr(
                """transform(slice(_cuts, 2, size(_cuts)), (upto, i) ->
                     array_join(slice(_words, _cuts[i] + 1, upto - _cuts[i]), ' '))"""
            ),
        )
        .select(
            *others,
            F.sha2("_text", 256).alias("text_sha256"),
            F.expr(
                "transform(_parts, p -> named_struct('hash', xxhash64(p), 'sha', unhex(sha2(p, 256))))"
            ).alias("chunks"),
        )
    )


def _groups(rows: DataFrame) -> DataFrame:
    """Groups of equal texts among rows of (row number, doc_id, text)."""
    spark = rows.sparkSession
    cut = stored(spark, recipes(rows), "recipes")
    found = cut.select(ROW, F.posexplode("chunks").alias("pos", "chunk")).select(
        ROW, "pos", "chunk.hash", "chunk.sha"
    )
    # Chunks of one hash are told apart by their SHA-256; nearly always there is just one.
    identifiers = found.select("hash", "sha").distinct().withColumn(
        "variant", F.row_number().over(Window.partitionBy("hash").orderBy("sha"))
    )
    lists = (
        found.join(identifiers, ["hash", "sha"])
        .groupBy(ROW)
        .agg(F.sort_array(F.collect_list(F.struct("pos", "hash", "variant"))).alias("recipe"))
    )
    listed = stored(spark, cut.select(ROW, "doc_id", "text_sha256").join(lists, ROW), "chunk-lists")
    # Only groups of several rows are joined back, and stored first, so that Spark knows their size
    # and sends them to all tasks or splits a hot recipe.
    groups = stored(
        spark,
        listed.groupBy("recipe")
        .agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)).alias("first"),
            F.count("*").alias("group_size"),
        )
        .filter("group_size > 1"),
        "equal-texts",
    )
    alone = F.col("group_size").isNull()
    return listed.join(groups, "recipe", "left").select(
        ROW,
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | (F.col(ROW) == F.col(f"first.{ROW}"))).alias("kept"),
        "text_sha256",
    )


def equal_text_groups(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: doc_id, keep_id, group_size, kept and text_sha256."""
    rows = df.select(
        F.monotonically_increasing_id().alias(ROW), F.col(doc_id).alias("doc_id"), F.col(text).alias("text")
    )
    return _groups(rows).drop(ROW)


def drop_equal_texts(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``df`` that stay, one for each different text, with all their columns."""
    rows = numbered(df)
    groups = _groups(rows.select(ROW, F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    return without(rows, groups.filter(~F.col("kept")))
