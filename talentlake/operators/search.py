"""Ranks postings by how well their text fits saved searches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions import text as T
from talentlake.sources.workspace import stored

NO_WORD = r"[^\p{L}\p{Nd}]+"
# How soon further occurrences of a word stop counting, and how much long texts are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words(*texts: str) -> Column:
    """The runs of letters and digits of the texts, accent-folded and lower-cased, repeats included."""
    return F.filter(F.split(F.lower(T.fold_accents(F.concat_ws(" ", *texts))), NO_WORD), lambda w: w != "")


def best_postings(postings: DataFrame, searches: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` postings per search text that hold one of its words: search, rank, url, nome_vaga, score.

    The score is Okapi BM25 over titles and descriptions. Equal scores (to nine decimals) go by url.
    The words of the searches are stored first; being few, they are sent to all tasks, so
    of the postings' words only those searched for are shuffled.
    """
    spark = postings.sparkSession
    terms = stored(
        spark, searches.select("search").distinct().select("search", F.explode(F.array_distinct(words("search"))).alias("word")), "search-words"
    )
    texts = stored(spark, postings.select("url", "nome_vaga", words("nome_vaga", "descricao_vaga").alias("words")), "posting-words")
    size = F.size("words")
    total, mean = texts.agg(F.count("*"), F.avg(size)).first()
    hits = stored(
        spark,
        texts.select("url", "nome_vaga", size.alias("length"), F.explode("words").alias("word"))
        .join(terms.select("word").distinct(), "word")
        .groupBy("url", "nome_vaga", "length", "word")
        .agg(F.count("*").alias("f")),
        "search-hits",
    )
    rarity = hits.groupBy("word").agg(F.count("*").alias("n"))
    n, f = F.col("n"), F.col("f")
    weight = F.log(1 + (total - n + 0.5) / (n + 0.5))
    damped = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean))
    scored = (
        hits.join(rarity, "word")
        .join(terms, "word")
        .groupBy("search", "url", "nome_vaga")
        .agg(F.sum(weight * (SATURATION + 1) * f / (f + damped)).alias("score"))
    )
    order = Window.partitionBy("search").orderBy(F.desc(F.round("score", 9)), "url")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(
        "search", "rank", "url", "nome_vaga", "score"
    )
