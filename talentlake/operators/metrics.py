"""Market measures over postings: group counts, shares, and join-backs.

Each measure is a partial/final aggregate over the one or two columns it
needs. Attaching a measure to every posting is a left equi-join of the
table to that aggregate. The aggregate has one row per key, so the row
count is unchanged and a null key gets a null measure. The aggregate is
stored before the join, so Spark plans with its true size: one that fits is
broadcast and the postings are not shuffled at all, a large one is sort-merge
joined with skew splitting. The work-mode shares have at most three rows and
are always broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.functions import text as T
from talentlake.sources.workspace import stored


def count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per distinct value of ``key``; null forms its own group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def count_by_location(df: DataFrame) -> DataFrame:
    return count_by(df, "localizacao", "quantidade_vagas_por_localizacao")


def count_by_contract(df: DataFrame) -> DataFrame:
    return count_by(df, "modelo_contrato", "quantidade_por_contrato")


def count_by_seniority(df: DataFrame) -> DataFrame:
    return count_by(df, "nivel_experiencia", "quantidade_por_nivel_experiencia")


def count_by_title(df: DataFrame) -> DataFrame:
    return count_by(df, "nome_vaga", "quantidade_vagas_por_cargo")


def avg_salary_by_title(df: DataFrame) -> DataFrame:
    """Mean of non-null ``salario`` per exact title; null when all are null."""
    return df.groupBy("nome_vaga").agg(F.avg("salario").alias("media_salarial"))


def attach(df: DataFrame, measures: DataFrame, key: str, broadcast: bool = False) -> DataFrame:
    """Left-join one-row-per-key ``measures`` onto ``df``; keeps ``df``'s column order first.

    A null key never matches, so its measures are null.
    """
    right = F.broadcast(measures) if broadcast else stored(df.sparkSession, measures, "measures")
    extra = [c for c in measures.columns if c != key]
    joined = df.join(right, key, "left")
    return joined.select(*df.columns, *extra)


def with_avg_salary(df: DataFrame) -> DataFrame:
    """Mean salary of the title; returns ``df`` unchanged when it has no salario."""
    if "salario" not in df.columns:
        return df
    return attach(df, avg_salary_by_title(df), "nome_vaga")


def with_location_count(df: DataFrame) -> DataFrame:
    return attach(df, count_by_location(df), "localizacao")


def with_contract_count(df: DataFrame) -> DataFrame:
    return attach(df, count_by_contract(df), "modelo_contrato")


def with_seniority_count(df: DataFrame) -> DataFrame:
    return attach(df, count_by_seniority(df), "nivel_experiencia")


def with_title_demand(df: DataFrame) -> DataFrame:
    return attach(df, count_by_title(df), "nome_vaga")


def share_by_work_mode(df: DataFrame, match_unaccented: bool = True) -> DataFrame:
    """Fraction of rows in each work mode (at most three rows), unrounded.

    The total comes from summing the (at most three) group counts, so the
    postings are scanned once.
    """
    counts = (
        df.select(T.classify_work_mode("localizacao", match_unaccented).alias("modalidade_trabalho"))
        .groupBy("modalidade_trabalho")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = counts.agg(F.sum("n").alias("total"))
    return counts.select(
        "modalidade_trabalho",
        (F.col("n") / total.scalar()).alias("percentual_vagas"),
    )


def with_work_mode_share(df: DataFrame, match_unaccented: bool = True) -> DataFrame:
    labeled = df.withColumn(
        "modalidade_trabalho", T.classify_work_mode("localizacao", match_unaccented)
    )
    return attach(labeled, share_by_work_mode(df, match_unaccented), "modalidade_trabalho", broadcast=True)
