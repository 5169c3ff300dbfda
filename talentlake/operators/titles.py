"""Job titles under one spelling, and the demand and pay of each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions import text as T
from talentlake.operators.clean import role_match
from talentlake.operators.pay import pay_range
from talentlake.vocab import ROLES

# Feminine forms: stems that end in 'o' otherwise, and words that only lose their 'a'.
STEMS_WITH_O = ["engenheir", "arquitet", "estagiari"]
WORDS_WITHOUT_A = ["desenvolvedor", "consultor", "coordenador", "gestor", "administrador", "pesquisador"]


def title_key(folded: Column) -> Column:
    """An accent-folded title without differences of case, white space and gender form."""

    def whole(words: list[str]) -> str:
        return rf"(?<![\p{{L}}\p{{N}}])({'|'.join(words)})a(?![\p{{L}}\p{{N}}])"

    key = F.regexp_replace(F.lower(folded), r"\([ao]\)", "")
    key = F.regexp_replace(key, whole(STEMS_WITH_O), "$1o")
    key = F.regexp_replace(key, whole(WORDS_WITHOUT_A), "$1")
    return T.strip_unicode(F.regexp_replace(key, r"(?U)\s+", " "))


def role_keys(spark: SparkSession, roles: list[str] = ROLES) -> list[str]:
    """The role phrases under the same rules, so that phrases and titles meet."""
    phrases = spark.createDataFrame([(role,) for role in roles], "role string")
    return sorted({key for (key,) in phrases.select(title_key(T.fold_accents("role"))).collect()})


def with_title_key(df: DataFrame, roles: list[str] = ROLES) -> DataFrame:
    """Rows whose title names a role in any spelling, with ``title_key``; nome_vaga must be accent-folded."""
    return df.withColumn("title_key", title_key(F.col("nome_vaga"))).filter(
        role_match("title_key", role_keys(df.sparkSession, roles))
    )


def title_demand(df: DataFrame) -> DataFrame:
    """Per title key: postings, and how many exact titles it joins.

    Counting per exact title first spreads a title that most postings share.
    """
    exact = df.groupBy("title_key", "nome_vaga").agg(F.count("*").alias("n"))
    return exact.groupBy("title_key").agg(F.sum("n").alias("postings"), F.count("*").alias("exact_titles"))


def title_pay(df: DataFrame) -> DataFrame:
    """Per title key: postings, those that tell their pay, and the mean of it; faixa_salario must be accent-folded."""
    return (
        df.select("title_key", pay_range(F.col("faixa_salario")).getField("salario").alias("salario"))
        .groupBy("title_key")
        .agg(
            F.count("*").alias("postings"),
            F.count("salario").alias("with_salary"),
            F.avg("salario").alias("media_salarial"),
        )
    )
