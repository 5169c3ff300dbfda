"""Skill reports over postings and gold rows.

Per-row work is array expressions; reports aggregate (skill) or
(title, skill) keys with partial aggregation, so one hot title or skill
does not land in one task unaggregated. Per-title rankings window over at
most one row per skill of the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions import skills as S
from talentlake.vocab import SKILLS


def explode_tokens(df: DataFrame, col: str = "descricao_vaga", key: str = "id") -> DataFrame:
    """One row per white-space-separated token: key, pos (0-based), token."""
    return df.select(key, F.posexplode(S.description_tokens(col)).alias("pos", "token"))


def filter_skill_tokens(tokens: DataFrame, skills=SKILLS, col: str = "token") -> DataFrame:
    """Keep tokens exactly equal to a skill name (case and punctuation count)."""
    return tokens.filter(F.col(col).isin(list(skills)))


def match_skills_substring(df: DataFrame, skills=SKILLS, key: str = "id") -> DataFrame:
    """Per row: the skills found as case-insensitive substrings, in vocabulary order."""
    return df.select(key, S.skills_by_substring("descricao_vaga", skills).alias("skills"))


def skills_by_description(df: DataFrame, skills=SKILLS) -> DataFrame:
    """All skill tokens of all rows sharing one description text, sorted.

    Descriptions without a token give no row. Rows of one text have the same tokens,
    so rows are only counted per text, and each text is held once, not once per token.
    """
    counted = df.groupBy("descricao_vaga").agg(F.count("*").cast("int").alias("n"))
    tokens = S.skill_tokens("descricao_vaga", skills)
    return counted.select(
        "descricao_vaga", F.sort_array(F.flatten(F.array_repeat(tokens, F.col("n")))).alias("skills")
    ).filter(F.size("skills") > 0)


def _row_skill_sets(gold: DataFrame, *keep: str) -> DataFrame:
    return gold.select(*keep, F.explode(F.array_distinct("principais_habilidades")).alias("skill"))


def count_by_skill(gold: DataFrame) -> DataFrame:
    """Per skill: rows naming it at least once, and total mentions."""
    per_row = gold.select(
        F.explode(F.array_distinct("principais_habilidades")).alias("skill"),
        F.col("principais_habilidades").alias("all"),
    ).select(
        "skill", F.size(F.filter("all", lambda x: x == F.col("skill"))).alias("m")
    )
    return per_row.groupBy("skill").agg(
        F.count(F.lit(1)).alias("postings"), F.sum("m").cast("bigint").alias("mentions")
    )


def skill_pairs(gold: DataFrame) -> DataFrame:
    """Rows holding both skills, for each unordered pair of different skills.

    A row has at most one entry per vocabulary skill, so its pairs are
    bounded by the vocabulary, not by the data.
    """
    sets = gold.select(F.array_sort(F.array_distinct("principais_habilidades")).alias("s"))
    pairs = sets.select(
        F.explode(
            F.flatten(
                F.transform(
                    "s",
                    lambda a, i: F.transform(
                        F.slice("s", i + 2, F.greatest(F.size("s") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b")),
                    ),
                )
            )
        ).alias("p")
    ).select("p.skill_a", "p.skill_b")
    return pairs.groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("postings"))


def title_skill_counts(gold: DataFrame) -> DataFrame:
    return _row_skill_sets(gold, "nome_vaga").groupBy("nome_vaga", "skill").agg(
        F.count(F.lit(1)).alias("postings")
    )


def top_skills_by_title(gold: DataFrame, k: int = 5) -> DataFrame:
    """Per title the ``k`` skills named by most of its rows, ties by skill."""
    w = Window.partitionBy("nome_vaga").orderBy(F.desc("postings"), F.asc("skill"))
    return (
        title_skill_counts(gold)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("nome_vaga", "rank", "skill", "postings")
    )


def title_market_profile(gold: DataFrame) -> DataFrame:
    """Per title: demand, remote share, mean salary and the most common skill."""
    has_salary = "salario" in gold.columns
    base = gold.groupBy("nome_vaga").agg(
        F.count(F.lit(1)).alias("postings"),
        F.avg((F.col("modalidade_trabalho") == "Home Office").cast("double")).alias("remote_share"),
        (F.avg("salario") if has_salary else F.lit(None).cast("double")).alias("media_salarial"),
    )
    top = title_skill_counts(gold).groupBy("nome_vaga").agg(
        F.min_by("skill", F.struct(-F.col("postings"), F.col("skill"))).alias("top_skill")
    )
    top = top.withColumnRenamed("nome_vaga", "__title")
    return base.join(top, base["nome_vaga"].eqNullSafe(top["__title"]), "left").select(
        "nome_vaga", "postings", "remote_share", "media_salarial", "top_skill"
    )


def telling_phrases(postings: DataFrame, min_percent: int = 1, skills=SKILLS) -> DataFrame:
    """Phrases of one to three words that data postings hold more often than others do.

    ``postings`` are rows of (data, text): whether it is a data posting, and its accent-folded,
    lower-cased description. A phrase's words have only white space between them. It counts once
    per posting, and at least ``min_percent`` of the data postings hold it. ``lift`` compares its share
    of data postings with its share of the others; ``known`` tells whether it spells one of ``skills``.
    """
    sizes = {r.data: r["count"] for r in postings.groupBy("data").count().collect()}
    ours, others = sizes.get(True, 0), sizes.get(False, 0)
    # Lists of words between punctuation marks, then every phrase of each.
    pieces = r"""transform(split(text, '(?U)[^\\p{L}\\p{Nd}\\s]+'), p -> filter(split(p, '(?U)\\s+'), w -> w <> ''))"""
    # A phrase that would run past the end of its list is null.
    phrases = f"""array_distinct(flatten(transform({pieces}, w -> concat(
        w,
        transform(w, (x, i) -> concat(x, ' ', get(w, i + 1))),
        transform(w, (x, i) -> concat(x, ' ', get(w, i + 1), ' ', get(w, i + 2)))))))"""
    counts = (
        postings.select("data", F.explode(F.expr(phrases)).alias("phrase"))
        .filter(F.col("phrase").isNotNull())
        .groupBy("phrase")
        .agg(F.count_if("data").alias("data_postings"), F.count_if(~F.col("data")).alias("other_postings"))
        .filter(F.col("data_postings") * 100 >= ours * min_percent)
    )
    share, other = F.col("data_postings") / F.lit(max(ours, 1)), F.col("other_postings") / F.lit(max(others, 1))
    return counts.filter((F.col("data_postings") > 0) & (share > other)).select(
        "phrase",
        "data_postings",
        "other_postings",
        F.try_divide(share, other).alias("lift"),
        F.replace("phrase", F.lit(" "), F.lit("")).isin([s.lower() for s in skills]).alias("known"),
    )
