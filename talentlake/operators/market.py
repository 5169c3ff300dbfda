"""Further market reports over silver and gold rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions import text as T
from talentlake.sources.workspace import stored
from talentlake.vocab import CONTRACT_CLT, CONTRACT_INTERNSHIP, CONTRACT_PJ, DEFAULT_BENEFITS


def _row_total(df: DataFrame):
    """The row count of ``df`` as a scalar subquery column."""
    return df.agg(F.count(F.lit(1))).scalar()


def top_companies(silver: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` companies with most rows, ties by name; share over all rows.

    Ranking is a top-k (each partition keeps its best ``k``), not a full
    sort; null companies count only in the denominator.
    """
    counts = (
        silver.filter(F.col("empresa").isNotNull())
        .groupBy("empresa")
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    top = counts.orderBy(F.desc("postings"), F.asc("empresa")).limit(k)
    ranked = top.select(
        # at most k rows reach this window
        F.row_number().over(Window.orderBy(F.desc("postings"), F.asc("empresa"))).alias("rank"),
        "empresa",
        "postings",
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "empresa",
        "postings",
        (F.col("postings") / _row_total(silver)).alias("share"),
    )


def seniority_by_work_mode(gold: DataFrame) -> DataFrame:
    return gold.groupBy("nivel_experiencia", "modalidade_trabalho").agg(
        F.count(F.lit(1)).alias("postings")
    )


def benefit_frequency(silver: DataFrame, default: str = DEFAULT_BENEFITS) -> DataFrame:
    """Rows listing each benefit (split on ', '); the default lists none."""
    pieces = silver.select(
        F.explode(
            F.array_distinct(
                F.filter(
                    F.split(F.when(F.col("beneficios") != F.lit(default), F.col("beneficios")), ", ", -1),
                    lambda p: p != "",
                )
            )
        ).alias("beneficio")
    )
    counts = pieces.groupBy("beneficio").agg(F.count(F.lit(1)).alias("postings"))
    return counts.select("beneficio", "postings", (F.col("postings") / _row_total(silver)).alias("share"))


def posting_age_days(silver: DataFrame, as_of) -> DataFrame:
    """Per row: the normalized publication date and its age in days on ``as_of``."""
    day = F.lit(str(as_of)).cast("date")
    published = T.parse_published("data_publicacao")
    return silver.select(
        "id",
        published.alias("published"),
        F.datediff(day, published).cast("int").alias("age_days"),
    )


def postings_by_publication_week(ages: DataFrame) -> DataFrame:
    """Rows per ISO week (Monday start) of ``published``; null dates form one row."""
    return ages.groupBy(F.date_trunc("week", "published").cast("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("postings")
    )


def salary_by_work_mode(silver: DataFrame) -> DataFrame:
    """Per (work mode, seniority): postings, postings with a salary, mean and exact median salary."""
    from talentlake.operators.sketches import exact_median

    labeled = silver.select(
        T.classify_work_mode("localizacao").alias("modalidade_trabalho"), "nivel_experiencia", "salario"
    ).withColumn("__k", F.struct("modalidade_trabalho", "nivel_experiencia"))
    counts = labeled.groupBy("__k").agg(
        F.count(F.lit(1)).alias("postings"), F.avg("salario").alias("mean_salary")
    )
    medians = exact_median(labeled, "__k", "salario").select("__k", F.col("n").alias("with_salary"), F.col("median").alias("median_salary"))
    joined = counts.join(medians, "__k", "left")
    return joined.select(
        F.col("__k.modalidade_trabalho").alias("modalidade_trabalho"),
        F.col("__k.nivel_experiencia").alias("nivel_experiencia"),
        "postings",
        F.coalesce("with_salary", F.lit(0)).cast("bigint").alias("with_salary"),
        "mean_salary",
        "median_salary",
    )


def skills_by_week(gold: DataFrame) -> DataFrame:
    """Skill mentions and postings naming each skill, per publication week (Monday start).

    Rows without a valid publication date form the week null.
    """
    week = F.date_trunc("week", T.parse_published("data_publicacao")).cast("date")
    per_row = gold.select(
        week.alias("week_start"),
        F.explode(F.array_distinct("principais_habilidades")).alias("skill"),
        F.col("principais_habilidades").alias("all"),
    ).select("week_start", "skill", F.size(F.filter("all", lambda x: x == F.col("skill"))).alias("m"))
    return per_row.groupBy("week_start", "skill").agg(
        F.count(F.lit(1)).alias("postings"), F.sum("m").cast("bigint").alias("mentions")
    )


def unrecognized_values(silver: DataFrame) -> DataFrame:
    """Date and contract texts that the cleaning rules left in no standard form, with their share of all rows."""
    date, contract = F.col("data_publicacao"), F.col("modelo_contrato")
    odd_date = F.when(T.parse_published("data_publicacao").isNull(), date)
    odd_contract = F.when(~contract.isin(CONTRACT_CLT, CONTRACT_PJ, CONTRACT_INTERNSHIP), contract)
    odd = F.array(
        F.struct(F.lit("data_publicacao").alias("field"), odd_date.alias("value")),
        F.struct(F.lit("modelo_contrato").alias("field"), odd_contract.alias("value")),
    )
    counts = silver.select(F.inline(odd)).filter("value IS NOT NULL").groupBy("field", "value").agg(
        F.count("*").alias("postings")
    )
    return counts.select("*", (F.col("postings") / _row_total(silver)).alias("share"))


WEEKLY_FIELDS = ["nome_vaga", "localizacao", "modelo_contrato", "nivel_experiencia", "modalidade_trabalho"]


def weekly_changes(silver: DataFrame) -> DataFrame:
    """Per week, field and value: postings and their share, with those of the calendar week before.

    ``silver`` has a crawl_day and its ``page`` (url, fetched_at, page_id). A url counts
    once a week, as its latest page shows it. Each count is also handed on to the
    next week, so weeks are compared without joining the counts to themselves.
    """
    week = F.trunc("crawl_day", "week").alias("week")  # Monday
    latest = silver.groupBy(week, F.col("page.url").alias("url")).agg(
        F.max_by(F.struct(*WEEKLY_FIELDS), F.struct("page.fetched_at", "page.page_id")).alias("row")
    )
    values = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"row.{c}").alias("value")) for c in WEEKLY_FIELDS])
    counts = latest.select("week", F.inline(values)).groupBy("week", "field", "value").agg(F.count("*").alias("n"))
    counts = stored(silver.sparkSession, counts, "weekly-counts")
    none = F.lit(0).cast("long")
    now_and_next = F.array(
        *[
            F.struct(week.alias("week"), now.alias("postings"), before.alias("previous_postings"))
            for week, now, before in ((F.col("week"), F.col("n"), none), (F.date_add("week", 7), none, F.col("n")))
        ]
    )
    totals = counts.filter(F.col("field") == WEEKLY_FIELDS[0]).groupBy("week").agg(F.sum("n").alias("urls"))
    before = totals.select(F.date_add("week", 7).alias("week"), F.col("urls").alias("urls_before"))
    return (
        counts.select("field", "value", F.inline(now_and_next))
        .groupBy("week", "field", "value")
        .agg(F.sum("postings").alias("postings"), F.sum("previous_postings").alias("previous_postings"))
        .join(totals, "week")
        .join(before, "week", "left")
        .select(
            "week",
            "field",
            "value",
            "postings",
            (F.col("postings") / F.col("urls")).alias("share"),
            F.when(F.col("urls_before").isNotNull(), F.col("previous_postings")).alias("previous_postings"),
            (F.col("previous_postings") / F.col("urls_before")).alias("previous_share"),
        )
    )
