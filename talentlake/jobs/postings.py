"""Jobs over the bronze postings table: cleaning rules, silver, gold and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions import text as T
from talentlake.jobs import RUN_DAY
from talentlake.operators import clean, market, metrics, pay, skills, titles
from talentlake.plans.gold import build_gold as gold_plan
from talentlake.plans.gold import with_skills
from talentlake.plans.silver import build_silver as silver_plan
from talentlake.sources.layers import read_layer, write_layer
from talentlake.sources.tables import read_bronze_as_landed, read_bronze_postings
from talentlake.sources.workspace import layer_folder, stored


def silver_rows(spark: SparkSession, folder: str, as_of: str = RUN_DAY, ignore_case: bool = False,
                store: bool = False) -> DataFrame:
    """Silver rows of the bronze table: a lazy plan, or with ``store`` a stored table.

    Store silver when several branches of a plan read it (join-backs,
    shares over all rows, gold), so it is cleaned once.
    """
    silver = silver_plan(read_bronze_as_landed(spark, folder), as_of, ignore_case=ignore_case)
    return stored(spark, silver, "silver-rows") if store else silver


def gold_rows(spark: SparkSession, folder: str, as_of: str = RUN_DAY, **options) -> DataFrame:
    """Gold rows built from stored silver rows of the bronze table."""
    return gold_plan(silver_rows(spark, folder, as_of, store=True), **options)


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as the named layer, replacing the last build, and read it back."""
    path = layer_folder(spark, name)
    write_layer(df, path)
    return read_layer(spark, path)


# ------------------------------------------------------------ single rules

def fold_accents(spark: SparkSession, folder: str) -> DataFrame:
    """Every text column of bronze without accents or compatibility forms."""
    return clean.fold_accents(read_bronze_postings(spark, folder))


def dedupe_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze after folding, rows equal in every column kept once."""
    return clean.dedupe_postings(clean.fold_accents(read_bronze_postings(spark, folder)))


def filter_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Folded bronze rows whose title names a data role (case-sensitive)."""
    return clean.filter_roles(clean.fold_accents(read_bronze_postings(spark, folder)))


def upper_company(spark: SparkSession, folder: str) -> DataFrame:
    bronze = read_bronze_postings(spark, folder)
    return bronze.select("id", T.upper_text("empresa").alias("empresa"))


def normalize_published(spark: SparkSession, folder: str, as_of: str = RUN_DAY) -> DataFrame:
    bronze = read_bronze_postings(spark, folder)
    return bronze.select(
        "id", T.normalize_published(T.fold_accents("data_publicacao"), as_of).alias("data_publicacao")
    )


def normalize_contract(spark: SparkSession, folder: str) -> DataFrame:
    bronze = read_bronze_postings(spark, folder)
    return bronze.select(
        "id", T.normalize_contract(T.fold_accents("modelo_contrato")).alias("modelo_contrato")
    )


def normalize_location(spark: SparkSession, folder: str) -> DataFrame:
    bronze = read_bronze_postings(spark, folder)
    return bronze.select("id", T.normalize_location(T.fold_accents("localizacao")).alias("localizacao"))


def fill_seniority(spark: SparkSession, folder: str) -> DataFrame:
    return clean.fill_seniority(read_bronze_postings(spark, folder).select("id", "nivel_experiencia"))


def fill_benefits(spark: SparkSession, folder: str) -> DataFrame:
    return clean.fill_benefits(read_bronze_postings(spark, folder).select("id", "beneficios"))


# ------------------------------------------------------------ silver and gold

def build_silver(spark: SparkSession, folder: str, as_of: str = RUN_DAY) -> DataFrame:
    """Silver layer written as Parquet (replacing any previous run) and read back."""
    return _written(spark, silver_rows(spark, folder, as_of), "silver")


def build_silver_any_case(spark: SparkSession, folder: str, as_of: str = RUN_DAY) -> DataFrame:
    """Silver whose role filter ignores case, written and read back."""
    return _written(spark, silver_rows(spark, folder, as_of, ignore_case=True), "silver-any-case")


def build_gold(spark: SparkSession, folder: str, as_of: str = RUN_DAY) -> DataFrame:
    """Gold layer written as Parquet and read back."""
    return _written(spark, gold_rows(spark, folder, as_of), "gold")


def gold_substring_skills(spark: SparkSession, folder: str, as_of: str = RUN_DAY) -> DataFrame:
    return _written(spark, gold_rows(spark, folder, as_of, skill_match="substring"), "gold-substring")


def gold_skilled_only(spark: SparkSession, folder: str, as_of: str = RUN_DAY) -> DataFrame:
    return _written(spark, gold_rows(spark, folder, as_of, require_skill=True), "gold-skilled")


# ------------------------------------------------------------ measures

def classify_work_mode(spark: SparkSession, folder: str) -> DataFrame:
    silver = silver_rows(spark, folder)
    return silver.select("id", T.classify_work_mode("localizacao").alias("modalidade_trabalho"))


def share_by_work_mode(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.share_by_work_mode(silver_rows(spark, folder))


def count_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.count_by_location(silver_rows(spark, folder))


def count_by_contract(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.count_by_contract(silver_rows(spark, folder))


def count_by_seniority(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.count_by_seniority(silver_rows(spark, folder))


def count_by_title(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.count_by_title(silver_rows(spark, folder))


def avg_salary_by_title(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.avg_salary_by_title(silver_rows(spark, folder))


def with_avg_salary(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.with_avg_salary(silver_rows(spark, folder, store=True))


def with_location_count(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.with_location_count(silver_rows(spark, folder, store=True))


def with_contract_count(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.with_contract_count(silver_rows(spark, folder, store=True))


def with_seniority_count(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.with_seniority_count(silver_rows(spark, folder, store=True))


def with_title_demand(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.with_title_demand(silver_rows(spark, folder, store=True))


def with_work_mode_share(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.with_work_mode_share(silver_rows(spark, folder, store=True))


# ------------------------------------------------------------ skills

def explode_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return skills.explode_tokens(read_bronze_postings(spark, folder))


def filter_skill_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return skills.filter_skill_tokens(skills.explode_tokens(read_bronze_postings(spark, folder)))


def match_skills_substring(spark: SparkSession, folder: str) -> DataFrame:
    return skills.match_skills_substring(read_bronze_postings(spark, folder))


def skills_by_description(spark: SparkSession, folder: str) -> DataFrame:
    return skills.skills_by_description(silver_rows(spark, folder))


def count_by_skill(spark: SparkSession, folder: str) -> DataFrame:
    return skills.count_by_skill(gold_rows(spark, folder))


def skill_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return skills.skill_pairs(gold_rows(spark, folder))


def top_skills_by_title(spark: SparkSession, folder: str) -> DataFrame:
    return skills.top_skills_by_title(gold_rows(spark, folder))


def title_market_profile(spark: SparkSession, folder: str) -> DataFrame:
    return skills.title_market_profile(gold_rows(spark, folder))


# ------------------------------------------------------------ other reports

def top_companies(spark: SparkSession, folder: str) -> DataFrame:
    return market.top_companies(silver_rows(spark, folder, store=True))


def seniority_by_work_mode(spark: SparkSession, folder: str) -> DataFrame:
    return market.seniority_by_work_mode(gold_rows(spark, folder))


def benefit_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return market.benefit_frequency(silver_rows(spark, folder, store=True))


def posting_age_days(spark: SparkSession, folder: str, as_of: str = RUN_DAY) -> DataFrame:
    return market.posting_age_days(silver_rows(spark, folder, as_of), as_of)


def postings_by_publication_week(spark: SparkSession, folder: str, as_of: str = RUN_DAY) -> DataFrame:
    return market.postings_by_publication_week(posting_age_days(spark, folder, as_of))


def salary_by_work_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Pay by work mode and seniority: counts, mean and exact median salary."""
    return market.salary_by_work_mode(silver_rows(spark, folder, store=True))


def skills_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Demand for each skill over time: mentions per publication week."""
    return market.skills_by_week(gold_rows(spark, folder))


def numeric_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest, largest and middle amount of each posting's salary text."""
    texts = read_bronze_postings(spark, folder).select("id", "faixa_salario").dropDuplicates(["id"])
    folded = texts.select("id", T.fold_accents("faixa_salario").alias("folded"))
    return folded.select("id", pay.pay_range(F.col("folded")).alias("pay")).select("id", "pay.*")


def title_normalized_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Demand per job title, spellings and gender forms joined."""
    folded = clean.fold_accents(read_bronze_postings(spark, folder))
    return titles.title_demand(clean.dedupe_postings(titles.with_title_key(folded)))


def unrecognized_values(spark: SparkSession, folder: str) -> DataFrame:
    """Date and contract texts to extend the cleaning rules by."""
    columns = silver_rows(spark, folder).select("data_publicacao", "modelo_contrato")
    return market.unrecognized_values(stored(spark, columns, "dates-and-contracts"))


def skill_salary_premium(spark: SparkSession, folder: str) -> DataFrame:
    """How much more postings naming a skill pay than others of the same title and seniority."""
    return pay.skill_premium(with_skills(silver_rows(spark, folder)))


def skill_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Words and phrases that mark data postings, to extend the skill vocabulary by."""
    bronze = read_bronze_as_landed(spark, folder).select("id", "nome_vaga", "descricao_vaga").dropDuplicates(["id"])
    folded = clean.fold_accents(bronze.dropna(subset=["nome_vaga", "descricao_vaga"]))
    marked = folded.select(clean.role_match("nome_vaga", ignore_case=True).alias("data"), F.lower("descricao_vaga").alias("text"))
    return skills.telling_phrases(stored(spark, marked, "folded-descriptions"))
