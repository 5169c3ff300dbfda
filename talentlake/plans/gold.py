"""Gold: silver postings enriched with skills and market measures.

One row per silver row: its columns, then the skill tokens of its
description, the mean salary of its title (when silver has salario), the
number of postings sharing its location, contract, seniority and title,
its work mode, and the share of all postings in that mode.

Skills are an array filter on each row, so finding them needs no shuffle.
Each measure is one aggregate joined back by key (see operators.metrics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.functions import skills as S
from talentlake.functions import text as T
from talentlake.operators import metrics as M
from talentlake.vocab import SKILLS

SKILL_MATCHES = ("token", "substring")


def with_skills(df: DataFrame, skill_match: str = "token", skills=SKILLS) -> DataFrame:
    if skill_match == "token":
        found = S.skill_tokens("descricao_vaga", skills)
    elif skill_match == "substring":
        found = S.skills_by_substring("descricao_vaga", skills)
    else:
        raise ValueError(f"skill_match must be one of {SKILL_MATCHES}, not {skill_match!r}")
    return df.withColumn("principais_habilidades", found)


def build_gold(
    silver: DataFrame,
    skill_match: str = "token",
    require_skill: bool = False,
    match_unaccented: bool = True,
    skills=SKILLS,
) -> DataFrame:
    """Enrich silver rows.

    ``skill_match='token'`` keeps description tokens equal to a skill, in
    text order with repeats; ``'substring'`` lists skills found anywhere,
    ignoring case, once each. ``require_skill=True`` drops rows without a
    skill before any measure is computed, so every count, mean and share is
    over the remaining rows.
    """
    base = with_skills(silver, skill_match, skills)
    if require_skill:
        base = base.filter(F.size("principais_habilidades") > 0)
    has_salary = "salario" in base.columns

    title = base.groupBy("nome_vaga").agg(
        *([F.avg("salario").alias("media_salarial")] if has_salary else []),
        F.count(F.lit(1)).alias("quantidade_vagas_por_cargo"),
    )
    location = M.count_by_location(base)
    contract = M.count_by_contract(base)
    seniority = M.count_by_seniority(base)
    shares = M.share_by_work_mode(base, match_unaccented)

    out = M.attach(base, title, "nome_vaga")
    out = M.attach(out, location, "localizacao")
    out = M.attach(out, contract, "modelo_contrato")
    out = M.attach(out, seniority, "nivel_experiencia")
    out = out.withColumn("modalidade_trabalho", T.classify_work_mode("localizacao", match_unaccented))
    out = M.attach(out, shares, "modalidade_trabalho", broadcast=True)

    ordered = list(silver.columns) + ["principais_habilidades"]
    if has_salary:
        ordered.append("media_salarial")
    ordered += [
        "quantidade_vagas_por_localizacao",
        "quantidade_por_contrato",
        "quantidade_por_nivel_experiencia",
        "modalidade_trabalho",
        "percentual_vagas",
        "quantidade_vagas_por_cargo",
    ]
    return out.select(*ordered)
