"""Silver: bronze postings cleaned.

Rules, in their logical order: fold accents in every text column, drop rows
equal in every column, keep data roles, upper-case the company, normalize
publication date, contract and location, and fill the seniority and benefit
defaults.

The plan runs the role filter before the other folding and the
de-duplication. That gives the same rows, because duplicates share their
folded title, and it means the Python folding and the de-duplication
shuffle only see data roles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.functions import text as T
from talentlake.operators import clean
from talentlake.vocab import DEFAULT_BENEFITS, DEFAULT_SENIORITY, ROLES


def normalize(
    distinct: DataFrame,
    as_of,
    seniority_default: str = DEFAULT_SENIORITY,
    benefits_default: str = DEFAULT_BENEFITS,
) -> DataFrame:
    """The rules after de-duplication, row by row, so that batches and streams share them."""
    return (
        distinct.withColumn("empresa", T.upper_text("empresa"))
        .withColumn("data_publicacao", T.normalize_published("data_publicacao", as_of))
        .withColumn("modelo_contrato", T.normalize_contract("modelo_contrato"))
        .fillna({"nivel_experiencia": seniority_default})
        .withColumn("localizacao", T.normalize_location("localizacao"))
        .fillna({"beneficios": benefits_default})
    )


def build_silver(
    bronze: DataFrame,
    as_of,
    roles=ROLES,
    ignore_case: bool = False,
    seniority_default: str = DEFAULT_SENIORITY,
    benefits_default: str = DEFAULT_BENEFITS,
) -> DataFrame:
    """Clean bronze rows (read as landed, '' as null) into silver rows.

    ``as_of`` is the run day that relative dates count back from: a date,
    a 'yyyy-MM-dd' text, or a date Column such as each page's crawl day.
    Columns keep their order; extra columns pass through unchanged.
    """
    columns = bronze.columns
    text_cols = clean.string_columns(bronze)
    titled = bronze.withColumn("nome_vaga", T.fold_accents("nome_vaga"))
    roles_only = clean.filter_roles(titled, roles, ignore_case)
    folded = clean.fold_accents(roles_only, [c for c in text_cols if c != "nome_vaga"])
    cleaned = normalize(folded.dropDuplicates(), as_of, seniority_default, benefits_default)
    return cleaned.select(*[F.col(c) for c in columns])
