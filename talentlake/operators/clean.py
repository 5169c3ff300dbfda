"""Cleaning operators of the silver layer, each a DataFrame -> DataFrame step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from talentlake.functions import text as T
from talentlake.vocab import DEFAULT_BENEFITS, DEFAULT_SENIORITY, ROLES


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def fold_accents(df: DataFrame, cols=None) -> DataFrame:
    """Fold accents in every string column (or in ``cols``), in one projection."""
    targets = set(string_columns(df) if cols is None else cols)
    return df.select(
        *[T.fold_accents(c).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def dedupe_postings(df: DataFrame, subset=None, order_by: str = "id") -> DataFrame:
    """Drop rows that repeat another row.

    By default rows equal in every column (null equal to null) count once.
    With ``subset``, one row per distinct value of those columns survives:
    the one with the lowest ``order_by`` (nulls last). ``min_by`` aggregates
    partially on every task, so a hot key sends one candidate per task to
    the shuffle instead of all its rows.
    """
    if subset is None:
        return df.dropDuplicates()
    rank = F.struct(F.col(order_by).isNull().alias("__null"), F.col(order_by).alias("__v"))
    best = df.groupBy(*subset).agg(F.min_by(F.struct(*[F.col(c) for c in df.columns]), rank).alias("__row"))
    return best.select(*[F.col(f"__row.{c}").alias(c) for c in df.columns])


def role_pattern(roles=ROLES) -> str:
    """One Java regular expression matching any phrase as a literal substring."""
    return "|".join(r"\Q" + r.replace(r"\E", r"\E\\E\Q") + r"\E" for r in roles)


def role_match(c, roles=ROLES, ignore_case: bool = False):
    pattern = role_pattern(roles)
    if ignore_case:
        pattern = "(?iu)(?:" + pattern + ")"
    return F.coalesce(F.col(c).rlike(pattern), F.lit(False))


def filter_roles(df: DataFrame, roles=ROLES, ignore_case: bool = False, col: str = "nome_vaga") -> DataFrame:
    """Keep rows whose title contains one of the role phrases; null titles go."""
    return df.filter(role_match(col, roles, ignore_case))


def upper_company(df: DataFrame, col: str = "empresa") -> DataFrame:
    return df.withColumn(col, T.upper_text(col))


def normalize_published(df: DataFrame, as_of, col: str = "data_publicacao") -> DataFrame:
    return df.withColumn(col, T.normalize_published(col, as_of))


def normalize_contract(df: DataFrame, col: str = "modelo_contrato") -> DataFrame:
    return df.withColumn(col, T.normalize_contract(col))


def normalize_location(df: DataFrame, col: str = "localizacao") -> DataFrame:
    return df.withColumn(col, T.normalize_location(col))


def fill_seniority(df: DataFrame, default: str = DEFAULT_SENIORITY) -> DataFrame:
    """Null seniority becomes ``default``; '' stays."""
    return df.fillna({"nivel_experiencia": default})


def fill_benefits(df: DataFrame, default: str = DEFAULT_BENEFITS) -> DataFrame:
    """Null benefits become ``default``; '' stays."""
    return df.fillna({"beneficios": default})


def classify_work_mode(df: DataFrame, match_unaccented: bool = True, col: str = "localizacao") -> DataFrame:
    return df.withColumn("modalidade_trabalho", T.classify_work_mode(col, match_unaccented))
