"""Skill detection in descriptions, as array expressions (no shuffle, no UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from talentlake.vocab import SKILLS

# Separator of description tokens: runs of ASCII white space (Java's \s).
TOKEN_SEPARATOR = r"\s+"


def description_tokens(c) -> Column:
    """Pieces of the text split on runs of ASCII white space; null gives null.

    A leading run gives an empty first piece and a trailing run an empty last
    piece; '' gives one empty piece.
    """
    text = F.col(c) if isinstance(c, str) else c
    return F.when(text == "", F.array(F.lit(""))).otherwise(F.split(text, TOKEN_SEPARATOR, -1))


def skill_tokens(c, skills=SKILLS) -> Column:
    """Tokens equal to a skill name, in text order with repeats; [] if none or null."""
    text = F.col(c) if isinstance(c, str) else c
    wanted = F.array(*[F.lit(s) for s in skills])
    tokens = description_tokens(F.coalesce(text, F.lit("")))
    return F.filter(tokens, lambda t: F.array_contains(wanted, t))


def skills_by_substring(c, skills=SKILLS) -> Column:
    """Skills whose lower-cased name occurs in the lower-cased text.

    Each skill at most once, in vocabulary order; [] when none or null.
    """
    text = F.lower(F.col(c) if isinstance(c, str) else c)
    vocabulary = F.array(*[F.lit(s) for s in skills])
    return F.filter(vocabulary, lambda s: F.coalesce(text.contains(F.lower(s)), F.lit(False)))
