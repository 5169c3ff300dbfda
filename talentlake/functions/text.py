"""Text rules for Portuguese posting fields.

Everything here is a native Spark expression, kept inside whole-stage code
generation, except accent folding: Spark has no Unicode normalization
function, so folding is an Arrow UDF.

Java regular expressions are ASCII-only by default; the rules use ``(?U)``
so that white space, digits and word boundaries are Unicode-aware.
"""

from __future__ import annotations

import sys
import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from talentlake.session import prepare_workers
from talentlake.vocab import (
    CONTRACT_CLT,
    CONTRACT_INTERNSHIP,
    CONTRACT_PJ,
    PUBLISHED_FORMAT,
    REMOTE_LOCATION,
    WORK_MODE_HYBRID,
    WORK_MODE_ON_SITE,
    WORK_MODE_REMOTE,
)

# ---------------------------------------------------------------- accents

# Every code point with a non-zero canonical combining class, mapped to
# nothing; built from the Unicode database rather than listed.
_DROP_COMBINING = {
    cp: None for cp in range(sys.maxunicode + 1) if unicodedata.combining(chr(cp))
}


def _code_point_ranges(points):
    ranges, start, prev = [], None, None
    for cp in sorted(points):
        if start is None:
            start = prev = cp
        elif cp == prev + 1:
            prev = cp
        else:
            ranges.append((start, prev))
            start = prev = cp
    if start is not None:
        ranges.append((start, prev))
    return ranges


# The same code points as one RE2 character class, for vectorized removal.
COMBINING_CLASS = "[" + "".join(
    f"\\x{{{a:x}}}-\\x{{{b:x}}}" if a != b else f"\\x{{{a:x}}}" for a, b in _code_point_ranges(_DROP_COMBINING)
) + "]"


def fold_array(texts: pa.Array) -> pa.Array:
    """NFKD forms without combining characters, made by Arrow's C++ kernels; null and '' pass."""
    return pc.replace_substring_regex(pc.utf8_normalize(texts, "NFKD"), pattern=COMBINING_CLASS, replacement="")


@F.arrow_udf(StringType())
def _fold_arrow(texts: pa.Array) -> pa.Array:
    return fold_array(texts)


def fold_accents(c) -> Column:
    """Unicode NFKD, then drop every character of non-zero combining class.

    Runs as an Arrow UDF: batches of strings are normalized and cleaned by
    Arrow compute kernels without turning values into Python objects.
    """
    prepare_workers()
    return _fold_arrow(F.col(c) if isinstance(c, str) else c)


# ---------------------------------------------------------------- white space

# Characters Python's str.strip() removes: Unicode white space plus the
# four information separators.
_WS = r"[\s\x{1c}-\x{1f}]"


def strip_unicode(c: Column) -> Column:
    """Strip Unicode white space at both ends (Spark's trim removes only spaces)."""
    return F.regexp_replace(c, rf"(?U)^{_WS}+|{_WS}+\z", "")


def match_key(c) -> Column:
    """Accent-folded, lower-cased, white-space runs made one space, trimmed: equal for texts that agree."""
    return strip_unicode(F.regexp_replace(F.lower(fold_accents(c)), r"(?U)\s+", " "))


def _blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


# ---------------------------------------------------------------- company

def upper_text(c) -> Column:
    """Upper case with full Unicode mapping ('ß' gives 'SS'); null stays null."""
    return F.upper(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"))


# ---------------------------------------------------------------- dates

def normalize_published(c, as_of) -> Column:
    """Free-text publication date to ``dd/MM/yyyy`` text relative to ``as_of``.

    The first rule that applies wins:
      1. null or '' gives null;
      2. every 'publicada', white space, 'em', white space is deleted (any case);
      3. text starting with dddd-dd-dd must be a whole valid ISO date, else null;
      4. text containing 'ha' anywhere (any case): as_of minus its first digit
         run in days; no digits gives null;
      5. 'ontem' gives as_of minus one day, then 'hoje' gives as_of;
      6. otherwise the text left by step 2.
    Results before year 1 are null. ``as_of`` is a date, a 'yyyy-MM-dd'
    string or a date Column (for example the crawl day of each page).
    """
    text = F.col(c) if isinstance(c, str) else c
    day = as_of if isinstance(as_of, Column) else F.lit(str(as_of)).cast("date")
    rest = F.regexp_replace(text, r"(?iuU)publicada\s*em\s*", "")
    lowered = F.lower(rest)
    iso = F.try_to_date(rest, "yyyy-MM-dd")
    digits = F.regexp_extract(rest, r"(?U)(\d+)", 1)
    days_back = F.when(digits != "", digits.try_cast("bigint"))
    span = F.datediff(day, F.lit("0001-01-01").cast("date")).cast("bigint")
    days_ago = F.when(
        days_back.isNotNull() & (days_back <= span),
        F.date_format(F.date_sub(day, days_back.cast("int")), PUBLISHED_FORMAT),
    )
    return (
        F.when(_blank(text), F.lit(None).cast("string"))
        .when(rest.rlike(r"(?U)^\d{4}-\d{2}-\d{2}"), F.when(iso >= F.lit("0001-01-01").cast("date"), F.date_format(iso, PUBLISHED_FORMAT)))
        .when(lowered.contains("ha"), days_ago)
        .when(lowered.contains("ontem"), F.date_format(F.date_sub(day, 1), PUBLISHED_FORMAT))
        .when(lowered.contains("hoje"), F.date_format(day, PUBLISHED_FORMAT))
        .otherwise(rest)
    )


def parse_published(c) -> Column:
    """A normalized ``dd/MM/yyyy`` text as a date; null unless the whole text is one."""
    text = F.col(c) if isinstance(c, str) else c
    return F.when(
        text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(text, PUBLISHED_FORMAT)
    )


# ---------------------------------------------------------------- contracts

def normalize_contract(c) -> Column:
    """Contract text to CLT, PJ or ESTÁGIO; other texts lower-cased.

    Null and '' pass through. The lower-cased text is searched in order for
    'clt' or 'profissional', then 'pessoa juridica' or 'pj', then 'estagio'.
    """
    text = F.col(c) if isinstance(c, str) else c
    low = F.lower(text)
    return (
        F.when(_blank(text), text)
        .when(low.contains("clt") | low.contains("profissional"), F.lit(CONTRACT_CLT))
        .when(low.contains("pessoa juridica") | low.contains("pj"), F.lit(CONTRACT_PJ))
        .when(low.contains("estagio"), F.lit(CONTRACT_INTERNSHIP))
        .otherwise(low)
    )


# ---------------------------------------------------------------- locations

def normalize_location(c) -> Column:
    """Clean location text; weekly-hours text means remote work.

    Null and '' pass through. Otherwise, stripping white space after each of
    steps 1-3: (1) delete a final word of two ASCII capitals; (2) keep the
    text before the first comma; (3) delete every hh:mm time and the
    '- hh:mm' ranges after it; (4) digits followed by 'h' give
    '100% Home Office'.
    """
    text = F.col(c) if isinstance(c, str) else c
    step1 = strip_unicode(F.regexp_replace(text, r"(?Ud)\b[A-Z]{2}\b$", ""))
    step2 = strip_unicode(F.substring_index(step1, ",", 1))
    step3 = strip_unicode(
        F.regexp_replace(step2, r"(?U)\d{2}:\d{2}(?:\s*-\s*\d{2}:\d{2})*", "")
    )
    return (
        F.when(_blank(text), text)
        .when(step3.rlike(r"(?U)\d+h"), F.lit(REMOTE_LOCATION))
        .otherwise(step3)
    )


# ---------------------------------------------------------------- work mode

def classify_work_mode(c, match_unaccented: bool = True) -> Column:
    """'Home Office', 'Híbrido' or 'Presencial' from a location text.

    The lower-cased text is searched for 'home office', then 'híbrido'
    (and, with ``match_unaccented``, the folded 'hibrido'); anything else,
    null included, is on-site.
    """
    text = F.col(c) if isinstance(c, str) else c
    low = F.lower(text)
    hybrid = low.contains("híbrido")
    if match_unaccented:
        hybrid = hybrid | low.contains("hibrido")
    return (
        F.when(low.contains("home office"), F.lit(WORK_MODE_REMOTE))
        .when(hybrid, F.lit(WORK_MODE_HYBRID))
        .otherwise(F.lit(WORK_MODE_ON_SITE))
    )
