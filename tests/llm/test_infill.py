"""Fill-in-the-middle against a plain rearrangement, character by character. All texts are made up."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from talentlake.llm import infill

TEXTS = [
    None, "", "one", "two words", "Ça va très bien, non?\n\tOui: 10%!", "日本語 text — mixed", "a <P> mark", "<S", "<M>",
    "x" * 3000, "no letters: 1234567890 " * 40, "ab1cd " * 5000, "é" * 70 + "\U0001f600",
]
ROWS = [(i, t, "old", 7) for i, t in enumerate(TEXTS * 12)] + [(None, "no id here", None, None), (4, TEXTS[4], "old", 7)]


def plainly(doc_id, text, seed=1, plain=10, spm=20):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 100 - plain:
        return text, "plain", len(units), None, None
    i, j = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    a, b, c = "".join(units[:i]), "".join(units[i:j]), "".join(units[j:])
    form = "spm" if h4 % 100 < spm else "psm"
    return (f"<S>{c}<P>{a}<M>{b}" if form == "spm" else f"<P>{a}<S>{c}<M>{b}"), form, len(units), len(a), len(b)


@pytest.mark.parametrize("settings", [{}, {"seed": 5, "plain_percent": 0, "suffix_first_percent": 50}])
def test_texts_are_cut_where_a_plain_version_cuts_them(spark, settings):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, form string, units int").repartition(3)
    out = infill.fill_in_middle(docs, **settings)
    assert out.columns == ["doc_id", "text", "infill", "form", "units", "prefix_chars", "middle_chars"]
    rows = out.withColumn("again", infill.restored()).collect()
    assert len(rows) == len(ROWS) and {r.form for r in rows} == {"plain", "psm", "spm"}
    named = dict(zip(("seed", "plain", "spm"), settings.values(), strict=False))
    for r in rows:
        assert tuple(r)[2:7] == plainly(r.doc_id, r.text, **named)
        assert r.again == (r.text or "")


def test_an_empty_table_stays_empty(spark):
    assert infill.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_ranks_and_cuts_equal_counting():
    values = np.random.default_rng(2).integers(0, 4, 1000).astype(np.uint8)
    known, at = infill.WaveletMatrix(values, 2), np.arange(1001)
    for value in range(4):
        assert (known.rank(value, at) == np.concatenate([[0], np.cumsum(values == value)])).all()
    starts, ends = np.array([0, 300, 300]), np.array([300, 300, 1000])
    cuts = known.cut((1, 2), np.array([5, 0, 10_000]), starts, ends)
    assert cuts[1:].tolist() == [300, 1000] and np.isin(values[: cuts[0] + 1], (1, 2)).sum() == 6
