"""Near copies against brute force, sketches within their bounds, estimates on held-out rows."""

import math
import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from talentlake.operators import  sketches


def words(text):
    if text is None:
        return None
    return frozenset(w for w in regex.split(r"[^\p{L}\p{Nd}]+", text.lower()) if w)


def brute_pairs(rows, threshold=0.8):
    sets = {}
    for i, t in rows:
        w = words(t)
        if w is not None and len(w) >= 5:
            sets[i] = w
    keys = sorted(sets)
    out = {}
    for x, a in enumerate(keys):
        for b in keys[x + 1:]:
            s = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if s >= threshold:
                out[(a, b)] = s
    return out


def brute_groups(ids, pairs):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for i in ids:
        members.setdefault(find(i), []).append(i)
    return {i: (min(m), len(m)) for m in members.values() for i in m}


# Made-up descriptions: a chain a ~ b ~ c where a and c are not similar,
# exact copies, a short text, a null and a unicode variant.
BASE = "um dois tres quatro cinco seis sete oito nove dez onze doze treze catorze quinze"
ROWS = [
    (1, BASE),
    (2, BASE + " dezesseis dezessete"),
    (3, BASE + " dezesseis dezessete dezoito dezenove vinte"),
    (4, BASE),
    (5, BASE.upper()),
    (6, "curto demais"),
    (7, None),
    (8, "Ação rápida; café, pão e manteiga — às 8h!"),
    (9, "acao rapida cafe pao manteiga as 8h extra"),
    (10, "dados " * 50),
]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 50).map(float)), min_size=1, max_size=60))
def test_exact_median_matches_numpy(spark, rows):
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r for r in sketches.exact_median(df, "k", "v").collect()}
    for key in {k for k, _ in rows}:
        vals = np.array([v for k, v in rows if k == key])
        r = got[key]
        assert r.n == len(vals) and r.median == float(np.median(vals))
        assert r.min_v == vals.min() and r.max_v == vals.max()
