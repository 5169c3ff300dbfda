"""Collocations against counting every phrase. All texts are made up."""

import collections
import random
import re

import pytest

from talentlake.llm import phrases

RANDOM = random.Random(5)
COMMON = ["the", "of", "River", "bank", "new", "york", "times", "ção", "x-y", "a"]


def made_text():
    words = []
    for _ in range(RANDOM.randint(1, 60)):
        words += RANDOM.choice([["New", "York", "Times"], ["river", "bank"], ["as", "soon", "as", "possible"], [RANDOM.choice(COMMON)], [f"rare{RANDOM.randint(0, 5000)}"]])
    return "".join(w + RANDOM.choice([" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]) for w in words)


TEXTS = [None, "", " ", ".", "...", "word", "the " * 3000, "no-break\u00a0space " * 50]
ROWS = [(i, t, None, 1) for i, t in enumerate(TEXTS)]
ROWS += [(100 + i, made_text(), ("en", "pt", None)[i % 3], 2) for i in range(400)]
ROWS += [(7000 + i, "one copy of a text that everyone has", "en", 3) for i in range(80)]
ROWS += [(None, "no id at all", "en", None), ROWS[-1], ROWS[-1]]


def plainly(rows, least, absorb, top):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            totals[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(words[i : i + k] for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        common = [p for p in f if len(p) > 1 and f[p] >= least]
        dropped = {
            p[i:j]
            for p in common
            for i in range(len(p))
            for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * f[p] >= absorb * f[p[i:j]]
        }
        scored = []
        for p in set(common) - dropped:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize(("least", "absorb", "top"), [(30, 80, 2000), (3, 50, 10), (1, 100, 500)])
def test_phrases_equal_counting_them_all(spark, monkeypatch, least, absorb, top):
    monkeypatch.setattr("talentlake.llm.blocks.BLOCK_BYTES", 20_000)  # several blocks
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, rank int").repartition(4)
    out = phrases.collocations(docs, min_count=least, absorb_percent=absorb, top=top)
    assert out.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, out.collect())) == plainly(ROWS, least, absorb, top)


def test_no_texts_have_no_phrases(spark):
    for rows in ([], [(1, None, None)]):
        assert phrases.collocations(spark.createDataFrame(rows, "doc_id long, text string, lang string")).count() == 0
