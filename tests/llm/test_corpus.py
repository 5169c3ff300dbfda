"""Corpus operators against brute force, on small rows made up for the tests.

All texts are invented; insults, addresses and numbers are there to be found.
"""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from talentlake.llm import (
    bpe,
    chunk_dedup,
    jobs,
    language_model,
    line_dedup,
    mixing,
    near_dedup,
    passages,
    personal_data,
    toxicity,
    vectors,
)

SPACE = re.compile(r"[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, class string, n_lines int"
RANDOM = random.Random(3)
VOCABULARY = ["".join(RANDOM.choice("abcdefghij") for _ in range(RANDOM.randint(2, 9))) for _ in range(800)]


def prose(n):
    return " ".join(RANDOM.choice(VOCABULARY) for _ in range(n))


def made_rows():
    base = prose(200).split()
    near = []
    for i in range(12):
        words = list(base)
        words[i * 15] = "changed"
        near.append(" ".join(words))
    texts = [None, "", " ", "one", "a  b\tc", "a b c", *near, near[0], "é" * 3000, "x" * 5000, prose(3000)]
    texts += [f"Shared Footer\n{prose(30)}\n  shared footer " for _ in range(11)]
    out = [(i, t, f"s{i % 4}" if i % 7 else None, None, 1) for i, t in enumerate(texts)]
    return out + [(None, "one", None, None, None), out[-1]]


ROWS = made_rows()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_tokens_equal_the_reference_library_and_decode(docs):
    tiktoken = pytest.importorskip("tiktoken")
    with open(jobs.rank_path(), "rb") as f:
        ranks = bpe.ByteBPE(f.read()).ranks
    known = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    out = bpe.decode(bpe.encode(docs, jobs.rank_path()), jobs.rank_path()).collect()
    assert len(out) == len(ROWS)
    for r in out:
        assert r.token_ids == known.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_equal_texts_share_a_group_and_one_row_stays(docs):
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in ROWS:
        groups[sha(SPACE.sub(" ", text or ""))].append(doc_id)
    out = chunk_dedup.equal_text_groups(docs).collect()
    assert len(out) == len(ROWS)
    for r in out:
        ids = groups[r.text_sha256]
        assert (r.keep_id, r.group_size) == (min(i for i in ids if i is not None), len(ids))
    assert sum(r.kept for r in out) == len(groups)
    left = chunk_dedup.drop_equal_texts(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_shared_lines_go_everywhere(docs):
    out = line_dedup.drop_shared_lines(docs, min_docs=10)
    found = {r.doc_id: r for r in out.collect()}
    for doc_id, text, *_ in ROWS:
        if text and "Footer" in text:
            assert found[doc_id].text == text.split("\n")[1] and found[doc_id].n_dropped == 2
        elif doc_id is not None:
            assert found[doc_id].text == (text or "") and found[doc_id].n_dropped == 0


def test_mix_meets_targets_within_a_document(docs):
    out = mixing.repetitions(docs, weights=(5, 2, 1, 4, 3)).toPandas()
    assert len(out) == len(ROWS) and (out.repeats <= 3).all()
    assert np.isclose(out.drop_duplicates("target").target.sum(), out["size"].sum())
    for _, group in out.groupby("target"):
        assert abs((group["size"] * group.repeats).sum() - group.target.iloc[0]) <= group["size"].max()
    mixed = mixing.mix(docs, weights=(5, 2, 1, 4, 3))
    assert mixed.columns == docs.columns and mixed.count() == out.repeats.sum()


def test_targets_stop_at_the_limit_and_the_rest_is_shared(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000)], "source string, size long")
    out = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 3).collect()}
    assert out == {"a": 30, "b": pytest.approx(1980 * 2 / 3), "c": pytest.approx(1980 / 3)}


def test_near_copies_follow_chains(docs):
    def shingles(text):
        w = (text or "").split()
        return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()

    sets = [(i, shingles(t)) for i, t, *_ in ROWS if i is not None]
    label = {i: i for i, _ in sets}
    for i, a in sets:
        for j, b in sets:
            if a == b or len(a & b) >= 0.8 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    out = near_dedup.near_copy_classes(docs).collect()
    assert len(out) == len(ROWS)
    assert all(r.class_id == label[r.doc_id] for r in out if r.doc_id is not None)
    assert near_dedup.drop_near_copies(docs).count() == len(set(label.values()))


def test_signatures_estimate_weighted_similarity():
    elements = np.random.default_rng(0).integers(0, 2**63, 1000, np.uint64)
    both = np.concatenate([elements[:900], elements[100:]])
    weights = np.concatenate([np.full(900, 2.5), np.full(900, 1.25)])
    a, b = near_dedup.signatures(both, weights, np.array([0, 900, 1800]), 4000)
    assert (a == b).mean() == pytest.approx(1000 / 2375, abs=0.04)


def without_repeats(texts):
    """Each (id, text) with the number of bytes removed and what is left, by brute force."""
    first = {}
    for i, b in sorted(texts):
        for p in range(len(b) - 49):
            first.setdefault(b[p : p + 50], i)
    want = collections.Counter()
    for i, b in texts:
        gone = bytearray(len(b))
        for p in range(len(b) - 49):
            if first[b[p : p + 50]] < i:
                gone[p : p + 50] = b"\1" * 50
        want[i, sum(gone), bytes(x for x, g in zip(b, gone, strict=True) if not g)] += 1
    return want


def test_repeated_passages_equal_brute_force(docs):
    want = without_repeats([(i if i is not None else 10**9, (t or "").encode()) for i, t, *_ in ROWS])
    out = passages.drop_repeated_passages(docs).collect()
    assert want == collections.Counter(
        (r.doc_id if r.doc_id is not None else 10**9, r.n_removed, bytes(r.kept)) for r in out
    )


def test_strings_around_a_common_phrase_are_sorted_in_many_groups(monkeypatch):
    monkeypatch.setattr(passages, "CROWD", 500, raising=False)
    parts, phrase = 8, "a phrase that many texts have"
    texts = [(i, f"{prose(12)} {phrase} {prose(12)}") for i in range(300)]
    texts += [(300 + i, f"{prose(5)} {texts[i * 7][1][20:150]} {prose(5)}") for i in range(40)]
    blocks = [
        pa.table({"block": [k] * len(own), "doc_id": [i for i, _ in own], "text": [t for _, t in own]})
        for k in range(4)
        for own in [texts[k::4]]
    ]

    def regrouped(tables, key):
        whole = pa.concat_tables(tables)
        return {k: whole.filter(pc.equal(whole[key], k)) for k in sorted(set(whole[key].to_pylist()))}

    asked = regrouped([passages._ask(parts)(b) for b in blocks], "part")
    answers = regrouped([passages._answer(t) for t in asked.values()], "block")
    sent = regrouped([passages._send(parts)(b, answers[k]) for k, b in enumerate(blocks)], "part")
    found = regrouped([passages._sort(t) for t in sent.values()], "block")
    out = [r for k, b in enumerate(blocks) for r in passages._cut(b, found[k]).to_pylist()]
    want = without_repeats([(i, t.encode()) for i, t in texts])
    assert want == collections.Counter((r["doc_id"], r["n_removed"], r["kept"]) for r in out)
    sizes = [sum(len(zlib.decompress(x)) for x in t["pieces"].to_pylist()) for t in sent.values()]
    assert max(sizes) < sum(sizes) / 3


def test_language_model_counts_and_beats_single_words(docs):
    texts = [(i, (t or "").split() + [None]) for i, t, *_ in ROWS]
    seen = collections.Counter(w for i, t in texts if i is not None and i % 5 != 1 for w in t)
    total = sum(seen.values())
    out = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 5 != 1).collect()}
    for i, words in texts:
        if not any("F" in (w or "") for w in words):  # the model lower-cases, the counts here don't
            assert out[i].n_tokens == len(words) and out[i].train_tokens == total
    assert sum(r.score for r in out.values()) > sum(r.base_score for r in out.values())


def test_token_counts_are_not_cut_off():
    text = pa.table({"block": [0], "doc_id": [1], "text": ["the"], "train": [True]})
    asked = language_model._ask(1)(text)
    most = language_model.pack(np.full(2, 2**31 - 1, np.int32))  # the most that one block can report
    for name in ("word_n", "pair_n"):
        asked = asked.set_column(asked.column_names.index(name), name, pa.array([most], pa.binary()))
    answers = language_model._answer(pa.concat_tables([asked] * 3))
    for counts in language_model.Tokens(text, 1).counts(answers.slice(0, 1)):
        assert counts.tolist() == [3 * (2**31 - 1)] * 2


def test_nearest_vectors_find_what_brute_force_finds(spark):
    x = np.random.default_rng(1).normal(size=(1500, 16))
    x[700:1000] = x[700]  # many equal vectors
    table = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    table += [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, [])]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>")
    out = vectors.nearest(df, F.col("vec_id") % 50 == 0, k=5).toPandas()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        alike = np.round(unit @ unit[q], 12)
        alike[q] = -9
        best = np.lexsort((np.arange(1500), -alike))[:5]
        got = out[out.query_id == q].sort_values("rank")
        assert len(got) == 5 and got.score.is_monotonic_decreasing
        hits += len(set(best) & set(got.vec_id))
    assert hits >= 0.9 * 150 and out.query_id.max() < 1500


def test_toxicity_sees_through_disguises(spark):
    labelled = [(prose(30) + {0: " idiot", 4: " scum"}.get(i % 8, ""), int(i % 4 == 0)) for i in range(480)]
    model = toxicity.fit(spark.createDataFrame([*labelled, (None, 0), ("x", None)], "text string, toxic int"))
    bad = ["1d10t", "i.d.i.o.t", "idiooot", "an i d i o t here", "$cum"]
    good = ["", None, prose(50), "version 4.0 of 2024", "a b c d e"]
    out = toxicity.score(spark.createDataFrame([(t,) for t in bad + good], "text string"), model).collect()
    assert [r.toxicity >= 0.5 for r in out] == [True] * 5 + [False] * 5
    assert toxicity.fit(spark.createDataFrame([], "text string, toxic int")).probability(3.0) == 0


def test_harmless_texts_differ_by_their_tone(spark):
    # Made-up labels: an insult marks most toxic texts, and "grumble" is merely commoner in them.
    rows = [
        (f"{prose(20)}{' grumble' * (i % 4 == 0 or i % 5 == 0)}{' idiot' * (i % 8 == 0)}", int(i % 4 == 0))
        for i in range(800)
    ]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    neutral, leaning, insult = (model.probability(*model.read(t)[::2]) for t in ("", "grumble", "idiot"))
    assert neutral < leaning < insult
    assert model.read(None) == model.read("") == (0, [], 0.0)


def test_labels_are_picked_before_texts_are_read(spark):
    labels = spark.createDataFrame([(i // 2, i % 2) for i in range(100)] + [(None, 1), (7, None)], "id long, toxic int")
    picked = toxicity.pick_labels(labels, "id", 30).collect()
    assert len(picked) == 30 and picked == toxicity.pick_labels(labels.repartition(7), "id", 30).collect()
    assert toxicity.pick_labels(labels, "id", 1000).count() == 101


def test_more_evidence_always_scores_higher():
    model = toxicity.ToxicityModel(slope=3.0, base=-5.0)
    scores = [model.probability(evidence) for evidence in (0.0, 5.0, 20.0, 21.0, 60.0, 200.0)]
    assert scores == sorted(set(scores))


def test_near_copy_signatures_do_not_depend_on_portions(monkeypatch):
    sizes = np.array([0, 3, 50, 0, 7, 20, 1])
    before = np.concatenate([[0], np.cumsum(sizes)])
    elements = np.random.default_rng(5).integers(0, 1 << 63, before[-1], np.uint64)
    weights = np.random.default_rng(6).uniform(0.2, 3, before[-1])
    whole = near_dedup.signatures(elements, weights, before)
    monkeypatch.setattr(near_dedup, "SIGNED_ELEMENTS", 10)
    assert (near_dedup.signatures(elements, weights, before) == whole).all()


def test_toxicity_finds_words_in_disguises_of_any_length():
    model = toxicity.ToxicityModel({"idiot$": 6.0, "scum$": 5.0})
    words = ["you", "are", "all", "very"] * 2000
    for sign in " .-":  # made-up insults in the middle and at the end of long texts spelled letter by letter
        letters = sign.join("".join([*words, "idiot", *words, "scum"]))
        assert model.evidence(letters) == (11.0, ["idiot$", "scum$"])
        assert model.evidence(sign.join("".join(words))) == (0, [])
    assert model.evidence("id1" + "o" * 5000 + "t")[1] == ["idiot$"]
    assert model.restore("1 0 " * 3000).replace("l", "i") == "io" * 3000


def test_personal_data_patterns_and_added_spans(spark):
    texts = [f"{prose(4)} +1 (988) 555-{1000 + i} {prose(4)} 10.20.30.{i} {prose(5)} v 4.0." for i in range(200)]
    texts += [f"{prose(3)} mail a.b{i}@host.example.com {prose(3)}" for i in range(100)]
    field = personal_data.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    asked = ["call (988) 555-2485 now", "to x@y.org, or 4111 1111 1111 1111", "300.1.1.1 4111111111111112", None, ""]
    out = [r.spans for r in personal_data.find(spark.createDataFrame([(t,) for t in asked], "text string"), field).collect()]
    assert [tuple(s) for s in out[0]] == [(5, "phone", 19)]
    assert [tuple(s) for s in out[1]] == [(3, "email", 10), (15, "card", 34)]
    assert out[2:] == [[], [], []]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (
        bpe.encode(none, jobs.rank_path()),
        chunk_dedup.equal_text_groups(none),
        line_dedup.drop_shared_lines(none),
        mixing.repetitions(none),
        near_dedup.near_copy_classes(none),
        passages.drop_repeated_passages(none),
        language_model.score_texts(none, F.lit(True)),
        vectors.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
        toxicity.score(none, toxicity.fit(spark.createDataFrame([], "text string, toxic int"))),
        personal_data.find(none, personal_data.train(none)),
    ):
        assert result.count() == 0


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    out = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert out.count() > 0 and out.filter("size(token_ids) <> n_tokens").count() == 0
