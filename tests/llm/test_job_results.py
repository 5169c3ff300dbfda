"""What the corpus jobs return for whole stored tables, against plain Python versions of the same rules."""

import collections
import hashlib
import math
import os
import random
import re
import time
import zlib

import pytest

import corpus_pipeline
from talentlake.llm import jobs, line_dedup, mixing, near_dedup, personal_data
from talentlake.sources.tables import read_table
from talentlake.sources.workspace import new_run_folder

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return [(r.doc_id, r.text or "", r.source) for r in read_table(spark, folder, "documents").select("doc_id", "text", "source").collect()]


def same(df, want):
    assert collections.Counter(map(tuple, df.collect())) == collections.Counter(want)


def plain_spans(text):
    """The patterns as regular expressions alone, which take quadratic time on long runs."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m.group())
        total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        if 14 <= len(digits) <= 19 and total % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub("[^0-9]", "", m.group())) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_personal_data_of_stored_documents(spark, folder, texts):
    want = []
    for doc_id, text, _ in texts:
        spans = plain_spans(text)
        kinds = collections.Counter(k for _, k, _ in spans)
        told = ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in spans)
        want.append((doc_id, kinds[0], kinds[1], kinds[2], kinds[3], sha(told)))
    out = jobs.personal_data(spark, folder)
    same(out.drop("spans"), want)


def test_patterns_equal_regular_expressions_on_random_texts():
    chance = random.Random(6)
    for _ in range(20_000):
        text = "".join(chance.choice("11100225.@-+ (a_é.@") for _ in range(chance.randint(1, 40)))
        assert personal_data.pattern_spans(text) == plain_spans(text), text


def test_long_runs_take_time_in_proportion():
    long = 400_000
    texts = ["7" * long, "7" * 5000 + ".1.1.1", "0" * 5000 + "1.1.1.1", "a" * long + "@", "@" * long, "1." * long, "+1" + " " * long]
    start = time.perf_counter()
    found = [personal_data.pattern_spans(text) for text in texts]
    assert time.perf_counter() - start < 20  # quadratic searches would take hours
    assert found[1] == [] and found[2] == [(0, 1, 5007)]


def test_source_mix_of_stored_documents(spark, folder, texts):
    sizes = collections.Counter()
    for _, text, source in texts:
        sizes[source] += len(WORD.findall(text))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, open_ = {}, sum(sizes.values()), set(order)
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > 3 * sizes[s]}
        for s in full or open_:
            target[s] = 3 * sizes[s] if full else share * weight[s]
        left -= sum(target[s] for s in full)
        open_ -= full or open_
    out = jobs.source_mix(spark, folder).collect()
    found = collections.defaultdict(list)
    for r in out:
        found[r.doc_id, r.size].append(r)
    taken = collections.Counter()
    for doc_id, text, source in texts:
        r = found[doc_id, len(WORD.findall(text))].pop()
        taken[source] += r.taken
        if len({s for i, _, s in texts if i == doc_id}) == 1:
            assert (r.source_size, r.target) == (sizes[source], pytest.approx(target[source]))
        assert r.taken <= 3 * r.size and (not r.size or r.taken % r.size == 0)
    assert len(out) == len(texts)
    for source in order:
        assert taken[source] == pytest.approx(target[source], rel=0.05)
    assert sorted(map(tuple, jobs.source_mix(spark, folder).collect()), key=str) == sorted(map(tuple, out), key=str)


def test_a_source_without_words_and_clashing_columns_can_be_mixed(spark):
    rows = [(i, None if i % 2 else "a b c", "none" if i % 2 else "some", i, i, i) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, draw int, size int, rounds int")
    out = mixing.repetitions(docs)
    assert {(r.target, r.source_size) for r in out.collect()} == {(0.0, 0), (30.0, 30)}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.filter("size(split(text, ' ')) = 3 AND draw = doc_id").count() == 10


def plainly_without_lines(texts, least):
    keys = [[line.strip(" \t\n\x0b\f\r").translate(LOWER) for line in text.split("\n")] for text in texts]
    seen = collections.Counter(k for own in keys for k in set(own))
    for text, own in zip(texts, keys, strict=True):
        kept = [line for line, k in zip(text.split("\n"), own, strict=True) if not k or seen[k] < least]
        yield len(own), len(own) - len(kept), "\n".join(kept)


def test_shared_lines_of_stored_documents(spark, folder, texts):
    cut = plainly_without_lines([t for _, t, _ in texts], 10)
    same(
        jobs.shared_line_removal(spark, folder),
        [(i, n, dropped, sha(kept)) for (i, *_), (n, dropped, kept) in zip(texts, cut, strict=True)],
    )


def test_many_shared_lines_take_time_in_proportion(spark):
    text = "\n".join(f"line {i}" for i in range(60_000))
    docs = spark.createDataFrame([(i, text + f"\nown {i}", "x", 5) for i in range(10)], "doc int, text string, gone string, key int")
    start = time.perf_counter()
    out = line_dedup.drop_shared_lines(docs).collect()
    assert time.perf_counter() - start < 60  # looking every line up in the list of all dropped ones takes many minutes
    assert sorted(map(tuple, out)) == [(i, f"own {i}", "x", 5, 60_001, 60_000) for i in range(10)]


def test_language_model_of_stored_documents(spark, folder, texts):
    tokens = [(i, [*WORD.findall(t.translate(LOWER)), None]) for i, t, _ in texts]
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in tokens}
    seen = collections.Counter(w for i, own in tokens if not held_out[i] for w in own)
    total, kinds = sum(seen.values()), len(seen)
    want = collections.defaultdict(list)
    for i, own in tokens:
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own)
        want[i, held_out[i], len(own), sum(seen[w] > 0 for w in own), total].append(base)
    for r in jobs.language_model_scores(spark, folder).collect():
        left = want[tuple(r)[:5]]
        nearest = min(left, key=lambda base: abs(base - r.base_score))
        assert r.base_score == pytest.approx(nearest, abs=1e-6) and r.score <= 0
        left.remove(nearest)
    assert not any(want.values())


def test_a_phrase_repeated_over_a_long_text_is_signed_quickly(spark):
    rows = [(i, "the same five words again " * 40_000 + tail) for i, tail in enumerate(["", "and again", "x"])]
    start = time.perf_counter()
    out = near_dedup.near_copy_classes(spark.createDataFrame([*rows, (9, "something else")], "doc_id long, text string"))
    assert {r.doc_id: r.class_size for r in out.collect()}[9] == 1
    assert time.perf_counter() - start < 60


def test_pipeline_stages(spark):
    """Each stage acts on all that the one before kept. The texts are made up, insults included."""
    chance = random.Random(2)
    words = ["".join(chance.choice("abcdefgh") for _ in range(5)) for _ in range(400)]

    def prose(n):
        return " ".join(chance.choice(words) for _ in range(n))

    clean = [prose(60) for _ in range(60)]
    near = clean[0].split()
    near[30] = "changed"
    bad = [f"{prose(20)} you idiot {prose(3)} scum" for _ in range(30)]
    rows = [(i, t, f"s{i % 2}", "en") for i, t in enumerate([*clean, clean[1] + "", clean[2].replace(" ", "  ", 3), " ".join(near), *bad, None, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, 1, int(t in bad)) for i, t, *_ in rows], "doc_id long, quality int, toxic int")
    folder = new_run_folder(spark, "made-corpus")
    for name, table in (("documents", docs), ("labels", labels)):
        table.write.parquet(f"{folder}/{name}.parquet")
    stage = dict(corpus_pipeline.STAGES)
    harmless = stage["toxicity"](spark, docs, folder)
    assert {r.doc_id for r in harmless.collect()} == {i for i, t, *_ in rows if t not in bad}
    unlike = stage["exact dedup"](spark, harmless, folder)
    assert {r.doc_id for r in unlike.collect()} == {*range(60), 62, 93}  # null and empty texts are equal
    different = stage["near dedup"](spark, unlike, folder)
    assert {r.doc_id for r in different.collect()} == {*range(60), 93}
    mixed = stage["source mix"](spark, different, folder)
    assert mixed.columns == different.columns == docs.columns and {r.doc_id for r in mixed.collect()} <= {*range(60), 93}
    tokens = stage["tokens"](spark, mixed, folder)
    assert tokens.count() == mixed.count() and tokens.filter("n_tokens < 60 AND doc_id < 60").count() == 0
    nothing = docs.filter("false")
    for _, run in corpus_pipeline.STAGES:
        nothing = run(spark, nothing, folder)
    assert nothing.count() == 0
