"""Survival, weekly changes, search ranking and telling phrases against plain Python over stored tables."""

import collections
import datetime
import math
import re
import unicodedata

import pytest

from talentlake.jobs import pages, postings, storage
from talentlake.operators.clean import fold_accents, role_match
from talentlake.plans.extraction import extract_with_pages
from talentlake.sources.tables import read_detail_pages
from talentlake.vocab import SKILLS

WORDS = re.compile(r"[^\W_]+")


def folded(text):
    return "".join(c for c in unicodedata.normalize("NFKD", text or "") if not unicodedata.combining(c)).lower()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


def test_survival_counts_open_postings_up_to_now(spark, folder, scratch):
    stored = read_detail_pages(spark, folder)
    latest = max(r.crawl_day for r in stored.select("crawl_day").collect())
    days = collections.defaultdict(set)
    for r in extract_with_pages(spark, stored, scratch).select("search", "url", "crawl_day").collect():
        days[r.search, r.url].add(r.crawl_day)
    stays = collections.defaultdict(list)
    for (search, _), seen in days.items():
        stays[search].append(((max(seen) - min(seen)).days, max(seen) < latest))
    want = {}
    for search, own in stays.items():
        share = 1.0
        for stay in sorted({d for d, closed in own if closed}):
            at_risk, closed = sum(d >= stay for d, _ in own), sum(d == stay and c for d, c in own)
            share *= 1 - closed / at_risk
            want[search, stay] = (at_risk, closed, pytest.approx(share))
    out = pages.posting_survival(spark, folder).collect()
    assert {(r.search, r.days): (r.at_risk, r.closed, r.open_share) for r in out} == want and len(out) == len(want)


def test_weekly_changes_equal_counting_each_week(spark, folder):
    out = pages.weekly_market_changes(spark, folder).collect()
    silver = storage.silver_by_crawl_day(spark, folder).count()
    weeks = collections.defaultdict(lambda: collections.defaultdict(dict))
    for r in out:
        weeks[r.week][r.field][r.value] = r
    assert silver and len(weeks) > 1 and all(w.weekday() == 0 for w in weeks)
    for week, fields in weeks.items():
        before = weeks.get(week - datetime.timedelta(7))
        assert len(fields) == 5
        totals = {sum(r.postings for r in values.values()) for values in fields.values()}
        assert len(totals) == 1  # every url has each field once
        for field, values in fields.items():
            assert sum(r.share for r in values.values()) == pytest.approx(1)
            held = {v for v, r in (before or {}).get(field, {}).items() if r.postings}
            assert held <= values.keys()
            for value, r in values.items():
                assert r.postings or value in held
                if before is None:
                    assert r.previous_postings is None and r.previous_share is None
                else:
                    last = before[field].get(value)
                    assert (r.previous_postings, r.previous_share) == ((last.postings, last.share) if last else (0, 0))


def test_search_ranks_by_word_rarity_and_text_length(spark, folder):
    current = storage.upsert_current_postings(spark, folder).select("url", "nome_vaga", "descricao_vaga").collect()
    texts = {r.url: collections.Counter(WORDS.findall(folded(f"{r.nome_vaga} {r.descricao_vaga}"))) for r in current}
    mean = sum(t.total() for t in texts.values()) / len(texts)
    holding = collections.Counter(w for t in texts.values() for w in t)
    want = []
    for search in {r.search for r in spark.read.parquet(f"{folder}/searches.parquet").collect()}:
        scores = {}
        for url, text in texts.items():
            found = [w for w in set(WORDS.findall(folded(search))) if w in text]
            if found:
                scores[url] = sum(
                    math.log(1 + (len(texts) - holding[w] + 0.5) / (holding[w] + 0.5))
                    * 2.2 * text[w] / (text[w] + 1.2 * (0.25 + 0.75 * text.total() / mean))
                    for w in found
                )
        best = sorted(scores, key=lambda u: (-round(scores[u], 9), u))[:20]
        want += [(search, i + 1, url, pytest.approx(scores[url])) for i, url in enumerate(best)]
    out = [(r.search, r.rank, r.url, r.score) for r in pages.search_postings(spark, folder).collect()]
    assert sorted(out) == sorted(want, key=lambda r: r[:2]) and out


def test_telling_phrases_equal_counting_them_all(spark, folder):
    bronze = spark.read.parquet(f"{folder}/bronze_postings.parquet").dropDuplicates(["id"]).filter("nome_vaga <> '' AND descricao_vaga <> ''")
    rows = fold_accents(bronze).select(role_match("nome_vaga", ignore_case=True).alias("data"), "descricao_vaga").collect()
    held = {True: collections.Counter(), False: collections.Counter()}
    for data, text in rows:
        phrases = set()
        for piece in re.split(r"[^\w\s]+|_+", text.lower()):
            words = piece.split()
            phrases |= {" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)}
        held[data].update(phrases)
    ours, others = (sum(r.data is d for r in rows) for d in (True, False))
    want = {}
    for phrase, n in held[True].items():
        m = held[False][phrase]
        if n * 100 >= ours and n * others > m * ours:
            lift = pytest.approx(n / ours / (m / others)) if m else None
            want[phrase] = (n, m, lift, phrase.replace(" ", "") in {s.lower() for s in SKILLS})
    assert {r.phrase: tuple(r)[1:] for r in postings.skill_phrases(spark, folder).collect()} == want
