"""Page jobs against rows worked out from the parsed pages, and what a merge writes."""

import glob
import os
import unicodedata
from collections import Counter, defaultdict

import pytest

from talentlake.jobs import pages, storage
from talentlake.sources.workspace import shared_root


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def accepted(spark, folder):
    """Accepted pages, of both sites parsed together."""
    return pages._accepted(spark, folder).select("page_id", "site", "search", "search_rank", "url", "nome_vaga").collect()


def test_union_of_sites_keeps_every_accepted_row(spark, folder, accepted):
    expected = Counter((r.page_id, r.site, r.search_rank, r.url, r.nome_vaga) for r in accepted)
    assert Counter(map(tuple, pages.union_sources(spark, folder).collect())) == expected


def test_extracted_per_site_counts_sites_and_searches(spark, folder, accepted):
    expected = Counter((r.site, None) for r in accepted) + Counter((r.site, r.search) for r in accepted)
    got = {(r.site, r.search): r.postings for r in pages.extracted_per_site(spark, folder).collect()}
    assert got == dict(expected)


def test_site_jobs_return_their_site(spark, folder, accepted):
    for site, job in (("A", pages.extract_postings_a), ("B", pages.extract_postings_b)):
        expected = Counter(r.page_id for r in accepted if r.site == site)
        assert Counter(r.page_id for r in job(spark, folder).select("page_id").collect()) == expected


def test_upsert_quarantines_rejected_pages(spark, folder, accepted):
    pattern = f"{shared_root(spark).removeprefix('file:')}/talentlake/current-*"
    before = set(glob.glob(pattern))
    current = storage.upsert_current_postings(spark, folder)
    assert sorted(r.url for r in current.select("url").collect()) == sorted({r.url for r in accepted})
    (run,) = set(glob.glob(pattern)) - before
    rejects = spark.read.parquet(f"{run}/work/quarantine")
    report = pages.split_rejects(spark, folder)
    assert Counter(r.page_id for r in rejects.collect()) == Counter(r.page_id for r in report.collect())


def test_reject_rates_follow_from_the_reject_report(spark, folder):
    stored = spark.read.parquet(f"{folder}/detail_pages.parquet").select("page_id", "crawl_day", "site").collect()
    place = {r.page_id: (r.crawl_day, r.site) for r in stored}
    total = Counter((r.crawl_day, r.site) for r in stored)
    rejected = Counter(place[r.page_id] for r in pages.split_rejects(spark, folder).collect())
    got = {(r.crawl_day, r.site): (r.pages, r.rejected, r.reject_rate) for r in pages.reject_rate_by_day(spark, folder).collect()}
    assert got == {k: (n, rejected[k], rejected[k] / n) for k, n in total.items()}


def test_cards_per_search_counts_every_card(spark, folder):
    cards = Counter(r.search_rank for r in pages.listing_cards(spark, folder).collect())
    searches = spark.read.parquet(f"{folder}/searches.parquet").collect()
    got = {(r.search_rank, r.site, r.search): r.cards for r in pages.cards_per_search(spark, folder).collect()}
    assert got == {(s.search_rank, s.site, s.search): cards[s.search_rank] for s in searches}


def test_cross_site_duplicates_match_folded_titles_and_companies(spark, data_dir):
    def key(text):
        if text is None:
            return None
        plain = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))
        return " ".join(plain.lower().split())

    folder = os.path.join(data_dir, "sf0.01")
    urls = defaultdict(lambda: {"A": set(), "B": set()})
    for r in pages._accepted(spark, folder).select("site", "url", "nome_vaga", "empresa").collect():
        urls[key(r.nome_vaga), key(r.empresa)][r.site].add(r.url)
    expected = {(*k, len(v["A"]), len(v["B"])) for k, v in urls.items() if v["A"] and v["B"]}
    assert {tuple(r) for r in pages.cross_site_duplicates(spark, folder).collect()} == expected
