"""Jobs over stored pages: cards, extraction, rejects and crawl statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions import text as T
from talentlake.operators import clean, crawl, market, search, titles
from talentlake.operators import extract as X
from talentlake.plans.extraction import extract_batch, flatten, landing_rows
from talentlake.plans.incremental import latest_per_url, silver_by_day
from talentlake.schema import RAW_COLUMNS
from talentlake.sources.tables import read_detail_pages, read_listing_pages, read_searches
from talentlake.sources.workspace import new_run_folder, stored


def _parsed(spark: SparkSession, folder: str, site: str | None = None) -> DataFrame:
    """Parsed detail pages, of one site or all; other sites' pages are never parsed."""
    pages = read_detail_pages(spark, folder)
    return X.parse_detail_pages(pages if site is None else pages.filter(F.col("site") == site))


def _postings(spark: SparkSession, folder: str, site: str | None = None) -> DataFrame:
    """Every detail page row with its posting fields and missing elements (lazy)."""
    return X.with_posting_fields(_parsed(spark, folder, site))


def _accepted(spark: SparkSession, folder: str, site: str | None = None) -> DataFrame:
    return X.split_rejects(_postings(spark, folder, site))[0]


# ------------------------------------------------------------ listing pages

def listing_cards(spark: SparkSession, folder: str) -> DataFrame:
    cards = X.listing_cards(read_listing_pages(spark, folder))
    return cards.select("page_id", "site", "search", "search_rank", "crawl_day", "position", "url", "title")


def cards_per_search(spark: SparkSession, folder: str) -> DataFrame:
    cards = X.listing_cards(read_listing_pages(spark, folder).select("page_id", "site", "search_rank", "html"))
    return X.cards_per_search(cards, read_searches(spark, folder))


# ------------------------------------------------------------ detail pages

def extract_postings_a(spark: SparkSession, folder: str) -> DataFrame:
    return X.site_postings(_accepted(spark, folder, "A"), "A")


def extract_postings_b(spark: SparkSession, folder: str) -> DataFrame:
    return X.site_postings(_accepted(spark, folder, "B"), "B")


def extract_repeated(spark: SparkSession, folder: str) -> DataFrame:
    return X.extract_repeated(_parsed(spark, folder))


def assemble_description(spark: SparkSession, folder: str) -> DataFrame:
    return X.assemble_description(_parsed(spark, folder, "B"))


def default_missing_fields(spark: SparkSession, folder: str) -> DataFrame:
    return X.default_missing_fields(_parsed(spark, folder, "B"))


def split_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The reject report: one row per page row lacking a required element."""
    return X.reject_report(X.split_rejects(_postings(spark, folder))[1])


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    # stored first: the sort samples its input, which would parse every page a second time
    accepted = _accepted(spark, folder).select("page_id", "search_rank", "position")
    return X.assign_ids(stored(spark, accepted, "accepted")).select("id", "page_id", "search_rank", "position")


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["page_id", "site", "search_rank", "url", "nome_vaga"]
    return X.union_sources(*[_accepted(spark, folder, site).select(*cols) for site in ("A", "B")])


def flatten_benefits(spark: SparkSession, folder: str) -> DataFrame:
    return _parsed(spark, folder).select("page_id", X.flatten_benefits("benefits").alias("beneficios"))


def flatten_description(spark: SparkSession, folder: str) -> DataFrame:
    postings = _postings(spark, folder)
    has_list = (F.col("site") == "A") | (
        (F.col("site") == "B") & F.col("heading1").isNotNull() & F.col("heading2").isNotNull()
    )
    return postings.filter(has_list).select("page_id", X.flatten_description().alias("descricao_vaga"))


def extracted_per_site(spark: SparkSession, folder: str) -> DataFrame:
    return X.extracted_per_site(_accepted(spark, folder))


def extract_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows of all detail pages; rejects quarantined in the run folder."""
    rows, _ = extract_batch(spark, read_detail_pages(spark, folder), new_run_folder(spark, "extract"))
    return landing_rows(rows)


# ------------------------------------------------------------ crawl statistics

def reject_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    postings = _postings(spark, folder)
    return postings.groupBy("crawl_day", "site").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum((F.size("missing") > 0).cast("long")).alias("rejected"),
    ).select("crawl_day", "site", "pages", "rejected", (F.col("rejected") / F.col("pages")).alias("reject_rate"))


def new_postings_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """URLs first seen on each crawl day, per site.

    The first day of a url is a partial/final min, so a url fetched on many
    days sends one value per task to the shuffle.
    """
    pages = read_detail_pages(spark, folder).select("url", "site", "crawl_day")
    first = pages.groupBy("url", "site").agg(F.min("crawl_day").alias("crawl_day"))
    return first.groupBy("crawl_day", "site").agg(F.count(F.lit(1)).alias("new_urls"))


def posting_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    pages = read_detail_pages(spark, folder).select("url", "site", "crawl_day")
    return pages.groupBy("url").agg(
        F.min("site").alias("site"),
        F.min("crawl_day").alias("first_day"),
        F.max("crawl_day").alias("last_day"),
        F.count_distinct("crawl_day").alias("days_seen"),
        F.count(F.lit(1)).alias("fetches"),
    )


def cross_site_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Title and company keys offered on both sites, with distinct urls per site."""
    accepted = _accepted(spark, folder).select(
        "site", "url", T.match_key("nome_vaga").alias("title_key"), T.match_key("empresa").alias("company_key")
    )
    per_site = accepted.groupBy("title_key", "company_key", "site").agg(
        F.count_distinct("url").alias("urls")
    )
    both = per_site.groupBy("title_key", "company_key").agg(
        F.sum(F.when(F.col("site") == "A", F.col("urls"))).alias("urls_a"),
        F.sum(F.when(F.col("site") == "B", F.col("urls"))).alias("urls_b"),
    )
    return both.filter(F.col("urls_a").isNotNull() & F.col("urls_b").isNotNull()).select(
        "title_key", "company_key", F.col("urls_a").cast("bigint"), F.col("urls_b").cast("bigint")
    )


def reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Why pages are rejected: how many lack each required element, per day and site."""
    return X.reject_reasons(_postings(spark, folder))


def _cards(spark: SparkSession, folder: str) -> DataFrame:
    pages = read_listing_pages(spark, folder).select("site", "search_rank", "crawl_day", "html")
    return X.listing_cards(pages).select("crawl_day", "search_rank", "url")


def _fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored page, and whether a posting came of it."""
    return _postings(spark, folder).select(
        "crawl_day", "search_rank", "search", "url", "page_id", (F.size("missing") == 0).alias("accepted")
    )


def crawl_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Cards listed, pages stored and postings accepted per search and day, to find gaps in the crawl."""
    searches = read_searches(spark, folder).select("search_rank", "site", "search")
    place = ["crawl_day", "search_rank"]
    crawled = read_listing_pages(spark, folder).select(*place).union(read_detail_pages(spark, folder).select(*place))
    ranks = crawled.select("search_rank").union(searches.select("search_rank"))
    grid = crawl.day_grid(crawled, "search_rank", ranks)
    return (
        crawl.coverage(_cards(spark, folder), _fetches(spark, folder), grid)
        .join(searches, "search_rank", "left")
        .select(*place, "site", "search", "cards", "pages", "accepted", "missed_urls")
    )


def recrawl_list(spark: SparkSession, folder: str) -> DataFrame:
    """Listed postings whose page was never stored in usable form, for the next crawl."""
    return crawl.to_recrawl(_cards(spark, folder), _fetches(spark, folder))


def open_postings_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Open postings per searched role from day to day."""
    crawled = read_detail_pages(spark, folder).select("crawl_day", "search")
    return crawl.open_by_day(_fetches(spark, folder), crawl.day_grid(crawled, "search", crawled))


def posting_survival(spark: SparkSession, folder: str) -> DataFrame:
    """How long postings stay open per searched role, those still open counted as far as they are known."""
    latest = read_detail_pages(spark, folder).agg(F.max("crawl_day")).scalar()
    return crawl.survival(_fetches(spark, folder), latest)


def weekly_market_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each week's postings by title, location, contract, seniority and work mode, with the week before."""
    rows, _ = extract_batch(spark, read_detail_pages(spark, folder), new_run_folder(spark, "weekly-changes"))
    # As one value the page passes the text rules unchanged.
    extracted = rows.select(*RAW_COLUMNS, "crawl_day", F.struct("url", "fetched_at", "page_id").alias("page"))
    return market.weekly_changes(clean.classify_work_mode(silver_by_day(extracted)))


def search_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty current postings that fit each saved search best."""
    current = latest_per_url(flatten(_accepted(spark, folder))).select("url", "nome_vaga", "descricao_vaga")
    return search.best_postings(current, read_searches(spark, folder), top=20)


def advertised_pay_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Mean advertised pay per job title over the latest accepted page of each url."""
    current = latest_per_url(flatten(_accepted(spark, folder))).select("nome_vaga", "faixa_salario")
    return titles.title_pay(titles.with_title_key(clean.fold_accents(current)))
