"""Extraction of postings from stored pages, as Spark jobs.

One ``mapInArrow`` pass parses each page once on the executors and returns
the raw elements of both layouts: scalar texts (null when absent) and the
repeated-sibling lists. Everything after that is native column work:
defaults, the site B description, the reject report, numbering, and
flattening the lists into the landing columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from talentlake import layouts as L
from talentlake.functions import html as H
from talentlake.schema import EXTRACTED_FIELDS
from talentlake.session import prepare_workers
from talentlake.sources.tables import spread
from talentlake.vocab import SITE_B_DEFAULT_CONTRACT, SITE_B_DEFAULT_SALARY

# Raw elements the parse returns for every detail page.
ELEMENT_FIELDS = [
    "title", "company", "seniority", "date", "salary", "location", "contract", "heading1", "heading2",
]
LIST_FIELDS = ["benefits", "paragraphs", "requirements"]

_COMPILED = {
    "A": {k: H.compile_path(v) for k, v in L.SITE_A.items()},
    "B": {k: H.compile_path(v) for k, v in L.SITE_B.items()},
}
_FIRST = {"A": {"benefits": 1, "paragraphs": 1}, "B": {"benefits": 1, "paragraphs": 1, "requirements": L.SITE_B_FIRST_REQUIREMENT}}


# Pages parsed at a time: a task's Python memory depends on this, not on how many pages a batch has.
PAGES_AT_A_TIME = 200


def parse_pages(pages: DataFrame, schema: StructType, parse: Callable[[str, str], dict],
                types: Callable[[pa.DataType], dict]) -> DataFrame:
    """Each page row with what ``parse`` reads from its site and HTML, instead of its HTML.

    ``types`` gives the Arrow types of what is read, from the type of a text.
    """
    keep = [c for c in pages.columns if c != "html"]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PAGES_AT_A_TIME):
                part = batch.slice(start, PAGES_AT_A_TIME)
                parsed = [parse(s, h) for s, h in zip(part.column("site").to_pylist(), part.column("html").to_pylist())]
                found = types(part.schema.field("html").type)
                yield pa.RecordBatch.from_pydict(
                    {c: part.column(c) for c in keep} | {k: pa.array([p[k] for p in parsed], t) for k, t in found.items()}
                )

    prepare_workers(pages.sparkSession)
    return spread(pages).mapInArrow(parse_batches, schema)


def page_elements(site: str, html: str) -> dict:
    """Raw elements of one detail page in the layout of ``site``."""
    out = {k: None for k in ELEMENT_FIELDS}
    out.update({k: [] for k in LIST_FIELDS})
    paths = _COMPILED.get(site)
    if paths is None:
        return out
    root = H.parse(html)
    for name, steps in paths.items():
        if name in _FIRST[site]:
            out[name] = H.repeated_texts(root, steps, _FIRST[site][name])
        else:
            out[name] = H.first_text(root, steps)
    return out


def _elements_schema(pages: DataFrame) -> StructType:
    keep = [f for f in pages.schema.fields if f.name != "html"]
    return StructType(
        keep
        + [StructField(k, StringType(), True) for k in ELEMENT_FIELDS]
        + [StructField(k, ArrayType(StringType(), True), True) for k in LIST_FIELDS]
    )


def parse_detail_pages(pages: DataFrame) -> DataFrame:
    """Each page row with its raw layout elements instead of its HTML."""
    return parse_pages(
        pages,
        _elements_schema(pages),
        page_elements,
        lambda text: dict.fromkeys(ELEMENT_FIELDS, text) | dict.fromkeys(LIST_FIELDS, pa.list_(text)),
    )


# ------------------------------------------------------------ column rules

def missing_elements() -> "F.Column":
    """Names of the required elements a parsed page lacks, in report order."""
    def names(site):
        return F.array_compact(
            F.array(*[F.when(F.col(k).isNull(), F.lit(k)) for k in L.REQUIRED[site]])
        )
    return (
        F.when(F.col("site") == "A", names("A"))
        .when(F.col("site") == "B", names("B"))
        .otherwise(F.array().cast("array<string>"))
    )


def assembled_description() -> "F.Column":
    """Site B paragraph list: heading 1 + ':', body, heading 2 + ':', requirements."""
    return F.concat(
        F.array(F.concat(F.col("heading1"), F.lit(":"))),
        F.col("paragraphs"),
        F.array(F.concat(F.col("heading2"), F.lit(":"))),
        F.col("requirements"),
    )


def assemble_description(parsed: DataFrame) -> DataFrame:
    """Site B rows having both headings: page_id and the assembled paragraph list."""
    return parsed.filter(
        (F.col("site") == "B") & F.col("heading1").isNotNull() & F.col("heading2").isNotNull()
    ).select("page_id", assembled_description().alias("descricao_vaga"))


def default_missing_fields(parsed: DataFrame) -> DataFrame:
    """Site B rows: salary and contract defaults, seniority always ''."""
    return parsed.filter(F.col("site") == "B").select(
        "page_id",
        F.coalesce("salary", F.lit(SITE_B_DEFAULT_SALARY)).alias("faixa_salario"),
        F.coalesce("contract", F.lit(SITE_B_DEFAULT_CONTRACT)).alias("modelo_contrato"),
        F.lit("").alias("nivel_experiencia"),
    )


def with_posting_fields(parsed: DataFrame) -> DataFrame:
    """Add the posting fields of either site under their landing names (lists kept)."""
    is_b = F.col("site") == "B"
    return parsed.select(
        "*",
        F.col("title").alias("nome_vaga"),
        F.col("company").alias("empresa"),
        F.when(is_b, F.lit("")).otherwise(F.col("seniority")).alias("nivel_experiencia"),
        F.col("date").alias("data_publicacao"),
        F.when(is_b, F.coalesce("salary", F.lit(SITE_B_DEFAULT_SALARY))).otherwise(F.col("salary")).alias("faixa_salario"),
        F.col("location").alias("localizacao"),
        F.when(is_b, F.coalesce("contract", F.lit(SITE_B_DEFAULT_CONTRACT))).otherwise(F.col("contract")).alias("modelo_contrato"),
        F.col("benefits").alias("beneficios"),
        F.when(is_b, assembled_description()).otherwise(F.col("paragraphs")).alias("descricao_vaga"),
        missing_elements().alias("missing"),
    )


def split_rejects(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejects) of rows from ``with_posting_fields``."""
    bad = F.size("missing") > 0
    return postings.filter(~bad), postings.filter(bad)


def reject_report(rejects: DataFrame) -> DataFrame:
    return rejects.select("page_id", "site", "search_rank", "position", "url", "missing")


def site_postings(accepted: DataFrame, site: str) -> DataFrame:
    """Accepted rows of one site with the posting fields and both lists."""
    return accepted.filter(F.col("site") == site).select(
        "page_id", "search_rank", "position", *EXTRACTED_FIELDS, "beneficios", "descricao_vaga"
    )


def flatten_benefits(c="beneficios") -> "F.Column":
    """Benefit list joined with ', '; [] gives ''."""
    return F.array_join(F.col(c), ", ")


def flatten_description(c="descricao_vaga") -> "F.Column":
    """Paragraph list joined with one space; [] gives ''."""
    return F.array_join(F.col(c), " ")


def extract_repeated(parsed: DataFrame) -> DataFrame:
    """Per page row: site A benefit texts, site B body paragraphs."""
    return parsed.select(
        "page_id",
        "site",
        F.when(F.col("site") == "A", F.col("benefits"))
        .when(F.col("site") == "B", F.col("paragraphs"))
        .otherwise(F.array().cast("array<string>"))
        .alias("items"),
    )


def union_sources(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name; a posting found by two searches stays twice."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def extracted_per_site(accepted: DataFrame) -> DataFrame:
    """Accepted rows per site (search null) and per (site, search); no grand total."""
    return (
        accepted.rollup("site", "search")
        .agg(F.count(F.lit(1)).alias("postings"), F.grouping_id().alias("__g"))
        .filter(F.col("__g") < 3)
        .select("site", "search", "postings")
    )


# ------------------------------------------------------------ numbering

def assign_ids(df: DataFrame, order=("search_rank", "position", "page_id"), id_col: str = "id") -> DataFrame:
    """Number rows 1..n without gaps in ``order``; rows equal in it are interchangeable.

    The rows are range-partitioned and sorted once and the result is
    checkpointed to the shared folder, which freezes partitions and their
    order. Each partition's row count (one row per partition, so a bounded
    table) gives a running offset that is broadcast back; the id is the
    offset plus the row's place in its partition. No task sorts all rows.
    """
    frozen = df.orderBy(*order).checkpoint(eager=True)
    placed = frozen.select(
        "*",
        F.spark_partition_id().alias("__pid"),
        F.monotonically_increasing_id().alias("__mono"),
    )
    sizes = placed.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "__pid", F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset")
    )
    numbered = placed.join(F.broadcast(offsets), "__pid").withColumn(
        id_col,
        (F.col("__offset") + F.col("__mono") - F.shiftleft(F.col("__pid").cast("bigint"), 33) + 1).cast("bigint"),
    )
    return numbered.drop("__pid", "__mono", "__offset")


# ------------------------------------------------------------ listing pages

_CARD_SCHEMA = ArrayType(StructType([StructField("url", StringType()), StructField("title", StringType())]))
_A_CARDS = H.compile_path(L.SITE_A_CARDS)
_A_LINK = H.compile_path(L.SITE_A_CARD_LINK)
_B_CARDS = H.compile_path(L.SITE_B_CARDS)


def _one_line(text: str) -> str:
    """Text with each run of white space, line breaks too, as one space."""
    return " ".join(text.split())


def page_cards(site: str, html: str) -> list:
    """(url, title) of each result card of a listing page, in page order."""
    root = H.parse(html)
    cards = []
    if site == "A":
        for card in H.select(root, _A_CARDS):
            links = H.select(card, _A_LINK)
            link = links[0] if links else None
            cards.append(
                {"url": link.attrs.get("href") if link else None,
                 "title": _one_line(H.rendered_text(link)) if link else None}
            )
    elif site == "B":
        for link in H.select(root, _B_CARDS):
            cards.append({"url": link.attrs.get("href"), "title": _one_line(H.rendered_text(link))})
    return cards


def listing_cards(listing_pages: DataFrame) -> DataFrame:
    """One row per result card: page columns, position (1-based), url and title."""
    keep = [c for c in listing_pages.columns if c != "html"]
    schema = StructType(
        [f for f in listing_pages.schema.fields if f.name != "html"]
        + [StructField("cards", _CARD_SCHEMA, True)]
    )

    parsed = parse_pages(
        listing_pages,
        schema,
        lambda site, html: {"cards": page_cards(site, html)},
        lambda text: {"cards": pa.list_(pa.struct({"url": text, "title": text}.items()))},
    )
    return parsed.select(*keep, F.posexplode("cards").alias("__pos", "__card")).select(
        *keep,
        (F.col("__pos") + 1).cast("int").alias("position"),
        F.col("__card.url").alias("url"),
        F.col("__card.title").alias("title"),
    )


def cards_per_search(cards: DataFrame, searches: DataFrame) -> DataFrame:
    """Total cards per saved search, 0 when it has no page or no card.

    The searches table is the fixed list of saved searches (a handful of
    rows); the per-search counts have at most one row per search, so
    adaptive execution broadcasts them.
    """
    counts = cards.groupBy("search_rank").agg(F.count(F.lit(1)).alias("cards"))
    return (
        searches.select("search_rank", "site", "search")
        .join(counts, "search_rank", "left")
        .select("search_rank", "site", "search", F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards"))
    )


def reject_reasons(postings: DataFrame) -> DataFrame:
    """Page rows missing each required element, per (crawl_day, site, element)."""
    return (
        postings.select("crawl_day", "site", F.explode("missing").alias("element"))
        .groupBy("crawl_day", "site", "element")
        .agg(F.count(F.lit(1)).alias("pages"))
    )
