"""Versions of postings against a plain walk over their pages. All rows are made up."""

import datetime
import random
from itertools import groupby

from pyspark.sql import functions as F

from compare import rows_of_spark
from talentlake.jobs import storage
from talentlake.operators.history import VERSION_FIELDS, posting_versions
from talentlake.plans import incremental
from talentlake.plans.extraction import extract_with_pages
from talentlake.schema import CURRENT_COLUMNS, POSTING_FIELDS
from talentlake.sources.tables import read_detail_pages

SCHEMA = "url string, page_id long, fetched_at timestamp, " + ", ".join(f"{c} string" for c in POSTING_FIELDS)


def plainly(rows):
    """(url, version, valid_from, valid_to, fetches, fields) by walking over each url's pages."""
    out = []
    pages = sorted({r[1]: r for r in rows}.values(), key=lambda r: (r[0], r[2], r[1]))
    for url, own in groupby(pages, key=lambda r: r[0]):
        versions = [
            (fields, list(group))
            for fields, group in groupby(own, key=lambda r: tuple(r[3 + POSTING_FIELDS.index(c)] for c in VERSION_FIELDS))
        ]
        starts = [group[0][2] for _, group in versions] + [None]
        for i, (fields, group) in enumerate(versions):
            out.append((url, i + 1, starts[i], starts[i + 1], len(group), *fields))
    return sorted(out, key=lambda r: r[:2])


def made_rows():
    chance = random.Random(8)
    rows = []
    for page_id in range(600):
        seen = datetime.datetime(2024, 9, 28) + datetime.timedelta(hours=chance.randint(0, 1500))
        company, location = chance.choice(["A", "A", "A", "B"]), chance.choice([None, None, None, ""])
        rows.append((f"u{chance.randint(0, 12)}", page_id, seen, "Title", company, "", f"há {page_id} dias", "s", location, "CLT", "b", "d"))
    return rows + rows[:40]


def as_tuples(df):
    return sorted(map(tuple, df.collect()), key=lambda r: r[:2])


def test_versions_equal_a_walk_over_the_pages(spark):
    rows = made_rows()
    out = posting_versions(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert out.columns == ["url", "version", "valid_from", "valid_to", "fetches", *VERSION_FIELDS]
    assert as_tuples(out) == plainly(rows)
    assert posting_versions(spark.createDataFrame([], SCHEMA)).count() == 0


def test_late_pages_take_their_place_and_repeated_batches_change_nothing(spark, scratch):
    rows = made_rows()
    df = spark.createDataFrame(rows, SCHEMA).withColumn("batch", (F.col("page_id") % 3).cast("string"))
    for order in ("201", "0120"):
        for name in order:
            history = incremental.record_history(df.filter(F.col("batch") == name), f"{scratch}/{order}")
        assert as_tuples(history) == plainly(rows)


def test_history_of_stored_pages(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    accepted = extract_with_pages(spark, read_detail_pages(spark, folder), scratch).select(*CURRENT_COLUMNS)
    history = storage.posting_history(spark, folder)
    assert as_tuples(history) == plainly([tuple(r) for r in accepted.collect()])
    current = {r.url: r.fetched_at for r in storage.upsert_current_postings(spark, folder).collect()}
    last = {r.url: r.valid_from for r in history.filter("valid_to IS NULL").collect()}
    assert current.keys() == last.keys() and all(last[u] <= current[u] for u in last)
    assert rows_of_spark(storage.upsert_current_postings(spark, folder)) == rows_of_spark(incremental.latest_per_url(accepted))
