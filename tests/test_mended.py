"""Cases that earlier versions got wrong; all rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from talentlake.functions.text import fold_accents, normalize_published
from talentlake.operators import extract, skills, sketches
from talentlake.operators.graph import connected_components
from talentlake.plans import incremental
from talentlake.schema import DETAIL_PAGES_SCHEMA, RAW_COLUMNS
from talentlake.sources.tables import in_portions
from talentlake.streaming.jobs import drain, page_stream


def test_dates_before_year_one_are_null(spark):
    df = spark.createDataFrame([("0000-05-01",), ("0001-01-01",)], "d string")
    assert [r[0] for r in df.select(normalize_published("d", "2024-11-13")).collect()] == [None, "01/01/0001"]


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    out = connected_components(links.union(spark.createDataFrame([(900, 900), (None, 3), (701, 700)], "a long, b long")))
    found = {r.node: r.component for r in out.collect()}
    assert found == {**{i: 0 for i in range(301)}, 700: 700, 701: 700}


def test_distinct_counts_stay_within_five_below_a_thousand(spark):
    df = spark.range(300, 1000, 50).select(
        F.col("id").alias("k"), F.explode(F.expr("transform(sequence(1, id), i -> concat(id, '-', i))")).alias("v")
    )
    for r in sketches.approx_distinct_by(df, "k", "v", "n").collect():
        assert abs(r.n - r.k) <= 5


def test_card_titles_are_one_line():
    assert extract._one_line("Data\nEngineer  II ") == "Data Engineer II"


def test_days_without_rows_left_are_cleared(spark, scratch):
    schema = "crawl_day date, id long, " + ", ".join(f"{c} string" for c in RAW_COLUMNS if c != "id")
    rest = [None] * (len(RAW_COLUMNS) - 1)
    days = [("2024-09-02", 1), ("2024-09-03", 2)]
    df = spark.createDataFrame([(None, i, *rest) for _, i in days], schema).withColumn(
        "crawl_day", F.expr("date_add('2024-09-01', int(id))")
    )
    incremental.write_days(df, f"{scratch}/s", days=df)
    incremental.write_days(df.filter("id = 2"), f"{scratch}/s", days=df)
    assert [r.id for r in incremental.read_days(spark, f"{scratch}/s").collect()] == [2]


def test_page_stream_reads_a_table_of_many_files(spark, data_dir, scratch):
    pages = spark.read.schema(DETAIL_PAGES_SCHEMA).parquet(f"{data_dir}/sf0.001/detail_pages.parquet")
    pages.repartition(3).write.parquet(f"{scratch}/t/detail_pages.parquet")
    for folder in (f"{scratch}/t", f"{data_dir}/sf0.001"):
        name = folder.replace("/", "_").replace(".", "_").replace("-", "_")
        query = page_stream(spark, folder).writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
        drain(query)
        assert spark.table(f"`{name}`").count() == pages.count()


def test_skills_of_a_text_are_found_without_a_row_per_token(spark):
    rows = [("python e bigData python",), ("python e bigData python",), ("nada",), (None,)]
    found = skills.skills_by_description(spark.createDataFrame(rows, "descricao_vaga string"))
    assert [tuple(r) for r in found.collect()] == [(rows[0][0], ["bigData"] * 2 + ["python"] * 4)]
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_large_partitions_are_dealt_anew(spark):
    dealt = in_portions(spark.range(1000).coalesce(1), 100)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 200
    assert in_portions(spark.range(100).coalesce(1), 100).rdd.getNumPartitions() == 1


@pytest.mark.parametrize("step", [
    lambda df: df.select(fold_accents("html")),
    lambda df: extract.parse_detail_pages(df),
])
def test_long_texts_go_to_python_in_small_batches(spark, step):
    limit, pages = "spark.sql.execution.arrow.maxRecordsPerBatch", spark.createDataFrame([], DETAIL_PAGES_SCHEMA)
    before = spark.conf.get(limit)
    try:
        for own, want in (("10000", "2000"), ("0", "2000"), ("500", "500")):
            spark.conf.set(limit, own)
            step(pages)
            assert spark.conf.get(limit) == want
    finally:
        spark.conf.set(limit, before)
