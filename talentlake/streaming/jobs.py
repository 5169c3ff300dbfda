"""Streaming extraction, crawl statistics and running market counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from talentlake.functions import text as T
from talentlake.operators import clean
from talentlake.operators import extract as X
from talentlake.plans.extraction import flatten
from talentlake.plans.silver import normalize
from talentlake.schema import BRONZE_SCHEMA, DETAIL_PAGES_SCHEMA, EXTRACTED_FIELDS, TEXT_COLUMNS
from talentlake.sources.tables import empty_as_null, table_path
from talentlake.vocab import ROLES

STREAM_POSTING_COLUMNS = ["page_id", "site", "url", "crawl_day", *EXTRACTED_FIELDS, "beneficios", "descricao_vaga"]
MARKET_DIMENSIONS = ["localizacao", "modelo_contrato", "nivel_experiencia"]


# ------------------------------------------------------------ sources

def table_stream(spark: SparkSession, folder: str, name: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A table, stored as one Parquet file or a folder of them, read as a stream.

    ``files_per_batch`` bounds the files of a micro-batch; by default a batch takes all new ones.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark streams a single file only if a pattern matches it.
    return reader.parquet(table_path(folder, name)[:-1] + "[t]")


def page_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    return table_stream(spark, folder, "detail_pages", DETAIL_PAGES_SCHEMA, files_per_batch)


def bronze_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    return table_stream(spark, folder, "bronze_postings", BRONZE_SCHEMA, files_per_batch)


def drain(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger; raise its failure."""
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise failure


# ------------------------------------------------------------ extraction

def start_extraction(pages: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Extract postings from a page stream into ``{out}/postings`` and ``{out}/quarantine``.

    Each batch parses its pages once (cached for the two writes) and writes
    both outputs under ``batch_id=N``, replacing what a previous attempt of
    the same batch wrote.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        postings = X.with_posting_fields(X.parse_detail_pages(batch)).persist()
        try:
            accepted, rejects = X.split_rejects(postings)
            flatten(accepted).select(*STREAM_POSTING_COLUMNS).write.mode("overwrite").parquet(
                f"{out}/postings/batch_id={batch_id}"
            )
            X.reject_report(rejects).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        finally:
            postings.unpersist()

    return (
        pages.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_stream_output(spark: SparkSession, path: str, columns) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


# ------------------------------------------------------------ complete-mode aggregates

def _start_complete(agg: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Run a complete-mode aggregate, replacing ``out`` with the full result each batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    return (
        agg.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def daily_fetches(pages: DataFrame) -> DataFrame:
    """Page rows and accepted page rows per (crawl_day, site).

    No watermark: a page counts toward its own crawl day however late it
    arrives. The state holds one row per day and site.
    """
    postings = X.with_posting_fields(X.parse_detail_pages(pages))
    return postings.groupBy("crawl_day", "site").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum((F.size("missing") == 0).cast("long")).alias("accepted"),
    )


def start_daily_fetches(pages: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    return _start_complete(daily_fetches(pages), out, checkpoint)


def row_digest(columns) -> "F.Column":
    """SHA-256 of a row's values (null-aware), a compact key for exact de-duplication."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def streaming_silver(bronze: DataFrame, as_of, roles=ROLES) -> DataFrame:
    """Silver rules on a stream of bronze rows, repeated rows dropped over the whole stream.

    Rows are de-duplicated on id plus a digest of all folded values, so the
    state keeps a fixed-size key per distinct row rather than whole texts.
    """
    landed = empty_as_null(bronze, TEXT_COLUMNS)
    titled = landed.withColumn("nome_vaga", T.fold_accents("nome_vaga"))
    kept = clean.filter_roles(titled, roles)
    folded = clean.fold_accents(kept, [c for c in TEXT_COLUMNS if c != "nome_vaga"])
    distinct = folded.withColumn("__digest", row_digest(folded.columns)).dropDuplicates(["id", "__digest"])
    return normalize(distinct.drop("__digest"), as_of)


def market_counts(silver: DataFrame) -> DataFrame:
    """Postings per (dimension, value) for location, contract and seniority, stacked."""
    stacked = silver.select(
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in MARKET_DIMENSIONS])
        ).alias("kv")
    ).select("kv.dimension", "kv.value")
    return stacked.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("postings"))


def start_market_counts(bronze: DataFrame, as_of, out: str, checkpoint: str) -> StreamingQuery:
    return _start_complete(market_counts(streaming_silver(bronze, as_of)), out, checkpoint)
