"""Physical plans that must hold however large the postings table is."""

from pyspark.sql import functions as F

from talentlake.operators import metrics
from talentlake.sources.workspace import stored


def test_small_measures_do_not_shuffle_the_postings(spark):
    postings = stored(
        spark,
        spark.range(100_000).select(
            "id", (F.col("id") % 5).cast("string").alias("localizacao"), F.sha2(F.col("id").cast("string"), 256).alias("descricao_vaga")
        ),
        "wide-postings",
    )
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "1MB")  # far below the postings' size, far above the five counts'
    try:
        out = metrics.with_location_count(postings)
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
        assert out.filter("quantidade_vagas_por_localizacao = 20000").count() == 100_000
    finally:
        spark.conf.set(threshold, before)
