"""Laws of the measures and plan shapes of the builds."""

import os

import pytest
from pyspark.sql import functions as F

from talentlake.jobs.postings import silver_rows
from talentlake.operators import metrics as M
from talentlake.plans.gold import build_gold
from talentlake.plans.silver import build_silver
from talentlake.schema import BRONZE_SCHEMA
from talentlake.sources.layers import read_layer, write_layer

from compare import rows_of_spark


@pytest.fixture(scope="module")
def silver(spark, data_dir):
    return silver_rows(spark, os.path.join(data_dir, "odd")).cache()


def test_join_backs_keep_rows_and_give_null_for_null_keys(spark, silver):
    n = silver.count()
    for fn, key, name in [
        (M.with_location_count, "localizacao", "quantidade_vagas_por_localizacao"),
        (M.with_contract_count, "modelo_contrato", "quantidade_por_contrato"),
        (M.with_seniority_count, "nivel_experiencia", "quantidade_por_nivel_experiencia"),
        (M.with_title_demand, "nome_vaga", "quantidade_vagas_por_cargo"),
    ]:
        out = fn(silver)
        assert out.count() == n
        assert out.filter(F.col(key).isNull() & F.col(name).isNotNull()).count() == 0
        assert out.filter(F.col(key).isNotNull() & F.col(name).isNull()).count() == 0
    assert M.with_avg_salary(silver.drop("salario")).columns == silver.drop("salario").columns


def test_work_mode_shares_sum_to_one(silver):
    shares = [r.percentual_vagas for r in M.share_by_work_mode(silver).collect()]
    assert abs(sum(shares) - 1) < 1e-12 and all(0 < s <= 1 for s in shares)


def test_empty_input_gives_empty_output(spark):
    empty = spark.createDataFrame([], BRONZE_SCHEMA)
    silver = build_silver(empty, "2024-11-13")
    assert silver.count() == 0 and build_gold(silver).count() == 0


def test_partitioning_does_not_change_gold(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    bronze = spark.read.schema(BRONZE_SCHEMA).parquet(f"{folder}/bronze_postings.parquet")
    a = build_gold(build_silver(bronze, "2024-11-13"))
    b = build_gold(build_silver(bronze.repartition(13, "empresa"), "2024-11-13"))
    assert rows_of_spark(a) == rows_of_spark(b)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_from_silver_layer_runs_no_python_and_prunes(spark, data_dir, scratch):
    write_layer(silver_rows(spark, os.path.join(data_dir, "sf0.001")), f"{scratch}/silver")
    gold = build_gold(read_layer(spark, f"{scratch}/silver"))
    plan = plan_of(gold)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    counts = M.count_by_contract(read_layer(spark, f"{scratch}/silver"))
    assert "ReadSchema: struct<modelo_contrato:string>" in plan_of(counts)


def test_silver_plan_folds_in_arrow_batches_only(spark, data_dir):
    plan = plan_of(silver_rows(spark, os.path.join(data_dir, "sf0.001")))
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" in plan


def test_dedupe_by_subset_keeps_lowest_id(spark):
    from talentlake.operators.clean import dedupe_postings

    rows = [(3, "a", "x"), (1, "a", "y"), (2, "b", "z"), (None, "b", "w"), (5, None, "v"), (4, None, "u")]
    df = spark.createDataFrame(rows, "id long, nome_vaga string, empresa string")
    got = {(r.id, r.nome_vaga, r.empresa) for r in dedupe_postings(df, subset=["nome_vaga"]).collect()}
    assert got == {(1, "a", "y"), (2, "b", "z"), (4, None, "u")}
    assert dedupe_postings(df.union(df)).count() == len(rows)
