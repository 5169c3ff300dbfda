"""Advertised pay: amounts in salary texts, and what a skill adds to pay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 'R$', then digits with dots between thousands and an optional comma with cents.
PAY_AMOUNT = r"(?iU)R\$\s*([0-9][0-9.]*(?:,[0-9]+)?)"
# A single amount after the word 'ate' (up to) is a ceiling without a floor.
PAY_CEILING = r"(?iU)(?<![\p{L}\p{N}])ate\s+R\$\s*[0-9]"


def pay_range(folded: Column) -> Column:
    """Smallest, largest and middle amount of an accent-folded salary text, as one struct.

    Texts without an amount, null ones too, give three nulls; 'ate R$ 8.000'
    has no smallest amount and 8000 as its middle.
    """
    amounts = F.transform(
        F.regexp_extract_all(folded, F.lit(PAY_AMOUNT), 1),
        lambda a: F.replace(F.replace(a, F.lit("."), F.lit("")), F.lit(","), F.lit(".")).cast("double"),
    )
    low, high = F.array_min(amounts), F.array_max(amounts)
    ceiling = (F.size(amounts) == 1) & folded.rlike(PAY_CEILING)
    return F.struct(
        F.when(~ceiling, low).alias("salario_min"),
        high.alias("salario_max"),
        ((low + high) / 2).alias("salario"),
    )


def skill_premium(rows: DataFrame) -> DataFrame:
    """Per skill: how much more its postings pay than others of the same title and seniority.

    ``rows`` have nome_vaga, nivel_experiencia, principais_habilidades and
    salario; those without a salary don't count. Only groups with postings
    both with and without the skill are compared, weighted by those with it.
    Each row adds to its group's total (skill null) and to each of its skills,
    so what is shuffled are sums, at most one per group and skill from a task.
    """
    group = ["nome_vaga", "nivel_experiencia"]
    none = F.array(F.lit(None).cast("string"))
    sums = (
        rows.filter(F.col("salario").isNotNull())
        .select(*group, "salario", F.explode(F.concat(none, F.array_distinct("principais_habilidades"))).alias("skill"))
        .groupBy(*group, "skill")
        .agg(F.count("*").alias("n"), F.sum("salario").alias("pay"))
    )
    everyone = Window.partitionBy(*group)
    total = [F.max(F.when(F.col("skill").isNull(), F.col(c))).over(everyone).alias(f"all_{c}") for c in ("n", "pay")]
    gap = F.col("pay") / F.col("n") - (F.col("all_pay") - F.col("pay")) / (F.col("all_n") - F.col("n"))
    return (
        sums.select("*", *total)
        .filter("skill IS NOT NULL AND n < all_n")
        .groupBy("skill")
        .agg(F.sum("n").alias("postings"), (F.sum(gap * F.col("n")) / F.sum("n")).alias("premium"))
    )
