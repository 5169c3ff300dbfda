"""Mixes sources to target weights, repeating scarce ones only so often.

All sources together are to give as many words as they hold now, shared by
weight. No source is repeated more than ``max_epochs`` times: what it can't
give is shared among the others by weight, until none is above its limit.
This is water-filling: there is one level, words per unit of weight, that
every source reaches unless its limit lies below.

Each document is then taken a whole number of times, and one seeded draw per
document decides who is taken once more: those with the smallest draws, as long
as the source's target allows. The first that would go beyond it ends a round;
the next round is for documents small enough for what is left, so that a long
document does not decide how near the mix comes. The last round may go beyond
the target if that comes nearer. Repeated rows (same id and text)
share their draw. The same rows and seed give the same mix in any order and
partitioning.

Words are runs of characters other than space and tab to carriage return; a
null text has none. Rows without a source form a source of their own, last in
order. Documents without words are taken as often as the others; a source
without any words has the target 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.sources.workspace import stored

WORD = r"[^\x20\x09-\x0D]+"
# Draws have 63 bits; their first 16 sort a source's documents into cells, so that the place
# where the target is reached is found from cell sums and the documents of one cell.
CELL_SHIFT = 47
ROUNDS = 4


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Per source: source_size and target, from rows of (source, size).

    The windows run over one row per source. Weights repeat over the sources in code point order.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("_full", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(in_order) - 1) % len(weights) + 1)
    )
    # If the sources that fill up first are full, the rest can reach this level; the highest is true.
    left = F.sum("source_size").over(everything) - F.coalesce(
        F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    level = left / F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("_weight", weight)
        .withColumn("_limit", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("_full", F.col("_limit") / F.col("_weight"))
        .withColumn("_level", level)
        .withColumn("_level", F.max("_level").over(everything))
        .select("source", "source_size", F.least("_limit", F.col("_weight") * F.col("_level")).alias("target"))
    )


# Whether a document is taken once more: it fitted into a round and came before the round's end.
_AGAIN = "exists(rounds, r -> size <= r.fits AND draw <= r.upto)"


def _next_round(sizes: DataFrame, state: DataFrame, last: bool) -> DataFrame:
    """Take more documents, in order of their draws, that fit into what is left of their source's target.

    ``state`` has one row per source. The round is added to its ``rounds``, and ``rest`` shrinks.
    """
    fits = F.col("rest") * (2 if last else 1)
    # Several columns name the source, so that a null one meets itself in every join.
    fitting = sizes.join(
        state.select(F.col("source").alias("s"), "rest", "rounds", fits.alias("fits")), F.col("source").eqNullSafe(F.col("s"))
    ).filter(f"size > 0 AND size <= fits AND NOT {_AGAIN}")
    cell = F.shiftright("draw", CELL_SHIFT)
    by_cell, by_draw = (Window.partitionBy("s").orderBy(c) for c in ("cell", "draw"))
    cells = (
        fitting.groupBy("s", "rest", cell.alias("cell"))
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(by_cell) - F.col("words"))
    )
    reached = cells.filter("before <= rest AND rest < before + words").select(F.col("s").alias("t"), "cell", "before")
    allowed = F.col("total") - (F.col("words") / 2 if last else F.lit(0)) <= F.col("rest")
    cuts = (
        fitting.join(reached, F.col("s").eqNullSafe(F.col("t")) & (cell == F.col("cell")))
        .groupBy("s", "rest", "cell", "before", "draw")
        .agg(F.sum("size").alias("words"))
        .withColumn("total", F.col("before") + F.sum("words").over(by_draw))
        .groupBy(F.col("s").alias("cut"), "cell", "before")
        # Totals grow with the draws, so those allowed come first.
        .agg(F.max(F.when(allowed, F.col("draw"))).alias("draw"), F.max(F.when(allowed, F.col("total"))).alias("total"))
        .select(
            "cut",
            F.coalesce("draw", F.shiftleft("cell", CELL_SHIFT) - 1).alias("upto"),
            F.coalesce("total", "before").alias("taken"),
        )
    )
    everyone = cells.groupBy(F.col("s").alias("each")).agg(F.sum("words").alias("all_words"))
    upto = F.coalesce("upto", F.lit((1 << 63) - 1))  # without a cut, all that fit are taken
    return (
        state.join(cuts, F.col("source").eqNullSafe(F.col("cut")), "left")
        .join(everyone, F.col("source").eqNullSafe(F.col("each")), "left")
        .select(
            *[c for c in state.columns if c not in ("rest", "rounds")],
            F.concat("rounds", F.array(F.struct(fits.alias("fits"), upto.alias("upto")))).alias("rounds"),
            (F.col("rest") - F.coalesce("taken", "all_words", F.lit(0))).alias("rest"),
        )
    )


def _plan(sizes: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Per source: whole repetitions, and the rounds that tell who is taken once more."""
    spark = sizes.sparkSession
    share = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    state = stored(
        spark,
        source_targets(sizes, weights, max_epochs)
        .withColumn("whole", share.cast("int"))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("rounds", F.array().cast("array<struct<fits:double,upto:bigint>>")),
        "source-targets",
    )
    for i in range(ROUNDS):
        state = stored(spark, _next_round(sizes, state, last=i == ROUNDS - 1), "mix-plan")
    return state.select(F.col("source").alias("planned"), "source_size", "target", "whole", "rounds")


def _drawn(df: DataFrame, seed: int, doc_id: str, text: str, source: str) -> DataFrame:
    """Each row as one value (so that no column of it can clash), with its source, words and draw."""
    return df.select(
        F.struct(*df.columns).alias("row"),
        F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), 1).alias("draw"),
    )


def repetitions(
    df: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_epochs: float = 3,
    seed: int = 17,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """One row per row of ``df``: doc_id, size, source_size, target (of its source) and repeats."""
    slim = _drawn(df, seed, doc_id, text, source).select(F.col("row").getField(doc_id).alias("doc_id"), "source", "size", "draw")
    sizes = stored(df.sparkSession, slim, "word-counts")
    return _with_repeats(sizes, _plan(sizes, weights, max_epochs)).select("doc_id", "size", "source_size", "target", "repeats")


def _with_repeats(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """How often each row is taken; ``plan`` has one row per source."""
    repeats = F.expr(f"whole + int({_AGAIN})").alias("repeats")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("planned"))).select("*", repeats)


def mix(
    df: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_epochs: float = 3,
    seed: int = 17,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """The mix itself: each row of ``df`` as often as it is taken, with its columns."""
    drawn = _drawn(df, seed, doc_id, text, source)
    sizes = stored(df.sparkSession, drawn.drop("row"), "word-counts")
    return (
        _with_repeats(drawn, _plan(sizes, weights, max_epochs))
        .select("row", F.explode(F.array_repeat(F.lit(1), F.col("repeats"))))
        .select(*[F.col("row").getField(c).alias(c) for c in df.columns])
    )
