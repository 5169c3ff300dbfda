"""Drops lines that many documents share: menus, footers, licence notices.

A line's key is the line without white space at its ends, A-Z lower-cased.
Keys are hashed to 128 bits; only the hashes are counted and shuffled. A key
found in at least ``min_docs`` documents loses all its lines everywhere; the
rest are joined again in their order.

Every row is a document. A null text counts as empty and has one empty line;
empty keys are never dropped. Dropping every line leaves an empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.sources.workspace import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ENDS = " \t\n\x0b\f\r"


def _text_key(text: Column) -> Column:
    """128 bits that stand for a text: its copies share their dropped lines."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def line_keys(text: str) -> Column:
    """For each line of a text, the MD5 of its key; null for an empty key.

    It is text because Spark finds the different elements of an array by hashing only for
    simple types; structs and bytes it compares all with all.
    """
    return F.expr(
        f"""transform(
              transform(split({text}, '\\n', -1),
                        l -> translate(trim(BOTH '{ENDS}' FROM l), '{UPPER}', '{LOWER}')),
              k -> IF(k = '', NULL, md5(k)))"""
    )


def drop_shared_lines(df: DataFrame, min_docs: int = 10, text: str = "text") -> DataFrame:
    """``df`` with the text's shared lines gone, and n_lines (before) and n_dropped added.

    The columns n_lines and n_dropped are replaced if ``df`` has them.
    """
    spark = df.sparkSession
    # The row travels as one value, so that no column of it can clash with another.
    own = F.coalesce(F.col(text), F.lit(""))
    docs = df.select(F.struct(*df.columns).alias("row"), own.alias("text")).withColumn("doc", _text_key(F.col("text")))
    keyed = stored(spark, docs.select("doc", line_keys("text").alias("keys")), "line-keys")
    # What is joined is stored first: Spark then knows its size, and sends it to all tasks or splits hot keys.
    shared = stored(
        spark,
        keyed.select(F.explode(F.array_distinct("keys")).alias("key"))
        .filter("key IS NOT NULL")
        .groupBy("key")
        .count()
        .filter(F.col("count") >= min_docs)
        .select("key"),
        "shared-lines",
    )
    dropped = stored(
        spark,
        keyed.select("doc", F.posexplode("keys").alias("pos", "key"))
        .join(shared, "key")
        .groupBy("doc")
        .agg(F.collect_set("pos").alias("gone")),
        "dropped-lines",
    )
    left = F.expr("transform(array_except(sequence(0, size(lines) - 1), gone), i -> lines[i])")
    added = [c for c in ("n_lines", "n_dropped") if c not in df.columns]
    out = {
        text: F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.coalesce(F.size("gone"), F.lit(0)).cast("long"),
    }
    return (
        docs.join(dropped, "doc", "left")
        # Exploding the one list settles it: merged into the steps below, it would be split anew for every line.
        .select("*", F.explode(F.array(F.split("text", "\n", -1))).alias("lines"))
        .select(*[out[c].alias(c) if c in out else F.col("row").getField(c).alias(c) for c in [*df.columns, *added]])
    )
