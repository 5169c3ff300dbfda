"""Approximate nearest neighbours by cosine: inverted lists scanned dimension block by block.

Vectors are filed under the nearest of some centres, fitted on a bounded
sample; a query searches the lists whose centres are nearest, as many as the
sample needs for the wanted recall. Vectors are rotated at random, so that the
first coordinates tell about the whole distance. A scan takes them in blocks of
columns and after each block drops the candidates whose partial distance is,
by a hypothesis test, too large for the query's best so far. Survivors are
scored exactly on the original vectors in double precision.

Lists and queries meet in slabs of bounded size, however large a list is or
how many vectors are the same. Vectors that are null, zero, hold a null or
non-finite component or have another length than most take no part. Repeated
rows are candidates of their own. Equal scores go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.session import ship_package
from talentlake.sources.workspace import stored

COLUMNS = 16
# Standard deviations by which a partial distance must miss the bound.
CAUTION = 2.5
SLAB_VECTORS, SLAB_QUERIES = 8192, 2048
SCANNED_AT_ONCE = 1024


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_lists(sample: np.ndarray, n_lists: int, k: int, recall: float, seed: int = 5) -> tuple[np.ndarray, int]:
    """Centres of the lists, and how many a query must search; by spherical k-means on unit vectors."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(n_lists, len(sample)), replace=False)]
    for _ in range(10):
        near = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    near = (sample @ centres.T).argmax(1)
    queries = rng.choice(len(sample), min(500, len(sample)), replace=False)
    alike = sample[queries] @ sample.T
    alike[np.arange(len(queries)), queries] = -2
    best = np.argsort(-alike, axis=1)[:, :k]
    turn = np.argsort(np.argsort(-(sample[queries] @ centres.T), axis=1), axis=1)
    needed = np.take_along_axis(turn, near[best], axis=1).ravel() + 1
    return centres, int(np.ceil(np.quantile(needed, recall)))


def scan(queries: np.ndarray, vectors: np.ndarray, q_ids: np.ndarray, v_ids: np.ndarray, k: int, turn: np.ndarray):
    """(query number, vector number, cosine) of each query's k nearest, found by adaptive scanning."""
    size = queries.shape[1]
    q_unit, v_unit = _unit(queries), _unit(vectors)
    q, v = (q_unit @ turn).astype(np.float32), (v_unit @ turn).astype(np.float32)
    best = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    bound = np.full(len(q), np.inf)
    for first in range(0, len(v), SCANNED_AT_ONCE):
        part = v[first : first + SCANNED_AT_ONCE]
        done = min(COLUMNS, size)
        a, b = q[:, :done], part[:, :done]
        partial = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
        i, j = np.nonzero(partial * (size / done) <= (bound * (1 + CAUTION / done**0.5) ** 2)[:, None] + 1e-5)
        distance = partial[i, j]
        while done < size and len(i):
            upto = min(done + COLUMNS, size)
            distance = distance + ((q[i, done:upto] - part[j, done:upto]) ** 2).sum(1)
            done = upto
            slack = (1 + CAUTION / done**0.5) ** 2 if done < size else 1.0
            near = distance * (size / done) <= bound[i] * slack + 1e-5
            i, j, distance = i[near], j[near], distance[near]
        other = q_ids[i] != v_ids[j + first]
        i, j = i[other], j[other] + first
        cosine = np.zeros(len(i))
        for c in range(size):  # in one order for all, so that equal vectors get equal scores
            cosine += q_unit[i, c] * v_unit[j, c]
        best = [np.concatenate(x) for x in zip(best, (i, j, cosine), strict=True)]
        order = np.lexsort((v_ids[best[1]], -best[2], best[0]))
        best = [x[order] for x in best]
        start = np.flatnonzero(np.diff(best[0], prepend=-1))
        nth = np.arange(len(best[0])) - np.repeat(start, np.diff(np.append(start, len(best[0]))))
        last = nth == k - 1
        bound[best[0][last]] = 2 - 2 * best[2][last]
        best = [x[nth < k] for x in best]
    return best


def nearest(
    df: DataFrame,
    is_query: Column,
    k: int = 5,
    recall: float = 0.97,
    max_sample: int = 10_000,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Each query's k nearest other rows: query_id, rank (from 1), vec_id and score.

    ``max_sample`` bounds the vectors that the lists are fitted on; all are indexed and searched.
    """
    spark = df.sparkSession
    ship_package(spark)
    sound = (
        df.select(
            F.col(vec_id).cast("long").alias("id"),
            F.col(vector).cast("array<double>").alias("v"),
            F.coalesce(is_query, F.lit(False)).alias("asks"),
        )
        .dropna(subset=["id", "v"])
        .filter("forall(v, x -> x IS NOT NULL AND abs(x) < double('Infinity')) AND exists(v, x -> x <> 0)")
    )
    sizes = sound.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    empty = "query_id long, rank int, vec_id long, score double"
    if not sizes:
        return spark.createDataFrame([], empty)
    size, count = sizes[0]
    sound = sound.filter(F.size("v") == size)
    picked = sound.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < (max_sample << 30) // max(count, max_sample))
    sample = np.array([r.v for r in picked.select("v").collect()]).reshape(-1, size)  # about max_sample
    if not len(sample):
        sample = np.ones((1, size))
    centres, probes = fit_lists(_unit(sample), int(min(1024, count // 2000 + 1)), k, recall)
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(size, size)))[0]

    def file(batches):
        """The lists of each vector: its own, and those it searches if it is a query."""
        for batch in batches:
            column = batch.column("v")
            x = np.array(column.flatten()).reshape(len(batch), size)
            order = np.argsort(-(_unit(x) @ centres.T), axis=1, kind="stable")[:, :probes].astype(np.int32)
            ends = pa.array(np.arange(len(x) + 1) * order.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(ends, pa.array(order.ravel()))],
                [*batch.schema.names, "lists"],
            )

    filed = stored(spark, sound.mapInArrow(file, "id long, v array<double>, asks boolean, lists array<int>"), "lists")
    vectors = filed.select("id", "v", F.col("lists")[0].alias("list"))
    slabs = vectors.groupBy("list").agg((F.floor(F.count("*") / SLAB_VECTORS) + 1).alias("slabs"))
    queries = filed.filter("asks").select("id", "v", F.explode("lists").alias("list"))
    q_slabs = queries.groupBy("list").agg((F.floor(F.count("*") / SLAB_QUERIES) + 1).alias("q_slabs"))
    plan = stored(spark, slabs.join(q_slabs, "list"), "slabs")
    key = F.xxhash64("id", F.lit(1))
    left = queries.join(plan, "list").select(
        F.col("id").alias("q_id"), F.col("v").alias("q"), F.col("list").alias("q_list"), F.pmod(key, "q_slabs").alias("q_b"), F.explode(F.expr("sequence(0, slabs - 1)")).alias("q_a")
    )
    right = vectors.join(plan, "list").select(
        "id", "v", "list", F.pmod(key, "slabs").alias("a"), F.explode(F.expr("sequence(0, q_slabs - 1)")).alias("b")
    )

    def search(asked: pa.Table, listed: pa.Table) -> pa.Table:
        (q_ids, q), (v_ids, v) = (
            (t.column(i).to_numpy(), np.array(t.column(x).combine_chunks().flatten()).reshape(-1, size))
            for t, i, x in ((asked, "q_id", "q"), (listed, "id", "v"))
        )
        if not len(q_ids) or not len(v_ids):
            i = j = np.empty(0, np.int64)
            cosine = np.empty(0)
        else:
            i, j, cosine = scan(q, v, q_ids, v_ids, k, turn)
        return pa.table({"query_id": q_ids[i], "vec_id": v_ids[j], "score": cosine})

    found = left.groupBy("q_list", "q_a", "q_b").cogroup(right.groupBy("list", "a", "b")).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
