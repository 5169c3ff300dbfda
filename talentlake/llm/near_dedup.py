"""Near copies by DartMinHash signatures, banded joining and exact verification.

Two texts are near copies when the sets of their five-word shingles have a
Jaccard similarity of 0.8 or more; chains of near copies form one class.

Signatures: every shingle is a region, as wide as its weight, at which darts
are thrown; a dart's rank, its place in the region and the coordinate it hits
come from hashes, so equal shingles get equal darts in every text. Only the
darts of low rank are thrown, about k ln k + 2k for k coordinates however
long the text is, and each coordinate keeps its earliest.

Joining: bands of eight coordinates are hashed to keys. Texts that share a key
are candidates; a text at similarity 0.8 misses another with probability
near 0.001, a closer one far less. Candidates are gathered into families
through the smallest text of each key, so no key lists its pairs. A family's
texts are then compared with each other inside tasks, in blocks of bounded
size, and only links that join two classes leave the task. A family of n texts
in blocks of m costs (n/m)**2 tasks.

Words are runs of characters other than space and tab to carriage return. A
text of one to four words has one shingle, all of it. Texts without words
(null too) are copies of each other. Copies with the same words in the same
order are collapsed before anything is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm.rows import ROW, numbered, without
from talentlake.llm.words import MULTIPLIER, mixed, powers, slices, text_bytes, word_hashes
from talentlake.operators.graph import connected_components
from talentlake.session import ship_package
from talentlake.sources.workspace import stored

SHINGLE_WORDS = 5
COORDINATES = 192
BANDS = 64
BAND_ROWS = 8
BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 500_000
# Elements that are signed at once, unless a single set has more.
SIGNED_ELEMENTS = 1 << 18

_BAND_COORDINATES = np.array(
    [np.random.default_rng(7 + b).choice(COORDINATES, BAND_ROWS, replace=False) for b in range(BANDS)]
)


def shingles(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's shingles in order, and the number before each text (and in all)."""
    n = np.diff(starts)
    counts = np.where(n >= SHINGLE_WORDS, n - SHINGLE_WORDS + 1, np.minimum(n, 1))
    before = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(before[-1]) + np.repeat(starts[:-1] - before[:-1], counts)
    left = np.repeat(starts[1:], counts) - at
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for j in range(SHINGLE_WORDS):
        out = out * np.uint64(MULTIPLIER) + np.where(left > j, padded[at + j], np.uint64(0))
    return mixed(out), before


def different(elements: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different shingles, and the number before each text (and in all)."""
    owner = np.repeat(np.arange(len(before) - 1), np.diff(before))
    order = np.lexsort((elements, owner))
    elements, owner = elements[order], owner[order]
    new = np.ones(len(order), bool)
    new[1:] = (elements[1:] != elements[:-1]) | (owner[1:] != owner[:-1])
    return elements[new], np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(before) - 1))])


def signatures(elements: np.ndarray, weights: np.ndarray, before: np.ndarray, k: int = COORDINATES) -> np.ndarray:
    """DartMinHash signatures of weighted sets: for each set, k dart names of 32 bits.

    Two signatures agree in a coordinate with probability equal to the sets' weighted Jaccard
    similarity. ``before`` is the number of elements before each set (and in all). Elements of
    weight over 1 take several regions of width 1. Empty sets get zeros. Sets are signed in
    portions, so that the memory needed does not grow with their number.
    """
    out = np.zeros((len(before) - 1, k), np.uint64)
    first = 0
    while first < len(out):
        last = max(first + 1, int(np.searchsorted(before, before[first] + SIGNED_ELEMENTS, "right")) - 1)
        part = slice(before[first], before[last])
        out[first:last] = _signed(elements[part], weights[part], before[first : last + 1] - before[first], k)
        first = last
    return out


def _signed(elements: np.ndarray, weights: np.ndarray, before: np.ndarray, k: int) -> np.ndarray:
    """The signatures of one portion of sets."""
    regions = np.ceil(weights).astype(np.int64)
    which = np.repeat(np.arange(len(elements)), regions)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(regions) - regions, regions)
    width = np.minimum(weights[which] - nth, 1.0)
    region = mixed(elements[which] + nth.astype(np.uint64) * np.uint64(MULTIPLIER))
    owner = np.repeat(np.arange(len(before) - 1), np.diff(before))[which]
    total = np.bincount(owner, width, len(before) - 1)
    out = np.zeros((len(before) - 1, k), np.uint64)
    pending = np.flatnonzero(total > 0)
    darts = k * (np.log(k) + 2)
    while len(pending):
        # Sets with a coordinate that no dart has hit are done again with twice the darts.
        mine = np.full(len(before) - 1, -1)
        mine[pending] = np.arange(len(pending))
        live = np.flatnonzero(mine[owner] >= 0)
        limit = np.zeros(len(before) - 1)
        limit[pending] = darts / total[pending]
        best = np.full(len(pending) * k, np.iinfo(np.uint64).max, np.uint64)
        rank, dart = np.zeros(len(live)), region[live]
        while len(live):
            dart = mixed(dart + np.uint64(MULTIPLIER))
            rank = rank - np.log(((dart >> np.uint64(11)) + np.uint64(1)) * 2.0**-53)
            near = rank < limit[owner[live]]
            live, rank, dart = live[near], rank[near], dart[near]
            other = mixed(dart)
            hit = (other >> np.uint64(40)) * 2.0**-24 < width[live]
            sets = owner[live][hit]
            order = (rank[hit] / limit[sets] * 2.0**31).astype(np.uint64) << np.uint64(32)
            name = other[hit] & np.uint64(0xFFFFFFFF)
            slot = mine[sets] * k + (dart[hit] % np.uint64(k)).astype(np.int64)
            np.minimum.at(best, slot, order | name)
        best = best.reshape(-1, k)
        full = (best != np.iinfo(np.uint64).max).all(1)
        out[pending[full]] = best[full] & np.uint64(0xFFFFFFFF)
        pending, darts = pending[~full], darts * 2
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words, starts = word_hashes(*text_bytes(batch.column("text")))
        found, before = different(*shingles(words, starts))
        signed = signatures(found, np.ones(len(found)), before)
        keys = np.full((len(signed), BANDS), np.uint64(0))
        for j in range(BAND_ROWS):
            keys = keys * np.uint64(MULTIPLIER) + signed[:, _BAND_COORDINATES[:, j]]
        keys = mixed(keys + np.arange(BANDS, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))
        # The words in order, as two sums, name a text.
        place = np.arange(len(words)) - np.repeat(starts[:-1], np.diff(starts))
        turned = words * powers(MULTIPLIER, int(place.max(initial=0)) + 1)[place]
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(x)]) for x in (turned, mixed(turned))]
        names = [(s[starts[1:]] - s[starts[:-1]]).view(np.int64) for s in sums]
        full = np.diff(before) > 0
        ends = np.concatenate([[0], np.cumsum(np.where(full, BANDS, 0))])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(ROW),
                batch.column("doc_id"),
                *map(pa.array, names),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[full].ravel().view(np.int64))),
            ],
            [ROW, "doc_id", "name1", "name2", "keys"],
        )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found, before = different(*shingles(*word_hashes(*text_bytes(batch.column("text")))))
        sets = [found[a:b] for a, b in zip(before[:-1], before[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(ROW),
                batch.column("family"),
                pa.array([len(s) for s in sets], pa.int32()),
                pa.array([s.tobytes() for s in sets], pa.binary()),
            ],
            [ROW, "family", "n", "shingles"],
        )


def _links(table: pa.Table, threshold: float) -> pa.Table:
    """Links that join the similar texts of one block, or of two, with no loops."""
    rows = table.column(ROW).to_numpy()
    order = np.argsort(rows)
    raw = table.column("shingles")
    sets = [np.frombuffer(raw[int(i)].as_py(), np.uint64) for i in order]
    rows = rows[order]
    sizes = np.array([len(s) for s in sets])
    signed = signatures(np.concatenate(sets), np.ones(sizes.sum()), np.concatenate([[0], np.cumsum(sizes)]))
    signed = signed.astype(np.uint16)
    # Five standard deviations below the threshold, a similar pair is never passed over.
    least = COORDINATES * threshold - 5 * np.sqrt(COORDINATES * threshold * (1 - threshold))
    group = np.arange(len(sets))
    links = []
    columns = np.ascontiguousarray(signed.T)
    for i in range(len(sets) - 1):
        agree = (columns[:, i + 1 :] == columns[:, i : i + 1]).sum(0, dtype=np.int16)
        for j in i + 1 + np.flatnonzero(agree >= least):
            if group[i] == group[j]:
                continue
            if min(sizes[i], sizes[j]) < threshold * max(sizes[i], sizes[j]):
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if common >= threshold * (sizes[i] + sizes[j] - common) - 1e-9:
                group[group == group[j]] = group[i]
                links.append((rows[i], rows[j]))
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _classes(rows: DataFrame, threshold: float) -> DataFrame:
    """Rows of (row number, doc_id, text) with the smallest row number of their class."""
    spark = rows.sparkSession
    ship_package(spark)
    signed = stored(
        spark,
        rows.mapInArrow(_sign, f"{ROW} long, doc_id long, name1 long, name2 long, keys array<long>"),
        "signatures",
    )
    texts = stored(spark, signed.groupBy("name1", "name2").agg(F.min(ROW).alias("node")), "texts")
    bands = signed.join(texts.select(F.col("node").alias(ROW)), ROW, "left_semi").select(
        F.col(ROW).alias("node"), F.explode("keys").alias("key")
    )
    # What is joined is stored first: Spark then knows its size, and sends it to all tasks or splits hot keys.
    first = stored(
        spark,
        bands.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("b")).filter("a < b").select("key", "a"),
        "shared-bands",
    )
    candidates = bands.join(first, "key").select("a", F.col("node").alias("b"))
    families = stored(spark, connected_components(candidates), "families")
    sets = stored(
        spark,
        rows.join(families.select(F.col("node").alias(ROW), F.col("component").alias("family")), ROW)
        .select(ROW, "family", "text")
        .mapInArrow(_shingle_sets, f"{ROW} long, family long, n int, shingles binary"),
        "shingle-sets",
    )
    blocks = sets.groupBy("family").agg(
        F.ceil(
            F.greatest(F.count("*") / F.lit(BLOCK_TEXTS), F.sum("n") / F.lit(BLOCK_SHINGLES))
        ).cast("int").alias("blocks")
    )
    mine = F.pmod(F.xxhash64(ROW), "blocks").cast("int")
    links = (
        sets.join(blocks, "family")
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            ROW, "family", "shingles", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j")
        )
        .groupBy("family", "i", "j")
        .applyInArrow(lambda table: _links(table, threshold), "a long, b long")
    )
    classes = stored(spark, connected_components(links), "classes")
    return (
        signed.drop("keys")
        .join(texts, ["name1", "name2"])
        .join(classes, "node", "left")
        .select(ROW, "doc_id", F.coalesce("component", "node").alias("class"))
    )


def _keepers(rows: DataFrame, threshold: float) -> DataFrame:
    classes = stored(rows.sparkSession, _classes(rows, threshold), "near-classes")
    first = stored(
        rows.sparkSession,
        classes.groupBy("class").agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)).alias("first"),
            F.count("*").alias("class_size"),
        ),
        "class-keepers",
    )
    return classes.join(first, "class").select(
        ROW,
        "doc_id",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        (F.col(ROW) == F.col(f"first.{ROW}")).alias("kept"),
    )


def near_copy_classes(
    df: DataFrame, threshold: float = 0.8, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per row of ``df``: doc_id, class_id (smallest doc_id in the class), class_size and kept."""
    rows = numbered(df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")))
    return _keepers(rows, threshold).drop(ROW)


def drop_near_copies(
    df: DataFrame, threshold: float = 0.8, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``df`` with one row left of each class, the one with the smallest doc_id; a null id comes last."""
    rows = numbered(df)
    slim = rows.select(ROW, F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return without(rows, _keepers(slim, threshold).filter(~F.col("kept")))
