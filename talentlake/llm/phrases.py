"""Mines collocations: phrases whose words stand together far more often than apart.

Texts are read as a weighted de Bruijn graph: an edge is a run of words of the
longest length, its nodes are the shorter runs at its ends. Only edges are
counted: each word gives one, the run that starts with it, cut short where a
piece of text ends. A shorter phrase occurs as often as the flow through its
node: all edges that begin with it, plus the pieces that end with it.

Most runs are rare, and there are nearly as many as words. So blocks of text
first ask, by hashes, how often each of their runs occurs in all texts (see
``blocks``). An edge is followed only as far as its run reaches ``min_count``, and
where it stops counts as an end. A clash of hashes lets an edge run on, which
changes no sum, so all counts are exact; and what is left to be shuffled as
text is small.

Paths without branches are compacted: a phrase is dropped if ``absorb_percent``
or more of its occurrences lie in one longer phrase. It is enough to look one
word further on either side, as every longer phrase around it is rarer.

A candidate's score compares it with the two parts of its best-known cut, the
one that scores lowest: 2,000,000 * n(phrase) / (n(first part) + n(rest)).

Texts are lower-cased (A-Z) and split into pieces at punctuation and line
breaks, and into words at spaces and tabs. Null texts count as empty, rows
without a language as language ``und``. Repeated rows count each time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.llm.blocks import by_part, in_blocks, pack, unpack
from talentlake.llm.words import INVERSE, MULTIPLIER, mixed, powers, text_bytes
from talentlake.session import ship_package
from talentlake.sources.workspace import stored

LONGEST = 4
SCALE = 2_000_000
RANKING_GROUPS = 256  # a language's phrases are ranked in so many groups before the best are compared

WORD, GAP, BREAK = range(3)
_KINDS = np.zeros(256, np.uint8)
_KINDS[[9, 32]] = GAP
_KINDS[[*b".,;:!?", *range(10, 14)]] = BREAK
_LOWERED = np.arange(256, dtype=np.uint8)
_LOWERED[65:91] += 32
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def _hash_texts(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each text's bytes; equal in every task."""
    data, starts = text_bytes(texts)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(MULTIPLIER, len(data)), out=sums[1:])
    return mixed((sums[starts[1:]] - sums[starts[:-1]]) * powers(INVERSE, len(data) + 1)[starts[:-1]])


def _whole(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks)


class Words:
    """A block's words, and its runs of up to LONGEST words within a piece, as numbers."""

    def __init__(self, table: pa.Table):
        data, starts = text_bytes(_whole(table.column("text")))
        kind = _KINDS[data]
        inner = np.concatenate([[False], kind == WORD, [False]])
        ends = np.zeros(len(data) + 1, bool)
        ends[starts] = True
        begins = np.flatnonzero(inner[1:] & (~inner[:-1] | ends))
        stops = np.flatnonzero(inner[:-1] & (~inner[1:] | ends))
        spelled = np.concatenate([[0], np.cumsum(stops - begins)])
        letters = _LOWERED[data[kind == WORD]]
        words = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(spelled), pa.py_buffer(letters))
        coded = words.dictionary_encode()
        languages = _whole(table.column("lang")).dictionary_encode()
        text_of = np.searchsorted(starts, begins, "right") - 1
        language = languages.indices.to_numpy().astype(np.int64)[text_of]
        # The same word in two languages is two words.
        both, self.word = np.unique(language << 32 | coded.indices.to_numpy(), return_inverse=True)
        self.spelling = coded.dictionary.take(pa.array(both & 0xFFFFFFFF))
        self.language = languages.dictionary.take(pa.array(both >> 32))
        # Pieces end at a break or with the text.
        piece = np.concatenate([[0], np.cumsum(kind == BREAK)])[begins] + text_of
        runs_on = np.append(piece[1:] == piece[:-1], False)[: len(begins)]
        known = mixed(_hash_texts(self.spelling) + mixed(_hash_texts(self.language) * np.uint64(MULTIPLIER)))
        # For runs of one word, two and so on: where they start, their numbers in this block, and
        # for each number a hash. A run's number joins that of the run without its last word and the word's.
        self.runs = [(np.arange(len(begins)), self.word, known)]
        for k in range(1, LONGEST):
            at, which, hashes = self.runs[-1]
            on = runs_on[at + k - 1]
            keys, numbers = np.unique(which[on] << 32 | self.word[at[on] + k], return_inverse=True)
            told = mixed(hashes[keys >> 32] * np.uint64(MULTIPLIER) + known[keys & 0xFFFFFFFF] + np.uint64(k))
            self.runs.append((at[on], numbers, told))
        self.hashes = np.concatenate([hashes for *_, hashes in self.runs])


def _ask(parts: int):
    def ask(table: pa.Table) -> pa.Table:
        """A block's different runs, and how often it has them, by part."""
        block = Words(table)
        counts = np.concatenate([np.bincount(which) for _, which, _ in block.runs]).astype(np.int32)
        order, found = by_part(block.hashes, parts) if len(counts) else (counts, ())
        short = (block.hashes // np.uint64(parts)).astype(np.uint32)  # the part tells the rest
        rows = [(part, short[order[at]].tobytes(), pack(counts[order[at]])) for part, at in found]
        part, sent, n = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.table(
            {
                "part": pa.array(part, pa.int64()),
                "block": pa.array([table.column("block")[0].as_py()] * len(rows), pa.int64()),
                "hashes": pa.array(sent, pa.binary()),
                "counts": pa.array(n, pa.binary()),
            }
        )

    return ask


def _answer(min_count: int):
    def answer(table: pa.Table) -> pa.Table:
        """To each block, which of its hashes occur often enough over all blocks."""
        sent = [np.frombuffer(x.as_py(), np.uint32) for x in table.column("hashes")]
        counts = np.concatenate([unpack(x.as_py(), np.int32) for x in table.column("counts")])
        _, which = np.unique(np.concatenate(sent), return_inverse=True)
        often = (np.bincount(which, counts) >= min_count)[which]
        cuts = np.cumsum([len(x) for x in sent])[:-1]
        flags = pa.array([pack(np.packbits(x)) for x in np.split(often, cuts)], pa.binary())
        return pa.table({"block": table.column("block"), "part": table.column("part"), "often": flags})

    return answer


def _edges(parts: int):
    def edges(table: pa.Table, answers: pa.Table) -> pa.Table:
        """The edges of one block and how often it has them; and, as an empty phrase, its words per language."""
        block = Words(table)
        if not len(block.word):
            return pa.table({"lang": pa.array([], pa.string()), "phrase": pa.array([], pa.string()), "n": pa.array([], pa.int64())})
        often = np.zeros(len(block.hashes), bool)
        order, found = by_part(block.hashes, parts)
        flags = dict(zip(answers.column("part").to_pylist(), answers.column("often"), strict=True))
        for part, at in found:
            often[order[at]] = np.unpackbits(unpack(flags[part].as_py(), np.uint8), count=at.stop - at.start)
        length = np.zeros(len(block.word), np.int64)
        seen = 0
        for k, (at, which, hashes) in enumerate(block.runs):
            length[at[often[seen:][which] & (length[at] == k)]] = k + 1
            seen += len(hashes)
        starts, counts = [], []
        for k, (at, which, hashes) in enumerate(block.runs):
            whole = length[at] == k + 1
            n, start = np.bincount(which[whole], minlength=len(hashes)), np.zeros(len(hashes), np.int64)
            start[which[whole]] = at[whole]
            starts.append(start[n > 0])
            counts.append(n[n > 0])
        start, n = np.concatenate(starts), np.concatenate(counts)
        word = np.append(block.word, np.zeros(LONGEST, np.int64))
        spelled = block.spelling.cast(pa.string())
        phrase = pc.binary_join_element_wise(
            *[spelled.take(pa.array(word[start + k], mask=length[start] <= k)) for k in range(LONGEST)],
            " ",
            null_handling="skip",
        )
        languages = block.language.take(pa.array(block.word)).value_counts()
        return pa.table(
            {
                "lang": pa.concat_arrays(
                    [x.cast(pa.string()) for x in (block.language.take(pa.array(block.word[start])), languages.field(0))]
                ),
                "phrase": pa.concat_arrays([phrase, pa.array([""] * len(languages), pa.string())]),
                "n": pa.concat_arrays([pa.array(n, pa.int64()), languages.field(1)]),
            }
        )

    return edges


def phrase_counts(
    df: DataFrame, min_count: int = 30, doc_id: str = "doc_id", text: str = "text", lang: str = "lang"
) -> DataFrame:
    """Rows of (lang, phrase, words, n) for every phrase of one to four words that occurs ``min_count`` times.

    A row with an empty phrase and 0 words holds the number of all words of a language.
    """
    spark = df.sparkSession
    ship_package(spark)
    docs, parts = in_blocks(df, doc_id, text, lang=F.coalesce(lang, F.lit("und")))
    blocks = docs.select("block", "text", "lang").groupBy("block")
    answers = (
        blocks.applyInArrow(_ask(parts), "part long, block long, hashes binary, counts binary")
        .groupBy("part")
        .applyInArrow(_answer(min_count), "block long, part long, often binary")
    )
    edges = (
        blocks.cogroup(answers.groupBy("block"))
        .applyInArrow(_edges(parts), "lang string, phrase string, n long")
        .groupBy("lang", "phrase")
        .agg(F.sum("n").alias("n"))
    )
    node = F.expr("transform(sequence(1, size(words)), k -> struct(array_join(slice(words, 1, k), ' ') AS phrase, k AS words))")
    flow = (
        edges.withColumn("words", F.split("phrase", " "))
        .select("lang", "n", F.inline(F.when(F.col("phrase") == "", F.expr("array(struct('' AS phrase, 0 AS words))")).otherwise(node)))
        .groupBy("lang", "phrase", "words")
        .agg(F.sum("n").alias("n"))
    )
    return stored(spark, flow.filter((F.col("n") >= min_count) | (F.col("words") == 0)), "phrase-counts")


def collocations(
    df: DataFrame,
    min_count: int = 30,
    absorb_percent: int = 80,
    top: int = 2000,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r (counts of it and its parts), n and score."""
    counts = phrase_counts(df, min_count, doc_id, text, lang)
    known = counts.filter("words > 0").select("lang", "phrase", "n")
    longer = counts.filter("words > 1").withColumn("w", F.split("phrase", " "))
    around = (
        longer.filter("words > 2")
        .select("lang", "n", F.explode(F.expr("array(slice(w, 1, words - 1), slice(w, 2, words - 1))")).alias("inner"))
        .groupBy("lang", F.array_join("inner", " ").alias("phrase"))
        .agg(F.max("n").alias("most"))
    )
    left = (
        longer.join(around, ["lang", "phrase"], "left")
        .filter(f"most IS NULL OR 100 * CAST(most AS DECIMAL(20)) < {absorb_percent} * CAST(n AS DECIMAL(20))")
        .select("lang", "phrase", F.col("n").alias("a"), "w", "words")
    )
    parts = left.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"), "w", "words")
    for name, part in (("l", "slice(w, 1, k)"), ("r", "slice(w, k + 1, words - k)")):
        counted = known.select("lang", F.col("phrase").alias("part"), F.col("n").alias(name))
        parts = parts.withColumn("part", F.array_join(F.expr(part), " ")).join(counted, ["lang", "part"]).drop("part")
    score = F.expr(f"({SCALE} * CAST(a AS DECIMAL(20))) DIV (CAST(l AS DECIMAL(20)) + CAST(r AS DECIMAL(20)))")
    scored = (
        parts.withColumn("score", score)
        .groupBy("lang", "phrase")
        .agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
        .select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score")
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_GROUPS))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", group).orderBy(*order)))
    totals = counts.filter("words = 0").select("lang", F.col("n").alias("n"))
    return (
        best.filter(F.col("rank") <= top)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
        .filter(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
