"""Scores texts with a word-pair model smoothed by deleted interpolation.

A token's probability is a mixture of how often it follows the token before
it and how often it occurs at all. The weight of the first part depends on how
often the context was seen: contexts are put into buckets by the power of two
of their count, and each bucket's weight is learnt by expectation-maximisation
on held-out counts: every training token is predicted from the counts without
itself. Counts cover all training texts and are looked up in parts (see
``blocks``), so nothing that grows with the corpus is sent to every task.

Tokens are words (runs of characters other than space and tab to carriage
return, A-Z lower-cased) and one end per text, which is also the context of a
text's first token. A null text counts as empty: its only token is the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.llm.blocks import by_part, in_blocks, in_order, pack, unpack
from talentlake.llm.words import MULTIPLIER, mixed, text_bytes, word_hashes
from talentlake.session import ship_package
from talentlake.sources.workspace import stored

END = np.uint64(1)
BUCKETS = 64
# Ratios of the two parts' probabilities are counted in steps of an eighth of a power of two.
STEPS, LOWEST, RATIOS = 8, -40, 800
SENT_BYTES = 6  # of each hash; which part it belongs to tells more


def pack_counts(counts: np.ndarray) -> bytes:
    """64-bit counts, all low halves before the high ones, which are mostly 0 and shrink to nothing."""
    return pack(counts.astype(np.int64).view(np.int32).reshape(-1, 2).T)


def unpack_counts(sent: bytes) -> np.ndarray:
    return np.ascontiguousarray(unpack(sent, np.int32).reshape(2, -1).T).view(np.int64).ravel()


class Tokens:
    """A block's tokens and pairs, its different ones, and the order in which parts know them."""

    def __init__(self, table: pa.Table, parts: int):
        self.table = in_order(table)
        column = self.table.column("text").combine_chunks()
        words, starts = word_hashes(
            *text_bytes(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column), lower=True
        )
        self.ends = starts[1:] + np.arange(len(starts) - 1)
        self.starts = np.concatenate([[0], self.ends[:-1] + 1])
        tokens = np.insert(words, starts[1:], END)
        before = np.concatenate([[END], tokens[:-1]])
        self.train = np.repeat(
            self.table.column("train").combine_chunks().to_numpy(zero_copy_only=False).astype(bool),
            np.diff(np.append(self.starts, len(tokens))),
        )
        pairs = mixed(before * np.uint64(MULTIPLIER) + tokens)
        self.kinds = []
        for hashes in (tokens, pairs):
            different, which = np.unique(hashes, return_inverse=True)
            order, found = by_part(different, parts)
            self.kinds.append((different, which, order, dict(found)))
        self.context = np.concatenate([[-1], self.kinds[0][1][:-1]])
        self.context[0] = np.searchsorted(self.kinds[0][0], END)

    def counts(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Training counts of each token, of its context and of the pair."""
        out = []
        for name, (different, which, order, found) in zip(("words", "pairs"), self.kinds, strict=True):
            known = np.zeros(len(different))
            for part, sent in zip(answers.column("part").to_pylist(), answers.column(name), strict=True):
                if part in found:
                    known[order[found[part]]] = unpack_counts(sent.as_py())
            out.append((known, known[which]))
        return out[0][1], out[0][0][self.context], out[1][1]


def _ask(parts: int):
    def ask(table: pa.Table) -> pa.Table:
        """A block's different tokens and pairs with their training counts, by part."""
        block = Tokens(table, parts)
        rows: dict[int, list[bytes]] = {}
        for k, (different, which, order, found) in enumerate(block.kinds):
            count = np.bincount(which, block.train, len(different)).astype(np.int32)
            short = (different // np.uint64(parts)).view(np.uint8).reshape(-1, 8)[:, :SENT_BYTES]
            for part, at in found.items():
                row = rows.setdefault(part, [b"", pack(b"")] * 2)
                row[2 * k], row[2 * k + 1] = short[order[at]].tobytes(), pack(count[order[at]])
        columns = list(zip(*rows.values(), strict=True)) or [()] * 4
        return pa.table(
            {
                "part": pa.array(rows.keys(), pa.int64()),
                "block": pa.array([table.column("block")[0].as_py()] * len(rows), pa.int64()),
                **{
                    name: pa.array(column, pa.binary())
                    for name, column in zip(("words", "word_n", "pairs", "pair_n"), columns, strict=True)
                },
            }
        )

    return ask


def _answer(table: pa.Table) -> pa.Table:
    """To each block, the training counts over all blocks, and the part's number of words and tokens."""
    back, totals = {}, {}
    for name, counted in (("words", "word_n"), ("pairs", "pair_n")):
        sent = [np.frombuffer(x.as_py(), np.uint8).reshape(-1, SENT_BYTES) for x in table.column(name)]
        hashes = np.zeros((sum(map(len, sent)), 8), np.uint8)
        hashes[:, :SENT_BYTES] = np.concatenate(sent)
        own = np.concatenate([unpack(x.as_py(), np.int32) for x in table.column(counted)])
        _, which = np.unique(hashes.view(np.uint64).ravel(), return_inverse=True)
        total = np.bincount(which, own).astype(np.int64)
        totals[name] = int((total > 0).sum()), int(total.sum())
        cuts = np.cumsum([len(x) for x in sent])[:-1]
        back[name] = pa.array([pack_counts(x) for x in np.split(total[which], cuts)], pa.binary())
    n = len(table)
    return pa.table(
        {
            "block": table.column("block"),
            "part": table.column("part"),
            **back,
            "vocabulary": pa.array([totals["words"][0]] * n, pa.int64()),
            "tokens": pa.array([totals["words"][1]] * n, pa.int64()),
        }
    )


def _bucket(contexts: np.ndarray) -> np.ndarray:
    return np.frexp(contexts)[1].clip(0, BUCKETS - 1)


def _held_out(parts: int, vocabulary: int, tokens: int):
    def count(table: pa.Table, answers: pa.Table) -> pa.Table:
        """How often each ratio of pair to word probability occurs per bucket, each token left out."""
        block = Tokens(table, parts)
        word, context, pair = (x[block.train] - 1 for x in block.counts(answers))
        seen = context > 0
        word, context, pair = word[seen], context[seen], pair[seen]
        ratio = pair / context * (tokens - 1 + 0.5 * (vocabulary + 1)) / (word + 0.5)
        step = np.where(pair > 0, np.log2(np.maximum(ratio, 1e-12)) * STEPS - LOWEST * STEPS, 0)
        key = _bucket(context) * RATIOS + step.round().astype(np.int64).clip(0, RATIOS - 1)
        n = np.bincount(key)
        found = np.flatnonzero(n)
        return pa.table({"key": found, "n": n[found]})

    return count


def learn_weights(keys: np.ndarray, n: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The weight of the pair part in each bucket, by expectation-maximisation."""
    bucket, step = keys // RATIOS, keys % RATIOS
    ratio = np.where(step > 0, 2.0 ** (step / STEPS + LOWEST), 0.0)
    weights, total = np.full(BUCKETS, 0.5), np.bincount(bucket, n, BUCKETS)
    for _ in range(rounds):
        part = weights[bucket] * ratio
        share = part / (part + 1 - weights[bucket])
        weights = np.where(total > 0, np.bincount(bucket, n * share, BUCKETS) / np.maximum(total, 1), 0.0)
        weights = weights.clip(0, 1 - 1e-6)  # an unseen pair keeps a chance
    return weights


def _score(parts: int, vocabulary: int, tokens: int, weights: np.ndarray):
    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Tokens(table, parts)
        word, context, pair = block.counts(answers)
        base = (word + 0.5) / (tokens + 0.5 * (vocabulary + 1))
        weight = np.where(context > 0, weights[_bucket(context)], 0.0)
        mixture = weight * pair / np.maximum(context, 1) + (1 - weight) * base
        add = np.add.reduceat
        return pa.table(
            {
                "doc_id": block.table.column("doc_id"),
                "train": block.table.column("train"),
                "n_tokens": np.diff(np.append(block.starts, len(word))),
                "n_known": add((word > 0).astype(np.int64), block.starts),
                "base_score": add(np.log10(base), block.starts),
                "score": add(np.log10(mixture), block.starts),
            }
        )

    return score


def score_texts(df: DataFrame, train: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: doc_id, train, n_tokens, n_known, train_tokens, base_score and score.

    Texts for which ``train`` holds are learnt from. ``base_score`` is the log10 probability under
    single-token counts with 0.5 added, ``score`` that of the mixture.
    """
    spark = df.sparkSession
    ship_package(spark)
    docs, parts = in_blocks(df, doc_id, text, train=F.coalesce(train, F.lit(False)))
    blocks = docs.groupBy("block")
    answers = stored(
        spark,
        blocks.applyInArrow(
            _ask(parts), "part long, block long, words binary, word_n binary, pairs binary, pair_n binary"
        )
        .groupBy("part")
        .applyInArrow(_answer, "block long, part long, words binary, pairs binary, vocabulary long, tokens long"),
        "training-counts",
    )
    totals = answers.select("part", "vocabulary", "tokens").distinct().agg(F.sum("vocabulary"), F.sum("tokens"))
    vocabulary, tokens = (x or 0 for x in totals.first())
    known = answers.select("block", "part", "words", "pairs").groupBy("block")
    ratios = (
        blocks.cogroup(known)
        .applyInArrow(_held_out(parts, vocabulary, tokens), "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
        .toPandas()  # BUCKETS * RATIOS rows at most
    )
    weights = learn_weights(ratios.key.to_numpy(np.int64), ratios.n.to_numpy(np.int64))
    return (
        blocks.cogroup(known)
        .applyInArrow(
            _score(parts, vocabulary, tokens, weights),
            "doc_id long, train boolean, n_tokens long, n_known long, base_score double, score double",
        )
        .withColumn("train_tokens", F.lit(tokens).cast("long"))
    )
