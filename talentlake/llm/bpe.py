"""Byte-level BPE: texts to token ids and back, with a published rank table.

Each match of the split pattern is merged on its own. The pairs waiting to
be merged sit in one bucket per merge rank; a bitmap of two levels marks
the ranks whose buckets hold something, so the next merge is found by two
find-first-set steps however long the piece is. Merges leave outdated pairs
behind in the buckets; they are skipped when they come up. A piece of n bytes
costs O(n log n), which matters for base64 blobs and texts without spaces.

Defined results: a null text has no tokens, like an empty one; other columns
pass through; a column that has the output's name is replaced.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from talentlake.llm.words import SLICE_ROWS, slices
from talentlake.session import ship_package

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Merged pieces a task remembers; it starts afresh when they are more.
MEMO_PIECES = 700_000


class ByteBPE:
    """Encoder and decoder for one rank table (lines of base64 token and rank)."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in rank_file.splitlines() if line)
        }
        tokens = {rank: token for token, rank in self.ranks.items()}
        self.tokens = pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.large_binary())
        self.split = regex.compile(pattern).findall
        self.marks = [0] * (len(self.tokens) // 256 + 1)
        self.memo: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece: the pair of lowest rank merges first, the leftmost of equals."""
        rank_of = self.ranks.get
        whole = rank_of(piece)
        if whole is not None:
            return [whole]
        n = len(piece)
        # A token is known by where it starts; end[n] only closes the list.
        end = list(range(1, n + 2))
        before = list(range(-1, n))
        waiting: list[int | None] = [None] * n  # rank of the pair that starts at a token
        buckets: dict[int, list[int]] = {}
        marks, top = self.marks, 0  # bit r & 255 of marks[r >> 8], and bit r >> 8 of top
        changed: Iterable[int] = range(n - 1)
        while True:
            for i in changed:
                middle = end[i]
                waiting[i] = rank = rank_of(piece[i : end[middle]]) if middle < n else None
                if rank is None:
                    continue
                if rank in buckets:
                    heappush(buckets[rank], i)
                else:
                    buckets[rank] = [i]
                    marks[rank >> 8] |= 1 << (rank & 255)
                    top |= 1 << (rank >> 8)
            while top:
                group = (top & -top).bit_length() - 1
                word = marks[group]
                rank = group << 8 | (word & -word).bit_length() - 1
                bucket = buckets[rank]
                i = heappop(bucket)
                if not bucket:
                    del buckets[rank]
                    marks[group] = word = word & (word - 1)
                    if not word:
                        top &= top - 1
                if waiting[i] == rank:
                    break  # else one of its tokens has grown since
            else:
                break
            middle = end[i]
            waiting[middle] = None
            end[i] = after = end[middle]
            before[after] = i
            changed = (i, before[i]) if i else (i,)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : end[i]]])
            i = end[i]
        return ids

    def _remember(self, piece: str) -> bytes:
        if len(self.memo) >= MEMO_PIECES:
            self.memo.clear()
        packed = np.array(self.merge(piece.encode()), np.int32).tobytes()
        if len(piece) <= 64:
            self.memo[piece] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        known, remember = self.memo.get, self._remember
        return np.frombuffer(b"".join([known(p) or remember(p) for p in self.split(text)]), np.int32)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of token ids: its tokens stand one after another, so only the cuts change."""
        pieces = self.tokens.take(ids.flatten())
        if pieces.null_count:
            raise ValueError("a token id is missing or not in the rank table")
        _, offsets, data = pieces.buffers()
        cuts = np.concatenate([[0], np.cumsum(pc.fill_null(ids.value_lengths(), 0).to_numpy(zero_copy_only=False))])
        ends = np.frombuffer(offsets, np.int64)[cuts] if len(pieces) else np.zeros(len(cuts), np.int64)
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), data]).cast(pa.binary())


_LOADED: dict[tuple[int, str], ByteBPE] = {}


def _coder(rank_file: bytes, pattern: str) -> ByteBPE:
    """The worker's coder for a table, kept from task to task."""
    key = (hash(rank_file), pattern)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = ByteBPE(rank_file, pattern)
    return _LOADED[key]


def _with_column(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    names = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([batch.column(n) for n in names] + [column], [*names, name])


def _schema_with(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in df.schema.fields if f.name != name] + [T.StructField(name, kind)])


def encode(
    df: DataFrame, rank_path: str, text: str = "text", out: str = "token_ids", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add the token ids of each text; ``rank_path`` is a rank file the driver can open.

    The table (under a megabyte for 50,000 tokens) is sent to the workers once.
    """
    spark = df.sparkSession
    ship_package(spark)
    with open(rank_path, "rb") as f:
        table = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(table.value, pattern)
        for batch in slices(batches, text):
            column = batch.column(text)
            ids = [coder.encode(column[i].as_py() or "") for i in range(len(column))]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int64)
            flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
            yield _with_column(batch, out, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)))
        coder.memo.clear()  # later stages in this worker need the memory

    return df.mapInArrow(run, _schema_with(df, out, T.ArrayType(T.IntegerType())))


def decode(
    df: DataFrame, rank_path: str, ids: str = "token_ids", out: str = "decoded", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add the bytes that each list of token ids stands for."""
    spark = df.sparkSession
    ship_package(spark)
    with open(rank_path, "rb") as f:
        table = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(table.value, pattern)
        for batch in batches:
            for first in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(first, SLICE_ROWS)
                yield _with_column(part, out, coder.decode(part.column(ids)))

    return df.mapInArrow(run, _schema_with(df, out, T.BinaryType()))
