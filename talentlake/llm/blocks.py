"""Texts in blocks that look values up in a table too large to send everywhere.

A block of texts asks about its different hashes at once: one packed row for
each part of the hash space. The part's task answers from what all blocks
sent, and the answers return to the block. A hash travels once for each block
that has it, however often it occurs there, so no key is hot. Blocks and parts
hold about ``BLOCK_BYTES`` of text each; their number grows with the input.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20


def in_blocks(df: DataFrame, doc_id: str = "doc_id", text: str = "text", **more: Column) -> tuple[DataFrame, int]:
    """Rows of (block, doc_id, text, more), and the number of blocks; rows with equal ids share a block."""
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = size // BLOCK_BYTES + 1
    docs = df.select(
        F.pmod(F.xxhash64(doc_id, F.when(F.col(doc_id).isNull(), F.xxhash64(text))), F.lit(n)).alias("block"),
        F.col(doc_id).cast("long").alias("doc_id"),
        F.col(text).alias("text"),
        *[column.alias(name) for name, column in more.items()],
    )
    return docs, n


def pack(values: np.ndarray | bytes) -> bytes:
    """Values as compressed bytes: counts, flags and text shrink far more than in a shuffle's own blocks."""
    return zlib.compress(values if isinstance(values, bytes) else np.ascontiguousarray(values), 1)


def unpack(sent: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(zlib.decompress(sent), dtype)


def in_order(table: pa.Table) -> pa.Table:
    """A block's rows in an order that does not depend on how they arrived."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()


def by_part(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, Iterator[tuple[int, slice]]]:
    """An order that sorts different hashes by part and value, and each part's slice of it."""
    part = (hashes % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((hashes, part))
    cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
    ends = np.append(cuts[1:], len(order))
    return order, ((int(part[order[a]]), slice(a, b)) for a, b in zip(cuts, ends, strict=True))
