"""Fill-in-the-middle: texts cut in three, so that a model learns to write what is missing inside.

Texts are cut between units: a word of the letters A-Z and a-z, or any other
single character, so no cut falls into a word. Two seeded draws per document
say after how many units the prefix and the middle end. To find these places,
each byte gets a class (first letter of a word, further letter, other
character, inside a character), and a wavelet matrix over the classes answers
how many bytes of a class stand before any place. Such ranks add up to the
units, or to the characters, before a place; the cuts are found by bisection
on them, for all texts of a slice at once.

The parts are put in the order prefix, suffix, middle (``psm``) or suffix,
prefix, middle (``spm``), each behind its mark. A share of the texts stays
``plain``, as do empty ones and those that hold a mark themselves; so
``restored`` always gives back the exact text.

Defined results: a null text counts as empty; rows with equal ids have equal
draws, a null id draws like an empty one; columns named like an output are
replaced, all others pass through.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlake.llm.words import slices, text_bytes
from talentlake.session import ship_package

PREFIX, SUFFIX, MIDDLE = MARKS = b"<P>", b"<S>", b"<M>"

# Classes of bytes. Units begin at the last two, characters at all but the first.
IN_CHARACTER, IN_WORD, WORD, OTHER = range(4)
UNITS, CHARACTERS = (WORD, OTHER), (IN_WORD, WORD, OTHER)

_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(65, 91), *range(97, 123)]] = True


class WaveletMatrix:
    """Counts of each value in any beginning of a sequence of small numbers, in a few bits per number."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (values >> bit & 1).astype(bool)
            packed = np.zeros((len(ones) // 64 + 1) * 8, np.uint8)
            packed[: -(-len(ones) // 8)] = np.packbits(ones, bitorder="little")
            words = packed.view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((bit, words, before, len(ones) - int(before[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: int, at: np.ndarray) -> np.ndarray:
        """How often ``value`` stands before each place."""
        first, last = np.zeros(1, np.int64), at
        for bit, words, before, zeros in self.levels:
            ones = [
                before[p >> 6] + np.bitwise_count(words[p >> 6] & ((np.uint64(1) << (p & 63).astype(np.uint64)) - np.uint64(1)))
                for p in (first, last)
            ]
            first, last = [zeros + n if value >> bit & 1 else p - n for p, n in zip((first, last), ones, strict=True)]
        return last - first

    def count(self, values: tuple[int, ...], at: np.ndarray) -> np.ndarray:
        """How many of ``values`` stand before each place."""
        return sum(self.rank(value, at) for value in values)

    def cut(self, values: tuple[int, ...], n: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The last place from start to end that has at most ``n`` of ``values`` between start and itself."""
        most = self.count(values, starts) + n
        low, high = starts.copy(), ends.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = self.count(values, middle) <= most
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of each byte of texts that stand one after another."""
    letter = _IS_LETTER[data]
    first = np.zeros(len(data) + 1, bool)
    first[starts] = True
    first = first[:-1]
    first[1:] |= ~letter[:-1]
    inside = (data & 0xC0) == 0x80
    return np.where(letter, np.where(first, WORD, IN_WORD), np.where(inside, IN_CHARACTER, OTHER)).astype(np.uint8)


def draws(doc_id: int | None, seed: int) -> tuple[int, ...]:
    """Four numbers below 2**32 for a document."""
    named = f"{seed}:{'' if doc_id is None else doc_id}"
    return struct.unpack(">4I", hashlib.sha256(named.encode()).digest()[:16])


def fill_in_middle(
    df: DataFrame,
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``df`` with the rearranged text as ``infill``, and its form, units, prefix_chars and middle_chars.

    ``suffix_first_percent`` of the texts that are not plain start with the suffix. Plain texts have
    no prefix_chars and middle_chars.
    """
    ship_package(df.sparkSession)
    added = {
        "infill": T.StringType(), "form": T.StringType(), "units": T.LongType(),
        "prefix_chars": T.LongType(), "middle_chars": T.LongType(),
    }
    kept = [f for f in df.schema.fields if f.name not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            data, starts = text_bytes(batch.column(text))
            known = WaveletMatrix(byte_classes(data, starts), 2)
            units = np.diff(known.count(UNITS, starts))
            drawn = np.array([draws(i, seed) for i in batch.column(doc_id).to_pylist()], np.int64)
            wanted = np.sort(drawn[:, :2] % (units[:, None] + 1), 1)
            cuts = [known.cut(UNITS, n, starts[:-1], starts[1:]) for n in wanted.T]
            places = np.stack([starts[:-1], *cuts, starts[1:]], 1)
            characters = np.diff(known.count(CHARACTERS, places.ravel()).reshape(places.shape), axis=1)
            whole, out, forms = data.tobytes(), [], []
            for (a, b, c, d), (*_, h3, h4) in zip(places.tolist(), drawn.tolist(), strict=True):
                own = whole[a:d]
                if not own or h3 % 100 >= 100 - plain_percent or any(mark in own for mark in MARKS):
                    forms.append("plain")
                    out.append(own)
                    continue
                ends = [PREFIX + whole[a:b], SUFFIX + whole[c:d]]
                forms.append("spm" if h4 % 100 < suffix_first_percent else "psm")
                out.append(b"".join([*(ends if forms[-1] == "psm" else ends[::-1]), MIDDLE, whole[b:c]]))
            plain = np.array([form == "plain" for form in forms])
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(f.name) for f in kept],
                    pa.array(out, pa.binary()).cast(pa.string()),
                    pa.array(forms, pa.string()),
                    pa.array(units),
                    pa.array(characters[:, 0], mask=plain),
                    pa.array(characters[:, 1], mask=plain),
                ],
                [*[f.name for f in kept], *added],
            )

    return df.mapInArrow(run, T.StructType([*kept, *[T.StructField(k, v) for k, v in added.items()]]))


def restored(infill: str = "infill", form: str = "form") -> Column:
    """The text that was rearranged."""
    part = F.split(infill, "<[PSM]>", -1)
    return (
        F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2]))
        .when(F.col(form) == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(F.col(infill))
    )
