"""Removes passages that an earlier document already has, by suffix sorting.

Each byte covered by a 50-byte string that also starts in a document with a
smaller doc_id goes; strings are judged on the whole input.

Finding the passages: a 50-byte string is filed under the smallest hash among
its 16-byte strings, which is the same wherever it occurs. Hashes that only one
document has are settled by a lookup (see ``blocks``). Stretches of text under
the other hashes meet in one task each, where their suffixes are sorted:
first to a shallow depth of 16 bytes, then each group with that prefix in
common branches only at the places where its members differ, as in a blind
trie, so that groups of long copies need one pass. Equal strings are then
neighbours, and the smallest doc_id among them is known. A phrase that many
documents have in different surroundings files ever more strings under one hash;
beyond ``CROWD`` of them, they are dealt out by a hash of the whole string, which
still brings equal strings together.

Rows without doc_id count as later than all others; rows with equal ids don't
affect each other. Null texts count as empty. Texts under 50 bytes stay whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from talentlake.llm.blocks import by_part, in_blocks, in_order, pack, unpack
from talentlake.llm.words import MULTIPLIER, mixed, text_bytes
from talentlake.session import ship_package

LENGTH = 50
SHALLOW = 16
SENT_BYTES = 6  # of each hash; which part it belongs to tells more
CROWD = 1 << 20  # strings under one hash that a task sorts besides others; some 100 bytes of memory each
STEP = 32  # strings are counted in such steps, rounded up, so that the counts of most hashes are 0
LAST = np.iinfo(np.int64).max


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    out = np.empty(len(data) + 8, np.uint64)
    for shift in range(8):
        part = out[shift::8]
        part[:] = np.frombuffer(padded, np.uint64, len(part), shift) if len(part) * 8 + shift <= len(padded) else 0
    return out[: len(data)]


def stretches(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of 50-byte strings filed under one hash: hash, text number, first byte, number of strings."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3
    words = eight_bytes(data)
    least = mixed(words[:-8] ^ mixed(words[8:] + np.uint64(1)))
    width = 1
    while width * 2 <= LENGTH - SHALLOW + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = LENGTH - SHALLOW + 1 - width
    least = np.minimum(least[: len(least) - rest], least[rest:])[:n]
    room = np.zeros(len(data) + 1, np.int64)  # > 0 where a 50-byte string fits into the text
    sizes = np.diff(starts)
    fits = sizes >= LENGTH
    np.add.at(room, starts[:-1][fits], 1)
    np.add.at(room, starts[1:][fits] - LENGTH + 1, -1)
    inside = np.cumsum(room)[:n] > 0
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    new[starts[:-1][fits]] = True
    first = np.flatnonzero(new)
    stop = inside.copy()
    stop[:-1] &= new[1:] | ~inside[1:]
    return least[first], np.searchsorted(starts, first, "right") - 1, first, np.flatnonzero(stop) + 1 - first


def string_hashes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of each 50-byte string at the given places."""
    out = np.zeros(len(at), np.uint64)
    if len(at):
        words = eight_bytes(data)
        for depth in (*range(0, LENGTH - 8, 8), LENGTH - 8):
            out = mixed(out * np.uint64(MULTIPLIER) + words[at + depth] + np.uint64(1))
    return out


def _strings_under(different: np.ndarray, data: np.ndarray, found: tuple[np.ndarray, ...]) -> np.ndarray:
    """How many strings the different stretches under each hash have, in whole steps."""
    hashes, _, start, count = found
    kinds = string_hashes(data, start) ^ mixed(string_hashes(data, start + count - 1) + count.astype(np.uint64))
    _, one = np.unique(kinds, return_index=True)
    strings = np.bincount(np.searchsorted(different, hashes[one]), count[one], len(different))
    return (strings // STEP).astype(np.int32)


def _doc_ids(table: pa.Table) -> np.ndarray:
    return table.column("doc_id").combine_chunks().fill_null(int(LAST)).to_numpy(zero_copy_only=False)


def _bytes_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    column = table.column("text").combine_chunks()
    return text_bytes(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column)


def _pack_any(values: np.ndarray) -> bytes:
    """Packed values, or nothing if all are 0."""
    return pack(values) if values.any() else b""


def _ask(parts: int):
    def ask(table: pa.Table) -> pa.Table:
        """A block's different hashes by part, whether several documents have them, and their strings."""
        table = in_order(table)
        docs = _doc_ids(table)
        data, starts = _bytes_of(table)
        hashes, text, *_ = found = stretches(data, starts)
        order = np.lexsort((docs[text], hashes))
        hashes, owner = hashes[order], docs[text][order]
        new = np.diff(hashes, prepend=hashes[:1] + np.uint64(1)) != 0
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(hashes)) - 1 if len(first) else first
        several, hashes = owner[first] != owner[last], hashes[first]
        strings = _strings_under(hashes, data, found)
        order, asked = by_part(hashes, parts)
        short = (hashes // np.uint64(parts)).view(np.uint8).reshape(-1, 8)[:, :SENT_BYTES]
        rows = [
            (p, short[order[s]].tobytes(), pack(np.packbits(several[order[s]])), _pack_any(strings[order[s]]))
            for p, s in asked
        ]
        part, sent, flags, steps = zip(*rows, strict=True) if rows else ((), (), (), ())
        return pa.table(
            {
                "part": pa.array(part, pa.int64()),
                "block": pa.array([table.column("block")[0].as_py()] * len(rows), pa.int64()),
                "hashes": pa.array(sent, pa.binary()),
                "several": pa.array(flags, pa.binary()),
                "steps": pa.array(steps, pa.binary()),
            }
        )

    return ask


def _answer(table: pa.Table) -> pa.Table:
    """To each block, which of its hashes several documents have, and which are crowded."""
    sent = [np.frombuffer(x.as_py(), np.uint8).reshape(-1, SENT_BYTES) for x in table.column("hashes")]
    several = np.concatenate(
        [np.unpackbits(unpack(x.as_py(), np.uint8))[: len(h)] for x, h in zip(table.column("several"), sent, strict=True)]
    )
    hashes = np.zeros((len(several), 8), np.uint8)
    hashes[:, :SENT_BYTES] = np.concatenate(sent)
    _, which, count = np.unique(hashes.view(np.uint64).ravel(), return_inverse=True, return_counts=True)
    shared = (count > 1) | (np.bincount(which, several) > 0)
    steps = np.concatenate(
        [
            unpack(x.as_py(), np.int32) if len(x.as_py()) else np.zeros(len(h), np.int32)
            for x, h in zip(table.column("steps"), sent, strict=True)
        ]
    )
    crowded = (count + np.bincount(which, steps)) * STEP > CROWD
    cuts = np.cumsum([len(x) for x in sent])[:-1]
    return pa.table(
        {
            "block": table.column("block"),
            "part": table.column("part"),
            "shared": pa.array([pack(np.packbits(x)) for x in np.split(shared[which], cuts)], pa.binary()),
            "crowded": pa.array([_pack_any(np.packbits(x)) for x in np.split(crowded[which], cuts)], pa.binary()),
        }
    )


def _send(parts: int):
    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        """The block's different stretches under shared hashes, and where in the block they occur."""
        table = in_order(table)
        data, starts = _bytes_of(table)
        docs = _doc_ids(table)
        hashes, text, first, count = stretches(data, starts)
        different, which = np.unique(hashes, return_inverse=True)
        order, asked = by_part(different, parts)
        shared, crowded = np.zeros((2, len(different)), bool)
        asked = dict(asked)
        for answer in answers.select(["part", "shared", "crowded"]).to_pylist():
            own = order[asked[answer["part"]]]
            shared[own] = np.unpackbits(unpack(answer["shared"], np.uint8))[: len(own)]
            if answer["crowded"]:
                crowded[own] = np.unpackbits(unpack(answer["crowded"], np.uint8))[: len(own)]
        keep, single = (shared & ~crowded)[which], (shared & crowded)[which]
        n = count[single]
        at = np.arange(n.sum()) + np.repeat(first[single] - np.cumsum(n) + n, n)  # strings that go one by one
        part = np.concatenate([hashes[keep], string_hashes(data, at)]) % np.uint64(parts)
        text = np.concatenate([text[keep], np.repeat(text[single], n)])
        first, count = np.concatenate([first[keep], at]), np.concatenate([count[keep], np.ones(len(at), np.int64)])
        rows: dict[int, tuple[dict[bytes, int], list[int], list[tuple[int, int]]]] = {}
        raw = data.tobytes()
        for p, t, a, n in zip(part.tolist(), text.tolist(), first.tolist(), count.tolist(), strict=True):
            pieces, owners, places = rows.setdefault(p, ({}, [], []))
            piece = pieces.setdefault(raw[a : a + n + LENGTH - 1], len(pieces))
            if piece == len(owners):
                owners.append(int(docs[t]))  # documents come in the order of their ids
            places.append((piece, a))
        return pa.table(
            {
                "part": pa.array(rows.keys(), pa.int64()),
                "block": pa.array([table.column("block")[0].as_py()] * len(rows), pa.int64()),
                "pieces": pa.array([pack(b"".join(r[0])) for r in rows.values()], pa.binary()),
                "sizes": pa.array([pack(np.array([len(x) for x in r[0]], np.int32)) for r in rows.values()], pa.binary()),
                "owners": pa.array([r[1] for r in rows.values()], pa.list_(pa.int64())),
                "places": pa.array([pack(np.array(r[2], np.int32)) for r in rows.values()], pa.binary()),
            }
        )

    return send


def equal_strings(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 50-byte strings at the given places, sorted: their order, and where each new string begins."""
    words = eight_bytes(data)
    order = np.lexsort((words[at + 8], words[at]))
    spots = at[order]
    new = np.ones(len(at), bool)
    new[1:] = (words[spots[1:]] != words[spots[:-1]]) | (words[spots[1:] + 8] != words[spots[:-1] + 8])
    depths = [*range(SHALLOW, LENGTH - 8, 8), LENGTH - 8]
    live = np.arange(len(at))  # members of groups that may still branch
    while len(live):
        group = np.cumsum(new)[live]
        first = np.flatnonzero(np.diff(group, prepend=-1))
        size = np.diff(np.append(first, len(live)))
        leader = spots[live[np.repeat(first, size)]]
        branch = np.full(len(live), len(depths))
        for k in range(len(depths) - 1, -1, -1):
            branch[words[spots[live] + depths[k]] != words[leader + depths[k]]] = k
        branch = np.repeat(np.minimum.reduceat(branch, first), size)
        open_ = branch < len(depths)
        live, group = live[open_], group[open_]
        if not len(live):
            break
        key = words[spots[live] + np.array(depths)[branch[open_]]]
        turn = np.lexsort((key, group))
        order[live], spots[live], key = order[live][turn], spots[live][turn], key[turn]
        new[live[1:]] |= (key[1:] != key[:-1]) | (group[1:] != group[:-1])
    return order, np.flatnonzero(new)


def _sort(table: pa.Table) -> pa.Table:
    """For every string of every piece, the smallest doc_id that has it."""
    own_sizes = [unpack(x.as_py(), np.int32) for x in table.column("sizes")]
    sizes = np.concatenate(own_sizes).astype(np.int64)
    owners = np.concatenate([np.array(x.as_py(), np.int64) for x in table.column("owners")])
    data = np.concatenate([unpack(x.as_py(), np.uint8) for x in table.column("pieces")])
    strings = sizes - LENGTH + 1
    begin = np.cumsum(strings) - strings
    at = np.arange(strings.sum()) + np.repeat(np.cumsum(sizes) - sizes - begin, strings)
    order, new = equal_strings(data, at)
    least = np.minimum.reduceat(np.repeat(owners, strings)[order], new)
    out = np.empty(len(at), np.int64)
    out[order] = np.repeat(least, np.diff(np.append(new, len(at))))
    per_row = np.cumsum([len(x) for x in own_sizes])
    cuts = np.append(begin, len(at))[per_row]
    back = [pack(out[a:b]) for a, b in zip(np.append(0, cuts[:-1]), cuts, strict=True)]
    counts = [pack(strings[a:b].astype(np.int32)) for a, b in zip(np.append(0, per_row[:-1]), per_row, strict=True)]
    return pa.table(
        {
            "block": table.column("block"),
            "places": table.column("places"),
            "strings": pa.array(counts, pa.binary()),
            "first_docs": pa.array(back, pa.binary()),
        }
    )


def _cut(table: pa.Table, found: pa.Table) -> pa.Table:
    """Each text without its repeated passages."""
    table = in_order(table)
    data, starts = _bytes_of(table)
    docs = _doc_ids(table)
    turns = np.zeros(len(data) + 1, np.int64)
    for row in found.to_pylist():
        places = unpack(row["places"], np.int32).reshape(-1, 2).astype(np.int64)
        strings = unpack(row["strings"], np.int32).astype(np.int64)
        first_docs = unpack(row["first_docs"], np.int64)
        begin = np.cumsum(strings) - strings
        n = strings[places[:, 0]]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = np.repeat(places[:, 1], n) + nth
        own = docs[np.searchsorted(starts, places[:, 1], "right") - 1]
        at = at[first_docs[np.repeat(begin[places[:, 0]], n) + nth] < np.repeat(own, n)]
        np.add.at(turns, at, 1)
        np.add.at(turns, at + LENGTH, -1)
    gone = np.cumsum(turns)[:-1] > 0
    kept, removed, spans = [], [], []
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        part = gone[a:b]
        kept.append(data[a:b][~part].tobytes())
        removed.append(int(part.sum()))
        spans.append(int(part[:1].sum() + (part[1:] & ~part[:-1]).sum()))
    return pa.table(
        {
            "doc_id": table.column("doc_id"),
            "n_bytes": pa.array(np.diff(starts)),
            "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array(spans, pa.int64()),
            "kept": pa.array(kept, pa.binary()),
        }
    )


def drop_repeated_passages(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: doc_id, n_bytes, n_removed, n_spans (runs removed) and the bytes kept."""
    ship_package(df.sparkSession)
    docs, parts = in_blocks(df, doc_id, text)
    blocks = docs.groupBy("block")
    asked = blocks.applyInArrow(_ask(parts), "part long, block long, hashes binary, several binary, steps binary")
    answers = asked.groupBy("part").applyInArrow(_answer, "block long, part long, shared binary, crowded binary")
    sent = blocks.cogroup(answers.groupBy("block")).applyInArrow(
        _send(parts), "part long, block long, pieces binary, sizes binary, owners array<long>, places binary"
    )
    found = sent.groupBy("part").applyInArrow(
        _sort, "block long, places binary, strings binary, first_docs binary"
    )
    return blocks.cogroup(found.groupBy("block")).applyInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
