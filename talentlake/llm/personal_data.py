"""Finds personal data: fixed patterns, and a conditional random field for what they miss.

The patterns find e-mail and IP addresses, payment card numbers (with their
check digit) and phone numbers with a country code. A linear-chain conditional
random field over word shapes adds spans that stand and look like these but
break a rule, such as a phone number without its country code. It is trained
on a small labelled table, which ``labelled_words`` makes from what the
patterns find in some texts, and is decoded by Viterbi for many stretches at once.

The field judges words that hold a digit or @, with two words around them.
A null text counts as empty and has no spans. Offsets are code points.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlake.llm.words import slices
from talentlake.session import ship_package
from talentlake.sources.workspace import stored

KINDS = ("email", "ip", "card", "phone")
# All patterns take time in proportion to the text, however long its runs of digits or letters are:
# they start at the beginning of a run only and never go back within one.
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]")
WORD = re.compile(r"\S+")
AROUND = 2
# Long stretches are decoded in parts of PART words, each with OVERLAP words more on both sides.
PART, OVERLAP = 32, 16
EDGES = ".,;:!?\"'()[]{}<>|"

Span = tuple[int, int, int]  # start, kind, end


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def email_spans(text: str) -> Iterator[Span]:
    """E-mail addresses: around each @, the characters before it that may stand there, and a domain."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, 0, end
        at = text.find("@", at + 1)


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by start and then kind."""
    spans = list(email_spans(text))
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m.group().split(".")]
        if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum("0" <= c <= "9" for c in m.group()) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def shape(word: str) -> str:
    """Digits as 0, letters as a or A; runs of letters shortened, runs of digits up to four told apart."""
    word = re.sub(r"[A-ZÀ-Þ]+", "A", word.strip(",;:!?\"'[]{}<>|").rstrip("."))
    word = re.sub(r"[^\W\dA_]+", "a", word)
    return re.sub(r"[0-9]+", lambda m: "0" * min(len(m.group()), 5), word)


def features(shapes: list[str]) -> list[list[str]]:
    """What the field knows of each word: its own shape and its neighbours'."""
    padded = ["", *shapes, ""]
    return [[f"0{padded[i + 1]}", f"-{padded[i]}", f"+{padded[i + 2]}"] for i in range(len(shapes))]


def stretches(text: str) -> list[list[re.Match]]:
    """Runs of words in which each is at most AROUND words from one with a digit or @."""
    if not TELLING.search(text):
        return []
    words = list(WORD.finditer(text))
    out, upto = [], -1
    for i, word in enumerate(words):
        if TELLING.search(word.group()):
            first, last = max(i - AROUND, upto), min(i + AROUND + 1, len(words))
            if out and first <= upto:
                out[-1] += words[upto:last]
            else:
                out.append(words[max(first, upto, 0) : last])
            upto = max(upto, last)
    return out


class ShapeField:
    """A linear-chain conditional random field; label 0 is none, the others are the kinds."""

    def __init__(self, names: dict[str, int], weights: np.ndarray, turns: np.ndarray):
        self.names, self.weights, self.turns = names, weights, turns

    def scores(self, runs: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's score for each label, padded to the longest run, and the runs' lengths."""
        sizes = np.array([len(r) for r in runs])
        at = np.full((len(runs), sizes.max(), 3), len(self.names))
        for i, run in enumerate(runs):
            for j, found in enumerate(features(run)):
                at[i, j] = [self.names.get(f, len(self.names)) for f in found]
        return at, sizes

    def decode(self, runs: list[list[str]]) -> list[np.ndarray]:
        """The likeliest labels of each run of word shapes."""
        cuts = [(i, k) for i, run in enumerate(runs) for k in range(0, len(run), PART)]
        parts = self._decode([runs[i][max(k - OVERLAP, 0) : k + PART + OVERLAP] for i, k in cuts])
        out: list[list[np.ndarray]] = [[] for _ in runs]
        for (i, k), labels in zip(cuts, parts, strict=True):
            before = min(k, OVERLAP)
            out[i].append(labels[before : before + PART])
        return [np.concatenate(labels) for labels in out]

    def _decode(self, runs: list[list[str]]) -> list[np.ndarray]:
        if not runs:
            return []
        at, sizes = self.scores(runs)
        emit = self.weights[at].sum(2)
        best, back = emit[:, 0], []
        for t in range(1, emit.shape[1]):
            ahead = best[:, :, None] + self.turns
            back.append(ahead.argmax(1))
            inside = (t < sizes)[:, None]
            back[-1] = np.where(inside, back[-1], np.arange(len(self.turns)))
            best = np.where(inside, ahead.max(1) + emit[:, t], best)
        labels = [best.argmax(1)]
        for step in reversed(back):
            labels.append(step[np.arange(len(runs)), labels[-1]])
        path = np.stack(labels[::-1], 1)
        return [path[i, :n] for i, n in enumerate(sizes)]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


def train_field(runs: list[list[str]], labels: list[list[int]], steps: int = 150) -> ShapeField:
    """Fit by maximum likelihood (Adam on the exact gradient), with a pull towards zero."""
    n_labels = len(KINDS) + 1
    names: dict[str, int] = {}
    for run in runs:
        for found in features(run):
            for f in found:
                names.setdefault(f, len(names))
    field = ShapeField(names, np.zeros((len(names) + 1, n_labels)), np.zeros((n_labels, n_labels)))
    if not runs:
        field.weights[:, 0] = 1.0
        return field
    at, sizes = field.scores(runs)
    length = at.shape[1]
    truth = np.zeros((len(runs), length), int)
    for i, run in enumerate(labels):
        truth[i, : len(run)] = run
    real = np.arange(length) < sizes[:, None]
    rows = np.arange(len(runs))
    moments = [[np.zeros_like(field.weights), np.zeros_like(field.turns)] for _ in range(2)]
    for step in range(1, steps + 1):
        emit = field.weights[at].sum(2)
        ahead, behind = np.zeros_like(emit), np.zeros_like(emit)
        ahead[:, 0] = emit[:, 0]
        for t in range(1, length):
            ahead[:, t] = np.where(
                real[:, t, None], _log_sum(ahead[:, t - 1, :, None] + field.turns, 1) + emit[:, t], ahead[:, t - 1]
            )
        total = _log_sum(ahead[:, -1], 1)
        turn_gap = np.zeros_like(field.turns)
        for t in range(length - 2, -1, -1):
            next_ = (emit[:, t + 1] + behind[:, t + 1])[:, None, :] + field.turns
            behind[:, t] = np.where(real[:, t + 1, None], _log_sum(next_, 2), 0.0)
            both = np.exp(ahead[:, t, :, None] + next_ - total[:, None, None]) * real[:, t + 1, None, None]
            turn_gap += both.sum(0)
            np.add.at(turn_gap, (truth[:, t], truth[:, t + 1]), -1.0 * real[:, t + 1])
        gap = np.exp(ahead + behind - total[:, None, None])
        gap[rows[:, None], np.arange(length), truth] -= 1
        gap *= real[..., None]
        weight_gap = np.zeros_like(field.weights)
        for k in range(at.shape[2]):
            np.add.at(weight_gap, at[:, :, k], gap)
        for k, (value, slope) in enumerate(((field.weights, weight_gap), (field.turns, turn_gap))):
            slope = slope / len(runs) + 1e-4 * value
            moments[0][k] = 0.9 * moments[0][k] + 0.1 * slope
            moments[1][k] = 0.99 * moments[1][k] + 0.01 * slope**2
            value -= 0.2 * (moments[0][k] / (1 - 0.9**step)) / (np.sqrt(moments[1][k] / (1 - 0.99**step)) + 1e-8)
    field.weights[-1] = 0.0
    return field


def labelled_words(texts: list[str]) -> tuple[list[list[str]], list[list[int]]]:
    """Training rows: the shapes of stretches of words, and the kind of each word by the patterns.

    A phone number also appears without its country code, so that the field learns the rest of it.
    """
    runs, labels = [], []
    for text in texts:
        spans = pattern_spans(text)
        for words in stretches(text):
            kinds = [
                next((k + 1 for a, k, b in spans if w.start() < b and a < w.end()), 0) for w in words
            ]
            shapes = [shape(w.group()) for w in words]
            runs.append(shapes)
            labels.append(kinds)
            short = [i for i, s in enumerate(shapes) if not (kinds[i] == 4 and s.startswith("+") and s[1:].isdigit())]
            if len(short) < len(shapes) and any(kinds[i] == 4 for i in short):
                runs.append([shapes[i] for i in short])
                labels.append([kinds[i] for i in short])
    return runs, labels


def train(df: DataFrame, text: str = "text", max_texts: int = 2000, max_runs: int = 20_000) -> ShapeField:
    """A field trained on about ``max_texts`` different texts that hold a digit or @, picked by a hash of the text.

    They are labelled in tasks. Of their stretches of words, cut at PART words, about ``max_runs`` are taken.
    """
    spark = df.sparkSession
    ship_package(spark)
    telling = df.select(F.col(text).alias("text")).filter(F.col("text").rlike("[0-9@]"))
    picked = telling.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < (max_texts << 20) // max(telling.count(), max_texts))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs, labels = labelled_words(batch.column("text").to_pylist())
            pairs = [(run[k : k + PART], own[k : k + PART]) for run, own in zip(runs, labels, strict=True) for k in range(0, len(run), PART)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[0] for p in pairs], pa.list_(pa.string())), pa.array([p[1] for p in pairs], pa.list_(pa.int32()))],
                ["shapes", "kinds"],
            )

    runs = stored(spark, picked.distinct().mapInArrow(label, "shapes array<string>, kinds array<int>"), "labelled-words")
    number = F.monotonically_increasing_id()  # stored rows: equal stretches are picked one by one
    share = (max_runs << 20) // max(runs.count(), max_runs)
    rows = runs.filter(F.pmod(F.xxhash64(number, "shapes"), F.lit(1 << 20)) < share).collect()  # about max_runs
    return train_field([r.shapes for r in rows], [r.kinds for r in rows])


def _added(words: list[re.Match], labels: np.ndarray, spans: list[Span]) -> Iterator[Span]:
    """Runs of one kind that touch no known span and hold an @ or seven digits, a card's with its check digit."""
    i = 0
    while i < len(words):
        j = i + 1
        while j < len(words) and labels[j] == labels[i]:
            j += 1
        if labels[i]:
            raw = words[i].string[words[i].start() : words[j - 1].end()]
            start = words[i].start() + len(raw) - len(raw.lstrip(EDGES.replace("(", "")))
            end = start + len(raw.strip(EDGES.replace("(", "")))
            digits = "".join(c for c in raw if "0" <= c <= "9")
            telling = "@" in raw or len(digits) >= 7 and (labels[i] != 3 or luhn(digits))
            if telling and start < end and not any(a < end and start < b for a, _, b in spans):
                yield start, int(labels[i]) - 1, end
        i = j


def find(df: DataFrame, field: ShapeField, text: str = "text") -> DataFrame:
    """``df`` with base_spans (found by the patterns) and spans (all), each (start, kind, end) in order."""
    spark = df.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast((field.names, field.weights, field.turns))  # by max_texts
    span = T.ArrayType(
        T.StructType([T.StructField("start", T.LongType()), T.StructField("kind", T.StringType()), T.StructField("end", T.LongType())])
    )
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
    kept = [f for f in df.schema.fields if f.name not in ("base_spans", "spans")]

    def listed(spans: list[list[Span]]) -> pa.Array:
        return pa.array([[{"start": a, "kind": KINDS[k], "end": b} for a, k, b in s] for s in spans], kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ShapeField(*sent.value)
        for batch in slices(batches, text):
            texts = [t or "" for t in batch.column(text).to_pylist()]
            base = [pattern_spans(t) if TELLING.search(t) else [] for t in texts]
            runs = [(i, words) for i, t in enumerate(texts) for words in stretches(t)]
            every = [list(s) for s in base]
            labels = own.decode([[shape(w.group()) for w in words] for _, words in runs])
            for (i, words), found in zip(runs, labels, strict=True):
                every[i] += _added(words, found, base[i])
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in kept], listed(base), listed([sorted(s) for s in every])],
                [*[f.name for f in kept], "base_spans", "spans"],
            )

    return df.mapInArrow(run, T.StructType([*kept, T.StructField("base_spans", span), T.StructField("spans", span)]))
