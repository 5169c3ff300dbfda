"""Toxicity of texts, seen through disguised spellings.

``fit`` learns from labelled texts which words and word beginnings mark toxic
texts, and a language model of the letters of such words. Scoring first undoes
disguises by the noisy-channel method: digits and signs that stand for
letters (1d10t), separators or spaces between letters (i.d.i.o.t, i d i o t)
and stretched letters (idiooot) form a lattice of possible spellings, and
Viterbi decoding picks the likeliest under the letter model. The restored
words are looked up, and in letters spelled out one by one every word that they
may hold, however long the disguised part is. The evidence of a text's different
marks adds up. The other words set its tone: each leans a little towards toxic or
harmless texts. A logistic curve fitted on the same labels turns evidence and tone
into a probability; the tone of the texts that it is fitted on comes from words
counted in others.

Nulls and empty texts have no evidence and a neutral tone. If no labelled text is toxic, every score is 0. Columns
pass through; columns named like an output are replaced.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlake.llm.words import slices
from talentlake.session import ship_package
from talentlake.sources.workspace import stored

#: Letters that a digit or sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e",
}
SEPARATORS = ".-_*'~^·,:;/\\ "
PUNCTUATION = ".,;:!?\"'()[]{}<>|/\\%&$#*@+=~^_-–—…«»„“”¿¡`"
# Signs that stand for no letter: at the ends of a token they don't change what it may spell.
SILENT = "".join(sign for sign in PUNCTUATION if sign not in LOOKALIKES)
STEMS = (4, 5, 6)
# A mark's link with the labels must be this strong (log-likelihood ratio), so that hardly any
# of a million rare words passes by chance.
LEAST_EVIDENCE = 25.0
LEAST_WEIGHT = 4.5
MEMO_WORDS = 100_000
# Texts that a word must be in to set a tone, and how many more speak for it being neutral.
TONE_TEXTS, NEUTRAL_TEXTS = 5, 2.0

# Possessive, so that a run as long as a text needs no memory for going back.
SPACED = re.compile(r"(?<!\S)\S(?: \S(?!\S)){3,}+")
SPELLED = re.compile(r"(?:[^\W_](?:[^\w\s]|_)++){3,}+[^\W_]?")
STRETCHED = re.compile(r"(.)\1\1")


def marks(word: str) -> list[str]:
    """What a word is known by: itself (with an end sign) and its beginnings."""
    return [word + "$", *[word[:n] for n in STEMS if len(word) > n]]


def _joined(chain: tuple) -> str:
    """The steps of a chain of (steps before, step), in order."""
    steps = []
    while chain:
        chain, step = chain
        steps.append(step)
    return "".join(reversed(steps))


@dataclass
class ToxicityModel:
    """Weights of the marks, the letter model (log probability of a letter after two), the curve and the words' tones."""

    weights: dict[str, float] = field(default_factory=dict)
    letters: np.ndarray = field(default_factory=lambda: np.zeros((27, 27, 27)))
    slope: float = 0.0
    base: float = -math.inf
    tones: dict[str, float] = field(default_factory=dict)
    lean: float = 0.0
    memo: dict[str, tuple[list[str], float]] = field(default_factory=dict)

    @cached_property
    def word_sizes(self) -> list[int]:
        """The different lengths of the words of four letters or more among the marks."""
        return sorted({len(m) - 1 for m in self.weights if m.endswith("$") and len(m) > 4})

    def restore(self, token: str) -> str:
        """The likeliest plain spelling of a disguised token; Viterbi over the last two letters.

        A path keeps its steps as a chain that it shares with others; what a single path has left is settled.
        """
        paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        settled = []
        i = 0
        while i < len(token):
            sign, run = token[i], 1
            while i + run < len(token) and token[i + run] == sign:
                run += 1
            i += run
            options = sign if "a" <= sign <= "z" else LOOKALIKES.get(sign, "")
            steps = [letter * n for letter in options for n in range(1, min(run, 2) + 1)]
            if not options or sign in SEPARATORS or sign in PUNCTUATION:
                steps.append("")
            ahead: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (score, chain) in paths.items():
                for step in steps:
                    x, y, total = a, b, score - (0.0 if step else 1.0)
                    for letter in step:
                        c = ord(letter) - 96
                        total += self.letters[x, y, c]
                        x, y = y, c
                    if (x, y) not in ahead or ahead[x, y][0] < total:
                        ahead[x, y] = (total, (chain, step) if step else chain)
            paths = ahead
            if len(paths) == 1:
                [(state, (score, chain))] = paths.items()
                settled.append(_joined(chain))
                paths = {state: (score, ())}
        last = max((score + self.letters[a, b, 0], _joined(chain)) for (a, b), (score, chain) in paths.items())[1]
        return "".join(settled) + last

    def words_in(self, letters: str) -> list[str]:
        """The marks that are whole words somewhere in letters without spaces."""
        places = ((i, i + n) for n in self.word_sizes for i in range(len(letters) - n + 1))
        return sorted({mark for i, j in places if (mark := letters[i:j] + "$") in self.weights})

    def marks_of(self, token: str) -> list[str]:
        """The weightiest mark of a token or of its restored spelling; several if it spells out more words."""
        plain = token.strip(PUNCTUATION)
        words = [plain]
        if not plain.isalpha() or len(plain) < len(token) or STRETCHED.search(plain):
            letters = sum("a" <= c <= "z" for c in token)
            if letters and len(plain) > 1:
                both = dict.fromkeys((token.strip(SILENT), plain))
                words += [self.restore(t) for t in both if not t.isalpha() or STRETCHED.search(t)]
        found = [m for w in words for m in marks(w) if m in self.weights]
        best = sorted(found, key=self.weights.__getitem__)[-1:]
        inside = self.words_in(words[-1]) if len(words) > 1 and SPELLED.fullmatch(plain) else []
        return max(best, inside, key=lambda known: sum(self.weights[m] for m in known)) if inside else best

    def read(self, text: str | None) -> tuple[float, list[str], float]:
        """The sum of the weights of a text's different marks, the marks, and the tone of its other words."""
        text = (text or "").lower()
        memo, found, tone = self.memo, set(), 0.0
        tokens = set(text.split())
        for token in tokens:
            known = memo.get(token)
            if known is None:
                if len(memo) >= MEMO_WORDS:
                    memo.clear()
                marked = self.marks_of(token)
                memo[token] = known = (marked, 0.0 if marked else self.tones.get(token.strip(PUNCTUATION), 0.0))
            if known[0]:
                found.update(known[0])
            else:
                tone += known[1]
        for spaced in SPACED.findall(text):
            found.update(self.words_in(self.restore(spaced)))
        marked = sorted(found)
        return sum(self.weights[m] for m in marked), marked, tone / math.sqrt(len(tokens) or 1)

    def evidence(self, text: str | None) -> tuple[float, list[str]]:
        """The sum of the weights of a text's different marks, and the marks."""
        return self.read(text)[:2]

    def probability(self, evidence: float, tone: float = 0.0) -> float:
        if self.base == -math.inf:
            return 0.0
        height = self.base + self.slope * math.log1p(evidence) + self.lean * tone
        return 1 / (1 + math.exp(-min(max(height, -30.0), 30.0)))


def _count_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each mark, the toxic and other texts that have it, summed over the task's rows."""
    counts: dict[str, list[int]] = defaultdict(lambda: [0, 0])

    def flush() -> pa.RecordBatch:
        toxic, clean = zip(*counts.values(), strict=True) if counts else ((), ())
        out = [pa.array(counts.keys(), pa.string()), pa.array(toxic, pa.int64()), pa.array(clean, pa.int64())]
        counts.clear()
        return pa.RecordBatch.from_arrays(out, ["mark", "toxic", "clean"])

    for batch in slices(batches):
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            words = {token.strip(PUNCTUATION) for token in (text or "").lower().split()}
            for mark in {m for w in words if w.isalpha() for m in marks(w)}:
                counts[mark][not toxic] += 1
        if len(counts) > MEMO_WORDS:
            yield flush()
    yield flush()


def _letter_model(counts: DataFrame) -> np.ndarray:
    """Log probabilities of a-z or the end (0) after two letters, from rows of (mark, count)."""
    triples = (
        counts.filter("mark rlike '^[a-z]+[$]$'")
        .select(F.concat(F.lit("``"), F.translate("mark", "$", "`")).alias("w"), "n")
        .select(F.explode(F.expr("transform(sequence(1, length(w) - 2), i -> substr(w, i, 3))")).alias("t"), "n")
        .groupBy("t")
        .agg(F.sum("n").alias("n"))
        .collect()  # 27 ** 3 rows at most
    )
    table = np.full((27, 27, 27), 0.02)
    for row in triples:
        a, b, c = (ord(x) - 96 for x in row.t)
        table[a, b, c] += row.n
    return np.log(table / table.sum(2, keepdims=True))


def pick_labels(labels: DataFrame, key: str, max_rows: int = 20_000) -> DataFrame:
    """At most ``max_rows`` rows that have a label, picked by a hash of their key, before any text is read."""
    return labels.dropna(subset=["toxic"]).orderBy(F.xxhash64(key), key, "toxic").limit(max_rows)


def fit(labelled: DataFrame, max_rows: int = 20_000) -> ToxicityModel:
    """Learn from rows of (text, toxic).

    ``max_rows`` bounds the labelled texts that are read, on average, by a hash of the text; ``pick_labels``
    gives a strict bound. All marks found in them count. Rows without a label are ignored.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    labelled = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).dropna(subset=["toxic"])
    totals = labelled.groupBy("toxic").count().collect()
    rows = sum(r["count"] for r in totals)
    if not any(r.toxic for r in totals):
        return ToxicityModel()
    if rows > max_rows:
        labelled = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < (max_rows << 20) // rows)
    half = F.coalesce(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(2)), F.lit(0)).cast("int")
    sample = stored(spark, labelled.withColumn("half", half), "labelled-texts")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    found = [
        sample.filter(F.col("half") == h)
        .mapInArrow(_count_marks, "mark string, toxic long, clean long")
        .withColumn("half", F.lit(h))
        for h in (0, 1)
    ]
    first = F.col("half") == 0
    counts = stored(
        spark,
        found[0].union(found[1]).groupBy("mark").agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.sum(F.when(first, F.col("toxic")).otherwise(0)).alias("toxic_0"),
            F.sum(F.when(first, F.col("clean")).otherwise(0)).alias("clean_0"),
        ),
        "mark-counts",
    )

    def part(seen: str, size: int, share: str) -> str:
        """One term of the log-likelihood ratio of a mark's counts."""
        return f"IF({seen} > 0, {seen} * ln({seen} / ({size} * {share})), 0)"

    with_mark = f"((toxic + clean) / {n_toxic + n_clean})"
    without = f"(1 - {with_mark})"
    ratio = " + ".join(
        [
            part("toxic", n_toxic, with_mark),
            part("clean", n_clean, with_mark),
            part(f"({n_toxic} - toxic)", n_toxic, without),
            part(f"({n_clean} - clean)", n_clean, without),
        ]
    )
    chosen = (
        counts.filter("toxic > 2")
        .withColumn("strength", F.expr(f"2 * ({ratio})"))
        .withColumn("weight", F.expr(f"ln((toxic + 0.1) / ({n_toxic} + 0.2) / ((clean + 0.1) / ({n_clean} + 0.2)))"))
        .filter((F.col("strength") >= LEAST_EVIDENCE) & (F.col("weight") > LEAST_WEIGHT))
    )
    chosen = stored(spark, chosen, "toxic-marks")
    model = ToxicityModel(weights={r.mark: r.weight for r in chosen.select("mark", "weight").collect()})
    # What gets disguised is mostly toxic: such words count as much as all others together.
    common = counts.select("mark", ((F.col("toxic") + F.col("clean")) / (1.0 * (n_toxic + n_clean))).alias("n"))
    hidden = chosen.select("mark", (F.col("toxic") * 1000.0 / n_toxic).alias("n"))
    model.letters = _letter_model(common.union(hidden))
    _fit_curve(model, sample, counts, n_toxic / (n_toxic + n_clean))
    return model


def _tones(words: pd.DataFrame, toxic: pd.Series, clean: pd.Series, share: float) -> dict[str, float]:
    """How much more often than others each word is in toxic texts (log), drawn to 0 for rare words."""
    known = toxic + clean >= TONE_TEXTS
    tone = np.log((toxic + NEUTRAL_TEXTS) / ((toxic + clean) * share + NEUTRAL_TEXTS))
    return dict(zip(words.word[known], tone[known], strict=True))


def _fit_curve(model: ToxicityModel, sample: DataFrame, counts: DataFrame, share: float) -> None:
    """Logistic regression of the label on evidence and tone, by Newton steps halved until they help.

    The curve rises with the logarithm of the evidence, so that a few texts with very much don't bend it.
    The tone of each half of the texts is told by the words of the other half.
    """
    words = (
        counts.filter(F.col("mark").endswith("$") & (F.col("toxic") + F.col("clean") >= TONE_TEXTS))
        .select(F.expr("left(mark, length(mark) - 1)").alias("word"), "toxic", "clean", "toxic_0", "clean_0")
        .toPandas()  # words that several of the max_rows texts have
    )
    others = [(words.toxic - words.toxic_0, words.clean - words.clean_0), (words.toxic_0, words.clean_0)]
    read = []
    for half, (toxic, clean) in enumerate(others):
        model.tones = _tones(words, toxic, clean, share)
        read.append(score(sample.filter(F.col("half") == half), model).select("evidence", "tone", "toxic").toPandas())
    model.tones = _tones(words, words.toxic, words.clean, share)
    rows = pd.concat(read)  # max_rows triples of numbers
    x = np.stack([np.ones(len(rows)), np.log1p(rows.evidence), rows.tone])
    sign = np.where(rows.toxic == 1, 1.0, -1.0)
    pull = np.diag([1e-3, 1e-1, 1.0])

    def loss(w: np.ndarray) -> float:
        return float(np.logaddexp(0, -sign * (w @ x)).sum() + w @ pull @ w / 2)

    w = np.zeros(3)
    for _ in range(100):
        p = 1 / (1 + np.exp(-sign * (w @ x)))
        slope = x @ (-sign * (1 - p)) + pull @ w
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + pull, slope)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    model.base, model.slope, model.lean = float(w[0]), float(max(w[1], 0.0)), float(max(w[2], 0.0))


def score(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``df`` with toxicity (0 to 1), evidence, tone and toxic_marks (words and beginnings found)."""
    spark = df.sparkSession
    ship_package(spark)
    # As large as the vocabulary of the texts that the model was fitted on.
    sent = spark.sparkContext.broadcast(
        (model.weights, model.letters, model.slope, model.base, model.tones, model.lean)
    )
    added = {
        "toxicity": T.DoubleType(),
        "evidence": T.DoubleType(),
        "tone": T.DoubleType(),
        "toxic_marks": T.ArrayType(T.StringType()),
    }
    kept = [f for f in df.schema.fields if f.name not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityModel(*sent.value)
        for batch in slices(batches, text):
            found = [own.read(t.as_py()) for t in batch.column(text)]
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(f.name) for f in kept],
                    pa.array([own.probability(e, tone) for e, _, tone in found], pa.float64()),
                    pa.array([e for e, _, _ in found], pa.float64()),
                    pa.array([tone for _, _, tone in found], pa.float64()),
                    pa.array([m for _, m, _ in found], pa.list_(pa.string())),
                ],
                [*[f.name for f in kept], *added],
            )

    return df.mapInArrow(run, T.StructType([*kept, *[T.StructField(k, v) for k, v in added.items()]]))
