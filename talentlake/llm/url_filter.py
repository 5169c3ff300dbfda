"""Filters urls by a hand-kept rule list, and judges the urls that no rule decides.

A rule is a host and the beginning of a path, such as ``example.org/en/``. It
fits its host and all subdomains, if the url's path starts with the rule's. Of
several, the longest decides.

Other urls are judged by their words. Site names are often words written
together, so each run of letters is split into the likeliest sequence of words
(Viterbi under word frequencies, with a cost per letter for what is no word).
The frequencies come from all the urls themselves, counted where hyphens and
slashes part words. A multinomial naive Bayes classifier then compares how
often such words occur in urls that the rules block and in those they allow.

The host stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z
lower-cased; the path goes on to ``?`` or ``#``. A null url and one without ``://``
have neither. If the rules decide no url, or only one way, the rest is judged
that way, or allowed. Repeated rows are judged alike, and count each time.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlake.session import ship_package
from talentlake.sources.workspace import stored

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
RUNS = re.compile(r"[^\W\d_]+|\d+")
MEMO_RUNS = 200_000
# What a run of letters that is no word costs, by itself and per letter.
UNKNOWN_RUN, UNKNOWN_LETTER = math.log(10), -math.log(10)


def host_of(url: str) -> Column:
    host = F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


class Rules:
    """Rules by host, each with its verdict; a lookup costs the same however many there are."""

    def __init__(self, verdicts: Mapping[str, str]):
        self.by_host: dict[str, list[tuple[str, str]]] = {}
        for rule in sorted(verdicts, key=len, reverse=True):
            host, slash, path = rule.partition("/")
            self.by_host.setdefault(host, []).append((slash + path, rule))
        self.verdicts = dict(verdicts)

    def decide(self, host: str, path: str) -> str | None:
        """The longest rule that fits; of equally long ones that of the longer host."""
        best = None
        while host:
            for start, rule in self.by_host.get(host, ()):
                if path.startswith(start):
                    if best is None or len(rule) > len(best):
                        best = rule
                    break
            host = host.partition(".")[2]
        return best


@dataclass
class UrlModel:
    """Log probabilities of words, and how much each token speaks for blocking a url."""

    words: dict[str, float] = field(default_factory=dict)
    total: int = 1
    tokens: dict[str, float] = field(default_factory=dict)
    base: float = 0.0
    memo: dict[str, list[str]] = field(default_factory=dict)

    def __post_init__(self):
        self.longest = max(map(len, self.words), default=0)

    def split(self, run: str) -> list[str]:
        """The likeliest words that a run of letters is made of."""
        known = self.memo.get(run)
        if known is None:
            if len(self.memo) >= MEMO_RUNS:
                self.memo.clear()
            self.memo[run] = known = self._split(run)
        return known

    def _split(self, run: str) -> list[str]:
        # Per place: the best score and where its last part starts, after a word and within something unknown.
        after: list[tuple[float, int]] = [(0.0, 0)]
        unknown: list[tuple[float, int]] = [(-math.inf, 0)]
        open_cost = UNKNOWN_RUN - math.log(self.total)
        for i in range(1, len(run) + 1):
            going, start = unknown[-1]
            fresh = after[-1][0] + open_cost
            unknown.append((going + UNKNOWN_LETTER, start) if going >= fresh else (fresh + UNKNOWN_LETTER, i - 1))
            best = (-math.inf, 0)
            for j in range(max(0, i - self.longest), i):
                chance = self.words.get(run[j:i])
                if chance is not None:
                    best = max(best, (max(after[j][0], unknown[j][0]) + chance, j))
            after.append(best)
        parts, i = [], len(run)
        while i:
            j = max(after[i], unknown[i])[1]
            parts.append(run[j:i])
            i = j
        return parts[::-1]

    def tokens_of(self, host: str, path: str) -> list[str]:
        """Words of the host and, marked with a slash, of the path; numbers by their length."""
        out = []
        for mark, text in (("", host), ("/", path.lower())):
            for run in RUNS.findall(text):
                out += [f"{mark}#{len(run)}"] if run.isdecimal() else [mark + word for word in self.split(run)]
        return out

    def blocking(self, host: str, path: str) -> float:
        """Log odds that a url belongs to the blocked ones."""
        return self.base + sum(self.tokens.get(token, 0.0) for token in self.tokens_of(host, path))


def word_table(df: DataFrame, url: str = "url", min_share: float = 1e-6) -> tuple[dict[str, float], int]:
    """Log probabilities of the words of all urls, and the number of words.

    A word makes up at least ``min_share`` of all, so there are at most a million.
    """
    parted = df.select(host_of(url).alias("host"), F.lower(path_of(url)).alias("path"))
    counted = stored(
        df.sparkSession,
        parted.select(
            F.explode(
                F.concat(
                    # A part of a host without hyphens may be several words.
                    F.expr(r"flatten(transform(filter(split(host, '[.]'), p -> contains(p, '-')), p -> split(p, '[^\\p{L}]+')))"),
                    F.split("path", r"[^\p{L}]+"),
                )
            ).alias("word")
        )
        .filter("length(word) > 1")
        .groupBy("word")
        .count(),
        "url-words",
    )
    total = counted.agg(F.sum("count")).first()[0] or 1
    rows = counted.filter(F.col("count") >= total * min_share).collect()
    return {r.word: math.log(r["count"] / total) for r in rows}, total


def fit(df: DataFrame, verdicts: Mapping[str, str], url: str = "url", max_urls: int = 200_000) -> UrlModel:
    """Learn from the different urls that the rules (rule to ``allow`` or ``block``) decide.

    About ``max_urls`` rows, picked by a hash of the url, are looked at; words are counted over all.
    """
    spark = df.sparkSession
    ship_package(spark)
    words, total = word_table(df, url)
    sent = spark.sparkContext.broadcast((words, total, dict(verdicts)))
    share = (max_urls << 20) // max(df.count(), max_urls)
    sample = df.filter(F.pmod(F.xxhash64(url), F.lit(1 << 20)) < share).select(url).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, total, verdicts = sent.value
        model, rules = UrlModel(words, total), Rules(verdicts)
        for batch in batches:
            seen = {"allow": Counter(), "block": Counter()}
            for host, path in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                rule = rules.decide(host, path)
                if rule is not None:
                    seen[verdicts[rule]].update(["", *model.tokens_of(host, path)])  # "" counts the urls
            tokens = sorted(seen["allow"] | seen["block"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens, pa.string()), *[pa.array([seen[v][t] for t in tokens], pa.int64()) for v in seen]],
                ["token", "allow", "block"],
            )

    rows = (
        sample.select(host_of(url).alias("host"), path_of(url).alias("path"))
        .mapInArrow(run, "token string, allow long, block long")
        .groupBy("token")
        .agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        .collect()  # the words of max_urls urls
    )
    urls = next(((r.allow, r.block) for r in rows if not r.token), (0, 0))
    if not sum(urls):
        return UrlModel(words, total)
    rows = [r for r in rows if r.token]
    allow, block = (sum(r[v] for r in rows) + len(rows) for v in ("allow", "block"))
    if not all(urls):
        return UrlModel(words, total, base=math.inf if urls[1] else -math.inf)
    weights = {r.token: math.log((r.block + 1) / block) - math.log((r.allow + 1) / allow) for r in rows}
    return UrlModel(words, total, weights, math.log(urls[1] / urls[0]))


def judge(df: DataFrame, verdicts: Mapping[str, str], model: UrlModel, url: str = "url") -> DataFrame:
    """``df`` with host, path, rule (null if none fits), verdict, and blocking, the model's log odds.

    Columns of these names are replaced.
    """
    spark = df.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast((dict(verdicts), model.words, model.total, model.tokens, model.base))
    added = {
        "host": T.StringType(), "path": T.StringType(), "rule": T.StringType(), "verdict": T.StringType(),
        "blocking": T.DoubleType(),
    }
    kept = [f for f in df.schema.fields if f.name not in added]
    parted = df.select(*[F.col(f"`{f.name}`") for f in kept], host_of(url).alias("host"), path_of(url).alias("path"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        verdicts, *learnt = sent.value
        rules, own = Rules(verdicts), UrlModel(*learnt)
        for batch in batches:
            pairs = list(zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True))
            found = [rules.decide(*pair) for pair in pairs]
            odds = [own.blocking(*pair) for pair in pairs]
            judged = [verdicts[r] if r else "block" if x > 0 else "allow" for r, x in zip(found, odds, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string()), pa.array(judged, pa.string()), pa.array(odds, pa.float64())],
                [*batch.schema.names, "rule", "verdict", "blocking"],
            )

    return parted.mapInArrow(run, T.StructType([*kept, *[T.StructField(k, v) for k, v in added.items()]]))
