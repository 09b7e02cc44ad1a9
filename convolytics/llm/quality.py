"""Anomalous documents found by an isolation forest on quality-rule statistics.

Rule statistics (length, symbols, repeated lines and word runs) place each document in a
small space.  Random splits isolate unusual documents after few steps, so a short mean
path over many trees marks an anomaly.  Each statistic has a forest of its own and one
forest sees them all together, because a document may be odd in one respect only.  How
short a path must be is calibrated for every forest on labelled documents: of the
thresholds that lose at most a set share of good documents, the one that catches most
bad ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import saved, ship_package
from .tables import read_table
from .words import blocks, ngrams, split_words

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Coordinates that each forest sees: every one alone, then all.
VIEWS = ((0,), (1,), (2,), (3,), (4,), (0, 1, 2, 3, 4))


@dataclass(frozen=True)
class Settings:
    """``sample`` documents per tree are drawn from all; a threshold may reject the share ``lost`` of good documents."""

    trees: int = 100
    sample: int = 256
    lost: float = 0.001
    seed: int = 11


def rule_counts(texts: pa.Array) -> list[np.ndarray]:
    """For each text, the numbers named in ``COUNTS``; all are 0 for a null or empty text.

    ``word_chars`` are code points inside words, ``n_dup_lines`` lines with a word that
    equal an earlier line, ``n_repeat_words`` words in runs of five that occur twice.
    """
    words = split_words(texts)
    n = words.texts
    points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    chars = np.bincount(words.doc, points[words.end] - points[words.start], n)
    symbols = np.flatnonzero(np.isin(words.data, np.frombuffer(SYMBOLS, np.uint8)))
    in_text = np.searchsorted(words.offsets, symbols, side="right") - 1

    breaks = np.flatnonzero(words.data == 10)
    starts = np.sort(np.concatenate([words.offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([words.offsets[1:], breaks]))
    with_word = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends = starts[with_word], ends[with_word]
    doc = np.searchsorted(words.offsets, starts, side="right") - 1
    line = words.slices.hashes(starts, ends)
    order = np.lexsort((line, doc))
    again = (doc[order][1:] == doc[order][:-1]) & (line[order][1:] == line[order][:-1])

    first, run = ngrams(words, 5)
    order = np.lexsort((run, words.doc[first]))
    run, at = run[order], first[order]
    same = (run[1:] == run[:-1]) & (words.doc[at[1:]] == words.doc[at[:-1]])
    twice = at[np.append(same, False) | np.insert(same, 0, False)] if len(at) else at
    edge = np.bincount(twice, minlength=len(words.doc) + 5) - np.bincount(twice + 5, minlength=len(words.doc) + 5)
    covered = np.cumsum(edge)[: len(words.doc)] > 0

    counts = (words.counts(), chars, np.bincount(in_text, minlength=n), np.bincount(doc[1:][again] if len(doc) else doc, minlength=n), np.bincount(words.doc[covered], minlength=n))
    return [c.astype(np.int64) for c in counts]


def place(counts: Sequence[np.ndarray]) -> np.ndarray:
    """Coordinates of documents for the forest: length on a log scale, the other numbers relative to it."""
    words, chars, symbols, lines, repeats = (np.asarray(c, float) for c in counts)
    least = np.maximum(words, 1)
    return np.stack([np.log1p(words), chars / least, np.sqrt(symbols / least), np.sqrt(lines / least), repeats / least], axis=1)


@dataclass(frozen=True)
class Forest:
    """Trees as arrays: the feature and value a node splits on (feature -1 for leaves), its left child and path length."""

    feature: np.ndarray
    value: np.ndarray
    left: np.ndarray
    depth: np.ndarray
    usual: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1; the shorter the mean path, the higher."""
        total = np.zeros(len(x))
        for feature, value, left, depth in zip(self.feature, self.value, self.left, self.depth):
            node = np.zeros(len(x), int)
            while (inner := np.flatnonzero(feature[node] >= 0)).size:
                at = node[inner]
                node[inner] = left[at] + (x[inner, feature[at]] >= value[at])
            total += depth[node]
        return 2.0 ** (-total / len(self.feature) / self.usual)


def _mean_path(n: int) -> float:
    """Mean length of an unsuccessful search in a binary tree of ``n`` keys."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def grow(x: np.ndarray, settings: Settings) -> Forest:
    """A forest over random samples of the rows of ``x``."""
    random = np.random.default_rng(settings.seed)
    size = min(settings.sample, len(x))
    limit = int(np.ceil(np.log2(max(size, 2))))
    trees = np.zeros((4, settings.trees, 2 ** (limit + 1)))
    trees[0] = -1
    for t in range(settings.trees):
        waiting, free = [(0, x[random.permutation(len(x))[:size]], 0)], 1
        while waiting:
            node, rows, depth = waiting.pop()
            spread = np.flatnonzero(rows.max(0) > rows.min(0)) if len(rows) > 1 else []
            if depth == limit or not len(spread):
                trees[3, t, node] = depth + _mean_path(len(rows))
                continue
            f = random.choice(spread)
            cut = random.uniform(rows[:, f].min(), rows[:, f].max())
            trees[:3, t, node] = f, cut, free
            high = rows[:, f] >= cut
            waiting += [(free, rows[~high], depth + 1), (free + 1, rows[high], depth + 1)]
            free += 2
    return Forest(trees[0].astype(int), trees[1], trees[2].astype(int), trees[3], max(_mean_path(size), 1e-9))


def _counts(spark: SparkSession, text: Column) -> Column:
    ship_package(spark)

    def count(texts: pa.Array) -> pa.Array:
        parts = [rule_counts(texts[b]) for b in blocks(texts)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *p])) for p in zip(*parts)], list(COUNTS))

    count.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(count, ", ".join(f"{c} long" for c in COUNTS))(text)


def _anomaly(spark: SparkSession, forests: Sequence[Forest]) -> Column:
    """An array with the score that each forest gives to the numbers in ``COUNTS``."""
    shared = spark.sparkContext.broadcast(forests)

    def score(a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array, e: pa.Array) -> pa.Array:
        x = place([v.to_numpy() for v in (a, b, c, d, e)])
        scores = np.stack([f.scores(x[:, view]) for f, view in zip(shared.value, VIEWS)], axis=1)
        ends = np.arange(len(x) + 1, dtype=np.int32) * len(VIEWS)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(scores.ravel()))

    score.__annotations__ = {**dict.fromkeys("abcde", pa.Array), "return": pa.Array}
    return F.arrow_udf(score, "array<double>")(*COUNTS)


def thresholds(scored: DataFrame, lost: float) -> list[int]:
    """For each forest, the score in thousandths from which documents are rejected.

    They are read off a table of label counts by score (``anomaly``, ``quality``), which has
    at most 1,000 steps a forest.  Without good or without bad labels nothing is rejected.
    """
    steps = scored.where("quality in (0, 1)").select("quality", F.posexplode("anomaly").alias("view", "score"))
    rows = steps.groupBy("view", F.floor(F.col("score") * 1000).cast("int").alias("step"), "quality").count().collect()
    table = np.zeros((len(VIEWS), 2, 1002))
    for r in rows:
        table[r.view, r.quality, r.step] += r["count"]
    if not table.sum(2).all():
        return [1001] * len(VIEWS)
    bad, good = np.moveaxis(np.cumsum(table[:, :, ::-1], axis=2)[:, :, ::-1] / table.sum(2, keepdims=True), 1, 0)
    gain = np.where(good <= lost, bad - good, -1)
    return [int(np.flatnonzero(g == g.max())[-1]) for g in gain]


def judge_quality(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Per document: ``doc_id``, the rule numbers, ``base_failed``, ``kept`` and ``anomaly``.

    ``base_failed`` holds for under ten words, or when over a fifth of the words repeat.
    The other documents are kept unless a forest finds them anomalous.
    """
    spark = docs.sparkSession
    counted = saved(docs.select("doc_id", _counts(spark, F.col("text")).alias("c")).select("doc_id", "c.*"), "rule_counts")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    drawn = counted.where(~failed).orderBy(F.xxhash64("doc_id", F.lit(settings.seed)), "doc_id")
    rows = drawn.limit(settings.trees * settings.sample).select(*COUNTS).toArrow()
    if not len(rows):
        nothing = F.lit(None).cast("array<double>").alias("anomaly")
        return counted.select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed).alias("kept"), nothing)
    x = place([rows.column(c).to_numpy() for c in COUNTS])
    scored = counted.withColumn("anomaly", _anomaly(spark, [grow(x[:, view], settings) for view in VIEWS]))
    known = labels.select("doc_id", "quality").distinct()
    cuts = thresholds(scored.where(~failed).join(known, "doc_id"), settings.lost)
    odd = [F.floor(F.col("anomaly")[i] * 1000) >= cut for i, cut in enumerate(cuts)]
    kept = ~failed & ~F.greatest(*odd)
    return scored.select("doc_id", *COUNTS, failed.alias("base_failed"), kept.alias("kept"), "anomaly")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule numbers and verdict of every document."""
    return judge_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
