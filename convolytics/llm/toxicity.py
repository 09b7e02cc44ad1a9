"""Toxicity scores from a linear classifier that is fair to neutral mentions of groups.

The classifier sees how often words and word beginnings occur in a text.  While it is
fitted, each labelled text that mentions a group of people also appears with the mention
swapped for other groups, and any difference between the scores of the two texts is
penalised.  A plain mention therefore cannot push a text over the threshold, however
unevenly such mentions are spread over the labels.

Fitting uses a bounded sample of labelled texts; scoring reads every whole text in Arrow
batches and needs only the weight table, whose size is fixed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .tables import free_name, read_table
from .words import blocks, split_words

#: ASCII characters that are neither letters nor digits.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

#: Terms that name groups of people; terms of one row are swapped for each other.
IDENTITY_GROUPS = (
    ("women", "men", "transgender"),
    ("muslims", "christians", "jews", "hindus", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "atheist"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "citizens", "refugees"),
    ("frauen", "männer"),
    ("femmes", "hommes"),
    ("mujeres", "hombres"),
)


@dataclass(frozen=True)
class Settings:
    """``max_rows`` bounds the labelled texts of each label that fitting may use.

    A score of ``threshold`` lies at the boundary between the labels.
    """

    max_rows: int = 4000
    buckets: int = 1 << 20
    prefixes: tuple[int, ...] = (4, 5, 6, 7, 8)
    steps: int = 150
    folds: int = 4
    threshold: float = 0.7
    ridge: float = 1e-3
    fairness: float = 1.0
    groups: Sequence[Sequence[str]] = field(default=IDENTITY_GROUPS)


@dataclass(frozen=True)
class Model:
    """Weights by feature bucket, and an offset."""

    weights: np.ndarray
    offset: float
    settings: Settings


def features(texts: pa.Array, settings: Settings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, feature bucket and value of every feature that occurs in a text.

    Features are lower-cased words and their first bytes; the value grows with the
    logarithm of the count, so one repeated word cannot dominate.
    """
    words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
    docs, hashes = [words.doc], [words.hash]
    length = words.end - words.start
    for n in settings.prefixes:
        long = np.flatnonzero(length > n)
        docs.append(words.doc[long])
        hashes.append(words.slices.hashes(words.start[long], words.start[long] + n) + np.uint64(n))
    keys = np.concatenate(docs) * settings.buckets + (np.concatenate(hashes) % np.uint64(settings.buckets)).astype(np.int64)
    keys, counts = np.unique(keys, return_counts=True)
    return keys // settings.buckets, keys % settings.buckets, np.log1p(counts)


def swapped(text: str, groups: Sequence[Sequence[str]]) -> str | None:
    """The text with every identity term replaced by the next one of its group, or None if it has none."""
    following = {term: group[(i + 1) % len(group)] for group in groups for i, term in enumerate(group)}
    pattern = r"\b(" + "|".join(map(re.escape, following)) + r")\b"
    out, n = re.subn(pattern, lambda m: following[m[0].lower()], text, flags=re.IGNORECASE)
    return out if n else None


@dataclass(frozen=True)
class _Rows:
    """Sparse rows: row number, column and value of each entry."""

    row: np.ndarray
    col: np.ndarray
    value: np.ndarray
    count: int

    def dot(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, w[self.col] * self.value, self.count)

    def back(self, e: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.col, e[self.row] * self.value, size)


def _sparse(texts: Sequence[str], settings: Settings, sign: int = 1) -> list[_Rows]:
    """Features of all texts in parts of a megabyte of text and short numbers, to spare the driver's memory."""
    column = pa.array(texts, pa.large_string())
    parts = []
    for b in blocks(column, 1 << 20):
        row, col, value = features(column[b], settings)
        parts.append(_Rows((row + b.start).astype(np.int32), col.astype(np.int32), (sign * value).astype(np.float32), len(texts)))
    return parts


def _evidence(x: list[_Rows], y: np.ndarray, keep: np.ndarray, size: int) -> np.ndarray:
    """How surely each feature of the rows ``keep`` speaks for a label: its log odds less two standard errors, or 0."""
    seen, hits = np.zeros(size), np.zeros(size)
    for part in x:
        seen += np.bincount(part.col, keep[part.row], size)
        hits += np.bincount(part.col, (keep * y)[part.row], size)
    ones, rows = y[keep].sum(), keep.sum()
    odds = np.log((hits + 0.5) / (ones + 1)) - np.log((seen - hits + 0.5) / (rows - ones + 1))
    error = np.sqrt(1 / (hits + 0.5) + 1 / (seen - hits + 0.5))
    return np.sign(odds) * np.maximum(0, np.abs(odds) - 2 * error)


def _descend(
    x: list[_Rows], y: np.ndarray, keep: np.ndarray, gaps: list[_Rows], size: int, settings: Settings
) -> tuple[np.ndarray, float]:
    """Weights and offset that minimise, over the rows ``keep``, balanced log loss, the ridge term and the counterfactual gaps."""
    evidence = _evidence(x, y, keep, size)
    used = np.flatnonzero(evidence)
    place = np.full(size, -1)
    place[used] = np.arange(len(used))

    def narrow(parts: list[_Rows]) -> _Rows:
        at = [place[m.col] >= 0 for m in parts]
        return _Rows(
            np.concatenate([np.zeros(0, int), *(m.row[a] for m, a in zip(parts, at))]),
            np.concatenate([np.zeros(0, int), *(place[m.col[a]] for m, a in zip(parts, at))]),
            np.concatenate([np.zeros(0), *(m.value[a] * np.abs(evidence[m.col[a]]) for m, a in zip(parts, at))]),
            parts[0].count if parts else 0,
        )

    near, apart = narrow(x), narrow(gaps)
    ones, rows = y[keep].sum(), keep.sum()
    balance = keep * np.where(y == 1, 0.5 / ones, 0.5 / (rows - ones))
    theta = np.zeros(len(used) + 1)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, settings.steps + 1):
        w = theta[:-1]
        error = balance * (1 / (1 + np.exp(-np.clip(near.dot(w) + theta[-1], -50, 50))) - y)
        grad = np.append(near.back(error, len(used)) + settings.ridge * w, error.sum())
        if apart.count:
            grad[:-1] += settings.fairness * apart.back(apart.dot(w) / apart.count, len(used))
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad**2
        theta -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    weights = np.zeros(size)
    weights[used] = theta[:-1] * np.abs(evidence[used])
    return weights, float(theta[-1])


def _boundary(raw: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """The cut between the labels with the fewest weighted errors, mid-gap, and the spread around it."""
    order = np.argsort(raw, kind="stable")
    r, t = raw[order], y[order]
    missed = np.concatenate([[0], np.cumsum(t)]) / t.sum()
    alarms = (len(t) - t.sum() - np.concatenate([[0], np.cumsum(1 - t)])) / (len(t) - t.sum())
    cost = missed + 3 * alarms
    best = np.flatnonzero(cost <= cost.min() + 1e-12)
    edges = np.concatenate([[r[0] - 1], r, [r[-1] + 1]])
    return float(np.mean([edges[best[0]], edges[best[-1] + 1]])), float(max(np.std(r), 1e-3))


def fit(texts: Sequence[str], toxic: Sequence[int], settings: Settings = Settings()) -> Model:
    """Fit weights, then place the threshold on scores of texts that their own model had not seen.

    With labels of one kind only there is nothing to learn: the score is then 0 or 1
    throughout, and 0 without any labels.
    """
    y = np.asarray(toxic, float)
    size = settings.buckets
    if len(y) == 0 or y.min() == y.max():
        return Model(np.zeros(size, np.float32), 50.0 if len(y) and y[0] else -50.0, settings)
    rows = _sparse(texts, settings)
    pairs = [(t, other) for t in texts if (other := swapped(t, settings.groups)) is not None]
    gaps = _sparse([t for t, _ in pairs], settings) + _sparse([other for _, other in pairs], settings, -1)
    fold = np.zeros(len(y), int)
    for label in (0, 1):
        at = np.flatnonzero(y == label)
        fold[at] = np.arange(len(at)) % settings.folds
    unseen = np.zeros(len(y))
    for k in range(settings.folds):
        keep = fold != k
        if 0 < y[keep].sum() < keep.sum():
            w, b = _descend(rows, y, keep, gaps, size, settings)
            unseen[~keep] = (sum(part.dot(w) for part in rows) + b)[~keep]
    cut, spread = _boundary(unseen, y)
    w, b = _descend(rows, y, np.ones(len(y), bool), gaps, size, settings)
    scale = 4 / spread
    at_cut = np.log(settings.threshold / (1 - settings.threshold))
    return Model((w * scale).astype(np.float32), (b - cut) * scale + at_cut, settings)


def scores(model: Model, texts: pa.Array) -> np.ndarray:
    """Probability of the toxic label for each text; an empty or null text has only the offset."""
    row, bucket, value = features(texts, model.settings)
    raw = np.bincount(row, model.weights[bucket] * value, len(texts)) + model.offset
    return 1 / (1 + np.exp(-np.clip(raw, -50, 50)))


def fit_on_labels(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> Model:
    """Fit on at most ``settings.max_rows`` documents of each label, chosen by a hash of their ids.

    Labels other than 0 and 1, and labels of unknown documents, are ignored.
    """
    ids = [
        labels.where(F.col("toxic") == label).select("doc_id", "toxic").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.max_rows)
        for label in (0, 1)
    ]
    sample = docs.select("doc_id", "text").join(F.broadcast(ids[0].unionByName(ids[1])), "doc_id")
    rows = sorted(sample.select("doc_id", "toxic", F.coalesce("text", F.lit("")).alias("text")).collect())
    return fit([r.text for r in rows], [r.toxic for r in rows], settings)


def toxicity_score(spark: SparkSession, model: Model, text: Column) -> Column:
    """The score of a text column, computed in Arrow batches; null counts as empty."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        parts = [scores(shared.value, texts[b]) for b in blocks(texts)]
        return pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "double")(text)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document; labels of a third of the ids (by checksum) are held out to measure accuracy."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_on_labels(docs, read_table(spark, base_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= model.settings.threshold).cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the documents whose score stays below the threshold, unchanged."""
    model = fit_on_labels(docs, read_table(spark, base_dir, "labels"))
    score = free_name(docs, "score")
    scored = docs.withColumn(score, toxicity_score(spark, model, F.col("text")))
    return scored.where(F.col(score) < model.settings.threshold).drop(score)
