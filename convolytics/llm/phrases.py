"""Frequent phrases whose words occur together more often than apart, by dynamic itemset counting.

A phrase can only be frequent if both phrases that leave out its first or its last word are.
Instead of one pass over the corpus for each length, all lengths are counted at once: the
corpus is cut into shards that are scanned in a circle, and a longer phrase joins the count
at the first shard after both of its parts have reached the threshold.  It leaves when the
circle is closed, so every phrase is counted in each shard exactly once.

Tasks know the phrases above the threshold from a bit map of fixed size.  A phrase whose
parts only seem frequent there is counted in full like any other, and fails the threshold in
the end.  Whether a phrase has closed its circle follows from the bit map of one circle ago:
if that one already let it into the count, it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import brief_shuffles, release, saved, ship_package, small_batches
from .tables import read_table
from .words import Words, blocks, mix, split_words

#: Pieces of text end at these characters or at a line end; phrases stay within a piece.
CUTS = b".,;:!?\n\x0b\x0c\r"
NO_LANGUAGE = "und"

_FACTOR = np.uint64(0xD1342543DE82EF95)


@dataclass(frozen=True)
class Mining:
    """Phrases of 2 to ``longest`` words with at least ``least`` occurrences in their language.

    The corpus is scanned in ``shards`` parts.  The bit map grows with the number of words, up to
    2 ** ``bits`` bits; a larger one keeps more rare phrases out of the count and changes no
    result.  A task adds up ``held`` phrases before it passes their counts on.
    """

    longest: int = 5
    least: int = 100
    shards: int = 4
    bits: int = 30
    held: int = 500_000


def _words(batch: pa.RecordBatch, b: slice) -> tuple[Words, np.ndarray, np.ndarray]:
    """Lower-cased words of some rows of (text, language hash), their keys per language, and the number of each one's piece."""
    words = split_words(batch.column(0)[b], b" \t" + CUTS, lower=True)
    is_cut = np.zeros(256, bool)
    is_cut[list(CUTS)] = True
    language = batch.column(1)[b].to_numpy(zero_copy_only=False).view(np.uint64)
    piece = np.cumsum(is_cut[words.data])[words.start] + words.doc if len(words.start) else np.zeros(0, np.int64)
    return words, mix(words.hash + language[words.doc]) | np.uint64(1), piece


def _longer(keys: np.ndarray, grams: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """From the phrases of ``n`` words at ``at``, those of one more word: their parts, places and keys.

    ``grams`` has the keys of the shorter phrases by place; a longer one needs both at hand.
    """
    here = at[:-1][at[1:] == at[:-1] + 1]
    left, right = grams[here], grams[here + 1]
    return left, right, here, mix(left * _FACTOR + keys[here + n])


def _has(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    place = grams & np.uint64(len(bits) * 64 - 1)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _added(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    grams, place = np.unique(np.concatenate([g for g, _ in held]), return_inverse=True)
    n = np.bincount(place, np.concatenate([n for _, n in held]), len(grams)).astype(np.int64)
    return pa.record_batch([pa.array(grams.view(np.int64)), pa.array(n)], ["gram", "n"])


def _tokens(docs: DataFrame) -> DataFrame:
    """Per document its word keys in order, with a 0 after each piece, and the number of words."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in blocks(batch.column(0), 1 << 20):
                words, found, piece = _words(batch, b)
                last = np.flatnonzero(np.append(piece[1:] != piece[:-1], True)[: len(piece)])
                length = words.counts() + np.bincount(words.doc[last], minlength=words.texts)
                offsets = pa.array(np.append(0, np.cumsum(length)), pa.int32())
                rows = pa.ListArray.from_arrays(offsets, pa.array(np.insert(found, last + 1, 0).view(np.int64)))
                yield pa.record_batch([rows, pa.array(words.counts())], ["keys", "words"])

    return docs.select("text", F.xxhash64("lang").alias("of")).mapInArrow(keys, "keys array<long>, words long")


def _runs(lists: pa.ListArray, size: int = 1 << 18) -> Iterator[np.ndarray]:
    """The values of all lists, about ``size`` at a time, without cutting a list."""
    offsets = lists.offsets.to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff((offsets[1:] - offsets[0]) // size)) + 1), len(lists)]
    return (lists.values[offsets[a] : offsets[b]].to_numpy().view(np.uint64) for a, b in zip(cuts, cuts[1:]) if b > a)


def _scan(shard: DataFrame, first_circle: bool, shared: Broadcast, how: Mining) -> DataFrame:
    """Occurrences in one shard of all phrases that are being counted, given the bit maps of now and of one circle ago."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, before = shared.value
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for keys in _runs(batch.column(0)):
                grams, at, done = keys, np.flatnonzero(keys), keys != 0
                if first_circle:
                    held.append(np.unique(keys[at], return_counts=True))
                for n in range(1, how.longest):
                    left, right, at, found = _longer(keys, grams, at, n)
                    counted = _has(now, left) & _has(now, right)
                    left, right, at, found = left[counted], right[counted], at[counted], found[counted]
                    closed = done[at] & done[at + 1] & _has(before, left) & _has(before, right)
                    held.append(np.unique(found[~closed], return_counts=True))
                    grams, done = np.zeros(len(keys), np.uint64), np.zeros(len(keys), bool)
                    grams[at], done[at] = found, closed
                if sum(len(g) for g, _ in held) >= how.held:
                    yield _added(held)
                    held = []
        if held:
            yield _added(held)

    return shard.select("keys").mapInArrow(counts, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _bit_map(frequent: DataFrame, size: int) -> np.ndarray:
    """Bits of the given phrases in ``size`` words; no more rows reach the driver, however many phrases there are."""
    place = F.col("gram").bitwiseAND(F.lit(size * 64 - 1))
    bit = F.expr("shiftleft(1L, cast(gram & 63 as int))")
    with brief_shuffles(frequent.sparkSession):
        rows = frequent.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(size, np.uint64)
    bits[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return bits


def _marked(counts: DataFrame, bits: np.ndarray) -> DataFrame:
    """Counts of the phrases whose bit is set.  Tasks get the bit map in blocks, so the counts are not shuffled."""
    width = min(len(bits), 1024)
    rows = pa.ListArray.from_arrays(pa.array(np.arange(0, len(bits) + 1, width), pa.int32()), pa.array(bits.view(np.int64)))
    table = counts.sparkSession.createDataFrame(pa.table({"block": pa.array(np.arange(len(rows))), "bits": rows}))
    place = F.col("gram").bitwiseAND(F.lit(len(bits) * 64 - 1))
    word = F.get("bits", F.shiftright(place, 6).bitwiseAND(F.lit(width - 1)).cast("int"))
    is_set = F.getbit(word, place.bitwiseAND(F.lit(63)).cast("int")) == 1
    return counts.join(F.broadcast(table), (F.shiftright(place, 5 + width.bit_length()) == F.col("block")) & is_set, "left_semi")


def _likely(counts: list[DataFrame], size: int, how: Mining) -> DataFrame:
    """The counts without most phrases that cannot add up to the threshold.

    To reach it, a phrase needs an equal share of the threshold in at least one of the counts.
    Nearly all phrases are rare and have none, so only few counts are left to be shuffled and added up.
    """
    every = reduce(DataFrame.unionByName, counts)
    return _marked(every, _bit_map(every.where(F.col("n") * len(counts) >= how.least), size))


def _frequent(counts: list[DataFrame], size: int, how: Mining) -> DataFrame:
    """Phrases whose counts add up to the threshold."""
    return _likely(counts, size, how).groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= how.least)


def _count(docs: DataFrame, how: Mining) -> tuple[DataFrame, np.ndarray]:
    """Counts of all frequent phrases, single words included, and a bit map of them.

    As a phrase is counted in one circle only, the last ``shards`` scans hold all its occurrences
    when it was last seen.  So older counts are deleted, and its largest sum is the whole.
    """
    spark = docs.sparkSession
    with small_batches(spark):
        tokens = saved(_tokens(docs), "tokens", compression="zstd")
    files = sorted(tokens.inputFiles())
    reader = spark.read.schema(tokens.schema)
    words = tokens.agg(F.sum("words")).first()[0] or 0
    size = 1 << max(0, min(how.bits, (4 * words // how.least).bit_length()) - 6)
    maps, counts, frequent = [np.zeros(size, np.uint64)], [], []
    while len(frequent) < how.shards or (maps[-1] != maps[-1 - how.shards]).any():
        step = len(frequent)
        shard = files[step % how.shards :: how.shards]
        shared = spark.sparkContext.broadcast((maps[-1], maps[max(0, step - how.shards)]))
        found = _scan(reader.parquet(*shard) if shard else tokens.limit(0), step < how.shards, shared, how)
        with small_batches(spark):
            counts.append(saved(found, "counts"))
        shared.destroy()
        frequent.append(saved(_frequent(counts, size, how), "frequent"))
        maps.append(maps[-1] | _bit_map(frequent[-1], size))
        if len(counts) == how.shards:
            release(counts.pop(0))
    for table in (tokens, *counts):
        release(table)
    return saved(reduce(DataFrame.unionByName, frequent).groupBy("gram").agg(F.max("n").alias("n")), "frequent"), maps[-1]


def _texts(docs: DataFrame, bits: np.ndarray, how: Mining) -> DataFrame:
    """Texts of phrases that may be frequent (``gram, lang, phrase``), and the number ``n`` of words by language."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, written = shared.value, np.zeros(0, np.uint64)
        for batch in batches:
            for b in blocks(batch.column(0), 1 << 20):
                words, keys, piece = _words(batch, b)
                data, languages = words.data.tobytes(), batch.column(2)[b].to_pylist()
                out: list[tuple] = [(None, languages[d], None, n) for d, n in enumerate(words.counts().tolist()) if n]
                grams, at = keys, np.arange(len(keys))
                for n in range(1, how.longest + 1):
                    if n > 1:
                        _, _, at, found = _longer(keys, grams, at, n - 1)
                        inside = piece[at] == piece[at + n - 1]
                        at, found = at[inside], found[inside]
                        grams = np.zeros(len(keys), np.uint64)
                        grams[at] = found
                    at = at[_has(bits, grams[at])]
                    new, first = np.unique(grams[at], return_index=True)
                    fresh = ~np.isin(new, written, assume_unique=True)
                    new, first = new[fresh], at[first[fresh]]
                    written = np.concatenate([written if len(written) < how.held else written[:0], new])
                    spans = zip(new.view(np.int64).tolist(), words.doc[first].tolist(), words.start[first].tolist(), words.end[first + n - 1].tolist())
                    for gram, doc, start, end in spans:
                        phrase = data[start:end].decode().replace("\t", " ").split(" ")
                        out.append((gram, languages[doc], " ".join(filter(None, phrase)), None))
                if out:
                    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64())
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["gram", "lang", "phrase", "n"])

    columns = docs.select("text", F.xxhash64("lang").alias("of"), "lang")
    return columns.mapInArrow(texts, "gram long, lang string, phrase string, n long")


def collocations(docs: DataFrame, how: Mining = Mining()) -> DataFrame:
    """Phrases of each language with ``a`` occurrences among ``n`` words, and how well they hold together.

    A phrase is cut in two where its parts, with ``l`` and ``r`` occurrences, explain it best:
    ``score`` is floor(1000 * a * n / (l * r)) at the cut where that is smallest, the first one
    if several are.  A phrase that never occurs outside a longer one is left out.  Documents
    without a language count as ``und``; null and empty texts have no words.  Repeated rows
    count as often as they occur.  Only ``text`` and ``lang`` are read.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    frequent, bits = _count(docs, how)
    texts = _texts(docs, bits, how).groupBy("gram", F.when(F.col("gram").isNull(), F.col("lang")).alias("of"))
    texts = saved(texts.agg(F.min("lang").alias("lang"), F.min("phrase").alias("phrase"), F.sum("n").alias("n")), "texts")
    totals = texts.where("gram is null").select("lang", "n")
    phrases = saved(texts.drop("n", "of").join(frequent.withColumnRenamed("n", "a"), "gram").select("lang", "phrase", "a"), "phrases")

    words = F.split("phrase", " ")
    longer = phrases.withColumn("words", words).where(F.size("words") > 1)
    cuts = longer.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"),
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    score = F.expr("(1000 * cast(a as decimal(16)) * cast(n as decimal(18))) div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    cuts = cuts.join(totals, "lang").withColumn("score", score)
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    parts = F.array(F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1))
    inside = longer.where(F.size("words") > 2).select("lang", F.explode(parts).alias("part"), F.col("a").alias("within"))
    inside = inside.groupBy("lang", F.array_join("part", " ").alias("phrase")).agg(F.max("within").alias("within"))
    return best.join(inside, ["lang", "phrase"], "left").where("within is null or within < a").select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def top_collocations(spark: SparkSession, base_dir: str, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of every language in the corpus, ranked by score, occurrences and text."""
    found = collocations(read_table(spark, base_dir, "documents").select("text", "lang"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
