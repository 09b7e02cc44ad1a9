"""Join of documents whose word n-gram sets are alike, by the first parts of their sets.

Documents are rows and n-grams columns of a sparse incidence matrix.  Rows that meet in a
column of their first parts are candidates, and the whole sets of each candidate pair are
compared.  Three bounds keep the candidates few, and none of them loses a link:

* Documents with equal sets form a class, and only its smallest id enters the join.
* In an order of columns that all documents use, two linked documents must already meet
  within the first part of their rows, whose length follows from their sizes.  Columns
  that many documents share come last in that order, so common lines and passages
  hardly bring documents together.
* Where two rows first meet, what is left of each bounds what they can share.  A pair
  whose rest is too short for its sizes is discarded inside the join, before it
  becomes a row.  In a family of texts that are almost alike enough, the words of their
  own come first and use up that rest, so the family does not become all pairs.

Groups of near copies never become all pairs either: every column first ties its documents
to one leader.  Only in columns in which different components are left do all of these meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import brief_shuffles, release, saved, ship_package
from .components import components
from .tables import read_table
from .words import Words, blocks, mix, ngrams, split_words

#: Documents to compare reach every task as a list of ids up to this number (8 bytes each); more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


@dataclass(frozen=True)
class Likeness:
    """Sets of ``words``-word n-grams are linked when 100 * shared >= ``percent`` * union.

    N-grams of at least ``many`` documents are put last in rows, at most ``common`` of them.
    They are counted among ``held`` n-grams of a task at a time, where those of a single
    document are left out.  These three change only speed.
    """

    words: int = 5
    percent: int = 80
    many: int = 20
    common: int = 1_000_000
    held: int = 8_000_000


def gram_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct n-gram, sorted; a text of fewer words has itself as one n-gram."""
    first, grams = ngrams(words, n)
    doc = words.doc[first]
    counts, firsts = words.counts(), words.firsts()
    short = np.flatnonzero((counts > 0) & (counts < n))
    h = np.zeros(len(short), np.uint64)
    for k in range(n - 1):
        more = counts[short] > k
        h[more] = mix(h[more] + np.uint64(k + 1)) ^ words.hash[firsts[short[more]] + k]
    doc, grams = np.concatenate([doc, short]), np.concatenate([grams, mix(h)])
    order = np.lexsort((grams, doc))
    doc, grams = doc[order], grams[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (grams[1:] != grams[:-1])
    return doc[new], grams[new]


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _common_grams(docs: DataFrame, like: Likeness) -> tuple[np.ndarray, np.ndarray]:
    """Sorted n-grams that many documents share, and their places from the rarest on."""

    def repeated(held: list[np.ndarray]) -> pa.RecordBatch:
        grams, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch([pa.array(grams[n > 1].view(np.int64)), pa.array(n[n > 1].astype(np.int64))], ["gram", "n"])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for b in blocks(batch.column(0), 1 << 20):
                held.append(gram_sets(split_words(batch.column(0)[b], lower=True), like.words)[1])
                if sum(map(len, held)) >= like.held:
                    yield repeated(held)
                    held = []
        if held:
            yield repeated(held)

    found = docs.select("text").mapInArrow(counts, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    with brief_shuffles(docs.sparkSession):
        rows = found.where(F.col("n") >= like.many).orderBy(F.desc("n"), "gram").limit(like.common).toArrow()
    grams = rows.column("gram").to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], len(grams) - order


def _rows(docs: DataFrame, common: tuple[np.ndarray, np.ndarray], like: Likeness) -> DataFrame:
    """Per document: the size of its set, two fingerprints of the set and the first part of its row.

    Columns are ordered by hash, except that frequent ones come last, from the rarest on.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def places(grams: np.ndarray) -> np.ndarray:
        keys, rank = shared.value
        if not len(keys):
            return np.zeros(len(grams), np.int64)
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        return np.where(keys[at] == grams, rank[at], 0)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in blocks(batch.column(1), 1 << 20):
                part = batch.slice(b.start, b.stop - b.start)
                doc, grams = gram_sets(split_words(part.column(1), lower=True), like.words)
                n = np.bincount(doc, minlength=len(part))
                sums = [np.zeros(len(part), np.uint64), np.zeros(len(part), np.uint64)]
                np.add.at(sums[0], doc, mix(grams + np.uint64(1)))
                np.add.at(sums[1], doc, mix(grams + np.uint64(2)))
                grams = grams[np.lexsort((grams, places(grams), doc))]
                length = np.where(n > 0, n - -(-like.percent * n // 100) + 1, 0)
                rank = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
                first = grams[rank < length[doc]]
                yield pa.record_batch(
                    [part.column(0), pa.array(n), *(pa.array(s.view(np.int64)) for s in sums), _lists(first, length)],
                    ["doc_id", "n", "s1", "s2", "part"],
                )

    schema = "doc_id long, n long, s1 long, s2 long, part array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sets, schema)


def _whole_sets(docs: DataFrame, like: Likeness) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in blocks(batch.column(1), 1 << 20):
                part = batch.slice(b.start, b.stop - b.start)
                doc, grams = gram_sets(split_words(part.column(1), lower=True), like.words)
                yield pa.record_batch([part.column(0), _lists(grams, np.bincount(doc, minlength=len(part)))], ["id", "grams"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sets, "id long, grams array<long>")


def _enough(shared: Column, sizes: Column, like: Likeness) -> Column:
    """shared / (sizes - shared) >= percent / 100, in whole numbers."""
    return shared * (100 + like.percent) >= sizes * like.percent


def _can_meet(a: str, b: str, like: Likeness) -> Column:
    """Whether rows ``a`` and ``b``, if their columns first meet here, have enough columns left to be linked."""
    left = F.least(F.col(f"{a}.n") - F.col(f"{a}.place"), F.col(f"{b}.n") - F.col(f"{b}.place"))
    return _enough(left, F.col(f"{a}.n") + F.col(f"{b}.n"), like)


def _verified(pairs: DataFrame, docs: DataFrame, like: Likeness) -> DataFrame:
    """The pairs (a, b) whose whole sets are alike enough."""
    ids = saved(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "ids")
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    whole = saved(_whole_sets(docs.join(ids, "doc_id", "left_semi"), like), "sets")
    sets = whole.dropDuplicates(["id"])
    left = sets.select(F.col("id").alias("a"), F.col("grams").alias("ga"))
    right = sets.select(F.col("id").alias("b"), F.col("grams").alias("gb"))
    shared = F.size(F.array_intersect("ga", "gb"))
    both = pairs.select("a", "b").join(left, "a").join(right, "b")
    links = saved(both.where(_enough(shared, F.size("ga") + F.size("gb"), like)).select("a", "b"), "links")
    release(whole)
    return links


def link_similar(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    The component is the smallest id that links lead to.  A null, empty or blank text has
    no n-grams and is linked with nothing.  Repeated rows come back as often as they came.
    """
    ship_package(docs.sparkSession)
    rows = saved(_rows(docs, _common_grams(docs, like), like), "rows")
    classes = rows.where("n > 0").groupBy("n", "s1", "s2").agg(F.min("doc_id").alias("rep"))
    members = rows.select("doc_id", "n", "s1", "s2").join(classes, ["n", "s1", "s2"], "left")

    single = saved(rows.join(classes.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "single")
    columns = single.select("doc_id", "n", F.posexplode("part").alias("place", "gram"))
    columns = columns.select("gram", F.struct("doc_id", "n", "place").alias("row"))
    # Aggregated before the shuffle and joined back, so that a column that many documents share can be split over tasks.
    lead = F.struct(F.min("row.doc_id").alias("doc_id"), *[F.min_by(f"row.{c}", "row.doc_id").alias(c) for c in ("n", "place")])
    leads = columns.groupBy("gram").agg(lead.alias("lead"), F.count(F.lit(1)).alias("rows")).where("rows > 1").drop("rows")
    met = saved(columns.join(saved(leads, "leads"), "gram"), "met")

    pairs = met.where((F.col("lead.doc_id") != F.col("row.doc_id")) & _can_meet("lead", "row", like))
    pairs = pairs.select(F.col("lead.doc_id").alias("a"), F.col("row.doc_id").alias("b")).distinct()
    release(single)
    links = _verified(saved(pairs, "pairs"), docs, like)
    found = components(links)

    # Columns in which documents of different components are left: all but the largest meet the others.
    left = met.select("gram", "row.*").join(found.select(F.col("id").alias("doc_id"), "component"), "doc_id", "left")
    left = left.withColumn("component", F.coalesce("component", "doc_id"))
    kinds = left.groupBy("gram", "component").agg(F.count(F.lit(1)).alias("k"))
    mixed = kinds.groupBy("gram").agg(F.max_by("component", F.struct("k", "component")).alias("main"), F.count(F.lit(1)).alias("kinds"))
    left = left.join(mixed.where("kinds > 1").drop("kinds"), "gram")
    x, y = left.where("component != main").alias("x"), left.alias("y")
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.doc_id") < F.col("y.doc_id"))
    apart = F.col("x.component") != F.col("y.component")
    crossed = x.join(y, (F.col("x.gram") == F.col("y.gram")) & apart & once & _can_meet("x", "y", like))
    crossed = crossed.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
    crossed = saved(crossed.distinct(), "crossed")
    if not crossed.isEmpty():
        more = _verified(crossed, docs, like)
        if not more.isEmpty():
            found = components(links.unionByName(more))

    found = found.select(F.col("id").alias("rep"), "component")
    return members.join(found, "rep", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "rep", "doc_id").alias("component_id")
    )


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the group of alike documents it belongs to."""
    return link_similar(read_table(spark, base_dir, "documents"))


def drop_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the smallest id of every group of alike documents, unchanged; repeated rows of it stay."""
    others = link_similar(docs).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)
