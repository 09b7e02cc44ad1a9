"""Removal of long passages that an earlier document already has, by compacting a de Bruijn graph.

Every run of ``words`` consecutive words is an edge of the graph.  An edge that starts in
several documents is repeated, and the document with the smallest id is its source.  As
long as neighbouring repeated edges have neighbouring places in one source, the graph
does not branch there, and the edges compact into one path: a passage with its place in
the document and in the source.  Passages of all lengths come out whole this way, and
only their ends are passed on.

Edges meet by their minimiser (the smallest hash among their shorter word runs), which
neighbouring edges mostly share; so stretches of edges travel as one row and are already
compacted where they meet.  Edges repeated within the texts of one task are settled there
and sent once, which keeps a passage that every document has from filling one task.  A
short phrase that many documents have in differing surroundings is the minimiser of ever
new edges; such crowded minimisers are counted beforehand, and their edges travel and meet
one by one instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import brief_shuffles, saved, ship_package
from .tables import free_name, read_table
from .words import Words, blocks, mix, ngrams, split_words

_EDGE_SCHEMA = "key int, doc_id long, start int, edges binary, n int, source long, source_start int"
_PATH_SCHEMA = "doc_id long, start int, n int, source long, source_start int"


@dataclass(frozen=True)
class _Edges:
    """Edges with the document and place where they start."""

    hash: np.ndarray
    doc: np.ndarray
    start: np.ndarray

    def sources(self) -> tuple[np.ndarray, np.ndarray]:
        """Smallest document with the same edge, and the first place there."""
        order = np.lexsort((self.start, self.doc, self.hash))
        h = self.hash[order]
        new = np.ones(len(h), bool)
        new[1:] = h[1:] != h[:-1]
        first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        doc, start = np.empty_like(self.doc), np.empty_like(self.start)
        doc[order], start[order] = self.doc[first], self.start[first]
        return doc, start


def _stretches(*same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run in which all the given arrays stay equal."""
    new = np.ones(len(same[0]), bool)
    for values in same:
        new[1:] &= values[1:] == values[:-1]
    new[1:] = ~new[1:]
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(new)))


def _paths(doc: np.ndarray, start: np.ndarray, source: np.ndarray, source_start: np.ndarray) -> list[pa.Array]:
    """Columns doc_id, start, n, source and source_start of the paths that repeated edges compact into."""
    if not len(doc):
        return [pa.array([], t) for t in (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32())]
    order = np.lexsort((start, doc))
    doc, start, source, source_start = doc[order], start[order], source[order], source_start[order]
    first, n = _stretches(doc, source, start - np.arange(len(start)), start - source_start)
    columns = (doc[first], start[first].astype(np.int32), n.astype(np.int32), source[first], source_start[first].astype(np.int32))
    return [pa.array(c) for c in columns]


def _key(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) >> np.uint64(33)).astype(np.int32)


def _minimisers(table: Words, at: np.ndarray, words: int, part: int) -> np.ndarray:
    """Key of the smallest hash among the runs of ``part`` words in each edge that starts at ``at``."""
    short = np.zeros(len(table.hash) - part + 1, np.uint64)
    for k in range(part):
        short = short * np.uint64(0xD1342543DE82EF95) + table.hash[k : k + len(short)]
    short = mix(short)
    least = short[at]
    for k in range(1, words - part + 1):
        np.minimum(least, short[at + k], out=least)
    return _key(least)


def _crowded(docs: DataFrame, words: int, part: int, crowd: int, held: int = 2_000_000) -> np.ndarray:
    """Sorted keys of the minimisers of more than ``crowd`` edges.

    Edges are counted among ``held`` of a task at a time, where keys of up to a 65,536th of
    ``crowd`` are left out.
    """

    def frequent(keys: list[np.ndarray]) -> pa.RecordBatch:
        key, n = np.unique(np.concatenate(keys), return_counts=True)
        many = n > crowd >> 16
        return pa.record_batch([pa.array(key[many]), pa.array(n[many].astype(np.int64))], ["key", "n"])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[np.ndarray] = []
        for batch in batches:
            for b in blocks(batch.column(0), 1 << 20):
                table = split_words(batch.column(0)[b])
                at = ngrams(table, words)[0]
                if len(at):
                    keys.append(_minimisers(table, at, words, part))
                if sum(map(len, keys)) >= held:
                    yield frequent(keys)
                    keys = []
        if keys:
            yield frequent(keys)

    found = docs.select("text").mapInArrow(counts, "key int, n long").groupBy("key").agg(F.sum("n").alias("n"))
    with brief_shuffles(docs.sparkSession):
        return np.sort(found.where(F.col("n") > crowd).select("key").toArrow().column("key").to_numpy())


def _edge_rows(texts: pa.Array, ids: np.ndarray, words: int, part: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    table = split_words(texts)
    at, edge = ngrams(table, words)
    if not len(at):
        return
    doc = table.doc[at]
    edges = _Edges(edge, ids[doc], at - table.firsts()[doc])
    source, source_start = edges.sources()
    settled = source != edges.doc
    names = [f.split()[0] for f in _EDGE_SCHEMA.split(", ")]
    if settled.any():
        columns = _paths(edges.doc[settled], edges.start[settled], source[settled], source_start[settled])
        key = _key(columns[0].to_numpy().view(np.uint64))
        empty = pa.nulls(len(key), pa.binary())
        yield pa.record_batch([pa.array(key), columns[0], columns[1], empty, *columns[2:]], names)
    open_ = np.flatnonzero(~settled)
    key = _minimisers(table, at[open_], words, part)
    alone = np.isin(key, crowded)
    key[alone] = _key(edge[open_[alone]])
    first, n = _stretches(key, at[open_] - np.arange(len(open_)), doc[open_])
    ends = pa.py_buffer(np.append(first, len(open_)).astype(np.int32) * 8)
    packed = pa.Array.from_buffers(pa.binary(), len(first), [None, ends, pa.py_buffer(edge[open_])])
    starts = open_[first]
    none = [pa.nulls(len(first), t) for t in (pa.int32(), pa.int64(), pa.int32())]
    yield pa.record_batch(
        [pa.array(key[first]), pa.array(edges.doc[starts]), pa.array(edges.start[starts].astype(np.int32)), packed, *none], names
    )


def _meet(batches: Iterator[pa.RecordBatch], size: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Paths of edges that arrive sorted by key, settled in groups of whole keys of about ``size`` bytes."""
    names = [f.split()[0] for f in _PATH_SCHEMA.split(", ")]
    held: list[pa.RecordBatch] = []
    held_bytes = 0
    newest, batch_at, row_at = None, 0, 0  # the last key held, and the batch and row where it begins

    def settle(rows: pa.Table) -> pa.RecordBatch:
        column = rows.column("edges").combine_chunks()
        column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
        ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
        n = np.diff(ends) // 8
        edge = np.frombuffer(column.buffers()[2], np.uint64, int(ends[-1] - ends[0]) // 8, int(ends[0]))
        within = np.arange(len(edge)) - np.repeat(np.cumsum(n) - n, n)
        edges = _Edges(edge, np.repeat(rows.column("doc_id").to_numpy(), n), np.repeat(rows.column("start").to_numpy(), n) + within)
        source, source_start = edges.sources()
        again = source != edges.doc
        return pa.record_batch(_paths(edges.doc[again], edges.start[again], source[again], source_start[again]), names)

    for batch in batches:
        done = batch.filter(pc.is_null(batch.column("edges")))
        if len(done):
            yield done.select(names)
        batch = batch.filter(pc.is_valid(batch.column("edges")))
        if not len(batch):
            continue
        held.append(batch)
        held_bytes += batch.nbytes
        key = batch.column("key").to_numpy()
        if key[-1] != newest:
            newest, batch_at, row_at = key[-1], len(held) - 1, int(np.searchsorted(key, key[-1]))
        if held_bytes > size and (batch_at or row_at):
            yield settle(pa.Table.from_batches([*held[:batch_at], held[batch_at].slice(0, row_at)]))
            held = [held[batch_at].slice(row_at), *held[batch_at + 1 :]]
            held_bytes = sum(b.nbytes for b in held)
            batch_at = row_at = 0
    if held:
        yield settle(pa.Table.from_batches(held))


def repeated_passages(docs: DataFrame, words: int = 13, part: int = 5, crowd: int = 1_000_000) -> DataFrame:
    """Passages that an earlier document has: ``doc_id``, first edge ``start``, number of edges ``n``, and their source.

    A passage covers the words from ``start`` to ``start + n + words - 2``.  Rows with the
    same ``doc_id`` count as one document.  Edges of a minimiser that more than ``crowd``
    edges have are dealt out one by one; this changes no result.
    """
    ship_package(docs.sparkSession)
    rows = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    crowded = docs.sparkSession.sparkContext.broadcast(_crowded(rows, words, part, crowd))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for b in blocks(batch.column(1)):
                yield from _edge_rows(batch.column(1)[b], ids[b], words, part, crowded.value)

    met = rows.mapInArrow(edges, _EDGE_SCHEMA).repartition("key").sortWithinPartitions("key").mapInArrow(_meet, _PATH_SCHEMA)
    # Paths cut where edges met in different tasks grow together again.
    line = Window.partitionBy("doc_id", "source", "shift").orderBy("start")
    joined = met.withColumn("shift", F.col("start") - F.col("source_start")).withColumn(
        "cut", F.when(F.col("start") == F.lag(F.col("start") + F.col("n")).over(line), 0).otherwise(1)
    )
    return (
        joined.withColumn("path", F.sum("cut").over(line)).groupBy("doc_id", "source", "shift", "path")
        .agg(F.min("start").alias("start"), F.sum("n").cast("int").alias("n"), F.min("source_start").alias("source_start"))
        .select("doc_id", "start", "n", "source", "source_start")
    )


def cut_passages(docs: DataFrame, words: int = 13) -> DataFrame:
    """Documents with ``kept``, their words outside repeated passages joined by spaces, ``n_words`` and ``n_removed``.

    Also ``passages``, the repeated ones with their sources (null if there are none).  A
    null text has no words; a text of fewer than ``words`` words keeps them all.  Columns
    that already have one of these names keep it, and the new ones get an underscore.
    """
    found = repeated_passages(docs, words).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "n", "source", "source_start"))).alias("passages")
    )
    passages, id_ = free_name(docs, "passages"), free_name(docs, "passage_doc")
    # Written first, so that the edges leave the disks before whole texts are shuffled.
    found = saved(found.select(F.col("doc_id").alias(id_), F.col("passages").alias(passages)), "passages")

    def cut(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
        kept, count, removed = [], [], []
        for text, start, length in zip(texts, starts, lengths):
            tokens = (text.as_py() or "").encode().split()
            count.append(len(tokens))
            if start.is_valid:
                keep = np.ones(len(tokens), bool)
                for s, n in zip(start.as_py(), length.as_py()):
                    keep[s : s + n + words - 1] = False
                tokens = [tokens[i] for i in np.flatnonzero(keep)]
            removed.append(count[-1] - len(tokens))
            kept.append(b" ".join(tokens).decode())
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(count, pa.int64()), pa.array(removed, pa.int64())], ["kept", "n_words", "n_removed"]
        )

    cut.__annotations__ = {"texts": pa.Array, "starts": pa.Array, "lengths": pa.Array, "return": pa.Array}
    cut_udf = F.arrow_udf(cut, "kept string, n_words long, n_removed long")
    joined = docs.join(found, docs["doc_id"] == found[id_], "left").drop(id_)
    out = free_name(joined, "cut")
    joined = joined.withColumn(out, cut_udf(F.col("text"), F.col(passages)["start"], F.col(passages)["n"]))
    names = [F.col(out)[c].alias(free_name(docs, c)) for c in ("kept", "n_words", "n_removed")]
    return joined.select(*docs.columns, *names, passages)


def cut_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and digest of every document after passages of earlier documents are cut out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return cut_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
