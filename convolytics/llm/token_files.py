"""Token ids of texts in compact files, from which single short documents can be read.

Every document is compressed on its own, so that reading one never touches its neighbours.
Short documents compress badly alone; a shared zstandard dictionary, trained on the ids of
a sample, makes up for that.  Files are Parquet tables in ascending ``doc_id`` order whose
rows are blocks of about a megabyte:

* ``shard``, ``block``, ``before``: place of the block, and ids in the shard before it
* ``doc_ids``, ``counts``, ``ends``: the offset index; byte ``ends[i]`` closes document ``i``
* ``frames``: the compressed documents, one after another
* ``dictionary``: SHA-256 of the dictionary, which lies beside the blocks

Readers skip blocks by the first and last id that Parquet keeps of ``first`` and ``last``.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import brief_shuffles, saved, ship_package, work_path
from .tables import read_table
from .words import blocks, split_words

#: Texts that the dictionary is trained on, each at most this many characters long: it serves short documents.
SAMPLE, SAMPLE_CHARS = 2_000, 8_000
DICTIONARY_BYTES = 64 << 10
BLOCK_BYTES = 1 << 20
#: Frames do without the four bytes that mark a zstandard file.
FRAMES = zstandard.FORMAT_ZSTD1_MAGICLESS
#: Up to so many files, their starts reach every task as a list (16 bytes each); otherwise blocks are shuffled to them.
MANY_SHARDS = 1_000_000
#: Words whose ids a Python worker remembers, also for its next tasks (about 40 bytes each).
REMEMBERED = 2_000_000

_BLOCKS = (
    "shard int, block int, before long, first long, last long, doc_ids array<long>, counts array<long>, "
    "ends array<long>, dictionary string, frames binary"
)


class WordEncoder:
    """Ids of many texts at once, asking the tokenizer for each distinct word only once.

    This needs a tokenizer that never joins text across white space; ``whole`` encodes
    every text as it is, for those that do.
    """

    def __init__(self, tokenizer: str, whole: bool = False):
        self.tokenizer, self.whole = Tokenizer.from_str(tokenizer), whole
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        count = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(count.sum())), count

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        ids, count = self._ids(texts)
        first = np.cumsum(count) - count + len(self.ids)
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.first, self.count = np.concatenate([self.first, first])[order], np.concatenate([self.count, count])[order]
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the number of each text; null and empty texts have none."""
        if self.whole:
            return self._ids([t or "" for t in texts.to_pylist()])
        words = split_words(texts)
        if len(self.known) > REMEMBERED:
            self._forget()
        distinct, at, place = np.unique(words.hash, return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if new.any():
            data = words.data.tobytes()
            spans = zip(words.start[at[new]].tolist(), words.end[at[new]].tolist())
            self._learn(distinct[new], [data[a:b].decode() for a, b in spans])
        row = np.searchsorted(self.known, distinct)
        first, count = self.first[row][place], self.count[row][place]
        ends = np.cumsum(count)
        ids = self.ids[np.repeat(first - (ends - count), count) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.bincount(words.doc, count, words.texts).astype(np.int64)


@lru_cache(maxsize=1)
def _encoder(tokenizer: str, whole: bool) -> WordEncoder:
    """The encoder of this Python worker.  It uses one thread, as Spark runs one task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer, whole)


def _packed(ids: np.ndarray, width: int) -> bytes:
    return ids.astype(f"<u{width}").tobytes()


def train_dictionary(docs: DataFrame, tokenizer: str, width: int) -> bytes:
    """A dictionary from the ids of up to ``SAMPLE`` short texts, chosen by hash so that reruns agree.

    Where these are too few to train on, their ids themselves serve as the dictionary.
    """
    short = docs.select(F.col("text")).where(F.length("text").between(1, SAMPLE_CHARS))
    texts = short.orderBy(F.xxhash64("text"), "text").limit(SAMPLE).toArrow().column("text").combine_chunks()
    ids, counts = WordEncoder(tokenizer).encode(texts)
    samples = [_packed(part, width) for part in np.split(ids, np.cumsum(counts)[:-1])] if len(counts) else []
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-DICTIONARY_BYTES:]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, whole: bool = False) -> None:
    """Encode every text of ``docs`` and write its ids, followed by ``end_id``, in ascending ``doc_id`` order.

    ``tokenizer`` is the JSON text of a tokenizer.  A null or empty text has the end id only.
    Documents without an id come first; rows that repeat an id are all kept, ordered by their
    compressed ids.  Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    width = 2 if max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    dictionary = train_dictionary(docs, tokenizer, width)
    name = hashlib.sha256(dictionary).hexdigest()
    shared = spark.sparkContext.broadcast((tokenizer, dictionary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, trained = shared.value
        encoder = _encoder(text, whole)
        how = zstandard.ZstdCompressionParameters.from_level(3, format=FRAMES, write_content_size=True)
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(trained), compression_params=how)
        for batch in batches:
            for b in blocks(batch.column(1), BLOCK_BYTES):
                part = batch.slice(b.start, b.stop - b.start)
                ids, counts = encoder.encode(part.column(1))
                each = np.split(ids, np.cumsum(counts)[:-1])
                frames = [compressor.compress(_packed(np.append(i, np.uint32(end_id)), width)) for i in each]
                yield pa.record_batch([part.column(0), pa.array(counts + 1), pa.array(frames, pa.binary())], ["doc_id", "n", "frame"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, before, known = TaskContext.get().partitionId(), 0, 0, lambda i: i is not None
        for batch in batches:
            for b in blocks(batch.column(2), BLOCK_BYTES):
                part = batch.slice(b.start, b.stop - b.start)
                ids, counts, frames = (part.column(i).to_pylist() for i in range(3))
                row = {
                    "shard": shard, "block": block, "before": before, "first": next(filter(known, ids), None), "last": ids[-1], "doc_ids": ids, "counts": counts,
                    "ends": np.cumsum([len(f) for f in frames]).tolist(), "dictionary": name, "frames": b"".join(frames),
                }
                yield pa.RecordBatch.from_pylist([row], rows)
                block, before = block + 1, before + sum(counts)

    ints = pa.list_(pa.int64())
    rows = pa.schema([
        ("shard", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("first", pa.int64()), ("last", pa.int64()),
        ("doc_ids", ints), ("counts", ints), ("ends", ints), ("dictionary", pa.string()), ("frames", pa.binary()),
    ])
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, n long, frame binary")
    ordered = saved(found, "frames").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "frame")
    with brief_shuffles(spark):
        ordered.mapInArrow(pack, _BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")
    spark.createDataFrame([(name, width, dictionary)], "hash string, width int, data binary").coalesce(1).write.parquet(f"{path}/dictionary")


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of the files under ``path``: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of ids of all documents before.  ``ids`` holds little-endian
    unsigned 32-bit integers.  With ``doc_ids``, only blocks that can hold these documents
    are read, and only their frames unpacked.
    """
    ship_package(spark)
    name, width, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    shared = spark.sparkContext.broadcast(dictionary)
    table = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    size = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
    shards = table.groupBy("shard").agg(F.sum(size).alias("size"))
    # One row per file: few enough for one task, whatever the number of documents.
    earlier = F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = saved(shards.select("shard", F.coalesce(earlier, F.lit(0)).alias("shard_start")), "starts")
    starts = F.broadcast(starts) if starts.count() <= MANY_SHARDS else starts
    if doc_ids is not None:
        near = F.lit(False)
        for i in doc_ids:
            near = near | F.lit(i).between(F.col("first"), F.col("last"))
        table = table.where(near)
    wanted = None if doc_ids is None else set(doc_ids)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared.value), format=FRAMES)
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != name:
                    raise ValueError(f"block {row['block']} of shard {row['shard']} needs dictionary {row['dictionary']}")
                start, at, out = row["start"], 0, []
                for doc_id, count, end in zip(row["doc_ids"], row["counts"], row["ends"]):
                    if wanted is None or doc_id in wanted:
                        ids = np.frombuffer(decompressor.decompress(row["frames"][at:end], count * width), f"<u{width}")
                        out.append((doc_id, start, len(ids), ids.astype("<u4").tobytes()))
                    start, at = start + count, end
                if out:
                    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["doc_id", "start", "n_tokens", "ids"])

    columns = ["shard", "block", (F.col("shard_start") + F.col("before")).alias("start"), "doc_ids", "counts", "ends", "dictionary", "frames"]
    return table.join(starts, "shard").select(*columns).mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


def corpus_token_files(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Write the ids of all documents to files and describe each document as read back from them.

    The tokenizer is ``word_bpe_49k.json`` in ``folder``, by default the one that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    path = work_path(spark, "tokens")
    write_tokens(read_table(spark, base_dir, "documents"), path, tokenizer, end_id=2)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
