"""Detection and removal of benchmark texts in training documents.

A benchmark item is cut into windows of ten consecutive words (a shorter item is one
window).  Each window is filed under its longest word, so scanning a document means
looking up single words in a broadcast hash table; only where one is found is the whole
window compared.  Long words are rare, so few places need the comparison, and the scan
neither shuffles documents nor builds their windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import free_name, read_table

WINDOW = 10

#: Windows up to this number are broadcast (about 200 bytes each); more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN = "".join(chr(c) for c in range(128) if not chr(c).isalnum() and chr(c) != " ")

#: A word with the characters before it, in a text that is not normalised.
_CHUNK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def normal_words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, with A-Z lower-cased."""
    plain = F.translate(text, _UPPER + _BETWEEN, _UPPER.lower() + " " * len(_BETWEEN))
    return F.array_remove(F.split(plain, " "), "")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows (``words``) with their ``items``, and the longest word with its place in the window.

    Items without an id give windows too, but no entry in ``items``.
    """
    items = benchmark.select("item_id", normal_words(F.col("text")).alias("all")).where("size(all) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    windows = items.select("item_id", "all", F.explode(starts).alias("start")).select("item_id", F.slice("all", F.col("start"), window).alias("words"))
    windows = windows.groupBy("words").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    ranked = F.transform("words", lambda w, i: F.struct(F.length(w).alias("length"), (-i).alias("place"), w.alias("word")))
    return windows.withColumn("key", F.array_max(ranked)).select(
        "words", "items", F.col("key.word").alias("word"), (-F.col("key.place")).alias("place")
    )


def _text_key() -> Column:
    """Tells documents without an id apart by their texts; null for all others."""
    return F.when(F.col("doc_id").isNull(), F.sha2("text", 256))


def _join_found(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join ``docs``, which have a ``text`` or already a ``text_key``, with what ``contamination`` found in them."""
    id_, key = free_name(docs, "hit_doc"), free_name(docs, "hit_text")
    found = found.withColumnsRenamed({"doc_id": id_, "text_key": key})
    own = F.col("text_key") if "text" not in docs.columns else _text_key()
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col(id_)) & own.eqNullSafe(F.col(key)), how)
    return joined.drop(id_, key)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents that hold windows of the benchmark: ``doc_id``, ``text_key``, ``spans`` of hit words, ``items`` and ``n_hit``.

    ``spans`` are structs of ``start`` and ``end`` in words, sorted and free of overlaps.
    ``items`` are the ids as strings, sorted; items without an id are searched but not
    listed.  Null and empty texts have no words.  Documents without an id are told apart by
    ``text_key``, a digest of the text that is null for all others.
    """
    windows = benchmark_windows(benchmark, window)
    size = windows.agg(F.count(F.lit(1)).alias("n"), F.min(F.length("word")).alias("shortest")).first()
    windows = F.broadcast(windows) if size.n <= BROADCAST_WINDOWS else windows
    words = docs.select("doc_id", _text_key().alias("text_key"), normal_words(F.col("text")).alias("all"))
    places = words.select("doc_id", "text_key", "all", F.posexplode("all").alias("at", "word")).where(F.length("word") >= (size.shortest or 0))
    start = F.col("at") - F.col("place")
    same = (start >= 0) & (F.slice("all", F.greatest(start, F.lit(0)) + 1, F.size("words")) == F.col("words"))
    hits = places.join(windows, "word").where(same).select("doc_id", "text_key", F.struct(start.alias("start"), (start + F.size("words")).alias("end")).alias("span"), "items")
    found = hits.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("span")).alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    return found.select(
        "doc_id", "text_key",
        F.expr("""aggregate(spans, cast(array() as array<struct<start:int,end:int>>), (done, s) ->
            case when size(done) > 0 and s.start <= element_at(done, -1).end
                then concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start, 'end', greatest(s.end, element_at(done, -1).end))))
                else concat(done, array(s)) end)""").alias("spans"),
        F.array_sort("items").alias("items"),
    ).withColumn("n_hit", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]))


def remove_contamination(docs: DataFrame, benchmark: DataFrame, remove: str = "documents") -> DataFrame:
    """Remove contaminated ``documents``, or only the ``spans`` of words that the benchmark has.

    Clean documents stay as they are, and so do all columns other than ``text``.
    """
    found = contamination(docs, benchmark)
    if remove == "documents":
        return _join_found(docs, found.select("doc_id", "text_key"), "left_anti").select(docs.columns)
    if remove != "spans":
        raise ValueError(f"remove is 'documents' or 'spans', not {remove!r}")
    spans = free_name(docs, "spans")
    joined = _join_found(docs, found.select("doc_id", "text_key", F.col("spans").alias(spans)), "left")
    chunks = F.regexp_extract_all("text", F.lit(_CHUNK), F.lit(0))
    kept = F.filter(chunks, lambda c, i: ~F.exists(spans, lambda s: (s["start"] <= i) & (i < s["end"])))
    rest = F.expr(f"substring(text, length(array_join(regexp_extract_all(text, r'{_CHUNK}', 0), '')) + 1)")
    text = F.when(F.col(spans).isNull(), F.col("text")).otherwise(F.concat(F.array_join(kept, ""), rest))
    return joined.withColumn("text", text).select(docs.columns)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the number of its words that occur in benchmark windows, and a digest of the items."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = contamination(docs, read_table(spark, base_dir, "benchmark"))
    counted = docs.select("doc_id", _text_key().alias("text_key"), F.coalesce(F.size(normal_words(F.col("text"))), F.lit(0)).cast("long").alias("n_words"))
    n_hit, items = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return _join_found(counted, found, "left").select(
        "doc_id", F.greatest("n_words", F.lit(0)).alias("n_words"), n_hit.cast("long").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the documents without any benchmark window, unchanged."""
    return remove_contamination(docs, read_table(spark, base_dir, "benchmark"))
