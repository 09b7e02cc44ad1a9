"""Mix of sources to target weights, by pivotal rounding of copy numbers.

A source's target divided by its size is the expected number of copies of each of its
documents.  The whole part is certain; the fraction is settled in pairs: words move at
random from one document of a pair to the other until one of them is taken fully or not
at all, and the other carries the remaining fraction to its next pair.  Nothing is lost on
the way, so every document keeps its expected number of copies.  The fraction that is left
when a source has no more pairs is taken as part of its last document, and the source meets
its target to the word.

Pairs meet in blocks of bounded size, whose remainders meet in the next level of a tree.
A source that holds most documents therefore spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import saved
from .tables import free_name, read_table

#: Shares of the sources in code-point order, repeating; a missing source comes last.
WEIGHTS = (5, 2, 1)

#: Documents, or remainders of blocks, that are settled together.
BLOCK = 256

_SETTLE = """aggregate(units, named_struct('rest', cast(null as struct<{unit}>), 'done', cast(array() as array<struct<{unit}>>)),
  (s, b) -> case
    when s.rest is null then named_struct('rest', b, 'done', s.done)
    when s.rest.part in (0D, 1D) then named_struct('rest', b, 'done', concat(s.done, array(s.rest)))
    else {moved} end)"""
#: Units are sorted by these fields; the random number comes after the id, so that it never decides the order.
_UNIT = "size:double,doc_id:bigint,luck:double,part:double,whole:int"


def _settle() -> str:
    """SQL that settles the array ``units`` into the fractional ``rest`` and the ``done`` units with part 0 or 1.

    ``up`` is how far the share of the remainder ``a`` can rise while the next unit ``b``
    gives the words, ``down`` how far it can fall.  Either is chosen with the chance that
    keeps both expectations.
    """
    up, down = "least(1 - a.part, b.part * b.size / a.size)", "least(a.part, (1 - b.part) * b.size / a.size)"

    def unit(name: str, part: str) -> str:
        fields = ", ".join(f"'{f}', {name}.{f}" for f in ("size", "doc_id", "luck"))
        return f"named_struct({fields}, 'part', cast({part} as double), 'whole', {name}.whole)"

    def ends(rest: str, done: str) -> str:
        return f"named_struct('rest', {rest}, 'done', concat(s.done, array({done})))"

    rise = f"""case when 1 - a.part <= b.part * b.size / a.size
        then {ends(unit('b', 'greatest(0D, b.part - (1 - a.part) * a.size / b.size)'), unit('a', '1'))}
        else {ends(unit('a', 'least(1D, a.part + b.part * b.size / a.size)'), unit('b', '0'))} end"""
    fall = f"""case when a.part <= (1 - b.part) * b.size / a.size
        then {ends(unit('b', 'least(1D, b.part + a.part * a.size / b.size)'), unit('a', '0'))}
        else {ends(unit('a', 'greatest(0D, a.part - (1 - b.part) * b.size / a.size)'), unit('b', '1'))} end"""
    moved = f"case when b.luck * ({up} + {down}) < {down} then {rise} else {fall} end".replace("a.", "s.rest.")
    return _SETTLE.format(unit=_UNIT, moved=moved)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    spaced = F.translate(text, "\t\n\x0b\x0c\r", " " * 5)
    return F.coalesce(F.size(F.array_remove(F.split(spaced, " "), "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Per ``source``: ``source_size``, number of documents ``n`` and ``target``.

    Targets share ``share`` times all words by weight.  None exceeds ``most`` times its
    source's size; what is above goes to the others by weight.  One row per source is ranked.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    ranked = sources.withColumn("weight", weights[(place % len(WEIGHTS)).cast("int")]).withColumn("cap", F.col("source_size") * most)
    ratio = F.col("cap") / F.col("weight")
    tightest = Window.orderBy(ratio, F.asc_nulls_last("source"))
    before = tightest.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    free = F.sum("source_size").over(everyone) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    leveled = ranked.withColumn("level", free / weight_left).withColumn("fits", F.col("level") <= ratio + 1e-9 * (ratio + 1))
    level = F.min(F.when(F.col("fits"), F.struct(ratio, F.col("level").alias("level")))).over(everyone)["level"]
    return leveled.withColumn("level", level).select(
        "source", "source_size", "n", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target")
    )


def mix_copies(docs: DataFrame, seed: int = 5) -> DataFrame:
    """Per document: ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` of the source, ``copies`` and ``taken``.

    ``copies`` counts whole copies and ``taken`` their words.  One document of a source may
    add some words: its first ones, until ``taken`` is reached.  The same input and seed give the same copies.  Rows that repeat a ``doc_id`` within a
    source count as one document with all their words.  A text without words gets no copies.
    """
    sizes = docs.select(F.col("doc_id").cast("long"), "source", word_count(F.col("text")).alias("size"))
    sizes = saved(sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size")), "sizes")
    targets = saved(source_targets(sizes), "targets")
    of_source = targets.select(F.col("source").alias("of"), "source_size", "target", "n")
    share = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)

    def luck(doc_id: str, level: int) -> Column:
        return F.pmod(F.xxhash64(doc_id, F.lit(seed), F.lit(level)), F.lit(1 << 40)) / float(1 << 40)

    units = sizes.join(F.broadcast(of_source) if targets.count() <= 100_000 else of_source, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "n", F.col("size").cast("double").alias("size"), "doc_id", luck("doc_id", 0).alias("luck"),
        (share - F.floor(share)).alias("part"), F.floor(share).cast("int").alias("whole"),
    )
    fields = [f.split(":")[0] for f in _UNIT.split(",")]
    settled = [units.where("part = 0").select("source", *fields)]
    block = F.floor(F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit(-1)), F.ceil(F.col("n") / BLOCK)))
    waiting = units.where("part > 0").select("source", block.alias("block"), F.struct(*fields).alias("unit"))
    blocks = -(-(targets.agg(F.max("n")).first()[0] or 0) // BLOCK)
    level = 0
    while True:
        # The largest come first: their fractions then have the most partners.
        met = waiting.groupBy("source", "block").agg(F.sort_array(F.collect_list("unit"), asc=False).alias("units"))
        met = saved(met.select("source", "block", F.expr(_settle()).alias("s")).select("source", "block", "s.*"), "settled")
        settled.append(met.select("source", F.explode("done").alias("unit")).select("source", "unit.*"))
        if blocks <= 1:
            break
        blocks = -(-blocks // BLOCK)
        level += 1
        # A remainder has used its random number, and needs a new one for its next pair.
        rest = F.col("rest").withField("luck", luck("rest.doc_id", level))
        waiting = met.select("source", F.floor(F.col("block") / BLOCK).alias("block"), rest.alias("unit"))
    settled.append(met.select("source", "rest.*").select("source", *fields))
    whole = settled[0]
    for more in settled[1:]:
        whole = whole.unionByName(more)
    return whole.join(F.broadcast(of_source) if targets.count() <= 100_000 else of_source, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", F.col("size").cast("long").alias("size"), "source_size", "target",
        (F.col("whole") + F.floor("part")).cast("int").alias("copies"), F.round((F.col("whole") + F.col("part")) * F.col("size")).cast("long").alias("taken"),
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    mixed = mix_copies(read_table(spark, base_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def take_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the mix takes, with their number of whole ``copies`` and of words ``taken``."""
    copies, taken, id_, of = (free_name(docs, n) for n in ("copies", "taken", "mixed_doc", "mixed_source"))
    columns = [F.col(a).alias(b) for a, b in (("doc_id", id_), ("source", of), ("copies", copies), ("taken", taken))]
    mixed = mix_copies(docs).where("taken > 0").select(*columns)
    same = docs["doc_id"].cast("long").eqNullSafe(mixed[id_]) & docs["source"].eqNullSafe(mixed[of])
    return docs.join(mixed, same).select(*docs.columns, copies, taken)
