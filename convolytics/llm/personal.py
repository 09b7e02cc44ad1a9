"""Personal data in texts: strict patterns, and boosted trees over looser candidates.

Strict patterns with checks (address ranges, check digits, lengths) always count.  Looser
patterns propose further, overlapping spans, such as a phone number without its country
sign.  Boosted trees judge a proposal by its format and its surroundings.  They learn what
strict patterns miss: the data these find in the corpus is written in other ways, or spoiled,
where it stands, and set against the proposals that nothing confirms.  The threshold is
calibrated on texts of proposals that the trees have not seen.

All work happens row by row in built-in functions; only label counts per combination of
feature values leave the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .boosting import boost, sql_total, total
from .tables import free_name, read_table

KINDS = ("email", "ip", "card", "phone")

#: The strict patterns.  Look-behinds and possessive repeats change no match; they keep the search linear in long runs.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

#: Looser patterns that propose candidates.
LOOSE = {
    "email": r"(?<![^\s<>(),;:])(?:(?!\[at\])[^\s<>(),;:@])++ ?(?:@|[\[(]at[\])]) ?[^\s<>(),;:@]*[A-Za-z0-9]",
    "ip": r"(?<![0-9.])[0-9]{1,4}+(?:[.][0-9]{1,4}+){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{3,19}+(?:[ ./-][0-9]{2,7}+){0,5}",
    "phone": r"(?<![0-9(+])\+?[(]?(?:[0-9]{1,15}+[)]?(?:[ ./-]{0,2}[(]?[0-9]{2,5}+[)]?){1,5}|[0-9]{9,15}+(?![0-9])[)]?)",
}

#: How strict matches are rewritten as examples: pattern, replacement, and whether the result is still personal data.
REWRITTEN = {
    "email": (("@", "[at]", 1), ("@", " (at) ", 1), ("@", " @ ", 1), (r"@([A-Za-z0-9]+).*", " @$1", 0)),
    "ip": ((r"[0-9]+$", "300", 0), (r"^[0-9]+", "999", 0)),
    "card": ((r"([0-9]{4})[ -]?(?=[0-9])", "$1.", 1), (r"([0-9]{4})[ -]?(?=[0-9])", "$1/", 1), (r"[0-9]{7}$", "", 0)),
    "phone": (
        (r"^\+[0-9]{1,3}[ .-]+", "", 1), (r"^\+[0-9]{1,3}[ .-]+|[()]", "", 1), (r"[+()]", "", 1), (r"^\+", "00", 1),
        (r"^\+[0-9]{1,3}[ .-]+|.{5}$", "", 0), (r"$", "00000", 0), (r"^.*$", "2026-03-01 12", 0),
    ),
}

_CUES = r"(?i)(mail|contact|tel|phone|call|mobile|fax|card|visa|iban|account|host|addr|server|\bip)\W*$"


@dataclass(frozen=True)
class Settings:
    """``precision`` is the least share of rewritten personal data among all examples with the score of the threshold.

    Proposals that nothing confirms count against it, though some of them are personal data.
    """

    precision: float = 0.75
    rounds: int = 20


def matches(text: Column, pattern: str) -> Column:
    """All leftmost matches: structs of ``start``, ``end`` (code points), ``text``, and what stands ``before`` and ``after``."""
    between = F.split(text, pattern, -1)
    found = F.arrays_zip(between.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("text"))
    nothing = F.array().cast("array<struct<start:int,end:int,text:string,before:string>>")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["text"])
        item = F.struct(start.alias("start"), end.alias("end"), x["text"].alias("text"), F.right(x["gap"], F.lit(16)).alias("before"))
        return F.when(x["text"].isNull(), state).otherwise(F.struct(end.alias("at"), F.concat(state["out"], F.array(item)).alias("out")))

    out = F.aggregate(found, F.struct(F.lit(0).alias("at"), nothing.alias("out")), add, lambda s: s["out"])
    return F.transform(out, lambda m, i: m.withField("after", F.left(F.get(between, i + 1), F.lit(1))))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: from the right, every second digit counts double, less 9 above 9."""
    back = F.reverse(digits)

    def add(total_: Column, i: Column) -> Column:
        d = F.substring(back, i, F.lit(1)).cast("int") * (F.lit(2) - i % 2)
        return total_ + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _holds(kind: str, text: Column) -> Column:
    n = F.length(_digits(text))
    if kind == "ip":
        return F.forall(F.split(text, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "").rlike(r"^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])\z"))
    if kind == "card":
        return F.when((n >= 12) & (n <= 19), _luhn(_digits(text))).otherwise(False)
    return (n >= 9) & (n <= 15) if kind == "phone" else F.lit(True)


def _worth_reading(kind: str, text: Column) -> Column:
    return F.contains(text, F.lit("@")) | text.rlike(r"[\[(]at[\])]") if kind == "email" else text.rlike("[0-9]")


def strict_spans(text: Column, kind: str) -> Column:
    """Matches of a strict pattern that pass its checks; null for texts that cannot have any."""
    found = F.filter(matches(text, STRICT[kind]), lambda m: _holds(kind, m["text"]))
    return F.when(_worth_reading(kind, text), found)


N_FEATURES = 10


def _features(kind: int, m: Column) -> list[Column]:
    """Whole numbers with few values each: kind, format, and surroundings."""
    text, digits = m["text"], _digits(m["text"])
    return [
        F.lit(kind),
        F.least(F.length(digits), F.lit(20)),
        F.least(F.length(F.regexp_replace(text, r"[\p{L}0-9+]", "")), F.lit(6)),
        F.least(F.length(F.regexp_replace(text, r"[^.]", "")), F.lit(4)),
        F.least(F.length(F.regexp_replace(text, r"[^\p{L}]", "")) / 4, F.lit(4)).cast("int"),
        m["before"].rlike(_CUES).cast("int"),
        m["before"].rlike(r"[\p{L}0-9=_/-]\z").cast("int"),
        m["after"].rlike(r"^[\p{L}0-9=_/-]").cast("int"),
        text.rlike(r"[@\])] ?[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}\z").cast("int"),
        F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False).cast("int"),
    ]


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _proposals(text: Column, kind: str) -> Column:
    return F.when(_worth_reading(kind, text), matches(text, LOOSE[kind]))


def _examples(text: Column, kind: str) -> Column:
    """Rewritten strict matches and proposals that touch no strict match, with ``yes`` for personal data.

    The strict matches of each kind are in the column of its name.
    """

    def free(m: Column) -> Column:
        return ~reduce(or_, [F.coalesce(F.exists(k, lambda s: _overlap(s, m)), F.lit(False)) for k in KINDS])

    parts = [F.transform(F.filter(_proposals(text, kind), free), lambda m: m.withField("yes", F.lit(0)))]
    for pattern, new, yes in REWRITTEN[kind]:
        parts.append(F.transform(kind, lambda m: m.withField("text", F.regexp_replace(m["text"], pattern, new)).withField("yes", F.lit(yes))))
    return F.flatten(F.array_compact(F.array(*parts)))


def learn(docs: DataFrame, settings: Settings = Settings()) -> tuple[list, float]:
    """Trees and threshold from the label counts of all examples in the texts.

    Half of the examples, by their text, fit the trees, and the others set the threshold.
    """
    text = F.col("text")
    found = docs.select(text, *[strict_spans(text, kind).alias(kind) for kind in KINDS])
    rows = []
    for k, kind in enumerate(KINDS):
        def row(m: Column) -> Column:
            features = [F.coalesce(f, F.lit(0)).alias(f"f{i}") for i, f in enumerate(_features(k, m))]
            return F.struct(*features, F.pmod(F.xxhash64(m["text"]), F.lit(2)).alias("half"), m["yes"].alias("yes"))

        rows.append(F.transform(_examples(text, kind), row))
    examples = found.select(F.explode(F.concat(*rows)).alias("e")).select("e.*")
    names = [c for c in examples.columns if c != "yes"]
    counts = examples.groupBy(*names).agg(F.sum("yes").alias("yes"), F.count(F.lit(1)).alias("n")).orderBy(*names).collect()
    fit, held_out = (np.array([[*r] for r in counts if r.half == half], float).reshape(-1, len(names) + 2) for half in (0, 1))
    if not len(fit) or not len(held_out):
        return [], np.inf
    trees = boost(fit[:, :-3], fit[:, -2], fit[:, -1] - fit[:, -2], settings.rounds)
    return trees, calibrate(total(trees, held_out[:, :-3]), held_out[:, -2], held_out[:, -1], settings.precision)


def calibrate(score: np.ndarray, yes: np.ndarray, n: np.ndarray, precision: float) -> float:
    """The lowest score at which the share of examples that are personal data, made to rise with the score, is ``precision``."""
    levels, row = np.unique(score, return_inverse=True)
    steps: list[list[float]] = []
    for level, y, count in zip(levels, np.bincount(row, yes), np.bincount(row, n)):
        steps.append([level, y, count])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            _, y, count = steps.pop()
            steps[-1][1:] = steps[-1][1] + y, steps[-1][2] + count
    return next((float(level) for level, y, count in steps if y >= precision * count), np.inf)


def _chosen(text: Column, k: int, trees: list, threshold: float, strict: str) -> Column:
    """Proposals of a kind that touch no strict span and score high enough.

    Features are computed once per proposal, as the trees ask for each of them many times.
    """
    free = F.filter(_proposals(text, KINDS[k]), lambda m: ~F.exists(strict, lambda s: _overlap(s, m)))
    described = F.transform(free, lambda m: m.withField("f", F.array(*[F.coalesce(f, F.lit(0)) for f in _features(k, m)])))
    return F.filter(described, lambda m: sql_total(trees, [m["f"][i] for i in range(N_FEATURES)]) >= threshold)


def find_personal(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Documents with ``strict`` and ``personal``, arrays of ``start``, ``kind`` (its place in ``KINDS``) and ``end``.

    ``strict`` holds what strict patterns find and ``personal`` also what the trees add;
    both are sorted.  Null and empty texts have neither.  Columns of these names are kept,
    and the new ones get an underscore.
    """
    trees, threshold = learn(docs, settings)
    text = F.col("text")
    empty = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def plain(spans: Column, k: int) -> Column:
        return F.coalesce(F.transform(spans, lambda m: F.struct(m["start"].alias("start"), F.lit(k).alias("kind"), m["end"].alias("end"))), empty)

    strict_name, all_name = free_name(docs, "strict"), free_name(docs, "personal")
    found = docs.withColumn(strict_name, F.sort_array(F.concat(*[plain(strict_spans(text, kind), k) for k, kind in enumerate(KINDS)])))
    if threshold == np.inf:
        return found.withColumn(all_name, F.col(strict_name))
    added = []
    for k in range(len(KINDS)):
        added.append(plain(_chosen(text, k, trees, threshold, strict_name), k))
    return found.withColumn(all_name, F.sort_array(F.concat(strict_name, *added)))


def redact(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets; overlapping spans become one."""
    found = find_personal(docs, settings)
    spans = F.col(next(c for c in reversed(found.columns)))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    tags = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def add(state: Column, s: Column) -> Column:
        gap = F.substring("text", state["at"] + 1, s["start"] - state["at"])
        parts = F.when(s["start"] < state["at"], state["parts"]).otherwise(F.concat(state["parts"], F.array(gap, tags[s["kind"]])))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), parts.alias("parts"))

    text = F.aggregate(spans, start, add, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring("text", s["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size(spans) > 0, text).otherwise(F.col("text"))).select(docs.columns)


def _written(spans: str) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbers and places of personal data in every document."""
    found = find_personal(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_written("strict"), 256).alias("base_sha256"), _written("personal").alias("spans"))


def redact_personal(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced and ``n_chars`` brought up to date."""
    redacted = redact(docs)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted
