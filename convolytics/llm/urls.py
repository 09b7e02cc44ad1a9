"""URL filter: rules by host and path, and two character models for URLs that no rule covers.

One model learns URLs that rules allow, the other URLs that rules block.  Each predicts a
character from up to four before it: counts after the longest context are smoothed with
the prediction from the next shorter one, so contexts are as long as the data supports.
The mean log-likelihood difference per character decides, with a threshold calibrated on
URLs that neither model has seen.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import saved
from .tables import free_name, read_table

#: Verdict by host (with subdomains) and start of the path; the longest fitting rule wins.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

_PARTS = r"^(?s:.*?)://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Settings:
    """``strength`` is the weight of the shorter context, in characters; one in ``held_out`` labelled URLs calibrates."""

    order: int = 4
    strength: float = 4.0
    held_out: int = 5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty for null and for URLs without ``://``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host, path = (F.coalesce(F.regexp_extract(url, _PARTS, i), F.lit("")) for i in (1, 2))
    return F.translate(host, upper, upper.lower()), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str] | None = None) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(RULES if rules is None else rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def _grams(text: Column, order: int) -> Column:
    """Every character with the ``order`` characters before it; line feeds stand before the start."""
    chars = F.split(F.concat(F.lit("\n" * order), text), "")
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.array_join(F.slice(chars, i, order + 1), ""))


def _differences(grams: DataFrame, settings: Settings) -> DataFrame:
    """Per ``gram``: log-likelihood of its last character after the others, allowed less blocked."""
    table = saved(grams.groupBy("gram").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")), "grams")
    totals = table.agg(F.sum("allowed"), F.sum("blocked")).first()
    out = table.select("gram", F.lit(1 / 256).alias("p_allowed"), F.lit(1 / 256).alias("p_blocked"))
    k = settings.strength
    for order in range(settings.order + 1):
        def last(n: int) -> Column:
            return F.right("gram", F.lit(n))
        sums = table.groupBy(last(order + 1).alias("end")).agg(F.sum("allowed").alias("a"), F.sum("blocked").alias("b"))
        context = F.left("end", F.lit(order))
        if order:
            before = sums.groupBy(context.alias("context")).agg(F.sum("a").alias("ta"), F.sum("b").alias("tb"))
            sums = sums.join(before, context == before["context"])
        else:
            sums = sums.select("*", F.lit(totals[0] or 0).alias("ta"), F.lit(totals[1] or 0).alias("tb"))
        out = out.join(sums, last(order + 1) == sums["end"]).select(
            "gram", ((F.col("a") + k * F.col("p_allowed")) / (F.col("ta") + k)).alias("p_allowed"),
            ((F.col("b") + k * F.col("p_blocked")) / (F.col("tb") + k)).alias("p_blocked"),
        )
    return out.select("gram", (F.log("p_allowed") - F.log("p_blocked")).alias("difference"))


def _threshold(scored: DataFrame) -> float:
    """The difference that best splits held-out URLs, from label counts by hundredths between -5 and 5."""
    step = F.floor(F.least(F.greatest("score", F.lit(-5.0)), F.lit(5.0)) * 100).cast("int")
    rows = scored.groupBy(step.alias("step")).agg(F.sum("allowed").alias("a"), F.sum("blocked").alias("b")).orderBy("step").collect()
    allowed, blocked = sum(r.a for r in rows), sum(r.b for r in rows)
    if not allowed or not blocked:
        return -math.inf
    best, at, lost, caught = 0.0, -5.0, 0, 0
    for i, r in enumerate(rows):
        lost, caught = lost + r.a, caught + r.b
        if (gain := caught / blocked - lost / allowed) > best:
            following = rows[i + 1].step if i + 1 < len(rows) else r.step + 1
            best, at = gain, (r.step + 1 + following) / 200
    return at


def judge_urls(urls: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Rows with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    URLs without host and path, and all URLs while rules give only one verdict, are allowed
    unless a rule blocks them.  Columns of these names are kept, and the new ones get an underscore.
    """
    host_name, path_name, rule, verdict = (free_name(urls, n) for n in ("host", "path", "rule", "verdict"))
    host, path = host_and_path(F.col("url"))
    parts = urls.select("*", host.alias(host_name), path.alias(path_name))
    judged = parts.withColumn(rule, fitting_rule(F.col(host_name), F.col(path_name)))
    by_rule = F.create_map(*[F.lit(x) for pair in RULES.items() for x in pair])[F.col(rule)]
    texts = judged.select(F.concat(host_name, path_name).alias("text"), by_rule.alias("label")).distinct()
    texts = saved(texts.select("*", F.xxhash64("text").alias("id")).where("text != ''"), "urls")
    seen = F.pmod(F.xxhash64("text", F.lit(3)), F.lit(settings.held_out)) != 0
    labels = [F.coalesce((F.col("label") == v).cast("int"), F.lit(0)) for v in ("allow", "block")]
    grams = texts.select("id", *[(n * seen.cast("int")).alias(c) for n, c in zip(labels, ("allowed", "blocked"))], F.explode(_grams(F.col("text"), settings.order)).alias("gram"))
    scores = grams.join(_differences(grams, settings), "gram").groupBy("id").agg(F.avg("difference").alias("score"))
    scores = saved(scores, "url_scores")
    calibration = texts.where(~seen & F.col("label").isNotNull()).select("id", labels[0].alias("allowed"), labels[1].alias("blocked"))
    threshold = _threshold(calibration.join(scores, "id"))
    key, score = free_name(judged, "id"), free_name(judged, "score")
    blocked = F.coalesce(F.col(score) < threshold, F.lit(False))
    model = F.when(blocked, "block").otherwise("allow")
    scores = scores.withColumnsRenamed({"id": key, "score": score})
    joined = judged.withColumn(key, F.xxhash64(F.concat(host_name, path_name))).join(scores, key, "left")
    return joined.select(*urls.columns, host_name, path_name, rule, F.coalesce(by_rule, model).alias(verdict))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path and verdict of every page."""
    return judge_urls(read_table(spark, base_dir, "pages").select("page_id", "url")).drop("url")
