"""Full responses for web-archive records that only say "not modified".

A crawler that fetches a page again may get a short answer that the page has not changed.
Such a revisit record stands for the latest earlier full response to the same URL.  Its
validators must agree with that response, and its headers update the stored ones as far
as a cache may do so.  Bodies stay where they are: the result names the record that has
the body, so a page that is revisited a million times is stored once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordered import fill_forward

#: Headers of a "not modified" answer that replace stored ones; those that describe the body do not.
PERMITTED = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary", "warning")

#: Query parameters that track visitors and do not select content.
TRACKING = r"(?:utm_[a-z]+|ref|fbclid|gclid|sessionid)"


def canonical_url(url: Column) -> Column:
    """URL without scheme, ``www.``, default port, fragment, tracking parameters and a final slash; host lower-cased, parameters sorted."""
    plain = F.regexp_replace(F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?i:www\.)?", ""), r"(?s)#.*\z", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*", 0), r":(80|443)\z", ""))
    path = F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*([^?]*)", 1), r"/\z", "")
    query = F.filter(F.split(F.regexp_extract(plain, r"(?s)\?(.*)", 1), "&"), lambda p: (p != "") & ~p.rlike(rf"^(?i:{TRACKING})(=|\z)"))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&"))).otherwise(""))


def _lower_keys(headers: Column) -> Column:
    """Headers with lower-cased names; of names that differ only in case, the first stays."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return F.map_from_entries(F.filter(entries, lambda e, i: F.array_position(F.transform(entries, lambda x: x["key"]), e["key"]) == i + 1))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: ``record_id``, ``canonical``, ``crawled_at``, ``source_id``, ``outcome`` and ``headers``.

    ``captures`` has ``record_id``, ``url``, ``crawled_at``, ``kind`` (``response`` or
    ``revisit``) and a map of ``headers``.  The outcome is ``resolved``; ``changed`` if an
    ETag, or without one in both the modification time, disagrees; or ``missing`` without an
    earlier response.  Only resolved rows have a source and merged headers.  A response at
    the same time counts as earlier, and of several the largest id.  Revisits without URL or
    time are missing.  Weak and strong forms of an ETag are equal.
    """
    empty = F.create_map().cast("map<string,string>")
    rows = captures.where("kind in ('response', 'revisit')").select(
        "record_id", F.coalesce(canonical_url(F.col("url")), F.lit("")).alias("canonical"), "crawled_at",
        (F.col("kind") == "revisit").alias("again"), _lower_keys(F.coalesce("headers", empty)).alias("headers"),
    )
    usable = F.col("crawled_at").isNotNull() & (F.col("canonical") != "")
    response = F.when(~F.col("again"), F.struct("record_id", "headers"))
    found = fill_forward(rows.where(usable), ["canonical"], ["crawled_at", "again", "record_id"], response, "source").where("again")
    lost = rows.where("again").where(~usable).withColumn("source", F.lit(None).cast(found.schema["source"].dataType))
    both = found.unionByName(lost)

    def same(name: str) -> Column:
        mine, theirs = (F.regexp_replace(h[name], "^W/", "") for h in (F.col("headers"), F.col("source.headers")))
        return mine == theirs

    agrees = F.coalesce(same("etag"), same("last-modified"), F.lit(True))
    outcome = F.when(F.col("source").isNull(), "missing").when(agrees, "resolved").otherwise("changed")
    newer = F.map_filter("headers", lambda k, _: k.isin(*PERMITTED))
    kept = F.map_filter("source.headers", lambda k, _: ~F.map_contains_key(newer, k))
    is_resolved = F.col("outcome") == "resolved"
    return both.withColumn("outcome", outcome).select(
        "record_id", "canonical", "crawled_at", F.when(is_resolved, F.col("source.record_id")).alias("source_id"), "outcome",
        F.when(is_resolved, F.map_concat(kept, newer)).alias("headers"),
    )
