"""Per-event and per-conversation reports of an ingest run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank
from .ingest import KEY, ORDER, accepted, dedupe

SUMMARY_TYPES = [
    ("conversations", "conversation"), ("questions", "question"), ("answers", "answer"),
    ("attachments", "attachments"), ("actions", "action"), ("buttons", "button"),
]


def ingest_report(validated: DataFrame) -> DataFrame:
    """Per key (as filled): accepted items by kind, and rejected events as errors."""
    ok = F.col("reject_reason").isNull()
    t = F.col("type")
    return validated.groupBy(*KEY).agg(
        F.count_if(ok & t.isin("question", "full")).alias("questions"),
        F.count_if(ok & t.isin("answer", "full")).alias("answers"),
        F.count_if(ok & (t == "attachments")).alias("attachments"),
        F.count_if(ok & (t == "action")).alias("actions"),
        F.count_if(ok & (t == "button")).alias("buttons"),
        F.count_if(~ok).alias("errors"),
    )


def event_summary(event_log: DataFrame) -> DataFrame:
    """Distinct events by exact type over the raw log, before validation; zeros when empty."""
    ev = dedupe(event_log.select("event_id", "type", "received_at"))
    counts = [F.count_if(F.col("type") == t).alias(name) for name, t in SUMMARY_TYPES]
    out = ev.agg(*counts)
    total = sum((F.col(name) for name, _ in SUMMARY_TYPES[1:]), F.col(SUMMARY_TYPES[0][0]))
    return out.withColumn("total", total)


def derive_device(validated: DataFrame) -> DataFrame:
    """Device type from the user agent sent in a conversation event's metadata (case-sensitive)."""
    ev = accepted(validated).filter((F.col("type") == "conversation") & F.col("user_agent").isNotNull())
    ua = F.col("user_agent")
    device = F.when(ua.contains("Mobile"), "mobile").when(ua.contains("Tablet"), "tablet").otherwise("desktop")
    return ev.select("event_id", *KEY, "user_agent", device.alias("device"))


def assign_conversation_ids(validated: DataFrame) -> DataFrame:
    """Generated ids for events left without a conversation id, one per producer flush.

    The id is ``conv_`` plus the first 12 hex digits of SHA-256 of ``producer_id:event_id``
    of the flush's first such event, so retried copies of a flush get the same id.
    """
    orphans = validated.filter(is_blank(F.col("conversation_id"))).select("event_id", "producer_id", "flush_id", *ORDER[:2])
    first = orphans.groupBy("producer_id", "flush_id").agg(
        F.min(F.struct(*ORDER)).alias("_first")
    ).select(
        "producer_id", "flush_id",
        F.concat(
            F.lit("conv_"),
            F.substring(F.sha2(F.concat(F.col("producer_id"), F.lit(":"), F.col("_first.event_id").cast("string")), 256), 1, 12),
        ).alias("conversation_id"),
    )
    return orphans.join(first, ["producer_id", "flush_id"]).select("event_id", "producer_id", "flush_id", "conversation_id")
