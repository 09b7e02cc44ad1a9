"""Activity views kept live by the streaming jobs, written as batch operators over
validated events: hourly activity, per-conversation state and visits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import MICROS_PER_SECOND
from .ingest import KEY, ORDER, TEXT_COLUMNS, TOKEN_ACTION, accepted, messages
from .metrics import call_failed, message_weight, response_pairs
from .ordered import previous_row, running_total
from .tokens import token_deltas

VISIT_GAP_SECONDS = 30 * 60
HOUR = timedelta(hours=1)


def _windows(window: timedelta, slide: timedelta | None) -> Column:
    width, step = (f"{d // timedelta(microseconds=1)} microseconds" for d in (window, slide or window))
    return F.window("ts", width, step)


def live_activity(indexed: DataFrame, window: timedelta = HOUR, slide: timedelta | None = None) -> DataFrame:
    """Per window of UTC time: messages (a full exchange counts two), tool calls and active
    conversations, over accepted events of production conversations.

    Windows follow one another, or start every ``slide`` and overlap.
    """
    ev = accepted(indexed).filter(F.col("environment") == "production")
    t = F.col("type")
    per_key = ev.groupBy(_windows(window, slide).alias("w"), *KEY).agg(
        F.sum(message_weight()).alias("m"),
        F.count_if((t == "action") & (F.col("action_name") != TOKEN_ACTION)).alias("c"),
    )
    return per_key.groupBy("w").agg(
        F.sum("m").cast("long").alias("messages"), F.sum("c").cast("long").alias("tool_calls"),
        F.count(F.lit(1)).alias("active_conversations"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages", "tool_calls", "active_conversations")


def tool_errors(indexed: DataFrame, window: timedelta = HOUR, slide: timedelta | None = None) -> DataFrame:
    """Calls and failed calls per window, agent and tool, in production conversations."""
    calls = accepted(indexed).filter((F.col("environment") == "production") & (F.col("type") == "action") & (F.col("action_name") != TOKEN_ACTION))
    counts = calls.groupBy(_windows(window, slide).alias("w"), "agent_id", "action_name").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(call_failed()).alias("errors")
    )
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "agent_id", "action_name", "calls", "errors")


def conversation_state(validated: DataFrame) -> DataFrame:
    """Per key with accepted events: counts, last activity, response pairs and token use.  Texts play no part."""
    validated = validated.withColumns({c: F.lit(None).cast("string") for c in TEXT_COLUMNS})
    ev = accepted(validated)
    t = F.col("type")
    counts = ev.groupBy(*KEY).agg(
        F.sum(message_weight()).cast("long").alias("messages"),
        F.count_if((t == "action") & (F.col("action_name") != TOKEN_ACTION)).alias("actions"),
        F.count_if(t == "button").alias("buttons"),
        F.max("ts").alias("last_ts"),
    )
    resp = response_pairs(messages(validated)).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("gap_seconds").alias("mean_response_seconds")
    )
    tokens = token_deltas(validated).groupBy(*KEY).agg(F.sum("total_tokens").cast("long").alias("total_tokens"))
    return counts.join(resp, KEY, "left").join(tokens, KEY, "left").select(
        *KEY, "messages", "actions", "buttons", "last_ts",
        F.coalesce(F.col("pairs"), F.lit(0)).alias("pairs"), "mean_response_seconds",
        F.coalesce(F.col("total_tokens"), F.lit(0)).cast("long").alias("total_tokens"),
    )


def sessionize(validated: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS, keys: Sequence[str] = KEY) -> DataFrame:
    """Split each key's accepted events into visits: a new visit starts at the first
    event and after any silence longer than the gap (exactly the gap stays in)."""
    ev = accepted(validated).select(*keys, *ORDER, F.col("ts").alias("end"), F.lit(1).alias("events"), message_weight().alias("messages"))
    return _visits(ev, gap_seconds, keys, ORDER)


def join_visits(parts: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Whole visits from parts that do not overlap, such as the visits within each day."""
    return _visits(parts.withColumnsRenamed({"visit_start": "ts", "visit_end": "end"}), gap_seconds, KEY, ["ts"])


def _visits(spans: DataFrame, gap_seconds: int, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Join spans from ``ts`` to ``end`` that follow one another within the gap, and add up their counts."""
    spans = previous_row(spans, keys, order, ["end"])
    gap = (F.unix_micros(F.col("ts")) - F.unix_micros(F.col("prev_end"))) > gap_seconds * MICROS_PER_SECOND
    starts = F.when(F.col("prev_end").isNull() | gap, 1).otherwise(0)
    spans = running_total(spans, keys, order, starts, "_visit")
    return spans.groupBy(*keys, (F.col("_visit") - 1).cast("int").alias("visit_index")).agg(
        F.min("ts").alias("visit_start"), F.max("end").alias("visit_end"),
        F.sum("events").cast("long").alias("events"), F.sum("messages").cast("long").alias("messages"),
    )
