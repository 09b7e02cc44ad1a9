"""Custom reports: chosen metrics under search filters, by time grain and dimensions.

A report starts from one row of facts per conversation, or per conversation and period:
each child table (messages, actions, feedback, tokens, files) is reduced to such rows
before they are brought together, so joins never multiply rows and a hot conversation is
pre-aggregated where it lives.  Facts are then grouped by a time grain and the chosen
dimensions, with optional subtotals (``rollup``).
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsonx
from ..functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date
from .attachments import file_size
from .ingest import KEY, TOKEN_ACTION, accepted, agent_key, messages
from .metrics import ESCALATION_ACTIONS, message_weight, pct, response_pairs
from .tokens import normalize_usage

GRAINS = ["hour", "day", "week", "month", "quarter", "year"]
METRICS = [
    "conversations", "messages", "unique_users", "mean_response_seconds", "escalation_pct",
    "tool_calls", "negative_feedback_pct", "total_tokens", "attachments", "attachment_bytes",
]


def conversation_facts(
    store: DataFrame, validated: DataFrame, feedback_ok: DataFrame, token_usage: DataFrame, files: DataFrame, grain: str | None = None
) -> DataFrame:
    """One row per conversation of ``store`` with its attributes and per-conversation totals.

    With a ``grain``, one row per conversation and ``period`` in which anything happened: every
    message, call, feedback, token and file counts at its own time, and an answer at that of
    the agent's message.
    """

    def by(time: str) -> list[str | Column]:
        return [*KEY, *([utc_period(F.col(time), grain).alias("period")] if grain else [])]

    ev = accepted(validated)
    t = F.col("type")
    events = ev.groupBy(*by("ts")).agg(
        F.sum(message_weight()).cast("long").alias("f_messages"),
        F.count_if((t == "action") & (F.col("action_name") != TOKEN_ACTION)).alias("f_tool_calls"),
        F.bool_or((t == "action") & F.col("action_name").isin(*ESCALATION_ACTIONS)).alias("f_escalated"),
    )
    pairs = response_pairs(messages(validated)).groupBy(*by("ts")).agg(
        F.count(F.lit(1)).alias("f_pairs"), F.sum("gap_seconds").alias("f_gap_seconds")
    )
    fb = feedback_ok.filter(F.col("source") == "customer").groupBy(*by("created_at")).agg(
        F.count(F.lit(1)).alias("f_feedback"), F.count_if(F.col("sentiment") == "negative").alias("f_negative")
    )
    tokens = normalize_usage(token_usage).withColumn("agent_id", agent_key(F.col("agent_id"))).groupBy(*by("ts")).agg(
        F.sum("total_tokens").cast("long").alias("f_tokens")
    )
    sized = files.select("event_id", file_size().alias("size"))
    file_totals = sized.join(ev.select("event_id", *KEY, "ts"), "event_id").groupBy(*by("ts")).agg(
        F.count(F.lit(1)).alias("f_files"), F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("f_file_bytes")
    )
    if grain:
        parts = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), (events, pairs, fb, tokens, file_totals))
        # Each part has at most one row per conversation and period.
        totals = [F.max(c).alias(c) for c in parts.columns if c.startswith("f_")]
        facts = store.join(parts.groupBy(*KEY, "period").agg(*totals), KEY)
    else:
        facts = store
        for part in (events, pairs, fb, tokens, file_totals):
            facts = facts.join(part, KEY, "left")
    zero = ["f_messages", "f_tool_calls", "f_pairs", "f_gap_seconds", "f_feedback", "f_negative", "f_tokens", "f_files", "f_file_bytes"]
    return facts.fillna(0, subset=zero).fillna(False, subset=["f_escalated"])


def dimension(name: str) -> Column:
    """A grouping column: a stored attribute, or ``metadata.<path>`` for a metadata value as text."""
    if name.startswith("metadata."):
        v = jsonx.parse(F.col("metadata"))
        return jsonx.text_field(F.when(jsonx.is_object(v), v), name[len("metadata."):]).alias(name)
    return F.col(name).alias(name)


def utc_period(ts: Column, grain: str) -> Column:
    """Start of the UTC hour, day, week, month, quarter or year that holds ``ts``."""
    if grain == "hour":
        return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))
    day = utc_date(ts) if grain == "day" else F.trunc(utc_date(ts), grain)
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY))


def _metric(name: str, periods: bool) -> Column:
    """An aggregate over facts; a conversation with facts in several ``periods`` counts once."""
    conversations, escalated = F.count(F.lit(1)), F.count_if(F.col("f_escalated"))
    if periods:
        conversations, escalated = F.count_distinct(*KEY), F.count_distinct(F.when(F.col("f_escalated"), F.struct(*KEY)))
    exprs = {
        "conversations": conversations,
        "messages": F.sum("f_messages").cast("long"),
        "unique_users": F.count_distinct("customer_id"),
        "mean_response_seconds": F.try_divide(F.sum("f_gap_seconds"), F.sum("f_pairs")),
        "escalation_pct": pct(escalated, conversations),
        "tool_calls": F.sum("f_tool_calls").cast("long"),
        "negative_feedback_pct": pct(F.sum("f_negative"), F.sum("f_feedback")),
        "total_tokens": F.sum("f_tokens").cast("long"),
        "attachments": F.sum("f_files").cast("long"),
        "attachment_bytes": F.sum("f_file_bytes").cast("long"),
    }
    return exprs[name].alias(name)


def custom_report(
    facts: DataFrame,
    metrics: list[str] | None = None,
    by: list[str] | None = None,
    grain: str | None = "day",
    subtotals: bool = False,
) -> DataFrame:
    """Chosen metrics per ``grain`` and dimensions ``by``.

    Facts by period are grouped by that, which must not be longer than ``grain``; others by the
    conversation's ``started_at``.
    With ``subtotals`` the groups are rolled up: a null dimension with ``level`` above
    0 marks a subtotal row.
    """
    metrics = metrics or METRICS
    unknown = [m for m in metrics if m not in METRICS]
    if unknown:
        raise ValueError(f"unknown metrics {unknown}; choose from {METRICS}")
    if grain is not None and grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    periods = "period" in facts.columns
    groups = ([utc_period(F.col("period" if periods else "started_at"), grain).alias("period")] if grain else []) + [dimension(b) for b in by or []]
    aggs = [_metric(m, periods) for m in metrics]
    if subtotals:
        return facts.rollup(*groups).agg(*aggs, F.grouping_id().alias("level"))
    return facts.groupBy(*groups).agg(*aggs)
