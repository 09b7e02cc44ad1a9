"""Dashboard metric jobs over a folder of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ..operators import metrics as m
from .inputs import Inputs


def total_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages exchanged in production conversations (a full exchange counts two)."""
    i = Inputs(spark, base_dir, texts=False)
    return m.total_messages(i.validated, i.store)


def total_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct production conversations that were actually used."""
    return m.total_conversations(Inputs(spark, base_dir, texts=False).store)


def response_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean time from a user message to the agent message right after it."""
    i = Inputs(spark, base_dir, texts=False)
    return m.response_time(i.validated, i.store)


def daily_response_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agent response time per UTC day of the agent message."""
    i = Inputs(spark, base_dir, texts=False)
    return m.daily_response_time(i.validated, i.store)


def peak_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message volume by ISO weekday and UTC hour, ranked."""
    i = Inputs(spark, base_dir, texts=False)
    return m.peak_hours(i.validated, i.store)


def daily_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages and active conversations per UTC day."""
    i = Inputs(spark, base_dir, texts=False)
    return m.daily_overview(i.validated, i.store)


def conversation_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean time from start to end of production conversations."""
    return m.conversation_duration(Inputs(spark, base_dir, texts=False).store)


def tool_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tool calls and mean effective duration per action name."""
    i = Inputs(spark, base_dir, texts=False)
    return m.tool_usage(i.validated, i.store)


def tool_error_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of failed calls per tool."""
    i = Inputs(spark, base_dir, texts=False)
    return m.tool_error_rate(i.validated, i.store)


def response_time_by_tool(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean response time after calls of each tool, beside that of answers without a call."""
    i = Inputs(spark, base_dir, texts=False)
    return m.response_time_by_tool(i.validated, i.store)


def action_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct action names in use with first use, calls and conversations."""
    i = Inputs(spark, base_dir, texts=False)
    return m.action_catalog(i.validated, i.store)


def device_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production conversations by declared device, with shares."""
    return m.device_usage(Inputs(spark, base_dir, texts=False).store)


def source_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production conversations by source channel, with shares."""
    return m.source_breakdown(Inputs(spark, base_dir, texts=False).store)


def language_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production conversations by declared language, with shares."""
    return m.language_breakdown(Inputs(spark, base_dir, texts=False).store)


def unique_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customers of production conversations."""
    return m.unique_users(Inputs(spark, base_dir, texts=False).store)


def unique_users_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct customers, for dashboards over very large data."""
    return m.unique_users_approx(Inputs(spark, base_dir, texts=False).store)


def escalation_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of production conversations escalated to a human."""
    i = Inputs(spark, base_dir, texts=False)
    return m.escalation_rate(i.validated, i.store)


def feedback_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer feedback in scope by sentiment, with shares."""
    i = Inputs(spark, base_dir, texts=False)
    return m.feedback_summary(i.feedback_ok, i.store, spark)


def interaction_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Initialised conversations that turned into interactions, by page."""
    return m.interaction_rate(Inputs(spark, base_dir, texts=False).store)


def button_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per button event, label and value, with shares within each event."""
    i = Inputs(spark, base_dir, texts=False)
    return m.button_engagement(i.validated, i.store)


def button_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten commonest pairs of consecutive clicks."""
    i = Inputs(spark, base_dir, texts=False)
    return m.button_paths(i.validated, i.store)


def agent_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per agent: volume, response time, escalation and negative feedback."""
    i = Inputs(spark, base_dir, texts=False)
    return m.agent_scorecard(i.validated, i.store, i.feedback_ok)


def geo_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production conversations and users by location, using the IPv4 range table."""
    i = Inputs(spark, base_dir, texts=False)
    return m.geo_distribution(i.store, i.table("ip_ranges"))


def tool_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """p50, p90 and p99 effective duration per tool in production conversations."""
    i = Inputs(spark, base_dir, texts=False)
    return m.tool_latency_percentiles(i.validated, i.store)


def resolution_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per agent: share of production conversations resolved without escalation or negative feedback."""
    i = Inputs(spark, base_dir, texts=False)
    return m.resolution_rate(i.validated, i.store, i.feedback_ok)


def interaction_rate_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Initialised conversations that turned into interactions, by campaign."""
    return m.interaction_rate_by_segment(Inputs(spark, base_dir, texts=False).store, "campaign")


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of customers who come back in the weeks after their first contact."""
    i = Inputs(spark, base_dir, texts=False)
    return m.customer_retention(i.validated, i.store)


def period_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each agent's week from 16 March 2026 beside the week before, by customer plan."""
    i = Inputs(spark, base_dir, texts=False)
    return m.period_comparison(i.validated, i.store, date(2026, 3, 16), date(2026, 3, 22), "plan", "plan")


def tools_before_escalation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last tool call before conversations were handed to a human."""
    i = Inputs(spark, base_dir, texts=False)
    names = {"search_kb": "Knowledge search", "lookup_order": "Order lookup", "create_refund": "Refund"}
    return m.tools_before_escalation(i.validated, i.store, names)
