"""Custom report job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reporting as rp
from ..operators.search import find_conversations
from ..operators.store import in_scope
from .inputs import Inputs


def custom_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every metric for production conversations with messages per day of activity, by agent and
    customer plan, with subtotals per day and agent, per day, and overall."""
    i = Inputs(spark, base_dir)
    events = i.validated
    scope = find_conversations(in_scope(i.store), events, has_messages=True)
    facts = rp.conversation_facts(scope, events, i.feedback_ok, i.table("token_usage"), i.table("attachment_files"), "day")
    return rp.custom_report(facts, by=["agent_id", "metadata.plan"], grain="day", subtotals=True).withColumnRenamed("metadata.plan", "plan")
