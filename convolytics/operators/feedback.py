"""Feedback submission: validate against the conversation table, append, quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank
from .ingest import KEY, agent_key

SENTIMENTS = ["positive", "neutral", "negative"]
SOURCES = ["customer", "platform"]
MAX_COMMENT = 5000
FEEDBACK_COLUMNS = ["feedback_id", "created_at", "agent_id", "conversation_id", "sentiment", "source", "comment", "metadata"]


def check_feedback(feedback: DataFrame, store: DataFrame) -> DataFrame:
    """Every feedback row with ``reject_reason`` (null when accepted); agent null becomes ``default``."""
    known = store.select(*KEY).withColumn("_known", F.lit(True))
    fb = feedback.withColumn("agent_id", agent_key(F.col("agent_id"))).join(known, KEY, "left")
    reason = (
        F.when(is_blank(F.col("conversation_id")), F.lit("missing_conversation_id"))
        .when(F.col("_known").isNull(), F.lit("unknown_conversation"))
        .when(~F.coalesce(F.col("sentiment").isin(*SENTIMENTS), F.lit(False)), F.lit("invalid_sentiment"))
        .when(~F.coalesce(F.col("source").isin(*SOURCES), F.lit(False)), F.lit("invalid_source"))
        .when(F.coalesce(F.char_length(F.col("comment")) > MAX_COMMENT, F.lit(False)), F.lit("comment_too_long"))
    )
    return fb.withColumn("reject_reason", reason).drop("_known")


def accepted_feedback(checked: DataFrame) -> DataFrame:
    """Accepted rows as appended to the feedback table; an empty comment becomes null."""
    return checked.filter(F.col("reject_reason").isNull()).withColumn(
        "comment", F.when(F.col("comment") != "", F.col("comment"))
    ).select(*FEEDBACK_COLUMNS)


def rejected_feedback(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reject_reason").isNotNull()).select("feedback_id", "reject_reason")
