"""Export of the raw data of chosen conversations as flat tables.

Every table has one row per item with its conversation's key, so a long conversation is
many rows and never one large value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import saved
from .ingest import KEY, accepted, actions, attachments, buttons, messages


def exported_events(events: DataFrame, chosen: DataFrame) -> DataFrame:
    """Items of the chosen conversations in one table; columns that a type lacks are null."""
    t = F.col("type")

    def of(kind: str, column: str):
        return F.when(t == kind, F.col(column))

    items = events.filter(t != "conversation").drop("environment", "customer_id")
    return items.join(chosen.select(*KEY, "environment", "customer_id"), KEY).select(
        *KEY, "event_id", "position", "type", "ts", "environment", "customer_id",
        F.coalesce(of("question", "content"), of("full", "question")).alias("user_text"),
        F.coalesce(of("answer", "content"), of("full", "answer")).alias("agent_text"),
        of("action", "action_name").alias("action_name"),
        *[of("button", c).alias(c) for c in ("button_event", "label", "value")],
        F.coalesce("metadata", F.lit("{}")).alias("metadata"),
    )


def write_export(chosen: DataFrame, indexed: DataFrame, feedback: DataFrame, files: DataFrame, out_dir: str) -> DataFrame:
    """Write the chosen conversations with their items, files and accepted feedback under ``out_dir``; return the items."""
    geo = [F.col("geo_location")[c].alias(f"geo_{c}") for c in ("ip_address", "city", "country", "timezone_name")]
    chosen = saved(chosen.select("*", *geo).drop("geo_location"), "chosen")
    keys = chosen.select(*KEY)
    events = saved(accepted(indexed).join(keys, KEY, "left_semi"), "chosen_events")
    tables = {
        "conversations": chosen,
        "events": exported_events(events, chosen),
        "messages": messages(events),
        "actions": actions(events),
        "buttons": buttons(events),
        "attachments": attachments(events, files),
        "feedback": feedback.join(keys, KEY, "left_semi"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{out_dir}/{name}")
    return chosen.sparkSession.read.parquet(f"{out_dir}/events")
