"""Inputs at the edge of what is valid: trailing line feeds, empty objects, numbers as text, dates without a zone."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta, timezone

import pytest
from convolytics.operators import edits
from convolytics.operators.store import STORE_COLUMNS
from convolytics.plans import metrics

STORE = (
    "id long, agent_id string, conversation_id string, name string, customer_id string, customer_ip_address string, "
    "device string, source string, language string, environment string, was_initialized boolean, is_used boolean, "
    "is_marked boolean, is_deleted boolean, started_at timestamp, ended_at timestamp, deleted_at timestamp, metadata string, "
    "geo_location struct<ip_address:string,city:string,country:string,timezone_name:string>"
)


def store(spark, *rows: tuple[int, str, str | None]):
    """Stored conversations of the default agent: id, conversation id and metadata."""
    full = [(i, "default", c, *[None] * 7, True, True, False, False, None, None, None, m, None) for i, c, m in rows]
    return spark.createDataFrame(full, STORE).select(*STORE_COLUMNS)


def requests(spark, *rows: tuple):
    return spark.createDataFrame(
        [(i, datetime(2026, 3, 1), None, c, op, name, None, None, None, None, meta) for i, (c, op, name, meta) in enumerate(rows)],
        "edit_id long, ts timestamp, agent_id string, conversation_id string, op string, name string, is_marked boolean, "
        "customer_id string, device string, language string, metadata string",
    )


def test_merging_an_empty_object_into_nothing_gives_an_object(spark):
    table = store(spark, (1, "a", None), (2, "b", '{"k":1}'), (3, "c", None))
    checked = edits.check_edits(requests(spark, ("a", "merge_metadata", None, "{}"), ("b", "merge_metadata", None, "{}")), table)
    assert {r.conversation_id: r.metadata for r in edits.apply_edits(table, checked).collect()} == {"a": "{}", "b": '{"k":1}', "c": None}


def test_long_names_and_other_metadata_reject_any_edit(spark):
    asked = requests(spark, ("a", "delete", "n" * 256, None), ("a", "rename", "n", "[1]"), ("a", "delete", None, None))
    checked = edits.check_edits(asked, store(spark, (1, "a", None)))
    assert [r.reject_reason for r in checked.orderBy("edit_id").collect()] == ["invalid_name", "invalid_metadata", None]


def test_counting_conversations_reads_back_few_columns(spark, data_root):
    plan = metrics.total_conversations(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    read = re.findall(r"ReadSchema: struct<(.*)", plan)
    assert read and not any(c in text for text in read for c in ("metadata", "question", "content", "data"))
