"""Active users from daily sketches, and response times around tool calls."""

from __future__ import annotations

import datetime as dt

import pytest
from convolytics.operators import ingest, metrics
from tests.events import conv, event, event_log

CUTS = ["2026-03-10", "2026-04-20"]


def test_tools_between_question_and_answer(spark):
    # Made-up turns of one conversation.
    rows = [
        event(1, "conversation", 0, conv()), event(2, "action", 1, {"action_name": "early"}), event(3, "question", 10, {"content": "Hi?"}),
        event(4, "action", 11, {"action_name": "look"}), event(5, "action", 12, {"action_name": "look"}), event(6, "action", 13, {"action_name": "send"}),
        event(7, "answer", 20, {"content": "Yes."}), event(8, "action", 21, {"action_name": "late"}), event(9, "answer", 22, {"content": "More."}),
        event(10, "question", 30, {"content": "And?"}), event(11, "answer", 34, {"content": "No."}), event(12, "full", 40, {"question": "q", "answer": "a"}),
        event(13, "question", 50, {"content": "Still?"}), event(14, "action", 51, {"action_name": "open"}),
    ]
    checked = ingest.check_events(event_log(spark, rows))
    stored = spark.createDataFrame([("a1", "c1", "production", False, True)], "agent_id string, conversation_id string, environment string, is_deleted boolean, is_used boolean")
    got = {tuple(r) for r in metrics.response_time_by_tool(checked, stored).collect()}
    assert got == {("look", 1, 10.0, 8.0), ("send", 1, 10.0, 8.0), (None, 2, 2.0, None)}
