"""Conversations exported elsewhere join the tracked ones."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from convolytics.operators import history as hi
from convolytics.operators import ingest, metrics
from convolytics.operators.store import merge_store
from convolytics.session import saved
from tests.events import at, conv, event, event_log, naive


def said(seconds, sender, content, **more):
    return {"timestamp": at(seconds).isoformat(), "sender": sender, "content": content, **more}


# Made-up conversations of another system.
OLD = {"conversation_id": "c2", "device": "old", "messages": []}
NEW = {
    "conversation_id": "c2", "environment": "production", "customer_id": "u2", "metadata": {"plan": "pro"},
    "messages": [
        said(-90, "end_user", "Hello?"),
        said(-80, "agent", "Hi.", action_logs=[{"action_name": "look", "duration_ms": 5}, {"action_name": " "}], attachments=[{"filename": "a.pdf", "size_bytes": 7}]),
        said(-70, "system", "Closed."), said(-60, "agent", " ", button={"button_event": "menu", "label": "Yes", "value": "y"}), {"sender": "agent", "content": "When?"},
    ],
    "feedbacks": [{"sentiment": "positive", "source": "customer", "created_at": at(-50).isoformat()}],
}
KNOWN = {"conversation_id": "c1", "device": "other", "messages": [said(-100, "end_user", "Before the move?")]}


@pytest.fixture(scope="module")
def tables(spark):
    log = event_log(spark, [event(1, "conversation", 0, conv(device="web")), event(2, "question", 1, {"content": "Hi"}), event(3, "answer", 2, {"content": "Yes"})])
    checked = ingest.check_events(log)
    empty = "id long, agent_id string, conversation_id string, name string, customer_id string, customer_ip_address string, device string, source string, language string, environment string, was_initialized boolean, is_used boolean, is_marked boolean, is_deleted boolean, started_at timestamp, ended_at timestamp, deleted_at timestamp, metadata string, geo_location struct<ip_address:string,city:string,country:string,timezone_name:string>"
    rows = [(1, at(5), "a1", json.dumps(OLD)), (2, at(6), "a1", json.dumps({"results": [OLD, NEW, KNOWN]})), (3, at(7), "a2", json.dumps({"conversation_id": "c2"})), (4, at(8), "a1", "no document")]
    exports = spark.createDataFrame(rows, "export_id long, exported_at timestamp, agent_id string, body string")
    stored = merge_store(spark.createDataFrame([], empty), checked)
    return saved(stored, "stored"), saved(checked, "events"), saved(hi.latest_documents(exports), "documents")


def test_new_conversations_join_the_stored_ones(tables):
    stored, _, documents = tables
    merged = saved(hi.merge_documents(stored, documents), "stored")
    rows = {(r.agent_id, r.conversation_id): r for r in merged.collect()}
    assert len(rows) == merged.count() == len({r.id for r in rows.values()}) == 3
    assert [rows["a1", "c1"]] == stored.collect()
    new, bare = rows["a1", "c2"], rows["a2", "c2"]
    assert (new.device, new.customer_id, new.environment, json.loads(new.metadata)) == (None, "u2", "production", {"plan": "pro"})
    assert (new.started_at, new.ended_at) == (naive(-90), naive(-60))
    assert (bare.environment, bare.was_initialized, bare.is_used, bare.is_marked, bare.is_deleted, bare.started_at) == ("development", False, True, False, False, None)
    assert sorted(hi.merge_documents(merged, documents).collect()) == sorted(merged.collect())


def test_metrics_cover_imported_events_once(tables):
    stored, checked, documents = tables
    store = saved(hi.merge_documents(stored, documents), "stored")
    events = saved(hi.add_rows(checked, hi.history_events(documents), "event_id"), "events")
    again = hi.add_rows(events, hi.history_events(documents), "event_id")
    assert events.count() == again.count() == 3 + 6 + 2 + 1
    assert metrics.total_messages(events, store).first().messages == 2 + 1 + 2
    assert tuple(metrics.response_time(events, store).first()) == (2, (1 + 10) / 2)
    assert [tuple(r) for r in metrics.tool_usage(events, store).collect()] == [("look", 1, 5.0)]
    assert [r.label for r in metrics.button_engagement(events, store).collect()] == ["Yes"]
    reasons = sorted(r[0] for r in events.filter("reject_reason is not null").select("reject_reason").collect())
    assert reasons == ["invalid_action", "invalid_content", "missing_time", "unknown_type"]


def test_files_and_feedback_name_their_conversation(tables):
    _, _, documents = tables
    file, opinion = hi.history_files(documents).first(), hi.history_feedback(documents).first()
    message = hi.history_events(documents).filter(f"event_id = {file.event_id}").first()
    assert (file.filename, file.size_bytes, message.content) == ("a.pdf", 7, "Hi.")
    assert (opinion.conversation_id, opinion.sentiment, opinion.created_at) == ("c2", "positive", naive(-50))
    assert isinstance(opinion.created_at, dt.datetime) and opinion.feedback_id < 0
