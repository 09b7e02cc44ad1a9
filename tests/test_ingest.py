"""Ingest rules on small hand-made event logs (all rows are made up for the tests)."""

from __future__ import annotations

from convolytics.operators import ingest as ig
from tests.events import conv, event, event_log


def outcome(spark, rows):
    v = ig.validate_events(event_log(spark, rows))
    return {r.event_id: r for r in ig.ingest_summary(v).collect()}


def test_reject_reasons_in_order(spark):
    rows = [
        event(1, "question", 0, '{"content": "trunc'),  # malformed JSON
        event(2, "Question", 1, {"content": "hi"}),  # wrong case
        event(3, "heartbeat", 2, {}),
        event(4, "question", 3, {"content": "hi"}, conversation_id=" \t"),
        event(5, "question", 4, {"content": " \r\n\x1c"}),
        event(6, "answer", 5, {"content": 5}),  # not text
        event(7, "full", 6, {"question": "q", "answer": ""}),
        event(8, "action", 7, {"action_name": "  "}),
        event(9, "button", 8, {"button_event": "e", "label": "l"}),
        event(10, "question", 9, {"content": "  What is 2+2?  "}),
        event(11, "question", 10, [1, 2]),  # JSON but not an object
    ]
    out = outcome(spark, rows)
    assert out[1].reject_reason == "bad_json"
    assert out[2].reject_reason == "unknown_type"
    assert out[3].reject_reason == "unknown_type"
    assert out[4].reject_reason == "missing_conversation_id"
    assert out[5].reject_reason == "invalid_content"
    assert out[6].reject_reason == "invalid_content"
    assert out[7].reject_reason == "invalid_content"
    assert out[8].reject_reason == "invalid_action"
    assert out[9].reject_reason == "invalid_button"
    assert out[10].reject_reason is None
    assert out[11].reject_reason == "bad_json"


def test_copies_keep_first_received_and_positions_count_accepted(spark):
    rows = [
        event(1, "conversation", 0, conv(environment="production")),
        event(2, "question", 5, {"content": "a"}, received=6),
        event(2, "question", 5, {"content": "a"}, agent_id=None, received=60),  # later retry lost the agent
        event(3, "question", 7, {"content": ""}),  # rejected, takes no position
        event(4, "answer", 7, {"content": "b"}, seq=1),
        event(5, "answer", 7, {"content": "c"}, seq=0),  # same ts: seq orders
    ]
    out = outcome(spark, rows)
    assert len(out) == 5
    assert out[2].agent_id == "a1"
    assert [out[i].position for i in (1, 2, 5, 4)] == [0, 1, 2, 3]
    assert out[3].position is None and out[3].environment is None
    assert {out[i].environment for i in (1, 2, 4, 5)} == {"production"}


def test_null_conversation_id_filled_from_producer(spark):
    rows = [
        event(1, "conversation", 0, conv(), conversation_id="c1", producer="p1"),
        event(2, "question", 1, {"content": "x"}, conversation_id=None, producer="p1"),
        event(3, "conversation", 2, conv(), conversation_id="c2", producer="p1"),
        event(4, "question", 3, {"content": "y"}, conversation_id=None, producer="p1"),
        event(5, "question", 4, {"content": "z"}, conversation_id=None, producer="p2"),  # never opened one
        event(6, "question", 90000, {"content": "w"}, conversation_id=None, producer="p1"),  # a day later
    ]
    out = outcome(spark, rows)
    assert out[2].conversation_id == "c1"
    assert out[4].conversation_id == "c2"
    assert out[6].conversation_id == "c2"
    assert out[5].conversation_id is None and out[5].reject_reason == "missing_conversation_id"


def test_environment_from_first_conversation_event(spark):
    rows = [
        event(1, "question", 0, {"content": "x"}, conversation_id="k1"),
        event(2, "conversation", 1, conv(environment=None), conversation_id="k1"),
        event(3, "conversation", 2, conv(environment="production"), conversation_id="k1"),
        event(4, "conversation", 3, conv(environment="production"), conversation_id="k2"),
        event(5, "question", 4, {"content": "x"}, conversation_id="k3"),
        event(6, "question", 5, {"content": "x"}, conversation_id="k1", agent_id=None),
    ]
    out = outcome(spark, rows)
    assert out[1].environment == "development"  # first conversation event had null
    assert out[4].environment == "production"
    assert out[5].environment == "development"  # no conversation event
    assert out[6].agent_id == "default"


def test_messages_split_full_exchange_and_keep_text(spark):
    rows = [
        event(1, "full", 0, {"question": "Q\t?", "answer": "A 😀 中文"}),
        event(2, "question", 1, {"content": "  padded  "}),
    ]
    msgs = ig.messages(ig.validate_events(event_log(spark, rows))).orderBy("event_id", "part").collect()
    assert [(m.sender, m.content, m.metadata) for m in msgs] == [
        ("end_user", "Q\t?", "{}"), ("agent", "A 😀 中文", "{}"), ("end_user", "  padded  ", "{}"),
    ]


def test_entity_tables_written_partitioned(spark, tmp_path):
    rows = [event(1, "conversation", 0, conv()), event(2, "action", 1, {"action_name": "calculate", "duration_ms": 1000,
            "started_at": "2026-03-02T10:00:00Z", "ended_at": "2026-03-02T10:01:00Z"})]
    v = ig.validate_events(event_log(spark, rows))
    ig.write_entity_tables(v, str(tmp_path))
    acts = spark.read.parquet(str(tmp_path / "actions")).collect()
    assert acts[0].effective_ms == 1000.0 and acts[0].environment == "production"
    assert (tmp_path / "actions" / "environment=production").exists()
