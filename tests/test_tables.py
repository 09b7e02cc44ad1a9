"""Conversation table maintenance: merge, edits, feedback (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from convolytics.operators import edits as ed
from convolytics.operators import ingest as ig
from convolytics.operators.feedback import accepted_feedback, check_feedback
from convolytics.operators.store import STORE_COLUMNS, merge_store
from tests.events import at, conv, event, event_log, naive

STORE_DDL = (
    "id bigint, agent_id string, conversation_id string, name string, customer_id string, customer_ip_address string, "
    "device string, source string, language string, environment string, was_initialized boolean, is_used boolean, "
    "is_marked boolean, is_deleted boolean, started_at timestamp, ended_at timestamp, deleted_at timestamp, "
    "metadata string, geo_location struct<ip_address:string,city:string,country:string,timezone_name:string>"
)
EDIT_DDL = (
    "edit_id bigint, ts timestamp, agent_id string, conversation_id string, op string, name string, is_marked boolean, "
    "customer_id string, device string, language string, metadata string"
)


def stored(spark, rows):
    return spark.createDataFrame(rows, STORE_DDL)


def row(id_, conversation_id, **kw):
    base = dict(id=id_, agent_id="a1", conversation_id=conversation_id, name=None, customer_id=None, customer_ip_address=None,
                device=None, source=None, language=None, environment="production", was_initialized=False, is_used=True,
                is_marked=False, is_deleted=False, started_at=at(0), ended_at=at(10), deleted_at=None, metadata=None,
                geo_location=None)
    base.update(kw)
    return tuple(base[c] for c in STORE_COLUMNS)


def test_merge_first_write_wins_and_new_ids(spark):
    old = stored(spark, [row(100, "old", device="Desktop")])
    ev = event_log(spark, [
        event(1, "conversation", 50, conv(device="mobile"), conversation_id="old"),
        event(2, "conversation", 5, conv(is_used=False, device="desktop", language="es"), conversation_id="new"),
        event(3, "conversation", 6, conv(device="tablet", language=None), conversation_id="new"),
        event(4, "question", 7, {"content": "hi"}, conversation_id="only_messages"),
    ])
    merged = {r.conversation_id: r for r in merge_store(old, ig.check_events(ev)).collect()}
    assert merged["old"].device == "Desktop" and merged["old"].ended_at == naive(50) and merged["old"].id == 100
    new = merged["new"]
    assert (new.device, new.language, new.customer_id) == ("desktop", "es", None)
    assert new.was_initialized and new.is_used  # the second get-or-create used it
    assert merged["only_messages"].environment == "development" and merged["only_messages"].is_used
    assert sorted([new.id, merged["only_messages"].id]) == [101, 102]
    again = {r.conversation_id: r.id for r in merge_store(old, ig.check_events(ev)).collect()}
    assert again == {k: v.id for k, v in merged.items()}


def edits_df(spark, rows):
    return spark.createDataFrame(rows, EDIT_DDL)


def edit(i, seconds, op, conversation_id="c1", **kw):
    fields = dict(name=None, is_marked=None, customer_id=None, device=None, language=None, metadata=None)
    fields.update(kw)
    return (i, at(seconds), "a1", conversation_id, op, *fields.values())


def test_edits_apply_in_order_and_reject(spark):
    store = stored(spark, [row(7, "c1", metadata='{"a": 1, "b": {"x": 1}}'), row(8, "c2", is_deleted=True, deleted_at=at(-5))])
    e = edits_df(spark, [
        edit(1, 1, "rename", name="  Trimmed  "),
        edit(2, 2, "rename", name="x" * 256),
        edit(3, 2, "rename", name="y" * 255),
        edit(4, 3, "merge_metadata", metadata='{"b": 2, "c": [1]}'),
        edit(5, 4, "mark", is_marked=True),
        edit(6, 5, "mark"),
        edit(7, 6, "delete", conversation_id="8"),  # server id as text
        edit(8, 7, "delete"),
        edit(9, 8, "archive"),
        edit(10, 9, "update", metadata="[1]"),
        edit(11, 9, "update"),
        edit(12, 10, "rename", conversation_id="nope", name="n"),
        edit(13, 11, "rename", conversation_id=" ", name="n"),
        edit(14, 12, "delete"),
    ])
    checked = ed.check_edits(e, store)
    reasons = {r.edit_id: r.reject_reason for r in checked.collect()}
    assert reasons[2] == "invalid_name" and reasons[6] == "no_fields" and reasons[9] == "invalid_op"
    assert reasons[10] == "invalid_metadata" and reasons[11] == "no_fields"
    assert reasons[12] == "unknown_conversation" and reasons[13] == "missing_conversation_id"
    assert sum(r is None for r in reasons.values()) + len(ed.rejected_edits(checked).collect()) == 14
    out = {r.conversation_id: r for r in ed.apply_edits(store, checked).collect()}
    c1 = out["c1"]
    assert c1.name == "y" * 255 and c1.is_marked and c1.is_deleted and c1.deleted_at == naive(7)
    assert json.loads(c1.metadata) == {"a": 1, "b": 2, "c": [1]}
    assert out["c2"].deleted_at == naive(-5)  # already deleted: time kept


def test_resolve_ids(spark):
    store = stored(spark, [row(7, "c1"), row(8, "Case")])
    e = edits_df(spark, [edit(1, 0, "mark", conversation_id="7"), edit(2, 0, "mark", conversation_id="case"),
                         edit(3, 0, "mark", conversation_id=None)])
    got = {r.conversation_id: (r.found, r.id) for r in ed.resolve_ids(e, store).collect()}
    assert got == {"7": (True, 7), "case": (False, None), None: (False, None)}


FEEDBACK_DDL = "feedback_id bigint, created_at timestamp, agent_id string, conversation_id string, sentiment string, source string, comment string, metadata string"


def test_feedback_checks(spark):
    store = stored(spark, [row(1, "c1", agent_id="default")])
    fb = spark.createDataFrame([
        (1, at(0), None, "c1", "positive", "customer", "x" * 5000, None),
        (2, at(0), None, "c1", "positive", "customer", "x" * 5001, None),
        (3, at(0), None, "c1", "Positive", "customer", None, None),
        (4, at(0), None, "c1", "negative", "robot", None, None),
        (5, at(0), None, "zz", "negative", "customer", None, None),
        (6, at(0), None, "  ", "negative", "customer", None, None),
        (7, at(0), None, "c1", "neutral", "platform", "", None),
        (8, at(0), None, "c1", "neutral", "platform", "  ", None),
    ], FEEDBACK_DDL)
    checked = check_feedback(fb, store)
    reasons = {r.feedback_id: r.reject_reason for r in checked.collect()}
    assert reasons == {1: None, 2: "comment_too_long", 3: "invalid_sentiment", 4: "invalid_source",
                       5: "unknown_conversation", 6: "missing_conversation_id", 7: None, 8: None}
    ok = {r.feedback_id: r for r in accepted_feedback(checked).collect()}
    assert ok[7].comment is None and ok[8].comment == "  " and ok[1].agent_id == "default"


def test_dates_are_utc(spark):
    from pyspark.sql import functions as F

    from convolytics.functions.times import iso_weekday, utc_date, utc_hour

    df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    r = df.select(utc_date(F.col("ts")).alias("d"), utc_hour(F.col("ts")).alias("h"), iso_weekday(F.col("ts")).alias("w")).first()
    assert (r.d, r.h, r.w) == (dt.date(2026, 3, 8), 23, 7)


@pytest.mark.parametrize("text,ok", [("2026-03-02T00:46:12.962149Z", True), ("2026-03-02 00:46:12", True),
                                     ("2026-03-02T00:46:12+02:00", True), ("yesterday", False), ("2026-03-02", False)])
def test_iso_parsing(spark, text, ok):
    from pyspark.sql import functions as F

    from convolytics.functions.times import parse_iso_utc

    v = spark.range(1).select(parse_iso_utc(F.lit(text)).alias("t")).first().t
    assert (v is not None) == ok
