"""Retention, period, escalation, segment and export jobs on small made-up conversations."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from convolytics.operators import metrics as m
from convolytics.operators.export import exported_events
from convolytics.operators.ingest import check_events, index_events, rehearsal_report
from convolytics.operators.reporting import utc_period
from convolytics.operators.store import merge_store
from tests.events import conv, event, event_log
from tests.test_tables import row, stored

DAY = 86_400


def made_up(spark):
    rows = [
        event(1, "conversation", 0, conv(customer_id="u1", metadata={"plan": "pro", "n": 5, "o": {"k": True}})),
        event(2, "question", 10, {"content": " Hi\n"}),
        event(3, "action", 20, {"action_name": "search_kb", "error_msg": "down"}),
        event(4, "action", 21, {"action_name": "token_usage"}),
        event(5, "action", 30, {"action_name": "open_ticket"}),
        event(6, "action", 40, {"action_name": "ticket"}),
        event(7, "answer", 8 * DAY, {"content": "late"}),
        event(8, "full", 15 * DAY, {"question": "q", "answer": "r"}),
        event(9, "conversation", 7 * DAY, conv(customer_id="u2"), conversation_id="c2"),
        event(10, "action", 7 * DAY + 1, {"action_name": "contact_human"}, conversation_id="c2"),
        event(11, "question", 0, {"content": " "}, conversation_id="c3"),
    ]
    checked = check_events(event_log(spark, rows))
    store = merge_store(stored(spark, [row(1, "seed", environment="development")]), checked, assign_ids=False)
    return checked, store


def table(df):
    return {tuple(r) for r in df.collect()}


def test_customers_return_weeks_after_their_first(spark):
    monday = dt.date(2026, 3, 2)
    assert table(m.customer_retention(*made_up(spark))) == {
        (monday, 0, 1, 100.0), (monday, 2, 1, 100.0), (monday + dt.timedelta(7), 0, 1, 100.0),
    }


def test_a_late_answer_counts_in_its_own_period(spark):
    got = m.period_comparison(*made_up(spark), dt.date(2026, 3, 9), dt.date(2026, 3, 15), "plan", "plan")
    assert table(got) == {
        ("a1", "pro", "previous", 1, 1, 1, None, 1),
        ("a1", "pro", "current", 1, 1, 1, 8.0 * DAY - 10, 0),
    }


def test_last_call_before_the_first_escalation(spark):
    got = m.tools_before_escalation(*made_up(spark), {"search_kb": "Search"})
    assert table(got) == {("search_kb", "Search", 1, 1, 50.0), (None, None, 1, 0, 50.0)}


def test_segments_are_scalars_at_a_dotted_key(spark):
    _, store = made_up(spark)
    for key, value in (("plan", "pro"), ("n", "5"), ("o.k", "true"), ("o", None), ("none", None)):
        segments = {r.segment for r in m.interaction_rate_by_segment(store, key).collect()}
        assert segments == {value, None}, key


def test_a_given_environment_wins(spark):
    checked, _ = made_up(spark)
    indexed = index_events(checked, environment="development")
    assert table(indexed.filter("reject_reason is null").select("environment").distinct()) == {("development",)}
    assert table(rehearsal_report(indexed)) == {("a1", None, 10, 2, 2), ("a1", "invalid_content", 1, 1, 0)}


def test_export_keeps_texts_exactly(spark):
    checked, store = made_up(spark)
    got = exported_events(index_events(checked).filter("reject_reason is null"), store.filter("conversation_id = 'c1'"))
    rows = {r.event_id: r for r in got.collect()}
    assert set(rows) == set(range(2, 9))
    assert rows[2].user_text == " Hi\n" and rows[2].agent_text is None and rows[2].customer_id == "u1"
    assert (rows[8].user_text, rows[8].agent_text, json.loads(rows[8].metadata)) == ("q", "r", {})
    assert rows[3].position == 2 and rows[3].environment == "production"


def test_dates_limit_any_metric(spark):
    checked, store = made_up(spark)
    some = m.in_dates(checked, dt.date(2026, 3, 10), dt.date(2026, 3, 10))
    assert m.total_messages(some, store).first().messages == 1
    assert m.in_dates(store, dt.date(2026, 3, 9), column="started_at").agg(F.count("*")).first()[0] == 1


def test_report_periods_are_utc_in_any_session_zone(spark):
    late = spark.createDataFrame([(dt.datetime(2026, 3, 31, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        starts = late.select(*[F.unix_seconds(utc_period(F.col("ts"), g)) for g in ("hour", "day", "week", "month", "year")]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    expected = [(3, 31, 23), (3, 31), (3, 30), (3, 1), (1, 1)]
    assert list(starts) == [int(dt.datetime(2026, *e, tzinfo=dt.timezone.utc).timestamp()) for e in expected]
