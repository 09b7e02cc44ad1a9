"""Metrics and search on small made-up conversations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from convolytics.operators import metrics as m
from convolytics.operators.ingest import check_events
from convolytics.operators.store import merge_store
from tests.events import conv, event, event_log
from tests.test_tables import row, stored


def inputs(spark, rows):
    v = check_events(event_log(spark, rows))
    return v, merge_store(stored(spark, [row(1, "seed", environment="development")]), v, assign_ids=False)


def test_response_pairs_take_last_user_message(spark):
    v, store = inputs(spark, [
        event(1, "conversation", 0, conv()),
        event(2, "question", 10, {"content": "a"}),
        event(3, "question", 20, {"content": "b"}),  # consecutive user messages: only this one pairs
        event(4, "answer", 25, {"content": "c"}),
        event(5, "answer", 26, {"content": "d"}),  # agent after agent: no pair
        event(6, "full", 30, {"question": "q", "answer": "r"}),  # pairs with gap 0
        event(7, "action", 31, {"action_name": "open_ticket", "error_msg": " "}),
    ])
    r = m.response_time(v, store).first()
    assert r.pairs == 2 and r.mean_seconds == pytest.approx(2.5)
    assert m.total_messages(v, store).first().messages == 6
    e = m.escalation_rate(v, store).first()
    assert (e.conversations, e.escalated, e.rate_pct) == (1, 1, 100.0)
    assert m.tool_error_rate(v, store).first().errors == 1


def test_feedback_summary_always_three_rows(spark):
    v, store = inputs(spark, [event(1, "conversation", 0, conv())])
    fb = spark.createDataFrame([], "agent_id string, conversation_id string, sentiment string, source string")
    rows = {r.sentiment: (r.feedback, r.share_pct) for r in m.feedback_summary(fb, store, spark).collect()}
    assert rows == {"positive": (0, None), "neutral": (0, None), "negative": (0, None)}


def test_geo_range_join(spark):
    from convolytics.operators.metrics import geo_distribution

    v, store = inputs(spark, [
        event(1, "conversation", 0, conv(customer_ip_address="10.1.2.3", customer_id="u1"), conversation_id="k1"),
        event(2, "conversation", 0, conv(customer_ip_address="10.1.2.300", customer_id="u2"), conversation_id="k2"),
        event(3, "conversation", 0, conv(customer_ip_address="10.2.0.1", customer_id="u1"), conversation_id="k3"),
    ])
    ranges = spark.createDataFrame([
        (10 * 2**24, 10 * 2**24 + 3 * 2**16, "Town", "XX", "UTC"),  # spans several /16 blocks
        (10 * 2**24 + 2**16, 10 * 2**24 + 2**16 + 255, None, "YY", "UTC"),
    ], "start_ip bigint, end_ip bigint, city string, country string, timezone_name string")
    got = {(r.country, r.city): (r.conversations, r.users) for r in geo_distribution(store, ranges).collect()}
    assert got == {("XX", "Town"): (2, 1), (None, None): (1, 1)}
    assert ("YY", None) not in got  # 10.1.2.3 is outside 10.1.0.0-10.1.0.255


def test_latency_percentiles_match_exact_ranks(spark):
    rows = [event(0, "conversation", 0, conv())] + [
        event(i, "action", i, {"action_name": "lookup", "duration_ms": i}) for i in range(1, 101)
    ]
    v, store = inputs(spark, rows)
    r = m.tool_latency_percentiles(v, store).first()
    durations = sorted(range(1, 101))
    exact = [durations[int(q * len(durations)) - 1] for q in (0.5, 0.9, 0.99)]  # smallest value with rank >= q*n
    assert (r.calls, r.p50_ms, r.p90_ms, r.p99_ms) == (100, *map(float, exact))


def test_shares_add_up_and_null_is_a_row(spark):
    v, store = inputs(spark, [
        event(1, "conversation", 0, conv(device="mobile"), conversation_id="k1"),
        event(2, "conversation", 0, conv(device="Mobile"), conversation_id="k2"),
        event(3, "conversation", 0, conv(), conversation_id="k3"),
        event(4, "conversation", 0, conv(device="mobile", environment="development"), conversation_id="k4"),
    ])
    rows = {r.device: (r.conversations, r.share_pct) for r in m.device_usage(store).collect()}
    assert set(rows) == {"mobile", "Mobile", None}
    assert sum(p for _, p in rows.values()) == pytest.approx(100.0)
    empty = store.filter(F.lit(False))
    assert m.device_usage(empty).count() == 0
