"""Builders of small event tables for tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

EVENT_LOG_DDL = (
    "event_id bigint, producer_id string, flush_id bigint, seq bigint, type string, ts timestamp, "
    "received_at timestamp, agent_id string, conversation_id string, data string"
)
T0 = dt.datetime(2026, 3, 2, 10, 0, 0, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def event(event_id, type_, seconds, data, conversation_id="c1", agent_id="a1", producer="p1", flush=1, seq=None,
          received=None):
    payload = data if isinstance(data, str) or data is None else json.dumps(data)
    return (
        event_id, producer, flush, event_id if seq is None else seq, type_, at(seconds),
        at(seconds + 1 if received is None else received), agent_id, conversation_id, payload,
    )


def event_log(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, EVENT_LOG_DDL)


def conv(is_used=True, environment="production", **attrs):
    d = {"environment": environment, "is_used": is_used}
    d.update(attrs)
    return d


def naive(seconds: float) -> dt.datetime:
    """``at(seconds)`` as Spark returns it under a UTC session: without a time zone."""
    return at(seconds).replace(tzinfo=None)
