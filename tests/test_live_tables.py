"""Activity windows and visits kept current batch by batch equal one computation over all events."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from convolytics.operators import ingest, live
from convolytics.streaming import streams

CUTS = ["2026-03-10", "2026-03-20", "2026-04-20"]
HALF_DAY, HOURS = timedelta(hours=12), timedelta(hours=8)


@pytest.fixture(scope="module")
def log(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/event_log.parquet")


def in_batches(table, log):
    """Feed the log in three batches and return, per batch, the table after it and the events so far."""
    start, received = "2000-01-01", F.col("received_at")
    for batch, end in enumerate(CUTS):
        table.refresh(log.where((received >= start) & (received < end)), batch)
        yield sorted(table.table().collect()), log.where(received < end)
        start = end


def events(spark, *rows):
    """Made-up questions of one conversation: (id, time)."""
    row = "select {0}L event_id, 'p' producer_id, 1L flush_id, 0 seq, 'question' type, timestamp'{1}' ts, timestamp'{1}' received_at, 'a' agent_id, 'c' conversation_id, '{{\"content\": \"Hi?\"}}' data"
    return spark.sql(" union all ".join(row.format(*r) for r in rows))


def test_streams_equal_the_batch_jobs(spark, data_root, log):
    checked = ingest.validate_events(log)
    assert sorted(streams.live_activity(spark, f"{data_root}/odd").collect()) == sorted(live.live_activity(checked).collect())
    got = streams.sessionize_stream(spark, f"{data_root}/odd")
    assert sorted(got.collect()) == sorted(live.sessionize(checked).select(got.columns).collect())


def test_conversation_state_reads_each_payload_once(spark, data_root, log, tmp_path, monkeypatch):
    parsed, parse = [], ingest.parse
    monkeypatch.setattr(ingest, "parse", lambda events: parsed.append(1) or parse(events))
    for part in range(2):
        log.where(F.col("event_id") % 2 == part).coalesce(1).write.parquet(str(tmp_path / f"event_log_{part}.parquet"))
    got = streams.live_conversation_state(spark, str(tmp_path), max_files=1)
    assert len(parsed) == 2, "once for each of the two batches"
    columns = [F.round(c, 9).alias(c) if c == "mean_response_seconds" else c for c in got.columns]
    want = live.conversation_state(ingest.check_events(log))
    assert sorted(got.select(columns).collect(), key=str) == sorted(want.select(columns).collect(), key=str) != []
