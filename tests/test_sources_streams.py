"""File sources, export import and streaming jobs (inputs made up and written by the tests)."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from convolytics.operators import ingest as ig
from convolytics.sources.exports import import_tables
from convolytics.sources.files import read_attachment_files, read_event_log
from convolytics.streaming import streams


def test_read_event_log_keeps_malformed_lines(spark, tmp_path):
    good = {"event_id": 1, "producer_id": "p", "flush_id": 2, "seq": 0, "type": "question",
            "ts": "2026-03-02T10:00:00.000001Z", "received_at": "2026-03-02T10:00:01.000000Z", "agent_id": None,
            "conversation_id": "c", "data": json.dumps({"content": " tab\there 中文 "})}
    lines = [json.dumps(good), json.dumps(good)[:40], json.dumps(good)]
    (tmp_path / "log.json").write_text("\n".join(lines) + "\n")
    rows = read_event_log(spark, str(tmp_path)).collect()
    assert len(rows) == 3
    bad = [r for r in rows if r.corrupt_record is not None]
    assert len(bad) == 1 and bad[0].event_id is None and bad[0].corrupt_record == lines[1]
    ok = [r for r in rows if r.corrupt_record is None][0]
    assert json.loads(ok.data)["content"] == " tab\there 中文 " and ok.ts.microsecond == 1


def test_read_attachment_files(spark, tmp_path):
    (tmp_path / "3").mkdir()
    (tmp_path / "3" / "13.bin").write_bytes(b"\x00\x01abc")
    (tmp_path / "3" / "23.bin").write_bytes(b"")
    (tmp_path / "_skip.bin").write_bytes(b"x")
    rows = {r.file_id: r for r in read_attachment_files(spark, str(tmp_path)).collect()}
    assert set(rows) == {13, 23}
    assert rows[13].size_bytes == 5 and bytes(rows[13].data) == b"\x00\x01abc" and rows[23].size_bytes == 0


def test_empty_files_are_found_without_asking_for_each_file(spark, tmp_path, monkeypatch):
    names = ["7 a+b.bin", "8%20é.bin", "9#?.bin", "x.bin"]
    for folder, content in (("full", b"abc"), ("empty/deep", b"")):
        (tmp_path / folder).mkdir(parents=True)
        for name in names:
            (tmp_path / folder / name).write_bytes(content)
    (tmp_path / "empty" / ".hidden").write_bytes(b"")
    client = type(spark.sparkContext._gateway._gateway_client)
    calls, send = [], client.send_command
    monkeypatch.setattr(client, "send_command", lambda *a, **k: calls.append(1) or send(*a, **k))
    read_attachment_files(spark, str(tmp_path))
    few = len(calls)
    for i in range(100, 400):
        (tmp_path / "empty" / f"{i}.bin").write_bytes(b"")
    files = read_attachment_files(spark, str(tmp_path))
    assert len(calls) - few < few + 150, "calls to the JVM do not grow with the number of files"
    rows = [(r.filename, r.size_bytes, bytes(r.data)) for r in files.where("file_id is null or file_id < 100").collect()]
    assert sorted(rows) == sorted([(n, 3, b"abc") for n in names] + [(n, 0, b"") for n in names])
    assert files.count() == 308


def test_import_round_trip(spark):
    doc = {"id": 1, "conversation_id": "imp-1", "messages": [
        {"id": 10, "timestamp": "2025-05-28T20:25:25.086809Z", "sender": "end_user", "content": "hi",
         "attachments": [{"id": 5, "filename": "a.pdf"}], "action_logs": None},
        {"id": 11, "timestamp": "2025-05-28T20:26:00Z", "sender": "system", "content": "note"}],
        "feedbacks": [{"id": 3, "sentiment": "positive"}]}
    page = {"count": 2, "next": None, "previous": None, "results": [dict(doc, conversation_id="imp-2"), dict(doc, conversation_id="imp-3", messages=[])]}
    bad_page = {"count": 1, "results": [dict(doc, conversation_id=" ")]}
    exports = spark.createDataFrame([
        (1, None, "a", json.dumps(doc)), (2, None, "a", json.dumps(page)), (3, None, "a", json.dumps(doc)[:50]),
        (4, None, "a", json.dumps(bad_page)),
    ], "export_id bigint, exported_at timestamp, agent_id string, body string")
    t = import_tables(exports)
    msgs = sorted((r.export_id, r.conversation_id, r.message_index, r.attachment_count, r.action_count) for r in t["messages"].collect())
    assert msgs == [(1, "imp-1", 0, 1, 0), (1, "imp-1", 1, 0, 0), (2, "imp-2", 0, 1, 0), (2, "imp-2", 1, 0, 0)]
    assert sorted(r.conversation_id for r in t["conversations"].collect()) == ["imp-1", "imp-2", "imp-3"]
    assert sorted(r.export_id for r in t["quarantine"].collect()) == [3, 4]
    assert t["feedback"].count() == 3


def split_log(spark, data_root, tmp_path, parts=4):
    """The odd event log cut into several files, arrival order kept."""
    log = spark.read.parquet(f"{data_root}/odd/event_log.parquet")
    folder = tmp_path / "in"
    bounds = log.select(F.percentile_approx("received_at", [i / parts for i in range(1, parts)]).alias("b")).first().b
    edges = [None, *bounds, None]
    for i in range(parts):
        part = log
        if edges[i] is not None:
            part = part.filter(F.col("received_at") > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col("received_at") <= edges[i + 1])
        part.coalesce(1).write.parquet(str(folder / f"tmp{i}"))
        src = next((folder / f"tmp{i}").glob("*.parquet"))
        src.rename(folder / f"event_log_{i}.parquet")
    return log, folder


def test_stream_ingest_equals_batch_across_batches_and_restart(spark, data_root, tmp_path):
    log, folder = split_log(spark, data_root, tmp_path)
    work = str(tmp_path / "work")
    files = sorted(folder.glob("event_log_*.parquet"))
    hidden = files[-1].rename(folder / "later.bin")  # not yet arrived
    def stream():
        return streams.table_stream(spark, str(folder), "event_log", max_files=1)

    streams.stream_ingest(spark, stream(), work, streams.write_ingest_tables)
    hidden.rename(files[-1])  # arrives; the query restarts from its checkpoint
    streams.stream_ingest(spark, stream(), work, streams.write_ingest_tables)
    got = sorted(tuple(r) for r in streams.latest_version(spark, work, "events").collect())
    want = sorted(tuple(r) for r in ig.ingest_summary(ig.validate_events(log)).collect())
    assert got == want


def test_dedupe_stream_keeps_one_copy(spark, data_root, tmp_path):
    log, folder = split_log(spark, data_root, tmp_path, parts=3)
    out = streams.dedupe_events(spark, str(folder), max_files=1)
    assert out.count() == log.select("event_id").distinct().count() == out.select("event_id").distinct().count()
