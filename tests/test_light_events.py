"""Jobs that need no message text do not write it."""

from __future__ import annotations

from convolytics.operators.ingest import TEXT_COLUMNS
from convolytics.plans import inputs, metrics


def test_metrics_write_no_message_text(spark, data_root, monkeypatch):
    written, save = [], inputs.saved
    monkeypatch.setattr(inputs, "saved", lambda df, name: written.append(df) or save(df, name))
    metrics.total_conversations(spark, f"{data_root}/odd").collect()
    assert written and not any(set(TEXT_COLUMNS + ["data"]) & set(df.columns) for df in written)


def test_counts_are_the_same_without_texts(spark, data_root):
    light, full = (inputs.Inputs(spark, f"{data_root}/odd", texts=t).events for t in (False, True))
    keys = ["event_id", "conversation_id", "reject_reason", "action_name", "metadata"]
    assert light.select(keys).exceptAll(full.select(keys)).isEmpty() and light.count() == full.count()
