"""History from another system, added to the tracked tables so that search and metrics cover it too.

Imported messages, tool calls and clicks become accepted events like those of the log.  Each
gets a negative id that follows from its place in its conversation, so importing the same
documents again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsonx
from ..functions.text import is_blank
from ..functions.times import parse_iso_utc
from ..sources import exports as ex
from .ingest import DEFAULT_ENVIRONMENT, KEY
from .store import STORE_COLUMNS, dense_ids

_SENT_BY = {"end_user": "question", "agent": "answer"}


def latest_documents(conversation_exports: DataFrame) -> DataFrame:
    """The latest exported document of every conversation."""
    documents = ex.imported_conversations(ex.parse_exports(conversation_exports))
    version = ["exported_at", "export_id", "place"]
    newest = documents.groupBy(*KEY).agg(F.max(F.struct(*version)).alias("v")).select(*KEY, "v.*")
    return documents.join(newest, [*KEY, *version], "left_semi")


def merge_documents(stored: DataFrame, documents: DataFrame) -> DataFrame:
    """The conversation table with a row for every imported conversation that it lacks.

    Stored rows stay as they are.  A document without a time span gets that of its messages.
    """
    times = F.transform("_messages", lambda m: parse_iso_utc(jsonx.string_field(m, "timestamp")))
    new = documents.join(stored, KEY, "left_anti").select(
        *[c for c in STORE_COLUMNS if c in documents.columns and c != "id"], F.lit(False).alias("was_initialized"), times.alias("_times")
    )
    new = new.withColumns({
        "started_at": F.coalesce("started_at", F.array_min("_times")), "ended_at": F.coalesce("ended_at", F.array_max("_times"))
    }).fillna({"environment": DEFAULT_ENVIRONMENT, "is_used": True, "is_marked": False, "is_deleted": False}).drop("_times")
    start = (stored.agg(F.max("id")).first()[0] or 0) + 1
    return stored.select(*STORE_COLUMNS).unionByName(dense_ids(new, KEY, start)).select(*STORE_COLUMNS)


def _event_id(kind: str, *place: str) -> Column:
    return F.xxhash64(F.lit(kind), *KEY, *place).bitwiseOR(F.lit(-(2**63)))


def history_events(documents: DataFrame) -> DataFrame:
    """Messages, tool calls and clicks of imported documents as checked events.

    Calls and clicks of a message come right before it.  A message without time, text or a
    known sender is kept with a ``reject_reason``.
    """
    found = ex.imported_messages(documents)
    kind = F.coalesce(*[F.when(F.col("sender") == s, F.lit(t)) for s, t in _SENT_BY.items()])
    reason = (
        F.when(F.col("ts").isNull(), F.lit("missing_time")).when(F.col("type").isNull(), F.lit("unknown_type"))
        .when(is_blank(F.col("content")), F.lit("invalid_content"))
    )
    said = found.select(
        _event_id("message", "message_index").alias("event_id"), *KEY, "ts", (2 * F.col("message_index") + 1).alias("seq"), kind.alias("type"), "content", "metadata"
    ).withColumn("reject_reason", reason)
    late = F.when(F.col("ts").isNull(), F.lit("missing_time"))
    calls = ex.imported_actions(found).select(
        _event_id("action", "message_index", "position").alias("event_id"), *KEY, "ts", (2 * F.col("message_index")).alias("seq"),
        F.lit("action").alias("type"), "action_name", "duration_ms", "error_message",
        F.coalesce(late, F.when(is_blank(F.col("action_name")), F.lit("invalid_action"))).alias("reject_reason"),
    )
    clicked = found.filter(F.col("button").isNotNull()).select(*KEY, "message_index", "ts", "button.*")
    faulty = is_blank(F.col("button_event")) | is_blank(F.col("label")) | is_blank(F.col("value"))
    clicks = clicked.select(
        _event_id("button", "message_index").alias("event_id"), *KEY, "ts", (2 * F.col("message_index")).alias("seq"), F.lit("button").alias("type"),
        "button_event", "label", "value", F.coalesce(late, F.when(faulty, F.lit("invalid_button"))).alias("reject_reason"),
    )
    return said.unionByName(calls, allowMissingColumns=True).unionByName(clicks, allowMissingColumns=True)


def history_files(documents: DataFrame) -> DataFrame:
    """Files of imported messages, with the event they came with and the address they are kept at."""
    files = ex.imported_attachments(ex.imported_messages(documents))
    return files.select(
        _event_id("file", "message_index", "position").alias("file_id"), _event_id("message", "message_index").alias("event_id"), "position",
        "filename", "mime_type", "size_bytes", "file_url",
    )


def history_feedback(documents: DataFrame) -> DataFrame:
    """Feedback of imported conversations, to be checked like any other."""
    given = ex.imported_feedback(documents)
    return given.select(_event_id("feedback", "feedback_id", "created_at", "comment").alias("feedback_id"), "created_at", *KEY, "sentiment", "source", "comment", "metadata")


def add_rows(tracked: DataFrame, imported: DataFrame, key: str) -> DataFrame:
    """Tracked rows and those imported ones whose ``key`` is not among them yet."""
    known = tracked.select(key).filter(F.col(key) < 0)
    new = imported.select([c for c in imported.columns if c in tracked.columns]).join(known, key, "left_anti")
    return tracked.unionByName(new, allowMissingColumns=True)
