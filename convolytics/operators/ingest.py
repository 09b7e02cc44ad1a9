"""Event-log ingest: from raw event envelopes to validated, ordered events.

Pipeline (one shuffle of the wide rows, the rest on narrow columns):

1. ``dedupe``: retried flushes repeat an envelope with the same ``event_id``; keep one.
2. ``parse``: read the JSON payload once into typed columns (VARIANT based), and drop
   those that the job does not need.
3. ``fill``: an envelope without a conversation id belongs to the conversation its
   producer last opened; an as-of lookup per producer, bucketed in time so one busy
   producer does not land in one task, over only the rows that need it.
4. ``validate``: one ``when`` chain gives the first reject reason.
5. ``position`` and ``environment``: per-conversation index of accepted events and the
   environment of the conversation's first accepted conversation event.

The result keeps every event, accepted or not, so rejected rows can be quarantined
with their reason and counts always add up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsonx
from ..functions.text import is_blank
from ..functions.times import parse_iso_utc, utc_date
from .ordered import fill_forward, row_index

Save = Callable[[DataFrame, str], DataFrame]

EVENT_TYPES = ["conversation", "question", "answer", "full", "attachments", "action", "button"]
MESSAGE_TYPES = ["question", "answer", "full"]
KEY = ["agent_id", "conversation_id"]
ORDER = ["ts", "seq", "event_id"]
DEFAULT_AGENT = "default"
DEFAULT_ENVIRONMENT = "development"
TOKEN_ACTION = "token_usage"

# Reject reasons, in the order they are checked.
REJECT_REASONS = [
    "bad_json",
    "unknown_type",
    "missing_conversation_id",
    "invalid_content",
    "invalid_action",
    "invalid_button",
]

# Columns that hold what people and tools wrote; most metrics need none of them.
TEXT_COLUMNS = ["content", "question", "answer", "response", "tools_used"]

# Conversation attributes sent with get-or-create events.
CONVERSATION_ATTRS = ["name", "customer_id", "customer_ip_address", "device", "source", "language"]


def agent_key(c: Column) -> Column:
    """Agent id with null meaning the default agent."""
    return F.coalesce(c, F.lit(DEFAULT_AGENT))


def dedupe(event_log: DataFrame) -> DataFrame:
    """One row per ``event_id``: the first-received copy.

    Retried sends repeat an envelope with a later ``received_at``; the earliest copy
    is the original, so it wins even if a retry lost a field.  ``min_by`` aggregates
    partially on the map side, so copies are collapsed before the shuffle.
    """
    cols = [c for c in event_log.columns if c != "event_id"]
    first = F.min_by(F.struct(*cols), F.col("received_at"))
    return event_log.groupBy("event_id").agg(first.alias("_e")).select("event_id", *[F.col("_e")[c].alias(c) for c in cols])


def parse(events: DataFrame) -> DataFrame:
    """Add typed payload columns read from the JSON ``data`` text."""
    v = jsonx.parse(F.col("data"))
    t = F.col("type")
    return events.select(
        "event_id", "producer_id", "flush_id", "seq", "type", "ts", "agent_id", "conversation_id",
        jsonx.is_object(v).alias("is_object"),
        # messages
        jsonx.field_type(v, "content").alias("_content_type"),
        jsonx.text_field(v, "content").alias("content"),
        jsonx.text_field(v, "question").alias("question"),
        jsonx.text_field(v, "answer").alias("answer"),
        jsonx.json_field(v, "metadata").alias("metadata"),
        jsonx.text_field(v, "sender").alias("payload_sender"),
        # actions
        jsonx.text_field(v, "action_name").alias("action_name"),
        jsonx.text_field(v, "started_at").alias("started_at_text"),
        jsonx.text_field(v, "ended_at").alias("ended_at_text"),
        jsonx.int_field(v, "duration_ms").alias("duration_ms"),
        jsonx.json_field(v, "tools_used").alias("tools_used"),
        jsonx.text_field(v, "response").alias("response"),
        jsonx.string_field(v, "error_msg").alias("error_msg"),
        jsonx.string_field(v, "error_message").alias("error_message"),
        # buttons
        jsonx.text_field(v, "button_event").alias("button_event"),
        jsonx.text_field(v, "label").alias("label"),
        jsonx.text_field(v, "value").alias("value"),
        # conversations
        *[jsonx.text_field(v, a).alias(a) for a in CONVERSATION_ATTRS],
        jsonx.text_field(v, "environment").alias("conv_environment"),
        jsonx.bool_field(v, "is_used").alias("is_used"),
        F.when(t == "conversation", jsonx.string_field(jsonx.field(v, "metadata"), "user_agent")).alias("user_agent"),
    )


def _as_is(df: DataFrame, name: str) -> DataFrame:
    return df


def fill_conversation_ids(events: DataFrame, save: Save = _as_is) -> DataFrame:
    """Fill null conversation ids from the producer's latest conversation event at or before each event.

    Only the events that need a fill, plus narrow marker rows of the conversation
    events, go through the ordered per-producer lookup; every other event passes
    straight through without a shuffle.
    """
    needs = F.col("conversation_id").isNull()
    markers = events.filter((F.col("type") == "conversation") & ~needs).select(
        "producer_id", *ORDER, F.col("conversation_id").alias("_open"), F.lit(False).alias("_query")
    )
    queries = events.filter(needs).withColumn("_open", F.lit(None).cast("string")).withColumn("_query", F.lit(True))
    lookup = queries.unionByName(markers, allowMissingColumns=True)
    filled = fill_forward(lookup, ["producer_id"], ORDER, F.col("_open"), "_open_conversation")
    filled = filled.filter(F.col("_query")).withColumn("conversation_id", F.col("_open_conversation")).select(*events.columns)
    filled = save(filled, "filled")
    return events.filter(~needs).unionByName(filled).withColumn("agent_id", agent_key(F.col("agent_id")))


def payload_fault() -> Column:
    """First failing check of an event's type and payload, whatever conversation it belongs to."""
    t = F.col("type")
    bad_content = (
        (t.isin("question", "answer") & ((F.col("_content_type") != "STRING") | is_blank(F.col("content"))))
        | ((t == "full") & (is_blank(F.col("question")) | is_blank(F.col("answer"))))
    )
    bad_action = (t == "action") & is_blank(F.col("action_name"))
    bad_button = (t == "button") & (
        is_blank(F.col("button_event")) | is_blank(F.col("label")) | is_blank(F.col("value"))
    )
    return (
        F.when(~F.col("is_object"), F.lit("bad_json"))
        .when(~t.isin(*EVENT_TYPES) | t.isNull(), F.lit("unknown_type"))
        .when(F.coalesce(bad_content, F.lit(True)), F.lit("invalid_content"))
        .when(bad_action, F.lit("invalid_action"))
        .when(bad_button, F.lit("invalid_button"))
    )


def reject_reason(fault: Column) -> Column:
    """First failing check of an event, or null when it is accepted.

    A missing conversation comes after an unreadable payload or type, and before all else.
    """
    missing = is_blank(F.col("conversation_id")) & ~F.coalesce(fault.isin("bad_json", "unknown_type"), F.lit(False))
    return F.when(missing, F.lit("missing_conversation_id")).otherwise(fault)


def check_events(event_log: DataFrame, texts: bool = True, save: Save = _as_is) -> DataFrame:
    """Deduplicate, parse, fill and validate: one row per distinct event with ``reject_reason``.

    This is all most analytics need; ``index_events`` adds positions and environments.
    Without ``texts``, the columns of ``TEXT_COLUMNS`` are left out.
    ``save(df, name)`` may write the distinct events, and those whose conversation was filled
    in, so that the steps after them do not repeat this work.
    """
    return assign_events(save(distinct_events(event_log, texts), "events"), save)


def distinct_events(event_log: DataFrame, texts: bool = True) -> DataFrame:
    """One row per event with its payload columns and ``_fault``, before conversations are filled in."""
    events = parse(dedupe(event_log)).withColumn("_fault", payload_fault())
    return events.drop("_content_type", *([] if texts else TEXT_COLUMNS))


def assign_events(distinct: DataFrame, save: Save = _as_is) -> DataFrame:
    """Fill in missing conversations of distinct events and give each its ``reject_reason``."""
    events = fill_conversation_ids(distinct, save)
    return events.withColumn("reject_reason", reject_reason(F.col("_fault"))).drop("_fault")


def environments(checked: DataFrame) -> DataFrame:
    """``environment`` of each key's first accepted conversation event, null where that names none."""
    opened = accepted(checked).filter(F.col("type") == "conversation")
    first = F.min_by(F.struct(F.col("conv_environment").alias("environment")), F.struct(*ORDER))
    return opened.groupBy(*KEY).agg(first.alias("_first")).select(*KEY, "_first.environment")


def index_events(checked: DataFrame, environment: str | None = None) -> DataFrame:
    """Add ``position`` (zero-based, per key, accepted events only) and ``environment``
    (of the key's first accepted conversation event, else ``development``).

    A given ``environment`` wins over what any conversation names.
    """
    accepted_ev = checked.filter(F.col("reject_reason").isNull())
    rejected = checked.filter(F.col("reject_reason").isNotNull())
    accepted_ev = row_index(accepted_ev, KEY, ORDER, "position")
    if environment is not None:
        accepted_ev = accepted_ev.withColumn("environment", F.lit(environment))
    else:
        accepted_ev = accepted_ev.join(environments(checked), KEY, "left").fillna(DEFAULT_ENVIRONMENT, "environment")
    rejected = rejected.withColumn("position", F.lit(None).cast("long")).withColumn(
        "environment", F.lit(None).cast("string")
    )
    return accepted_ev.unionByName(rejected)


def validate_events(event_log: DataFrame) -> DataFrame:
    """The full ingest of a raw event log: ``check_events`` then ``index_events``."""
    return index_events(check_events(event_log))


def accepted(validated: DataFrame) -> DataFrame:
    """Accepted events only."""
    return validated.filter(F.col("reject_reason").isNull())


def ingest_summary(validated: DataFrame) -> DataFrame:
    """The per-event outcome of ingest: key after filling, position, environment and reason."""
    return validated.select(
        "event_id", "agent_id", "conversation_id", "type", "ts", "position", "environment", "reject_reason"
    )


def _indexed(df: DataFrame) -> list[Column]:
    """``position`` and ``environment`` when the events were indexed, else nulls."""
    cols = []
    for c, t in (("position", "long"), ("environment", "string")):
        cols.append(F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c))
    return cols


def _metadata_or_empty() -> Column:
    return F.coalesce(F.col("metadata"), F.lit("{}"))


def messages(validated: DataFrame) -> DataFrame:
    """Accepted messages: a question is sent by ``end_user``, an answer by ``agent``, a full
    exchange gives both, in that order (``part`` 0 and 1)."""
    ev = accepted(validated).filter(F.col("type").isin(*MESSAGE_TYPES))
    t = F.col("type")
    parts = F.when(t == "question", F.array(F.struct(F.lit(0).alias("part"), F.lit("end_user").alias("sender"), F.col("content").alias("content")))).when(
        t == "answer", F.array(F.struct(F.lit(0).alias("part"), F.lit("agent").alias("sender"), F.col("content").alias("content")))
    ).otherwise(
        F.array(
            F.struct(F.lit(0).alias("part"), F.lit("end_user").alias("sender"), F.col("question").alias("content")),
            F.struct(F.lit(1).alias("part"), F.lit("agent").alias("sender"), F.col("answer").alias("content")),
        )
    )
    return ev.select(
        "agent_id", "conversation_id", "event_id", "producer_id", "flush_id", "seq", "ts", *_indexed(ev),
        "type", _metadata_or_empty().alias("metadata"), F.explode(parts).alias("_m"),
    ).select(
        "agent_id", "conversation_id", "event_id", "producer_id", "flush_id", "seq", "ts", *_indexed(ev),
        "type", F.col("_m.part").alias("part"), F.col("_m.sender").alias("sender"),
        F.col("_m.content").alias("content"), "metadata",
    )


def actions(validated: DataFrame) -> DataFrame:
    """Accepted tool calls, with parsed times and the effective duration.

    ``effective_ms`` is ``duration_ms`` when it is an integer, else the span between
    parseable ``started_at`` and ``ended_at`` in milliseconds (fractions kept).
    """
    ev = accepted(validated).filter(F.col("type") == "action")
    started = parse_iso_utc(F.col("started_at_text"))
    ended = parse_iso_utc(F.col("ended_at_text"))
    span = (F.unix_micros(ended) - F.unix_micros(started)) / F.lit(1000.0)
    return ev.select(
        "agent_id", "conversation_id", "event_id", "producer_id", "flush_id", "seq", "ts", *_indexed(ev),
        "action_name", started.alias("started_at"), ended.alias("ended_at"), "duration_ms",
        F.coalesce(F.col("duration_ms").cast("double"), span).alias("effective_ms"),
        "tools_used", "response",
        F.coalesce(F.col("error_msg"), F.col("error_message")).alias("error_message"),
        _metadata_or_empty().alias("metadata"),
    )


def buttons(validated: DataFrame) -> DataFrame:
    """Accepted button clicks."""
    ev = accepted(validated).filter(F.col("type") == "button")
    return ev.select(
        "agent_id", "conversation_id", "event_id", "producer_id", "flush_id", "seq", "ts", *_indexed(ev),
        "button_event", "label", "value", _metadata_or_empty().alias("metadata"),
    )


def conversation_events(validated: DataFrame) -> DataFrame:
    """Accepted get-or-create and impression events with the attributes they carry."""
    ev = accepted(validated).filter(F.col("type") == "conversation")
    return ev.select(
        "agent_id", "conversation_id", "event_id", "producer_id", "flush_id", "seq", "ts", *_indexed(ev),
        *CONVERSATION_ATTRS, "conv_environment", "is_used", "metadata", "user_agent",
    )


def conversations(validated: DataFrame) -> DataFrame:
    """One row per conversation of indexed events: time span, size, and the attributes of its first conversation event."""
    attrs = F.struct(*CONVERSATION_ATTRS, "metadata")
    first = F.when(F.col("type") == "conversation", F.struct(*ORDER))
    return accepted(validated).groupBy(*KEY, "environment").agg(
        F.min("ts").alias("ts"), F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("events"), F.min_by(attrs, first).alias("_a")
    ).select(*KEY, "environment", "ts", "ended_at", "events", "_a.*")


def rehearsal_report(validated: DataFrame) -> DataFrame:
    """Per agent and reject reason: events, conversations, and those that their own setting puts in production."""
    named = F.min_by(F.struct(F.col("conv_environment").alias("e")), F.when(F.col("type") == "conversation", F.struct(*ORDER)))
    per_key = validated.groupBy(*KEY, "reject_reason").agg(F.count(F.lit(1)).alias("n"), named.alias("named"))
    production = F.col("reject_reason").isNull() & (F.col("named.e") == "production")
    return per_key.groupBy("agent_id", "reject_reason").agg(
        F.sum("n").alias("events"), F.count("conversation_id").alias("conversations"),
        F.count_if(F.coalesce(production, F.lit(False))).alias("relabelled"),
    )


def attachment_events(validated: DataFrame) -> DataFrame:
    """Accepted standalone attachment events; the sender defaults to ``end_user``."""
    ev = accepted(validated).filter(F.col("type") == "attachments")
    return ev.select(
        "agent_id", "conversation_id", "event_id", "producer_id", "flush_id", "seq", "ts", *_indexed(ev),
        F.coalesce(F.col("payload_sender"), F.lit("end_user")).alias("sender"),
        _metadata_or_empty().alias("metadata"),
    )


def attachments(validated: DataFrame, files: DataFrame) -> DataFrame:
    """Files of accepted events, one row per file.

    A file sent with a message inherits the message's key, id (``message_id``),
    sender and metadata; a standalone attachments event's files default to the
    sender ``end_user``.  The bytes stay in their own column so other queries prune them.
    """
    carriers = accepted(validated).filter(F.col("type").isin("question", "answer", "full", "attachments"))
    t = F.col("type")
    carrier_sender = (
        F.when(t == "question", "end_user").when(t == "answer", "agent")
        .when(t == "attachments", F.coalesce(F.col("payload_sender"), F.lit("end_user")))
    )
    pos, env = _indexed(carriers)
    c = carriers.select(
        "event_id", "agent_id", "conversation_id", "ts", pos.alias("event_position"), env.alias("environment"),
        F.when(t != "attachments", F.col("event_id")).alias("message_id"),
        carrier_sender.alias("_sender"), _metadata_or_empty().alias("metadata"),
    )
    f = files.select("file_id", "event_id", "position", F.col("sender").alias("file_sender"), "mode", "filename",
                     "mime_type", "content_type", "data_b64", "data", "extra")
    return c.join(f, "event_id").select(
        "file_id", "event_id", "message_id", "position", "agent_id", "conversation_id", "ts", "event_position",
        F.coalesce(F.col("_sender"), F.col("file_sender")).alias("sender"), "mode", "filename",
        F.coalesce(F.col("mime_type"), F.col("content_type")).alias("mime_type"), "data_b64", "data", "extra",
        "metadata", "environment",
    )


def quarantine(validated: DataFrame) -> DataFrame:
    """Rejected events with their reason."""
    return validated.filter(F.col("reject_reason").isNotNull()).select(
        "event_id", "producer_id", "flush_id", "seq", "type", "ts", "agent_id", "conversation_id", "reject_reason"
    )


def entity_tables(validated: DataFrame) -> dict[str, DataFrame]:
    """The entity tables ingest writes, by name."""
    return {
        "messages": messages(validated),
        "actions": actions(validated),
        "buttons": buttons(validated),
        "conversation_events": conversation_events(validated),
        "attachment_events": attachment_events(validated),
    }


def write_entity_tables(
    validated: DataFrame, out_dir: str, mode: str = "overwrite", files: DataFrame | None = None
) -> DataFrame:
    """Write the entity tables partitioned by environment and event date, and the quarantine.

    The validated events are written once first and every table is derived from that
    written copy, so the ingest runs once and the lineage is cut.  Returns the copy.
    """
    validated.write.mode(mode).parquet(f"{out_dir}/validated")
    validated = validated.sparkSession.read.parquet(f"{out_dir}/validated")
    tables = entity_tables(validated) | {"conversations": conversations(validated)}
    if files is not None:
        tables["attachments"] = attachments(validated, files)
    for name, df in tables.items():
        (
            df.withColumn("event_date", utc_date(F.col("ts")))
            .write.mode(mode)
            .partitionBy("environment", "event_date")
            .parquet(f"{out_dir}/{name}")
        )
    quarantine(validated).write.mode(mode).parquet(f"{out_dir}/quarantine")
    return validated
