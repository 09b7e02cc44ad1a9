"""Import of nested conversation documents exported by another system.

A body is one conversation object or a page ``{count, next, previous, results}``.
Bodies are parsed once into VARIANT and flattened level by level with
``posexplode``; a body that does not parse, or with a conversation lacking an id, is
quarantined whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsonx
from ..functions.text import is_blank
from ..functions.times import parse_iso_utc


def _get(v: Column, path: str, t: str) -> Column:
    return F.try_variant_get(v, path, t)


def _len(v: Column, path: str) -> Column:
    return F.coalesce(F.size(_get(v, path, "array<variant>")), F.lit(0)).cast("int")


def parse_exports(exports: DataFrame) -> DataFrame:
    """One row per export with its conversation objects and ``valid``."""
    v = jsonx.parse(F.col("body"))
    is_page = F.coalesce(F.schema_of_variant(F.try_variant_get(v, "$.results", "variant")).startswith("ARRAY"), F.lit(False))
    convs = F.when(is_page, _get(v, "$.results", "array<variant>")).when(jsonx.is_object(v), F.array(v))
    valid = convs.isNotNull() & F.forall(
        convs, lambda c: jsonx.is_object(c) & ~is_blank(jsonx.string_field(c, "conversation_id"))
    )
    return exports.select("export_id", "exported_at", "agent_id", convs.alias("_convs"), F.coalesce(valid, F.lit(False)).alias("valid"))


def quarantined_exports(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("valid")).select("export_id", F.lit("unparsable_body").alias("reject_reason"))


def imported_conversations(parsed: DataFrame) -> DataFrame:
    """One row per imported conversation object."""
    c = parsed.filter(F.col("valid")).select("export_id", "exported_at", "agent_id", F.posexplode("_convs").alias("place", "c"))
    cv = F.col("c")
    return c.select(
        "export_id", "exported_at", "place", "agent_id",
        _get(cv, "$.id", "bigint").alias("id"),
        jsonx.string_field(cv, "conversation_id").alias("conversation_id"),
        *[jsonx.string_field(cv, a).alias(a) for a in ("name", "customer_id", "customer_ip_address", "device", "source", "language", "environment")],
        *[jsonx.bool_field(cv, a).alias(a) for a in ("is_used", "is_marked", "is_deleted")],
        *[parse_iso_utc(jsonx.string_field(cv, a)).alias(a) for a in ("started_at", "ended_at", "deleted_at")],
        jsonx.json_field(cv, "metadata").alias("metadata"),
        _get(cv, "$.geo_location", "struct<ip_address:string,city:string,country:string,timezone_name:string>").alias("geo_location"),
        _get(cv, "$.messages", "array<variant>").alias("_messages"),
        _get(cv, "$.feedbacks", "array<variant>").alias("_feedbacks"),
    )


def imported_messages(convs: DataFrame) -> DataFrame:
    """One row per message of each imported conversation, with its child arrays kept."""
    m = convs.select("export_id", "agent_id", "conversation_id", F.posexplode("_messages").alias("message_index", "m"))
    mv = F.col("m")
    return m.select(
        "export_id", "agent_id", "conversation_id", F.col("message_index").cast("int"),
        _get(mv, "$.id", "bigint").alias("message_id"),
        parse_iso_utc(jsonx.string_field(mv, "timestamp")).alias("ts"),
        jsonx.string_field(mv, "sender").alias("sender"),
        jsonx.string_field(mv, "content").alias("content"),
        _len(mv, "$.attachments").alias("attachment_count"),
        _len(mv, "$.action_logs").alias("action_count"),
        jsonx.json_field(mv, "metadata").alias("metadata"),
        _get(mv, "$.attachments", "array<variant>").alias("_attachments"),
        _get(mv, "$.action_logs", "array<variant>").alias("_actions"),
        _get(mv, "$.button", "struct<button_event:string,label:string,value:string>").alias("button"),
    )


def imported_attachments(messages: DataFrame) -> DataFrame:
    a = messages.select("export_id", "agent_id", "conversation_id", "message_index", "message_id", F.posexplode("_attachments").alias("position", "a"))
    av = F.col("a")
    return a.select(
        "export_id", "agent_id", "conversation_id", "message_index", "message_id", "position",
        _get(av, "$.id", "bigint").alias("attachment_id"),
        jsonx.string_field(av, "filename").alias("filename"), jsonx.string_field(av, "mime_type").alias("mime_type"),
        jsonx.string_field(av, "type").alias("category"), _get(av, "$.size_bytes", "bigint").alias("size_bytes"),
        jsonx.string_field(av, "file_url").alias("file_url"),
    )


def imported_actions(messages: DataFrame) -> DataFrame:
    a = messages.select("export_id", "agent_id", "conversation_id", "message_index", "message_id", "ts", F.posexplode("_actions").alias("position", "a"))
    av = F.col("a")
    return a.select(
        "export_id", "agent_id", "conversation_id", "message_index", "message_id", "ts", "position",
        jsonx.string_field(av, "action_name").alias("action_name"), jsonx.int_field(av, "duration_ms").alias("duration_ms"),
        F.coalesce(jsonx.string_field(av, "error_message"), jsonx.string_field(av, "error_msg")).alias("error_message"),
    )


def imported_feedback(convs: DataFrame) -> DataFrame:
    f = convs.select("export_id", "agent_id", "conversation_id", F.explode("_feedbacks").alias("f"))
    fv = F.col("f")
    return f.select(
        "export_id", "agent_id", "conversation_id", _get(fv, "$.id", "bigint").alias("feedback_id"),
        jsonx.string_field(fv, "sentiment").alias("sentiment"), jsonx.string_field(fv, "source").alias("source"),
        jsonx.string_field(fv, "comment").alias("comment"), jsonx.json_field(fv, "metadata").alias("metadata"),
        parse_iso_utc(jsonx.string_field(fv, "created_at")).alias("created_at"),
    )


MESSAGE_COLUMNS = [
    "export_id", "agent_id", "conversation_id", "message_index", "message_id", "ts", "sender", "content",
    "attachment_count", "action_count",
]


def import_tables(exports: DataFrame) -> dict[str, DataFrame]:
    """The flat tables of an import, by name, plus the quarantine."""
    parsed = parse_exports(exports)
    convs = imported_conversations(parsed)
    msgs = imported_messages(convs)
    return {
        "conversations": convs.drop("_messages", "_feedbacks"),
        "messages": msgs.drop("_attachments", "_actions"),
        "attachments": imported_attachments(msgs),
        "action_logs": imported_actions(msgs),
        "feedback": imported_feedback(convs),
        "quarantine": quarantined_exports(parsed),
    }
