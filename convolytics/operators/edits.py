"""Bulk edits of the conversation table: rename, mark, soft delete, partial update, metadata merge.

Edits apply per conversation in order ``(ts, edit_id)``.  Rather than replaying them
one by one, each column's final value is found with an aggregate per key:

* a set-field edit: the last non-null value wins (``max_by`` over the edit order);
* ``update`` replaces metadata whole, and ``merge_metadata`` edits after the last
  replacement add their keys on top (later keys win), so the result is the base
  object overlaid with, per top-level key, the latest merged value;
* ``delete`` sets the flag, and ``deleted_at`` keeps the first delete time unless the
  row was already deleted.

All aggregates are per key, so the work is balanced however edits are spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsonx
from ..functions.text import is_blank, py_strip
from .ingest import KEY, agent_key
from .store import STORE_COLUMNS

OPS = ["rename", "mark", "delete", "update", "merge_metadata"]
MAX_NAME = 255
UPDATE_FIELDS = ["name", "is_marked", "customer_id", "device", "language", "metadata"]
def _order() -> Column:
    return F.struct(F.col("ts"), F.col("edit_id"))


def resolve_targets(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Add ``found``, ``id`` and the resolved key to requests of ``(agent_id, conversation_id)``.

    An id of only ASCII digits names the row with that server id, whatever the agent;
    any other non-blank text names the row with the same agent and exact id.
    """
    digits = F.coalesce(F.col("conversation_id").rlike(r"^[0-9]+\z"), F.lit(False))
    req = requests.withColumn("_agent", agent_key(F.col("agent_id"))).withColumn(
        "_by_id", F.when(digits, F.col("conversation_id").try_cast("bigint"))
    ).withColumn("_by_key", F.when(~digits & ~is_blank(F.col("conversation_id")), F.col("conversation_id")))
    by_id = store.select(
        F.col("id").alias("_by_id"), F.col("agent_id").alias("_ia"), F.col("conversation_id").alias("_ic"), F.col("id").alias("_iid")
    )
    by_key = store.select(
        F.col("agent_id").alias("_agent"), F.col("conversation_id").alias("_by_key"),
        F.col("id").alias("_kid"),
    )
    r = req.join(by_id, "_by_id", "left").join(by_key, ["_agent", "_by_key"], "left")
    found_id = F.col("_iid").isNotNull()
    found_key = F.col("_kid").isNotNull()
    return (
        r.withColumn("found", found_id | found_key)
        .withColumn("resolved_id", F.when(found_id, F.col("_iid")).otherwise(F.col("_kid")))
        .withColumn("resolved_agent_id", F.when(found_id, F.col("_ia")).when(found_key, F.col("_agent")))
        .withColumn("resolved_conversation_id", F.when(found_id, F.col("_ic")).when(found_key, F.col("_by_key")))
        .drop("_agent", "_by_id", "_by_key", "_ia", "_ic", "_iid", "_kid")
    )


def resolve_ids(edits: DataFrame, store: DataFrame) -> DataFrame:
    """Resolve the distinct requested ids of an edit table; unknown ones have ``found`` false."""
    pairs = edits.select(agent_key(F.col("agent_id")).alias("agent_id"), "conversation_id").distinct()
    return resolve_targets(pairs, store).select(
        "agent_id", "conversation_id", "found", F.col("resolved_id").alias("id"),
        "resolved_agent_id", "resolved_conversation_id",
    )


def _reject_reason() -> Column:
    op = F.col("op")
    name = F.col("name")
    bad_name = (
        ((op == "rename") & is_blank(name))
        | ((op == "update") & name.isNotNull() & is_blank(name))
        | F.coalesce(F.char_length(name) > MAX_NAME, F.lit(False))
    )
    bad_meta = F.col("metadata").isNotNull() & ~jsonx.is_object(jsonx.parse(F.col("metadata")))
    any_update_field = F.col("name").isNotNull()
    for c in UPDATE_FIELDS[1:]:
        any_update_field = any_update_field | F.col(c).isNotNull()
    no_fields = (
        ((op == "mark") & F.col("is_marked").isNull())
        | ((op == "update") & ~any_update_field)
        | ((op == "merge_metadata") & F.col("metadata").isNull())
    )
    return (
        F.when(is_blank(F.col("conversation_id")), F.lit("missing_conversation_id"))
        .when(~F.col("found"), F.lit("unknown_conversation"))
        .when(~F.coalesce(op.isin(*OPS), F.lit(False)), F.lit("invalid_op"))
        .when(F.coalesce(bad_name, F.lit(False)), F.lit("invalid_name"))
        .when(F.coalesce(bad_meta, F.lit(False)), F.lit("invalid_metadata"))
        .when(F.coalesce(no_fields, F.lit(False)), F.lit("no_fields"))
    )


def check_edits(edits: DataFrame, store: DataFrame) -> DataFrame:
    """Every edit with its resolved target and ``reject_reason`` (null when valid)."""
    return resolve_targets(edits, store).withColumn("reject_reason", _reject_reason())


def _last(value: Column, applies: Column) -> Column:
    return F.max_by(value, F.when(applies & value.isNotNull(), _order()))


def apply_edits(store: DataFrame, checked: DataFrame) -> DataFrame:
    """The conversation table with every valid edit applied; rows without edits are unchanged."""
    ok = checked.filter(F.col("reject_reason").isNull()).select(
        F.col("resolved_agent_id").alias("agent_id"), F.col("resolved_conversation_id").alias("conversation_id"),
        "edit_id", "ts", "op", "name", "is_marked", "customer_id", "device", "language", "metadata",
    )
    op = F.col("op")
    upd = op == "update"
    folded = ok.groupBy(*KEY).agg(
        _last(py_strip(F.col("name")), op.isin("rename", "update")).alias("e_name"),
        _last(F.col("is_marked"), op.isin("mark", "update")).alias("e_is_marked"),
        _last(F.col("customer_id"), upd).alias("e_customer_id"),
        _last(F.col("device"), upd).alias("e_device"),
        _last(F.col("language"), upd).alias("e_language"),
        _last(F.struct(F.col("metadata").alias("m"), _order().alias("o")), upd & F.col("metadata").isNotNull()).alias("e_replace"),
        F.bool_or(op == "merge_metadata").alias("e_merges"),
        F.bool_or(op == "delete").alias("e_deleted"),
        F.min(F.when(op == "delete", F.col("ts"))).alias("e_deleted_at"),
    )
    replaced_at = folded.select(*KEY, F.col("e_replace.o").alias("_ro"))
    merges = (
        ok.filter(op == "merge_metadata")
        .join(replaced_at, KEY, "left")
        .filter(F.col("_ro").isNull() | (_order() > F.col("_ro")))
        .select(*KEY, _order().alias("_o"), F.explode(F.from_json(F.col("metadata"), "map<string,variant>")).alias("k", "v"))
        .groupBy(*KEY, "k")
        .agg(F.max_by("v", "_o").alias("v"))
        .groupBy(*KEY)
        .agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("e_merged"))
    )
    j = store.join(folded, KEY, "left").join(merges, KEY, "left")
    base_text = F.coalesce(F.col("e_replace.m"), F.col("metadata"))
    base = F.coalesce(F.from_json(F.when(jsonx.is_object(jsonx.parse(base_text)), base_text), "map<string,variant>"), F.create_map().cast("map<string,variant>"))
    merged = F.map_concat(F.map_filter(base, lambda k, _: ~F.array_contains(F.map_keys(F.col("e_merged")), k)), F.col("e_merged"))
    metadata = F.when(F.col("e_merged").isNotNull(), F.to_json(merged)).otherwise(
        F.coalesce(base_text, F.when(F.col("e_merges"), "{}"))
    )
    edited = {
        "name": F.coalesce(F.col("e_name"), F.col("name")),
        "is_marked": F.coalesce(F.col("e_is_marked"), F.col("is_marked")),
        "customer_id": F.coalesce(F.col("e_customer_id"), F.col("customer_id")),
        "device": F.coalesce(F.col("e_device"), F.col("device")),
        "language": F.coalesce(F.col("e_language"), F.col("language")),
        "metadata": metadata,
        "is_deleted": F.col("is_deleted") | F.coalesce(F.col("e_deleted"), F.lit(False)),
        "deleted_at": F.when(F.col("is_deleted"), F.col("deleted_at")).otherwise(F.coalesce(F.col("e_deleted_at"), F.col("deleted_at"))),
    }
    return j.select(*[edited[c].alias(c) if c in edited else F.col(c) for c in STORE_COLUMNS])


def rejected_edits(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reject_reason").isNotNull()).select("edit_id", "reject_reason")
