"""The stored conversation table: merging a batch of events into it, and snapshots.

Parquet has no MERGE, so every change produces a new snapshot directory; the old
one stays readable.  New conversations get ids after the largest stored id, numbered
deterministically (by key order within hash buckets) so rerunning a batch gives the
same table without routing every key through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_path
from .ingest import CONVERSATION_ATTRS, DEFAULT_ENVIRONMENT, KEY, ORDER, accepted

STORE_COLUMNS = [
    "id", "agent_id", "conversation_id", "name", "customer_id", "customer_ip_address", "device", "source",
    "language", "environment", "was_initialized", "is_used", "is_marked", "is_deleted", "started_at",
    "ended_at", "deleted_at", "metadata", "geo_location",
]
GEO_TYPE = "struct<ip_address:string,city:string,country:string,timezone_name:string>"
# Fixed, so ids do not depend on any setting; bounds the broadcast offset table.
ID_BUCKETS = 4096


def batch_conversations(validated: DataFrame) -> DataFrame:
    """One row per key of the batch's accepted events, with what the store needs from them."""
    ev = accepted(validated)
    is_conv = F.col("type") == "conversation"
    attrs = F.struct(*[F.col(a).alias(a) for a in CONVERSATION_ATTRS], F.col("conv_environment").alias("environment"), F.col("metadata").alias("metadata"))
    return ev.groupBy(*KEY).agg(
        F.min("ts").alias("b_started_at"),
        F.max("ts").alias("b_ended_at"),
        F.bool_or(is_conv).alias("b_has_conversation"),
        F.bool_or(is_conv & ~F.coalesce(F.col("is_used") == F.lit(False), F.lit(False))).alias("b_used"),
        F.bool_or(is_conv & F.coalesce(F.col("is_used") == F.lit(False), F.lit(False))).alias("b_initialized"),
        F.min_by(attrs, F.when(is_conv, F.struct(*ORDER))).alias("b_first"),
    )


def dense_ids(df: DataFrame, key_cols: list[str], start: int, out: str = "id", buckets: int = ID_BUCKETS) -> DataFrame:
    """Number the rows ``start, start+1, ...`` deterministically by key, without a global sort.

    Keys are hashed into ``buckets``; rows are numbered within a bucket in key order
    and offset by the sizes of the earlier buckets, a table of at most ``buckets``
    rows that is broadcast.  The same keys always get the same ids.
    """
    b = F.pmod(F.xxhash64(*key_cols), F.lit(buckets))
    df = df.withColumn("_idb", b)
    w = Window.partitionBy("_idb").orderBy(*key_cols)
    df = df.withColumn("_rn", F.row_number().over(w))
    sizes = df.groupBy("_idb").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_idb", F.coalesce(F.sum("_n").over(Window.orderBy("_idb").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    return (
        df.join(F.broadcast(offsets), "_idb")
        .withColumn(out, (F.lit(start) + F.col("_off") + F.col("_rn") - 1).cast("long"))
        .drop("_idb", "_rn", "_off")
    )


def merge_store(stored: DataFrame, validated: DataFrame, assign_ids: bool = True) -> DataFrame:
    """Merge the batch's conversations into the stored table; the first write wins.

    Stored keys keep their attributes; only usage flags widen and the time span grows.
    New keys take their attributes from their first accepted conversation event.
    With ``assign_ids`` false, new rows get a null id (cheaper, for analytics).
    """
    stored = stored.select(*STORE_COLUMNS).withColumn("_stored", F.lit(True))
    batch = batch_conversations(validated)
    j = stored.join(batch, KEY, "full_outer")
    is_new = F.col("_stored").isNull()
    first = F.col("b_first")
    b_used = F.coalesce(F.col("b_used"), F.lit(False))
    b_init = F.coalesce(F.col("b_initialized"), F.lit(False))
    out = j.select(
        F.col("id"),
        *KEY,
        *[F.when(is_new, first[a]).otherwise(F.col(a)).alias(a) for a in CONVERSATION_ATTRS],
        F.when(is_new, F.coalesce(first["environment"], F.lit(DEFAULT_ENVIRONMENT))).otherwise(F.col("environment")).alias("environment"),
        F.when(is_new, b_init).otherwise(F.col("was_initialized") | b_init).alias("was_initialized"),
        F.when(is_new, ~(F.coalesce(F.col("b_has_conversation"), F.lit(False)) & ~b_used)).otherwise(F.col("is_used") | b_used).alias("is_used"),
        F.when(is_new, F.lit(False)).otherwise(F.col("is_marked")).alias("is_marked"),
        F.when(is_new, F.lit(False)).otherwise(F.col("is_deleted")).alias("is_deleted"),
        F.when(is_new, F.col("b_started_at")).otherwise(F.least(F.col("started_at"), F.col("b_started_at"))).alias("started_at"),
        F.when(is_new, F.col("b_ended_at")).otherwise(F.greatest(F.col("ended_at"), F.col("b_ended_at"))).alias("ended_at"),
        F.when(is_new, F.lit(None).cast("timestamp")).otherwise(F.col("deleted_at")).alias("deleted_at"),
        F.when(is_new, first["metadata"]).otherwise(F.col("metadata")).alias("metadata"),
        F.when(is_new, F.lit(None).cast(GEO_TYPE)).otherwise(F.col("geo_location")).alias("geo_location"),
        is_new.alias("_new"),
    )
    if not assign_ids:
        return out.drop("_new")
    max_id = stored.agg(F.max("id")).first()[0] or 0
    old = out.filter(~F.col("_new")).drop("_new")
    new = dense_ids(out.filter(F.col("_new")).drop("_new", "id"), KEY, max_id + 1)
    return old.unionByName(new).select(*STORE_COLUMNS)


def in_scope(store: DataFrame) -> DataFrame:
    """Conversations counted by analytics: production, not deleted, actually used."""
    return store.filter(
        (F.col("environment") == "production") & ~F.col("is_deleted") & F.col("is_used")
    )


def live(store: DataFrame) -> DataFrame:
    """Conversations visible to search: not soft-deleted."""
    return store.filter(~F.col("is_deleted"))


def write_snapshot(spark: SparkSession, df: DataFrame, table: str) -> str:
    """Write ``df`` as a new snapshot version of ``table`` under the shared checkpoint folder; return its path."""
    path = work_path(spark, "tables", table)
    df.write.mode("errorifexists").parquet(path)
    return path
