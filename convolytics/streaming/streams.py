"""Streaming jobs over arriving event-log and token-usage files.

Three patterns are used:

* **Stateful streaming operators** where the answer depends only on the rows in the
  watermark horizon: ``dedupe_events`` (``dropDuplicatesWithinWatermark`` on the
  event id) and ``hourly_token_cost`` (tumbling one-hour windows with a watermark,
  priced by a stream-static join).
* **Tables by day** (``late.LateTable``) for live activity and visits: a micro-batch rewrites
  only the days whose rows it changes, and events behind the watermark are dropped.
* **An idempotent event store** where the answer depends on a conversation's or a
  producer's whole history (filling ids from the producer's open conversation,
  positions, environments): each micro-batch reads the payloads of its new distinct events
  once and appends them to a store partition named by the batch id (rewritten whole if the batch is replayed,
  so a replay never writes twice), and the derived tables are refreshed from the
  store.  The result then equals the batch job whatever the micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..operators import ingest as ig
from ..operators.live import HOUR
from ..operators.tokens import broadcast_if_small, normalize_usage
from ..session import work_path
from .daily import Activity, ToolErrors, Visits
from .late import LateTable

EVENT_DELAY = timedelta(hours=73)
EVENT_WATERMARK = "73 hours"
DEDUPE_DELAY = "10 minutes"
BATCH_COLUMN = "batch_id"


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stream of the files of table ``name``: ``<name>*.parquet`` under ``base_dir``, files or folders of files."""
    path = f"{base_dir}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_to_end(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    q = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


class EventStore:
    """Distinct events with their payload columns kept under ``root``, one partition per micro-batch.

    Without ``texts``, what people and tools wrote is left out.
    """

    def __init__(self, spark: SparkSession, root: str, texts: bool = True):
        self.spark = spark
        self.root = root
        self.texts = texts

    def read(self, before_batch: int | None = None) -> DataFrame | None:
        try:
            df = self.spark.read.parquet(self.root)
        except AnalysisException:
            return None
        if before_batch is not None:
            df = df.filter(F.col(BATCH_COLUMN) < before_batch)
        return df

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch's events not seen in earlier batches; replaying a batch rewrites
        only its own partition, so it is idempotent."""
        new = ig.distinct_events(batch, self.texts)
        seen = self.read(before_batch=batch_id)
        if seen is not None:
            new = new.join(seen.select("event_id"), "event_id", "left_anti")
        new.write.mode("overwrite").parquet(f"{self.root}/{BATCH_COLUMN}={batch_id}")

    def events(self) -> DataFrame:
        return self.read().drop(BATCH_COLUMN)


def stream_ingest(
    spark: SparkSession,
    stream: DataFrame,
    work: str,
    refresh: Callable[[DataFrame, str], None] | None = None,
    texts: bool = True,
) -> EventStore:
    """Run the event-log ingest over a stream.

    Each micro-batch extends the event store and, when given, ``refresh(checked,
    out_dir)`` rewrites the derived tables from the whole store into a folder named
    by the batch id (replays overwrite the same folder).
    """
    store = EventStore(spark, f"{work}/events", texts)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        store.append(batch, batch_id)
        if refresh is not None:
            refresh(ig.assign_events(store.events()), f"{work}/derived/{batch_id:012d}")

    run_to_end(stream, on_batch, f"{work}/checkpoint")
    return store


def latest_version(spark: SparkSession, work: str, table: str) -> DataFrame:
    """The most recent refreshed version of a derived table."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{work}/derived")
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = sorted(s.getPath().getName() for s in fs.listStatus(jvm_path))
    return spark.read.parquet(f"{work}/derived/{versions[-1]}/{table}")


def ingest_tables_writer(files: DataFrame | None = None) -> Callable[[DataFrame, str], None]:
    """Refresh step of the streaming ingest: entity tables (with the files of accepted
    events when a file table is given), quarantine and the outcome table."""

    def write(checked: DataFrame, out: str) -> None:
        written = ig.write_entity_tables(ig.index_events(checked), out, files=files)
        ig.ingest_summary(written).write.mode("overwrite").parquet(f"{out}/events")

    return write


write_ingest_tables = ingest_tables_writer()


def stream_ingest_event_log(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    """The event-log ingest run as a stream; the final outcome table equals the batch job's."""
    work = work_path(spark, "streams", "ingest")
    files = spark.read.parquet(f"{base_dir}/attachment_files*.parquet")
    stream_ingest(spark, table_stream(spark, base_dir, "event_log", max_files), work, ingest_tables_writer(files))
    return latest_version(spark, work, "events")


def dedupe_events(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    """Drop retried copies of events in a stream, keeping one per event id.

    Copies arrive within seconds, so a 10-minute watermark on ``received_at`` bounds
    the state while never letting a copy through twice.
    """
    work = work_path(spark, "streams", "dedupe")
    stream = table_stream(spark, base_dir, "event_log", max_files)
    deduped = stream.withWatermark("received_at", DEDUPE_DELAY).dropDuplicatesWithinWatermark(["event_id"])
    q = (
        deduped.writeStream.format("parquet").option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True).start(f"{work}/out")
    )
    q.awaitTermination()
    return spark.read.parquet(f"{work}/out")


def hourly_token_cost(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    """Running hourly token use and cost per model from the stream of model calls.

    Tumbling one-hour windows with a 73-hour watermark; each micro-batch's updated
    window rows are written under the batch id, and the latest row per window and
    model is the current value.
    """
    work = work_path(spark, "streams", "token_cost")
    prices = broadcast_if_small(spark.read.parquet(f"{base_dir}/model_prices*.parquet"))
    usage = normalize_usage(table_stream(spark, base_dir, "token_usage", max_files))
    cost = F.col("prompt_tokens").cast("decimal(18,0)") * F.col("prompt_price") + F.col("completion_tokens").cast(
        "decimal(18,0)"
    ) * F.col("completion_price")
    windowed = (
        usage.withWatermark("ts", EVENT_WATERMARK)
        .join(prices, "model", "left")
        .groupBy(F.window("ts", "1 hour"), "model")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.sum("total_tokens").cast("long").alias("total_tokens"),
            F.sum(cost).cast("decimal(38,8)").alias("cost"),
        )
        .select(F.col("window.start").alias("window_start"), "model", "calls", "total_tokens", "cost")
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work}/updates/{BATCH_COLUMN}={batch_id}")

    q = (
        windowed.writeStream.outputMode("update").foreachBatch(on_batch)
        .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    updates = spark.read.parquet(f"{work}/updates")
    latest = updates.groupBy("window_start", "model").agg(F.max_by(F.struct("calls", "total_tokens", "cost"), BATCH_COLUMN).alias("v"))
    return latest.select("window_start", "model", "v.calls", "v.total_tokens", "v.cost")


def follow(table: LateTable, stream: DataFrame, checkpoint: str) -> DataFrame:
    """Keep ``table`` current with a stream of raw events, and return its rows at the end."""
    run_to_end(stream, table.refresh, checkpoint)
    return table.table()


def live_activity(
    spark: SparkSession, base_dir: str, max_files: int | None = None, window: timedelta = HOUR, slide: timedelta | None = None
) -> DataFrame:
    """Messages, tool calls and active conversations per window, hourly unless said otherwise."""
    work = work_path(spark, "streams", "live_activity")
    table = Activity(spark, f"{work}/tables", window, slide, EVENT_DELAY)
    return follow(table, table_stream(spark, base_dir, "event_log", max_files), f"{work}/checkpoint")


def live_tool_errors(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    """How often each agent's tools fail, in windows of an hour that start every quarter of an hour."""
    work = work_path(spark, "streams", "tool_errors")
    table = ToolErrors(spark, f"{work}/tables", HOUR, HOUR / 4, EVENT_DELAY)
    return follow(table, table_stream(spark, base_dir, "event_log", max_files), f"{work}/checkpoint")


def live_conversation_state(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    """Per-conversation live state, refreshed per micro-batch, folded in event order."""
    from ..operators.live import conversation_state

    work = work_path(spark, "streams", "conversation_state")

    def refresh(checked: DataFrame, out: str) -> None:
        conversation_state(checked).write.mode("overwrite").parquet(f"{out}/conversation_state")

    stream_ingest(spark, table_stream(spark, base_dir, "event_log", max_files), work, refresh, texts=False)
    return latest_version(spark, work, "conversation_state")


def sessionize_stream(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    """Visits of long-lived conversations; a late event can join two visits or start another."""
    work = work_path(spark, "streams", "visits")
    table = Visits(spark, f"{work}/tables", delay=EVENT_DELAY)
    return follow(table, table_stream(spark, base_dir, "event_log", max_files), f"{work}/checkpoint")
