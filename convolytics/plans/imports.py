"""Import jobs for nested conversation exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history as hi
from ..operators.attachments import file_size
from ..operators.store import write_snapshot
from ..session import saved, work_path
from ..sources.exports import MESSAGE_COLUMNS, import_tables
from .inputs import Inputs


def import_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flatten exported documents into conversation, message, attachment, action-log and
    feedback tables (written to the shared work folder); returns the message rows."""
    tables = import_tables(Inputs(spark, base_dir).table("conv_exports"))
    root = work_path(spark, "imports")
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}")
    return spark.read.parquet(f"{root}/messages").select(*MESSAGE_COLUMNS)


def merge_imported_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add exported conversations to the stored table, and what they hold to the tracked events,
    feedback and files; all are written as new snapshots."""
    i = Inputs(spark, base_dir)
    stored, documents = i.table("conv_store"), saved(hi.latest_documents(i.table("conv_exports")), "documents")
    write_snapshot(spark, hi.add_rows(i.validated, hi.history_events(documents), "event_id"), "events")
    write_snapshot(spark, hi.add_rows(i.table("feedback"), hi.history_feedback(documents), "feedback_id"), "feedback")
    files = i.table("attachment_files").select(
        "file_id", "event_id", "position", "filename", "mime_type", file_size().alias("size_bytes"), F.lit(None).cast("string").alias("file_url")
    )
    write_snapshot(spark, hi.add_rows(files, hi.history_files(documents), "file_id"), "files")
    return spark.read.parquet(write_snapshot(spark, hi.merge_documents(stored, documents), "conversations"))
