"""Shared, lazily built inputs of the jobs: validated events, the merged conversation table, accepted feedback."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.feedback import accepted_feedback, check_feedback
from ..operators.ingest import TEXT_COLUMNS, check_events, index_events
from ..operators.store import merge_store
from ..session import saved, table_path


class Inputs:
    """Input tables of one folder and the derived tables most jobs start from.

    Without ``texts``, messages and tool responses are not written, and their columns are
    null; counts, times and names are all there.
    """

    def __init__(self, spark: SparkSession, base_dir: str, texts: bool = True):
        self.texts = texts
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.base_dir, name))

    @cached_property
    def events(self) -> DataFrame:
        """Every distinct event with its payload columns and reject reason, as a lazy plan."""
        return check_events(self.table("event_log"), self.texts)

    @cached_property
    def validated(self) -> DataFrame:
        """The same events as ``events``, written once to the shared folder in columns.

        Most jobs read events in several branches.  Deduplicating and parsing them again in
        each takes more than twice as long; read back, each branch loads only its columns.
        """
        events = check_events(self.table("event_log"), self.texts, saved)
        return events if self.texts else events.withColumns({c: F.lit(None).cast("string") for c in TEXT_COLUMNS})

    @cached_property
    def indexed(self) -> DataFrame:
        """``validated`` plus per-conversation position and environment of accepted events."""
        return index_events(self.validated)

    @cached_property
    def store(self) -> DataFrame:
        """The conversation table after merging this batch (new ids left null; analytics do not need them).

        Written once: metrics read it for the scope several times, each time a few columns.
        """
        return saved(merge_store(self.table("conv_store"), self.validated, assign_ids=False), "conversations")

    @cached_property
    def store_with_ids(self) -> DataFrame:
        """The conversation table after merging this batch, new conversations numbered."""
        return merge_store(self.table("conv_store"), self.validated, assign_ids=True)

    @cached_property
    def checked_feedback(self) -> DataFrame:
        return check_feedback(self.table("feedback"), self.store)

    @cached_property
    def feedback_ok(self) -> DataFrame:
        return accepted_feedback(self.checked_feedback)
