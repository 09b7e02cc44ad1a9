"""Preparation of a training corpus from the documents table, in stages.

Each stage takes (spark, docs, base_dir) and returns the documents it keeps.  Its result is
written to the session's shared folder before the next stage reads it, so a lost executor
never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from convolytics.llm.contamination import drop_contaminated
from convolytics.llm.mixing import take_mix
from convolytics.llm.personal import redact_personal
from convolytics.llm.similar import drop_similar
from convolytics.llm.tables import read_table
from convolytics.llm.toxicity import drop_toxic
from convolytics.session import saved

STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_similar),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal),
    ("mixing", take_mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus after all stages: documents with the number of copies that the mix takes."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name)
    return docs
