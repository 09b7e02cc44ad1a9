"""Corpus tables and free column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import table_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of the table has it (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
