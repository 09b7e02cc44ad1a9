"""Token accounting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import tokens as tk
from ..operators.ingest import KEY, agent_key
from ..operators.metrics import scope_keys
from ..session import work_path
from .inputs import Inputs


def normalize_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four standard counters of every model call, whatever the provider shape."""
    u = tk.normalize_usage(Inputs(spark, base_dir, texts=False).table("token_usage"))
    return u.select("usage_id", *tk.COUNTERS)


def token_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four counters summed per conversation."""
    return tk.token_totals(Inputs(spark, base_dir, texts=False).table("token_usage"))


def running_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running counters after each call, restarting at each flush."""
    return tk.running_tokens(Inputs(spark, base_dir, texts=False).table("token_usage"))


def attach_token_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One token-usage action per flush, placed before the flush's last item."""
    i = Inputs(spark, base_dir, texts=False)
    return tk.attach_token_actions(i.validated, i.table("token_usage"))


def token_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-call use recovered from producers' cumulative counters."""
    return tk.token_deltas(Inputs(spark, base_dir, texts=False).validated)


def token_cost_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens and cost per day and model for production conversations; also writes the
    20 heaviest conversations to the shared work folder."""
    i = Inputs(spark, base_dir, texts=False)
    usage = tk.normalize_usage(i.table("token_usage")).withColumn("agent_id", agent_key(F.col("agent_id")))
    usage = usage.join(scope_keys(i.store), KEY, "left_semi")
    tk.heaviest_conversations(usage).write.parquet(work_path(spark, "reports", "heaviest_conversations"))
    return tk.token_cost_report(usage, i.table("model_prices"))
