"""Daily metrics kept current batch by batch, and streams over tables stored as folders."""

from __future__ import annotations

from convolytics.operators import metrics
from convolytics.streaming import streams

CUTS = ["2026-03-10", "2026-03-20", "2026-04-20"]


def _stored(spark, tmp_path) -> str:
    schema = (
        "id long, agent_id string, conversation_id string, name string, customer_id string, customer_ip_address string, device string, source string, "
        "language string, environment string, was_initialized boolean, is_used boolean, is_marked boolean, is_deleted boolean, started_at timestamp, "
        "ended_at timestamp, deleted_at timestamp, metadata string, geo_location struct<ip_address:string,city:string,country:string,timezone_name:string>"
    )
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "stored"))
    return str(tmp_path / "stored")


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    for name in ("token_usage", "model_prices"):
        spark.read.parquet(f"{data_root}/odd/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    got, want = (streams.hourly_token_cost(spark, base).collect() for base in (str(tmp_path), f"{data_root}/odd"))
    assert sorted(got) == sorted(want) != []
