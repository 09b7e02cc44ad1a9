"""File-based sources: event envelopes as JSON lines, and folders of attachment files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_LOG_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("producer_id", T.StringType()),
    T.StructField("flush_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("agent_id", T.StringType()),
    T.StructField("conversation_id", T.StringType()),
    T.StructField("data", T.StringType()),
])
CORRUPT = "corrupt_record"
# ISO-8601 with an optional fraction and a Z or +hh:mm zone.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Event envelopes from JSON-lines files with a fixed schema (no inference).

    A malformed line is kept: all ten columns null and its text in ``corrupt_record``,
    so it can be quarantined later instead of failing or vanishing.
    """
    schema = T.StructType(EVENT_LOG_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType())])
    raw = (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(path)
    )
    bad = F.col(CORRUPT).isNotNull()
    return raw.select(
        *[F.when(~bad, F.col(f.name)).alias(f.name) for f in EVENT_LOG_SCHEMA.fields], F.col(CORRUPT)
    )


def _empty_files(files: DataFrame) -> DataFrame:
    """Zero-length files among those that a binary file scan has listed but leaves out, by ``path``.

    The list stays in the JVM that made it, and Spark tells which of its files the scan reads:
    asking the file system again for one file after another takes milliseconds for each.
    """
    spark, jvm = files.sparkSession, files.sparkSession._jvm
    names = files._jdf.inputFiles()
    listed = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, len(names))
    jvm.java.lang.System.arraycopy(names, 0, listed, 0, len(names))
    listed = spark._jsparkSession.createDataset(jvm.java.util.Arrays.asList(listed), jvm.org.apache.spark.sql.Encoders.STRING())
    read = files.select(F.input_file_name().alias("value"))
    # Both names are encoded as in a URI, where a plus sign stands for itself.
    path = F.url_decode(F.replace("value", F.lit("+"), F.lit("%2B")))
    return DataFrame(listed.toDF(), spark).join(read, "value", "left_anti").select(path.alias("path"))


def read_attachment_files(spark: SparkSession, path: str) -> DataFrame:
    """Files found recursively under ``path`` as attachment rows: id from the leading
    digits of the name, base name, byte size and bytes.  Names starting with a dot or
    an underscore are skipped; empty files give size 0 and empty data."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length", "content")
    files = files.unionByName(
        _empty_files(files).select("path", F.lit(0).cast("long").alias("length"), F.lit(b"").cast("binary").alias("content"))
    )
    name = F.regexp_extract(F.col("path"), r"([^/]+)$", 1)
    return files.filter(~name.startswith(".") & ~name.startswith("_")).select(
        F.regexp_extract(name, r"^(\d+)", 1).try_cast("bigint").alias("file_id"),
        name.alias("filename"),
        F.col("length").cast("long").alias("size_bytes"),
        F.col("content").alias("data"),
    )
