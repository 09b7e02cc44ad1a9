"""Session set-up and the shared work folder.

Jobs that write intermediate or versioned tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a cluster).  Only
a local session without that setting gets a private folder made here.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "convolytics", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session with UTC time, AQE and no web UI, for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from the context (``spark.checkpoint.dir`` or ``setCheckpointDir``).  A local
    session without one gets a fresh private folder; a cluster session without one is
    an error, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get(CHECKPOINT_CONF, None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for this cluster session")
            root = tempfile.mkdtemp(prefix="convolytics-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path under the checkpoint folder, unique to this call."""
    return "/".join([checkpoint_root(spark), *parts, uuid.uuid4().hex])


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1_000) -> Iterator[None]:
    """Queries planned within this block hand Python tasks at most ``rows`` rows at a time, to save memory where rows are long."""
    before = spark.conf.get(BATCH_ROWS_CONF)
    spark.conf.set(BATCH_ROWS_CONF, str(rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS_CONF, before)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that finish within this block remove their shuffle files at once.

    Otherwise these stay on the executors' disks until the driver collects garbage, and a
    job of many steps holds the shuffles of all of them.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


#: Folders that ``saved`` made in this process, by their last part.
_saved: dict[str, str] = {}


def saved(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write a table once to the shared folder and read it back, so that later steps do not repeat its work.

    Unlike cached rows, the files outlive any executor, and a reader loads only the columns
    it uses.  They are deleted when the application ends, or before that by ``release``.
    ``options`` are those of Spark's Parquet writer.
    """
    spark = df.sparkSession
    path = work_path(spark, "saved", name)
    with brief_shuffles(spark):
        df.write.options(**options).parquet(path)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    _saved[path.rsplit("/", 1)[1]] = path
    return spark.read.schema(df.schema).parquet(path)


def release(table: DataFrame) -> None:
    """Delete the files of a table that ``saved`` returned, once nothing will read it again."""
    sc = table.sparkSession.sparkContext
    for folder in {f.split("/")[-2] for f in table.inputFiles()}:
        path = _saved.pop(folder, None)
        if path:
            jvm_path = sc._jvm.org.apache.hadoop.fs.Path(path)
            jvm_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(jvm_path, True)


def table_path(base_dir: str, name: str) -> str:
    """Path of an input table stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Jobs that run Python on executors (``mapInPandas``) pickle functions by reference,
    so workers must import ``convolytics``: a zip of it is written to the shared work
    folder (through Hadoop's file system API, so any cluster file system works) and
    added with ``addPyFile``.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = work_path(spark, "pyfiles") + "/convolytics.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    out.write(bytearray(buf.getvalue()))
    out.close()
    sc.addPyFile(target)
    _shipped.add(app)
