"""Spark session defaults and shared storage locations.

Jobs never pick machine-local folders on their own: anything they must write
(stores, checkpoints, report files) goes below the shared folder the cluster
names in ``spark.checkpoint.dir``, or below an explicit ``spark.sward.outputDir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.sward.outputDir"
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(master: str = "local[*]", app: str = "sward",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job assumes.

    Adaptive execution stays on so joins switch to broadcast only when the
    runtime size of a side is below the threshold, and skewed partitions are
    split. Times are UTC so that timestamps compare the same on every host.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1024")
        # Image rows hold megabytes each (a decoded 1000x2000 photo is 6 MB), so
        # Arrow batches sent to Python are cut by size as well as by row count.
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 * 1024 * 1024))
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster the folder must be set (``spark.checkpoint.dir``); only a
    single-machine ``local`` session without one gets a fresh folder of its
    own, since there every task sees the same disk.
    """
    path = None
    try:
        path = spark.sparkContext.getCheckpointDir()
    except Exception:
        path = None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs that persist state need a shared folder")
        path = tempfile.mkdtemp(prefix="sward-checkpoint-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: materialise in the shared folder and cut the lineage.

    The frame is cached while the checkpoint is written, since writing it
    runs a second job over the same rows that would otherwise recompute them.
    """
    checkpoint_root(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def stored(df: DataFrame) -> DataFrame:
    """Write a frame as Parquet in the shared folder and read it back.

    Cuts the lineage like ``checkpoint``, but rows are written once, by one job,
    and take the space of compressed columns.
    """
    path = f"{checkpoint_root(df.sparkSession)}/stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, size: int = 4 << 20) -> Iterator[None]:
    """Jobs that run inside hand rows to Python in Arrow batches of about ``size`` bytes.

    An executor holds several copies of a batch for each task: while its buffers
    grow, on its way, and in the Python worker. Work that takes rows in turn
    gains nothing from large ones.
    """
    before = spark.conf.get(BATCH_BYTES_CONF)
    spark.conf.set(BATCH_BYTES_CONF, str(size))
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_CONF, before)


def sorted_side(df: DataFrame) -> DataFrame:
    """``df`` as one side of a join that is sorted and merged, never sent whole to the driver.

    Spark picks the sides that it broadcasts by the size of their files, and
    columns of ids take many times that space in the driver's memory.
    """
    return df.hint("merge")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables and reports."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_root(spark) + "/sward-output"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, never shared with another run."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"
