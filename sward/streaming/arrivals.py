"""Follow image uploads as a stream and keep the current version of every path.

Uploads may arrive late (an older modification time after a newer one)
or more than once. Each micro-batch reduces its files to distinct
versions (path, modification time, length, decodes-as-image) - the image
bytes are dropped right after the decode check - and writes them to a
versions table under a folder named by the batch id, overwriting that
folder when a batch is replayed after a restart. The stream's checkpoint
records which files were consumed, so a restarted query resumes where it
stopped. The current table picks, per path, the version with the greatest
modification time, however late it arrived, and counts distinct versions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sward.operators.images import png_is_image
from sward.session import output_root
from sward.sources.tables import IMAGE_FILES, relative_image_path


def _versions_dir(table_dir: str) -> str:
    return f"{table_dir}/versions"


def follow_uploads(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True,
                   base_path: str | None = None):
    """Start (or resume) the stream over a folder (or glob) of upload files."""
    reader = spark.readStream.schema(IMAGE_FILES)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.parquet(source)
    versions = files.select("path", "modification_time", "length", png_is_image("content").alias("is_image"))
    target = _versions_dir(table_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        (batch.dropDuplicates(["path", "modification_time"])
         .write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}"))

    writer = versions.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per path: its newest version and the number of distinct versions seen."""
    v = spark.read.parquet(_versions_dir(table_dir)).drop("batch_id")
    per = v.groupBy("path").agg(
        F.max_by(F.struct("modification_time", "length", "is_image"), "modification_time").alias("c"),
        F.count_distinct("modification_time").alias("n_versions"))
    return per.select("path", relative_image_path("path").alias("image_path"), "c.modification_time",
                      "c.length", "c.is_image", "n_versions")


def stream_image_arrivals(spark: SparkSession, base_dir: str, table_dir: str | None = None,
                          checkpoint_dir: str | None = None) -> DataFrame:
    """Run the upload stream over the stored uploads until caught up; return the current table."""
    base = base_dir.rstrip("/")
    source = f"{base}/image_files*.parquet"
    key = hashlib.sha1(source.encode()).hexdigest()[:16]
    root = f"{output_root(spark)}/upload_stream/{key}"
    table_dir = table_dir or f"{root}/table"
    checkpoint_dir = checkpoint_dir or f"{root}/checkpoint"
    q = follow_uploads(spark, source, table_dir, checkpoint_dir, base_path=base)
    q.awaitTermination()
    return current_versions(spark, table_dir)
