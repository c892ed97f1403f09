"""Follow scoring requests as a stream and predict them with saved regressors.

The regressors are fitted once for a state of the training data and their
parameters, saved, and loaded for every run while neither changes. Each
micro-batch reduces its requests to distinct ones, predicts their images and
writes the rows into a folder named by the batch, which a replayed batch
overwrites, so a stop loses and repeats nothing. A changed model has another
fingerprint and with it a stream of its own, which predicts all requests anew.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sward.operators.features import usable_vectors
from sward.operators.pipelines import FittedPipeline, fitted_or_loaded
from sward.plans.regression import training_table, vector_length
from sward.session import output_root, stored
from sward.sources.tables import REQUESTS, read_table

log = logging.getLogger("sward")


def predict_requests(requests: DataFrame, vectors: DataFrame, pipeline: FittedPipeline) -> DataFrame:
    """(sample_id, image_path, target_name, pred, has_vector) for every distinct request.

    ``vectors`` has one usable vector ``x`` per image. Base predictions are
    clipped at 0 before they are summed. pred is null without a vector, and for a
    target that is none of the pipeline's.
    """
    asked = requests.dropDuplicates(["sample_id"])
    images = stored(asked.select("image_path").distinct().join(vectors.select("image_path", "x"), "image_path"))
    wide = pipeline.predict(images, clip_at_zero=True)
    pairs = F.array(*[F.struct(F.lit(t).alias("target_name"), F.col(f"pred_{t}").alias("pred"))
                      for t in pipeline.spec.names])
    preds = wide.select("image_path", F.explode(pairs).alias("p")).select("image_path", "p.*")
    return (asked.join(images.select("image_path", F.lit(True).alias("found")), "image_path", "left")
            .join(preds, ["image_path", "target_name"], "left")
            .select("sample_id", "image_path", "target_name", "pred", F.coalesce("found", F.lit(False)).alias("has_vector")))


def follow_requests(spark: SparkSession, source: str, base_path: str, vectors: DataFrame, pipeline: FittedPipeline,
                    table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None):
    """Start (or resume) the stream over a glob of request files, until it has caught up."""
    reader = spark.readStream.schema(REQUESTS).option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def predict(batch: DataFrame, batch_id: int) -> None:
        predict_requests(stored(batch), vectors, pipeline).write.mode("overwrite").parquet(
            f"{table_dir}/batch_id={batch_id}")

    return (reader.parquet(source).writeStream.foreachBatch(predict).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def predicted_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per distinct request over all batches so far; none before the first batch."""
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in REQUESTS)}, pred double, has_vector boolean"
    try:
        rows = spark.read.schema(schema).parquet(f"{table_dir}/batch_id=*")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return rows.dropDuplicates(["sample_id"])


def score_request_stream(spark: SparkSession, base_dir: str, model_name: str = "ridge", backbone: str = "dinov2_s",
                         store_dir: str | None = None) -> DataFrame:
    """Predict all scoring requests that have arrived, with regressors fitted once for the training data."""
    base = base_dir.rstrip("/")
    store_dir = store_dir or f"{output_root(spark)}/regressors"
    pipeline, name, fitted = fitted_or_loaded(spark, training_table(spark, base, backbone), store_dir, model_name)
    log.info("%s pipeline %s", "fitted" if fitted else "loaded", name)
    vectors = stored(usable_vectors(read_table(spark, base, "feature_store"), backbone,
                                    vector_length(spark, base, backbone)).select("image_path", "x"))
    source = f"{base}/test_requests*.parquet"
    root = f"{store_dir}/streams/{hashlib.sha256(source.encode()).hexdigest()[:16]}-{name}-{backbone}"
    follow_requests(spark, source, base, vectors, pipeline, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    found = predicted_requests(spark, f"{root}/table")
    missing = found.where("not has_vector").select("image_path").distinct().count()
    if missing:
        log.warning("%d requested images have no usable feature vector", missing)
    return found.select("sample_id", "image_path", "target_name", "pred")
