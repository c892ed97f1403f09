"""Readers for the measurement, image, feature and model-output tables.

Every table is read with a declared schema, so a file whose columns drift
fails at the scan instead of silently changing types further down.
Parquet scans keep column pruning and filter pushdown: callers select and
filter right after ``read_table`` and Catalyst pushes both into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LONG_OBSERVATIONS = T.StructType([
    T.StructField("sample_id", T.StringType()),
    T.StructField("image_path", T.StringType()),
    T.StructField("Sampling_Date", T.StringType()),
    T.StructField("State", T.StringType()),
    T.StructField("Species", T.StringType()),
    T.StructField("Pre_GSHH_NDVI", T.DoubleType()),
    T.StructField("Height_Ave_cm", T.DoubleType()),
    T.StructField("target_name", T.StringType()),
    T.StructField("target", T.DoubleType()),
])

REQUESTS = T.StructType([
    T.StructField("sample_id", T.StringType()),
    T.StructField("image_path", T.StringType()),
    T.StructField("target_name", T.StringType()),
])

TEMPLATE = T.StructType([
    T.StructField("sample_id", T.StringType()),
    T.StructField("target", T.DoubleType()),
])

FEATURES = T.StructType([
    T.StructField("image_path", T.StringType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
    T.StructField("split", T.StringType()),
    T.StructField("backbone", T.StringType()),
    T.StructField("image_size", T.IntegerType()),
])

IMAGE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

PACKED_IMAGES = T.StructType([
    T.StructField("image_path", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("split", T.StringType()),
])

GENERATED_IMAGES = T.StructType([
    T.StructField("sample_no", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("label_norm", T.DoubleType()),
    T.StructField("pixels", T.ArrayType(T.FloatType())),
])

SCORER_OUTPUTS = T.StructType([
    T.StructField("image_key", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("sample_no", T.LongType()),
    T.StructField("label_assigned", T.DoubleType()),
    T.StructField("label_pred", T.DoubleType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

PREDICTIONS_LONG = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("backbone", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("image_path", T.StringType()),
    T.StructField("target_name", T.StringType()),
    T.StructField("pred", T.DoubleType()),
    T.StructField("sample_id", T.StringType()),
])

TARGET_SPEC = T.StructType([
    T.StructField("target_name", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("is_base", T.BooleanType()),
    T.StructField("parts", T.ArrayType(T.StringType())),
])

SCHEMAS: dict[str, T.StructType] = {
    "biomass_long": LONG_OBSERVATIONS,
    "test_requests": REQUESTS,
    "submission_template": TEMPLATE,
    "feature_store": FEATURES,
    "image_files": IMAGE_FILES,
    "packed_images": PACKED_IMAGES,
    "generated_images": GENERATED_IMAGES,
    "scorer_outputs": SCORER_OUTPUTS,
    "predictions_long": PREDICTIONS_LONG,
    "target_spec": TARGET_SPEC,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one named table of a folder with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_long_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a long measurement CSV as it arrives, with the declared schema."""
    return spark.read.csv(path, header=True, schema=LONG_OBSERVATIONS, mode="PERMISSIVE")


IMAGE_ROOT_PREFIX = "file:/mnt/pasture/"


def relative_image_path(path_col, prefix: str = IMAGE_ROOT_PREFIX):
    """The image key of a stored file: its path after the storage prefix."""
    c = F.col(path_col) if isinstance(path_col, str) else path_col
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 20))


def latest_file_versions(files: DataFrame) -> DataFrame:
    """Keep the newest version of every uploaded path.

    A version is one (path, modification_time); equal pairs are copies. The
    newest row per path is picked with ``max_by`` over a struct, which combines
    map-side, so a path uploaded many times never collects its versions into
    one list. All columns given move through the shuffle: derive what is needed
    from file contents first and leave the contents out.
    """
    cols = [c for c in files.columns if c != "path"]
    latest = files.groupBy("path").agg(
        F.max_by(F.struct(*cols), F.col("modification_time")).alias("v"),
        F.count_distinct("modification_time").alias("n_versions"),
    )
    return latest.select("path", *[F.col("v." + c).alias(c) for c in cols], "n_versions")
