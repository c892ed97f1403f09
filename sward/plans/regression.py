"""Regression from image features: pipelines, grouped cross-validation, submission.

A pipeline is z-scoring and a principal-component projection fitted on the
training rows, followed by one regressor per base target; composites are
sums of the base predictions. Cross-validation refits the whole pipeline
on each fold's training rows and scores the pooled out-of-fold rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sward.functions.columns import date_parts
from sward.operators import metrics
from sward.operators.features import fit_projection, fit_standardizer, usable_features, usable_vectors
from sward.operators.inputs import available_columns, fit_categories
from sward.operators.models import make_model
from sward.operators.pipelines import fit_pipeline
from sward.operators.targets import BIOMASS, TargetSpec
from sward.plans.measurements import assign_folds
from sward.plans.runs import truth_wide, write_submission
from sward.session import new_run_dir, stored
from sward.sources.tables import read_table

log = logging.getLogger("sward")

BACKBONE_LENGTHS = {"dinov2_s": 384, "resnet18": 512}


def vector_length(spark: SparkSession, base_dir: str, backbone: str) -> int:
    """Values in a vector of the backbone: as declared, else the most frequent length in the store."""
    if backbone in BACKBONE_LENGTHS:
        return BACKBONE_LENGTHS[backbone]
    found = (read_table(spark, base_dir, "feature_store")
             .where((F.col("backbone") == backbone) & F.col("features").isNotNull())
             .groupBy(F.size("features").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first())
    if found is None:
        raise ValueError(f"the feature store has no vector of backbone {backbone!r}")
    return found.d


def training_table(spark: SparkSession, base_dir: str, backbone: str = "dinov2_s",
                   spec: TargetSpec = BIOMASS) -> DataFrame:
    """Train images with single-valued base targets joined to one usable vector."""
    d = vector_length(spark, base_dir, backbone)
    truth = truth_wide(read_table(spark, base_dir, "biomass_long"), spec)
    feats = usable_vectors(read_table(spark, base_dir, "feature_store"), backbone, d)
    return truth.join(feats.select("image_path", "x"), "image_path")


def query_table(spark: SparkSession, base_dir: str, backbone: str = "dinov2_s") -> tuple[DataFrame, DataFrame]:
    """(test images with a usable vector, test images without one)."""
    d = vector_length(spark, base_dir, backbone)
    tests = read_table(spark, base_dir, "test_requests").select("image_path").distinct()
    feats = usable_vectors(read_table(spark, base_dir, "feature_store"), backbone, d)
    with_vec = tests.join(feats.select("image_path", "x"), "image_path")
    without = tests.join(feats.select("image_path"), "image_path", "left_anti")
    return with_vec, without


def out_of_fold(train: DataFrame, folds: DataFrame, model_name: str, k: int = 5,
                spec: TargetSpec = BIOMASS, columns: tuple[str, ...] = ("x",)) -> DataFrame:
    """Unclipped predictions for every training row from the pipeline fitted without its fold."""
    data = stored(train.join(folds, "image_path"))
    pooled = None
    for f in range(k):
        pipe = fit_pipeline(data.where(F.col("fold") != f), model_name, spec, columns=columns)
        part = (pipe.predict(data.where(F.col("fold") == f).select("image_path", "fold", *columns))
                .select("image_path", "fold", *[f"pred_{t}" for t in spec.names]))
        pooled = part if pooled is None else pooled.unionByName(part)
    return stored(pooled)


def score_pooled(pooled: DataFrame, truth: DataFrame, weights: DataFrame, keys: list[str],
                 spec: TargetSpec = BIOMASS) -> DataFrame:
    """Per-target and weighted R-squared rows (metric, target_name, value, n_rows)."""
    if not keys:
        rows = score_pooled(pooled.withColumn("__all", F.lit(0)), truth, weights, ["__all"], spec)
        return rows.drop("__all")
    j = pooled.join(truth, "image_path")
    pairs = F.array(*[F.struct(F.lit(t).alias("target_name"), F.col(t).alias("y"),
                               F.col(f"pred_{t}").alias("p")) for t in spec.names])
    scored = j.select(*keys, "image_path", F.explode(pairs).alias("s")).select(*keys, "image_path", "s.*")
    mom = metrics.target_moments(scored, keys).persist()
    per = metrics.r2_per_target(mom, keys)
    glob = metrics.r2_global_weighted(mom, weights, keys)
    tw = metrics.r2_target_weighted(per, weights, keys)
    rows = (per.select(*keys, F.lit("r2").alias("metric"), "target_name", F.col("r2").alias("value"),
                       F.col("n_images").alias("n_rows"))
            .unionByName(glob.select(*keys, F.lit("r2_global_weighted").alias("metric"),
                                     F.lit(None).cast("string").alias("target_name"), "value",
                                     F.col("n_images").alias("n_rows")))
            .unionByName(tw.join(glob.select(*keys, "n_images"), keys).select(
                *keys, F.lit("r2_target_weighted").alias("metric"),
                F.lit(None).cast("string").alias("target_name"), "value", F.col("n_images").alias("n_rows"))))
    return rows


def cross_validate_regression(spark: SparkSession, base_dir: str, model_name: str = "ridge",
                              backbone: str = "dinov2_s", k: int = 5) -> DataFrame:
    """Five-fold grouped cross-validation of a regressor, scored on pooled out-of-fold rows."""
    train = training_table(spark, base_dir, backbone)
    folds = assign_folds(train.select("image_path"), "image_path", k)
    pooled = out_of_fold(train, folds, model_name, k)
    truth = truth_wide(read_table(spark, base_dir, "biomass_long"))
    weights = read_table(spark, base_dir, "target_spec").select("target_name", "weight")
    return score_pooled(pooled, truth, weights, []).select("metric", "target_name", "value", "n_rows")


def cross_validate_extra_trees(spark: SparkSession, base_dir: str, backbone: str = "dinov2_s",
                               k: int = 5) -> DataFrame:
    """Five-fold grouped cross-validation of extremely randomised trees over all usable training images."""
    return (cross_validate_regression(spark, base_dir, "extra_trees", backbone, k)
            .withColumnRenamed("n_rows", "n_images"))


METADATA = ["Pre_GSHH_NDVI", "Height_Ave_cm", "State", "Species", "year", "month", "day", "dayofyear"]
FIELD_COLUMNS = ["Sampling_Date", "State", "Species", "Pre_GSHH_NDVI", "Height_Ave_cm"]


def field_metadata(long: DataFrame) -> DataFrame:
    """Field metadata with date parts of the images whose complete rows all agree on it."""
    values = F.struct(*FIELD_COLUMNS)
    agreed = (long.dropna(subset=FIELD_COLUMNS).groupBy("image_path")
              .agg(F.min(values).alias("v"), F.max(values).alias("other")).where("v = other"))
    return agreed.select("image_path", "v.*").withColumns(date_parts("Sampling_Date"))


def compare_model_inputs(spark: SparkSession, base_dir: str, model_name: str = "ridge",
                         backbone: str = "dinov2_s", k: int = 5) -> DataFrame:
    """Cross-validated scores of one model on field metadata, image features, and both together.

    The three sets of inputs are compared on the same images and folds. Inputs
    are fitted on the other folds only, so a category may be new in a fold.
    """
    train = stored(training_table(spark, base_dir, backbone)
                   .join(field_metadata(read_table(spark, base_dir, "biomass_long")), "image_path"))
    folds = stored(assign_folds(train.select("image_path"), "image_path", k))
    weights = read_table(spark, base_dir, "target_spec").select("target_name", "weight")
    metadata = available_columns(train, METADATA)
    scores = None
    for name, columns in (("metadata", metadata), ("image", ["x"]), ("both", [*metadata, "x"])):
        pooled = out_of_fold(train, folds, model_name, k, columns=tuple(columns)).withColumn("input_set", F.lit(name))
        scores = pooled if scores is None else scores.unionByName(pooled)
    rows = score_pooled(scores, train.select("image_path", *BIOMASS.names), weights, ["input_set"])
    return rows.where("metric <> 'r2'").groupBy("input_set").agg(
        F.max("n_rows").alias("n_images"),
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in ("r2_global_weighted", "r2_target_weighted")])


def compare_models_cv(spark: SparkSession, base_dir: str, models: tuple[str, ...] = ("mean", "knn", "ridge"),
                      k: int = 5) -> DataFrame:
    """Cross-validate every (model, backbone) pair on the same images and folds, ranked."""
    fs = read_table(spark, base_dir, "feature_store")
    backbones = [r.backbone for r in fs.select("backbone").distinct().collect()]
    tables = {b: training_table(spark, base_dir, b) for b in sorted(backbones)}
    common = None
    for t in tables.values():
        keys = t.select("image_path")
        common = keys if common is None else common.join(keys, "image_path", "left_semi")
    common = stored(common)
    folds = assign_folds(common, "image_path", k)
    truth = truth_wide(read_table(spark, base_dir, "biomass_long"))
    weights = read_table(spark, base_dir, "target_spec").select("target_name", "weight")
    scores = None
    for b, t in tables.items():
        t = stored(t.join(common, "image_path", "left_semi"))
        for m in models:
            pooled = out_of_fold(t, folds, m, k).withColumns({"model": F.lit(m), "backbone": F.lit(b)})
            scores = pooled if scores is None else scores.unionByName(pooled)
    out = (score_pooled(scores, truth, weights, ["model", "backbone"]).where("metric <> 'r2'")
           .groupBy("model", "backbone").agg(F.max("n_rows").alias("n_images"), *[
               F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m)
               for m in ("r2_global_weighted", "r2_target_weighted")]))
    return out.withColumn("rank", F.rank().over(Window.orderBy(F.col("r2_global_weighted").desc_nulls_last()))
                          .cast("int"))


def predict_test(spark: SparkSession, base_dir: str, model_name: str, backbone: str = "dinov2_s",
                 clip_at_zero: bool = False) -> DataFrame:
    """Long (image_path, target_name, pred) for every distinct test image with a usable vector."""
    train = training_table(spark, base_dir, backbone)
    pipe = fit_pipeline(train, model_name)
    queries, _ = query_table(spark, base_dir, backbone)
    wide = pipe.predict(queries, clip_at_zero)
    pairs = F.array(*[F.struct(F.lit(t).alias("target_name"), F.col(f"pred_{t}").alias("pred"))
                      for t in BIOMASS.names])
    return wide.select("image_path", F.explode(pairs).alias("s")).select("image_path", "s.target_name", "s.pred")


def _base_only(df: DataFrame) -> DataFrame:
    return df.where(F.col("target_name").isin(*BIOMASS.base))


def knn_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean base targets of the five nearest training images, on the stored vectors."""
    train = training_table(spark, base_dir)
    queries, _ = query_table(spark, base_dir)
    model = make_model("knn").fit(train, "x", list(BIOMASS.base))
    wide = model.predict(queries, "x")
    pairs = F.array(*[F.struct(F.lit(t).alias("target_name"), F.col(f"pred_{t}").alias("pred"))
                      for t in BIOMASS.base])
    return wide.select("image_path", F.explode(pairs).alias("s")).select("image_path", "s.target_name", "s.pred")


def random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest per base target (50 bootstrapped trees, all features per split)."""
    return _base_only(predict_test(spark, base_dir, "random_forest"))


def extra_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extremely randomised trees per base target."""
    return _base_only(predict_test(spark, base_dir, "extra_trees"))


def kernel_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate RBF-kernel regression per base target."""
    return _base_only(predict_test(spark, base_dir, "kernel"))


def train_and_submit(spark: SparkSession, base_dir: str, model_name: str = "knn",
                     backbone: str = "dinov2_s", out_dir: str | None = None) -> DataFrame:
    """Fit on all usable training rows, predict every test image, fill and write the submission.

    Base predictions are clipped at 0 before the composites are summed. Test
    images without a usable vector keep null targets and are reported.
    """
    preds = predict_test(spark, base_dir, model_name, backbone, clip_at_zero=True)
    _, without = query_table(spark, base_dir, backbone)
    n_without = without.count()
    if n_without:
        log.warning("%d test images have no usable feature vector", n_without)
    requests = read_table(spark, base_dir, "test_requests").select("sample_id", "image_path").distinct()
    ids = requests.groupBy("sample_id").agg(F.min("image_path").alias("image_path"))
    template = read_table(spark, base_dir, "submission_template").select("sample_id")
    out = (template.join(ids, "sample_id", "left")
           .withColumn("target_name", F.substring_index("sample_id", "__", -1))
           .join(preds, ["image_path", "target_name"], "left")
           .select("sample_id", "image_path", "target_name", F.col("pred").alias("target")))
    write_submission(out, out_dir or new_run_dir(spark, "submission"))
    return out


def standardize(spark: SparkSession, base_dir: str, backbone: str = "dinov2_s") -> DataFrame:
    """Z-scores of every usable vector with statistics of the training vectors only."""
    d = vector_length(spark, base_dir, backbone)
    feats = usable_features(read_table(spark, base_dir, "feature_store"), backbone, d)
    rows = feats.where(F.col("split").isin("train", "test"))
    scaler = fit_standardizer(rows.where(F.col("split") == "train"), "x")
    return scaler.transform(rows, "x", "z").select("image_path", "split", "z")


def pca(spark: SparkSession, base_dir: str, backbone: str = "dinov2_s", k_max: int = 128) -> DataFrame:
    """Scores on the leading principal components of the standardised training vectors."""
    z = standardize(spark, base_dir, backbone).persist()
    proj = fit_projection(z.where(F.col("split") == "train"), k_max, "z")
    return proj.transform(z, "z", "scores").select("image_path", "split", "scores")


def combined_model_inputs(spark: SparkSession, base_dir: str, backbone: str = "dinov2_s",
                          k_max: int = 128) -> DataFrame:
    """One input vector per training image: z-scored NDVI and height, components, one-hot categories."""
    long = read_table(spark, base_dir, "biomass_long")
    meta = long.groupBy("image_path").agg(
        F.max("Pre_GSHH_NDVI").alias("ndvi"), F.max("Height_Ave_cm").alias("height"),
        F.min("State").alias("State"), F.min("Species").alias("Species"))
    stats = meta.agg(F.avg("ndvi").alias("mn"), F.stddev_pop("ndvi").alias("sn"),
                     F.avg("height").alias("mh"), F.stddev_pop("height").alias("sh")).collect()[0]

    def z(col, m, s):
        return F.coalesce((F.col(col) - F.lit(m or 0.0)) / F.lit(s if s else 1.0), F.lit(0.0))
    enc = fit_categories(long, ["State", "Species"]).encode(meta, {"State": "state_vec", "Species": "species_vec"})
    scores = pca(spark, base_dir, backbone, k_max).where(F.col("split") == "train")
    j = enc.join(scores, "image_path")
    vec = F.concat(F.array(z("ndvi", stats.mn, stats.sn), z("height", stats.mh, stats.sh)),
                   F.col("scores"), F.col("state_vec").cast("array<double>"),
                   F.col("species_vec").cast("array<double>"))
    return j.select("image_path", vec.alias("inputs"))


def predict_with_context(spark: SparkSession, base_dir: str, context_rows: int = 10000,
                         backbone: str = "dinov2_s", predictor=None) -> DataFrame:
    """Predict requested samples with an in-context regressor given a bounded labelled context.

    The context (at most ``context_rows`` training images, chosen by hashed
    uniform draws) is the predictor's whole fitted state, so it is bounded
    and broadcast; query rows are independent and are predicted in
    Arrow batches on the executors. Without a supplied predictor a
    kernel-weighted average over the context stands in.
    """
    from sward.operators.context import predict_in_context
    from sward.functions.columns import uniform
    train = training_table(spark, base_dir, backbone)
    context = (train.withColumn("__u", uniform("context/42", "image_path"))
               .orderBy("__u", "image_path").limit(context_rows).drop("__u"))
    queries, _ = query_table(spark, base_dir, backbone)
    requests = read_table(spark, base_dir, "test_requests").select("sample_id", "image_path", "target_name").distinct()
    wide = predict_in_context(context, queries, list(BIOMASS.base), predictor)
    g, c, d = F.col("pred_Dry_Green_g"), F.col("pred_Dry_Clover_g"), F.col("pred_Dry_Dead_g")
    wide = wide.withColumns({"pred_GDM_g": g + c, "pred_Dry_Total_g": (g + c) + d})
    pairs = F.array(*[F.struct(F.lit(t).alias("target_name"), F.col(f"pred_{t}").alias("pred"))
                      for t in BIOMASS.names])
    long = wide.select("image_path", F.explode(pairs).alias("s")).select("image_path", "s.*")
    return requests.join(long, ["image_path", "target_name"], "left")
