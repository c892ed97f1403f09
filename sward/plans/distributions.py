"""Distribution scores: train/test embedding drift and generator evaluation.

Real and generated image embeddings are compared by Fréchet distance, over
whole sets and over sliding windows of the label. Windows share work: each
label's vectors are summarised once, and a window merges the summaries of
the labels it spans instead of re-reading its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sward.functions.columns import usable_vector
from sward.operators import frechet as fr
from sward.plans.regression import vector_length
from sward.session import checkpoint, new_run_dir
from sward.sources.tables import read_table

SCORER_DIM = 512


def feature_drift_frechet(spark: SparkSession, base_dir: str,
                          lengths: dict[str, int] | None = None) -> DataFrame:
    """Fréchet distance between train and test vectors of each backbone."""
    fs = read_table(spark, base_dir, "feature_store")
    if lengths is None:
        lengths = {r.backbone: vector_length(spark, base_dir, r.backbone)
                   for r in fs.where("features is not null").select("backbone").distinct().orderBy("backbone").collect()}
    out = None
    for backbone, d in lengths.items():
        rows = (fs.where((F.col("backbone") == backbone) & usable_vector("features", d))
                .select("image_path", "features", "split").distinct()
                .where(F.col("split").isin("train", "test")))
        mom = fr.group_moments(rows, ["split"], "features", d)
        a = mom.where(F.col("split") == "train").select(
            F.lit(backbone).alias("backbone"), F.col("n").alias("n_a"), F.col("mean").alias("mean_a"),
            F.col("m2").alias("m2_a"))
        b = mom.where(F.col("split") == "test").select(
            F.lit(backbone).alias("backbone"), F.col("n").alias("n_b"), F.col("mean").alias("mean_b"),
            F.col("m2").alias("m2_b"))
        present = fs.where(F.col("backbone") == backbone).select("backbone").distinct()
        pairs = present.join(a, "backbone", "left").join(b, "backbone", "left")
        dist = fr.frechet_pairs(pairs, ["backbone"], d)
        part = (pairs.select("backbone", F.coalesce("n_a", F.lit(0)).cast("long").alias("n_train"),
                             F.coalesce("n_b", F.lit(0)).cast("long").alias("n_test"))
                .join(dist, "backbone"))
        out = part if out is None else out.unionByName(part)
    return out


def _scorer_sets(spark, base_dir, dim):
    """Real and generated images, one row each.

    Of several usable rows of an image the greatest counts, compared by
    assigned label, predicted label, sample number and embedding in turn.
    """
    s = read_table(spark, base_dir, "scorer_outputs").where(
        usable_vector("embedding", dim)
        & ((F.col("source") == "generated") | (F.col("source") == "real") & F.col("label_assigned").isNotNull()))
    values = ["label_assigned", "label_pred", "sample_no", "embedding"]
    one = s.groupBy("source", "model", "image_key").agg(F.max(F.struct(*values)).alias("v")).select(
        "source", "model", "image_key", "v.*")
    return one.where(F.col("source") == "real"), one.where(F.col("source") == "generated")


def _label_cell(label: Column) -> Column:
    """Whole labels as they are; all labels between two whole ones as their middle.

    Windows have whole bounds, so those labels always share their windows, and
    the number of summaries is bounded by the range of the labels.
    """
    return F.when(F.isnan(label) | (label == F.floor(label)), label).otherwise(F.floor(label) + 0.5)


def _label_moments(spark, base_dir, dim):
    """Summaries per (set, label cell): set is 'real' or a generator's model name."""
    real, gen = _scorer_sets(spark, base_dir, dim)
    rows = (real.select(F.lit("real").alias("set"), "label_assigned", "embedding")
            .unionByName(gen.select(F.col("model").alias("set"), "label_assigned", "embedding"))
            .withColumn("label_assigned", _label_cell(F.col("label_assigned"))))
    return fr.group_moments(rows, ["set", "label_assigned"], "embedding", dim)


def _spread_to_centres(df: DataFrame, label_col: str, lo_c: int, hi_c: int, radius: int) -> DataFrame:
    lo = F.greatest(F.lit(lo_c), F.ceil(F.col(label_col) - radius)).cast("int")
    hi = F.least(F.lit(hi_c), F.floor(F.col(label_col) + radius)).cast("int")
    return df.where(F.col(label_col).isNotNull() & (lo <= hi)).withColumn(
        "centre", F.explode(F.sequence(lo, hi)))


def sliding_windows(spark: SparkSession, base_dir: str, radius: int = 20, start: int = 1,
                    end: int = 185, dim: int = SCORER_DIM, label_moments: DataFrame | None = None) -> DataFrame:
    """(model, centre, n_real, n_generated, frechet, label_score) for every window.

    Tasks take chunks of consecutive centres and receive the label
    summaries their windows reach (at most one per distinct label and set,
    independent of the row count); each merges, for every centre, the
    summaries of the labels inside its window. Summaries are never copied
    once per window.
    """
    lo_c, hi_c = start + radius, end - radius
    mom = label_moments if label_moments is not None else _label_moments(spark, base_dir, dim)
    _, gen = _scorer_sets(spark, base_dir, dim)
    models = gen.select("model").distinct()
    in_range = F.col("label_assigned").isNotNull() & \
        (F.col("label_assigned") >= lo_c - radius) & (F.col("label_assigned") <= hi_c + radius)
    real = mom.where((F.col("set") == "real") & in_range).drop("set")
    gens = mom.where((F.col("set") != "real") & in_range).withColumnRenamed("set", "model")
    names = [r.model for r in models.collect()]
    windows = fr.sliding_frechet(gens, real, "model", "label_assigned", lo_c, hi_c, radius, dim,
                                 groups=names)
    grid = models.withColumn("centre", F.explode(F.sequence(F.lit(lo_c), F.lit(hi_c))))
    err = (gen.where(F.col("label_pred").isNotNull())
           .groupBy("model", "label_assigned")
           .agg(F.sum(F.abs(F.col("label_pred") - F.col("label_assigned"))).alias("__e"),
                F.count(F.lit(1)).alias("__k")))
    err_w = (_spread_to_centres(err, "label_assigned", lo_c, hi_c, radius)
             .groupBy("model", "centre").agg((F.sum("__e") / F.sum("__k")).alias("label_score")))
    out = grid.join(windows, ["model", "centre"], "left").join(err_w, ["model", "centre"], "left")
    return out.select("model", F.col("centre").cast("int"),
                      F.coalesce("n_real", F.lit(0)).cast("long").alias("n_real"),
                      F.coalesce("n_generated", F.lit(0)).cast("long").alias("n_generated"),
                      "frechet", "label_score")


def sliding_window_scores(spark: SparkSession, base_dir: str, radius: int = 20) -> DataFrame:
    """Fréchet distance and label error of each generator in every sliding label window."""
    return sliding_windows(spark, base_dir, radius)


def evaluate_generators(spark: SparkSession, base_dir: str, radius: int = 20, dim: int = SCORER_DIM,
                        out_dir: str | None = None) -> DataFrame:
    """Per generator: overall Fréchet distance, label score, and the sliding summary.

    Windows with under two rows on a side are thin: they get no distance and
    are counted in ``n_thin`` instead of scoring as a perfect 0. The
    per-window table is written partitioned by model.
    """
    mom = checkpoint(_label_moments(spark, base_dir, dim))
    windows = checkpoint(sliding_windows(spark, base_dir, radius, dim=dim, label_moments=mom))
    windows.write.mode("errorifexists").partitionBy("model").parquet(out_dir or new_run_dir(spark, "window_scores"))
    whole = fr.merge_moments(mom.drop("label_assigned"), ["set"], dim)
    # The real summary is one row; every generator's row is paired with it.
    real = whole.where(F.col("set") == "real").select(
        F.lit(0).alias("__one"), F.col("n").alias("n_a"), F.col("mean").alias("mean_a"), F.col("m2").alias("m2_a"))
    gens = whole.where(F.col("set") != "real").select(
        F.lit(0).alias("__one"), F.col("set").alias("model"), F.col("n").alias("n_b"),
        F.col("mean").alias("mean_b"), F.col("m2").alias("m2_b"))
    pairs = gens.join(F.broadcast(real), "__one", "left").drop("__one")
    overall = fr.frechet_pairs(pairs, ["model"], dim)
    _, gen = _scorer_sets(spark, base_dir, dim)
    label = gen.where(F.col("label_pred").isNotNull()).groupBy("model").agg(
        F.avg(F.abs(F.col("label_pred") - F.col("label_assigned"))).alias("label_score_mean"),
        F.stddev_pop(F.abs(F.col("label_pred") - F.col("label_assigned"))).alias("label_score_std"))
    counts = gen.groupBy("model").agg(F.count(F.lit(1)).alias("n_generated"))
    slide = windows.groupBy("model").agg(
        F.avg("frechet").alias("sliding_mean"), F.stddev_pop("frechet").alias("sliding_std"),
        F.min("frechet").alias("sliding_min"), F.max("frechet").alias("sliding_max"),
        F.count_if(F.col("frechet").isNull()).alias("n_thin"))
    return (counts.join(overall, "model", "left").join(label, "model", "left").join(slide, "model", "left")
            .select("model", "n_generated", "frechet", "label_score_mean", "label_score_std",
                    "sliding_mean", "sliding_std", "sliding_min", "sliding_max", "n_thin"))
