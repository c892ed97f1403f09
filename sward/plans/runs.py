"""Scoring of stored regressor runs, the submission file and the mean baseline.

A run is a (model, backbone) pair in the long prediction table. Its
out-of-fold (``cv``) rows are scored against the measured biomass: per
target R-squared, the weighted global R-squared over the stacked targets,
the weighted sum of per-target scores, error means, per-fold scores and a
leaderboard.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sward.operators import metrics
from sward.operators.quality import DataQualityError
from sward.operators.targets import BIOMASS, TargetSpec
from sward.session import new_run_dir
from sward.sources.tables import read_table

log = logging.getLogger("sward")

RUN = ["model", "backbone"]


def truth_wide(long: DataFrame, spec: TargetSpec = BIOMASS) -> DataFrame:
    """Measured truth per image: each base target's single distinct non-null value.

    A base target counts only when all of the image's non-null values agree
    (min equals max), so a conflicting or missing base leaves the image out.
    Composites are rebuilt as sums of the bases.
    """
    aggs = []
    for b in spec.base:
        v = F.when(F.col("target_name") == b, F.col("target"))
        aggs += [F.min(v).alias(f"__lo_{b}"), F.max(v).alias(f"__hi_{b}")]
    per = long.groupBy("image_path").agg(*aggs)
    cond = None
    for b in spec.base:
        c = F.col(f"__lo_{b}").isNotNull() & (F.col(f"__lo_{b}") == F.col(f"__hi_{b}"))
        cond = c if cond is None else cond & c
    out = per.where(cond).select("image_path", *[F.col(f"__lo_{b}").alias(b) for b in spec.base])
    return _biomass_composites(out, spec)


def _biomass_composites(df: DataFrame, spec: TargetSpec, prefix: str = "") -> DataFrame:
    # GDM = green + clover, total = GDM + dead, in that order of addition.
    if spec is BIOMASS:
        g, c, d = (F.col(prefix + "Dry_Green_g"), F.col(prefix + "Dry_Clover_g"),
                   F.col(prefix + "Dry_Dead_g"))
        return df.withColumns({prefix + "GDM_g": g + c, prefix + "Dry_Total_g": (g + c) + d})
    return df.withColumns(spec.composite_columns(prefix))


def run_predictions_wide(preds: DataFrame, spec: TargetSpec = BIOMASS) -> DataFrame:
    """Per run and image: the one non-null prediction of each target, and its fold.

    Exact repeats count once. ``ok`` holds when every target has exactly one
    non-null prediction; ``fold`` is set when all rows agree on it.
    """
    d = preds.distinct()
    aggs = []
    for t in spec.names:
        is_t = F.col("target_name") == t
        aggs += [F.count_if(is_t & F.col("pred").isNotNull()).alias(f"__n_{t}"),
                 F.max(F.when(is_t, F.col("pred"))).alias(f"p_{t}")]
    per = d.groupBy(*RUN, "image_path").agg(*aggs, F.min("fold").alias("__f0"), F.max("fold").alias("__f1"))
    ok = None
    for t in spec.names:
        c = F.col(f"__n_{t}") == 1
        ok = c if ok is None else ok & c
    return per.select(*RUN, "image_path", *[f"p_{t}" for t in spec.names],
                      ok.alias("ok"),
                      F.when(F.col("__f0") == F.col("__f1"), F.col("__f0")).alias("fold"))


def scored_rows(spark: SparkSession, base_dir: str, spec: TargetSpec = BIOMASS,
                split: str = "cv") -> DataFrame:
    """Long (run, image, target, y, p) rows of images scored for each run."""
    preds = read_table(spark, base_dir, "predictions_long").where(F.col("split") == split)
    pw = run_predictions_wide(preds, spec).where("ok")
    truth = truth_wide(read_table(spark, base_dir, "biomass_long"), spec)
    j = pw.join(truth, "image_path")
    pairs = F.array(*[F.struct(F.lit(t).alias("target_name"), F.col(t).alias("y"),
                               F.col(f"p_{t}").alias("p")) for t in spec.names])
    return j.select(*RUN, "image_path", "fold", F.explode(pairs).alias("s")).select(
        *RUN, "image_path", "fold", "s.target_name", "s.y", "s.p")


def _weights(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "target_spec").select("target_name", "weight")


def r2_per_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """R-squared per run and target on out-of-fold predictions."""
    mom = metrics.target_moments(scored_rows(spark, base_dir), RUN)
    return metrics.r2_per_target(mom, RUN)


def r2_global_weighted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted R-squared over the five targets stacked, one mean for all."""
    mom = metrics.target_moments(scored_rows(spark, base_dir), RUN)
    return metrics.r2_global_weighted(mom, _weights(spark, base_dir), RUN)


def r2_target_weighted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of per-target R-squared times the target weights."""
    per = r2_per_target(spark, base_dir)
    return metrics.r2_target_weighted(per, _weights(spark, base_dir), RUN)


def regression_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute and squared error per run and target."""
    mom = metrics.target_moments(scored_rows(spark, base_dir), RUN)
    return mom.select(*RUN, "target_name", F.col("n").alias("n_images"), "mae", "mse")


def fold_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted global R-squared of every fold of every run."""
    rows = scored_rows(spark, base_dir).where(F.col("fold").isNotNull())
    keys = [*RUN, "fold"]
    mom = metrics.target_moments(rows, keys)
    return metrics.r2_global_weighted(mom, _weights(spark, base_dir), keys).select(
        *keys, "n_images", F.col("value").alias("r2_global_weighted"))


def rank_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leaderboard: runs by pooled weighted R-squared; ties share a rank, nulls last."""
    runs = (read_table(spark, base_dir, "predictions_long").where(F.col("split") == "cv")
            .select(*RUN).distinct())
    g = r2_global_weighted(spark, base_dir).select(*RUN, F.col("value").alias("r2_global_weighted"))
    t = r2_target_weighted(spark, base_dir).select(*RUN, F.col("value").alias("r2_target_weighted"))
    board = runs.join(g, RUN, "left").join(t, RUN, "left")
    w = Window.orderBy(F.col("r2_global_weighted").desc_nulls_last())
    return board.withColumn("rank", F.rank().over(w).cast("int"))


def _scored_sql(fold_filter: str = "") -> str:
    base = BIOMASS.base
    tb = ", ".join(
        f"CASE WHEN min(target) FILTER (WHERE target_name = '{b}') = max(target) FILTER "
        f"(WHERE target_name = '{b}') THEN min(target) FILTER (WHERE target_name = '{b}') END AS {b}"
        for b in base)
    names = BIOMASS.names
    pi = ", ".join(f"count(pred) FILTER (WHERE target_name = '{t}') AS n_{t}, "
                   f"max(pred) FILTER (WHERE target_name = '{t}') AS p_{t}" for t in names)
    ok = " AND ".join(f"n_{t} = 1" for t in names)
    unions = "\nUNION ALL\n".join(
        f"SELECT model, backbone, image_path, fold, '{t}' AS target_name, {t} AS y, p_{t} AS p FROM sc"
        for t in names)
    return f"""
WITH tb AS (SELECT image_path, {tb} FROM biomass_long GROUP BY image_path),
truth AS (SELECT image_path, Dry_Clover_g, Dry_Dead_g, Dry_Green_g, Dry_Green_g + Dry_Clover_g AS GDM_g,
                 (Dry_Green_g + Dry_Clover_g) + Dry_Dead_g AS Dry_Total_g
          FROM tb WHERE Dry_Clover_g IS NOT NULL AND Dry_Dead_g IS NOT NULL AND Dry_Green_g IS NOT NULL),
pr AS (SELECT DISTINCT * FROM predictions_long WHERE split = 'cv'),
pi AS (SELECT model, backbone, image_path, {pi},
              CASE WHEN min(fold) = max(fold) THEN min(fold) END AS fold
       FROM pr GROUP BY model, backbone, image_path),
sc AS (SELECT * FROM pi JOIN truth USING (image_path) WHERE {ok} {fold_filter}),
scored AS ({unions})
"""


SCORED_SQL = _scored_sql()

R2_PER_TARGET_SQL = SCORED_SQL + """,
m AS (SELECT *, avg(y) OVER (PARTITION BY model, backbone, target_name) AS my FROM scored)
SELECT model, backbone, target_name, count(*) AS n_images,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN sum(pow(y - my, 2)) = 0 THEN CASE WHEN sum(pow(y - p, 2)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(pow(y - p, 2)) / sum(pow(y - my, 2)) END AS r2
FROM m GROUP BY model, backbone, target_name
"""


def _global_sql(keys: str, value_name: str) -> str:
    return f""",
w AS (SELECT s.*, ts.weight FROM scored s JOIN target_spec ts USING (target_name)),
mm AS (SELECT {keys}, sum(weight * y) / sum(weight) AS m FROM w GROUP BY {keys}),
x AS (SELECT w.*, mm.m FROM w JOIN mm USING ({keys}))
SELECT {keys}, count(DISTINCT image_path) AS n_images,
       CASE WHEN sum(weight * pow(y - m, 2)) = 0 THEN 0.0
            ELSE 1 - sum(weight * pow(y - p, 2)) / sum(weight * pow(y - m, 2)) END AS {value_name}
FROM x GROUP BY {keys}
"""


R2_GLOBAL_WEIGHTED_SQL = SCORED_SQL + _global_sql("model, backbone", "value")

FOLD_SCORES_SQL = _scored_sql("AND fold IS NOT NULL") + _global_sql("model, backbone, fold", "r2_global_weighted")

R2_TARGET_WEIGHTED_SQL = f"""
WITH per AS ({R2_PER_TARGET_SQL})
SELECT model, backbone, CASE WHEN count(*) FILTER (WHERE r2 IS NULL) > 0 THEN NULL
                             ELSE sum(weight * r2) END AS value
FROM per JOIN target_spec USING (target_name) GROUP BY model, backbone
"""

REGRESSION_ERRORS_SQL = SCORED_SQL + """
SELECT model, backbone, target_name, count(*) AS n_images, avg(abs(y - p)) AS mae, avg(pow(y - p, 2)) AS mse
FROM scored GROUP BY model, backbone, target_name
"""

RANK_RUNS_SQL = f"""
WITH g AS ({R2_GLOBAL_WEIGHTED_SQL}), t AS ({R2_TARGET_WEIGHTED_SQL}),
runs AS (SELECT DISTINCT model, backbone FROM predictions_long WHERE split = 'cv'),
b AS (SELECT runs.model, runs.backbone, g.value AS r2_global_weighted, t.value AS r2_target_weighted
      FROM runs LEFT JOIN g USING (model, backbone) LEFT JOIN t USING (model, backbone))
SELECT *, CAST(rank() OVER (ORDER BY r2_global_weighted DESC NULLS LAST) AS INT) AS rank FROM b
"""


# ---------------------------------------------------------------- submission

def fill_template(template: DataFrame, preds: DataFrame, strict: bool = True) -> tuple[DataFrame, int]:
    """Left-join the template to one run's long predictions on sample_id.

    Exact repeats of a prediction count once; a sample_id that still has two
    different predictions raises. Predictions outside the template are
    dropped; template ids without a prediction keep null values and are
    counted.
    """
    p = preds.select("sample_id", "image_path", "target_name", "pred").distinct()
    clash = p.groupBy("sample_id").count().where("count > 1").limit(1).collect()
    if clash and strict:
        raise DataQualityError(f"sample_id {clash[0]['sample_id']} has two different predictions")
    out = (template.select("sample_id").join(p, "sample_id", "left")
           .select("sample_id", "image_path", "target_name", F.col("pred").alias("target")))
    n_missing = out.where(F.col("target").isNull()).count()
    return out, n_missing


def write_submission(df: DataFrame, out_dir: str) -> None:
    """Write a CSV folder with a header line (one part file per partition)."""
    df.write.mode("errorifexists").option("header", True).csv(out_dir)


def fill_submission(spark: SparkSession, base_dir: str, model: str = "extra_trees",
                    backbone: str = "dinov2_s", out_dir: str | None = None) -> DataFrame:
    """Submission rows for one stored run, written as CSV; missing ids are reported."""
    template = read_table(spark, base_dir, "submission_template")
    preds = (read_table(spark, base_dir, "predictions_long")
             .where((F.col("model") == model) & (F.col("backbone") == backbone) & (F.col("split") == "test")))
    out, n_missing = fill_template(template, preds)
    if n_missing:
        log.warning("%d template ids have no prediction", n_missing)
    write_submission(out, out_dir or new_run_dir(spark, "submission"))
    return out


FILL_SUBMISSION_SQL = """
WITH p AS (SELECT DISTINCT sample_id, image_path, target_name, pred FROM predictions_long
           WHERE model = 'extra_trees' AND backbone = 'dinov2_s' AND split = 'test')
SELECT t.sample_id, p.image_path, p.target_name, p.pred AS target
FROM submission_template t LEFT JOIN p USING (sample_id)
"""


# ---------------------------------------------------------------- mean baseline

def mean_regressor(spark: SparkSession, base_dir: str, spec: TargetSpec = BIOMASS) -> DataFrame:
    """Predict every test image's bases as the training means; composites are sums.

    The fitted model is three numbers, so it is collected and applied as
    literals: no join between the test images and the training table.
    """
    truth = truth_wide(read_table(spark, base_dir, "biomass_long"), spec)
    means = truth.agg(*[F.avg(b).alias(b) for b in spec.base]).collect()[0]
    tests = read_table(spark, base_dir, "test_requests").select("image_path").distinct()
    wide = tests.withColumns({b: F.lit(means[b]).cast("double") for b in spec.base})
    wide = _biomass_composites(wide, spec)
    pairs = F.array(*[F.struct(F.lit(t).alias("target_name"), F.col(t).alias("pred")) for t in spec.names])
    return wide.select("image_path", F.explode(pairs).alias("s")).select("image_path", "s.target_name", "s.pred")


MEAN_REGRESSOR_SQL = """
WITH tb AS (SELECT image_path,
  CASE WHEN min(target) FILTER (WHERE target_name = 'Dry_Clover_g') = max(target) FILTER (WHERE target_name = 'Dry_Clover_g') THEN min(target) FILTER (WHERE target_name = 'Dry_Clover_g') END AS c,
  CASE WHEN min(target) FILTER (WHERE target_name = 'Dry_Dead_g') = max(target) FILTER (WHERE target_name = 'Dry_Dead_g') THEN min(target) FILTER (WHERE target_name = 'Dry_Dead_g') END AS d,
  CASE WHEN min(target) FILTER (WHERE target_name = 'Dry_Green_g') = max(target) FILTER (WHERE target_name = 'Dry_Green_g') THEN min(target) FILTER (WHERE target_name = 'Dry_Green_g') END AS g
  FROM biomass_long GROUP BY image_path),
mu AS (SELECT avg(c) AS c, avg(d) AS d, avg(g) AS g FROM tb
       WHERE c IS NOT NULL AND d IS NOT NULL AND g IS NOT NULL),
t AS (SELECT DISTINCT image_path FROM test_requests)
SELECT image_path, 'Dry_Clover_g' AS target_name, c AS pred FROM t, mu
UNION ALL SELECT image_path, 'Dry_Dead_g', d FROM t, mu
UNION ALL SELECT image_path, 'Dry_Green_g', g FROM t, mu
UNION ALL SELECT image_path, 'GDM_g', g + c FROM t, mu
UNION ALL SELECT image_path, 'Dry_Total_g', (g + c) + d FROM t, mu
"""
