"""What stored runs are worth: paired comparisons, a blend of runs, and prediction intervals.

A run is a (model, backbone) pair in the long prediction table; its
out-of-fold rows are scored as in ``sward.plans.runs``.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sward.functions.grouping import rank_within_groups
from sward.plans.runs import RUN, scored_rows, write_submission
from sward.session import new_run_dir, stored
from sward.sources.tables import read_table

log = logging.getLogger("sward")

#: Images that one task resamples together.
BLOCK_IMAGES = 4096
SUMS = ["sse_a", "sse_b", "wy", "wyy"]


def _weighted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored rows with the weight of their target."""
    weights = read_table(spark, base_dir, "target_spec").select("target_name", "weight")
    return scored_rows(spark, base_dir).join(weights, "target_name")


# ---------------------------------------------------------------- paired comparison

def block_counts(n: int, block: int, draws: int, seed: int) -> np.ndarray:
    """How many of ``n`` images drawn with replacement fall into one block, for each of ``draws`` resamples.

    The images are halved again and again, each half getting a binomial share, so
    blocks agree on one exact multinomial draw without exchanging anything.
    """
    first, last = 0, -(-n // BLOCK_IMAGES)
    counts = np.full(draws, n)
    while last - first > 1:
        middle = (first + last) // 2
        size = min(n, last * BLOCK_IMAGES) - first * BLOCK_IMAGES
        left = np.random.default_rng([seed, first, last]).binomial(counts, (middle - first) * BLOCK_IMAGES / size)
        if block < middle:
            last, counts = middle, left
        else:
            first, counts = middle, counts - left
    return counts


def resampled_sums(images: DataFrame, keys: list[str], values: list[str], draws: int, seed: int) -> DataFrame:
    """(keys, draw, values): sums over resamples of each group's images, drawn with replacement.

    ``images`` has one row per group and image (``image_path``). Every resample
    has as many images as the group. Draws depend on the seed and the order of
    paths only, not on how rows are spread over tasks.
    """
    placed = rank_within_groups(images, keys, ["image_path"], "place", "size")
    blocks = placed.withColumn("block", F.floor((F.col("place") - 1) / BLOCK_IMAGES))
    names = [*keys, "draw", *values]

    def resample(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        block = table["block"][0].as_py()
        counts = block_counts(table["size"][0].as_py(), block, draws, seed)
        own = np.full(len(table), 1 / len(table))
        # One stream of draws for each block, apart from those of the halves.
        times = np.random.default_rng([seed, block]).multinomial(counts, own)
        sums = times @ np.column_stack([table[v].to_numpy() for v in values])
        return pa.table([*[pa.array([table[k][0].as_py()] * draws, table[k].type) for k in keys],
                         np.arange(draws), *sums.T], names)

    types = {f.name: f.dataType.simpleString() for f in images.schema}
    schema = ", ".join([*[f"{k} {types[k]}" for k in keys], "draw long", *[f"{v} double" for v in values]])
    return (blocks.groupBy(*keys, "block").applyInArrow(resample, schema)
            .groupBy(*keys, "draw").agg(*[F.sum(v).alias(v) for v in values]))


def compare_runs_paired(spark: SparkSession, base_dir: str, draws: int = 4000, seed: int = 2026) -> DataFrame:
    """Difference in weighted R-squared of every two runs, with its 95 percent limits under resampling.

    Both runs are scored on the images that they share. Limits are rounded to 12
    decimals, so that the order in which sums are added does not show.
    """
    w, y = F.col("weight"), F.col("y")
    per_image = stored(_weighted(spark, base_dir).groupBy(*RUN, "image_path").agg(
        F.sum(w * (y - F.col("p")) ** 2).alias("sse"), F.sum(w * y).alias("wy"), F.sum(w * y * y).alias("wyy"),
        F.sum(w).alias("w")).withColumn("run", F.concat_ws("/", *RUN)).drop(*RUN))
    a = per_image.select("image_path", F.col("run").alias("run_a"), F.col("sse").alias("sse_a"), "wy", "wyy", "w")
    b = per_image.select("image_path", F.col("run").alias("run_b"), F.col("sse").alias("sse_b"))
    pairs = stored(a.join(b, "image_path").where("run_a < run_b"))
    keys = ["run_a", "run_b"]
    totals = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_images"), F.sum("w").alias("w"),
                                      *[F.sum(c).alias(c) for c in SUMS])
    spread = F.col("wyy") - F.col("wy") ** 2 / F.col("w")
    difference = F.when(spread > 0, (F.col("sse_b") - F.col("sse_a")) / spread).otherwise(0.0)
    resampled = (resampled_sums(pairs, keys, SUMS, draws, seed).join(totals.select(*keys, "w"), keys)
                 .groupBy(*keys).agg(F.percentile(difference, F.array(F.lit(0.025), F.lit(0.975))).alias("limits")))
    return totals.select(*keys, "n_images", difference.alias("difference")).join(resampled, keys).select(
        *keys, "n_images", "difference", F.round(F.col("limits")[0], 12).alias("lower"),
        F.round(F.col("limits")[1], 12).alias("upper"))


# ---------------------------------------------------------------- blend

def simplex_weights(errors: np.ndarray) -> np.ndarray:
    """The a >= 0 with sum 1 that minimise a' E a, for a matrix E of summed products of errors.

    Starts from the best single run and moves weight between two runs at a time
    by the exact best step, so the result is never worse than a single run.
    """
    k = len(errors)
    a = np.zeros(k)
    a[np.argmin(np.diag(errors))] = 1
    for _ in range(10_000):
        moved = 0.0
        for i in range(k):
            for j in range(i):
                curve = errors[i, i] + errors[j, j] - 2 * errors[i, j]
                slope = (errors[j] - errors[i]) @ a
                if curve > 0:
                    step = np.clip(slope / curve, -a[i], a[j])
                    a[i], a[j] = a[i] + step, a[j] - step
                    moved = max(moved, abs(step))
        if moved < 1e-14:
            break
    return a / a.sum()


def blend_weights(spark: SparkSession, base_dir: str) -> list[tuple[str, str, float, float]]:
    """(model, backbone, weight, R-squared alone) of every run, then the blend's R-squared as ('blend', '', 1, r2).

    Runs are those with both out-of-fold and test predictions; they are fitted
    on the images scored for all of them. Without such images all weigh the same.
    """
    preds = read_table(spark, base_dir, "predictions_long")
    runs = [tuple(r) for r in preds.groupBy(*RUN).agg(F.count_if(F.col("split") == "cv").alias("cv"),
                                                      F.count_if(F.col("split") == "test").alias("test"))
            .where("cv > 0 and test > 0").select(*RUN).orderBy(*RUN).collect()]
    if not runs:
        return []
    error = F.col("y") - F.col("p")
    own = [F.max(F.when((F.col("model") == m) & (F.col("backbone") == b), error)).alias(f"e{i}")
           for i, (m, b) in enumerate(runs)]
    rows = (_weighted(spark, base_dir).groupBy("image_path", "target_name").agg(
        F.max("weight").alias("w"), F.max("y").alias("y"), *own).dropna(subset=[f"e{i}" for i in range(len(runs))]))
    products = {(i, j): F.sum(F.col("w") * F.col(f"e{i}") * F.col(f"e{j}")).alias(f"p{i}_{j}")
                for i in range(len(runs)) for j in range(i + 1)}
    sums = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("w").alias("w"), F.sum(F.col("w") * F.col("y")).alias("wy"),
                    F.sum(F.col("w") * F.col("y") ** 2).alias("wyy"), *products.values()).first()
    if not sums.n:
        return [(m, b, 1 / len(runs), float("nan")) for m, b in runs]
    errors = np.array([[sums[f"p{max(i, j)}_{min(i, j)}"] for j in range(len(runs))] for i in range(len(runs))])
    a = simplex_weights(errors)
    spread = sums.wyy - sums.wy ** 2 / sums.w
    score = lambda sse: float(1 - sse / spread) if spread > 0 else 0.0
    return [(m, b, float(a[i]), score(errors[i, i])) for i, (m, b) in enumerate(runs)] + [
        ("blend", "", 1.0, score(a @ errors @ a))]


def blend_runs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Submission that mixes the stored runs by the weights that fit the out-of-fold truth best.

    Writes the submission as a CSV folder, and the weights and scores beside it.
    A template id for which any run lacks one definite prediction has no target.
    """
    scores = blend_weights(spark, base_dir)
    out_dir = out_dir or new_run_dir(spark, "blend")
    for model, backbone, weight, r2 in scores:
        log.info("%s/%s: weight %.4f, out-of-fold R-squared %.4f", model, backbone, weight, r2)
    spark.createDataFrame(scores, "model string, backbone string, weight double, r2_global_weighted double"
                          ).write.option("header", True).csv(f"{out_dir}/weights")
    pred = F.nanvl(F.col("pred"), F.lit(None))
    parts, definite = [], F.lit(bool(scores))
    aggregates = []
    for i, (model, backbone, weight, _) in enumerate(s for s in scores if s[1] or s[0] != "blend"):
        mine = (F.col("model") == model) & (F.col("backbone") == backbone)
        aggregates += [F.min(F.when(mine, pred)).alias(f"lo{i}"), F.max(F.when(mine, pred)).alias(f"hi{i}"),
                       F.count_if(mine & pred.isNull()).alias(f"none{i}")]
        definite &= (F.col(f"lo{i}") == F.col(f"hi{i}")) & (F.col(f"none{i}") == 0)
        parts.append(F.col(f"lo{i}") * weight)
    template = read_table(spark, base_dir, "submission_template").select("sample_id")
    if not parts:
        return template.withColumn("target", F.lit(None).cast("double"))
    tests = read_table(spark, base_dir, "predictions_long").where("split = 'test'").groupBy("sample_id").agg(*aggregates)
    blended = stored(template.join(tests, "sample_id", "left")
                     .select("sample_id", F.when(definite, sum(parts[1:], parts[0])).alias("target")))
    missing = blended.where("target is null").count()
    if missing:
        log.warning("%d template ids have no blended target", missing)
    write_submission(blended, f"{out_dir}/submission")
    return blended


# ---------------------------------------------------------------- intervals

def prediction_intervals(spark: SparkSession, base_dir: str, tenths: int = 9) -> DataFrame:
    """Test predictions with an interval that holds ``tenths`` of ten new truths, from the run's own errors.

    The half width is the k-th smallest out-of-fold error of the run and target,
    k = tenths * (n + 1) / 10 rounded up, and null where n images are too few.
    Errors are ranked over ranges, so no task gathers a run.
    """
    keys = [*RUN, "target_name"]
    errors = scored_rows(spark, base_dir).select(*keys, "image_path", F.abs(F.col("y") - F.col("p")).alias("half_width"))
    widths = (rank_within_groups(errors, keys, ["half_width", "image_path"], "place", "n")
              .where(F.col("place") == F.ceil(tenths * (F.col("n") + 1) / 10)).select(*keys, "half_width"))
    tests = (read_table(spark, base_dir, "predictions_long").where("split = 'test' and pred is not null and not isnan(pred)")
             .select(*RUN, "image_path", "target_name", "pred").distinct())
    low, high = F.col("pred") - F.col("half_width"), F.col("pred") + F.col("half_width")
    return tests.join(widths, keys, "left").select(
        *RUN, "image_path", "target_name", "pred", "half_width",
        F.when(low < 0, 0.0).otherwise(low).alias("lower"), F.when(high < 0, 0.0).otherwise(high).alias("upper"))


PREDICTION_INTERVALS_SQL = """
WITH tb AS (SELECT image_path,
  CASE WHEN min(target) FILTER (target_name = 'Dry_Clover_g') = max(target) FILTER (target_name = 'Dry_Clover_g')
       THEN min(target) FILTER (target_name = 'Dry_Clover_g') END AS c,
  CASE WHEN min(target) FILTER (target_name = 'Dry_Dead_g') = max(target) FILTER (target_name = 'Dry_Dead_g')
       THEN min(target) FILTER (target_name = 'Dry_Dead_g') END AS d,
  CASE WHEN min(target) FILTER (target_name = 'Dry_Green_g') = max(target) FILTER (target_name = 'Dry_Green_g')
       THEN min(target) FILTER (target_name = 'Dry_Green_g') END AS g
  FROM biomass_long GROUP BY image_path),
truth AS (
  SELECT image_path, unnest(['Dry_Clover_g', 'Dry_Dead_g', 'Dry_Green_g', 'GDM_g', 'Dry_Total_g']) AS target_name,
         unnest([c, d, g, g + c, (g + c) + d]) AS y
  FROM tb WHERE c IS NOT NULL AND d IS NOT NULL AND g IS NOT NULL),
cv AS (SELECT DISTINCT * FROM predictions_long WHERE split = 'cv'),
one AS (SELECT model, backbone, image_path, target_name, max(pred) AS p FROM cv
        GROUP BY ALL HAVING count(pred) = 1),
whole AS (SELECT model, backbone, image_path FROM one GROUP BY ALL HAVING count(*) = 5),
e AS (SELECT model, backbone, target_name, abs(y - p) AS err,
             row_number() OVER (PARTITION BY model, backbone, target_name ORDER BY abs(y - p)) AS place,
             count(*) OVER (PARTITION BY model, backbone, target_name) AS n
      FROM one JOIN whole USING (model, backbone, image_path) JOIN truth USING (image_path, target_name)),
k AS (SELECT model, backbone, target_name, err AS half_width FROM e WHERE place = (9 * (n + 1) + 9) // 10)
SELECT model, backbone, image_path, target_name, pred, half_width,
       greatest(pred - half_width, CASE WHEN half_width IS NOT NULL THEN 0 END) AS lower,
       greatest(pred + half_width, CASE WHEN half_width IS NOT NULL THEN 0 END) AS upper
FROM (SELECT DISTINCT model, backbone, image_path, target_name, pred FROM predictions_long
      WHERE split = 'test' AND pred IS NOT NULL AND NOT isnan(pred)) LEFT JOIN k USING (model, backbone, target_name)
"""
