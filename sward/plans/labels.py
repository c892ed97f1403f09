"""Jobs over the continuous label of the packed training images.

Labels are whole grams of total biomass (1..185 by default) and are
normalised by the range end. These jobs balance, bin, window and profile
them, and build the neighbourhood ("vicinity") pairs used to train
label-conditioned generators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sward.functions.columns import uniform
from sward.functions.grouping import rank_within_groups
from sward.functions.ranking import global_rank
from sward.operators.labels import (class_of, label_bins_from, on_grid, vicinity_join,
                                    window_centre_counts)
from sward.sources.tables import read_table

END_LABEL = 185


def _packed(spark, base_dir):
    return read_table(spark, base_dir, "packed_images")


def training_rows(packed: DataFrame) -> DataFrame:
    """Distinct (image_path, label) of split train with a non-null label."""
    return (packed.where((F.col("split") == "train") & F.col("label").isNotNull())
            .select("image_path", "label").distinct())


TRAINING_ROWS_SQL = """
SELECT DISTINCT image_path, label FROM packed_images WHERE split = 'train' AND label IS NOT NULL
"""


def label_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Images per split, labelled images, and the label range."""
    p = _packed(spark, base_dir)
    return p.groupBy("split").agg(
        F.count_distinct("image_path").alias("n_images"),
        F.count_distinct(F.when(F.col("label").isNotNull(), F.col("image_path"))).alias("n_labelled"),
        F.min("label").alias("min_label"), F.max("label").alias("max_label"))


LABEL_PROFILE_SQL = """
SELECT split, count(DISTINCT image_path) AS n_images,
       count(DISTINCT image_path) FILTER (WHERE label IS NOT NULL) AS n_labelled,
       min(label) AS min_label, max(label) AS max_label
FROM packed_images GROUP BY split
"""


def label_bins(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """K classes holding equal numbers of distinct training labels."""
    train = _packed(spark, base_dir).where((F.col("split") == "train") & F.col("label").isNotNull())
    return label_bins_from(train.select("label"), k)


def _label_bins_sql(k: int = 20) -> str:
    return f"""
WITH t AS (SELECT label FROM packed_images WHERE split = 'train' AND label IS NOT NULL),
u AS (SELECT label, count(*) AS n FROM t GROUP BY label),
r AS (SELECT label, n, row_number() OVER (ORDER BY label) AS rk, count(*) OVER () AS nu FROM u),
c AS (SELECT label, n, least((rk - 1) // (nu // {k}), {k} - 1) AS class_id FROM r),
g AS (SELECT class_id, min(label) AS lo, count(*) AS n_labels, sum(n) AS n_rows, max(label) AS top
      FROM c GROUP BY class_id),
h AS (SELECT *, coalesce(lead(lo) OVER (ORDER BY class_id),
                         (SELECT max(label) FROM t)) AS hi FROM g)
SELECT CAST(class_id AS INT) AS class_id, lo, hi, (lo + hi) / 2 AS midpoint,
       n_labels, CAST(n_rows AS BIGINT) AS n_rows FROM h
"""


LABEL_BINS_SQL = _label_bins_sql()


def assign_class(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Class of every packed image, from bins cut on the training labels."""
    p = _packed(spark, base_dir)
    bins = label_bins_from(p.where((F.col("split") == "train") & F.col("label").isNotNull())
                           .select("label"), k)
    cuts = [r.lo for r in bins.orderBy("class_id").select("lo").collect()]
    top = bins.agg(F.max("hi")).collect()[0][0]
    rows = p.select("image_path", "split", "label").distinct()
    return rows.withColumn("class_id", class_of(F.col("label"), cuts + [top]))


ASSIGN_CLASS_SQL = f"""
WITH b AS ({_label_bins_sql()}),
cut AS (SELECT class_id, lo, hi, class_id = (SELECT max(class_id) FROM b) AS last FROM b),
r AS (SELECT DISTINCT image_path, split, label FROM packed_images)
SELECT r.image_path, r.split, r.label,
       (SELECT CAST(class_id AS INT) FROM cut
        WHERE r.label >= cut.lo AND (r.label < cut.hi OR (cut.last AND r.label <= cut.hi))) AS class_id
FROM r
"""


def vicinity_width(spark: SparkSession, base_dir: str, multiplier: float = 2.0,
                   end: float = END_LABEL) -> DataFrame:
    """Largest gap between neighbouring distinct normalised labels, and both kappas."""
    labels = (_packed(spark, base_dir).where((F.col("split") == "train") & F.col("label").isNotNull())
              .select((F.col("label") / F.lit(float(end))).alias("y")).distinct())
    ranked = global_rank(labels, ["y"], "r")
    nxt = ranked.select((F.col("r") - 1).alias("r"), F.col("y").alias("y_next"))
    gaps = ranked.join(nxt, "r", "left")
    out = gaps.agg(F.count(F.lit(1)).alias("n_labels"),
                   F.coalesce(F.max(F.col("y_next") - F.col("y")), F.lit(0.0)).alias("max_gap"))
    base = F.lit(float(multiplier)) * F.col("max_gap")
    return out.select("n_labels", "max_gap", base.alias("kappa_hard"),
                      F.when(base != 0, F.lit(1.0) / (base * base)).alias("kappa_soft"))


VICINITY_WIDTH_SQL = """
WITH y AS (SELECT DISTINCT label / 185.0 AS y FROM packed_images WHERE split = 'train' AND label IS NOT NULL),
g AS (SELECT y, lead(y) OVER (ORDER BY y) - y AS gap FROM y)
SELECT count(*) AS n_labels, coalesce(max(gap), 0) AS max_gap, 2 * coalesce(max(gap), 0) AS kappa_hard,
       CASE WHEN coalesce(max(gap), 0) <> 0 THEN 1 / ((2 * max(gap)) * (2 * max(gap))) END AS kappa_soft
FROM g
"""


def cap_per_label_rows(packed: DataFrame, start: int = 1, end: int = END_LABEL, step: int = 2,
                       n_per_label: int = 10) -> DataFrame:
    """At most n images per grid label, the smallest paths first."""
    rows = training_rows(packed).where(on_grid(F.col("label"), start, end, step))
    w = Window.partitionBy("label").orderBy("image_path")
    return (rows.withColumn("rank_in_label", F.row_number().over(w))
            .where(F.col("rank_in_label") <= n_per_label)
            .select("image_path", "label", F.col("rank_in_label").cast("int")))


def cap_per_label(spark: SparkSession, base_dir: str, start: int = 1, end: int = END_LABEL,
                  step: int = 2, n_per_label: int = 10) -> DataFrame:
    """Balance the training set: grid labels only, at most n images each.

    The rank filter is a per-group limit, so Spark keeps only the first n rows
    of each label in every partition before the shuffle; a label holding most
    of the table still moves at most n rows per partition.
    """
    return cap_per_label_rows(_packed(spark, base_dir), start, end, step, n_per_label)


CAP_PER_LABEL_SQL = """
WITH t AS (SELECT DISTINCT image_path, label FROM packed_images WHERE split = 'train' AND label IS NOT NULL),
g AS (SELECT * FROM t WHERE label >= 1 AND label <= 185 AND (label - 1) % 2 = 0),
r AS (SELECT image_path, label, CAST(row_number() OVER (PARTITION BY label ORDER BY image_path) AS INT)
             AS rank_in_label FROM g)
SELECT * FROM r WHERE rank_in_label <= 10
"""


def kernel_bandwidth(spark: SparkSession, base_dir: str, end: float = END_LABEL) -> DataFrame:
    """Rule-of-thumb jitter width: 1.06 * population std * n^(-1/5) of capped labels."""
    capped = cap_per_label_rows(_packed(spark, base_dir))
    y = F.col("label") / F.lit(float(end))
    return capped.agg(F.count(F.lit(1)).alias("n"),
                      (F.lit(1.06) * F.stddev_pop(y) * F.pow(F.count(F.lit(1)), F.lit(-0.2))).alias("sigma"))


KERNEL_BANDWIDTH_SQL = f"""
WITH c AS ({CAP_PER_LABEL_SQL})
SELECT count(*) AS n, 1.06 * stddev_pop(label / 185.0) * pow(count(*), -0.2) AS sigma FROM c
"""


def quantile_grid(spark: SparkSession, base_dir: str, n: int = 10, lo: float = 0.05,
                  hi: float = 0.95, end: float = END_LABEL) -> DataFrame:
    """n evenly spaced normalised labels from the lo-th to the hi-th percentile."""
    y = training_rows(_packed(spark, base_dir)).select((F.col("label") / F.lit(float(end))).alias("y"))
    q = y.agg(F.percentile("y", F.array(F.lit(lo), F.lit(hi))).alias("q"))
    steps = q.select(F.col("q")[0].alias("q0"), F.col("q")[1].alias("q1"),
                     F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("k"))
    return steps.select(F.col("k").cast("int"),
                        (F.col("q0") + F.col("k") * (F.col("q1") - F.col("q0")) / F.lit(float(n - 1)))
                        .alias("value"))


QUANTILE_GRID_SQL = """
WITH y AS (SELECT label / 185.0 AS y FROM (SELECT DISTINCT image_path, label FROM packed_images
           WHERE split = 'train' AND label IS NOT NULL)),
q AS (SELECT quantile_cont(y, 0.05) AS q0, quantile_cont(y, 0.95) AS q1 FROM y)
SELECT CAST(k AS INT) AS k, q0 + k * (q1 - q0) / 9.0 AS value FROM q, range(0, 10) t(k)
"""


def strided_labels(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """n labels at a fixed stride through the sorted distinct training labels."""
    labels = (_packed(spark, base_dir).where((F.col("split") == "train") & F.col("label").isNotNull())
              .select("label").distinct())
    ranked = global_rank(labels, ["label"], "rank1")
    u = labels.count()
    step = max(1, u // n)
    r = F.col("rank1") - 1
    return ranked.where((r % step == 0) & (r < n * step)).select("label", r.cast("int").alias("r"))


STRIDED_LABELS_SQL = """
WITH u AS (SELECT DISTINCT label FROM packed_images WHERE split = 'train' AND label IS NOT NULL),
r AS (SELECT label, row_number() OVER (ORDER BY label) - 1 AS r, count(*) OVER () AS nu FROM u),
s AS (SELECT *, greatest(1, nu // 10) AS step FROM r)
SELECT label, CAST(r AS INT) AS r FROM s WHERE r % step = 0 AND r < 10 * step
"""


def label_exemplars(spark: SparkSession, base_dir: str, start: int = 1, end: int = END_LABEL,
                    draws: int = 3, seed: int = 2026) -> DataFrame:
    """Independent uniform picks of training images for each requested label.

    Each (label, draw) turns a hashed uniform into a position among the
    label's images; positions come from a balanced rank inside each label, so
    no label's rows are ever gathered in one place, and only the picked rows
    are fetched by an equi-join.
    """
    rows = training_rows(_packed(spark, base_dir)).where(
        F.col("label").between(start, end) & (F.col("label") == F.floor("label")))
    ranked = rank_within_groups(rows, ["label"], ["image_path"], "pos", "size")
    sizes = ranked.select("label", "size").distinct()
    picks = (sizes.withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(draws - 1))))
             .withColumn("pos", (F.floor(uniform(f"exemplar/{seed}", "label", "draw") * F.col("size")) + 1)
                         .cast("long")))
    return (picks.join(ranked.select("label", "pos", "image_path"), ["label", "pos"])
            .select("label", F.col("draw").cast("int"), "image_path"))


def label_grid_rows(spark: SparkSession, base_dir: str, start: int = 1, end: int = END_LABEL,
                    step: int = 2) -> DataFrame:
    """Rows whose label is start, start + step, ... up to end."""
    return (_packed(spark, base_dir).where(on_grid(F.col("label"), start, end, step))
            .select("image_path", "split", "label").distinct())


LABEL_GRID_ROWS_SQL = """
SELECT DISTINCT image_path, split, label FROM packed_images
WHERE label >= 1 AND label <= 185 AND (label - 1) % 2 = 0
"""


def label_range_rows(spark: SparkSession, base_dir: str, lo: float = 1, hi: float = END_LABEL) -> DataFrame:
    """Rows whose label lies in [lo, hi]."""
    return (_packed(spark, base_dir).where(F.col("label").between(lo, hi))
            .select("image_path", "split", "label").distinct())


LABEL_RANGE_ROWS_SQL = """
SELECT DISTINCT image_path, split, label FROM packed_images WHERE label BETWEEN 1 AND 185
"""


def normalised_labels(spark: SparkSession, base_dir: str, end: float = END_LABEL) -> DataFrame:
    """Raw label beside label / end."""
    return (_packed(spark, base_dir).select("image_path", "split", "label").distinct()
            .withColumn("label_norm", F.col("label") / F.lit(float(end))))


NORMALISED_LABELS_SQL = """
SELECT DISTINCT image_path, split, label, label / 185.0 AS label_norm FROM packed_images
"""


def window_counts(spark: SparkSession, base_dir: str, start: int = 1, end: int = END_LABEL,
                  radius: int = 20) -> DataFrame:
    """Real training images in every sliding window [c - R, c + R], empty ones included."""
    rows = training_rows(_packed(spark, base_dir))
    return window_centre_counts(rows, "label", start, end, radius)


WINDOW_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT image_path, label FROM packed_images WHERE split = 'train' AND label IS NOT NULL),
c AS (SELECT CAST(c AS INT) AS centre FROM range(21, 166) r(c))
SELECT centre, (SELECT count(*) FROM t WHERE label BETWEEN centre - 20 AND centre + 20) AS n_real FROM c
"""


def unseen_labels(spark: SparkSession, base_dir: str, start: int = 1, end: int = END_LABEL,
                  step: int = 2, minimum: int = 10) -> DataFrame:
    """Whole labels off the training grid (from minimum up), with their training rows."""
    spark_labels = spark.range(start, end + 1).select(F.col("id").alias("label"))
    off = spark_labels.where((F.pmod(F.col("label") - start, F.lit(step)) != 0) &
                             (F.col("label") >= minimum))
    counts = (_packed(spark, base_dir)
              .where((F.col("split") == "train") & (F.col("label") == F.floor("label")))
              .groupBy(F.col("label").cast("long").alias("label"))
              .agg(F.count(F.lit(1)).alias("train_rows")))
    return (off.join(counts, "label", "left")
            .select("label", F.coalesce("train_rows", F.lit(0)).cast("long").alias("train_rows")))


UNSEEN_LABELS_SQL = """
SELECT l AS label, (SELECT count(*) FROM packed_images WHERE split = 'train' AND label = l) AS train_rows
FROM range(1, 186) r(l) WHERE (l - 1) % 2 <> 0 AND l >= 10
"""


def label_requests(spark: SparkSession, base_dir: str, start: int = 1, end: int = END_LABEL,
                   n_per_label: int = 40, end_label: float = END_LABEL) -> DataFrame:
    """Generation requests still open per generator and label, so a stopped run resumes."""
    gen = read_table(spark, base_dir, "generated_images")
    lab = F.round(F.col("label_norm") * F.lit(float(end_label))).cast("long")
    done = (gen.where(lab.between(start, end))
            .groupBy("model", lab.alias("label"))
            .agg(F.count_distinct("sample_no").alias("done")))
    grid = (gen.select("model").distinct()
            .withColumn("label", F.explode(F.sequence(F.lit(start).cast("long"), F.lit(end).cast("long")))))
    todo = grid.join(done, ["model", "label"], "left").withColumn("done", F.coalesce("done", F.lit(0)))
    todo = todo.where(F.col("done") < n_per_label)
    return todo.select(
        "model", "label",
        F.explode(F.sequence(F.col("done").cast("int"), F.lit(n_per_label - 1))).alias("draw"),
    ).withColumn("label_norm", F.col("label") / F.lit(float(end_label)))


LABEL_REQUESTS_SQL = """
WITH d AS (SELECT model, CAST(round(label_norm * 185) AS BIGINT) AS label, count(DISTINCT sample_no) AS done
           FROM generated_images GROUP BY ALL),
g AS (SELECT m.model, l AS label FROM (SELECT DISTINCT model FROM generated_images) m, range(1, 186) r(l)),
t AS (SELECT g.model, g.label, coalesce(d.done, 0) AS done FROM g LEFT JOIN d USING (model, label))
SELECT model, label, CAST(dr AS INT) AS draw, label / 185.0 AS label_norm
FROM t, range(0, 40) q(dr) WHERE dr >= done
"""


def hard_vicinity_join(spark: SparkSession, base_dir: str, radius: float | None = None,
                       multiplier: float = 2.0, end: float = END_LABEL) -> DataFrame:
    """Every (target label, training image) pair within the hard radius, weight 1.

    Targets are the distinct training labels. The default radius is
    multiplier x the largest gap between neighbouring distinct labels, in raw
    units.
    """
    rows = training_rows(_packed(spark, base_dir))
    if radius is None:
        # Rounded, since scaling there and back can fall just short of a pair at exactly the radius.
        radius = round(vicinity_width(spark, base_dir, multiplier, end).collect()[0].kappa_hard * end, 9)
    targets = rows.select(F.col("label").alias("target_label")).distinct()
    return vicinity_join(targets, rows, float(radius), kernel=None)


def soft_vicinity_join(spark: SparkSession, base_dir: str, kappa: float | None = None,
                       multiplier: float = 2.0, end: float = END_LABEL,
                       cut: float = 1e-3) -> DataFrame:
    """Pairs under the Gaussian weight exp(-kappa (y - t)^2), kept while weight >= cut.

    With a single distinct label there is no gap to derive kappa from; its images pair with weight 1.
    """
    import math
    rows = training_rows(_packed(spark, base_dir))
    if kappa is None:
        kappa = vicinity_width(spark, base_dir, multiplier, end).collect()[0].kappa_soft
        if kappa is None:
            return hard_vicinity_join(spark, base_dir, 0.0)
    radius_norm = math.sqrt(-math.log(cut) / kappa)
    targets = rows.select(F.col("label").alias("target_label")).distinct()
    return vicinity_join(targets, rows, radius_norm * end, kernel=(float(kappa), float(end), cut))


def _vicinity_sql(kind: str) -> str:
    base = """
WITH t AS (SELECT DISTINCT image_path, label FROM packed_images WHERE split = 'train' AND label IS NOT NULL),
y AS (SELECT DISTINCT label / 185.0 AS y FROM t),
g AS (SELECT max(gap) AS gap FROM (SELECT lead(y) OVER (ORDER BY y) - y AS gap FROM y)),
k AS (SELECT 2 * coalesce(gap, 0) AS hard, 1 / ((2 * gap) * (2 * gap)) AS soft FROM g),
tg AS (SELECT DISTINCT label AS target_label FROM t)
"""
    if kind == "hard":
        return base + """
SELECT tg.target_label, t.image_path, t.label, 1.0 AS weight FROM tg, t, k
WHERE abs(t.label - tg.target_label) <= k.hard * 185
"""
    return base + """
SELECT target_label, image_path, label, weight FROM (
  SELECT tg.target_label, t.image_path, t.label,
         exp(-k.soft * (t.label / 185.0 - tg.target_label / 185.0) ^ 2) AS weight FROM tg, t, k)
WHERE weight >= 0.001
"""


HARD_VICINITY_JOIN_SQL = _vicinity_sql("hard")
SOFT_VICINITY_JOIN_SQL = _vicinity_sql("soft")


def approx_label_quantiles(spark: SparkSession, base_dir: str,
                           probs=(0.05, 0.25, 0.5, 0.75, 0.95), accuracy: int = 10000) -> DataFrame:
    """Approximate label quantiles per split (Greenwald-Khanna sketches, mergeable)."""
    p = _packed(spark, base_dir).where(F.col("label").isNotNull())
    q = p.groupBy("split").agg(F.percentile_approx("label", list(probs), accuracy).alias("q"))
    arr = F.array(*[F.lit(float(x)) for x in probs])
    return q.select("split", F.explode(F.arrays_zip(arr.alias("p"), F.col("q").alias("value"))).alias("z")) \
        .select("split", F.col("z.p").alias("p"), F.col("z.value").cast("double").alias("value"))


def packed_images_audit(spark: SparkSession, base_dir: str, end: float = END_LABEL) -> DataFrame:
    """Per split: buffer sizes, shapes, null and out-of-range labels, repeated keys."""
    p = _packed(spark, base_dir)
    lab = F.col("label")
    return p.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("image_path").alias("n_keys"),
        F.count_if(F.octet_length("data") != F.col("channels") * F.col("height") * F.col("width"))
        .alias("n_bad_size"),
        F.count_if((F.col("height") != 64) | (F.col("width") != 64)).alias("n_not_64"),
        F.count_if(lab.isNull()).alias("n_null_label"),
        F.count_if(lab.isNotNull() & ((lab < 1) | (lab > end) | (lab != F.floor(lab)))).alias("n_label_out"),
        F.min(lab).alias("min_label"), F.max(lab).alias("max_label"))


PACKED_IMAGES_AUDIT_SQL = """
SELECT split, count(*) AS n_rows, count(DISTINCT image_path) AS n_keys,
       count(*) FILTER (WHERE octet_length(data) <> channels * height * width) AS n_bad_size,
       count(*) FILTER (WHERE height <> 64 OR width <> 64) AS n_not_64,
       count(*) FILTER (WHERE label IS NULL) AS n_null_label,
       count(*) FILTER (WHERE label IS NOT NULL AND (label < 1 OR label > 185 OR label <> floor(label)))
         AS n_label_out,
       min(label) AS min_label, max(label) AS max_label
FROM packed_images GROUP BY split
"""


def generated_scale_audit(spark: SparkSession, base_dir: str, size: int = 3 * 64 * 64) -> DataFrame:
    """Per generator: labels outside [0, 1], wrong sizes, pixels outside [-1, 1] or NaN."""
    g = read_table(spark, base_dir, "generated_images")
    px = F.col("pixels")
    finite = F.filter(px, lambda x: ~F.isnan(x))
    return g.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_if((F.col("label_norm") < 0) | (F.col("label_norm") > 1)).alias("n_label_out"),
        F.count_if(F.size(px) != size).alias("n_bad_size"),
        F.count_if(F.exists(px, lambda x: (x < -1) | (x > 1) | F.isnan(x))).alias("n_pixel_out"),
        F.min(F.array_min(finite)).alias("min_pixel"),
        F.max(F.array_max(finite)).alias("max_pixel"))


GENERATED_SCALE_AUDIT_SQL = """
SELECT model, count(*) AS n_samples,
       count(*) FILTER (WHERE label_norm < 0 OR label_norm > 1) AS n_label_out,
       count(*) FILTER (WHERE len(pixels) <> 12288) AS n_bad_size,
       count(*) FILTER (WHERE len(list_filter(pixels, lambda x: x < -1 OR x > 1 OR isnan(x))) > 0) AS n_pixel_out,
       min(list_min(list_filter(pixels, lambda x: NOT isnan(x)))) AS min_pixel,
       max(list_max(list_filter(pixels, lambda x: NOT isnan(x)))) AS max_pixel
FROM generated_images GROUP BY model
"""
