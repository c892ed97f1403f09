"""Checks of the stored feature vectors before they are joined to targets.

The feature store holds one embedding per (backbone, image_size, image_path).
These jobs audit its shape, report how the measured and requested images are
covered by usable vectors, and give every stored path its position in text
order, the order in which features and targets are aligned.

Every job reduces the store with map-side partial aggregates keyed by image
path, so a path repeated on many rows is combined before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sward.functions.columns import usable_vector
from sward.functions.grouping import rank_within_groups
from sward.sources.tables import read_table

# Embedding length of each backbone.
EXPECTED_LENGTHS = {"dinov2_s": 384, "resnet18": 512}


def _expected_length(lengths: dict[str, int]):
    """Expected vector length of the row's backbone (null for an unknown backbone)."""
    expr = None
    for name, d in lengths.items():
        cond = F.col("backbone") == F.lit(name)
        expr = F.when(cond, F.lit(d)) if expr is None else expr.when(cond, F.lit(d))
    return expr if expr is not None else F.lit(None).cast("int")


def _has_missing_value(col: str):
    return F.exists(F.col(col), lambda x: x.isNull() | F.isnan(x))


def feature_shape_audit(spark: SparkSession, base_dir: str,
                        lengths: dict[str, int] | None = None) -> DataFrame:
    """Per (backbone, image_size): rows, keys, repeated keys and malformed vectors.

    A store passes when every path is on one row and no vector is null, of
    the wrong length or holding NaN. Paths are counted in a first aggregate
    keyed by path (partial counts merge before the shuffle), then summed per
    store.
    """
    lengths = lengths or EXPECTED_LENGTHS
    fs = read_table(spark, base_dir, "feature_store").select(
        "backbone", "image_size", "image_path", "features")
    d = _expected_length(lengths)
    n = F.size("features")
    flagged = fs.select(
        "backbone", "image_size", "image_path",
        F.col("features").isNull().cast("long").alias("is_null"),
        (F.col("features").isNotNull() & (n != d)).cast("long").alias("wrong_length"),
        (F.col("features").isNotNull() & (n == d) & _has_missing_value("features"))
        .cast("long").alias("has_nan"),
        F.when(F.col("features").isNotNull(), n).alias("length"))
    per_path = flagged.groupBy("backbone", "image_size", "image_path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("is_null").alias("is_null"),
        F.sum("wrong_length").alias("wrong_length"),
        F.sum("has_nan").alias("has_nan"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"))
    out = per_path.groupBy("backbone", "image_size").agg(
        F.sum("rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if(F.col("rows") > 1).alias("n_repeated_keys"),
        F.sum("is_null").alias("n_null"),
        F.coalesce(F.sum("wrong_length"), F.lit(0)).alias("n_wrong_length"),
        F.coalesce(F.sum("has_nan"), F.lit(0)).alias("n_nan"),
        F.min("min_length").alias("min_length"),
        F.max("max_length").alias("max_length"))
    return out.select(
        "backbone", "image_size",
        *[F.col(c).cast("long").alias(c) for c in
          ("n_rows", "n_keys", "n_repeated_keys", "n_null", "n_wrong_length", "n_nan")],
        F.col("min_length").cast("int").alias("min_length"),
        F.col("max_length").cast("int").alias("max_length"))


FEATURE_SHAPE_AUDIT_SQL = """
WITH flagged AS (
  SELECT backbone, image_size, image_path, features,
         CASE backbone WHEN 'dinov2_s' THEN 384 WHEN 'resnet18' THEN 512 END AS d,
         len(features) AS n
  FROM feature_store
), per_path AS (
  SELECT backbone, image_size, image_path, count(*) AS rows,
         count(*) FILTER (WHERE features IS NULL) AS is_null,
         count(*) FILTER (WHERE features IS NOT NULL AND n <> d) AS wrong_length,
         count(*) FILTER (WHERE features IS NOT NULL AND n = d
                          AND list_bool_or(list_transform(features, lambda x: x IS NULL OR isnan(x))))
           AS has_nan,
         min(n) AS min_length, max(n) AS max_length
  FROM flagged GROUP BY backbone, image_size, image_path
)
SELECT backbone, image_size, sum(rows)::BIGINT AS n_rows, count(*)::BIGINT AS n_keys,
       count(*) FILTER (WHERE rows > 1)::BIGINT AS n_repeated_keys,
       sum(is_null)::BIGINT AS n_null, sum(wrong_length)::BIGINT AS n_wrong_length,
       sum(has_nan)::BIGINT AS n_nan,
       min(min_length)::INTEGER AS min_length, max(max_length)::INTEGER AS max_length
FROM per_path GROUP BY backbone, image_size
"""


def image_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct image paths with flags: measured (train set) and requested (test set)."""
    train = read_table(spark, base_dir, "biomass_long").select(
        "image_path", F.lit(1).alias("in_train"), F.lit(0).alias("in_test"))
    test = read_table(spark, base_dir, "test_requests").select(
        "image_path", F.lit(0).alias("in_train"), F.lit(1).alias("in_test"))
    return train.unionByName(test).groupBy("image_path").agg(
        F.max("in_train").alias("in_train"), F.max("in_test").alias("in_test"))


def feature_coverage(spark: SparkSession, base_dir: str,
                     lengths: dict[str, int] | None = None) -> DataFrame:
    """Per (backbone, image set): images usable, unusable, missing, and orphan store paths.

    The image lists and the store are both reduced to one row per
    (backbone, image_path) and outer-joined once on that unique key; the
    per-set counts are then partial sums. Backbones come from ``lengths``,
    so a backbone with no stored rows reports all its images missing.
    """
    lengths = lengths or EXPECTED_LENGTHS
    names = list(lengths)
    d = _expected_length(lengths)
    fs = (read_table(spark, base_dir, "feature_store")
          .select("backbone", "image_path", "split", "features")
          .where(F.col("backbone").isin(names)))
    stored = fs.groupBy("backbone", "image_path").agg(
        F.max(usable_vector("features", d).cast("int")).alias("any_usable"),
        F.max((F.col("split") == "train").cast("int")).alias("train_split"),
        F.max((F.col("split") == "test").cast("int")).alias("test_split"))
    wanted = image_sets(spark, base_dir).withColumn(
        "backbone", F.explode(F.array(*[F.lit(b) for b in names])))
    both = wanted.join(stored.withColumn("stored", F.lit(1)), ["backbone", "image_path"], "full")
    listed = F.coalesce(F.col("in_train"), F.lit(0)) + F.coalesce(F.col("in_test"), F.lit(0)) > 0
    has_row = F.col("stored").isNotNull()
    usable = F.coalesce(F.col("any_usable"), F.lit(0)) == 1

    def per_set(name: str, member: str, split_flag: str):
        inside = F.coalesce(F.col(member), F.lit(0)) == 1
        return F.struct(
            F.lit(name).alias("image_set"),
            inside.cast("long").alias("image"),
            (inside & usable).cast("long").alias("usable"),
            (inside & has_row & ~usable).cast("long").alias("unusable"),
            (inside & ~has_row).cast("long").alias("missing"),
            (~listed & (F.coalesce(F.col(split_flag), F.lit(0)) == 1)).cast("long").alias("orphan"))

    sets = both.select("backbone", F.explode(F.array(
        per_set("train", "in_train", "train_split"),
        per_set("test", "in_test", "test_split"))).alias("s")).select("backbone", "s.*")
    return sets.groupBy("backbone", "image_set").agg(
        F.sum("image").alias("n_images"), F.sum("usable").alias("n_usable"),
        F.sum("unusable").alias("n_unusable"), F.sum("missing").alias("n_missing"),
        F.sum("orphan").alias("n_orphan_paths"))


FEATURE_COVERAGE_SQL = """
WITH backbones(backbone, d) AS (VALUES ('dinov2_s', 384), ('resnet18', 512)),
sets AS (
  SELECT DISTINCT 'train' AS image_set, image_path FROM biomass_long
  UNION ALL
  SELECT DISTINCT 'test' AS image_set, image_path FROM test_requests
),
stored AS (
  SELECT f.backbone, f.image_path,
         bool_or(f.features IS NOT NULL AND len(f.features) = b.d
                 AND NOT list_bool_or(list_transform(f.features, lambda x: x IS NULL OR isnan(x))))
           AS any_usable
  FROM feature_store f JOIN backbones b USING (backbone)
  GROUP BY f.backbone, f.image_path
),
coverage AS (
  SELECT b.backbone, s.image_set, count(*) AS n_images,
         count(*) FILTER (WHERE st.any_usable) AS n_usable,
         count(*) FILTER (WHERE st.image_path IS NOT NULL AND NOT st.any_usable) AS n_unusable,
         count(*) FILTER (WHERE st.image_path IS NULL) AS n_missing
  FROM backbones b CROSS JOIN sets s
  LEFT JOIN stored st ON st.backbone = b.backbone AND st.image_path = s.image_path
  GROUP BY b.backbone, s.image_set
),
orphans AS (
  SELECT b.backbone, s.image_set,
         (SELECT count(DISTINCT f.image_path) FROM feature_store f
          WHERE f.backbone = b.backbone AND f.split = s.image_set
            AND f.image_path NOT IN (SELECT image_path FROM sets)) AS n_orphan_paths
  FROM backbones b CROSS JOIN (VALUES ('train'), ('test')) s(image_set)
)
SELECT c.backbone, c.image_set, c.n_images::BIGINT AS n_images, c.n_usable::BIGINT AS n_usable,
       c.n_unusable::BIGINT AS n_unusable, c.n_missing::BIGINT AS n_missing,
       o.n_orphan_paths::BIGINT AS n_orphan_paths
FROM coverage c JOIN orphans o USING (backbone, image_set)
"""


def path_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position of every distinct stored path in text order, per (backbone, image_size).

    Strings compare by their UTF-8 bytes, which is code-point order. The
    ranking range-partitions on (backbone, image_size, image_path), so one
    large store is spread over many tasks instead of one window partition.
    """
    paths = (read_table(spark, base_dir, "feature_store")
             .select("backbone", "image_size", "image_path").distinct())
    ranked = rank_within_groups(paths, ["backbone", "image_size"], ["image_path"], "rank")
    return ranked.select("backbone", "image_size", "image_path", "rank")


PATH_RANK_SQL = """
SELECT backbone, image_size, image_path,
       row_number() OVER (PARTITION BY backbone, image_size ORDER BY image_path) AS rank
FROM (SELECT DISTINCT backbone, image_size, image_path FROM feature_store)
"""
