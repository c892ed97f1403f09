"""Which packed images to train on: a validation split of exact size, and a set filled up with generated images."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sward.functions.columns import uniform
from sward.functions.grouping import rank_within_groups
from sward.operators.images import floats_to_bytes_channel_first
from sward.session import stored
from sward.sources.tables import read_table

log = logging.getLogger("sward")

#: Draws are counted in this many equal slots a round, until a slot holds few enough to be sorted.
SLOTS = 1024
FEW_DRAWS = 10_000


def nth_smallest(draws: DataFrame, n: int, key: str) -> tuple[float, str] | None:
    """The n-th smallest (draw, key) of a table of draws in (0, 1), found by counting instead of sorting."""
    low, width, left = 0.0, 1.0, n
    inside = draws
    while True:
        slot = F.least(F.floor((F.col("draw") - low) / width * SLOTS), F.lit(SLOTS - 1))
        counts = dict(inside.groupBy(slot.alias("slot")).count().collect())
        before = 0
        for found in sorted(counts):
            if before + counts[found] >= left:
                break
            before += counts[found]
        else:
            return None
        inside, left = inside.where(slot == found), left - before
        if counts[found] <= FEW_DRAWS:
            row = inside.orderBy("draw", key).limit(left).agg(F.max(F.struct("draw", key)).alias("last")).first().last
            return row["draw"], row[key]
        low, width = low + found * width / SLOTS, width / SLOTS


def holdout_validation_split(spark: SparkSession, base_dir: str, seed: int = 2026, share: int = 10,
                             lowest: float = 1, highest: float = 185) -> DataFrame:
    """Each packed image's part: test as stored, one in ``share`` of the others for validation, the rest to train.

    Images outside the test split take part when a row of theirs has a label in
    the range. The validation images are those with the smallest draws of a hash
    of seed and path; their number is exact, whatever the partitioning.
    """
    images = stored(read_table(spark, base_dir, "packed_images").groupBy("image_path").agg(
        F.bool_or(F.col("split") == "test").alias("test"),
        F.coalesce(F.bool_or(F.col("label").between(lowest, highest)), F.lit(False)).alias("labelled"))
        .where("test or labelled").withColumn("draw", uniform(f"validation/{seed}", "image_path")))
    others = images.where("not test")
    n_valid = others.count() // share
    last = nth_smallest(others, n_valid, "image_path") if n_valid else None
    valid = F.lit(False)
    if last:
        valid = (F.col("draw") < last[0]) | (F.col("draw") == last[0]) & (F.col("image_path") <= last[1])
    return images.select("image_path", F.when(F.col("test"), "test").when(valid, "valid").otherwise("train").alias("part"))


def real_training_images(packed: DataFrame, size: int = 64) -> DataFrame:
    """(image_path, label, data) of labelled train images of this size; a path with different rows is left out.

    Image contents only move for the paths that repeat.
    """
    rows = packed.where((F.col("split") == "train") & F.col("label").isNotNull() & (F.col("height") == size)
                        & (F.col("width") == size) & (F.octet_length("data") == 3 * size * size))
    repeated = stored(rows.withColumn("row", F.sha2(F.concat(F.col("data"), F.col("label").cast("string").cast("binary"),
                                                             F.col("channels").cast("string").cast("binary")), 256))
                      .groupBy("image_path").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("low"),
                                                 F.max("row").alias("high")).where("n > 1"))
    rows = rows.select("image_path", "label", "data")
    same = rows.join(repeated.where("low = high").select("image_path"), "image_path", "left_semi")
    return rows.join(repeated.select("image_path"), "image_path", "left_anti").unionByName(
        same.dropDuplicates(["image_path"]))


def augment_training_set(spark: SparkSession, base_dir: str, model: str = "ccgan_soft", wanted: int = 10,
                         end_label: int = 185, size: int = 64) -> DataFrame:
    """Real training images, and generated ones for whole labels with fewer than ``wanted``.

    Of one generator's samples for a label, those whose scored label comes
    closest are taken, ties by smaller number. Samples without a score or with
    unusable pixels are not used. Labels that stay short are reported.
    """
    real = real_training_images(read_table(spark, base_dir, "packed_images"), size)
    counts = real.groupBy("label").agg(F.count(F.lit(1)).alias("n_real"))
    labels = spark.range(1, end_label + 1).select(F.col("id").cast("double").alias("label"))
    short = stored(labels.join(counts, "label", "left").withColumn("open", wanted - F.coalesce("n_real", F.lit(0)))
                   .where("open > 0").select("label", "open"))
    samples = read_table(spark, base_dir, "generated_images").where(F.col("model") == model)
    whole = ((F.size("pixels") == 3 * size * size)
             & ~F.exists("pixels", lambda v: v.isNull() | F.isnan(v)))
    usable = samples.where(whole).select("sample_no", F.bround(F.col("label_norm") * end_label).alias("label"))
    scores = (read_table(spark, base_dir, "scorer_outputs").where("source = 'generated'")
              .select("sample_no", F.nanvl(F.col("label_pred"), F.lit(None)).alias("label_pred")).dropna())
    ranked = rank_within_groups(
        usable.join(short, "label").join(scores, "sample_no").groupBy("label", "open", "sample_no")
        .agg(F.min(F.abs(F.col("label_pred") - F.col("label"))).alias("miss")), ["label"], ["miss", "sample_no"], "place")
    taken = stored(ranked.where("place <= open").select("sample_no", "label"))
    below = (short.join(taken.groupBy("label").count(), "label", "left")
             .where(F.coalesce("count", F.lit(0)) < F.col("open")).count())
    if below:
        log.warning("%d labels stay below %d images", below, wanted)
    made = samples.select("sample_no", "pixels").join(taken, "sample_no").select(
        F.lit("generated").alias("source"), F.concat(F.lit(f"{model}/"), F.col("sample_no").cast("string")).alias("image_key"),
        "label", floats_to_bytes_channel_first("pixels").alias("data"))
    return real.select(F.lit("real").alias("source"), F.col("image_path").alias("image_key"), "label", "data").unionByName(made)
