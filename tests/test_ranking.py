"""Ranks over tables too large for their range boundaries to be sampled whole."""

from pyspark.sql import functions as F

from sward.functions.grouping import rank_within_groups
from sward.functions.ranking import global_rank

ROWS = 300_000


def _table(spark):
    return spark.range(ROWS, numPartitions=6).select(
        F.xxhash64("id").alias("key"), (F.col("id") % 7).alias("grp"), F.sha2(F.col("id").cast("string"), 256).alias("more"))


def test_global_rank_is_exact_with_further_columns(spark):
    found = global_rank(_table(spark), ["key"]).agg(
        F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(found) == (ROWS, 1, ROWS)


def test_group_ranks_are_exact_with_further_columns(spark):
    ranked = rank_within_groups(_table(spark), ["grp"], ["key"])
    groups = ranked.groupBy("grp").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("rank_in_group").alias("ranks"),
                                       F.min("rank_in_group").alias("low"), F.max("rank_in_group").alias("high")).collect()
    assert len(groups) == 7
    assert all(g.n == g.ranks == g.high and g.low == 1 for g in groups)
