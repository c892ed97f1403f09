"""Per-group positions that stay balanced when one group holds most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sward.functions.ranking import global_rank


def rank_within_groups(df: DataFrame, group_cols: list[str], order_cols: list,
                       rank_col: str = "rank_in_group", size_col: str | None = None) -> DataFrame:
    """1-based position of each row inside its group, in the given order.

    ``row_number().over(partitionBy(group))`` sends a whole group to one task,
    so a group with a third of the rows becomes one third of the job on one
    core. Here the table is ranked once in (group, order) order with
    range partitioning, which splits a hot group over many tasks, and the
    group's first global position is subtracted.
    """
    ranked = global_rank(df, [*group_cols, *order_cols], "__grank")
    firsts = ranked.groupBy(*group_cols).agg(
        F.min("__grank").alias("__gfirst"), F.count(F.lit(1)).alias("__gsize"))
    out = ranked.join(firsts, group_cols)
    out = out.withColumn(rank_col, (F.col("__grank") - F.col("__gfirst") + 1).cast("long"))
    if size_col:
        out = out.withColumn(size_col, F.col("__gsize"))
    return out.drop("__grank", "__gfirst", "__gsize")
