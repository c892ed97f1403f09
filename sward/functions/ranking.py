"""Positions over a whole table without funnelling it into one task.

A window with an ``orderBy`` and no ``partitionBy`` moves every row to a
single task. ``global_rank`` instead range-partitions on the sort key, ranks
inside each range, and adds the row count of all earlier ranges. The offset
table holds one row per range partition, so it is bounded by the partition
count and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sward.session import checkpoint


def global_rank(df: DataFrame, order_cols: list, rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``row_number`` over the whole table in the given order.

    ``order_cols`` must make the order total (break ties on a key), otherwise
    equal rows may swap positions between runs.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pid = "__range_pid"
    # Range boundaries are sampled anew each time the exchange is planned, so the ranged
    # rows are written once: counts and local ranks must come from the same ranges.
    ranged = checkpoint(df.repartitionByRange(n, *order_cols).withColumn(pid, F.spark_partition_id()))
    local = ranged.withColumn(
        "__local_rank", F.row_number().over(Window.partitionBy(pid).orderBy(*order_cols)))
    counts = ranged.groupBy(pid).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        pid,
        (F.sum("__n").over(Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    out = (local.join(F.broadcast(offsets), pid, "left")
           .withColumn(rank_col, (F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__local_rank")).cast("long"))
           .drop(pid, "__local_rank", "__offset"))
    return out
