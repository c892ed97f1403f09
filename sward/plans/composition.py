"""How much biomass was measured where and when, and what it consisted of."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sward.functions.columns import lenient_date
from sward.functions.grouping import rank_within_groups
from sward.plans.measurements import DATE_PARTS_SQL
from sward.plans.runs import truth_wide
from sward.sources.tables import read_table

PARTS = {"green_share": "Dry_Green_g", "dead_share": "Dry_Dead_g", "clover_share": "Dry_Clover_g"}
#: Stands for "all states" or "all months" while rows are grouped; no state or month is empty.
ALL = ""


def _agreed(value: Column) -> Column:
    """The one non-empty text that all of a group's non-null values give, else ``unknown``."""
    return F.when((F.min(value) == F.max(value)) & (F.min(value) != ""), F.min(value)).otherwise("unknown")


def places_and_months(long: DataFrame) -> DataFrame:
    """(image_path, state, month): what an image's rows agree on, ``unknown`` where they don't."""
    return long.groupBy("image_path").agg(
        _agreed(F.upper(F.trim("State"))).alias("state"),
        _agreed(F.date_format(lenient_date("Sampling_Date"), "yyyy-MM")).alias("month"))


def biomass_by_state_and_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Image count, mean and exact median total, and shares of the parts, with subtotals.

    Covers images whose three base targets are known. Rows with a null month
    sum up a state, those with a null state a month, and the row with both null
    everything. Medians come from positions ranked over ranges, so no task
    gathers a state or the whole table.
    """
    long = read_table(spark, base_dir, "biomass_long")
    levels = [F.struct(s.alias("state"), m.alias("month"))
              for s in (F.col("state"), F.lit(ALL)) for m in (F.col("month"), F.lit(ALL))]
    images = (truth_wide(long).join(places_and_months(long), "image_path")
              .withColumn("total", sum(F.col(part) for part in PARTS.values()))
              .select("image_path", "total", *PARTS.values(), F.explode(F.array(*levels)).alias("level"))
              .select("level.*", "image_path", "total", *PARTS.values()))
    ranked = rank_within_groups(images, ["state", "month"], ["total", "image_path"], "place", "n")
    middle = F.col("place").isin(F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1)
    whole = F.sum("total")
    return ranked.groupBy("state", "month").agg(
        F.count(F.lit(1)).alias("n_images"), F.avg("total").alias("total_mean"),
        F.avg(F.when(middle, F.col("total"))).alias("total_median"),
        *(F.when(whole != 0, F.sum(part) / whole).alias(share) for share, part in PARTS.items()),
    ).withColumns({key: F.nullif(F.col(key), F.lit(ALL)) for key in ("state", "month")})


BIOMASS_BY_STATE_AND_MONTH_SQL = f"""
WITH dated AS (
  SELECT *, upper(trim(State)) AS place, strftime({DATE_PARTS_SQL.format(c='Sampling_Date').strip()}, '%Y-%m') AS ym
  FROM biomass_long),
images AS (
  SELECT image_path,
    CASE WHEN count(DISTINCT place) = 1 AND min(place) <> '' THEN min(place) ELSE 'unknown' END AS state,
    CASE WHEN count(DISTINCT ym) = 1 THEN min(ym) ELSE 'unknown' END AS month,
    min(target) FILTER (target_name = 'Dry_Green_g') AS green,
    min(target) FILTER (target_name = 'Dry_Dead_g') AS dead,
    min(target) FILTER (target_name = 'Dry_Clover_g') AS clover
  FROM dated GROUP BY image_path
  HAVING count(DISTINCT target) FILTER (target_name = 'Dry_Green_g') = 1
     AND count(DISTINCT target) FILTER (target_name = 'Dry_Dead_g') = 1
     AND count(DISTINCT target) FILTER (target_name = 'Dry_Clover_g') = 1)
SELECT state, month, count(*) AS n_images, avg(green + dead + clover) AS total_mean,
  median(green + dead + clover) AS total_median,
  sum(green) / nullif(sum(green + dead + clover), 0) AS green_share,
  sum(dead) / nullif(sum(green + dead + clover), 0) AS dead_share,
  sum(clover) / nullif(sum(green + dead + clover), 0) AS clover_share
FROM images GROUP BY CUBE (state, month)
"""
