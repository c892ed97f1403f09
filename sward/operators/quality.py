"""Data-quality reports. Each returns a report DataFrame; strict wrappers raise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sward.operators.targets import BIOMASS, TargetSpec


class DataQualityError(ValueError):
    """Raised by strict checks when a table breaks a rule a job relies on."""


def duplicate_keys(df: DataFrame, keys: list[str], value_col: str | None = None) -> DataFrame:
    """One row per key on two or more rows: all its rows, distinct values, identical.

    One aggregation with map-side partials: a hot key never collects its rows.
    ``identical`` holds when the smallest and largest whole row agree, so all
    rows are equal in every column (nulls included).
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    aggs = [F.count(F.lit(1)).alias("n_rows"),
            F.min(row).alias("__lo"), F.max(row).alias("__hi")]
    if value_col is not None:
        aggs.append(F.count_distinct(F.col(value_col)).alias("__nv"))
        aggs.append(F.max(F.col(value_col).isNull().cast("int")).alias("__has_null"))
    out = df.groupBy(*keys).agg(*aggs).where(F.col("n_rows") > 1)
    cols = [*keys, "n_rows"]
    if value_col is not None:
        out = out.withColumn("n_values", (F.col("__nv") + F.col("__has_null")).cast("long"))
        cols.append("n_values")
    out = out.withColumn("identical", F.col("__lo") == F.col("__hi"))
    return out.select(*cols, "identical")



def composite_audit(wide: DataFrame, key: str = "image_path", spec: TargetSpec = BIOMASS,
                    tolerance: float = 1e-3) -> DataFrame:
    """Rows where a stored composite disagrees with the sum of its parts.

    A missing part counts as 0; a missing composite passes.
    """
    parts = []
    for comp, members in spec.composites.items():
        psum = None
        for m in members:
            c = F.coalesce(F.col(m), F.lit(0.0))
            psum = c if psum is None else psum + c
        parts.append(F.struct(F.lit(comp).alias("composite"), F.col(comp).alias("stored"),
                              psum.alias("parts_sum")))
    out = (wide.select(key, F.explode(F.array(*parts)).alias("c"))
           .select(key, "c.composite", "c.stored", "c.parts_sum")
           .withColumn("diff", F.col("stored") - F.col("parts_sum"))
           .where(F.col("stored").isNotNull() & (F.abs(F.col("diff")) > F.lit(tolerance))))
    return out
