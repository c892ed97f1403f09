"""Long <-> wide reshaping of measurement and prediction tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


ID_COLUMNS = ["image_path", "Sampling_Date", "State", "Species", "Pre_GSHH_NDVI", "Height_Ave_cm"]


def pivot_wide(long: DataFrame, ids: list[str], names: list[str], name_col: str = "target_name",
               value_col: str = "target", keep_null_keys: bool = False,
               drop_all_null: bool = True, agg: str = "max") -> DataFrame:
    """Long -> wide: one row per id combination, one column per name.

    The pivot values are given, so Spark plans a single aggregation instead of
    first scanning for the distinct names. ``max`` equals the only value when
    keys are unique; ``avg`` averages repeated measurements. Rows with a null
    id are dropped unless ``keep_null_keys``; so are rows whose values are all
    null when ``drop_all_null``.
    """
    df = long
    if not keep_null_keys:
        df = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ids]))
    fn = {"max": F.max, "avg": F.avg, "first": F.first}[agg]
    wide = df.groupBy(*ids).pivot(name_col, names).agg(fn(value_col))
    if drop_all_null:
        wide = wide.where(reduce(lambda a, b: a | b, [F.col(n).isNotNull() for n in names]))
    return wide



def unpivot_targets(wide: DataFrame, key: list[str], names: list[str],
                    name_col: str = "target_name", value_col: str = "pred") -> DataFrame:
    """Wide -> long, keeping null values (SQL UNPIVOT would drop them)."""
    return wide.unpivot(key, names, name_col, value_col)
