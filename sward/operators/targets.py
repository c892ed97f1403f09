"""The biomass target hierarchy and its weights.

Three base targets are measured; two composites are sums of them. The
weights score the five targets together (they sum to 1).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TargetSpec:
    base: tuple[str, ...]
    composites: dict[str, tuple[str, ...]] = field(default_factory=dict)
    weights: dict[str, float] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return list(self.base) + list(self.composites)

    def composite_columns(self, prefix: str = "", suffix: str = "") -> dict[str, Column]:
        """Composite columns as sums of base columns; a missing part gives null."""
        out = {}
        for name, parts in self.composites.items():
            expr = None
            for p in parts:
                c = F.col(f"{prefix}{p}{suffix}")
                expr = c if expr is None else expr + c
            out[f"{prefix}{name}{suffix}"] = expr
        return out

    def weight_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(n, float(self.weights[n])) for n in self.names]
        return spark.createDataFrame(rows, "target_name string, weight double")


# The five biomass targets: base parts, composite sums and scoring weights.
BIOMASS = TargetSpec(
    base=("Dry_Clover_g", "Dry_Dead_g", "Dry_Green_g"),
    composites={
        "GDM_g": ("Dry_Green_g", "Dry_Clover_g"),
        "Dry_Total_g": ("Dry_Green_g", "Dry_Dead_g", "Dry_Clover_g"),
    },
    weights={"Dry_Clover_g": 0.1, "Dry_Dead_g": 0.1, "Dry_Green_g": 0.1,
             "GDM_g": 0.2, "Dry_Total_g": 0.5},
)

# Column order of wide biomass tables.
WIDE_TARGET_ORDER = ["Dry_Clover_g", "Dry_Dead_g", "Dry_Green_g", "GDM_g", "Dry_Total_g"]
