"""Fitted pipelines on mixed columns, their saved copies, and the request stream; tables are made up here."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from sward.operators.targets import BIOMASS
from sward.plans import regression as rg

COLUMNS = ("x", "kind", "height")


def _rows(spark, n=60, start=0):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(n + start, 6))
    rows = [(f"i{i}", [float(v) for v in x[i]], "ab"[i % 2], None if i % 9 == 0 else float(i % 5),
             float(x[i, 0]), float(i % 2), float(i % 5)) for i in range(start, n + start)]
    return spark.createDataFrame(rows, "image_path string, x array<double>, kind string, height double, "
                                       + ", ".join(f"{b} double" for b in BIOMASS.base))


def test_field_metadata_needs_one_complete_combination(spark):
    row = lambda path, date, state, height: (path, date, state, "Clover", 0.5, height)
    long = spark.createDataFrame([row("a", "2015/6/26", "Tas", 2.0), row("a", "2015/6/26", "Tas", None),
                                  row("b", "2015/6/26", "Tas", 2.0), row("b", "2015/6/26", "Vic", 2.0), row("c", "junk", "Vic", 2.0)],
                                 "image_path string, Sampling_Date string, State string, Species string, "
                                 "Pre_GSHH_NDVI double, Height_Ave_cm double")
    assert {r.image_path: (r.month, r.dayofyear) for r in rg.field_metadata(long).collect()} == {"a": (6, 177), "c": (None, None)}


def test_input_sets_are_scored_on_the_same_images(spark, mid_dir):
    rows = {r.input_set: r for r in rg.compare_model_inputs(spark, mid_dir).collect()}
    assert rows.keys() == {"metadata", "image", "both"}
    assert len({r.n_images for r in rows.values()}) == 1
    assert all(r.r2_target_weighted > 0 for r in rows.values())
