import duckdb
import numpy as np
import pytest
from sward.plans import distributions as ds
from sward.sources.tables import SCORER_OUTPUTS


def _usable(rows, d):
    return [r for r in rows if r is not None and len(r) == d and not any(v != v for v in r)]


def test_evaluate_generators_runs(spark, scratch):
    from tests.conftest import data_root
    out = ds.evaluate_generators(spark, data_root() + "/sf0.1", out_dir=scratch + "/w").collect()
    assert out and all(r.n_thin is not None for r in out)
    assert spark.read.parquet(scratch + "/w").count() == 145 * len(out)


def test_an_image_with_two_rows_counts_once(spark, scratch):
    # Made-up scorer rows: one real image is stored with two predictions.
    rows = [("k", "real", None, None, 5.0, p, [0.0, 1.0]) for p in (4.0, 6.0)]
    rows += [("g/1", "generated", "g", 1, 5.0, 5.0, [1.0, 1.0])]
    spark.createDataFrame(rows, SCORER_OUTPUTS).write.parquet(scratch + "/scorer_outputs.parquet")
    real, generated = ds._scorer_sets(spark, scratch, 2)
    assert [r.label_pred for r in real.collect()] == [6.0] and generated.count() == 1
