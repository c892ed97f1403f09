import math

import duckdb
import numpy as np
import pytest

from sward.plans import run_comparison as rc
from sward.plans import runs
from tests.conftest import data_root
from tests.oracle import assert_same_rows

WEIGHTS = {"Dry_Clover_g": 0.1, "Dry_Dead_g": 0.1, "Dry_Green_g": 0.1, "GDM_g": 0.2, "Dry_Total_g": 0.5}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_intervals_match_sql(spark, which):
    base = f"{data_root()}/{which}"
    assert_same_rows(rc.prediction_intervals(spark, base), base, rc.PREDICTION_INTERVALS_SQL)


@pytest.mark.parametrize("n, half_width", [(9, 9), (19, 18), (8, None)])
def test_interval_examples(spark, monkeypatch, n, half_width):
    scored = spark.createDataFrame([("m", "b", f"i{i}", "GDM_g", 0.0, float(i)) for i in range(1, n + 1)],
                                   "model string, backbone string, image_path string, target_name string, y double, p double")
    tests = spark.createDataFrame([("m", "b", "test", "t", "GDM_g", 5.0)],
                                  "model string, backbone string, split string, image_path string, target_name string, pred double")
    monkeypatch.setattr(rc, "scored_rows", lambda *_: scored)
    monkeypatch.setattr(rc, "read_table", lambda *_: tests)
    row = rc.prediction_intervals(spark, "").first()
    expected = (half_width, None, None) if half_width is None else (half_width, max(0, 5 - half_width), 5 + half_width)
    assert (row.half_width, row.lower, row.upper) == expected


def _by_run(spark, base):
    """{run: {image: (truths, predictions, weights)}} of the scored rows."""
    out = {}
    for r in runs.scored_rows(spark, base).collect():
        out.setdefault(f"{r.model}/{r.backbone}", {}).setdefault(r.image_path, []).append((r.y, r.p, WEIGHTS[r.target_name]))
    return {run: {i: np.array(v).T for i, v in images.items()} for run, images in out.items()}


def _r2(images):
    y, p, w = np.concatenate(images, axis=1)
    return 1 - (w * (y - p) ** 2).sum() / (w * (y - np.average(y, weights=w)) ** 2).sum()


def test_paired_comparison_against_plain_resampling(spark):
    base = data_root() + "/sf0.1"
    scored = _by_run(spark, base)
    found = {(r.run_a, r.run_b): r for r in rc.compare_runs_paired(spark, base).collect()}
    assert len(found) == 3
    rng = np.random.default_rng(1)
    for (a, b), row in found.items():
        shared = sorted(scored[a].keys() & scored[b].keys())
        assert row.n_images == len(shared)
        assert row.difference == pytest.approx(_r2([scored[a][i] for i in shared]) - _r2([scored[b][i] for i in shared]))
        draws = [rng.choice(shared, len(shared)) for _ in range(1500)]
        plain = [_r2([scored[a][i] for i in d]) - _r2([scored[b][i] for i in d]) for d in draws]
        low, high = np.quantile(plain, [0.025, 0.975])
        if len(shared) >= 100:
            assert abs(row.lower - low) < 0.2 * (high - low) and abs(row.upper - high) < 0.2 * (high - low)


def test_resamples_are_exact_and_ignore_partitions(spark, monkeypatch):
    rows = spark.range(10_000).selectExpr("'g' as g", "format_string('%05d', id) as image_path", "1.0D as one", "id * 1.0D as v")
    sums = [sorted(tuple(r) for r in rc.resampled_sums(rows.repartition(parts), ["g"], ["one", "v"], 50, 3).collect())
            for parts in (1, 7)]
    assert sums[0] == sums[1]
    assert {r[2] for r in sums[0]} == {10_000}
    values = np.array([r[3] for r in sums[0]]) / 10_000
    assert values.std() == pytest.approx(10_000 / math.sqrt(12) / 100, rel=0.4)


def test_blend_beats_every_run_and_fills_the_template(spark, scratch):
    base = data_root() + "/sf0.1"
    *single, blend = rc.blend_weights(spark, base)
    assert sum(w for _, _, w, _ in single) == pytest.approx(1) and min(w for _, _, w, _ in single) >= 0
    assert blend[3] >= max(r2 for *_, r2 in single)
    found = {r.sample_id: r.target for r in rc.blend_runs(spark, base, f"{scratch}/blend").collect()}
    preds = {}
    for model, backbone, sample, pred in duckdb.sql(
            f"SELECT DISTINCT model, backbone, sample_id, pred FROM '{base}/predictions_long.parquet' "
            "WHERE split = 'test'").fetchall():
        preds.setdefault(sample, {}).setdefault((model, backbone), []).append(pred)
    for sample, target in found.items():
        own = [preds.get(sample, {}).get((m, b), []) for m, b, _, _ in single]
        if all(len(p) == 1 and p[0] is not None for p in own):
            assert target == pytest.approx(sum(w * p[0] for (_, _, w, _), p in zip(single, own)))
        else:
            assert target is None
    assert spark.read.option("header", True).csv(f"{scratch}/blend/submission").count() == len(found)


def test_blend_weights_of_known_problems():
    assert rc.simplex_weights(np.array([[1.0, 0], [0, 1]])) == pytest.approx([0.5, 0.5])
    assert rc.simplex_weights(np.array([[1.0, 2], [2, 9]])) == pytest.approx([1, 0])
    assert rc.simplex_weights(np.array([[2.0, 2], [2, 2]])).sum() == pytest.approx(1)
