import pytest

from sward.plans import runs as rn
from tests.oracle import assert_same_rows

ORACLES = [
    ("r2_per_target", rn.R2_PER_TARGET_SQL, rn.r2_per_target),
    ("r2_global_weighted", rn.R2_GLOBAL_WEIGHTED_SQL, rn.r2_global_weighted),
    ("r2_target_weighted", rn.R2_TARGET_WEIGHTED_SQL, rn.r2_target_weighted),
    ("regression_errors", rn.REGRESSION_ERRORS_SQL, rn.regression_errors),
    ("fold_scores", rn.FOLD_SCORES_SQL, rn.fold_scores),
    ("rank_runs", rn.RANK_RUNS_SQL, rn.rank_runs),
    ("fill_submission", rn.FILL_SUBMISSION_SQL, rn.fill_submission),
    ("mean_regressor", rn.MEAN_REGRESSOR_SQL, rn.mean_regressor),
]


@pytest.mark.parametrize("name,sql,job", ORACLES, ids=[o[0] for o in ORACLES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, job, which):
    from tests.conftest import data_root
    base = f"{data_root()}/{which}"
    assert_same_rows(job(spark, base), base, sql)


def _worked(spark):
    # The worked example: three images, truths and unclipped predictions.
    truth = {"ID1": (1, 2, 3), "ID2": (0, 4, 6), "ID10": (5, 0, 10)}
    pred = {"ID1": (2, 2, 2), "ID2": (-1, 5, 6), "ID10": (4, 1, 8)}
    rows = []
    for img, (c, d, g) in truth.items():
        (pc, pd, pg) = pred[img]
        vals = {"Dry_Clover_g": (c, pc), "Dry_Dead_g": (d, pd), "Dry_Green_g": (g, pg),
                "GDM_g": (g + c, pg + pc), "Dry_Total_g": (g + c + d, pg + pc + pd)}
        for t, (y, p) in vals.items():
            rows.append(("m", "b", img, 0, t, float(y), float(p)))
    return spark.createDataFrame(rows, "model string, backbone string, image_path string, fold int, "
                                       "target_name string, y double, p double")


def test_fill_template_raises_on_conflict(spark):
    from sward.operators.quality import DataQualityError
    t = spark.createDataFrame([("a__x", 0.0)], "sample_id string, target double")
    p = spark.createDataFrame([("a__x", "a.jpg", "x", 1.0), ("a__x", "a.jpg", "x", 2.0)],
                              "sample_id string, image_path string, target_name string, pred double")
    with pytest.raises(DataQualityError):
        rn.fill_template(t, p)
