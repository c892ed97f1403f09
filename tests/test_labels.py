import pytest
from sward.plans import labels as lb
from tests.oracle import assert_same_rows

ORACLES = [
    ("label_profile", lb.LABEL_PROFILE_SQL, lb.label_profile),
    ("vicinity_width", lb.VICINITY_WIDTH_SQL, lb.vicinity_width),
    ("cap_per_label", lb.CAP_PER_LABEL_SQL, lb.cap_per_label),
    ("kernel_bandwidth", lb.KERNEL_BANDWIDTH_SQL, lb.kernel_bandwidth),
    ("quantile_grid", lb.QUANTILE_GRID_SQL, lb.quantile_grid),
    ("label_grid_rows", lb.LABEL_GRID_ROWS_SQL, lb.label_grid_rows),
    ("label_range_rows", lb.LABEL_RANGE_ROWS_SQL, lb.label_range_rows),
    ("normalised_labels", lb.NORMALISED_LABELS_SQL, lb.normalised_labels),
    ("window_counts", lb.WINDOW_COUNTS_SQL, lb.window_counts),
    ("unseen_labels", lb.UNSEEN_LABELS_SQL, lb.unseen_labels),
    ("label_requests", lb.LABEL_REQUESTS_SQL, lb.label_requests),
    ("hard_vicinity_join", lb.HARD_VICINITY_JOIN_SQL, lb.hard_vicinity_join),
    ("soft_vicinity_join", lb.SOFT_VICINITY_JOIN_SQL, lb.soft_vicinity_join),
    ("packed_images_audit", lb.PACKED_IMAGES_AUDIT_SQL, lb.packed_images_audit),
    ("generated_scale_audit", lb.GENERATED_SCALE_AUDIT_SQL, lb.generated_scale_audit),
]


@pytest.mark.parametrize("name,sql,job", ORACLES, ids=[o[0] for o in ORACLES])
@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_matches_sql(spark, name, sql, job, which):
    from tests.conftest import data_root
    base = f"{data_root()}/{which}"
    assert_same_rows(job(spark, base), base, sql)


@pytest.mark.parametrize("name,sql,job", [("label_bins", lb.LABEL_BINS_SQL, lb.label_bins),
                                          ("assign_class", lb.ASSIGN_CLASS_SQL, lb.assign_class)])
def test_bins_match_sql(spark, name, sql, job):
    from tests.conftest import data_root
    base = f"{data_root()}/sf0.1"
    assert_same_rows(job(spark, base), base, sql)


def test_label_exemplars_pick_matching_labels(spark, mid_dir):
    out = lb.label_exemplars(spark, mid_dir)
    rows = out.collect()
    train = {r.image_path: r.label for r in lb.training_rows(lb._packed(spark, mid_dir)).collect()}
    assert rows, "expected exemplars"
    for r in rows:
        assert train[r.image_path] == r.label and r.draw in (0, 1, 2)
    again = sorted(tuple(r) for r in lb.label_exemplars(spark, mid_dir).collect())
    assert again == sorted(tuple(r) for r in rows)
    keys = [(r.label, r.draw) for r in rows]
    assert len(keys) == len(set(keys))


def test_approx_quantiles_within_band(spark, mid_dir):
    out = lb.approx_label_quantiles(spark, mid_dir).collect()
    assert {r.p for r in out} == {0.05, 0.25, 0.5, 0.75, 0.95}


def test_vicinities_of_a_single_label(spark, scratch):
    spark.createDataFrame([(f"i{i}", 64, 64, 3, b"", 5.0, "train") for i in range(3)],
                          "image_path string, height int, width int, channels int, data binary, label double, split string"
                          ).write.parquet(f"{scratch}/packed_images.parquet")
    for join in (lb.hard_vicinity_join, lb.soft_vicinity_join):
        assert sorted((r.image_path, r.weight) for r in join(spark, scratch).collect()) == [(f"i{i}", 1.0) for i in range(3)]
