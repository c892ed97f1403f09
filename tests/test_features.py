import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sward.plans import features as ft
from tests.oracle import assert_same_rows

ORACLES = [
    ("feature_shape_audit", ft.FEATURE_SHAPE_AUDIT_SQL, ft.feature_shape_audit),
    ("feature_coverage", ft.FEATURE_COVERAGE_SQL, ft.feature_coverage),
    ("path_rank", ft.PATH_RANK_SQL, ft.path_rank),
]


@pytest.mark.parametrize("name,sql,job", ORACLES, ids=[o[0] for o in ORACLES])
@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_matches_sql(spark, name, sql, job, which):
    from tests.conftest import data_root
    base = f"{data_root()}/{which}"
    assert_same_rows(job(spark, base), base, sql)


def _store(scratch):
    """A small feature store with every kind of fault, built for the test (lengths 2 and 3)."""
    rows = [
        ("train/a.jpg", [1.0, 2.0], "train", "small", 8),
        ("train/a.jpg", [1.0, 2.0], "train", "small", 8),       # repeated key
        ("train/b.jpg", None, "train", "small", 8),             # null vector
        ("train/c.jpg", [1.0], "train", "small", 8),            # wrong length
        ("train/d.jpg", [math.nan, 1.0], "train", "small", 8),  # NaN
        ("train/d.jpg", [0.5, 1.0], "train", "small", 8),       # usable row of d
        ("train/zz.jpg", [0.0, 0.0], "train", "small", 8),      # in no image list
        ("test/q.jpg", [1.0, 1.0], "test", "small", 8),
        ("train/é.jpg", [3.0, 3.0], "train", "small", 8),
        ("train/a.jpg", [1.0, 2.0, 3.0], "train", "big", 16),
    ]
    schema = pa.schema([("image_path", pa.string()), ("features", pa.list_(pa.float32())),
                        ("split", pa.string()), ("backbone", pa.string()), ("image_size", pa.int32())])
    pq.write_table(pa.Table.from_pylist(
        [dict(zip(schema.names, r)) for r in rows], schema=schema), f"{scratch}/feature_store.parquet")
    long_schema = pa.schema([("sample_id", pa.string()), ("image_path", pa.string()),
                             ("Sampling_Date", pa.string()), ("State", pa.string()),
                             ("Species", pa.string()), ("Pre_GSHH_NDVI", pa.float64()),
                             ("Height_Ave_cm", pa.float64()), ("target_name", pa.string()),
                             ("target", pa.float64())])
    measured = ["train/a.jpg", "train/b.jpg", "train/c.jpg", "train/d.jpg", "train/e.jpg"]
    pq.write_table(pa.Table.from_pylist(
        [dict(zip(long_schema.names, (p[6:-4] + "__Dry_Total_g", p, "2015/1/1", "Tas", "Clover",
                                      0.5, 3.0, "Dry_Total_g", 10.0))) for p in measured],
        schema=long_schema), f"{scratch}/biomass_long.parquet")
    req_schema = pa.schema([("sample_id", pa.string()), ("image_path", pa.string()),
                            ("target_name", pa.string())])
    pq.write_table(pa.Table.from_pylist(
        [{"sample_id": "q__Dry_Total_g", "image_path": "test/q.jpg", "target_name": "Dry_Total_g"},
         {"sample_id": "r__Dry_Total_g", "image_path": "test/r.jpg", "target_name": "Dry_Total_g"}],
        schema=req_schema), f"{scratch}/test_requests.parquet")
    return scratch


def test_shape_audit_counts_each_fault(spark, scratch):
    base = _store(scratch)
    got = {(r.backbone, r.image_size): r.asDict()
           for r in ft.feature_shape_audit(spark, base, {"small": 2, "big": 3}).collect()}
    small = got[("small", 8)]
    assert (small["n_rows"], small["n_keys"], small["n_repeated_keys"]) == (9, 7, 2)
    assert (small["n_null"], small["n_wrong_length"], small["n_nan"]) == (1, 1, 1)
    assert (small["min_length"], small["max_length"]) == (1, 2)
    big = got[("big", 16)]
    assert (big["n_rows"], big["n_keys"], big["n_repeated_keys"], big["n_null"],
            big["n_wrong_length"], big["n_nan"]) == (1, 1, 0, 0, 0, 0)


def test_coverage_counts(spark, scratch):
    base = _store(scratch)
    got = {(r.backbone, r.image_set): (r.n_images, r.n_usable, r.n_unusable, r.n_missing, r.n_orphan_paths)
           for r in ft.feature_coverage(spark, base, {"small": 2, "none": 4}).collect()}
    # train: a and d usable, b and c unusable, e missing; zz and the accented path are orphans
    assert got[("small", "train")] == (5, 2, 2, 1, 2)
    assert got[("small", "test")] == (2, 1, 0, 1, 0)
    assert got[("none", "train")] == (5, 0, 0, 5, 0)
    assert got[("none", "test")] == (2, 0, 0, 2, 0)


def test_path_rank_code_point_order(spark, scratch):
    base = _store(scratch)
    got = [(r.image_path, r.rank) for r in
           ft.path_rank(spark, base).where("backbone = 'small'").orderBy("rank").collect()]
    expected = sorted({"train/a.jpg", "train/b.jpg", "train/c.jpg", "train/d.jpg", "train/zz.jpg",
                       "test/q.jpg", "train/é.jpg"})
    assert got == [(p, i + 1) for i, p in enumerate(expected)]
