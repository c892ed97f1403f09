import pytest
from pyspark.sql import functions as F
from sward.plans import measurements as m
from sward.sources.tables import LONG_OBSERVATIONS
from tests.oracle import assert_same_rows

ORACLES = [
    ("wide", m.WIDE_OBSERVATIONS_SQL, lambda s, d: m.wide_observations(m._long(s, d))),
    ("duplicate_keys", m.DUPLICATE_KEYS_SQL, m.duplicate_keys),
    ("composite_audit", m.COMPOSITE_AUDIT_SQL, m.composite_audit),
    ("floored_mean_targets", m.FLOORED_MEAN_TARGETS_SQL, m.floored_mean_targets),
    ("sampling_date_parts", m.SAMPLING_DATE_PARTS_SQL, m.sampling_date_parts),
    ("sample_id_mismatches", m.SAMPLE_ID_MISMATCHES_SQL, m.sample_id_mismatches),
    ("dedupe_requests", m.DEDUPE_REQUESTS_SQL, m.dedupe_requests),
    ("distinct_counts", m.DISTINCT_COUNTS_SQL, m.distinct_counts),
    ("category_counts", m.CATEGORY_COUNTS_SQL, m.category_counts),
    ("top_species", m.TOP_SPECIES_SQL, m.top_species),
    ("species_counts_relabelled", m.SPECIES_COUNTS_RELABELLED_SQL, m.species_counts_relabelled),
    ("correlation_matrix", m.CORRELATION_MATRIX_SQL, m.correlation_matrix),
    ("group_kfold", m.GROUP_KFOLD_SQL, m.group_kfold),
    ("images_of_state", m.IMAGES_OF_STATE_SQL, m.images_of_state),
]


@pytest.mark.parametrize("name,sql,job", ORACLES, ids=[o[0] for o in ORACLES])
@pytest.mark.parametrize("which", ["mid", "odd"])
def test_matches_sql(spark, mid_dir, odd_dir, name, sql, job, which):
    base = mid_dir if which == "mid" else odd_dir
    assert_same_rows(job(spark, base), base, sql)


def test_lenient_dates(spark):
    from sward.functions.columns import date_parts
    rows = [("2015/6/26",), ("2015-06-26",), ("2015/2/30",), ("junk",), ("",), ("26/6/2015",),
            (None,), ("2015/06/26",), ("2016/2/29",)]
    df = spark.createDataFrame(rows, "s string").withColumns(date_parts("s"))
    got = {r.s: r.dayofyear for r in df.collect()}
    assert got["2015/6/26"] == 177 and got["2015-06-26"] == 177 and got["2015/06/26"] == 177
    assert got["2015/2/30"] is None and got["junk"] is None and got[""] is None
    assert got["26/6/2015"] is None and got[None] is None
    assert got["2016/2/29"] == 60


def test_ingest_writes_and_reads_back(spark, small_dir):
    out = m.ingest_observations(spark, small_dir)
    expect = m.wide_observations(m._long(spark, small_dir))
    assert out.count() == expect.count()
    assert out.select("image_path").distinct().count() <= out.count()


def test_ingest_keeps_conflicting_rows_in_quarantine(spark, scratch):
    # Made-up measurements: one key with two values, one of them stored twice, and a clean key.
    rows = [("i__a", "i", "2020-1-1", "NSW", "x", 0.5, 1.0, "GDM_g", v) for v in (1.0, 2.0, 2.0)]
    rows.append(("j__a", "j", "2020-1-1", "NSW", "x", 0.5, 1.0, "GDM_g", 3.0))
    spark.createDataFrame(rows, LONG_OBSERVATIONS).write.parquet(scratch + "/biomass_long.parquet")
    m.ingest_observations(spark, scratch, quarantine_dir=scratch + "/quarantine")
    kept = spark.read.parquet(scratch + "/quarantine")
    assert sorted((r.image_path, r.target) for r in kept.collect()) == [("i", 1.0), ("i", 2.0), ("i", 2.0)]


def test_duplicate_keys_counts_every_row(spark):
    # A made-up long table: one key twice with equal rows, one key with two values.
    rows = [("a", "t", 1.0), ("a", "t", 1.0), ("b", "t", 1.0), ("b", "t", None), ("c", "t", 2.0)]
    df = spark.createDataFrame(rows, "image_path string, target_name string, target double")
    from sward.operators.quality import duplicate_keys
    got = {r.image_path: (r.n_rows, r.n_values, r.identical)
           for r in duplicate_keys(df, ["image_path", "target_name"], "target").collect()}
    assert got == {"a": (2, 1, True), "b": (2, 2, False)}


def test_sample_groups_size_and_stability(spark, mid_dir):
    a = m.sample_groups(spark, mid_dir, n=40, seed=7)
    rows = sorted(r.image_path for r in a.collect())
    assert len(rows) == 40 and len(set(rows)) == 40
    again = sorted(r.image_path for r in m.sample_groups(spark, mid_dir, n=40, seed=7).collect())
    assert rows == again
    total = m._long(spark, mid_dir).select("image_path").distinct().count()
    assert m.sample_groups(spark, mid_dir, n=10 ** 6).count() == total


def test_one_hot_vectors(spark, mid_dir):
    out = m.one_hot(spark, mid_dir)
    r = out.where(F.col("State").isNull()).limit(1).collect()
    if r:
        assert sum(r[0].state_vec) == 0
    some = out.where(F.col("State").isNotNull()).limit(5).collect()
    for row in some:
        assert sum(row.state_vec) == 1
