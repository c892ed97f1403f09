import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sward.plans import regression as rg


def _usable(base, backbone="dinov2_s", d=384):
    rows = duckdb.sql(f"SELECT DISTINCT image_path, split, features FROM '{base}/feature_store.parquet' "
                      f"WHERE backbone = '{backbone}'").fetchall()
    by = {}
    for p, s, f in rows:
        if f is not None and len(f) == d and all(v == v for v in f):
            by.setdefault(p, []).append((s, f))
    return {p: v[0] for p, v in by.items() if len(v) == 1}


def test_standardize_uses_training_rows_only(spark, mid_dir):
    got = {r.image_path: np.array(r.z) for r in rg.standardize(spark, mid_dir).collect()}
    use = _usable(mid_dir)
    train = np.array([f for s, f in use.values() if s == "train"], dtype=float)
    mean, std = train.mean(0), train.std(0)
    std[std == 0] = 1
    for p, (s, f) in list(use.items())[:20]:
        assert np.allclose(got[p], (np.array(f) - mean) / std, atol=1e-9)


def test_pca_matches_eigenvectors(spark, mid_dir):
    got = {r.image_path: np.array(r.scores) for r in rg.pca(spark, mid_dir, k_max=4).collect()}
    use = _usable(mid_dir)
    train_paths = [p for p, (s, _) in use.items() if s == "train"]
    x = np.array([use[p][1] for p in train_paths], dtype=float)
    mean, std = x.mean(0), x.std(0)
    std[std == 0] = 1
    z = (x - mean) / std
    w, v = np.linalg.eigh(np.cov(z, rowvar=False))
    comps = v[:, ::-1][:, :4]
    for j in range(4):
        i = np.argmax(np.abs(comps[:, j]))
        if comps[i, j] < 0:
            comps[:, j] *= -1
    want = (z - z.mean(0)) @ comps
    for p, row in zip(train_paths[:20], want[:20]):
        assert np.allclose(got[p], row, atol=1e-6)


def test_knn_brute_force(spark, mid_dir):
    got = {(r.image_path, r.target_name): r.pred for r in rg.knn_regressor(spark, mid_dir).collect()}
    train = {r.image_path: r for r in rg.training_table(spark, mid_dir).collect()}
    queries, _ = rg.query_table(spark, mid_dir)
    paths = sorted(train)
    tx = np.array([train[p].x for p in paths])
    for q in queries.collect()[:15]:
        d = np.sqrt(((tx - np.array(q.x)) ** 2).sum(1))
        order = sorted(range(len(paths)), key=lambda i: (d[i], paths[i]))[:5]
        for t in ("Dry_Clover_g", "Dry_Dead_g", "Dry_Green_g"):
            assert got[(q.image_path, t)] == pytest.approx(np.mean([train[paths[i]][t] for i in order]))


def _holdout_r2(spark, model, mid_dir):
    data = rg.training_table(spark, mid_dir).withColumn("h", F.pmod(F.xxhash64("image_path"), F.lit(4)))
    train, test = data.where("h != 0"), data.where("h = 0")
    pipe_train = train
    m = model.fit(pipe_train, "x", ["Dry_Green_g"])
    rows = m.predict(test, "x").select("Dry_Green_g", "pred_Dry_Green_g").collect()
    y = np.array([r[0] for r in rows])
    p = np.array([r[1] for r in rows])
    return 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()


def test_cross_validation_beats_mean(spark, mid_dir):
    def score(m):
        rows = rg.cross_validate_regression(spark, mid_dir, m).collect()
        return {(r.metric, r.target_name): r.value for r in rows}
    knn, mean = score("knn"), score("mean")
    assert knn[("r2_global_weighted", None)] > mean[("r2_global_weighted", None)]
    assert len(knn) == 7


def test_train_and_submit_laws(spark, mid_dir, scratch):
    out = rg.train_and_submit(spark, mid_dir, out_dir=scratch + "/sub").collect()
    template = duckdb.sql(f"SELECT count(*) FROM '{mid_dir}/submission_template.parquet'").fetchall()[0][0]
    assert len(out) == template and len({r.sample_id for r in out}) == template
    by = {}
    for r in out:
        assert r.target is None or r.target >= 0
        by.setdefault(r.image_path, {})[r.target_name] = r.target
    for t in by.values():
        if all(t.get(k) is not None for k in ("Dry_Green_g", "Dry_Clover_g", "Dry_Dead_g", "GDM_g")):
            assert t["GDM_g"] == pytest.approx(t["Dry_Green_g"] + t["Dry_Clover_g"], rel=1e-9)
    assert spark.read.option("header", True).csv(scratch + "/sub").count() == template


def test_predict_with_context_runs(spark, mid_dir):
    rows = rg.predict_with_context(spark, mid_dir).collect()
    assert rows and all(r.sample_id for r in rows)
