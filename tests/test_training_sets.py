import duckdb
import numpy as np
import pytest

from sward.plans import training_sets as ts

PACKED = "image_path string, height int, width int, channels int, data binary, label double, split string"


def _write_packed(spark, folder, rows):
    spark.createDataFrame(rows, PACKED).write.parquet(f"{folder}/packed_images.parquet")


def _parts(spark, folder, **options):
    return {r.image_path: r.part for r in ts.holdout_validation_split(spark, folder, **options).collect()}


def test_validation_split_is_exact_and_ignores_row_order(spark, scratch):
    rows = [(f"i{i}", 64, 64, 3, b"", float(i % 185 + 1), "train") for i in range(123)]
    extra = [("t1", 64, 64, 3, b"", None, "test"), ("t1", 64, 64, 3, b"", 5.0, "train"), ("none", 64, 64, 3, b"", None, "train"),
             ("zero", 64, 64, 3, b"", 0.0, "train"), rows[0]]
    _write_packed(spark, f"{scratch}/a", rows + extra)
    spark.createDataFrame(extra + rows[::-1], PACKED).repartition(7).write.parquet(f"{scratch}/b/packed_images.parquet")
    parts = _parts(spark, f"{scratch}/a")
    values = list(parts.values())
    assert (values.count("valid"), values.count("train"), values.count("test")) == (12, 111, 1)
    assert parts["t1"] == "test" and not {"none", "zero"} & parts.keys()
    assert _parts(spark, f"{scratch}/b") == parts
    assert _parts(spark, f"{scratch}/a", seed=1) != parts
    _write_packed(spark, f"{scratch}/few", rows[:9])
    assert set(_parts(spark, f"{scratch}/few").values()) == {"train"}


@pytest.mark.parametrize("n", [1, 777, 5000])
def test_nth_smallest_by_counting(spark, monkeypatch, n):
    monkeypatch.setattr(ts, "FEW_DRAWS", 3)
    monkeypatch.setattr(ts, "SLOTS", 8)
    draws = np.random.default_rng(4).random(5000).round(4)
    rows = [(float(d) or 0.5, f"k{i:04d}") for i, d in enumerate(draws)]
    assert ts.nth_smallest(spark.createDataFrame(rows, "draw double, key string"), n, "key") == sorted(rows)[n - 1]


def test_augmented_set_follows_the_rules(spark, scratch):
    image = bytes(range(256)) * 48
    other = image[::-1]
    packed = [(f"r{i}", 64, 64, 3, image, 7.0, "train") for i in range(9)]
    packed += [packed[0], ("twice", 64, 64, 3, image, 8.0, "train"), ("twice", 64, 64, 3, other, 8.0, "train"),
               ("small", 32, 32, 3, image, 7.0, "train"), ("held", 64, 64, 3, image, 7.0, "test"),
               ("half", 64, 64, 3, image, 7.5, "train")]
    _write_packed(spark, scratch, packed)
    pixels = np.linspace(-1.2, 1.2, 12288).tolist()
    generated = [(n, model, 7 / 185, pixels) for n, model in ((1, "ccgan_soft"), (2, "ccgan_soft"), (3, "ccgan_soft"), (4, "cgan"))]
    generated += [(5, "ccgan_soft", 7 / 185, pixels[:-1] + [float("nan")]), (6, "ccgan_soft", 7 / 185, pixels)]
    generated += [(10 + n, "ccgan_soft", 8 / 185, pixels) for n in range(12)]
    spark.createDataFrame(generated, "sample_no long, model string, label_norm double, pixels array<float>"
                          ).write.parquet(f"{scratch}/generated_images.parquet")
    scores = [(1, 9.0), (2, 20.0), (2, 7.5), (3, 6.5), (4, 7.0), (5, 7.0)] + [(10 + n, 8.0) for n in range(12)]
    spark.createDataFrame([("generated", n, "x", p) for n, p in scores],
                          "source string, sample_no long, model string, label_pred double"
                          ).write.parquet(f"{scratch}/scorer_outputs.parquet")
    found = {(r.source, r.image_key, r.label): bytes(r.data) for r in ts.augment_training_set(spark, scratch).collect()}
    expected = {("real", f"r{i}", 7.0) for i in range(9)} | {("real", "half", 7.5), ("generated", "ccgan_soft/2", 7.0)}
    expected |= {("generated", f"ccgan_soft/{10 + n}", 8.0) for n in range(10)}
    assert found.keys() == expected
    clamped = np.clip(np.float32(pixels).astype(float), -1, 1)
    assert found["generated", "ccgan_soft/2", 7.0] == np.trunc((clamped * 0.5 + 0.5) * 255).astype(np.uint8).tobytes()


def test_augmented_set_keeps_every_real_image(spark, mid_dir):
    real = duckdb.sql(f"SELECT count(DISTINCT image_path) FROM '{mid_dir}/packed_images.parquet' WHERE split = 'train' "
                      "AND label IS NOT NULL AND height = 64 AND octet_length(data) = 12288").fetchall()[0][0]
    rows = ts.augment_training_set(spark, mid_dir).select("source", "image_key").collect()
    assert sum(r.source == "real" for r in rows) == real
    assert len({tuple(r) for r in rows}) == len(rows)
