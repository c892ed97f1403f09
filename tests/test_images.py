import math

import duckdb
import numpy as np
import pandas as pd
import pytest

from sward.functions import png, slices
from sward.functions.resample import resize, weights
from sward.operators import networks as nets


def _latest_decoded(base):
    rows = duckdb.sql(f"""
        SELECT path, arg_max(content, modification_time) AS content
        FROM '{base}/image_files.parquet' GROUP BY path""").fetchall()
    out = {}
    for path, content in rows:
        try:
            out[path] = png.decode_rgb(bytes(content))
        except png.DecodeError:
            out[path] = None
    return out


def test_png_round_trip_and_channel_order():
    img = np.array([[[1, 2, 3], [4, 5, 6]]], dtype=np.uint8)
    assert list(png.decode_rgb(png.encode_rgb(img)).ravel()) == [1, 2, 3, 4, 5, 6]
    grey = np.full((2, 3, 1), 7, dtype=np.uint8)
    assert png.decode_rgb(png.encode_rgb(grey)).shape == (2, 3, 3)
    rgba = np.zeros((2, 2, 4), dtype=np.uint8)
    rgba[..., 3] = 9
    assert (png.decode_rgb(png.encode_rgb(rgba)) == 0).all()


def test_png_rejects_broken_input():
    good = png.encode_rgb(np.zeros((4, 4, 3), dtype=np.uint8))
    # Made-up broken uploads: truncated bytes, an empty file, and an HTML page.
    for bad in [good[:-20], good[:30], b"", b"<html>error</html>"]:
        with pytest.raises(png.DecodeError):
            png.decode_rgb(bad)


def test_resize_keeps_constant_images():
    img = np.full((24, 48, 3), 100, dtype=np.uint8)
    for method in ("bilinear", "lanczos"):
        assert (resize(img, 64, 64, method) == 100).all()
        assert resize(img, 12, 7, method).shape == (12, 7, 3)


def test_network_gets_few_images_at_once(monkeypatch):
    monkeypatch.setattr(slices, "SLICE_BYTES", 10 * 3 * 8 * 16 * 4)
    seen = []

    def network():
        return lambda batch: seen.append(len(batch)) or batch.mean((2, 3))

    files = pd.Series([png.encode_rgb(np.full((4, 8, 3), i, dtype=np.uint8)) for i in range(25)])
    parts = list(nets.embed_content_udf(network, 3, 8, 16).func(iter([files])))
    assert seen == [10, 10, 5] and sum(map(len, parts)) == 25


def test_resize_sums_the_weighted_pixels():
    img = np.random.default_rng(5).integers(0, 256, (9, 14, 3), dtype=np.uint8)
    for height, width, method in ((30, 5, "lanczos"), (4, 40, "bilinear")):
        want = np.einsum("ij,lk,jkc->ilc", weights(9, height, method), weights(14, width, method), img.astype(float))
        assert np.abs(resize(img, height, width, method) - np.clip(want, 0, 255)).max() <= 0.5 + 1e-9
