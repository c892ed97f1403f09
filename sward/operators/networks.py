"""Frozen-network runners for image tables, plus small deterministic stand-ins.

Jobs that embed, score or generate images take a *factory*: a function
that builds the network once per task and returns a batch function. Any
pretrained model can be plugged in this way; the stand-ins below need no
weights, so the jobs and their tests run anywhere. They are simple fixed
functions, not trained models.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from sward.functions import png
from sward.functions.resample import resize as resize_array
from sward.functions.slices import row_slices
from sward.operators.images import PRESETS

BatchFn = Callable[[np.ndarray], np.ndarray]


def pooled_projection(d: int, seed: int = 0, grid: int = 8) -> Callable[[], BatchFn]:
    """Stand-in backbone: average-pool to grid x grid, fixed random projection, tanh."""
    def factory() -> BatchFn:
        rng = np.random.default_rng(seed)
        proj = rng.standard_normal((3 * grid * grid, d)) / np.sqrt(3 * grid * grid)

        def run(batch: np.ndarray) -> np.ndarray:
            n, c, h, w = batch.shape
            gh, gw = max(1, h // grid), max(1, w // grid)
            x = batch[:, :, : gh * grid, : gw * grid].reshape(n, c, grid, gh, grid, gw).mean(axis=(3, 5))
            return np.tanh(x.reshape(n, -1) @ proj).astype(np.float32)
        return run
    return factory


def brightness_scorer(end: float = 185.0) -> Callable[[], BatchFn]:
    """Stand-in label scorer: mean green level of a [-1, 1] image mapped to [0, end]."""
    def factory() -> BatchFn:
        def run(batch: np.ndarray) -> np.ndarray:
            return ((batch[:, 1].mean(axis=(1, 2)) + 1.0) / 2.0 * end).astype(np.float64)
        return run
    return factory


def smooth_generator(size: int = 64, z_dim: int = 8) -> Callable[[], Callable[[np.ndarray, np.ndarray], np.ndarray]]:
    """Stand-in generator: a smooth pattern from noise, tinted by the label, in [-1, 1]."""
    def factory():
        yy, xx = np.meshgrid(np.linspace(0, 1, size), np.linspace(0, 1, size), indexing="ij")

        def run(z: np.ndarray, labels: np.ndarray) -> np.ndarray:
            out = np.empty((len(labels), 3, size, size), dtype=np.float32)
            for i, (zi, y) in enumerate(zip(z, labels)):
                wave = np.sin(2 * np.pi * (zi[0] * xx + zi[1] * yy)) * 0.3
                for ch in range(3):
                    out[i, ch] = np.tanh(wave + (2 * y - 1) * (0.5 + 0.2 * ch) + 0.1 * zi[2 + ch])
            return out
        return run
    return factory


def embed_content_udf(factory: Callable[[], BatchFn], d: int, height: int, width: int,
                      method: str = "bilinear", preset: str = "imagenet"):
    """Encoded image bytes -> d floats, with decode, resize, normalise and network fused.

    The network is built once per task and applied to slices of each Arrow
    batch, since an image takes far more space as its input than as a file.
    Undecodable content gives null.
    """
    mean, std = (np.asarray(v, dtype=np.float32)[:, None, None] for v in PRESETS[preset])

    def embedded(net: BatchFn, content: pd.Series) -> list:
        imgs, idx = [], []
        for i, b in enumerate(content):
            try:
                img = png.decode_rgb(b)
            except png.DecodeError:
                continue
            r = resize_array(img, height, width, method)
            x = np.transpose(r, (2, 0, 1)).astype(np.float32) / 255.0
            imgs.append((x - mean) / std)
            idx.append(i)
        out = [None] * len(content)
        if imgs:
            feats = np.asarray(net(np.stack(imgs)), dtype=np.float32)
            if feats.shape[1] != d:
                raise ValueError(f"network returned {feats.shape[1]} values, expected {d}")
            for j, i in enumerate(idx):
                out[i] = feats[j]
        return out

    @pandas_udf(T.ArrayType(T.FloatType()))
    def _embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        net = factory()
        for content in batches:
            for part in row_slices(len(content), 3 * height * width * 4):
                yield pd.Series(embedded(net, content.iloc[part]), dtype=object)
    return _embed


def score_pixels_udf(factory: Callable[[], BatchFn]):
    """[-1, 1] channel-first float arrays (with shape columns) -> one score each."""
    @pandas_udf(T.DoubleType())
    def _score(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        net = factory()
        for px, c, h, w in batches:
            out = np.full(len(px), np.nan)
            groups: dict[tuple, list[int]] = {}
            for i, (cc, hh, ww) in enumerate(zip(c, h, w)):
                groups.setdefault((int(cc), int(hh), int(ww)), []).append(i)
            for shape, rows in groups.items():
                for part in row_slices(len(rows), 4 * int(np.prod(shape))):
                    batch = np.stack([np.asarray(px.iloc[i], dtype=np.float32).reshape(shape) for i in rows[part]])
                    out[rows[part]] = net(batch)
            yield pd.Series(out)
    return _score


def generate_udf(factory, size: int = 64):
    @pandas_udf(T.ArrayType(T.FloatType()))
    def _gen(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        net = factory()
        for z, y in batches:
            zs = np.stack([np.asarray(v, dtype=np.float64) for v in z])
            imgs = net(zs, y.to_numpy(dtype=np.float64))
            yield pd.Series([im.ravel() for im in imgs])
    return _gen
