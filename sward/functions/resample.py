"""Separable image resampling (bilinear, Lanczos) with NumPy.

Each axis is resized by a weight matrix: output pixel i takes the input
pixels within the kernel support around its centre (i + 0.5) * scale, the
support widened by the scale when shrinking so that downsampling also
low-pass filters. Results match common imaging libraries closely but not
bit for bit.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np


def _bilinear(x):
    x = np.abs(x)
    return np.where(x < 1.0, 1.0 - x, 0.0)


def _lanczos(x, a=3):
    x = np.asarray(x, dtype=np.float64)
    out = np.sinc(x) * np.sinc(x / a)
    return np.where(np.abs(x) < a, out, 0.0)


KERNELS = {"bilinear": (_bilinear, 1.0), "lanczos": (_lanczos, 3.0)}


@lru_cache(maxsize=64)
def weights(in_size: int, out_size: int, method: str) -> np.ndarray:
    fn, support = KERNELS[method]
    scale = in_size / out_size
    fscale = max(scale, 1.0)
    centres = (np.arange(out_size) + 0.5) * scale
    src = np.arange(in_size) + 0.5
    w = fn((src[None, :] - centres[:, None]) / fscale)
    reach = support * fscale
    w = np.where(np.abs(src[None, :] - centres[:, None]) <= reach, w, 0.0)
    total = w.sum(axis=1, keepdims=True)
    total[total == 0] = 1.0
    return w / total


@lru_cache(maxsize=64)
def taps(in_size: int, out_size: int, method: str) -> tuple[np.ndarray, np.ndarray]:
    """(positions, weights) of the few input pixels that each output pixel takes, one row per tap."""
    w = weights(in_size, out_size, method)
    used = w != 0
    first = used.argmax(1)
    width = int((in_size - used[:, ::-1].argmax(1) - first).max())
    at = np.minimum(first, in_size - width)[:, None] + np.arange(width)
    return at.T, np.take_along_axis(w, at, 1).T


def _along_first_axis(values: np.ndarray, size: int, method: str) -> np.ndarray:
    at, w = taps(len(values), size, method)
    out = w[0][:, None] * values[at[0]]
    for positions, factors in zip(at[1:], w[1:]):
        out += factors[:, None] * values[positions]
    return out


def resize(img: np.ndarray, height: int, width: int, method: str = "bilinear") -> np.ndarray:
    """(h, w, c) uint8 -> (height, width, c) uint8, no cropping."""
    h, w, c = img.shape
    rows = _along_first_axis(img.reshape(h, -1).astype(np.float64), height, method).reshape(height, w, c)
    turned = np.ascontiguousarray(rows.transpose(1, 0, 2)).reshape(w, -1)
    out = _along_first_axis(turned, width, method).reshape(width, height, c).transpose(1, 0, 2)
    return np.clip(np.rint(np.ascontiguousarray(out)), 0, 255).astype(np.uint8)
