"""Decode and encode PNG images with zlib and NumPy.

Uploaded image files arrive as PNG bytes. Decoding is strict: a missing
signature, a bad chunk checksum, a short or unfinished data stream, or a
missing end chunk makes the file undecodable, so truncated uploads are
reported instead of yielding half an image. Grey is expanded to three
channels and alpha is dropped, giving height x width x 3 RGB bytes.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Channels per pixel for each PNG colour type.
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


class DecodeError(ValueError):
    pass


def _chunks(buf: bytes):
    pos = len(SIGNATURE)
    n = len(buf)
    while pos + 8 <= n:
        length, kind = struct.unpack(">I4s", buf[pos:pos + 8])
        end = pos + 8 + length
        if end + 4 > n:
            raise DecodeError("truncated chunk")
        data = buf[pos + 8:end]
        (crc,) = struct.unpack(">I", buf[end:end + 4])
        if zlib.crc32(kind + data) & 0xFFFFFFFF != crc:
            raise DecodeError("bad chunk checksum")
        yield kind, data
        if kind == b"IEND":
            return
        pos = end + 4
    raise DecodeError("no end chunk")


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = np.abs(p - a), np.abs(p - b), np.abs(p - c)
    return np.where((pa <= pb) & (pa <= pc), a, np.where(pb <= pc, b, c))


def _unfilter(raw: np.ndarray, height: int, stride: int, bpp: int) -> np.ndarray:
    rows = raw.reshape(height, stride + 1)
    out = np.zeros((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.int32)
    for y in range(height):
        ftype = int(rows[y, 0])
        line = rows[y, 1:].astype(np.int32)
        if ftype == 0:
            cur = line
        elif ftype == 2:
            cur = (line + prev) & 0xFF
        elif ftype == 1:
            cur = line.copy()
            for x in range(bpp, stride, bpp):
                cur[x:x + bpp] = (cur[x:x + bpp] + cur[x - bpp:x]) & 0xFF
        elif ftype == 3:
            cur = line.copy()
            cur[:bpp] = (cur[:bpp] + (prev[:bpp] >> 1)) & 0xFF
            for x in range(bpp, stride, bpp):
                cur[x:x + bpp] = (cur[x:x + bpp] + ((cur[x - bpp:x] + prev[x:x + bpp]) >> 1)) & 0xFF
        elif ftype == 4:
            cur = line.copy()
            cur[:bpp] = (cur[:bpp] + prev[:bpp]) & 0xFF
            for x in range(bpp, stride, bpp):
                cur[x:x + bpp] = (cur[x:x + bpp] + _paeth(cur[x - bpp:x], prev[x:x + bpp],
                                                          prev[x - bpp:x])) & 0xFF
        else:
            raise DecodeError(f"unknown filter {ftype}")
        out[y] = cur
        prev = cur
    return out


def decode_rgb(buf: bytes) -> np.ndarray:
    """PNG bytes -> (height, width, 3) uint8 RGB array; raises DecodeError."""
    if buf is None or len(buf) < len(SIGNATURE) or bytes(buf[:8]) != SIGNATURE:
        raise DecodeError("not a PNG image")
    buf = bytes(buf)
    header = None
    palette = None
    trns = None
    idat = []
    for kind, data in _chunks(buf):
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", data)
        elif kind == b"PLTE":
            palette = np.frombuffer(data, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"tRNS":
            trns = data
        elif kind == b"IDAT":
            idat.append(data)
    if header is None or not idat:
        raise DecodeError("missing header or data")
    width, height, depth, ctype, _comp, _filt, interlace = header
    if ctype not in CHANNELS or interlace != 0 or width == 0 or height == 0:
        raise DecodeError("unsupported layout")
    if depth not in (1, 2, 4, 8, 16) or (depth < 8 and ctype not in (0, 3)) or (depth == 16 and ctype == 3):
        raise DecodeError("unsupported bit depth")
    chans = CHANNELS[ctype]
    bits_per_pixel = chans * depth
    stride = (width * bits_per_pixel + 7) // 8
    bpp = max(1, bits_per_pixel // 8)
    dec = zlib.decompressobj()
    try:
        raw = dec.decompress(b"".join(idat))
    except zlib.error as exc:
        raise DecodeError(str(exc)) from exc
    if not dec.eof or len(raw) < height * (stride + 1):
        raise DecodeError("truncated image data")
    lines = _unfilter(np.frombuffer(raw[:height * (stride + 1)], dtype=np.uint8), height, stride, bpp)
    if depth == 16:
        px = lines.reshape(height, width, chans, 2)[..., 0]
    elif depth == 8:
        px = lines.reshape(height, width, chans)
    else:
        bits = np.unpackbits(lines, axis=1).reshape(height, -1)[:, :width * depth]
        vals = bits.reshape(height, width, depth)
        weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint16)
        idx = (vals * weights).sum(axis=2)
        if ctype == 0:
            px = (idx * (255 // ((1 << depth) - 1))).astype(np.uint8)[..., None]
        else:
            px = idx.astype(np.uint8)[..., None]
    if ctype == 3:
        if palette is None or int(px.max()) >= len(palette):
            raise DecodeError("bad palette")
        return palette[px[..., 0]]
    if ctype in (0, 4):
        return np.repeat(px[..., :1], 3, axis=2)
    return np.ascontiguousarray(px[..., :3])


def is_decodable(buf: bytes) -> bool:
    try:
        decode_rgb(buf)
        return True
    except DecodeError:
        return False


def _chunk(kind: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)


def encode_rgb(img: np.ndarray) -> bytes:
    """(height, width, 3) uint8 -> PNG bytes (no filtering, zlib level 6)."""
    h, w, c = img.shape
    ctype = {1: 0, 3: 2, 4: 6}[c]
    rows = np.concatenate([np.zeros((h, 1), dtype=np.uint8),
                           np.ascontiguousarray(img, dtype=np.uint8).reshape(h, w * c)], axis=1)
    head = struct.pack(">IIBBBBB", w, h, 8, ctype, 0, 0, 0)
    return SIGNATURE + _chunk(b"IHDR", head) + _chunk(b"IDAT", zlib.compress(rows.tobytes(), 6)) + \
        _chunk(b"IEND", b"")
