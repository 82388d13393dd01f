"""NumPy helpers for one image, run inside Arrow-batched Pandas UDFs.

Spark decides which rows reach these helpers (eligibility, joins, sampling are
all column expressions); the helpers only turn one buffer of raw samples into
numbers, which has no built-in equivalent.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np


def sample_dtype(bits: int, signed: bool) -> np.dtype:
    """Little-endian sample type for ``bits`` allocated bits."""
    if bits == 8:
        return np.dtype("i1" if signed else "u1")
    if bits == 16:
        return np.dtype("<i2" if signed else "<u2")
    if bits == 32:
        return np.dtype("<i4" if signed else "<u4")
    raise ValueError(f"unsupported bits_allocated {bits}")


def decode_samples(data: bytes, bits: int, signed: bool) -> np.ndarray:
    """All samples of a raw pixel buffer as int64."""
    return np.frombuffer(data, dtype=sample_dtype(bits, signed)).astype(np.int64)


def frame_samples(data: bytes, frame: int, rows: int, cols: int, samples: int, bits: int, signed: bool) -> np.ndarray:
    """Samples of one frame, shape (rows, cols, samples), int64."""
    size = rows * cols * samples
    dt = sample_dtype(bits, signed)
    start = frame * size * dt.itemsize
    arr = np.frombuffer(data, dtype=dt, count=size, offset=start).astype(np.int64)
    return arr.reshape(rows, cols, samples)


def normalize_to_bytes(frame: np.ndarray) -> np.ndarray:
    """floor((v - min) * 255 / (max - min)) as uint8; a constant frame gives zeros.

    Values are widened to int64 before subtracting, so signed 16-bit extremes
    cannot overflow.
    """
    lo = int(frame.min())
    hi = int(frame.max())
    if hi == lo:
        return np.zeros(frame.shape, dtype=np.uint8)
    return ((frame - lo) * 255 // (hi - lo)).astype(np.uint8)


def grey_to_rgb(grey: np.ndarray) -> np.ndarray:
    """(rows, cols) grey bytes -> (rows, cols, 3) with equal R, G, B."""
    return np.repeat(grey[:, :, None], 3, axis=2)


def middle_frame_rgb(data: bytes, frames: int, rows: int, cols: int, bits: int, signed: bool) -> bytes:
    """Raw RGB bytes of the normalised middle frame of a one-sample-per-pixel image."""
    frame = frame_samples(data, frames // 2, rows, cols, 1, bits, signed)[:, :, 0]
    return grey_to_rgb(normalize_to_bytes(frame)).tobytes()


def encode_png(rgb: bytes, rows: int, cols: int) -> bytes:
    """Minimal 8-bit RGB PNG (zlib, filter 0), used when no imaging library is installed."""
    raw = np.frombuffer(rgb, dtype=np.uint8).reshape(rows, cols * 3)
    scan = np.concatenate([np.zeros((rows, 1), dtype=np.uint8), raw], axis=1).tobytes()

    def chunk(tag: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + tag + body + struct.pack(">I", zlib.crc32(tag + body) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", cols, rows, 8, 2, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(scan, 6)) + chunk(b"IEND", b"")


def encode_image(rgb: bytes, rows: int, cols: int) -> bytes:
    """Encode raw RGB bytes: JPEG through Pillow when installed, else PNG."""
    try:
        import io

        from PIL import Image

        buf = io.BytesIO()
        Image.frombytes("RGB", (cols, rows), rgb).save(buf, format="JPEG")
        return buf.getvalue()
    except ImportError:
        return encode_png(rgb, rows, cols)


def to_channel_first(rgb: bytes, rows: int, cols: int) -> np.ndarray:
    """(h, w, 3) bytes -> channel-first float32 values in [0, 1], flattened."""
    arr = np.frombuffer(rgb, dtype=np.uint8).reshape(rows, cols, 3)
    return (arr.transpose(2, 0, 1).astype(np.float32) / np.float32(255.0)).ravel()
