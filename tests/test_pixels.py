"""Pixel jobs against a brute-force reading of the raw sample bytes, and export round trips."""

import os
import struct
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from scanprep.functions import imaging
from scanprep.operators import model, pixels
from scanprep.plans import images
from scanprep.sources import tables

JPEG = "1.2.840.10008.1.2.4.50"
SUFFIX = "_middle_slice_rgb.jpg"


def raw_objects(root):
    t = pq.read_table(os.path.join(root, "scan_objects.parquet"))
    return [r for r in t.to_pylist() if r["object_key"].rsplit("/", 1)[-1].lower().endswith(".dcm")]


def decodable(r):
    if r["pixel_data"] is None or r["transfer_syntax_uid"] == JPEG:
        return False
    dims = [r["pixel_rows"], r["pixel_columns"], r["samples_per_pixel"], r["bits_allocated"]]
    if any(d is None for d in dims):
        return False
    frames = r["number_of_frames"] or 1
    return len(r["pixel_data"]) * 8 == frames * dims[0] * dims[1] * dims[2] * dims[3]


def samples(r):
    """Every sample, decoded one at a time with struct (independent of the NumPy path)."""
    bits, signed = r["bits_allocated"], r["pixel_representation"] == 1
    code = {8: "b", 16: "h", 32: "i"}[bits]
    code = code if signed else code.upper()
    size = bits // 8
    data = r["pixel_data"]
    return [struct.unpack_from("<" + code, data, i * size)[0] for i in range(len(data) // size)]


def expected_export(root):
    rows = raw_objects(root)
    done = {
        r["path"] for r in pq.read_table(os.path.join(root, "image_listing.parquet")).to_pylist() if r["size_bytes"] > 0
    }
    out = {}
    for r in rows:
        name = r["object_key"].rsplit("/", 1)[-1]
        path = "exports/middle/" + name + SUFFIX
        frames = r["number_of_frames"] or 1
        ndim = None
        if r["pixel_data"] is not None:
            ndim = -1 if not decodable(r) else 2 + (frames > 1) + (r["samples_per_pixel"] > 1)
        if path in done:
            st = ("skipped", None)
        elif r["pixel_data"] is None:
            st = ("rejected", "no_pixels")
        elif r["modality"] not in ("OPT", "OP"):
            st = ("rejected", "modality")
        elif not decodable(r):
            st = ("error", "undecodable")
        elif not (r["samples_per_pixel"] == 1 and ((r["modality"] == "OPT" and frames > 1) or (r["modality"] == "OP" and frames == 1))):
            st = ("rejected", "rank")
        else:
            st = ("saved", None)
        out[r["object_key"]] = [name, st[0], st[1], ndim, path, r]
    winners = {}
    for key, v in out.items():
        if v[1] == "saved":
            winners[v[0]] = min(winners.get(v[0], key), key)
    for key, v in out.items():
        if v[1] == "saved" and winners[v[0]] != key:
            v[1] = "skipped"
    result = {}
    for key, (name, status, reason, ndim, path, r) in out.items():
        image = None
        if status == "saved":
            frames = r["number_of_frames"] or 1
            size = r["pixel_rows"] * r["pixel_columns"]
            vals = samples(r)
            mid = frames // 2
            frame = vals[mid * size : (mid + 1) * size]
            lo, hi = min(frame), max(frame)
            grey = [0 if hi == lo else (v - lo) * 255 // (hi - lo) for v in frame]
            image = bytes(b for g in grey for b in (g, g, g))
        result[key] = (name, status, reason, ndim, path, image)
    return result


def decode_png(data):
    assert data[:8] == b"\x89PNG\r\n\x1a\n"
    pos, idat, width, height = 8, b"", 0, 0
    while pos < len(data):
        (length,) = struct.unpack(">I", data[pos : pos + 4])
        tag = data[pos + 4 : pos + 8]
        body = data[pos + 8 : pos + 8 + length]
        if tag == b"IHDR":
            width, height = struct.unpack(">II", body[:8])
        elif tag == b"IDAT":
            idat += body
        pos += 12 + length
    raw = zlib.decompress(idat)
    stride = width * 3 + 1
    return b"".join(raw[i * stride + 1 : (i + 1) * stride] for i in range(height))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pixel_stats_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want = {}
    for r in raw_objects(root):
        if decodable(r):
            v = samples(r)
            frames = r["number_of_frames"] or 1
            shape = ([frames] if frames > 1 else []) + [r["pixel_rows"], r["pixel_columns"]]
            shape += [r["samples_per_pixel"]] if r["samples_per_pixel"] > 1 else []
            want[r["object_key"]] = (shape, min(v) if v else None, max(v) if v else None)
    got = {r.object_key: (list(r.shape), r.min_value, r.max_value) for r in images.pixel_stats(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_round_trip(spark, data_dir, folder, tmp_path):
    root = os.path.join(data_dir, folder)
    out = str(tmp_path / "export")
    objects, listing = tables.scan_objects(spark, root), tables.image_listing(spark, root)
    got = {r.object_key: r for r in images.run_export(spark, objects, listing, out).collect()}
    want = expected_export(root)
    assert set(got) == set(want)
    for key, (name, status, reason, ndim, path, image) in want.items():
        r = got[key]
        assert (r.filename, r.status, r.reason, r.ndim, r.output_path) == (name, status, reason, ndim, path), key
        assert (bytes(r.image) if r.image is not None else None) == image, key
        if status == "saved":
            with open(os.path.join(out, path), "rb") as f:
                assert decode_png(f.read()) == image
    written = sorted(os.listdir(os.path.join(out, "exports", "middle")))
    assert not any(n.startswith(".tmp-") for n in written)
    # A second run saves nothing new and keeps the first run's manifest rows.
    again = {r.object_key: r for r in images.run_export(spark, objects, listing, out).collect()}
    assert {k: (v.status, v.reason) for k, v in again.items()} == {k: (v.status, v.reason) for k, v in got.items()}
    assert sorted(os.listdir(os.path.join(out, "exports", "middle"))) == written


def test_to_tensor_layout(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    saved = {r.object_key: r for r in images.frames(spark, root, only_new=True).collect()}
    rows = images.to_tensor(spark, root).collect()
    assert len(rows) == len(saved) > 0
    for r in rows[:25]:
        s = saved[r.object_key]
        h, w = s.pixel_rows, s.pixel_columns
        assert list(r.shape) == [3, h, w] and len(r.values) == 3 * h * w
        img = bytes(s.image)
        for c in range(3):
            for y in (0, h - 1):
                for x in (0, w - 1):
                    assert r.values[c * h * w + y * w + x] == pytest.approx(img[(y * w + x) * 3 + c] / 255, abs=1e-7)


def test_normalise_edge_cases():
    import numpy as np

    assert imaging.normalize_to_bytes(np.array([10, 20, 30])).tolist() == [0, 127, 255]
    assert imaging.normalize_to_bytes(np.array([7, 7])).tolist() == [0, 0]
    assert imaging.normalize_to_bytes(np.array([-30000, 30000], dtype=np.int16).astype(np.int64)).tolist() == [0, 255]


@pytest.mark.parametrize("frames,middle", [(1, 0), (4, 2), (5, 2)])
def test_middle_frame_index(frames, middle):
    import numpy as np

    rows, cols = 2, 3
    vals = np.concatenate([np.full(rows * cols, f, dtype="<u2") for f in range(frames)])
    vals[-1] = 1000  # make every frame non-constant only where it matters
    data = vals.tobytes()
    got = imaging.frame_samples(data, frames // 2, rows, cols, 1, 16, False)
    assert int(got[0, 0, 0]) == middle


def test_arrays_leave_python_a_few_images_at_a_time(spark, monkeypatch):
    side = 256
    rows = [(str(i), bytes([i]) * (side * side * 3), side, side) for i in range(12)]  # made up
    images = spark.createDataFrame(rows, "object_key string, image binary, pixel_rows int, pixel_columns int").coalesce(1)
    seen = []

    def run_here(df, run, schema):
        table = df.toArrow().combine_chunks()
        seen.extend(b.num_rows for b in run(iter(table.to_batches())))
        return df.sparkSession.createDataFrame([], schema)

    monkeypatch.setattr(type(images), "mapInArrow", run_here)
    pixels.to_tensor(images)
    model.image_features(images)
    assert sum(seen) == 24 and max(seen) <= 2
    monkeypatch.undo()
    values = {r["object_key"]: (r["n"], r["v"]) for r in pixels.to_tensor(images).selectExpr("object_key", "size(values) n", "values[0] v").collect()}
    assert values == {k: (side * side * 3, np.float32(image[0]) / np.float32(255)) for k, image, _, _ in rows}
