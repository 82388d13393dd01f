"""Raw DICOM files: header walk, ranged reads, catalog with quarantine, and pseudonyms.

All files are built here from made-up values.
"""

from struct import pack

import pytest

from scanprep.functions.dicom import LONG_TYPES, elements, parse_header, read_header
from scanprep.functions.imaging import middle_frame_rgb
from scanprep.functions.pseudonyms import pseudonym, replace_patient
from scanprep.operators.labels import parse_label_sheet
from scanprep.plans.delivery import catalog_delivery, deidentify_files, extend_dataset, ingest_dicom_files
from scanprep.sources.dicom import content_headers, file_headers

VOLUME = "1.2.840.10008.5.1.4.1.1.77.1.5.4"
OPEN = 0xFFFFFFFF


def element(tag, kind, value, implicit=False, length=None):
    value += b" " * (len(value) % 2)
    length = len(value) if length is None else length
    head = pack("<HH", tag >> 16, tag & 0xFFFF)
    if implicit:
        return head + pack("<I", length) + value
    return head + kind + (b"\0\0" + pack("<I", length) if kind in LONG_TYPES else pack("<H", length)) + value


def sequence(tag, content, marked, implicit=False):
    """One item, closed by a marker or measured by its length; so is the sequence around it."""
    item = b"\xfe\xff\x00\xe0" + pack("<I", OPEN if marked else len(content)) + content
    if not marked:
        return element(tag, b"SQ", item, implicit)
    item += b"\xfe\xff\x0d\xe0\0\0\0\0" + b"\xfe\xff\xdd\xe0\0\0\0\0"
    return element(tag, b"SQ", item, implicit, OPEN)


def dicom(name="P1^Dr", implicit=False, encoding="latin-1", charset=b"ISO_IR 100", pixels=b"\1\2\3\4", marked=True, inner=None,
          number="P-7"):
    def e(tag, kind, value):
        return element(tag, kind, value, implicit)

    inner = (name if inner is None else inner).encode(encoding)
    meta = element(0x00020010, b"UI", b"1.2.840.10008.1.2" + (b"" if implicit else b".1") + b"\0" * (not implicit))
    nested = sequence(0x00081140, e(0x00100010, b"PN", inner) + e(0x00080060, b"CS", b"XX"), marked, implicit)
    patient = e(0x00100010, b"PN", name.encode(encoding)) + e(0x00100020, b"LO", number.encode())
    parts = [
        e(0x00080005, b"CS", charset),
        e(0x00080016, b"UI", VOLUME.encode()),
        e(0x00080060, b"CS", b"OPT"),
        sequence(0x00081115, nested, not marked, implicit),
        element(0x00091001, b"UN", b"\1" * 5, implicit),
        e(0x00100000, b"UL", pack("<I", len(patient))) + patient,
        e(0x00200060, b"CS", b""),
        e(0x00280010, b"US", pack("<H", 2)),
    ]
    body = b"".join(parts)
    if pixels is not None:
        body += element(0x7FE00010, b"OW", pixels, implicit)
    return b"\0" * 128 + b"DICM" + meta + body


def header(data, first=16):
    return read_header(lambda at, length: data[at : at + length], len(data), first)


@pytest.mark.parametrize("implicit", [False, True])
@pytest.mark.parametrize("marked", [False, True])
def test_only_top_level_attributes_count(implicit, marked):
    found = header(dicom(implicit=implicit, marked=marked, inner="Earlier^Name"))
    assert (found["patient_name"], found["modality"], found["laterality"]) == ("P1^Dr", "OPT", "")
    assert (found["sop_class_uid"], found["pixel_rows"], found["attributes"]["PatientID"]) == (VOLUME, 2, "P-7")
    assert "photometric" not in found and "error" not in found


def test_text_follows_the_character_set():
    assert header(dicom("Bøe^Ä"))["patient_name"] == "Bøe^Ä"
    assert header(dicom("Ωμέγα^日", encoding="utf-8", charset=b"ISO_IR 192"))["patient_name"] == "Ωμέγα^日"
    assert header(dicom("Ωμ", encoding="iso8859-7", charset=b"\\ISO 2022 IR 126"))["patient_name"] == "Ωμ"


@pytest.mark.parametrize("implicit", [False, True])
def test_cut_off_files(implicit):
    data, header_only = dicom(implicit=implicit), dicom(implicit=implicit, pixels=None)
    at, between = 132, {132}  # places where one element has ended and the next has not begun
    while at < len(header_only):
        at = next(elements(header_only, at, not implicit or header_only[at : at + 2] == b"\2\0")).after
        between.add(at)
    pixels = parse_header(data)["pixels_at"]
    for size in range(len(data)):
        error = header(data[:size]).get("error")
        if size < 132:
            assert error == "not_dicom"
        elif size in between or size >= pixels:
            assert error is None
        elif size < len(header_only):
            assert error == "truncated", size
    assert header(b"")["error"] == header(b"x" * 500)["error"] == "not_dicom"


def test_catalog_sets_unreadable_files_aside(spark):
    files = {
        "in/a.dcm": dicom(),
        "in/B.DCM": dicom("", pixels=None),
        "in/cut.dcm": dicom()[:200],
        "in/none.dcm": b"",
        "in/long.dcm": dicom("L^" + "x" * 60_000, implicit=True),
        "in/null.dcm": None,
    }
    table = spark.createDataFrame([*files.items()], "path string, content binary")
    found = {r["filename"]: r for r in catalog_delivery(content_headers(table, first_bytes=1000)).collect()}
    assert {name: r["error"] for name, r in found.items()} == {
        "a.dcm": None, "B.DCM": None, "cut.dcm": "truncated", "none.dcm": "not_dicom", "long.dcm": None, "null.dcm": "not_dicom"
    }
    a = found["a.dcm"]
    assert (a["patient_id"], a["doctor_id"], a["record_name"], a["route"]) == ("P1", "Dr", "P1-", "opt_volume")
    assert (found["B.DCM"]["patient_id"], found["long.dcm"]["patient_id"]) == ("", "L")
    assert found["cut.dcm"]["patient_id"] is None and found["cut.dcm"]["laterality"] is None


def test_files_are_read_up_to_their_pixels_only(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "big.dcm").write_bytes(dicom(pixels=b"\7" * 3_000_000))
    (tmp_path / "other.dcm").write_bytes(dicom())
    keys = spark.createDataFrame([("sub/big.dcm",), ("gone.dcm",)], "object_key string")
    found = {r["object_key"]: r for r in file_headers(keys, f"file://{tmp_path}", first_bytes=300).collect()}
    big = found["sub/big.dcm"]
    assert (big["patient_name"], big["error"]) == ("P1^Dr", None)
    assert big["size_bytes"] > 3_000_000 and big["bytes_read"] <= 1200
    assert found["gone.dcm"]["error"] == "missing" and len(found) == 2


@pytest.mark.parametrize("implicit", [False, True])
@pytest.mark.parametrize("marked", [False, True])
def test_pseudonyms_replace_every_name_and_nothing_else(implicit, marked):
    data, name = dicom(implicit=implicit, marked=marked), pseudonym("P1", "secret")
    found, count = replace_patient(data, name)
    # Lengths of groups and sequences included, it is the file that the pseudonym would have had from the start.
    assert (found, count) == (dicom(name, implicit=implicit, marked=marked, number=name), 3)
    assert replace_patient(data, None) == (dicom("", implicit=implicit, marked=marked, number=""), 3)
    assert pseudonym("", "secret") is None and pseudonym("P1", "other") != name != pseudonym("p1", "secret")


def test_delivery_keeps_its_catalog_without_names(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    before = ingest_dicom_files(spark, root)
    found = deidentify_files(spark, root, "made-up secret", f"file://{tmp_path}/out")
    after = catalog_delivery(content_headers(found))
    same = [c for c in before.columns if c not in ("patient_id", "doctor_id", "record_name")]
    readable = before.where("error IS NULL").select(same)
    assert sorted(readable.collect()) == sorted(after.select(same).collect()) and readable.count()
    names = {r["pseudonym"] for r in found.select("pseudonym").collect()}
    ids = before.where("patient_id != ''").select("patient_id").distinct()
    assert len(names - {None}) == ids.count()
    written = {str(p.relative_to(tmp_path / "out" / "files")) for p in (tmp_path / "out" / "files").rglob("*.[dD][cC][mM]")}
    assert written == {r["path"] for r in found.select("path").collect()}


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_delivery_extends_the_dataset_without_moving_patients(spark, data_dir, tmp_path, size):
    root = f"{data_dir}/{size}"
    out = str(tmp_path / "out")
    rows = extend_dataset(spark, root, out).collect()

    # The same rules row by row, on files read whole.
    splits = spark.read.parquet(f"{root}/split_rows.parquet").collect()
    first = {}
    for r in parse_label_sheet(spark.read.parquet(f"{root}/label_sheet.parquet")).orderBy("label_ord").collect():
        first.setdefault(r["studyid"], r["label"])
    named, classes, want = {r["filename"] for r in splits}, {r["disease_en"] for r in splits}, {}
    for path, data in sorted(spark.read.parquet(f"{root}/dicom_files.parquet").select("path", "content").collect()):
        name, found = path.rsplit("/", 1)[-1], header(bytes(data), 1 << 30)
        if not path.lower().endswith(".dcm") or "error" in found or "pixels_at" not in found:
            continue
        if (found.get("modality"), found.get("sop_class_uid")) != ("OPT", VOLUME) or found["transfer_syntax_uid"].endswith(".50"):
            continue
        layout = [found.get(c) or 0 for c in ("number_of_frames", "pixel_rows", "pixel_columns", "bits_allocated")]
        pixels = data[found["pixels_at"] :][: layout[0] * layout[1] * layout[2] * layout[3] // 8]
        if layout[0] < 2 or found["samples_per_pixel"] != 1 or len(pixels) * 8 != layout[0] * layout[1] * layout[2] * layout[3]:
            continue
        patient = found["patient_name"].split("^")[0] if "patient_name" in found else None
        want.setdefault(name, (path, patient, bytes(middle_frame_rgb(bytes(pixels), *layout, found.get("pixel_representation") == 1))))
    want = {n: w for n, w in want.items() if n not in named and w[1] is not None and first.get(w[1]) in classes}
    assert {r["filename"]: (r["path"], r["studyid"], bytes(r["image"])) for r in rows} == want and len(rows) == len(want)
    assert want or size == "odd"

    order, known, new = ["train.csv", "val.csv", "test.csv"], {}, {}
    for r in splits:
        known[r["studyid"]] = min(known.get(r["studyid"], 2), order.index(r["split_file"]))
    for r in rows:
        assert r["label"] == first[r["studyid"]]
        if r["studyid"] in known:
            assert f"{r['split']}.csv" == order[known[r["studyid"]]]
        else:
            assert new.setdefault(r["studyid"], r["split"]) == r["split"]
    for split, share in (("train", 0.7), ("val", 0.15), ("test", 0.15)):
        assert not new or abs(list(new.values()).count(split) - share * len(new)) < 1

    written = spark.read.parquet(f"{out}/splits")
    assert written.count() == len(rows) == len([*(tmp_path / "out").rglob("*.jpg")])
    assert extend_dataset(spark, root, out).count() == 0 and spark.read.parquet(f"{out}/splits").count() == len(rows)
