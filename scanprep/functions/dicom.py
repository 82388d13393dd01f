"""Reading the headers of DICOM files without their pixels.

A file holds 128 bytes of preamble, the letters ``DICM`` and then elements in
ascending order of their tags: tag, value type (left out in the implicit
form), length and value. Sequences hold items with elements of their own. The
header ends where the pixel data begins, so only the start of a file is needed.
Files are little-endian, as nearly all are; big-endian ones are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from struct import unpack_from
from typing import NamedTuple

ITEM, ITEM_END, SEQUENCE_END = 0xFFFEE000, 0xFFFEE00D, 0xFFFEE0DD
PIXEL_DATA, SYNTAX, CHARACTER_SET = 0x7FE00010, 0x00020010, 0x00080005
UNTIL_MARKER = 0xFFFFFFFF
IMPLICIT_SYNTAX = "1.2.840.10008.1.2"
PREAMBLE = 132
# Bytes of a file that are read first; most headers are shorter.
FIRST_BYTES = 64 * 1024

TEXT_TYPES = {b"AE", b"AS", b"CS", b"DA", b"DS", b"DT", b"IS", b"LO", b"LT", b"PN", b"SH", b"ST", b"TM", b"UC", b"UI", b"UR", b"UT"}
# Value types whose length takes four bytes after two unused ones.
LONG_TYPES = {b"OB", b"OD", b"OF", b"OL", b"OV", b"OW", b"SQ", b"SV", b"UC", b"UN", b"UR", b"UT", b"UV"}
# Values of SpecificCharacterSet and Python's names for them; others are read as ASCII.
ENCODINGS = {
    "ISO_IR 100": "latin-1",
    "ISO_IR 101": "iso8859-2",
    "ISO_IR 109": "iso8859-3",
    "ISO_IR 110": "iso8859-4",
    "ISO_IR 126": "iso8859-7",
    "ISO_IR 127": "iso8859-6",
    "ISO_IR 138": "iso8859-8",
    "ISO_IR 144": "iso8859-5",
    "ISO_IR 148": "iso8859-9",
    "ISO_IR 166": "tis-620",
    "ISO_IR 13": "shift_jis",
    "ISO_IR 192": "utf-8",
    "GB18030": "gb18030",
    "GBK": "gbk",
}
# Columns of a parsed header and their tags: first texts, then whole numbers.
TEXTS = {
    0x00100010: "patient_name",
    0x00080060: "modality",
    0x00080016: "sop_class_uid",
    0x00200060: "laterality",
    0x00280004: "photometric",
    SYNTAX: "transfer_syntax_uid",
}
NUMBERS = {
    0x00280008: "number_of_frames",
    0x00280010: "pixel_rows",
    0x00280011: "pixel_columns",
    0x00280002: "samples_per_pixel",
    0x00280100: "bits_allocated",
    0x00280103: "pixel_representation",
}
# Names of further attributes; those without a name here are called by their tag in hexadecimal digits.
KEYWORDS = {
    0x00080018: "SOPInstanceUID",
    0x00080020: "StudyDate",
    0x00080070: "Manufacturer",
    0x00080080: "InstitutionName",
    0x0008103E: "SeriesDescription",
    0x00081070: "OperatorsName",
    0x00081090: "ManufacturerModelName",
    0x00100020: "PatientID",
    0x0020000D: "StudyInstanceUID",
    0x0020000E: "SeriesInstanceUID",
    0x00204000: "ImageComments",
}


class Element(NamedTuple):
    """One element: its value lies from ``start`` to ``end``, the next element begins at ``after``."""

    tag: int
    kind: bytes
    at: int
    start: int
    end: int
    after: int


def _marker(data: bytes, at: int) -> tuple[int, int]:
    if at + 8 > len(data):
        raise EOFError
    group, number, length = unpack_from("<HHI", data, at)
    return group << 16 | number, length


def items(data: bytes, at: int, end: int | None, explicit: bool) -> Iterator[tuple[int, int, int]]:
    """(start, end, next position) of each item of a sequence; without ``end`` a marker closes it.

    The last one is (None, None, position after the sequence).
    """
    while end is None or at < end:
        tag, length = _marker(data, at)
        at += 8
        if tag == SEQUENCE_END:
            break
        if tag != ITEM:
            raise ValueError(f"no item at byte {at - 8}")
        start, stop = at, at + length
        if length == UNTIL_MARKER:
            for element in elements(data, at, explicit):
                at = element.after
                if element.tag == ITEM_END:
                    stop = element.at
                    break
            else:
                raise EOFError
        else:
            at = stop
        yield start, stop, at
    yield None, None, at


def elements(data: bytes, at: int, explicit: bool, end: int | None = None, top: bool = False) -> Iterator[Element]:
    """The elements from ``at`` on; EOFError where ``data`` ends inside one.

    At the ``top``, outside of sequences, the pixel data comes last and takes
    in all that follows, even if it is compressed or cut off.
    """
    end = len(data) if end is None else end
    while at < end:
        tag, length = _marker(data, at)
        start, kind = at + 8, b""
        if explicit and tag >> 16 != 0xFFFE:
            kind = data[at + 4 : at + 6]
            length >>= 16
            if kind in LONG_TYPES:
                if at + 12 > len(data):
                    raise EOFError
                start, (length,) = at + 12, unpack_from("<I", data, at + 8)
        if tag == PIXEL_DATA and top:
            yield Element(tag, kind, at, start, end, end)
            return
        stop = after = start + length
        if length == UNTIL_MARKER:
            # A sequence of unknown type holds its elements in the implicit form.
            for _, _, after in items(data, start, None, explicit and kind != b"UN"):
                stop = after
        if after > len(data):
            raise EOFError
        yield Element(tag, kind, at, start, stop, after)
        at = after


def is_dicom_content(data: bytes) -> bool:
    return data[128:PREAMBLE] == b"DICM"


def start_of_dataset(data: bytes) -> tuple[int, str]:
    """Where the elements after the file's own description begin, and its transfer syntax."""
    at, syntax = PREAMBLE, ""
    while at < len(data):
        if at + 2 > len(data):
            raise EOFError
        if data[at : at + 2] != b"\x02\0":
            break
        element = next(elements(data, at, True))
        if element.tag == SYNTAX:
            syntax = data[element.start : element.end].rstrip(b" \0").decode("ascii", "replace")
        at = element.after
    return at, syntax


def parse_header(data: bytes) -> dict:
    """Header columns of a file from its first bytes; EOFError if they end inside an element before the pixels.

    An absent attribute has no entry, an empty one has ''. ``attributes`` holds
    the other texts by name. ``pixels_at`` is where the pixel data's value
    begins, if the bytes reach it.
    """
    at, syntax = start_of_dataset(data)
    explicit, encoding = syntax != IMPLICIT_SYNTAX, "ascii"
    found = {"transfer_syntax_uid": syntax, "attributes": {}} if syntax else {"attributes": {}}
    for element in elements(data, at, explicit, top=True):
        tag = element.tag
        if tag == PIXEL_DATA:
            found["pixels_at"] = element.start
            break
        value = data[element.start : element.end]
        if tag in NUMBERS and not (element.kind == b"IS" or tag == 0x00280008):
            if len(value) >= 2:
                found[NUMBERS[tag]] = unpack_from("<H", value)[0]
            continue
        if tag not in TEXTS and tag not in NUMBERS and tag not in KEYWORDS and tag != CHARACTER_SET and element.kind not in TEXT_TYPES:
            continue
        text = value.decode(encoding, "replace").rstrip(" \0")
        if tag == CHARACTER_SET:
            names = (name.strip().replace("ISO 2022 IR", "ISO_IR") for name in text.split("\\"))
            encoding = next((ENCODINGS[name] for name in names if name in ENCODINGS), "ascii")
        elif tag in TEXTS:
            found[TEXTS[tag]] = text
        elif tag in NUMBERS:
            found[NUMBERS[tag]] = int(text) if text.strip().isdigit() else None
        else:
            found["attributes"][KEYWORDS.get(tag, f"{tag:08X}")] = text
    return found


def read_header(read: Callable[[int, int], bytes], size: int, first: int = FIRST_BYTES) -> dict:
    """``parse_header`` of a file of ``size`` bytes, of which ``read(offset, length)`` fetches only what is needed.

    ``error`` is 'not_dicom' if the file isn't one, 'truncated' if it ends
    inside an element before the pixels, 'damaged' if a sequence holds
    something else than items, and absent otherwise.
    """
    data, wanted = b"", max(first, PREAMBLE)
    while True:
        data += read(len(data), min(wanted, size) - len(data))
        if not is_dicom_content(data):
            return {"error": "not_dicom"}
        whole = len(data) >= size
        try:
            found = parse_header(data)
            if whole or "pixels_at" in found:
                return found
        except EOFError:
            if whole:
                return {"error": "truncated"}
        except (ValueError, RecursionError):
            return {"error": "damaged"}
        wanted *= 4
