"""Replacing patient names and ids inside DICOM files by pseudonyms."""

from __future__ import annotations

import hmac
from struct import pack, unpack_from

from scanprep.functions.dicom import (
    IMPLICIT_SYNTAX,
    LONG_TYPES,
    PIXEL_DATA,
    UNTIL_MARKER,
    Element,
    elements,
    items,
    start_of_dataset,
)

PATIENT_TAGS = {0x00100010, 0x00100020}
ITEM_BYTES = b"\xfe\xff\x00\xe0"


def pseudonym(patient_id: str | None, secret: str) -> str | None:
    """32 letters and digits that stand for a patient; without ``secret`` they can't be traced back. None without an id."""
    return hmac.new(secret.encode(), patient_id.encode(), "sha256").hexdigest()[:32] if patient_id else None


def _head(data: bytes, element: Element, length: int) -> bytes:
    """The element's own first bytes with a new length."""
    if element.kind and element.kind not in LONG_TYPES:
        return data[element.at : element.at + 6] + pack("<H", length)
    return data[element.at : element.start - 4] + pack("<I", length)


def _items_replaced(data: bytes, element: Element, explicit: bool, value: bytes) -> tuple[bytes, int]:
    """The element, a sequence, with the names inside replaced; closing markers stay where they were used."""
    marked = unpack_from("<I", data, element.start - 4)[0] == UNTIL_MARKER
    out, count = [], 0
    for start, end, after in items(data, element.start, None if marked else element.end, explicit):
        if start is None:
            break
        own, n = _dataset_replaced(data, start, explicit, value, end)
        open_item = unpack_from("<I", data, start - 4)[0] == UNTIL_MARKER
        length = UNTIL_MARKER if open_item else len(own)
        out += [ITEM_BYTES, pack("<I", length), own, data[end:after] if open_item else b""]
        count += n
    content = b"".join(out)
    if marked:
        return data[element.at : element.start] + content + data[element.after - 8 : element.after], count
    return _head(data, element, len(content)) + content, count


def _dataset_replaced(
    data: bytes, at: int, explicit: bool, value: bytes, end: int | None = None, top: bool = False
) -> tuple[bytes, int]:
    out, count = [], 0
    group_at, grown = None, 0  # the last group length among the parts written, and how far its group has grown

    def settle() -> None:
        if group_at is not None and grown:
            head, length = out[group_at][:-4], unpack_from("<I", out[group_at], len(out[group_at]) - 4)[0]
            out[group_at] = head + pack("<I", (length + grown) % (1 << 32))

    for element in elements(data, at, explicit, end, top):
        own, n = data[element.at : element.after], 0
        if element.tag & 0xFFFF == 0 and element.end - element.start == 4:
            settle()
            group_at, grown = len(out), 0
        elif element.tag in PATIENT_TAGS:
            own, n = _head(data, element, len(value)) + value, 1
        elif not (top and element.tag == PIXEL_DATA):
            marked = element.tag != PIXEL_DATA and unpack_from("<I", data, element.start - 4)[0] == UNTIL_MARKER
            holds_items = element.kind in (b"", b"UN") and data[element.start : element.start + 4] == ITEM_BYTES
            if element.kind == b"SQ" or (marked and element.kind in LONG_TYPES | {b""}) or holds_items:
                try:
                    own, n = _items_replaced(data, element, explicit and element.kind != b"UN", value)
                except (EOFError, ValueError):  # a value that only looks like a sequence
                    if element.kind == b"SQ" or marked:
                        raise
        out.append(own)
        if group_at is not None and out[group_at][:2] == own[:2]:
            grown += len(own) - (element.after - element.at)
        count += n
    settle()
    return b"".join(out), count


def replace_patient(data: bytes, name: str | None) -> tuple[bytes, int]:
    """The file ``data`` with ``name`` in every PatientName and PatientID before the pixels, and how many there were.

    Those inside sequences count too; None leaves them empty. Lengths of groups
    and sequences around them follow; all else stays byte for byte.
    """
    value = (name or "").encode("ascii")
    value += b" " * (len(value) % 2)
    at, syntax = start_of_dataset(data)
    own, count = _dataset_replaced(data, at, syntax != IMPLICIT_SYNTAX, value, top=True)
    return data[:at] + own, count
