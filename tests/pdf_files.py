"""Helpers for building small PDF files in tests."""

import zlib
from collections.abc import Sequence


def show(*lines: str) -> bytes:
    """Build a PDF content stream with one show-text (Tj) operator per line."""
    escapes = str.maketrans({"\\": r"\\", "(": r"\(", ")": r"\)", "\r": r"\r"})
    escaped = (line.translate(escapes) for line in lines)
    return ("BT\n" + "".join(f"({line}) Tj T*\n" for line in escaped) + "ET").encode(
        "latin-1"
    )


def build_pdf(content_streams: Sequence[bytes], compress: bool = False) -> bytes:
    """Build a PDF with one page per content stream, a nested page tree and page objects in reverse order."""
    page_object_ids = [
        2 * (len(content_streams) - index) + 2 for index in range(len(content_streams))
    ]
    page_refs = [b"%d 0 R" % object_id for object_id in page_object_ids]
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [%b 3 0 R] /Count %d >>"
        % (b"".join(page_refs[:1]), len(page_refs)),
        3: b"<< /Type /Pages /Parent 2 0 R /Kids [%b] /Count %d >>"
        % (b" ".join(page_refs[1:]), len(page_refs[1:])),
    }
    for object_id, content in zip(page_object_ids, content_streams):
        stream, filter_entry = (
            (zlib.compress(content), b"/Filter /FlateDecode")
            if compress
            else (content, b"")
        )
        objects[object_id] = b"<< /Type /Page /Contents %d 0 R >>" % (object_id + 1)
        objects[object_id + 1] = b"<< /Length %d %b >>\nstream\n%b\nendstream" % (
            len(stream),
            filter_entry,
            stream,
        )
    body = b"%PDF-1.4\n"
    xref_table = b"xref\n0 %d\n0000000000 65535 f \n" % (len(objects) + 1)
    for object_id in sorted(objects):
        xref_table += b"%010d 00000 n \n" % len(body)
        body += b"%d 0 obj\n%b\nendobj\n" % (object_id, objects[object_id])
    trailer = b"trailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % (
        len(objects) + 1,
        len(body),
    )
    return body + xref_table + trailer
