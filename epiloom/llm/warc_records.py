"""Serialize and parse WARC 1.1 (ISO 28500) records, each compressed as its own gzip member."""

import base64
import gzip
from typing import NamedTuple

RESPONSE, REVISIT = "response", "revisit"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 3


class WarcRecord(NamedTuple):
    """A parsed WARC record. The payload is empty for revisit records."""

    page_id: int | None
    url: str
    record_type: str
    refers_to: int | None
    digest: bytes
    payload: bytes


def format_record(page: dict, payload: bytes, original: dict | None) -> bytes:
    """Serialize a page as a response record, or as a revisit of an `original` with the same payload."""
    block = (
        _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
        + _BLANK_LINE
        + (b"" if original else payload)
    )
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": page["date"],
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha256:{base64.b32encode(page['digest']).decode()}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, _COMPRESSION_LEVEL, mtime=0
    )


def parse_record(gzip_member: bytes) -> WarcRecord:
    """Parse one compressed record, raising an error if it is truncated or corrupt."""
    header, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    content_length = int(fields["Content-Length"])
    if not version.startswith("WARC/1.") or body[content_length:] != _BLANK_LINE:
        raise ValueError("not a complete WARC record")

    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    return WarcRecord(
        page_id=get_int_field("Page-ID"),
        url=fields["WARC-Target-URI"],
        record_type=fields["WARC-Type"],
        refers_to=get_int_field("Refers-To-Page-ID"),
        digest=base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha256:")),
        payload=body[:content_length].partition(_BLANK_LINE)[2],
    )
