"""Single WARC 1.1 records of the types response and revisit, as bytes."""

import base64
import hashlib
import re
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ID_PREFIX = "urn:laketrail:page:"
_BLANK_LINE = b"\r\n\r\n"


def record_id(page_id: int | None, payload_digest: str) -> str:
    """The URI that names a page with a certain payload."""
    return f"{_ID_PREFIX}{'' if page_id is None else page_id}:{payload_digest}"


def format_record(page: dict, date: str) -> bytes:
    """The record of a row of ``plan_records``. A revisit holds the HTTP header without the body.

    Spaces and control characters in the URL are percent-encoded, and the record's own id stands in
    for a missing URL.
    """
    digest = page["payload_digest"]
    own_id = record_id(page["page_id"], digest)
    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or own_id
    )
    http = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_header("HTTP/1.1 200 OK", http) + page["payload"]
    fields = {
        "WARC-Type": "response" if page["refers_to"] is None else "revisit",
        "WARC-Record-ID": f"<{own_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
    }
    if page["refers_to"] is not None:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{record_id(page['refers_to'], digest)}>"
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def parse_record(content: bytes, start: int) -> tuple[dict, int]:
    """The record at an offset, and where the next begins. A response must match its digest."""
    fields, block_start = _parse_header(content, start, "WARC/1.1")
    end = block_start + int(fields["Content-Length"])
    http, payload_start = _parse_header(content, block_start, "HTTP/1.1")
    size = int(http["Content-Length"])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    own_id = fields["WARC-Record-ID"].strip("<>")
    url = fields["WARC-Target-URI"]
    payload = None
    if fields["WARC-Type"] == "response":
        payload = content[payload_start:end]
        if (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
            raise ValueError(f"the payload of {own_id} doesn't match its digest")
    record = {
        "page_id": _parse_page_id(own_id),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": _parse_page_id(fields.get("WARC-Refers-To", "").strip("<>")),
        "record_id": own_id,
        "url": None if url == own_id else url,
        "payload": payload,
    }
    return record, end + len(_BLANK_LINE)


def _parse_page_id(uri: str) -> int | None:
    number = uri.removeprefix(_ID_PREFIX).partition(":")[0]
    return int(number) if number else None


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_header(
    content: bytes, start: int, version: str
) -> tuple[dict[str, str], int]:
    if not content.startswith(version.encode(), start):
        raise ValueError(f"no {version} header begins at offset {start}")
    end = content.index(_BLANK_LINE, start)
    lines = content[start:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)
