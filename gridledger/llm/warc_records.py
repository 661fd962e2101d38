"""Serialize and parse individual WARC 1.1 records. Headers and digests are generated on write."""

import gzip
import string
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

VERSION = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension header that holds the id of the record's source row.
PAGE_ID_HEADER = "Source-Page-ID"
COMPRESSION_LEVEL = 6

# Output schema of :func:`parse_records`. ``refers_to`` is a record id; only responses have payloads.
RECORD_SCHEMA = """record_id string, record_type string, page_id long, url string, date string,
    payload_digest string, refers_to string, payload binary"""


def serialize_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    original_id: int | None,
    copy_index: int,
) -> bytes:
    """Serialize a response record, or a revisit of page ``original_id``, as a gzip member.

    The output is deterministic. ``copy_index`` distinguishes rows with the same id and payload.
    """
    digest = _digest(payload)
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    is_revisit = original_id is not None
    block = http_header.encode() + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest, copy_index),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original_id, digest, 0) if is_revisit else None,
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _digest(block),
        PAGE_ID_HEADER: page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    record = b"".join([VERSION, header.encode(), BLANK_LINE, block, BLANK_LINE])
    return gzip.compress(record, COMPRESSION_LEVEL, mtime=0)


def parse_records(stream: BinaryIO) -> Iterator[tuple]:
    """Yield records from a decompressed archive. Raise ``ValueError`` on a corrupt record."""
    while version := stream.readline():
        if version != VERSION:
            raise ValueError(f"Expected a WARC record, but found {version[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        block = stream.read(int(fields["Content-Length"]))
        if (
            stream.read(4) != BLANK_LINE
            or _digest(block) != fields["WARC-Block-Digest"]
        ):
            raise ValueError(f"The record {fields['WARC-Record-ID']} is damaged")
        yield (
            fields["WARC-Record-ID"],
            fields["WARC-Type"],
            int(fields[PAGE_ID_HEADER]) if PAGE_ID_HEADER in fields else None,
            fields["WARC-Target-URI"],
            fields["WARC-Date"],
            fields["WARC-Payload-Digest"],
            fields.get("WARC-Refers-To"),
            (
                block.partition(BLANK_LINE)[2]
                if fields["WARC-Type"] == "response"
                else None
            ),
        )


def _digest(data: bytes) -> str:
    return f"sha1:{b32encode(sha1(data).digest()).decode()}"


def _record_id(page_id: int | None, digest: str, copy_index: int) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{page_id} {digest} {copy_index}')}>"
