"""Encode and decode WARC 1.1 (ISO 28500) records, each stored as a separate gzip member."""

import base64
import gzip
import uuid
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
# The standard WARC profile for a revisit whose payload is omitted because it duplicates an earlier one.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="


class Capture(NamedTuple):
    """Identifies the page captured in a record. `digest` is the Base32-encoded SHA-1 of the payload."""

    page_id: int | None
    url: str | None
    digest: str

    @property
    def target(self) -> str:
        """The URL percent-encoded for use in a header, or about:blank if it is missing."""
        return quote(self.url or "about:blank", _URI_PUNCTUATION)

    @property
    def record_id(self) -> str:
        """A deterministic record id, so a revisit can reference a record written by another task."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.target} {self.page_id} {self.digest}').urn}>"


def encode_base32(digest: bytes) -> str:
    """Encode a digest in Base32, the conventional format for WARC digests."""
    return base64.b32encode(digest).decode()


def encode(
    page: Capture,
    payload: bytes,
    original: Capture | None,
    date: str,
    compression_level: int,
) -> bytes:
    """Encode a gzipped response record, or a revisit record with HTTP headers only if `original` is given."""
    content_block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": page.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Payload-Digest": f"sha1:{page.digest}",
        "Page-ID": page.page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
        }
    else:
        content_block += payload
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(content_block),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        header_text.encode() + _BLANK_LINE + content_block + _BLANK_LINE,
        compression_level,
        mtime=0,
    )


def decode(member: bytes) -> tuple[dict[str, str], bytes]:
    """Decode a gzipped record into its WARC headers, with lowercase names, and its HTTP payload."""
    header_bytes, _, body = gzip.decompress(member).partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = int(headers.get("content-length", 0))
    if not version.startswith("WARC/1.") or body[content_length:] != _BLANK_LINE:
        raise ValueError("These bytes are not one whole WARC record")
    return headers, body[:content_length].partition(_BLANK_LINE)[2]
