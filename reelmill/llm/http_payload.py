"""Decode the payload of an archived HTTP response to text, as a browser would."""

import codecs
import re
import zlib

from reelmill.llm.warc import Message

_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})(?:[ \t;][^\n]*)?\r?\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w:.-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# zlib wbits values: 47 accepts a gzip or zlib header, and -15 accepts a raw deflate stream, which some servers send.
_ZLIB_WBITS = {"gzip": [47], "x-gzip": [47], "deflate": [47, -15]}
# HTML requires a page to declare its character set within this many bytes.
_DECLARATION_BYTES = 1024


class UnreadablePayload(ValueError):
    """Raised when the payload cannot be decompressed according to its Content-Encoding."""


def extract_payload(response: Message) -> bytes:
    """Return the body with chunked transfer encoding removed. A body mislabelled as chunked is returned unchanged."""
    if "chunked" not in (response.get("Transfer-Encoding") or "").lower():
        return response.body
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(response.body, position):
        position = size_match.end() + int(size_match[1], 16)
        chunks.append(response.body[size_match.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else response.body


def media_type(response: Message) -> str:
    """Return the lowercase media type without parameters, or an empty string if none is declared."""
    return (response.get("Content-Type") or "").partition(";")[0].strip().lower()


def decode_payload(response: Message, max_inflated_bytes: int) -> str:
    """Decompress the payload and decode it to text.

    Tries the charset from the byte-order mark, the Content-Type header and the in-document declaration, in that
    order, and falls back to UTF-8.
    """
    data = _decompress(
        extract_payload(response),
        (response.get("Content-Encoding") or "").lower(),
        max_inflated_bytes,
    )
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if data.startswith(bom)
    ]
    declared = _CHARSET.findall(
        b"%s %s"
        % ((response.get("Content-Type") or "").encode(), data[:_DECLARATION_BYTES])
    )
    for charset in [*bom_charsets, *map(bytes.decode, declared)]:
        try:
            # Browsers decode both ASCII and ISO-8859-1 as their superset, Windows-1252.
            return data.decode(
                (
                    "cp1252"
                    if codecs.lookup(charset).name in ("ascii", "iso8859-1")
                    else charset
                ),
                "replace",
            )
        except (LookupError, UnicodeError):
            continue
    return data.decode("utf-8", "replace")


def _decompress(data: bytes, content_encoding: str, max_bytes: int) -> bytes:
    if content_encoding in ("", "identity"):
        return data
    for wbits in _ZLIB_WBITS.get(content_encoding, []):
        try:
            inflated = zlib.decompressobj(wbits).decompress(data, max_bytes + 1)
        except zlib.error:
            continue
        if len(inflated) > max_bytes:
            raise UnreadablePayload(f"payload inflates to more than {max_bytes} bytes")
        return inflated
    raise UnreadablePayload(f"cannot undo content coding {content_encoding}")
