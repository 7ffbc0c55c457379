"""Derive metadata and plain-text records from WARC response records.

Records are processed independently, so there is no shuffle. IDs and dates come from the source record rather than
the system clock, so a retried task writes identical bytes.
"""

import json
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from reelmill.llm.batches import SUB_BATCH_BYTES, slice_by_size, flatten_to_bytes
from reelmill.llm.http_payload import (
    UnreadablePayload,
    media_type,
    extract_payload,
    decode_payload,
)
from reelmill.llm.markup import Page, parse_page
from reelmill.llm.warc import (
    MalformedRecord,
    Message,
    digest,
    verify_digest,
    format_record,
    parse_message,
    parse_record,
)

_SCHEMA = pa.schema(
    {
        "warc_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "concurrent_to": pa.string(),
        "target_uri": pa.string(),
        "source_payload_digest": pa.string(),
        "block_digest": pa.string(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_LINK_ATTRIBUTES = ("href", "src", "action")


def derive_records(
    records: DataFrame, *, max_inflated_bytes: int = 64 << 20
) -> DataFrame:
    """Derive a ``metadata`` record from each response in ``record``, plus a ``conversion`` record if it is text.

    The metadata is JSON containing the source's verbatim WARC and HTTP headers, its digests and their verification
    results, and an HTML page's title, meta elements and links. The conversion contains all visible text, one block
    per line. Both refer to the response and reference each other as concurrent records.

    Returns the new ``record`` and, so that it can be queried without parsing, its ``warc_type``, ``record_id``,
    ``refers_to``, ``concurrent_to``, ``target_uri``, ``source_payload_digest`` and ``block_digest``. ``problem``
    reports errors in the source: a digest mismatch, or a payload that cannot be decompressed within
    ``max_inflated_bytes`` and therefore gets no conversion. A null or malformed record produces a row with only
    ``problem`` set. Other record types are skipped, duplicates are preserved, and a response with no ID is assigned
    one derived from its bytes.
    """
    derive = partial(_derive_batches, max_inflated_bytes=max_inflated_bytes)
    return records.select("record").mapInArrow(derive, from_arrow_schema(_SCHEMA))


def _derive_batches(
    batches: Iterator[pa.RecordBatch], max_inflated_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(
            np.diff(flatten_to_bytes(batch["record"])[1]), SUB_BATCH_BYTES
        ):
            records = batch["record"][row_slice].to_pylist()
            rows = [
                row
                for data in records
                for row in _derive_from_record(data or b"", max_inflated_bytes)
            ]
            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)


def _derive_from_record(data: bytes, max_inflated_bytes: int) -> Iterator[dict]:
    try:
        source = parse_record(data)
    except MalformedRecord as error:
        yield {"problem": str(error)}
        return
    if (source.get("WARC-Type") or "").lower() != "response":
        return

    blocks, payload_digest, problems = _build_derived_blocks(source, max_inflated_bytes)
    source_id = source.get("WARC-Record-ID") or _make_record_id(digest(data))
    uri = source.get("WARC-Target-URI")
    date = source.get("WARC-Date")
    digests = {warc_type: digest(block) for warc_type, block in blocks.items()}
    record_ids = {
        warc_type: _make_record_id(f"{source_id} {warc_type} {digests[warc_type]}")
        for warc_type in blocks
    }
    for warc_type, block in blocks.items():
        concurrent_id = next(
            (
                record_ids[other_type]
                for other_type in record_ids
                if other_type != warc_type
            ),
            None,
        )
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_ids[warc_type],
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": concurrent_id,
            "WARC-Block-Digest": digests[warc_type],
            "WARC-Source-Payload-Digest": payload_digest,
            "Content-Type": _CONTENT_TYPES[warc_type],
        }
        yield {
            "warc_type": warc_type,
            "record_id": record_ids[warc_type],
            "refers_to": source_id,
            "concurrent_to": concurrent_id,
            "target_uri": uri,
            "source_payload_digest": payload_digest,
            "block_digest": digests[warc_type],
            "problem": "; ".join(problems) or None,
            "record": format_record(
                [(name, value) for name, value in headers.items() if value], block
            ),
        }


def _build_derived_blocks(
    source: Message, max_inflated_bytes: int
) -> tuple[dict[str, bytes], str, list[str]]:
    """Return the derived content blocks by WARC type, the source payload digest, and any problems in the source."""
    is_http = source.body.startswith(b"HTTP/")
    response = parse_message(source.body) if is_http else source
    payload = extract_payload(response)
    digests = {
        "block": _verify_or_compute_digest(
            source.get("WARC-Block-Digest"), source.body
        ),
        "payload": _verify_or_compute_digest(
            source.get("WARC-Payload-Digest"), payload, response.body
        ),
    }
    problems = [
        f"{name} digest does not hold"
        for name, result in digests.items()
        if result["holds"] is False
    ]
    metadata = {
        "warc_headers": source.headers,
        "digests": digests,
        "payload_bytes": len(payload),
    }
    if is_http:
        metadata["http"] = {
            "status_line": response.first_line,
            "headers": response.headers,
        }

    blocks, mime_type = {}, media_type(response)
    try:
        if mime_type in _HTML_TYPES or (
            not mime_type and payload.lstrip().startswith(b"<")
        ):
            page = parse_page(decode_payload(response, max_inflated_bytes))
            metadata["html"] = _extract_page_metadata(page)
            blocks["conversion"] = "\n".join([block.text for block in page.blocks])
        elif mime_type.startswith("text/"):
            blocks["conversion"] = decode_payload(response, max_inflated_bytes)
    except UnreadablePayload as error:
        problems.append(str(error))
    blocks = {
        "metadata": json.dumps({**metadata, "problems": problems}, ensure_ascii=False),
        **blocks,
    }
    return (
        {name: text.encode(errors="replace") for name, text in blocks.items()},
        digests["payload"]["value"],
        problems,
    )


def _verify_or_compute_digest(
    declared_digest: str | None, data: bytes, raw_body: bytes | None = None
) -> dict:
    """Verify the declared digest, or compute one if it is missing.

    Some crawlers hash the payload with its chunked encoding intact, so a match against ``raw_body`` is also accepted.
    """
    is_valid = verify_digest(declared_digest, data)
    if is_valid is False and raw_body is not None:
        is_valid = verify_digest(declared_digest, raw_body)
    return {"value": declared_digest or digest(data), "holds": is_valid}


def _extract_page_metadata(page: Page) -> dict:
    elements = [element for element in page.elements if element.attributes]
    links = [
        {"tag": element.tag, "url": element.attributes[name]}
        for element in elements
        for name in _LINK_ATTRIBUTES
        if name in element.attributes
    ]
    return {
        "title": page.title,
        "meta": [meta.attributes for meta in elements if meta.tag == "meta"],
        "links": links,
    }


def _make_record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
