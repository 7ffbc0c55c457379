"""Read and write Web ARChive (WARC, ISO 28500) records and files. DataFrames store raw record bytes in ``record``."""

import hashlib
import re
from base64 import b32encode
from collections import deque
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring

from reelmill.llm.batches import SUB_BATCH_BYTES

Headers = list[tuple[str, str]]

_START, _END = b"WARC/1.", b"\r\n\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_MAX_NESTED_BYTES = 256 << 20


class Message(NamedTuple):
    """A WARC record or an HTTP message. Header order, case and duplicates are preserved."""

    first_line: str
    headers: Headers
    body: bytes

    def get(self, name: str) -> str | None:
        """Return the value of the first header with this name (case-insensitive), or None."""
        name = name.lower()
        return next(
            (
                value
                for header_name, value in self.headers
                if header_name.lower() == name
            ),
            None,
        )


class MalformedRecord(ValueError):
    """Raised when the input is not a complete WARC record."""


def parse_message(data: bytes) -> Message:
    """Split a message into headers and body at the first blank line. Headers decode as UTF-8, falling back to Latin-1."""
    header_bytes, *body = _BLANK_LINE.split(data, maxsplit=1)
    try:
        header_text = header_bytes.decode()
    except UnicodeDecodeError:
        header_text = header_bytes.decode("latin-1")
    first_line, *lines = _FOLDED_LINE.sub(" ", header_text).split("\n")
    fields = (line.partition(":") for line in lines)
    headers = [(name, value.strip()) for name, colon, value in fields if colon]
    return Message(first_line.strip(), headers, b"".join(body))


def parse_record(data: bytes) -> Message:
    """Parse a WARC record and trim its content block to the declared ``Content-Length``."""
    record = parse_message(data)
    length = _parse_content_length(record)
    if length is None:
        raise MalformedRecord("not a WARC record")
    if length > len(record.body):
        raise MalformedRecord("record is cut short")
    return record._replace(body=record.body[:length])


def format_record(headers: Headers, block: bytes) -> bytes:
    """Serialize a WARC record, adding ``Content-Length`` and replacing line breaks in headers with spaces."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers),
        f"Content-Length: {len(block)}",
    ]
    header_text = "\r\n".join(
        line.replace("\r", " ").replace("\n", " ") for line in lines
    )
    return b"".join([header_text.encode(), _END, block, _END])


def digest(data: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1 with an algorithm prefix."""
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def verify_digest(expected: str | None, data: bytes) -> bool | None:
    """Check data against a prefixed Base32 or hex digest. Return None for a missing digest or unsupported algorithm."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value.rstrip("=") == b32encode(
        actual
    ).decode().lower().rstrip("=")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a ``record`` column. Files are streamed and may be of any size.

    Spark splits the files at every apparent record boundary, so a record containing a nested archive is reassembled
    using its ``Content-Length``. Such a record stays fragmented only if it exceeds 256 MiB or spans input splits
    of an uncompressed file. Its first fragment is then detected as truncated when parsed.
    """
    fragments = spark.read.text(path, lineSep=(_END + _START).decode())
    fragments = fragments.select(
        col("_metadata.file_path").alias("file"), col("value").cast("binary")
    )
    return fragments.mapInArrow(_reassemble_batches, "record binary")


def write_archives(records: DataFrame, path: str, *, compression: str = "gzip") -> None:
    """Write the non-null ``record`` values to a new directory, as one WARC file per partition."""
    # The text writer copies the bytes unchanged and restores the trailing newline stripped here.
    line = substring("record", lit(1), F.length("record") - 1).cast("string")
    records.where(col("record").isNotNull()).select(line).write.text(
        path, compression=compression, lineSep="\n"
    )


def _parse_content_length(record: Message) -> int | None:
    length = record.get("Content-Length") or ""
    return (
        int(length)
        if record.first_line.startswith("WARC/") and re.fullmatch("[0-9]{1,18}", length)
        else None
    )


def _reassemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["file"].to_pylist(), batch["value"].to_pylist())
    )
    records, buffered_bytes = [], 0
    for _, file_rows in groupby(rows, key=itemgetter(0)):
        for record in _reassemble_records(
            fragment if fragment.startswith(b"WARC/") else _START + fragment
            for _, fragment in file_rows
        ):
            records.append(record)
            buffered_bytes += len(record)
            if buffered_bytes >= SUB_BATCH_BYTES:
                yield pa.record_batch({"record": records})
                records, buffered_bytes = [], 0
    yield pa.record_batch({"record": pa.array(records, pa.binary())})


def _reassemble_records(fragments: Iterator[bytes]) -> Iterator[bytes]:
    """Reassemble a file's records from its fragments. All but the last fragment lack the record terminator.

    Fragments are merged only if they add up to the declared length, so an incorrect length cannot consume other records.
    """
    pending: deque[bytes] = deque()

    def next_fragment() -> bytes | None:
        return pending.popleft() if pending else next(fragments, None)

    while first_fragment := next_fragment():
        record = parse_message(first_fragment)
        lookahead = []
        missing_bytes = (_parse_content_length(record) or 0) - len(record.body)
        if missing_bytes and not _BLANK_LINE.search(first_fragment):
            missing_bytes += len(_END)
        while 0 < missing_bytes <= _MAX_NESTED_BYTES and (fragment := next_fragment()):
            lookahead.append(fragment)
            missing_bytes -= len(_END) + len(fragment)
        if missing_bytes in (0, -len(_END)):
            yield _END.join([first_fragment, *lookahead]) + (
                b"" if missing_bytes else _END
            )
        else:
            pending.extendleft(reversed(lookahead))
            yield first_fragment
