"""Detect secrets in text using three regex patterns and randomness tests on long strings.

Every long string in a known encoding is treated as a candidate key unless the tests in ``randomness`` reject
the null hypothesis that it is random. The Benjamini-Hochberg (1995) procedure controls the false discovery
rate, here the expected fraction of truly random strings among the rejected candidates. The tests have far more
power on long strings than on short ones, so candidates are stratified by encoding and power-of-two length
bucket, and each stratum's threshold is computed from all of its candidates in the corpus.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    create_map,
    explode,
    greatest,
    length,
    lit,
    log10,
    make_valid_utf8,
    transform,
    try_element_at,
)

from reelmill.llm.batches import split_batches
from reelmill.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    DOCUMENT_KEY_SCHEMA,
    select_keyed_texts,
    with_spans_replaced,
)
from reelmill.llm.randomness import combined_p_values, infer_encoding
from reelmill.operators.staging import written

# Pattern order breaks ties between spans with the same start. The span is the full match; group 1 is the secret.
PATTERNS = {
    "assign": r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
}
RANDOM_KIND = "random"

# Shorter values are not reported, but their matches still consume the text they cover.
_MIN_SECRET_LENGTH = 6
# p-values are rounded up into this many buckets per power of ten to bound the size of the threshold histogram.
_LEVELS_PER_DECADE, _SMALLEST_P_VALUE = 50, 1e-20
_SUB_BATCH_BYTES = 1 << 20

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "encoding": pa.string(),
        "p_value": pa.float64(),
        "value_start": pa.int32(),
    }
)
_SPANS_SCHEMA = "spans array<struct<kind: string, start: int, end: int, encoding: string, p_value: double, value_start: int>>"


def find_secrets(
    documents: DataFrame, *, min_length: int = 20, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the detected ``spans`` for each row, with spans sorted by start, then kind.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. The kinds are ``assign``, a
    password, secret, token or API key assignment including its label; ``access``, an access key ID; ``hex``, a long
    hexadecimal string; and ``random``, a string of at least ``min_length`` characters that is neither rejected by the
    randomness tests nor covered by other secret values. Only ``random`` spans have an ``encoding`` and a ``p_value``.
    The secret value begins at ``value_start``, which differs from ``start`` only for assignments. Null and empty
    texts have no spans. The input is scanned once, and duplicate rows are preserved.
    """
    if min_length < _MIN_SECRET_LENGTH:
        raise ValueError(f"min_length must be at least {_MIN_SECRET_LENGTH}.")
    texts = select_keyed_texts(documents).withColumn("text", make_valid_utf8("text"))
    scanned = written(
        texts.mapInArrow(
            partial(_scan_batches, min_length=min_length),
            f"{DOCUMENT_KEY_SCHEMA}, {_SPANS_SCHEMA}",
        )
    )
    thresholds = _rejection_thresholds(scanned, false_discovery_rate)

    def is_secret(span: Column) -> Column:
        is_rejected = _p_value_bucket(span) <= try_element_at(
            thresholds, _stratum(span)
        )
        return (span["kind"] != RANDOM_KIND) | ~coalesce(is_rejected, lit(False))

    return scanned.withColumn("spans", F.filter("spans", is_secret))


def redact_secrets(
    documents: DataFrame,
    *,
    placeholder: str = "[REDACTED]",
    length_column: str | None = None,
    **scan_options: float,
) -> DataFrame:
    """Return all rows with the secret values in ``text`` redacted, passing ``scan_options`` to ``find_secrets``.

    Assignment labels are preserved. In modified rows, ``length_column`` (if given) is set to the new code point count.
    """
    value_spans = transform(
        "spans", lambda span: span.withField("start", span["value_start"])
    )
    findings = find_secrets(documents, **scan_options).withColumn("spans", value_spans)
    return with_spans_replaced(documents, findings, placeholder, length_column)


def _rejection_thresholds(scanned: DataFrame, fdr: float) -> Column:
    """Map each stratum to its highest rejected p-value bucket. Size is bounded by 9 encodings x 31 length buckets."""
    span = col("span")
    candidates = scanned.select(explode("spans").alias("span")).where(
        span["kind"] == RANDOM_KIND
    )
    histogram = candidates.groupBy(
        _stratum(span).alias("stratum"), _p_value_bucket(span).alias("level")
    ).count()
    stratum_window = Window.partitionBy("stratum")
    cumulative_fraction = F.sum("count").over(stratum_window.orderBy("level")) / F.sum(
        "count"
    ).over(stratum_window)
    flagged = histogram.withColumn(
        "passes", col("level") <= log10(fdr * cumulative_fraction) * _LEVELS_PER_DECADE
    )
    thresholds = (
        flagged.where("passes").groupBy("stratum").agg(F.max("level")).collect()
    )
    return create_map(*[lit(value) for row in thresholds for value in row]).cast(
        "map<string, bigint>"
    )


def _stratum(span: Column) -> Column:
    length_bucket = length(F.bin(span["end"] - span["start"]))
    return concat_ws(" ", span["encoding"], length_bucket.cast("string"))


def _p_value_bucket(span: Column) -> Column:
    return ceil(
        log10(greatest(span["p_value"], lit(_SMALLEST_P_VALUE))) * _LEVELS_PER_DECADE
    )


def _scan_batches(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SUB_BATCH_BYTES):
        spans_by_row = []
        candidates_by_encoding = defaultdict(list)
        for text in batch["text"].fill_null("").to_pylist():
            spans = [*_find_pattern_spans(text)]
            for start, token, encoding in _find_candidate_secrets(
                text, [*spans], min_length
            ):
                end = start + len(token)
                spans.append(
                    {
                        "kind": RANDOM_KIND,
                        "start": start,
                        "end": end,
                        "encoding": encoding,
                        "value_start": start,
                    }
                )
                candidates_by_encoding[encoding].append((spans[-1], token))
            spans_by_row.append(sorted(spans, key=lambda span: span["start"]))
        for encoding, candidates in candidates_by_encoding.items():
            for (span, _), p_value in zip(
                candidates,
                combined_p_values([token for _, token in candidates], encoding),
            ):
                span["p_value"] = p_value
        yield batch.select(DOCUMENT_KEY_COLUMNS).append_column(
            "spans", pa.array(spans_by_row, pa.list_(_SPAN_TYPE))
        )


def _find_pattern_spans(text: str) -> Iterator[dict]:
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            if len(match[1]) >= _MIN_SECRET_LENGTH:
                yield {
                    "kind": kind,
                    "start": match.start(),
                    "end": match.end(),
                    "value_start": match.start(1),
                }


def _find_candidate_secrets(
    text: str, known_spans: list[dict], min_length: int
) -> Iterator[tuple[int, str, str]]:
    """Yield (start, token, encoding) for each long string not fully covered by the values in ``known_spans``.

    A string that matches no single alphabet, such as a path with hyphens, is split on slashes and plus signs.
    """
    covered_mask = bytearray(len(text))
    for span in known_spans:
        covered_mask[span["value_start"] : span["end"]] = b"\1" * (
            span["end"] - span["value_start"]
        )
    url_safe_pattern = re.compile(f"[A-Za-z0-9_-]{{{min_length},}}")
    for candidate in re.finditer(f"[A-Za-z0-9+/_-]{{{min_length},}}", text):
        for match in (
            [candidate]
            if infer_encoding(candidate[0])
            else url_safe_pattern.finditer(text, *candidate.span())
        ):
            if covered_mask.find(0, *match.span()) >= 0:
                yield match.start(), match[0], infer_encoding(match[0])
