"""Tests for secret detection against reference patterns, and for randomness test error rates. All credentials are fake."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from reelmill.llm import queries
from reelmill.llm.randomness import (
    ALPHABETS,
    run_randomness_tests,
    combined_p_values,
    infer_encoding,
)
from reelmill.llm.secret_scan import find_secrets, redact_secrets
from tests.llm import brute_force
from tests.llm.corpora import make_corpus, edge_case_documents, read_table_rows
from tests.support import assert_same_rows

NON_SECRETS = [
    "internationalizations",
    "AbstractSingletonProxyFactoryBean",
    "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
    "org/questions/how-to-read-a-file-line-by-line",
    "getElementsByTagNameAndAttribute",
    "----------------------------------------",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
]


def random_token(rng, encoding, length):
    return "".join(rng.choices("".join(ALPHABETS[encoding]), k=length))


def test_document_secrets_match_reference_patterns(spark, data_dir):
    expected = []
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        spans = brute_force.find_pattern_secrets(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
        )
    assert_same_rows(queries.document_secrets(spark, data_dir).collect(), expected)


def test_patterns_match_reference_on_boundary_and_edge_case_inputs(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "ſecret",
        "toKen",
        "=",
        " : ",
        '"',
        "abc",
        "12345",
        "😀",
        " ",
        "\t",
    ]
    fragments += ["AKIA", "AKIA" + "Q7" * 7, "Z", "0123456789ab", "0123456789a"]
    documents = [
        (200 + i, "".join(rng.choices(fragments, k=40))) for i in range(600)
    ] + edge_case_documents()
    rows = find_secrets(make_corpus(spark, documents)).collect()
    actual = [
        (row.doc_id, [span[:3] for span in row.spans if span.kind != "random"])
        for row in rows
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, brute_force.find_pattern_secrets(text))
            for doc_id, text in documents
        ],
    )


def test_assignment_span_includes_label_but_only_value_is_redacted(spark):
    documents_df = make_corpus(
        spark,
        [
            (1, f'😀 "Token": "{"3f9a" * 6}" passwd=short'),
            (2, f"{'0' * 23}apikey=hunter2"),
        ],
    )
    spans = {
        row.doc_id: [span[:3] for span in row.spans]
        for row in find_secrets(documents_df, min_length=40).collect()
    }
    assert spans == {
        1: [("assign", 3, 36), ("hex", 12, 36)],
        2: [("hex", 0, 24), ("assign", 23, 37)],
    }
    assert (
        redact_secrets(documents_df).where("doc_id = 1").first().text
        == '😀 "Token": "[REDACTED]" passwd=short'
    )


def test_infers_narrowest_matching_encoding():
    expected = {
        "0123": "decimal",
        "0f": "hex",
        "0F": "upper_hex",
        "Z7": "base32",
        "z0": "base36",
        "Z0": "upper_base36",
    }
    expected |= {
        "zZ0": "base62",
        "face": "base62",
        "z+0": "base64",
        "z_0": "base64url",
        "z_/": None,
    }
    assert {token: infer_encoding(token) for token in expected} == expected


@pytest.mark.parametrize("encoding", ALPHABETS)
@pytest.mark.parametrize("length", [20, 200])
def test_random_token_rejection_rate_is_within_significance_level(encoding, length):
    rng = random.Random(1)
    p_values = combined_p_values(
        [random_token(rng, encoding, length) for _ in range(4000)], encoding
    )
    assert np.mean(p_values <= 0.05) <= 0.06 and np.mean(p_values <= 0.01) <= 0.016


@pytest.mark.parametrize(
    ("test", "token"),
    [
        ("symbol_uniformity", "00f50f5a0055af05a0f550a0f5005fa5"),
        ("class_uniformity", "bdfaceedbacfcebfdaadbecf1fbeadcc"),
        ("runs", "3061527403716254" + "bfa8dc9e8ebd9caf"),
        ("serial_correlation", "89abcdeffedcba987654321001234567"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(test, token):
    assert run_randomness_tests([token], "hex")[test][0] < 1e-4


def test_detects_unlabelled_keys_and_ignores_long_identifiers(spark):
    rng = random.Random(1)
    secret_keys = [
        random_token(rng, encoding, 40)
        for encoding in ("base32", "base62", "base64", "upper_hex") * 50
    ]
    texts = [f"é {token}." for token in [*secret_keys, *NON_SECRETS * 30]]
    rows = find_secrets(make_corpus(spark, list(enumerate(texts)))).collect()
    detected = {
        texts[row.doc_id][span.start : span.end] for row in rows for span in row.spans
    }
    assert detected <= set(secret_keys) and len(detected) >= 0.97 * len(secret_keys)


def test_thresholds_match_benjamini_hochberg_per_token_length(spark):
    rng = random.Random(1)
    alphabet = "".join(ALPHABETS["base62"])
    skewed_weights = [*range(1, 63)]
    tokens = [
        "".join(rng.choices(alphabet, skewed_weights, k=length)) + "0Zz"
        for length in (22, 120) * 300
    ]
    rows = find_secrets(
        make_corpus(spark, list(enumerate(tokens))), false_discovery_rate=0.2
    ).collect()
    unflagged_ids = {row.doc_id for row in rows if not row.spans}

    def find_non_random_ids(fdr):
        by_length = defaultdict(list)
        for doc_id, p_value in enumerate(combined_p_values(tokens, "base62")):
            by_length[len(tokens[doc_id])].append((p_value, doc_id))
        for ranked in map(sorted, by_length.values()):
            significant_ranks = [
                rank
                for rank, (p_value, _) in enumerate(ranked, 1)
                if p_value <= fdr * rank / len(ranked)
            ]
            yield from (
                doc_id for _, doc_id in ranked[: max(significant_ranks, default=0)]
            )

    # Histogram binning rounds p-values up by less than 5%.
    assert (
        set()
        < set(find_non_random_ids(0.19))
        <= unflagged_ids
        <= set(find_non_random_ids(0.2))
        < set(range(len(tokens)))
    )


def test_redaction_changes_only_secrets_and_length_column(spark, as_if_large):
    secret_text = f'😀 token = "{"3f9a" * 10}" and AKIA{"Q7" * 8}.'
    documents_df = make_corpus(
        spark,
        [
            (1, secret_text),
            (1, secret_text),
            (1, "clean"),
            (None, secret_text),
            (2, None),
            (3, ""),
        ],
    )
    documents_df = documents_df.withColumn("n_chars", lit(-1))
    redacted_df = redact_secrets(documents_df, length_column="n_chars")
    redacted_text = '😀 token = "[REDACTED]" and [REDACTED].'
    expected = [
        *[(doc_id, redacted_text, len(redacted_text)) for doc_id in (1, 1, None)],
        (1, "clean", -1),
        (2, None, -1),
        (3, "", -1),
    ]
    assert redacted_df.dtypes == documents_df.dtypes
    assert_same_rows(
        redacted_df.select("doc_id", "text", "n_chars").collect(), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_secrets(make_corpus(spark, [])).collect()
        == redact_secrets(make_corpus(spark, [])).collect()
        == []
    )
