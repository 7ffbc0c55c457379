"""Tests for the corpus pipeline on documents with injected defects. The injected credential is fake."""

import pytest
from pyspark.sql.functions import asc_nulls_last, length

import corpus_pipeline
from reelmill.operators.staging import written
from tests.llm import brute_force
from tests.llm.corpora import (
    edge_case_documents,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import make_df

SCHEMA = "doc_id bigint, text string, lang string"


def write_tables(spark, output_dir, documents):
    make_df(spark, SCHEMA, documents).write.parquet(
        str(output_dir / "documents.parquet")
    )
    make_df(spark, "item_id bigint, text string", [(1, None)]).write.parquet(
        str(output_dir / "benchmark.parquet")
    )
    return str(output_dir)


def test_each_stage_handles_injected_defects_and_preserves_clean_documents(
    spark, small_data_dir
):
    benchmark_items = read_table_rows(small_data_dir, "benchmark", "item_id", "text")
    windows, clean_docs, seen_lines = (
        brute_force.benchmark_windows(benchmark_items, 10),
        [],
        set(),
    )
    for doc_id, text, lang in read_table_rows(
        small_data_dir, "documents", "doc_id", "text", "lang"
    ):
        long_lines = {line for line in text.split("\n") if len(line) > 150}
        is_flagged = brute_force.contamination(text, windows)[
            1
        ] or brute_force.find_pattern_secrets(text)
        if len(long_lines) > 3 and not is_flagged and long_lines.isdisjoint(seen_lines):
            clean_docs.append((doc_id, text, lang))
            seen_lines |= long_lines
    (_, longest_text, lang), (_, contamination_base, _), (_, secret_base, _) = (
        max(clean_docs[:-2], key=lambda row: len(row[1])),
        *clean_docs[-2:],
    )
    clean_docs = clean_docs[:-2]
    injected_docs = [
        (1001, "12345 67890", None),
        (1002, longest_text, lang),
        (1003, f"{longest_text} more", lang),
    ]
    injected_docs += [
        (1004, f"{contamination_base} {benchmark_items[0][1]}", None),
        (1005, f"{secret_base} password: hunter2222", None),
    ]

    documents_df = with_conflicting_columns(
        make_df(spark, SCHEMA, clean_docs + injected_docs).withColumn(
            "n_chars", length("text")
        )
    )
    expected_ids = {doc_id for doc_id, _, _ in clean_docs + injected_docs}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{1001}, {1002, 1003}, {1004}, set()]
    ):
        result_df, expected_ids = (
            written(stage(spark, documents_df, small_data_dir)),
            expected_ids - dropped_ids,
        )
        assert result_df.dtypes == documents_df.dtypes and sorted(
            row.doc_id for row in result_df.collect()
        ) == sorted(expected_ids)
        documents_df = result_df
    expected_texts = {
        **{doc_id: text for doc_id, text, _ in clean_docs},
        1005: f"{secret_base} password: [REDACTED]",
    }
    assert {row.doc_id: row.text for row in documents_df.collect()} == expected_texts
    assert all(row.n_chars == len(row.text) for row in documents_df.collect())
    segments = corpus_pipeline.STAGES[-1][1](
        spark, documents_df, small_data_dir
    ).collect()
    assert {segment.doc_id for segment in segments} == expected_ids and all(
        len(segment.ids) == 4 * segment.length for segment in segments
    )


@pytest.mark.parametrize(
    ("documents", "survivors"),
    [([], []), (edge_case_documents(), [4, 5, 6, 7, 8, 9, 100, 100, None, None])],
    ids=["none", "odd"],
)
def test_end_to_end_on_empty_and_edge_case_tables(
    spark, tmp_path, documents, survivors
):
    packed_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [(*row, "xx") for row in documents])
    )
    assert [
        row.doc_id
        for row in packed_df.where("start = 0")
        .orderBy(asc_nulls_last("doc_id"))
        .collect()
    ] == survivors
