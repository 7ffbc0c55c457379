"""Test GRU backpropagation against numerical gradients, and language identification accuracy on held-out data."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, get, translate, when

from reelmill.llm import gru, queries
from reelmill.llm.language import fit_language_model, filter_by_language_confidence
from reelmill.sources.tables import read_table
from tests.llm.corpora import make_corpus, edge_case_documents, read_table_rows
from tests.support import assert_same_rows, evaluate, make_df


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_language_model(read_table(spark, data_dir, "documents"))


@pytest.fixture(scope="module")
def samples(small_data_dir):
    """Return the line with the most distinct words for each language."""
    documents = read_table_rows(small_data_dir, "documents", "text", "lang")
    lines = [(line, lang) for text, lang in documents for line in text.split("\n")]
    return {
        lang: line
        for line, lang in sorted(lines, key=lambda pair: len(set(pair[0].split())))
    }


def test_backpropagation_matches_numerical_gradient():
    rng = np.random.default_rng(1)
    weights = gru.Weights(
        *(array.astype(float) for array in gru.init_weights(3, 4, 2, rng))
    )
    windows = rng.integers(4, size=(7, 5), dtype=np.uint8)
    labels = rng.integers(3, size=(7, 5))
    windows[4:, 0] = gru.PADDING

    def compute_loss():
        label_probs = np.take_along_axis(
            gru.predict_probabilities(weights, windows), labels[:, None], axis=1
        )[:, 0]
        return -np.log(label_probs[windows != gru.PADDING]).mean()

    for weight, gradient in zip(
        weights, gru.compute_gradients(weights, windows, labels)
    ):
        for index in np.ndindex(weight.shape):
            weight[index] += 1e-6
            loss_plus = compute_loss()
            weight[index] -= 2e-6
            assert gradient[index] == pytest.approx(
                (loss_plus - compute_loss()) / 2e-6, abs=1e-7
            )
            weight[index] += 1e-6


def test_prediction_uses_bidirectional_context():
    weights = gru.init_weights(2, 4, 3, np.random.default_rng(1))
    middle_probs = gru.predict_probabilities(
        weights, np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]], np.uint8).T
    )[1, 0]
    assert len(set(middle_probs)) == 3


def test_identifies_language_of_held_out_documents(spark, data_dir):
    labels = dict(read_table_rows(data_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_similar_languages_are_identified_and_pass_confidence_filter(spark, data_dir):
    # Create synthetic dialects of each language by swapping two letters.
    dialect = col("doc_id") % 3
    text_variants = F.array(
        "text", translate("text", "ae", "ea"), translate("text", "nt", "tn")
    )
    dialect_columns = {
        "text": get(text_variants, dialect.cast("int")),
        "lang": concat_ws("-", "lang", dialect),
    }
    documents = read_table(spark, data_dir, "documents").withColumns(dialect_columns)
    model = fit_language_model(documents.where(~queries.is_held_out()))
    held_out = documents.where(queries.is_held_out())
    correct = filter_by_language_confidence(held_out, model).where(
        model.identify("text")["language"] == col("lang")
    )
    assert correct.count() >= 0.9 * held_out.count()


def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, small_data_dir, tmp_path
):
    documents = read_table(spark, small_data_dir, "documents")
    relabelled = documents.withColumn(
        "lang", when(queries.is_held_out(), "leak").otherwise(col("lang"))
    )
    relabelled.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    baseline, actual = (
        sorted(queries.document_languages(spark, str(d)).collect())
        for d in (small_data_dir, tmp_path)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in baseline]
    assert [row.score for row in actual] == pytest.approx(
        [row.score for row in baseline], abs=1e-5
    )


def test_prediction_uses_full_text_not_just_prefix(spark, model, samples):
    (prediction,) = evaluate(
        spark, model.identify, [samples["en"] * 100 + samples["de"] * 900]
    )
    assert prediction.language == "de" and 0.7 < prediction.score < 0.95


def test_segmentation_detects_language_boundaries(spark, model, samples):
    text = f"{samples['fr']} {samples['de']}"
    segments, *empty_results = evaluate(spark, model.segment, [text, "", None])
    labels = [
        segment.language
        for segment in segments
        for _ in range(segment.start, segment.end)
    ]
    assert len(labels) == len(text) and empty_results == [[], []]
    assert (
        np.mean(
            np.where(np.arange(len(text)) < len(samples["fr"]), "fr", "de") == labels
        )
        > 0.9
    )


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = evaluate(
        spark, model.identify, [None, "", " \n", "123 😀 !", "天", "a"]
    )
    assert [tuple(row) for row in predictions[:4]] == [("und", 0.0)] * 4
    assert all(
        row.language in model.languages and row.score > 0 for row in predictions[4:]
    )


def test_confidence_filter_returns_passing_rows_unchanged(spark, model, samples):
    rows = [(1, samples["es"]), (1, samples["es"]), (None, samples["en"])]
    mixed_language_texts = [
        " ".join(text[:200] for text in [*samples.values()][:count]) for count in (3, 4)
    ]
    documents = make_corpus(
        spark, [*rows, *enumerate([None, "42", *mixed_language_texts], 2)]
    )
    result = filter_by_language_confidence(documents, model)
    assert result.dtypes == documents.dtypes
    assert_same_rows(result.select("doc_id", "text").collect(), rows)


def test_training_handles_edge_case_rows_and_single_language(spark, as_if_large):
    documents = make_corpus(spark, edge_case_documents()).withColumn(
        "lang", when(col("doc_id") != 4, "xx")
    )
    assert evaluate(
        spark, fit_language_model(documents, steps=2).identify, ["word"]
    ) == [("xx", 1.0)]


def test_untrained_model_returns_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    model = fit_language_model(
        make_df(spark, "doc_id bigint, text string, lang string", [])
    )
    assert evaluate(spark, model.identify, ["word"]) == [("und", 0.0)]
    assert evaluate(spark, model.segment, ["word"]) == [[]]
    assert [
        row.doc_id
        for row in filter_by_language_confidence(
            make_corpus(spark, [(1, "word"), (2, "7")]), model
        ).collect()
    ] == [1]
