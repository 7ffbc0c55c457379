"""Language identification with a byte-level bidirectional recurrent network.

As in Kocmi and Bojar, "LanideNN" (EACL 2017), text is split into consecutive windows (64 bytes here) and the
network predicts language probabilities at every position. These are mean-pooled over all bytes to give the
document's probabilities. Windows are independent, so cost is linear in text length.

Only training uses a sample. Prediction reads every byte and needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from reelmill.llm import gru
from reelmill.llm.batches import (
    sizes_to_offsets,
    flatten_to_bytes,
    limit_arrow_batch_size,
    expand_group_indices,
)
from reelmill.operators.lookup import LookupTable
from reelmill.operators.staging import with_column_evaluated_once

UNDETERMINED = "und"

_WINDOW_BYTES = 64
_EXCERPT_BYTES = 512
_TRAINING_BATCH_SIZE = 64
_LEARNING_RATE = 0.03
# Windows per inference batch, sized so that each step fits in the CPU cache. Reduced when there are many languages.
_LANES, _LANES_TIMES_LANGUAGES = 1024, 1 << 15


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, its language labels, and the median score of its training excerpts."""

    languages: tuple[str, ...]
    weights: gru.Weights | None
    typical_score: float = 1.0

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the text's most probable ``language`` and its mean-pooled probability, ``score``.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model is untrained.
        Ties are broken by language name in ascending order.
        """

        @arrow_udf("language string, score double")
        def identify_udf(texts: pa.Array) -> pa.Array:
            return self._pooled(texts)

        if not self.languages:
            return struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
        limit_arrow_batch_size(SparkSession.active())
        return identify_udf(text)

    def segment(self, text: Column | str) -> Column:
        """Split text into character spans by predicted language: ``start``, exclusive ``end`` and ``language``.

        The spans cover the whole text. Returns an empty array if the text is null or empty, or the model is untrained.
        """
        span_type = pa.struct(
            {"start": pa.int32(), "end": pa.int32(), "language": pa.string()}
        )

        @arrow_udf("array<struct<start: int, end: int, language: string>>")
        def segment_udf(texts: pa.Array) -> pa.Array:
            return pa.array(
                self._runs(texts) if self.languages else [[]] * len(texts),
                pa.list_(span_type),
            )

        return segment_udf(text)

    def mean_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities averaged over its bytes, or zeros if empty. Runs within a task."""
        data, offsets = flatten_to_bytes(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for text_indices, _, probabilities in self._read(data, offsets):
            np.add.at(sums, text_indices, probabilities.sum(axis=0, dtype=np.float64).T)
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), np.finfo(float).tiny)

    def _pooled(self, texts: pa.Array) -> pa.Array:
        means = self.mean_probabilities(texts)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        languages = pc.if_else(
            has_letter,
            pa.array(self.languages).take(means.argmax(axis=1)),
            UNDETERMINED,
        )
        scores = pc.if_else(has_letter, means.max(axis=1), 0.0)
        return pa.StructArray.from_arrays([languages, scores], ["language", "score"])

    def _runs(self, texts: pa.Array) -> Iterator[list[tuple[int, int, str]]]:
        data, offsets = flatten_to_bytes(texts)
        byte_labels = np.empty(len(data), np.min_scalar_type(len(self.languages)))
        position = 0
        for _, is_text, probabilities in self._read(data, offsets):
            predictions = probabilities.argmax(axis=1).T[is_text]
            byte_labels[position : position + len(predictions)] = predictions
            position += len(predictions)
        for text_start, text_end in zip(offsets, offsets[1:]):
            char_labels = byte_labels[text_start:text_end][
                data[text_start:text_end] & 0xC0 != 0x80
            ].astype(np.int32)
            boundaries = np.flatnonzero(
                np.diff(char_labels, prepend=-1, append=-1)
            ).tolist()
            yield [
                (start, stop, self.languages[char_labels[start]])
                for start, stop in zip(boundaries, boundaries[1:])
            ]

    def _read(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run inference on batches of windows, yielding their text indices, non-padding mask and probabilities."""
        lengths = np.diff(offsets)
        text_indices, window_indices = expand_group_indices(
            -(-lengths // _WINDOW_BYTES)
        )
        window_lengths = np.minimum(
            lengths[text_indices] - window_indices * _WINDOW_BYTES, _WINDOW_BYTES
        )
        window_offsets = sizes_to_offsets(window_lengths)
        batch_size = max(1, min(_LANES, _LANES_TIMES_LANGUAGES // len(self.languages)))
        for start in range(0, len(text_indices), batch_size):
            end = min(start + batch_size, len(text_indices))
            is_text = np.arange(_WINDOW_BYTES) < window_lengths[start:end, None]
            windows = np.full(is_text.shape, gru.PADDING, np.uint8)
            windows[is_text] = data[window_offsets[start] : window_offsets[end]]
            yield text_indices[start:end], is_text, gru.predict_probabilities(
                self.weights, np.ascontiguousarray(windows.T)
            )


def fit_language_model(
    documents: DataFrame,
    *,
    examples_per_language: int = 1000,
    max_examples: int = 50_000,
    hidden: int = 12,
    embedding: int = 8,
    steps: int = 500,
    seed: int = 0,
) -> LanguageModel:
    """Train on a stratified sample of ``text`` and ``lang``, skipping rows where either is missing.

    Samples about ``examples_per_language`` documents per language to limit class imbalance, up to ``max_examples``
    in total. Each document contributes a 512-byte excerpt from a random offset. Sampling is hash-based, so it does
    not depend on the partitioning. For dozens of languages, increase ``hidden`` (units per direction),
    ``embedding`` (embedding dimensions) and ``steps`` (training steps).
    """
    examples = _stratified_sample(
        documents, examples_per_language, max_examples, seed
    ).toArrow()
    languages = tuple(sorted(set(examples["lang"].to_pylist())))
    if not languages:
        return LanguageModel((), None)
    labels = pc.index_in(examples["lang"], pa.array(languages)).to_numpy()
    rng = np.random.default_rng(seed)
    weights = gru.init_weights(len(languages), hidden, embedding, rng)
    excerpts = examples["excerpt"].combine_chunks()
    batches = _training_batches(*flatten_to_bytes(excerpts), labels, rng)
    model = LanguageModel(
        languages, gru.train_weights(weights, batches, steps, _LEARNING_RATE)
    )
    return replace(
        model,
        typical_score=float(np.median(model.mean_probabilities(excerpts).max(axis=1))),
    )


def filter_by_language_confidence(
    documents: DataFrame, model: LanguageModel, *, min_confidence: float = 0.4
) -> DataFrame:
    """Keep rows, unchanged, whose text scores at least ``min_confidence`` times the model's ``typical_score``.

    The threshold is relative because probability mass is split between similar languages. Texts that are null or
    have no letters are always dropped. An untrained model drops only those.
    """
    if not model.languages:
        return documents.where(col("text").rlike(r"\p{L}"))
    scored_df = with_column_evaluated_once(
        documents.select(struct("*").alias("row")), "found", model.identify("row.text")
    )
    is_confident = col("found.score") >= min_confidence * model.typical_score
    return scored_df.where(
        (col("found.language") != UNDETERMINED) & is_confident
    ).select("row.*")


def _stratified_sample(
    documents: DataFrame, examples_per_language: int, max_examples: int, seed: int
) -> DataFrame:
    labelled_df = documents.select(
        "doc_id", col("lang").cast("string"), col("text").cast("binary")
    )
    labelled_df = labelled_df.where(col("lang").isNotNull())
    with_counts_df = LookupTable(
        labelled_df.groupBy("lang").count(), ["lang"]
    ).join_onto(labelled_df.where(length("text") > 0))
    sample_hash = xxhash64(lit(seed), "doc_id", "text")
    expected_rank = shiftrightunsigned(sample_hash, 11) / (1 << 53) * col("count")
    start = 1 + pmod(
        sample_hash, greatest(length("text") - _EXCERPT_BYTES + 1, lit(1))
    ).cast("int")
    excerpt = substring("text", start, _EXCERPT_BYTES)
    examples = with_counts_df.select(
        expected_rank.alias("rank"), "lang", excerpt.alias("excerpt")
    )
    return (
        examples.where(col("rank") < examples_per_language)
        .orderBy("rank", "lang")
        .limit(max_examples)
    )


def _training_batches(
    data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows from the concatenated excerpts, so that some span a language boundary.

    About one in eight windows is truncated to mimic the last window of a text.
    """
    positions = np.arange(_WINDOW_BYTES)[:, None]
    while True:
        indices = (
            rng.integers(len(data), size=_TRAINING_BATCH_SIZE) + positions
        ) % len(data)
        is_text = positions <= rng.integers(
            8 * _WINDOW_BYTES, size=_TRAINING_BATCH_SIZE
        )
        yield np.where(is_text, data[indices], gru.PADDING), labels[
            np.searchsorted(offsets, indices, side="right") - 1
        ]
