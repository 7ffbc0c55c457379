"""Tokenize documents into chunks of token IDs using a ``tokenizers`` tokenizer file."""

import os
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from reelmill.llm.batches import (
    SUB_BATCH_BYTES,
    sizes_to_offsets,
    expand_group_indices,
    to_binary_array,
    split_batches,
    split_words,
)
from reelmill.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    DOCUMENT_KEY_SCHEMA,
    select_keyed_texts,
)

# Token IDs are stored as unsigned little-endian integers of this many bytes.
ID_BYTES = 4

_WHITE_SPACE = b" \t\n\r"
_WORDS_PER_CALL = 500
_WORD_CACHE_SIZE = 1_000_000


@dataclass(frozen=True)
class Tokenizer:
    """The contents of a tokenizer file, serialized with each task, and the end-of-document token ID.

    Set ``by_words`` if the tokenizer is case-insensitive, drops whitespace, never merges a word with trailing
    punctuation, and passes words matching ``[a-z]+`` to its model unchanged. Each distinct word is then encoded
    once per task, which produces the same IDs several times faster.
    """

    definition: str
    end_id: int
    by_words: bool = False

    @classmethod
    def from_file(
        cls,
        name: str,
        *,
        end_id: int,
        by_words: bool = False,
        folder: str | None = None,
    ) -> "Tokenizer":
        """Load a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        return cls(path.read_text(encoding="utf-8"), end_id, by_words)


def tokenize_documents(
    documents: DataFrame, tokenizer: Tokenizer, max_length: int
) -> DataFrame:
    """Tokenize each document, append the end token, and split into chunks of at most ``max_length`` tokens.

    Returns ``doc_id``, ``text_hash``, ``doc_tokens``, ``start``, ``length`` and the binary-encoded ``ids``. A null
    or empty text produces only the end token.
    """
    texts = select_keyed_texts(documents).withColumn("text", make_valid_utf8("text"))
    tokenize = partial(_tokenize_batches, tokenizer=tokenizer, max_length=max_length)
    return texts.mapInArrow(
        tokenize,
        f"{DOCUMENT_KEY_SCHEMA}, doc_tokens bigint, start bigint, length bigint, ids binary",
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, max_length: int
) -> Iterator[pa.RecordBatch]:
    encoder_cls = _CachingWordEncoder if tokenizer.by_words else _TextEncoder
    encoder = None
    for batch in split_batches(batches, encoder_cls.slab_bytes):
        encoder = encoder or encoder_cls(tokenizer.definition)
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids.astype("<u4"), offsets[1:], tokenizer.end_id)
        token_counts = np.diff(offsets) + 1
        row_indices, chunk_indices = expand_group_indices(
            -(-token_counts // max_length)
        )
        starts = chunk_indices * max_length
        lengths = np.minimum(token_counts[row_indices] - starts, max_length)
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(row_indices) for name in DOCUMENT_KEY_COLUMNS
                },
                "doc_tokens": token_counts[row_indices],
                "start": starts,
                "length": lengths,
                "ids": to_binary_array(ids, sizes_to_offsets(lengths) * ID_BYTES).cast(
                    pa.binary()
                ),
            }
        )


class _TextEncoder:
    """Encoder for whole texts. The tokenizer needs over 100 bytes of memory per token."""

    slab_bytes = SUB_BATCH_BYTES // 8

    def __init__(self, definition: str):
        # Each task has one core, but by default the tokenizer starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizers.Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        encodings = self.tokenizer.encode_batch_fast(
            texts.fill_null("").to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, sizes_to_offsets([*map(len, encodings)])


class _CachingWordEncoder(_TextEncoder):
    """Encoder that caches token IDs for the first million distinct words, which include the frequent ones."""

    slab_bytes = SUB_BATCH_BYTES

    def __init__(self, definition: str):
        super().__init__(definition)
        self.special_tokens = [
            token.content.lower()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.punctuation = "".join(
            set(string.punctuation).difference(*self.special_tokens)
        ).encode()
        self.words = pa.array([], pa.large_binary())
        self.ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets = split_words(
            self._in_lower_case(texts), _WHITE_SPACE, self.punctuation
        )
        words = words.dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[word_offsets]

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        """Return the token IDs for each word, encoding only the cache misses."""
        cache_indices = np.full(len(distinct_words), -1)
        input_indices = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        is_alpha = pc.match_substring_regex(distinct_words, "^[a-z]+$").to_numpy(
            zero_copy_only=False
        )
        alpha_misses = np.flatnonzero((cache_indices < 0) & is_alpha)
        other_misses = np.flatnonzero((cache_indices < 0) & ~is_alpha)
        misses = np.concatenate([alpha_misses, other_misses])
        cache_indices[misses] = len(self.words) + np.arange(len(misses))

        new_words = (
            distinct_words.take(misses)
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        new_ids = [
            self._encode_plain_words(new_words[: len(alpha_misses)]),
            *self._encode_words(new_words[len(alpha_misses) :]),
        ]
        all_ids = pa.concat_arrays([self.ids, *new_ids])
        if len(self.words) < _WORD_CACHE_SIZE:
            self.words, self.ids = (
                pa.concat_arrays([self.words, distinct_words.take(misses)]),
                all_ids,
            )
        return all_ids.take(cache_indices)

    def _in_lower_case(self, texts: pa.Array) -> pa.Array:
        """Lowercase each text unless it contains a special token, since only special tokens are case-sensitive."""
        lowercased = pc.ascii_lower(texts)
        has_special_token = pc.match_substring_regex(
            lowercased, "|".join(map(re.escape, self.special_tokens)) or "^$"
        )
        return pc.if_else(has_special_token, texts, lowercased)

    def _encode_plain_words(self, words: list[str]) -> pa.Array:
        ids = [
            [token.id for token in tokens]
            for tokens in map(self.tokenizer.model.tokenize, words)
        ]
        return pa.array(ids, self.ids.type)

    def _encode_words(self, words: list[str]) -> Iterator[pa.Array]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = words[start : start + _WORDS_PER_CALL]
            encoding = self.tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(word_batch) + 1))
            yield pa.LargeListArray.from_arrays(
                offsets, pa.array(encoding.ids, pa.uint32())
            )
