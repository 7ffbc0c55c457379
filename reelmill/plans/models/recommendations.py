"""Recommend movies by the cosine similarity of their plot summaries' weighted term vectors.

Nearly all summaries share a term, so scoring every such pair would be quadratic. But among the movies that share
exactly the same terms with a query movie, those with the smallest vector norms are the most similar to it. So each
term, each pair of a summary's rarest terms and each full summary is an index key with a short champion list (Manning,
Raghavan and Schütze, "Introduction to Information Retrieval", 7.1.3). A movie's top candidates are then
scored exactly. The cost is roughly linear in the number of terms, however many summaries are duplicates.

A movie has dozens of keys and hundreds of champions, which as rows would take many times the disk space of its
summary. So terms and movies are encoded as integers and shuffled between blocks in packed batches (parcels). The
blocks are processed in a few passes, each of which frees its shuffle files. Every pass searches the full catalog.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    log,
    log1p,
    size,
    sort_array,
    sqrt,
)

from reelmill.functions.text import has_word, words
from reelmill.operators.lookup import LookupTable
from reelmill.operators.parcels import (
    Blocks,
    iter_bounded_slices,
    sizes_to_offsets,
    iter_parcels,
    find_matching_indices,
    expand_group_indices,
    pack_parcels,
    parcel_schema,
    get_list_lengths,
    materialize_parcels,
    unpack_parcels,
    flatten_lists,
)
from reelmill.operators.ranking import with_global_row_number
from reelmill.operators.staging import COMPACT_PARQUET_OPTIONS, shuffles_freed, written

BLOCK_WORDS_SETTING = "spark.reelmill.summaryWordsPerBlock"

_DEFAULT_BLOCK_WORDS = 400_000
_SHORT_WORDS = 16
_SLICE_VALUES = 1 << 16
# Postings are smaller than lookup responses, so champion lists are built for several blocks at a time.
_CHAMPION_BLOCKS_PER_TASK = 3
# Every task has all vector norms, quantized to one part in this many. Borderline candidates need the exact norms.
_LENGTH_PRECISION = 1000
_LENGTH_TOLERANCE_FACTOR = 1 + 1.1 / _LENGTH_PRECISION


def find_similar_movies(
    movies: DataFrame, count: int = 5, rare_words: int = 8, candidates: int = 15
) -> DataFrame:
    """Return up to ``count`` similar movies per movie, each sharing at least one term with it.

    Expects one row per ``movie_id`` with its ``summary``. A term found in d of the N summaries that contain words has
    weight ln(1 + N / d). The ``similarity`` is exact and uses all terms; candidate selection is approximate, and
    improves with more ``rare_words`` and ``candidates``. Supports up to 2^31 - 1 movies and as many distinct shared terms.
    """
    spark = movies.sparkSession
    with shuffles_freed(spark):
        vectors, squared_weights = _build_term_vectors(movies)
        norms = _Steps.of(
            vectors, "movie", "length", floor(log("length") * _LENGTH_PRECISION)
        )
        term_count = vectors.agg(F.sum(size("words"))).first()[0] or 0
        terms_per_block = int(
            spark.conf.get(BLOCK_WORDS_SETTING, str(_DEFAULT_BLOCK_WORDS))
        )
        blocks = Blocks.at_least(spark, ceil(term_count / terms_per_block))
        id_type = dict(vectors.dtypes)["movie_id"]
        search = _SimilaritySearch(
            blocks,
            squared_weights,
            norms,
            id_type,
            count,
            rare_words,
            max(candidates, count),
        )

        catalog = materialize_parcels(search.in_blocks(vectors))
        champion_parts = [
            materialize_parcels(search.champions(catalog, block_range))
            for block_range in blocks.shares(_CHAMPION_BLOCKS_PER_TASK)
        ]
        champions = reduce(DataFrame.union, champion_parts)
        results = []
        for block_range in blocks.shares():
            query_blocks = catalog.where(
                col("block").between(block_range[0], block_range[-1])
            )
            candidate_pairs = materialize_parcels(
                search.promising_pairs(query_blocks, champions)
            )
            results.append(
                written(
                    search.best_pairs(query_blocks, candidate_pairs, catalog),
                    COMPACT_PARQUET_OPTIONS,
                )
            )
    return reduce(DataFrame.union, results)


@dataclass(frozen=True)
class _Steps:
    """A non-decreasing step function of an index, stored as the first index and minimum value of each step."""

    firsts: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, index_col: str, value_col: str, bucket: Column
    ) -> "_Steps":
        steps = sorted(
            row[1:]
            for row in df.groupBy(bucket)
            .agg(F.min(index_col), F.min(value_col))
            .collect()
        )
        return cls(
            np.array([step[0] for step in steps]), np.array([step[1] for step in steps])
        )

    def at(self, indices: np.ndarray) -> np.ndarray:
        return self.values[np.searchsorted(self.firsts, indices, side="right") - 1]


def _build_term_vectors(movies: DataFrame) -> tuple[DataFrame, _Steps]:
    """Return the term vector of each ``movie`` and a lookup of squared term weights.

    ``length`` is the vector norm, and ``words`` lists the terms shared with other movies, rarest first. Movies are
    numbered by ascending norm, and terms by descending document frequency. A corpus of n words has fewer than
    sqrt(2n) distinct weights.
    """
    summary = col("summary")
    summaries = written(
        movies.where(has_word(summary)).select("movie_id", summary),
        COMPACT_PARQUET_OPTIONS,
    )
    movie_terms = summaries.select(
        "movie_id", explode(array_distinct(words(summary))).alias("word")
    )
    shared_terms = with_global_row_number(
        movie_terms.groupBy("word").count().where("count > 1"),
        [desc("count"), "word"],
        "number",
    )
    squared_weight = F.pow(log1p(summaries.count() / coalesce("count", lit(1))), 2)
    term_ids = sort_array(collect_list(col("number").cast("int")), asc=False)
    vectors = (
        LookupTable(shared_terms, ["word"])
        .join_onto(movie_terms, "left")
        .groupBy("movie_id")
        .agg(sqrt(F.sum(squared_weight)).alias("length"), term_ids.alias("words"))
        .where(size("words") > 0)
    )
    numbered = with_global_row_number(
        vectors,
        ["length", "movie_id"],
        "movie",
        keep=partial(written, options=COMPACT_PARQUET_OPTIONS),
    )
    squared_weights = _Steps.of(
        shared_terms.withColumn("square", squared_weight),
        "number",
        "square",
        col("count"),
    )
    return (
        numbered.select(col("movie").cast("int"), "movie_id", "length", "words"),
        squared_weights,
    )


@dataclass(frozen=True)
class _SimilaritySearch:
    """The search stages. Movies are partitioned into blocks by their number, and champion lists by key hash."""

    blocks: Blocks
    squares: _Steps
    lengths: _Steps
    id_type: str
    count: int
    rare_words: int
    candidates: int

    def in_blocks(self, vectors: DataFrame) -> DataFrame:
        """Pack the vectors into one parcel per block, round-robin so that small and large norms are spread evenly."""

        def pack_block(table: pa.Table) -> pa.Table:
            return pack_parcels(
                table.drop_columns("block").sort_by("movie"), table["block"][0].as_py()
            )

        schema = parcel_schema(
            movie="int", movie_id=self.id_type, length="double", words="array<int>"
        )
        vectors_with_block = vectors.withColumn(
            "block", col("movie") % self.blocks.count
        )
        return self.blocks.grouped(vectors_with_block).applyInArrow(pack_block, schema)

    def champions(self, catalog: DataFrame, block_range: range) -> DataFrame:
        """Return the smallest-norm ``movies`` for each ``key`` in ``block_range`` that several movies share.

        Each block of movies shuffles only its local champions, which avoids hot keys.
        """

        def select_local_champions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, vectors in iter_parcels(batches):
                row_indices, keys, _ = self._offers(vectors)
                target_blocks = self._block_of(keys)
                in_range = (target_blocks >= block_range.start) & (
                    target_blocks < block_range.stop
                )
                keys, movies = _group_by_key(
                    keys[in_range],
                    vectors["movie"].to_numpy()[row_indices[in_range]],
                    self.count + 1,
                )
                keys = np.repeat(keys, get_list_lengths(movies))
                yield from pack_parcels(
                    pa.table({"key": keys, "movie": movies.flatten()}),
                    self._block_of(keys),
                ).to_batches()

        def merge_champions(parcels: pa.Table) -> pa.Table:
            local_champions = unpack_parcels(parcels)
            keys, movies = _group_by_key(
                local_champions["key"].to_numpy(),
                local_champions["movie"].to_numpy(),
                self.count + 1,
            )
            shared_keys = pa.table({"key": keys, "movies": movies}).filter(
                get_list_lengths(movies) > 1
            )
            return pack_parcels(shared_keys, parcels["block"][0].as_py())

        champion_parcels = catalog.drop("movie_id").mapInArrow(
            select_local_champions, parcel_schema(key="bigint", movie="int")
        )
        return self.blocks.grouped(champion_parcels).applyInArrow(
            merge_champions, parcel_schema(key="bigint", movies="array<int>")
        )

    def promising_pairs(
        self, query_blocks: DataFrame, champions: DataFrame
    ) -> DataFrame:
        """Select each query movie's top candidates by partial score, and return lookup requests per candidate ``movie``.

        ``askers`` holds the query movies' row indices in the sending block. ``credits`` holds their partial scores,
        which are set to infinity unless the pair is close to the cutoff.
        """

        def build_key_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, vectors in iter_parcels(batches):
                _, keys, weights = self._offers(vectors)
                keys = np.sort(keys[weights > 0])
                keys = keys[_find_run_starts(keys)]
                yield from pack_parcels(
                    pa.table({"key": keys}), self._block_of(keys), sender=block
                ).to_batches()

        def select_candidates(
            block_key: tuple, query_parcel: pa.Table, responses: pa.Table
        ) -> pa.Table:
            pairs, partial_scores = self._most_credited(
                unpack_parcels(query_parcel), unpack_parcels(responses)
            )
            candidates, pair_indices = _group_by_key(
                pairs & 0xFFFFFFFF, np.arange(len(pairs))
            )
            query_indices = pa.ListArray.from_arrays(
                pair_indices.offsets,
                (pairs[flatten_lists(pair_indices)] >> 32).astype(np.int32),
            )
            partial_scores = pa.ListArray.from_arrays(
                pair_indices.offsets, partial_scores[flatten_lists(pair_indices)]
            )
            requests = pa.table(
                {
                    "movie": candidates.astype(np.int32),
                    "askers": query_indices,
                    "credits": partial_scores,
                }
            )
            return pack_parcels(
                requests, candidates % self.blocks.count, sender=block_key[0].as_py()
            )

        query_blocks = query_blocks.drop("movie_id")
        key_requests = query_blocks.mapInArrow(
            build_key_requests, f"{parcel_schema(key='bigint')}, sender int"
        )
        grouped_responses = self.blocks.grouped(
            self.blocks.look_up(key_requests, champions, "key")
        )
        schema = f"{parcel_schema(movie='int', askers='array<int>', credits='array<double>')}, sender int"
        return (
            self.blocks.grouped(query_blocks)
            .cogroup(grouped_responses)
            .applyInArrow(select_candidates, schema)
        )

    def best_pairs(
        self, query_blocks: DataFrame, candidate_pairs: DataFrame, catalog: DataFrame
    ) -> DataFrame:
        """Return each movie's top candidates by exact similarity. A block fetches each vector only once."""

        def score_candidates(query_parcel: pa.Table, responses: pa.Table) -> pa.Table:
            queries = unpack_parcels(query_parcel)
            candidates = unpack_parcels(responses)
            query_indices, (candidate_indices, _) = flatten_lists(
                candidates["askers"]
            ), expand_group_indices(get_list_lengths(candidates["askers"]))
            # Cast to float32 so that scores differing only by summation order compare equal.
            approx_scores = (
                flatten_lists(candidates["credits"])
                / candidates["length"].to_numpy()[candidate_indices]
            ).astype(np.float32)
            selected, _ = _top_k_indices(
                query_indices,
                approx_scores,
                candidates["movie"].take(candidate_indices),
                self.candidates,
            )
            query_indices = query_indices[selected]
            candidate_indices = candidate_indices[selected]
            # Look up the candidate's terms in the query's, but swap sides if the candidate has far more terms.
            swap = (
                get_list_lengths(candidates["words"])[candidate_indices]
                > 4 * get_list_lengths(queries["words"])[query_indices]
            )
            dot_products = np.empty(len(query_indices))
            dot_products[~swap] = self._products(
                queries["words"],
                query_indices[~swap],
                candidates["words"],
                candidate_indices[~swap],
            )
            dot_products[swap] = self._products(
                candidates["words"],
                candidate_indices[swap],
                queries["words"],
                query_indices[swap],
            )
            similarities = (
                dot_products
                / queries["length"].to_numpy()[query_indices]
                / candidates["length"].to_numpy()[candidate_indices]
            )
            candidate_ids = candidates["movie_id"].take(candidate_indices)
            top_indices, ranks = _top_k_indices(
                query_indices, similarities, candidate_ids, self.count
            )
            return pa.table(
                {
                    "movie_id": queries["movie_id"].take(query_indices[top_indices]),
                    "recommendation_rank": (ranks + 1).astype(np.int32),
                    "recommended_id": candidate_ids.take(top_indices),
                    "similarity": similarities[top_indices],
                }
            )

        grouped_responses = self.blocks.grouped(
            self.blocks.look_up(candidate_pairs, catalog, "movie")
        )
        schema = f"movie_id {self.id_type}, recommendation_rank int, recommended_id {self.id_type}, similarity double"
        return (
            self.blocks.grouped(query_blocks)
            .cogroup(grouped_responses)
            .applyInArrow(score_candidates, schema)
        )

    def _block_of(self, keys: np.ndarray) -> np.ndarray:
        return (_splitmix64(keys) & 0xFFFFFFFF) * self.blocks.count >> 32

    def _offers(self, vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build the postings: movie row indices, index keys, and the weight each adds to its key's champions' scores.

        Long summaries are most similar to each other, so a term gets another champion list for each doubling of summary
        length. A full summary is keyed by its hash. A collision only adds a candidate, which is scored like any other.
        """
        sizes = get_list_lengths(vectors["words"])
        term_ids = flatten_lists(vectors["words"]).astype(np.int64)
        row_indices, positions = expand_group_indices(sizes)
        squared_weights = self.squares.at(term_ids)

        bucket_counts = (
            np.log2(np.maximum(sizes // _SHORT_WORDS, 1)).astype(np.int64) + 1
        )
        term_indices, size_buckets = expand_group_indices(bucket_counts[row_indices])
        weights = squared_weights[term_indices] * (
            (positions[term_indices] < self.rare_words) | (size_buckets > 0)
        )
        term_postings = (
            row_indices[term_indices],
            term_ids[term_indices] << 32 | 1 << 31 | size_buckets,
            weights,
        )

        first, gap = expand_group_indices(
            np.maximum(
                np.minimum(sizes, self.rare_words)[row_indices] - positions - 1, 0
            )
        )
        second = first + gap + 1
        pair_postings = (
            row_indices[first],
            term_ids[first] << 32 | term_ids[second],
            squared_weights[first] + squared_weights[second],
        )

        negative_hashes = (
            np.add.reduceat(_splitmix64(term_ids), sizes_to_offsets(sizes)[:-1])
            | np.iinfo(np.int64).min
        )
        summary_postings = (
            np.arange(len(sizes)),
            negative_hashes,
            vectors["length"].to_numpy() ** 2 * self.rare_words,
        )
        return tuple(
            map(np.concatenate, zip(term_postings, pair_postings, summary_postings))
        )

    def _most_credited(
        self, vectors: pa.Table, champions: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top candidate pairs and their partial scores.

        A pair packs the query's row index into the high 32 bits and the candidate's movie number into the low 32 bits.
        """
        row_indices, keys, weights = self._offers(vectors)
        positive_indices = np.flatnonzero(weights > 0)
        positive_indices = positive_indices[
            np.argsort(row_indices[positive_indices], kind="stable")
        ]
        matched, list_indices = find_matching_indices(
            pa.array(keys[positive_indices]), champions["key"]
        )
        row_indices = row_indices[positive_indices[matched]]
        weights = weights[positive_indices[matched]]
        posting_counts = np.bincount(row_indices)
        movies = vectors["movie"].to_numpy()
        offsets = sizes_to_offsets(posting_counts)
        results = [(np.empty(0, np.int64), np.empty(0))]
        for chunk in iter_bounded_slices(
            posting_counts * (self.count + 1), _SLICE_VALUES
        ):
            posting_slice = slice(offsets[chunk.start], offsets[chunk.stop])
            champion_lists = champions["movies"].take(list_indices[posting_slice])
            pairs = np.repeat(
                row_indices[posting_slice] << 32, get_list_lengths(champion_lists)
            ) | flatten_lists(champion_lists)
            order = np.argsort(pairs)
            starts = _find_run_starts(pairs[order])
            partial_scores = np.add.reduceat(
                np.repeat(weights[posting_slice], get_list_lengths(champion_lists))[
                    order
                ],
                starts,
            )
            pairs = pairs[order[starts]]
            is_not_self = movies[pairs >> 32] != pairs & 0xFFFFFFFF
            pairs = pairs[is_not_self]
            partial_scores = partial_scores[is_not_self]
            approx_scores = partial_scores / self.lengths.at(pairs & 0xFFFFFFFF)
            thresholds = _top_k_thresholds(
                (pairs >> 32) - chunk.start, approx_scores, self.candidates
            ).astype(np.float64)
            partial_scores[approx_scores > thresholds * _LENGTH_TOLERANCE_FACTOR] = (
                np.inf
            )
            is_candidate = approx_scores * _LENGTH_TOLERANCE_FACTOR >= thresholds
            results.append((pairs[is_candidate], partial_scores[is_candidate]))
        return tuple(map(np.concatenate, zip(*results)))

    def _products(
        self,
        left: pa.Array,
        left_indices: np.ndarray,
        right: pa.Array,
        right_indices: np.ndarray,
    ) -> np.ndarray:
        """Compute dot products of the term vectors at the given indices. Cost scales with the right side's term counts."""
        left_keys = np.repeat(
            np.arange(len(left)) << 32, get_list_lengths(left)
        ) - flatten_lists(left)
        sizes = get_list_lengths(right)[right_indices]
        dot_products = np.empty(len(right_indices))
        for chunk in iter_bounded_slices(sizes, _SLICE_VALUES):
            pair_indices = np.repeat(np.arange(chunk.stop - chunk.start), sizes[chunk])
            term_ids = flatten_lists(right.take(right_indices[chunk]))
            probe_keys = (left_indices[chunk].astype(np.int64) << 32)[
                pair_indices
            ] - term_ids
            first, last = np.searchsorted(
                left_keys, [probe_keys.min(), probe_keys.max()]
            )
            matched = np.flatnonzero(
                left_keys.take(
                    first + np.searchsorted(left_keys[first:last], probe_keys),
                    mode="clip",
                )
                == probe_keys
            )
            dot_products[chunk] = np.bincount(
                pair_indices[matched],
                self.squares.at(term_ids[matched]),
                chunk.stop - chunk.start,
            )
        return dot_products


def _group_by_key(
    keys: np.ndarray, values: np.ndarray, limit: int | None = None
) -> tuple[np.ndarray, pa.Array]:
    """Return the sorted distinct keys and each key's sorted values, optionally only the ``limit`` smallest."""
    order = np.argsort(keys)
    starts = _find_run_starts(keys[order])
    sizes = np.diff(starts, append=len(keys))
    groups, positions = expand_group_indices(sizes)
    values = (np.sort(groups << 32 | values[order]) & 0xFFFFFFFF).astype(np.int32)
    if limit is not None:
        values = values[positions < limit]
        sizes = np.minimum(sizes, limit)
    return keys[order[starts]], pa.ListArray.from_arrays(
        sizes_to_offsets(sizes), values
    )


def _top_k_indices(
    groups: np.ndarray, scores: np.ndarray, tie_breakers: pa.Array, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and zero-based ranks of the ``k`` highest positive scores in each group."""
    indices = np.flatnonzero(
        (scores.astype(np.float32) >= _top_k_thresholds(groups, scores, k))
        & (scores > 0)
    )
    sort_keys = pa.table(
        {
            "group": groups[indices],
            "loss": -scores[indices],
            "tie": tie_breakers.take(indices),
        }
    )
    indices = indices[
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        ).to_numpy()
    ]
    _, ranks = expand_group_indices(np.bincount(groups[indices]))
    return indices[ranks < k], ranks[ranks < k]


def _top_k_thresholds(groups: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return, for each row, the lowest of its group's top ``k`` scores as float32.

    Scores are non-negative, so their bit patterns sort in the same order and a single integer sort covers all groups.
    """
    sorted_keys = np.sort(
        groups.astype(np.int64) << 32 | scores.astype(np.float32).view(np.int32)
    )
    offsets = sizes_to_offsets(np.bincount(groups))
    return (
        sorted_keys[np.maximum(offsets[1:] - k, offsets[:-1])]
        .astype(np.int32)
        .view(np.float32)[groups]
    )


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer."""
    bits = values.view(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ bits >> np.uint64(shift)) * np.uint64(factor)
    return (bits ^ bits >> np.uint64(31)).view(np.int64)
