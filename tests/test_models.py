"""Test model accuracy on held-out rows and on synthetic catalogs with known ground truth."""

import os
import random
from collections import Counter, defaultdict
from contextlib import suppress
from itertools import permutations
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from reelmill.plans.catalog.cleaning import standardize_and_clean, standardize
from reelmill.plans.models import queries
from reelmill.plans.models.column_roles import infer_column_roles
from reelmill.plans.models.genres import fit_genre_model, impute_genres, predict_genres
from reelmill.plans.models.labels import (
    MergeRules,
    build_canonical_label_mapping,
    with_canonical_genres,
)
from reelmill.plans.models.ratings import (
    fit_rating_model,
    impute_ratings,
    predict_ratings,
)
from reelmill.plans.models.recommendations import (
    BLOCK_WORDS_SETTING,
    find_similar_movies,
)
from reelmill.plans.models.segments import segment_movies
from reelmill.sources.files import get_shared_folder
from reelmill.sources.tables import read_table
from tests import brute_force
from tests.conftest import get_test_data_dir
from tests.support import assert_same_rows, make_df, run_sql, settings, collect_tuples

RATING_ROLES_SQL = """-- uses: standard_rows
    SELECT row_id, CASE WHEN known IS NULL THEN 'impute' WHEN row_id % 5 = 0 THEN 'test' ELSE 'train' END, known
    FROM (SELECT row_id, nullif(rating, 'nan') AS known FROM standard_rows WHERE title IS NOT NULL)
"""


def overwrite_test_rows(df, column, value):
    return df.withColumn(
        column, when(col("row_id") % 5 == 0, value).otherwise(col(column))
    )


def test_rating_model_covers_all_titled_rows_and_beats_mean_baseline(spark, any_dir):
    rows = queries.rating_imputation_model(spark, any_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows], run_sql(any_dir, RATING_ROLES_SQL).fetchall()
    )
    assert all(0 <= row.predicted_rating <= 10 for row in rows)
    train_ratings = [row.rating for row in rows if row.row_role == "train"]
    if len(train_ratings) >= 5000:
        actual, predicted = np.array(
            [row[2:] for row in rows if row.row_role == "test"]
        ).T
        assert np.linalg.norm(actual - predicted) <= 0.75 * np.linalg.norm(
            actual - np.mean(train_ratings)
        )


def test_rating_model_has_no_test_label_leakage(spark, odd_dir):
    movies = standardize(read_table(spark, odd_dir, "movies_raw"), keep=["row_id"])
    baseline, perturbed = (
        impute_ratings(df)
        for df in (movies, overwrite_test_rows(movies, "rating", 0.0))
    )
    assert_same_rows(
        *(
            df.select("row_id", "predicted_rating").collect()
            for df in (baseline, perturbed)
        )
    )


def test_genre_model_covers_all_summaries_and_beats_majority_class_baseline(
    spark, any_dir
):
    movies = run_sql(
        any_dir,
        "-- uses: cleaned_rows\nSELECT row_id, tokens, summary FROM cleaned_rows",
    ).fetchall()
    labels = {
        row_id: set(tokens) - {"Unknown"}
        for row_id, tokens, summary in movies
        if (summary or "").split()
    }
    roles = {
        row_id: "impute" if not genres else "train" if row_id % 5 else "test"
        for row_id, genres in labels.items()
    }
    train_counts = Counter(
        label
        for row_id, genres in labels.items()
        if roles[row_id] == "train"
        for label in genres
    )

    rows = queries.genre_imputation_model(spark, any_dir).collect()
    assert_same_rows([row[:2] for row in rows], roles.items())
    assert all(row.predicted_genre in train_counts for row in rows)
    if train_counts.total() >= 3000:
        holdout = [
            (row.predicted_genre, labels[row.row_id])
            for row in rows
            if row.row_role == "test"
        ]
        top_label = max(train_counts, key=train_counts.get)
        assert sum(pred in genres for pred, genres in holdout) >= 3 * sum(
            top_label in genres for _, genres in holdout
        )


def test_genre_model_has_no_test_label_leakage(spark, small_data_dir):
    movies = standardize_and_clean(
        read_table(spark, small_data_dir, "movies_raw"), keep=["row_id", "summary"]
    )
    baseline, perturbed = (
        impute_genres(df)
        for df in (movies, overwrite_test_rows(movies, "genres", "leak"))
    )
    assert_same_rows(
        *(
            df.select("row_id", "predicted_genre").collect()
            for df in (baseline, perturbed)
        )
    )


def test_fitted_rating_model_scores_new_movies(spark):
    schema = "title string, rating double, genres string, year int, votes bigint"
    model = fit_rating_model(
        make_df(
            spark,
            schema,
            [("a", 9.0, "good", 2000, 5), ("b", 3.0, "bad", 2000, 5)] * 10,
        )
    )
    df = make_df(
        spark,
        schema,
        [("known", None, "good", 2000, 5), ("unseen", None, "other", -1, None)],
    ).drop("rating")
    assert sorted(collect_tuples(predict_ratings(model, df))) == [
        ("known", 8.0),
        ("unseen", 6.0),
    ]


def test_fitted_genre_model_scores_new_summaries(spark):
    train_rows = [(["Drama"], ["the"])] * 200 + [(["War"], ["the", "trench"])] * 30
    model = fit_genre_model(
        make_df(spark, "labels array<string>, words array<string>", train_rows)
    )
    df = make_df(
        spark,
        "row_id bigint, words array<string>",
        [(1, ["a", "trench"]), (2, ["unseen"]), (3, [])],
    )
    assert sorted(collect_tuples(predict_genres(model, df))) == [
        (1, "War"),
        (2, "Drama"),
        (3, "Drama"),
    ]


def test_models_handle_empty_training_set(spark):
    raw = make_df(
        spark,
        "row_id bigint, title string, score string, genres string, summary string",
        [(5, *"a7bc")],
    )
    assert collect_tuples(impute_ratings(standardize(raw, keep=["row_id"]))) == [
        (5, "test", 7.0, 5.0)
    ]
    assert collect_tuples(
        impute_genres(standardize_and_clean(raw, keep=["row_id", "summary"]))
    ) == [(5, "test", None)]


def test_segmentation_converges_to_compact_clusters(spark, any_dir):
    sql = """-- uses: cleaned_rows
        SELECT row_id, (rating, year, ln(votes + 1e0)) FROM cleaned_rows WHERE year >= 1900 AND votes IS NOT NULL
    """
    points = dict(run_sql(any_dir, sql).fetchall())
    rows = queries.movie_segments(spark, any_dir).collect()
    assert sorted(row.row_id for row in rows) == sorted(points)
    assert len({(points[row_id], segment) for row_id, segment in rows}) == len(
        set(points.values())
    )
    if len(rows) >= 500:
        features, labels = np.array([points[row.row_id] for row in rows]), np.array(
            [row.segment for row in rows]
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        assert set(labels) == set(range(8))
        centroids = np.array(
            [features[labels == segment].mean(axis=0) for segment in range(8)]
        )
        assert (
            np.mean(
                np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1)
                == labels
            )
            >= 0.97
        )
        assert np.sum((features - centroids[labels]) ** 2) <= 0.35 * np.sum(features**2)


@pytest.mark.parametrize(
    ("ratings", "segments"), [([0.1] * 9, 1), ([0.1, 0.1, 9.0], 2)]
)
def test_segmentation_handles_constant_features_and_few_points(
    spark, ratings, segments
):
    rows = [(row_id, rating, 2000, 7) for row_id, rating in enumerate(ratings)]
    movies = make_df(
        spark, "row_id bigint, rating double, year int, votes bigint", rows
    )
    assert len({row.segment for row in segment_movies(movies).collect()}) == segments


def test_segmentation_handles_squared_rating_overflow(spark):
    rows = [(1, 7.0, 1950, 7), (2, 1e200, 2000, 7), (3, 5.0, 2020, 900)]
    assert (
        segment_movies(
            make_df(spark, "row_id bigint, rating double, year int, votes bigint", rows)
        ).count()
        == 3
    )


def test_label_mapping_merges_spelling_variants_and_synonyms_but_not_tags(
    spark, as_if_large
):
    rng = random.Random(1)

    def make_summary(topic):
        return " ".join(
            f"{rng.choice([topic, 'common'])}{rng.randrange(20)}" for _ in range(12)
        )

    catalog = {
        "喜剧": ("fun", 150),
        "Comedy": ("fun", 40),
        "comedy\u3000": ("fun", 1),
        "Sci-Fi": ("space", 150),
    }
    catalog |= {
        "scifi": ("space", 1),
        "Sci-Fi/3D": ("space", 40),
        "War": ("war", 150),
        "Sport": ("goal", 150),
    }
    catalog |= {
        "喜剧/Comedy": ("fun", 1),
        "?": ("war", 1),
        "!": ("war", 1),
        "Unknown": ("war", 40),
    }
    rows = [
        (genres, make_summary(topic))
        for genres, (topic, count) in catalog.items()
        for _ in range(count)
    ]
    rows += [("recrawled", make_summary("war"))] * 300
    movies = make_df(
        spark,
        "row_id int, genres string, summary string",
        [(i, *row) for i, row in enumerate(rows)],
    )

    label_mapping = build_canonical_label_mapping(movies)
    assert {
        row.genre: (row.canonical_genre, row.evidence)
        for row in label_mapping.collect()
    } == {
        **{
            genre: (genre, "canonical")
            for genre in ["喜剧", "Sci-Fi", "3D", "War", "Sport", "?", "!", "recrawled"]
        },
        **dict.fromkeys(["Comedy", "comedy\u3000"], ("喜剧", "summaries")),
        "scifi": ("Sci-Fi", "spelling"),
    }
    assert (
        build_canonical_label_mapping(movies, MergeRules(min_summaries=50))
        .where("evidence = 'summaries'")
        .isEmpty()
    )
    counts = Counter(
        row.genres for row in with_canonical_genres(movies, label_mapping).collect()
    )
    assert (counts["喜剧"], counts["3D/Sci-Fi"], counts["Unknown"], counts.total()) == (
        192,
        40,
        40,
        len(rows),
    )


def test_label_mapping_merges_translations_but_not_distinct_genres(spark, data_dir):
    canonical = {
        row.genre: row.canonical_genre
        for row in queries.genre_label_unification(spark, data_dir).collect()
    }
    english = ["Drama", "Comedy", "comedy", "Thriller", "Horror", "Music", "Musical"]
    assert [canonical[genre] for genre in english] == [
        "剧情",
        "喜剧",
        "喜剧",
        "惊悚",
        "恐怖",
        "音乐",
        "歌舞",
    ]
    assert all(
        canonical[genre] == genre.strip()
        for genre in canonical
        if not genre.strip().isascii()
    )

    token_rows = run_sql(
        data_dir, "-- uses: cleaned_rows\nSELECT tokens FROM cleaned_rows"
    ).fetchall()
    counts = Counter(
        genre
        for (tokens,) in token_rows
        for genre in {canonical.get(token, token) for token in tokens}
    )
    assert {
        row.genre: row.movie_count
        for row in queries.unified_genre_summary(spark, data_dir).collect()
    } == counts


def test_role_inference_maps_unrecognized_headers_and_skips_unrelated_columns(
    spark, data_dir
):
    rows = queries.column_role_inference(spark, data_dir).collect()
    assert (
        np.mean(
            [
                row.predicted_role == row.header_role
                for row in rows
                if row.row_role == "test"
            ]
        )
        >= 0.97
    )
    proposals = {(row.column_name, row.predicted_role) for row in rows if row.proposed}
    assert {
        ("label", "title"),
        ("stars", "rating"),
        ("critic.score", "rating"),
        ("num", "votes"),
    } <= proposals
    assert not {name for name, _ in proposals} & {
        "minutes",
        "video_format",
        "tags",
        "plot, short",
        "user.score",
    }


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_role_inference_avoids_false_positives_with_limited_data(spark, scale):
    rows = queries.column_role_inference(spark, get_test_data_dir(scale)).collect()
    proposals = {(row.column_name, row.predicted_role) for row in rows if row.proposed}
    assert {("label", "title"), ("stars", "rating")} <= proposals
    assert not {name for name, _ in proposals} & {
        "minutes",
        "user.score",
        "Release Date",
    }


def test_role_inference_splits_by_layout_and_abstains_on_a_single_value(
    spark, data_dir
):
    one_row_file = make_df(
        spark,
        "file_id bigint, path string, content string",
        [(-1, "a.csv", "p,q\nNight Train,7.5")],
    )
    rows = infer_column_roles(
        read_table(spark, data_dir, "catalog_files").unionByName(one_row_file)
    ).collect()
    assert [
        (row.predicted_role, row.proposed) for row in rows if row.file_id == -1
    ] == [("unsure", False)] * 2
    files = run_sql(
        data_dir, "SELECT file_id, path, content FROM catalog_files"
    ).fetchall()
    layouts = {
        file_id: repr(brute_force.parse_file(path, content)[:2])
        for file_id, path, content in files
    }
    train, test = (
        {layouts[row.file_id] for row in rows if row.row_role == role}
        for role in ("train", "test")
    )
    assert train and test and train.isdisjoint(test)


def test_no_role_is_proposed_without_recognized_headers(spark):
    files = make_df(
        spark,
        "file_id bigint, path string, content string",
        [(1, "a.csv", "p,q\nNight Train,7.5")],
    )
    assert (
        collect_tuples(infer_column_roles(files).select("predicted_role", "proposed"))
        == [("other", False)] * 2
    )


def test_recommendations_have_exact_scores_and_approximate_brute_force_top_k(
    spark, any_dir
):
    sql = """-- uses: cleaned_rows
        SELECT movie_id, summary FROM cleaned_rows WHERE trim(movie_id, ' ') != ''
        QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY crawled_at DESC NULLS LAST, row_id DESC) = 1
    """
    summaries = {
        key: set(text.split())
        for key, text in run_sql(any_dir, sql).fetchall()
        if (text or "").split()
    }
    index_by_id = {key: i for i, key in enumerate(summaries)}
    recommended = defaultdict(list)
    near_optimal = []
    for row in sorted(queries.movie_recommendations(spark, any_dir).collect()):
        recommended[row.movie_id].append(row)
    for movie_id, cosines in zip(
        summaries, brute_force.pairwise_cosine_similarities([*summaries.values()])
    ):
        rows = recommended[movie_id]
        scores = [row.similarity for row in rows]
        assert [row.recommendation_rank for row in rows] == [1, 2, 3, 4, 5][
            : len({row.recommended_id for row in rows})
        ]
        assert scores == pytest.approx(
            [cosines[index_by_id[row.recommended_id]] for row in rows]
        )
        assert scores == sorted(scores, reverse=True) and min(scores, default=1) > 0
        if cosines.any():
            near_optimal.append(sum(scores) >= 0.8 * np.sort(cosines)[-5:].sum())
    assert sum(near_optimal) >= 0.97 * len(near_optimal)


def test_recommendations_match_long_summaries_among_many_short_ones(spark):
    rng = random.Random(1)
    vocabulary = [f"word{i}" for i in range(300)]
    summaries = [
        " ".join(rng.sample(vocabulary, size)) for size in [200] * 6 + [2] * 2000
    ]
    df = find_similar_movies(
        make_df(spark, "movie_id int, summary string", list(enumerate(summaries))),
        rare_words=1,
    )
    pairs = collect_tuples(
        df.where("movie_id < 6").select("movie_id", "recommended_id")
    )
    assert sorted(pairs) == [*permutations(range(6), 2)]


def test_recommendations_handle_many_duplicates_and_long_summaries(spark):
    long_summary = " ".join(f"word{i}" for i in range(20_000))
    summaries = ["the same old story"] * 3000 + [
        "the",
        "same",
        "old story",
        long_summary,
        f"{long_summary} more",
    ]
    rows = find_similar_movies(
        make_df(spark, "movie_id int, summary string", list(enumerate(summaries)))
    ).collect()
    assert [row.similarity for row in rows if row.movie_id < 3000] == pytest.approx(
        [1.0] * 15_000
    )
    assert sorted(row[:3] for row in rows if row.movie_id > 3002) == [
        (3003, 1, 3004),
        (3004, 1, 3003),
    ]


def random_summaries(count):
    rng = random.Random(1)
    vocabulary = [f"word{i}" for i in range(500)]
    return [
        (movie_id, " ".join(rng.sample(vocabulary, rng.choice([3, 8, 12, 40]))))
        for movie_id in range(count)
    ]


def checkpoint_file_sizes(spark):
    """Return the size of each checkpoint file, skipping any that Spark cleans up during the listing."""
    sizes = {}
    for folder, _, names in os.walk(urlparse(get_shared_folder(spark)).path):
        for name in names:
            with suppress(FileNotFoundError):
                sizes[folder, name] = os.path.getsize(os.path.join(folder, name))
    return sizes


def test_recommendation_checkpoint_size_is_bounded(spark):
    summaries = random_summaries(5000)
    existing_files = checkpoint_file_sizes(spark)
    assert (
        find_similar_movies(
            make_df(spark, "movie_id int, summary string", summaries)
        ).count()
        == 25_000
    )
    checkpoint_bytes = sum(
        size
        for file, size in checkpoint_file_sizes(spark).items()
        if file not in existing_files
    )
    assert 0 < checkpoint_bytes < 3 * sum(len(summary) for _, summary in summaries)


def test_single_pass_and_multi_pass_recommendations_match(spark):
    movies = make_df(
        spark,
        "movie_id int, summary string",
        [*random_summaries(400), (None, "word1"), (-1, None)],
    )
    single_pass_rows = find_similar_movies(movies).collect()
    with settings(spark, {BLOCK_WORDS_SETTING: "450"}):
        assert_same_rows(find_similar_movies(movies).collect(), single_pass_rows)
    assert len(single_pass_rows) == 5 * 401


@pytest.mark.parametrize(
    "query", [queries.unified_genre_summary, queries.column_role_inference]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
