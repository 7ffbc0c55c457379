"""Canonicalize synonymous genre labels, such as 'Comedy', 'comedy' and '喜剧'."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    min_by,
    nullif,
    regexp_replace,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from reelmill.functions.genres import genre_tokens, known_genres
from reelmill.operators.lookup import LookupTable
from reelmill.operators.ranking import get_latest_per_key
from reelmill.operators.staging import checkpointed
from reelmill.plans.catalog.cleaning import explode_genres
from reelmill.plans.catalog.reports import summarize_histogram
from reelmill.plans.models.word_evidence import (
    count_words_and_labels,
    is_marker_word,
    tokenize_summary,
)


@dataclass(frozen=True)
class MergeRules:
    """Thresholds for merging a source label into a target label based on plot summaries."""

    min_similarity: float = 0.5
    """Minimum rate at which the source uses the target's marker words, relative to the target's own rate."""
    min_summaries: int = 10
    """Minimum number of distinct summaries for the source label."""
    min_markers: int = 10
    """Minimum number of marker words for the target label."""
    min_deviations: float = 6.0
    """Minimum number of standard deviations by which the source's use of those words exceeds the expected count."""


def build_canonical_label_mapping(
    movies: DataFrame, rules: MergeRules = MergeRules()
) -> DataFrame:
    """Map each genre label to its most common synonym, given cleaned movies with a ``summary`` column.

    Labels that differ only in case, whitespace or punctuation normalize to the same ``label``. A label is also
    merged into a more frequent one if its summaries use that label's marker words enough to satisfy ``rules``. No
    dictionary is involved, so this finds translations and misspellings.

    Returns ``genre``, ``canonical_genre``, ``movie_count``, ``evidence`` ('canonical', 'spelling' or
    'summaries') and ``similarity``, which is set only for 'summaries'.
    """
    return _resolve_canonical_labels(movies, movies.groupBy("genres").count(), rules)


def summarize_canonical_genres(
    movies: DataFrame, rules: MergeRules = MergeRules()
) -> DataFrame:
    """Summarize the genres from ``build_canonical_label_mapping``, highest average rating first.

    Each movie counts once per genre. The input is scanned twice: for summaries, and for rating counts per genre list.
    """
    rating_counts = checkpointed(movies.groupBy("genres", "rating").count())
    histogram = explode_genres(
        with_canonical_genres(
            rating_counts, _resolve_canonical_labels(movies, rating_counts, rules)
        )
    )
    return summarize_histogram(histogram).orderBy(
        desc("avg_rating"), desc("movie_count"), "genre"
    )


def with_canonical_genres(movies: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Replace each movie's genres with their deduplicated canonical labels.

    Each distinct genre list is rewritten once and then joined back to the movies.
    """
    tokens = (
        movies.select("genres")
        .distinct()
        .withColumn("genre", explode(genre_tokens(col("genres"))))
    )
    canonical_lists = (
        LookupTable(label_mapping.select("genre", "canonical_genre"), ["genre"])
        .join_onto(tokens, "left")
        .groupBy("genres")
        .agg(
            array_join(
                sort_array(collect_set(coalesce("canonical_genre", "genre"))), "/"
            ).alias("unified")
        )
    )
    return (
        LookupTable(canonical_lists, ["genres"])
        .join_onto(movies)
        .withColumn("genres", col("unified"))
        .select(movies.columns)
    )


def _resolve_canonical_labels(
    movies: DataFrame, genre_list_counts: DataFrame, rules: MergeRules
) -> DataFrame:
    variants = (
        genre_list_counts.withColumn("genre", explode(known_genres(col("genres"))))
        .groupBy("genre")
        .agg(F.sum("count").alias("movie_count"))
        .withColumn("label", _normalize_label(col("genre")))
    )
    # Deduplicate so that a repeatedly crawled movie counts as a single observation.
    documents = checkpointed(
        movies.select(
            array_distinct(
                transform(known_genres(col("genres")), _normalize_label)
            ).alias("labels"),
            "summary",
        )
        .where(col("summary").isNotNull())
        .distinct()
        .select("labels", tokenize_summary(col("summary")).alias("words"))
    )
    synonyms = _find_synonyms(documents, rules)

    genre_topics = checkpointed(
        variants.join(synonyms, "label", "left").withColumn(
            "topic", coalesce("topic", "label")
        )
    )
    canonical_names = genre_topics.groupBy("topic").agg(
        min_by(
            "genre", struct(isnotnull("similarity"), -col("movie_count"), "genre")
        ).alias("canonical_genre")
    )
    evidence = (
        when(col("genre") == col("canonical_genre"), "canonical")
        .when(isnull("similarity"), "spelling")
        .otherwise("summaries")
    )
    return genre_topics.join(canonical_names, "topic").select(
        "genre",
        "canonical_genre",
        "movie_count",
        evidence.alias("evidence"),
        "similarity",
    )


def _normalize_label(genre: Column) -> Column:
    """Lowercase a label and remove whitespace and punctuation, keeping the original if the result is empty."""
    return coalesce(
        nullif(regexp_replace(lower(genre), r"[\p{Z}\p{P}\p{C}]", ""), lit("")), genre
    )


def _find_synonyms(documents: DataFrame, rules: MergeRules) -> DataFrame:
    """Return each ``label`` that is a synonym of a ``topic``, with their ``similarity``."""
    label = col("label")
    topic = col("topic")
    excess = col("excess")
    top_topics = checkpointed(
        get_latest_per_key(
            _compute_topic_usage(documents, rules), ["label"], ["excess", "topic"]
        )
    )
    # Only a label that is its own top topic can be a merge target, which prevents chained merges.
    merge_targets = top_topics.where(label == topic).selectExpr(
        "topic", "excess / credit AS own_rate"
    )
    similarity = F.round(
        least(try_divide(excess / col("credit"), "own_rate"), lit(1.0)), 3
    )
    candidates = (
        top_topics.where(
            (label != topic)
            & (excess >= rules.min_deviations * sqrt(col("expected") + 1))
        )
        .join(merge_targets, "topic")
        .select(label, topic, similarity.alias("similarity"))
        .where(col("similarity") >= rules.min_similarity)
    )
    # A label that usually co-occurs with the topic shares its words for that reason, so it is a tag, not a synonym.
    return (
        LookupTable(candidates, ["label"])
        .join_onto(
            documents.groupBy("labels").count().withColumn("label", explode("labels"))
        )
        .groupBy(label, topic, "similarity")
        .agg(
            F.sum(
                when(array_contains("labels", topic), -1).otherwise(1) * col("count")
            ).alias("balance")
        )
        .where(col("balance") > 0)
        .drop("balance")
    )


def _compute_topic_usage(documents: DataFrame, rules: MergeRules) -> DataFrame:
    """Compute the ``excess`` of observed over ``expected`` marker word counts per ``label`` and ``topic``.

    To avoid pairwise label comparisons, each marker word is assigned to one topic: the most frequent label
    whose usage rate is at least half the highest lower confidence bound on any label's rate.
    """
    observed = col("observed")
    label_size = col("label_size")
    pairs = checkpointed(
        count_words_and_labels(documents).pairs.where(label_size >= rules.min_summaries)
    )
    max_lower_bound = F.max((observed - 2 * sqrt(observed)) / col("credit")).over(
        Window.partitionBy("word")
    )
    word_topics = LookupTable(
        pairs.where(is_marker_word())
        .withColumn("surest_rate", max_lower_bound)
        .where(2 * observed / col("credit") >= col("surest_rate"))
        .groupBy("word")
        .agg(
            min_by("label", struct(-label_size, "label")).alias("topic"),
            F.max("word_share").alias("chance"),
        ),
        ["word"],
    )
    topic_stats = word_topics.table.groupBy("topic").agg(
        F.sum("chance").alias("chance"), count("*").alias("markers")
    )
    return (
        word_topics.join_onto(pairs)
        .groupBy("label", "label_size", "credit", "topic")
        .agg(F.sum(observed).alias("observed"))
        .join(topic_stats.where(col("markers") >= rules.min_markers), "topic")
        .withColumn("expected", label_size * col("chance"))
        .select(
            "label",
            "topic",
            "credit",
            "expected",
            (observed - col("expected")).alias("excess"),
        )
    )
