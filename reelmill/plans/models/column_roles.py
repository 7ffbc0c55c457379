"""Infer the role of a delivered column from its values when its name is uninformative.

Files with the same format and column names share a layout, usually from one supplier, and a column is classified
using its values across all files of that layout. The score is a Bayes factor: the likelihood of the value shapes
given a standard field, relative to their likelihood given any other content. Small samples give odds close to 1, so
the classifier abstains on weak evidence instead of lowering its threshold.
"""

import logging
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_max,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from reelmill.functions.numbers import log_gamma
from reelmill.operators.lookup import LookupTable
from reelmill.operators.staging import checkpointed
from reelmill.plans.catalog.mapping import FIELDS, MOVIES, ColumnMapping
from reelmill.plans.deliveries.inspection import split_and_match_columns
from reelmill.plans.models.holdout import has_role, row_role
from reelmill.reporting import log_rows
from reelmill.sources.delivered import parse_records

log = logging.getLogger(__name__)

OTHER, UNSURE = "other", "unsure"

# Applied in order, these rules convert a value to its shape: '1994-09-10' to 'Y-9-9', 'Road Movie' to 'Aa Aa'.
# Standalone numbers and Chinese words keep their length, which distinguishes ids from votes and genres from titles.
_SHAPE_RULES = [
    (r"\p{Lu}+", "A"),
    (r"[\p{Ll}\p{M}]+", "a"),
    (r"\p{Lo}", "H"),
    (r"(?<![0-9])(19|20)[0-9]{2}(?![0-9])", "Y"),
    (r"(?<=[^0-9])[0-9]+|[0-9]", "9"),
]
# Dirichlet concentrations. A field's columns closely follow its shape distribution; other columns may follow any.
_NEARLY_THE_SAME, _ANY_MIX = 50.0, 2.0
# Probability of any specific shape, given that the shape was not seen in training.
_UNSEEN_SHAPE_SMOOTHING = 1e-4
_COLUMN_KEYS = ["layout", "column_name"]
_HEADER_METADATA_COLUMNS = ["row_role", "header_role", "unnamed_fields"]


def infer_column_roles(
    files: DataFrame, mapping: ColumnMapping = MOVIES, min_odds: float = 100.0
) -> DataFrame:
    """Predict the standard field of each column in the delivered files from its values alone.

    ``header_role`` is the field that the column name matches exactly, or 'other' if all six fields match other
    columns. Columns that match a field provide its training data, except that a fifth of the layouts are held
    out entirely. Every non-empty column gets a ``nearest_field`` and the ``log_odds`` of that field against
    'other'. ``predicted_role`` is whichever of the two exceeds the threshold, or 'unsure' if neither does. The
    threshold is the highest odds that any training column has for an incorrect field, and at least ``min_odds``.
    ``proposed`` flags the best unmatched column for each field missing from a file's header.
    """
    shape_counts = checkpointed(_count_shapes(files, mapping))
    layout_counts = shape_counts.groupBy(
        *_COLUMN_KEYS, *_HEADER_METADATA_COLUMNS, "shape"
    ).agg(F.sum("count").alias("count"))
    scores = checkpointed(_compute_field_log_odds(layout_counts))
    wrong_field_scores = (
        scores.where(has_role("train"))
        .select("header_role", inline("odds"))
        .where("field != header_role")
    )
    threshold = wrong_field_scores.agg(
        greatest(F.max("log_odds"), lit(math.log(min_odds)))
    ).first()[0]

    best = array_max("odds")
    role = (
        when(best["log_odds"] > threshold, best["field"])
        .when(best["log_odds"] >= -threshold, UNSURE)
        .otherwise(OTHER)
    )
    prediction_columns = {
        "nearest_field": best["field"],
        "log_odds": best["log_odds"],
        "predicted_role": role,
    }
    predictions = scores.withColumns(prediction_columns)
    log_rows(
        log,
        "Column roles in held-out layouts",
        _evaluate_predictions(predictions.where(has_role("test"))),
    )

    rank_window = Window.partitionBy(
        "file_id", "predicted_role", "header_role"
    ).orderBy(desc("log_odds"), "column_name")
    is_candidate = isnull("header_role") & array_contains(
        "unnamed_fields", col("predicted_role")
    )
    return (
        LookupTable(predictions.drop("odds"), _COLUMN_KEYS)
        .join_onto(shape_counts.select("file_id", *_COLUMN_KEYS).distinct())
        .withColumn("proposed", is_candidate & (row_number().over(rank_window) == 1))
        .select(
            "file_id",
            "column_name",
            "row_role",
            "header_role",
            *prediction_columns,
            "proposed"
        )
    )


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    is_correct = col("predicted_role") == col("header_role")
    is_unsure = col("predicted_role") == UNSURE
    outcomes = {
        "right": is_correct,
        "unsure": is_unsure,
        "wrong": ~is_correct & ~is_unsure,
    }
    return predictions.agg(
        *[count_if(condition).alias(name) for name, condition in outcomes.items()]
    )


def _shape_hash(value: Column) -> Column:
    for pattern, symbol in _SHAPE_RULES:
        value = regexp_replace(value, pattern, symbol)
    return xxhash64(value)


def _count_shapes(files: DataFrame, mapping: ColumnMapping) -> DataFrame:
    """Return the ``count`` of each ``shape`` per file and column, along with the file's header metadata."""
    matches = col("matches")
    column_name = col("column_name")
    has_exact_match = {
        field: matches[field]["match_kind"] == "exact" for field in FIELDS
    }
    header_metadata = {
        "layout": xxhash64("file_format", "column_names"),
        "unnamed_fields": array_compact(
            array(*[when(~has_exact_match[field], field) for field in FIELDS])
        ),
    }
    roles = [
        when(
            has_exact_match[field] & (matches[field]["source_column"] == column_name),
            field,
        )
        for field in FIELDS
    ]
    header_role = coalesce(*roles, when(size("unnamed_fields") == 0, OTHER))
    return (
        parse_records(
            split_and_match_columns(files, mapping).withColumns(header_metadata)
        )
        .select(
            "*", inline(arrays_zip("names", "values")).alias("column_name", "value")
        )
        .where(col("value").isNotNull())
        .withColumns({"header_role": header_role, "shape": _shape_hash(col("value"))})
        .groupBy("file_id", *_COLUMN_KEYS, "header_role", "unnamed_fields", "shape")
        .count()
        .select("*", row_role(isnotnull("header_role"), col("layout")))
    )


def _compute_field_log_odds(shape_counts: DataFrame) -> DataFrame:
    """Return an ``odds`` array per layout and column, holding the ``log_odds`` of each ``field`` seen in training."""
    train_counts = (
        shape_counts.where(has_role("train"))
        .groupBy("shape")
        .pivot("header_role", list(FIELDS))
        .sum("count")
    )
    train_counts = LookupTable(train_counts, ["shape"])
    totals = train_counts.table.agg(
        *[array(F.sum(field), count(field)).alias(field) for field in FIELDS]
    ).first()
    # Witten-Bell smoothing (1991): a field with many distinct shapes is more likely to produce an unseen one.
    shape_probs = {
        field: (coalesce(field, lit(0)) + num_shapes * _UNSEEN_SHAPE_SMOOTHING)
        / (num_values + num_shapes)
        for field, (num_values, num_shapes) in totals.asDict().items()
        if num_shapes
    }
    background_prob = (
        sum(shape_probs.values(), lit(0)) / len(FIELDS) + _UNSEEN_SHAPE_SMOOTHING
    ) / 2
    other_log_likelihood = greatest(
        _log_likelihood(background_prob, _NEARLY_THE_SAME),
        _log_likelihood(background_prob, _ANY_MIX),
    )
    log_odds = [
        struct(
            F.round(
                _log_likelihood(shape_prob, _NEARLY_THE_SAME) - other_log_likelihood, 3
            ),
            lit(field),
        )
        for field, shape_prob in shape_probs.items()
    ]
    log_odds = array(*log_odds).cast("array<struct<log_odds: double, field: string>>")
    return (
        train_counts.join_onto(shape_counts, "left")
        .groupBy(*_COLUMN_KEYS, *_HEADER_METADATA_COLUMNS)
        .agg(log_odds.alias("odds"))
    )


def _log_likelihood(shape_prob: Column, concentration: float) -> Column:
    """Return the log-likelihood of a column's shapes under a Dirichlet prior with mean ``shape_prob``."""
    shape_term = log_gamma(concentration * shape_prob + col("count")) - log_gamma(
        concentration * shape_prob
    )
    return (
        F.sum(shape_term)
        - log_gamma(concentration + F.sum("count"))
        + math.lgamma(concentration)
    )
