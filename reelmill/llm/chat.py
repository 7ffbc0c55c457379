"""Render each conversation once per participant, with that participant as the assistant the model is trained on.

A turn is formatted as ``<|im_start|>HEADER``, a newline, its text, ``<|im_end|>`` and a newline. The header is
``assistant`` for the selected participant, ``user name=SPEAKER`` for all others, and ``system`` for instructions.
Implemented entirely with Spark SQL expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    floor,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from reelmill.operators.lookup import LookupTable

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"


def render_perspectives(turns: DataFrame, *, part_turns: int = 512) -> DataFrame:
    """Render rows of ``conv_id``, integer ``turn``, ``role`` and ``text`` as one transcript per participant.

    Every ``role`` except ``system`` is a participant. Returns ``conv_id``, the participant as ``perspective``, the
    rendered ``text``, a ``turn_mask`` that is true for the participant's turns, and ``loss_spans``: the ``start`` and
    exclusive ``end`` offsets, in code points, covering the text and end token of each of those turns.

    To bound row size, a conversation spanning more than ``part_turns`` turn numbers is split into multiple rows.
    Concatenating their texts in ``part`` order gives the full transcript. Skewed ranges, where many turns share a
    few turn numbers, are split further by hash.

    Rows are deduplicated on all four columns. Distinct rows with the same turn number are ordered by a hash of
    role and text, and null turn numbers sort last. Null text is treated as empty, a null or blank role becomes the
    speaker ``unknown``, and rows with a null ``conv_id`` form one conversation. A conversation with no participants
    produces no rows. ``<|`` in a text or name is escaped as ``< |`` so that a speaker cannot inject a turn.
    """
    speaker = coalesce(
        nullif(trim(regexp_replace("role", r"\s+", " ")), lit("")), lit(UNKNOWN_SPEAKER)
    )
    turn_number = coalesce(col("turn").cast("bigint"), lit(2**63 - 1))
    turns = turns.select(
        struct("conv_id").alias("conversation"),
        call_function("div", turn_number, lit(part_turns)).alias("range"),
        turn_number.alias("turn"),
        speaker.alias("speaker"),
        coalesce("text", lit("")).alias("text"),
    )
    participants = turns.where(col("speaker") != SYSTEM).select(
        "conversation", col("speaker").alias("perspective")
    )
    parts = _split_conversations(turns, part_turns)
    joined = LookupTable(participants.distinct(), ["conversation"]).join_onto(
        parts, keys_from=turns
    )

    rendered = joined.withColumn(
        "turns",
        transform("turns", lambda turn: _render_message(turn, col("perspective"))),
    )
    return rendered.select(
        "conversation.conv_id",
        "perspective",
        "part",
        array_join(
            transform("turns", lambda turn: concat(turn.head, turn.body, lit("\n"))), ""
        ).alias("text"),
        col("turns.is_own").alias("turn_mask"),
        _loss_spans(col("turns")).alias("loss_spans"),
    )


def _split_conversations(turns: DataFrame, part_turns: int) -> DataFrame:
    """Return one row per ``conversation`` and ``part`` with its sorted, deduplicated ``turns``."""
    range_counts = turns.groupBy("conversation", "range").count()
    skewed_ranges = LookupTable(
        range_counts.where(col("count") > 2 * part_turns), ["conversation", "range"]
    )
    tiebreaker = shiftrightunsigned(xxhash64("speaker", "text"), 11) / (1 << 53)
    part_key = struct(
        "range",
        when(col("count").isNotNull(), col("turn")).otherwise(0).alias("turn"),
        coalesce(floor(tiebreaker * ceil(col("count") / part_turns)), lit(0)).alias(
            "slice"
        ),
    )
    turn = struct("turn", tiebreaker.alias("tie"), "speaker", "text")
    grouped = skewed_ranges.join_onto(turns, "left").groupBy(
        "conversation", part_key.alias("part")
    )
    return grouped.agg(sort_array(collect_set(turn)).alias("turns"))


def _render_message(turn: Column, perspective: Column) -> Column:
    is_assistant = turn.speaker == perspective
    user_header = concat(lit("user name="), _escape_special_tokens(turn.speaker))
    header = (
        when(is_assistant, "assistant")
        .when(turn.speaker == SYSTEM, SYSTEM)
        .otherwise(user_header)
    )
    return struct(
        concat(lit(TURN_START), header, lit("\n")).alias("head"),
        concat(_escape_special_tokens(turn.text), lit(TURN_END)).alias("body"),
        is_assistant.alias("is_own"),
    )


def _loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.position + length(message.head)
        end = start + length(message.body)
        with_span = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message.is_own, with_span).otherwise(acc.spans)
        return struct((end + 1).alias("position"), spans.alias("spans"))

    initial = expr(
        "named_struct('position', 0, 'spans', cast(array() AS array<struct<start: int, end: int>>))"
    )
    return aggregate(messages, initial, accumulate_spans).spans


def _escape_special_tokens(text: Column) -> Column:
    return replace(text, lit("<|"), lit("< |"))
