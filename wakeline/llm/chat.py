"""Chat formatting by perspective rotation, using only built-in Spark SQL functions.

A multi-party conversation produces one training example per participant: that speaker is the assistant,
everyone else is a named user, and only the assistant's messages contribute to the loss.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wakeline.operators.distribution import broadcast_if_small
from wakeline.operators.ordering import number_rows
from wakeline.scratch import materialize

# ChatML message delimiters.
START, END = "<|im_start|>", "<|im_end|>"

SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"
TURNS_PER_PART = 1024


def rotate_perspectives(
    turns: DataFrame, speaker: str = "role", turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render each conversation as ChatML once per participant.

    Expects ``conv_id, turn, text`` and the column named by ``speaker``. Returns
    ``conv_id, part, perspective, n_turns, text, loss_spans, n_loss_chars``. ``loss_spans`` are the
    zero-based, half-open character ranges of the assistant's messages, including their end delimiters.

    - ``system`` keeps its role and is not a participant, so system-only conversations produce no rows.
    - Turns are deduplicated and ordered by ``turn`` (nulls first), then by speaker and text.
    - Null or blank speakers become ``unknown`` and null text becomes empty. Rows with a null ``conv_id``
      are dropped.
    - To prevent message injection, pipes are stripped from delimiters in the text, and whitespace and
      delimiter characters in speaker names are replaced with ``_``.
    - Conversations longer than ``turns_per_part`` are split into parts, each rendered for its own
      speakers. No turns are lost, and no task holds more than one part at a time.
    - Other columns are ignored. Empty input produces an empty result.
    """
    speaker_name = when(
        col(speaker).rlike(r"\S"), col(speaker).cast("string")
    ).otherwise(UNKNOWN_SPEAKER)
    sanitized = regexp_replace(
        coalesce("text", lit("")), r"<\|(im_start|im_end)\|>", "<$1>"
    )
    turns = turns.select(
        "conv_id", "turn", speaker_name.alias("speaker"), sanitized.alias("text")
    ).dropna(subset="conv_id")

    sorted_turns = sort_array(collect_set(struct("turn", "speaker", "text")))
    parts = (
        _with_parts(turns, turns_per_part)
        .groupBy("conv_id", "part")
        .agg(sorted_turns.alias("turns"))
    )
    exploded = parts.withColumn(
        "perspective", explode(array_except("turns.speaker", array(lit(SYSTEM_ROLE))))
    )
    lines = transform(
        "messages",
        lambda message: concat(message["header"], message["body"], lit("\n")),
    )
    rendered = exploded.withColumn(
        "messages", transform("turns", _render_message)
    ).select(
        "conv_id",
        "part",
        "perspective",
        size("messages").alias("n_turns"),
        array_join(lines, "").alias("text"),
        _loss_spans(col("messages")).alias("loss_spans"),
    )
    loss_chars = aggregate(
        "loss_spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return rendered.withColumn("n_loss_chars", loss_chars)


def _with_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a ``part`` column. Only conversations longer than ``turns_per_part`` need the distributed sort."""
    oversized = materialize(
        turns.groupBy("conv_id")
        .count()
        .filter(col("count") > turns_per_part)
        .select("conv_id")
    )
    first_part = lit(0).cast("long")
    if oversized.isEmpty():
        return turns.withColumn("part", first_part)
    oversized = broadcast_if_small(oversized)
    distinct_turns = turns.join(oversized, "conv_id", "left_semi").distinct()
    numbered = number_rows(
        distinct_turns, "place", ["turn", "speaker", "text"], group=["conv_id"]
    )
    split_turns = numbered.withColumn(
        "part", floor((col("place") - 1) / turns_per_part)
    ).drop("place")
    return (
        turns.join(oversized, "conv_id", "left_anti")
        .withColumn("part", first_part)
        .unionByName(split_turns)
    )


def _render_message(turn: Column) -> Column:
    is_assistant = turn["speaker"] == col("perspective")
    named_user = concat(
        lit("user name="), regexp_replace(turn["speaker"], r"(?U)[\s<|>]", "_")
    )
    role = (
        when(is_assistant, "assistant")
        .when(turn["speaker"] == SYSTEM_ROLE, SYSTEM_ROLE)
        .otherwise(named_user)
    )
    header = concat(lit(START), role, lit("\n"))
    body = concat(turn["text"], lit(END))
    return struct(
        header.alias("header"), body.alias("body"), is_assistant.alias("is_own")
    )


def _loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + length(message["header"])
        end = start + length(message["body"])
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["is_own"], appended).otherwise(acc["spans"])
        return struct((end + 1).alias("length"), spans.alias("spans"))

    initial = struct(
        lit(0).alias("length"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return aggregate(messages, initial, accumulate_spans, lambda acc: acc["spans"])
