"""Chat formatting with perspective rotation, using only built-in DataFrame functions.

Each conversation is rendered once per participant. That speaker becomes the assistant and is
trained on; the other participants become named users and are masked from the loss.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode_outer,
    floor,
    isnull,
    length,
    lit,
    md5,
    replace,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from clickloom import storage
from clickloom.llm.joins import GROUP_SIZE, salted_join
from clickloom.operators.ranking import with_running_totals
from clickloom.operators.sieve import split_by_bloom_filter

# A turn's weight is its length plus a fixed overhead, which caps the number of turns per part.
PART_CHARS = 1_000_000
TURN_CHARS = 250

_TURN_ORDER = ("unnumbered", "turn", "speaker", "checksum")
_MESSAGES_SCHEMA = (
    "array<struct<role: string, name: string, start: int, stop: int, trained: boolean>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters, defaulting to ChatML. ``{name}`` is a placeholder for the speaker."""

    system: str = "<|im_start|>system\n"
    user: str = "<|im_start|>user name={name}\n"
    assistant: str = "<|im_start|>assistant\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"
    system_speaker: str = "system"
    unknown_speaker: str = "unknown"


def build_participant_samples(
    turns_df: DataFrame,
    speaker: str = "speaker",
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Build a training sample per conversation and participant from (conv_id, turn, speaker, text).

    Returns (conv_id, part, participant, text, messages, trained_chars). ``messages`` is the loss
    mask: each turn's role, name, the ``start:stop`` character span of its content and end marker,
    and whether that span is ``trained`` on. Content is copied verbatim; markers are not escaped.

    Conversations over ``part_chars`` are split at turn boundaries into parts numbered in ascending
    order. Each part is rendered for every participant, even those with no turns in it, so any
    participant's parts concatenate to the full conversation. Turns are never truncated or dropped.

    Turns are sorted by number (nulls last), then by speaker and the MD5 of their text. Rows are
    deduplicated and null text is treated as empty. System turns are always masked, as are turns
    with a null speaker, which is rendered as an unknown user. A conversation with only such turns
    has one null participant. Rows with a null conv_id form one conversation. Other columns are
    ignored, and empty input produces empty output.
    """
    text = coalesce("text", lit(""))
    normalised_df = turns_df.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        col(speaker).cast("string").alias("speaker"),
        md5(text).alias("checksum"),
        text.alias("text"),
        (length(text) + TURN_CHARS).alias("weight"),
    )
    parts_df = _split_conversations(normalised_df, part_chars)

    participants = F.filter("speakers", lambda name: name != template.system_speaker)
    exploded_df = parts_df.withColumn("participant", explode_outer(participants))
    exploded_df = exploded_df.withColumn(
        "turns", transform("turns", lambda turn: _assign_role(turn, template))
    )

    turn_suffix = lit(template.end_of_turn + template.separator)
    rendered_turns = transform(
        "turns", lambda turn: concat(turn.header, turn.content, turn_suffix)
    )
    samples_df = exploded_df.select(
        "conv_id",
        "part",
        "participant",
        array_join(rendered_turns, "").alias("text"),
        _build_loss_masks(col("turns"), template).alias("messages"),
    )
    trained_spans = F.filter("messages", lambda message: message.trained)
    trained_chars = aggregate(
        trained_spans, lit(0), lambda acc, span: acc + span.stop - span.start
    )
    return samples_df.withColumn("trained_chars", trained_chars.cast("long"))


def _split_conversations(turns_df: DataFrame, part_chars: int) -> DataFrame:
    """Split conversations into (conv_id, part, turns, speakers) rows.

    ``speakers`` covers the whole conversation. Only turns from oversized conversations go through
    a distributed sort.
    """
    sorted_turns = sort_array(collect_set(struct(*_TURN_ORDER, "text"))).alias("turns")

    def to_single_part(df: DataFrame) -> DataFrame:
        parts_df = df.groupBy("conv_id").agg(
            lit(0).cast("long").alias("part"), sorted_turns
        )
        return parts_df.withColumn("speakers", array_distinct(col("turns.speaker")))

    sizes_df = turns_df.groupBy("conv_id").agg(F.sum("weight").alias("weight"))
    oversized_df = storage.stage(sizes_df.filter(col("weight") > part_chars))
    if oversized_df.isEmpty():
        return to_single_part(turns_df)

    long_df, short_df = split_by_bloom_filter(turns_df, oversized_df, ["conv_id"])
    long_df = storage.stage(long_df.distinct())
    # Wrap the id in a struct to make the join key null-safe.
    conv_key = struct("conv_id").alias("conversation")
    speakers_df = long_df.groupBy(conv_key).agg(
        collect_set("speaker").alias("speakers"), count("*").alias(GROUP_SIZE)
    )
    cumulative_df = with_running_totals(long_df, ["conv_id"], _TURN_ORDER, ["weight"])
    part = floor((col("weight_through") - col("weight")) / part_chars).alias("part")
    parts_df = cumulative_df.groupBy(conv_key, part).agg(sorted_turns)
    split_df = salted_join(
        parts_df, storage.stage(speakers_df), ["conversation"], "part", "left"
    )
    return to_single_part(short_df).unionByName(
        split_df.select("conversation.conv_id", "part", "turns", "speakers")
    )


def _assign_role(turn: Column, template: ChatTemplate) -> Column:
    """Assign a turn's role, name and header from the perspective of the row's participant."""
    is_assistant = turn.speaker == col("participant")
    is_system = turn.speaker == template.system_speaker
    name = coalesce(turn.speaker, lit(template.unknown_speaker))
    role = when(is_assistant, "assistant").when(is_system, "system").otherwise("user")
    header_template = when(is_assistant, template.assistant).when(
        is_system, template.system
    )
    header = replace(header_template.otherwise(template.user), lit("{name}"), name)
    return struct(
        role.alias("role"),
        name.alias("name"),
        header.alias("header"),
        turn.text.alias("content"),
    )


def _build_loss_masks(turns: Column, template: ChatTemplate) -> Column:
    def append_message(messages: Column, turn: Column) -> Column:
        offset = try_element_at(messages, lit(-1)).stop + len(template.separator)
        start = coalesce(offset, lit(0)) + length(turn.header)
        stop = start + length(turn.content) + len(template.end_of_turn)
        message = struct(turn.role, turn["name"], start, stop, turn.role == "assistant")
        return concat(messages, array(message).cast(_MESSAGES_SCHEMA))

    return aggregate(turns, array().cast(_MESSAGES_SCHEMA), append_message)
