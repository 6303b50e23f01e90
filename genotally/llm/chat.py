"""Rendering conversations once per participant, with built-in functions only.

In a participant's rendering their own turns are the assistant's and are trained on. Everyone else
is a named user, and system turns stay what they are. One dialogue of several parties thus gives an
example for each of them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode_outer,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from genotally.errors import InputError
from genotally.operators.ordering import running_sum, with_running_aggregates
from genotally.runtime.broadcasts import lookup_table

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """The text around a message. The defaults are those of the ChatML format."""

    opening: str = "<|im_start|>"
    before_name: str = " name="
    before_content: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"

    def header(self, message: Column) -> Column:
        """All that stands before a message's content."""
        name = concat(lit(self.before_name), message["name"])
        return concat_ws(
            "", lit(self.opening), message.role, name, lit(self.before_content)
        )

    def render(self, message: Column) -> Column:
        """A whole message."""
        return concat(
            self.header(message), message.content, lit(self.closing + self.separator)
        )


def render_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = 1024,
    segment_chars: int = 2**23,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` (the speaker) and `text` for every participant.

    Returns `conv_id`, `segment`, `perspective`, the `messages` (role, name, content), their `text`,
    and its `mask`: the spans of characters, from 0 and without their end, that hold the
    participant's contents and closing marks. Marks inside a content do not affect the mask.

    A conversation goes on in a further segment after `segment_turns` turns, or sooner if these are
    long, so that a segment holds about `segment_chars` characters at most. Turns are never cut.
    Each segment is rendered for those who speak in it; one with system turns only comes once, with
    a null perspective and an empty mask.

    A null text is empty, a null role is the speaker `unknown`, and rows with a null `conv_id` form
    one conversation. Null turn numbers come last, ties go by role and text, and repeated rows are
    rendered again. White space in names becomes `_`. Other columns are ignored, and an empty table
    gives no rows.
    """
    if segment_turns < 1 or segment_chars < segment_turns:
        raise InputError(
            "A segment needs at least one turn, and one character for each turn"
        )
    participants = array_remove(array_distinct("turns.speaker"), SYSTEM)
    views = (
        _segment_conversations(turns, segment_turns, segment_chars)
        .withColumn("perspective", explode_outer(participants))
        .withColumn("messages", transform("turns", _turn_to_message))
    )
    return views.select(
        "conversation.conv_id",
        "segment",
        "perspective",
        "messages",
        array_join(transform("messages", template.render), "").alias("text"),
        _build_mask_spans(col("messages"), template).alias("mask"),
    )


def _segment_conversations(
    turns: DataFrame, segment_turns: int, segment_chars: int
) -> DataFrame:
    """The ordered `turns` of each segment. No task has to see a whole conversation.

    Sizes alone tell which conversations overflow a segment. Only these are sorted across tasks to
    find their cuts, so the texts of all others are shuffled just once.
    """
    tidy = turns.select(
        struct("conv_id").alias("conversation"),
        isnull("turn").alias("is_unnumbered"),
        "turn",
        coalesce("role", lit(UNKNOWN_SPEAKER)).alias("speaker"),
        coalesce("text", lit("")).alias("content"),
    )
    # A turn takes one of its segment's places, or as many as its share of the characters.
    share = ceil(length("content") / (segment_chars // segment_turns))
    places = least(greatest(share, lit(1)), lit(segment_turns))
    sizes = tidy.groupBy("conversation").agg(F.sum(places).alias("places"))
    overflowing = lookup_table(
        sizes.where(col("places") > segment_turns).select("conversation")
    )
    whole = tidy.join(overflowing, "conversation", "left_anti").withColumn(
        "segment", lit(0)
    )
    to_cut = tidy.join(overflowing, "conversation", "left_semi")
    order = ["is_unnumbered", "turn", "speaker", "content"]
    placed = with_running_aggregates(
        to_cut, ["conversation"], order, end=running_sum(places)
    )
    cut = placed.withColumn("segment", floor((col("end") - places) / segment_turns))
    return (
        whole.unionByName(cut.drop("end"))
        .groupBy("conversation", "segment")
        .agg(sort_array(collect_list(struct(*order))).alias("turns"))
    )


def _turn_to_message(turn: Column) -> Column:
    is_own = turn.speaker == col("perspective")
    role = when(turn.speaker == SYSTEM, SYSTEM).when(is_own, ASSISTANT).otherwise(USER)
    name = when(role == USER, regexp_replace(turn.speaker, r"\s", "_"))
    return struct(role.alias("role"), name.alias("name"), turn.content.alias("content"))


def _build_mask_spans(messages: Column, template: ChatTemplate) -> Column:
    def state(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("spans"))

    def advance(so_far: Column, message: Column) -> Column:
        start = so_far.position + length(template.header(message))
        end = start + length(message.content) + len(template.closing)
        longer = array_append(
            so_far.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message.role == ASSISTANT, longer).otherwise(so_far.spans)
        return state(end + len(template.separator), spans)

    nothing = array().cast("array<struct<start: long, end: long>>")
    return aggregate(messages, state(lit(0).cast("long"), nothing), advance).spans
