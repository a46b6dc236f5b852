"""Conversion between tables of chat turns and training transcripts with a loss mask."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
    zeroifnull,
)

from pulsemill.functions.rows import evaluate_once
from pulsemill.llm.columns import sanitize_text
from pulsemill.skew.groups import Groups
from pulsemill.skew.ordered import Running, with_preceding_aggregates_in_groups

# Chat template. Adjacent turns of one role form a block: "### user: Hi<next/>Anyone?</turn>\n".
BEGIN, AFTER_ROLE, BETWEEN, END = "### ", ": ", "<next/>", "</turn>"
_BLOCK_TERMINATOR = f"{END}\n"
# Escaping adds a backslash after a control token's first character, even if it already has some.
# Escaped text therefore never contains a control token, and all other backslashes are unchanged.
_CONTROL_TOKEN_PATTERNS = [
    (re.escape(token[0]), re.escape(token[1:])) for token in (BEGIN, BETWEEN, END)
]
_ESCAPE_PATTERN = "|".join(
    rf"{first}(?=\\*+{rest})" for first, rest in _CONTROL_TOKEN_PATTERNS
)

_TURN_SORT_KEY = ("turn", "role", "text")
_BLOCKS_SCHEMA = "array<struct<role: string, texts: array<string>>>"
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def escape(text: Column) -> Column:
    """Escape the control tokens in ``text``; :func:`unescape` restores them."""
    return regexp_replace(text, _ESCAPE_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    """Restore the control tokens escaped by :func:`escape`."""
    return regexp_replace(text, rf"({_ESCAPE_PATTERN})\\", "$1")


def format_conversations(
    turns_df: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int = 1000,
) -> DataFrame:
    """Format each conversation, merging adjacent turns with the same role into a block.

    No turn is dropped: a conversation of more than ``part_turns`` turns is split across rows, each
    a standalone transcript, so that no task has to hold more of it at once.

    Null texts and roles are treated as empty. Turns with a null ``conv_id`` form one conversation.
    A null ``turn`` sorts first, ties are broken by role and text, and duplicate rows are kept.
    Other columns are ignored, and empty input produces no rows.

    Args:
        turns_df: Rows with ``conv_id``, ``turn``, ``role`` and ``text``.
        loss_roles: The roles whose texts contribute to the training loss.
        part_turns: The maximum number of turns per transcript.

    Returns:
        ``conv_id``, ``part`` (zero-based), ``transcript``, and ``loss_mask``: the end-exclusive
        code-point spans of the texts of ``loss_roles``, excluding template markers.
    """
    sanitized_df = turns_df.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    running_count = {"before": Running(F.sum, lit(1).cast("long"))}
    numbered_df = with_preceding_aggregates_in_groups(
        Groups.measure(sanitized_df, ["conv_id"]), _TURN_SORT_KEY, running_count
    )
    part = floor(zeroifnull("before") / part_turns).alias("part")
    sorted_turns = sort_array(collect_list(struct(*_TURN_SORT_KEY)))
    fragments = _build_fragments(_merge_adjacent_turns(col("turns")), loss_roles)
    return (
        numbered_df.groupBy("conv_id", part)
        .agg(sorted_turns.alias("turns"))
        .select("conv_id", "part", evaluate_once(fragments).alias("fragments"))
        .select(
            "conv_id",
            "part",
            array_join("fragments.text", "").alias("transcript"),
            _build_loss_mask(col("fragments")).alias("loss_mask"),
        )
    )


def parse_turns(transcript: Column) -> Column:
    """Parse a transcript back into the original ``role`` and ``text`` of each turn."""

    def parse_block(block: Column) -> Column:
        header = substring_index(block, AFTER_ROLE, 1)
        body = substr(block, length(header) + len(AFTER_ROLE) + 1)
        role = url_decode(substr(header, lit(len(BEGIN) + 1))).alias("role")
        texts = split(body, re.escape(BETWEEN))
        return transform(texts, lambda text: struct(role, unescape(text).alias("text")))

    blocks = array_remove(split(transcript, re.escape(_BLOCK_TERMINATOR)), "")
    return flatten(transform(blocks, parse_block))


def extract_loss_texts(transcript: Column, loss_mask: Column) -> Column:
    """Extract and unescape the texts covered by a loss mask."""
    return transform(
        loss_mask,
        lambda span: unescape(
            substr(transcript, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def compute_transcript_digests(transcripts_df: DataFrame) -> DataFrame:
    """Compute counts and digests of the parsed turns and loss texts of each conversation.

    These are used to audit transcripts against their source. SHA-256 digests of the parts cannot
    be combined, so this is the only step in which one task holds a whole conversation.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    transcript = col("transcript")
    part = struct(
        "part",
        transform(parse_turns(transcript), serialize_turn).alias("turns"),
        array_join(extract_loss_texts(transcript, col("loss_mask")), "").alias("loss"),
    )
    conversations_df = transcripts_df.groupBy("conv_id").agg(
        sort_array(collect_list(part)).alias("parts"),
        F.sum(length(transcript)).alias("formatted_chars"),
    )
    turns = flatten("parts.turns")
    loss_text = array_join("parts.loss", "")
    return conversations_df.select(
        "conv_id",
        size(turns).cast("long").alias("n_turns"),
        sha2(array_join(turns, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    def merge_turn(blocks: Column, turn: Column) -> Column:
        def append_block(previous_blocks: Column, texts: Column) -> Column:
            block = struct(turn["role"].alias("role"), texts.alias("texts"))
            return concat(previous_blocks, array(block))

        last = try_element_at(blocks, lit(-1))
        text = array(turn["text"])
        merged = append_block(
            F.slice(blocks, 1, size(blocks) - 1), concat(last["texts"], text)
        )
        return when(last["role"] == turn["role"], merged).otherwise(
            append_block(blocks, text)
        )

    return aggregate(turns, array().cast(_BLOCKS_SCHEMA), merge_turn)


def _build_fragments(blocks: Column, loss_roles: Sequence[str]) -> Column:
    """Build a transcript's markers and texts in order, flagging those included in the loss."""

    def make_fragment(text: Column, in_loss: Column) -> Column:
        return struct(text.alias("text"), in_loss.alias("is_learned"))

    def format_block(block: Column) -> Column:
        # Percent-encoding leaves typical roles unchanged and keeps markers out of any others.
        header = concat(lit(BEGIN), url_encode(block["role"]), lit(AFTER_ROLE))

        def format_text(text: Column, index: Column) -> Column:
            marker = make_fragment(
                when(index == 0, header).otherwise(BETWEEN), lit(False)
            )
            return array(
                marker, make_fragment(escape(text), block["role"].isin(*loss_roles))
            )

        terminator = array(make_fragment(lit(_BLOCK_TERMINATOR), lit(False)))
        return concat(flatten(transform(block["texts"], format_text)), terminator)

    return flatten(transform(blocks, format_block))


def _build_loss_mask(fragments: Column) -> Column:
    def add_fragment(acc: Column, fragment: Column) -> Column:
        end = acc["end"] + length(fragment["text"])
        span = array(struct(acc["end"].alias("start"), end.alias("end")))
        spans = when(fragment["is_learned"], concat(acc["spans"], span))
        return struct(end.alias("end"), spans.otherwise(acc["spans"]).alias("spans"))

    initial = struct(lit(0).alias("end"), array().cast(_SPANS_SCHEMA).alias("spans"))
    return aggregate(fragments, initial, add_fragment)["spans"]
