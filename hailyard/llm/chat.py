"""Format conversations as training text with a loss mask, and parse them back, using only Spark expressions."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    get,
    isnull,
    length,
    lit,
    replace,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    transform,
    when,
)

from hailyard.llm.expressions import let
from hailyard.llm.tables import null_to_empty
from hailyard.operators.joins import broadcast_if_small, join_summary
from hailyard.operators.ranking import number_rows
from hailyard.storage.scratch import stored

_ESCAPE = "\\"
_BLOCKS_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Markers used to render a block of consecutive turns with the same role.

    A block consists of `opening`, the role, `after_role`, the turn texts separated by `joint`, and `closing`.

    The control strings are the markers stripped of surrounding whitespace. Within a text or role, control strings
    and backslashes are escaped as a backslash plus a digit, so content cannot open, split or close a block.
    """

    opening: str = "### "
    after_role: str = ":\n"
    joint: str = "\n<more/>\n"
    closing: str = "</turn>\n"

    def __post_init__(self):
        markers = self.role_controls[1:]
        for marker in markers:
            if (
                not re.fullmatch(r"[^\\\d]+", marker)
                or sum(marker in other for other in markers) > 1
            ):
                raise ValueError(
                    f"marker {marker!r} is blank, holds a backslash or digit, or is part of another"
                )
        for marker in (self.joint.strip(), self.closing.strip()):
            if any(
                marker.startswith(marker[offset:]) for offset in range(1, len(marker))
            ):
                raise ValueError(
                    f"marker {marker!r} ends as it begins, so the end of a text could pass for it"
                )

    @property
    def text_controls(self) -> tuple[str, ...]:
        """Control strings to escape in turn text. Each string's index is its escape digit."""
        return _ESCAPE, self.opening.strip(), self.joint.strip(), self.closing.strip()

    @property
    def role_controls(self) -> tuple[str, ...]:
        """Control strings to escape in roles."""
        return *self.text_controls, self.after_role.strip()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    turns_per_segment: int = 1024,
) -> DataFrame:
    """Format rows of `conv_id, turn, role, text` as `conv_id, segment, n_segments, n_blocks, text, loss_spans`.

    Consecutive turns with the same role are merged into a block. `loss_spans` holds the `[start, end)` code point
    range of each `trained_role` text, excluding markers. Each conversation produces one row per `turns_per_segment`
    turns, regardless of turn numbering, so very long conversations are distributed across tasks. Concatenating the
    segments in order gives the same text wherever the boundaries fall. A segment that starts mid-block records that
    block's role in `open_role` and excludes the block from `n_blocks`.

    Null roles and texts are treated as empty, a null `conv_id` is a regular key, and null turn numbers sort last.
    Rows with duplicate turn numbers are all kept, ordered by role and text. Text is never truncated, other columns
    are ignored, and empty input produces empty output.
    """
    content_cols = null_to_empty("role").alias("role"), null_to_empty("text").alias(
        "text"
    )
    rows = turns.select(
        "conv_id",
        struct(isnull("turn").alias("unnumbered"), "turn", *content_cols).alias("turn"),
    )
    oversized = (
        turns.groupBy("conv_id").count().filter(col("count") > turns_per_segment)
    )
    oversized_ids = broadcast_if_small(
        stored(oversized.select("conv_id"), "cut_conversations")
    )
    single_segment_cols = {"segment": lit(0), "n_segments": lit(1)}
    single_segment = _group_into_blocks(
        join_summary(rows, oversized_ids, ["conv_id"], "left_anti"), "conv_id"
    ).withColumns(single_segment_cols)
    multi_segment = _split_into_segments(
        join_summary(rows, oversized_ids, ["conv_id"], "left_semi"), turns_per_segment
    )
    segments = single_segment.unionByName(multi_segment, allowMissingColumns=True)

    starts_mid_block = col("open_role").isNotNull()
    ends_mid_block = col("next_open_role").isNotNull()
    fragments = _build_fragments(
        col("blocks"), starts_mid_block, ends_mid_block, template
    )
    return (
        segments.withColumn(
            "rendered", let(fragments, lambda bound: _render(bound, trained_role))
        )
        .withColumn("n_blocks", size("blocks") - starts_mid_block.cast("int"))
        .select(
            "conv_id", "segment", "n_segments", "n_blocks", "rendered.*", "open_role"
        )
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into its original `(role, text)` turns, splitting merged blocks."""

    def parse_block(block: Column) -> Column:
        role = _unescape(
            substr(block[0], lit(len(template.opening) + 1)), template.role_controls
        )
        return transform(
            split(block[1], re.escape(template.joint)),
            lambda turn_text: struct(
                role.alias("role"),
                _unescape(turn_text, template.text_controls).alias("text"),
            ),
        )

    blocks = F.filter(
        split(text, re.escape(template.closing)), lambda block: block != ""
    )
    header_body_pairs = transform(
        blocks, lambda block: split(block, re.escape(template.after_role), 2)
    )
    return flatten(transform(header_body_pairs, parse_block))


def extract_masked_text(
    text: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text covered by `loss_spans`, concatenated without separators."""
    parts = transform(
        loss_spans,
        lambda span: substr(text, span["start"] + 1, span["end"] - span["start"]),
    )
    return _unescape(array_join(parts, ""), template.text_controls)


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted segments into one row of counts and digests per conversation, to reconcile with the source.

    `turns_sha256` hashes the role and text of every turn, each followed by a newline. `loss_chars` and `loss_sha256`
    cover the masked text. Segments are parsed within their partitions; only multi-segment conversations are
    shuffled, to compute SHA-256.
    """
    text_with_header = concat(
        _format_role_header(col("open_role"), template),
        substr("text", lit(len(template.joint) + 1)),
    )
    parseable_text = when(col("open_role").isNotNull(), text_with_header).otherwise(
        col("text")
    )
    parsed = formatted.withColumn("turns", parse_turns(parseable_text, template))
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    content = struct(
        "segment",
        array_join(lines, "").alias("turns"),
        extract_masked_text(col("text"), col("loss_spans"), template).alias("loss"),
    )
    counts = {
        "n_turns": size("turns"),
        "formatted_chars": length("text"),
        "n_blocks": col("n_blocks"),
    }
    single_segment = parsed.filter("n_segments = 1").select(
        "conv_id",
        array(content).alias("content"),
        *(count.alias(name) for name, count in counts.items()),
    )
    multi_segment = parsed.filter("n_segments > 1").groupBy("conv_id")
    conversations = single_segment.union(
        multi_segment.agg(
            sort_array(collect_list(content)), *map(F.sum, counts.values())
        )
    )
    loss_text = array_join("content.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("content.turns", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_blocks",
    )


def _split_into_segments(rows: DataFrame, turns_per_segment: int) -> DataFrame:
    """Split conversations into segments, returning their `blocks` and the roles of blocks that cross a boundary.

    Turn positions come from a range-partitioned sort. The source partition id is a tiebreaker, so even duplicates
    of one turn can be spread across partitions.
    """
    sort_cols = [col(name) for name in ("conv_id", "turn", "origin")]
    with_partition_id = rows.withColumn("origin", spark_partition_id())
    numbered = number_rows(
        with_partition_id, sort_cols, "number", partial(stored, label="numbered_turns")
    )
    conv_stats = numbered.groupBy("conv_id").agg(
        F.min("number").alias("first"), F.count("*").alias("n_turns")
    )
    turn_index = col("number") - col("first")
    segmented = join_summary(numbered, conv_stats, ["conv_id"]).withColumns(
        {
            "segment": floor(turn_index / turns_per_segment),
            "n_segments": ceil(col("n_turns") / turns_per_segment),
        }
    )
    boundaries = segmented.select(
        "conv_id",
        "turn.role",
        explode(array(turn_index, turn_index + 1)).alias("border"),
    )
    mid_block_boundaries = (
        boundaries.filter(col("border") % turns_per_segment == 0)
        .groupBy(*boundaries.columns)
        .count()
        .filter("count = 2")
    )
    segments = _group_into_blocks(segmented, "conv_id", "segment", "n_segments")
    for offset, name in enumerate(("open_role", "next_open_role")):
        segment = (floor(col("border") / turns_per_segment) - offset).alias("segment")
        roles = mid_block_boundaries.select("conv_id", segment, col("role").alias(name))
        segments = join_summary(segments, roles, ["conv_id", "segment"], "left")
    return segments


def _group_into_blocks(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        _merge_adjacent_turns(sort_array(collect_list("turn"))).alias("blocks")
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = get(blocks, size(blocks) - 1)
        with_merged_turn = array_append(
            F.slice(blocks, 1, size(blocks) - 1),
            last_block.withField(
                "texts", array_append(last_block["texts"], turn["text"])
            ),
        )
        with_new_block = array_append(
            blocks,
            struct(turn["role"].alias("role"), array(turn["text"]).alias("texts")),
        )
        return when(last_block["role"] == turn["role"], with_merged_turn).otherwise(
            with_new_block
        )

    return aggregate(turns, array().cast(_BLOCKS_TYPE), append_turn)


def _build_fragments(
    blocks: Column,
    starts_mid_block: Column,
    ends_mid_block: Column,
    template: ChatTemplate,
) -> Column:
    """Build one struct per turn with its `role`, escaped text (`body`) and surrounding markers (`before`, `after`)."""

    def build_block_fragments(block: Column, block_index: Column) -> Column:
        needs_header = (block_index > 0) | ~starts_mid_block
        needs_closing = (block_index < size(blocks) - 1) | ~ends_mid_block
        header = _format_role_header(block["role"], template)
        last_index = size(block["texts"]) - 1
        return transform(
            block["texts"],
            lambda text, turn_index: struct(
                block["role"].alias("role"),
                when((turn_index == 0) & needs_header, header)
                .otherwise(template.joint)
                .alias("before"),
                _escape(text, template.text_controls).alias("body"),
                when((turn_index == last_index) & needs_closing, template.closing)
                .otherwise("")
                .alias("after"),
            ),
        )

    return flatten(transform(blocks, build_block_fragments))


def _format_role_header(role: Column, template: ChatTemplate) -> Column:
    return concat(
        lit(template.opening),
        _escape(role, template.role_controls),
        lit(template.after_role),
    )


def _render(fragments: Column, trained_role: str) -> Column:
    def accumulate_spans(acc: Column, fragment: Column) -> Column:
        start = acc["position"] + length(fragment["before"])
        end = start + length(fragment["body"])
        with_span = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        return struct(
            (end + length(fragment["after"])).alias("position"),
            when(fragment["role"] == trained_role, with_span)
            .otherwise(acc["spans"])
            .alias("spans"),
        )

    rendered_turns = transform(
        fragments,
        lambda fragment: concat(
            fragment["before"], fragment["body"], fragment["after"]
        ),
    )
    initial_state = struct(
        lit(0).cast("bigint").alias("position"),
        array().cast(_SPANS_TYPE).alias("spans"),
    )
    spans = aggregate(fragments, initial_state, accumulate_spans)["spans"]
    return struct(
        array_join(rendered_turns, "").alias("text"), spans.alias("loss_spans")
    )


def _escape(text: Column, controls: Sequence[str]) -> Column:
    for digit, control in enumerate(controls):
        text = replace(text, lit(control), lit(f"{_ESCAPE}{digit}"))
    return text


def _unescape(text: Column, controls: Sequence[str]) -> Column:
    for digit, control in reversed(list(enumerate(controls))):
        text = replace(text, lit(f"{_ESCAPE}{digit}"), lit(control))
    return text
