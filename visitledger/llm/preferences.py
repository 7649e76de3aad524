"""Formatting chosen/rejected conversation pairs for preference training."""

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitledger.llm.columns import bind_once, empty_if_null, prefix_sums
from visitledger.llm.tokenizer import TokenizerFile
from visitledger.operators.joins import join_lookup
from visitledger.sources.workspace import materialize

_SIDES = ("chosen", "rejected")
_TEXT_COLUMNS = ("prompt", *_SIDES)


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering a turn as header (``%s`` is replaced by the role), text and footer."""

    header: str = "<|im_start|>%s\n"
    footer: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_preferences(
    turns: DataFrame,
    pairs: DataFrame,
    *,
    template: ChatTemplate = ChatTemplate(),
    tokenizer: TokenizerFile | None = None,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format each pair as a shared ``prompt`` with ``chosen`` and ``rejected`` completions.

    ``turns`` has columns ``conv_id``, ``turn``, ``role`` and ``text``; ``pairs`` has ``pair_id``,
    ``chosen_id`` and ``rejected_id``. The prompt is the longest common prefix of turns, compared by
    turn number, role and text, and ``shared_turns`` is its length. If both sides continue with the
    trained role, its header is appended to the prompt. Concatenating the prompt and a completion
    reproduces the full conversation.

    ``chosen_spans`` and ``rejected_spans`` are the code point ranges included in the loss: the text
    and footer of the trained role's turns. ``usable`` is true if both sides have such a span. With
    a ``tokenizer``, each of the three texts also gets an ``_ids`` column, and each completion a
    binary ``_mask``. Tokens never cross span boundaries, and turn text cannot inject special tokens.

    Each pair produces one row with ``part`` 0, unless its turn numbers reach ``turns_per_part``.
    Longer pairs produce one row per chunk of turns, to be concatenated in ``part`` order, so no
    task has to hold an unbounded conversation in memory.

    Null text is treated as empty, a null role becomes ``unknown`` and null turn numbers sort first.
    Turns with the same number are ordered by role and text. Turns and pairs are deduplicated. A
    null or unknown conversation ID has no turns; identical sides have empty completions. Long texts
    are not truncated. Other columns are ignored, and empty ``pairs`` produces empty output.
    """
    pair_turns_df = _join_pair_turns(turns, pairs, turns_per_part)
    split_df = _split_shared_prefix(
        _collect_turns_by_side(pair_turns_df), _find_divergent_parts(pair_turns_df)
    )
    shared_turns = F.col("shared_turns")
    next_is_trained = [
        F.get(side, shared_turns)["role"].eqNullSafe(template.trained_role)
        for side in _SIDES
    ]
    n_prompt_segments = 3 * shared_turns + (
        next_is_trained[0] & next_is_trained[1]
    ).cast("int")
    segments_df = split_df.withColumns(
        {
            "cut": n_prompt_segments,
            **{side: _render_segments(F.col(side), template) for side in _SIDES},
        }
    ).withColumns(
        {
            "in_prompt": F.slice("chosen", 1, "cut"),
            **{
                f"in_{side}": F.slice(side, F.col("cut") + 1, F.size(side))
                for side in _SIDES
            },
        }
    )

    has_loss_span = [F.array_contains(f"in_{side}.trained", True) for side in _SIDES]
    columns = [
        *(F.array_join(f"in_{name}.text", "").alias(name) for name in _TEXT_COLUMNS),
        *(
            _compute_loss_spans(F.col(f"in_{side}")).alias(f"{side}_spans")
            for side in _SIDES
        ),
        (has_loss_span[0] & has_loss_span[1]).alias("usable"),
    ]
    if tokenizer:
        segment_arrays = F.array(*(f"in_{name}" for name in _TEXT_COLUMNS))
        segments_df = segments_df.withColumn(
            "tokens", _tokenize_segments(tokenizer, segment_arrays)
        )
        tokens = {name: F.col("tokens")[i] for i, name in enumerate(_TEXT_COLUMNS)}
        columns += [tokens[name]["ids"].alias(f"{name}_ids") for name in _TEXT_COLUMNS]
        columns += [tokens[side]["mask"].alias(f"{side}_mask") for side in _SIDES]
    return segments_df.select("pair.*", "part", "shared_turns", *columns)


def _join_pair_turns(
    turns: DataFrame, pairs: DataFrame, turns_per_part: int
) -> DataFrame:
    """Return ``pair``, ``part``, ``side`` and turn (``said``), plus a placeholder row per pair."""
    turn_struct = F.struct(
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.make_valid_utf8(empty_if_null("text")).alias("text"),
    )
    part = F.floor(F.greatest("turn", F.lit(0)) / turns_per_part)
    turn_parts_df = turns.select(
        "conv_id", part.alias("part"), turn_struct.alias("said")
    )
    distinct_pairs_df = pairs.select(
        F.struct("pair_id", "chosen_id", "rejected_id").alias("pair")
    ).distinct()
    conv_ids = F.array(*(f"pair.{side}_id" for side in _SIDES))
    sides_df = distinct_pairs_df.select(
        "pair", F.posexplode(conv_ids).alias("side", "conv_id")
    )
    # An inner join lets skewed partitions be split on either side; the union restores empty pairs.
    joined_df = join_lookup(turn_parts_df, sides_df, ["conv_id"], "inner")
    return joined_df.unionByName(
        distinct_pairs_df.withColumn("part", F.lit(0)), allowMissingColumns=True
    )


def _collect_turns_by_side(pair_turns_df: DataFrame) -> DataFrame:
    """Collect each side's sorted, distinct turns per ``pair`` and ``part``."""
    aggregations = (
        F.sort_array(F.collect_set(F.when(F.col("side") == i, F.col("said")))).alias(
            side
        )
        for i, side in enumerate(_SIDES)
    )
    return pair_turns_df.groupBy("pair", "part").agg(*aggregations)


def _find_divergent_parts(pair_turns_df: DataFrame) -> DataFrame:
    """Find the first part where the sides differ (``fork``), for the few multi-part pairs only."""
    multipart_df = materialize(
        pair_turns_df.filter(F.col("part") > 0).select("pair").distinct(), "long-pairs"
    )
    parts_df = _collect_turns_by_side(
        join_lookup(pair_turns_df, multipart_df, ["pair"], "inner")
    )
    divergent_df = parts_df.filter(F.col("chosen") != F.col("rejected"))
    return materialize(
        divergent_df.groupBy("pair").agg(F.min("part").alias("fork")), "forks"
    )


def _split_shared_prefix(parts_df: DataFrame, divergence_df: DataFrame) -> DataFrame:
    """Add ``shared_turns``, the common prefix length, which is 0 for parts after ``fork``."""
    turns_equal = F.zip_with(
        "chosen", "rejected", lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    prefix_length = F.array_position(F.array_append(turns_equal, False), False) - 1
    shared_turns = F.when(F.col("part") > F.col("fork"), 0).otherwise(prefix_length)
    return join_lookup(parts_df, divergence_df, ["pair"]).withColumn(
        "shared_turns", shared_turns.cast("int")
    )


def _render_segments(turns: Column, template: ChatTemplate) -> Column:
    """Render the turns as a flat array of header, text and footer segments."""

    def make_segment(text: Column, is_markup: bool, is_trained: Column) -> Column:
        return F.struct(
            text.alias("text"),
            F.lit(is_markup).alias("markup"),
            is_trained.alias("trained"),
        )

    def render_turn(turn: Column) -> Column:
        is_trained = turn["role"] == template.trained_role
        header = F.replace(F.lit(template.header), F.lit("%s"), turn["role"])
        return F.array(
            make_segment(header, True, F.lit(False)),
            make_segment(turn["text"], False, is_trained),
            make_segment(F.lit(template.footer), True, is_trained),
        )

    return F.flatten(F.transform(turns, render_turn))


def _compute_loss_spans(segments: Column) -> Column:
    """Return one span per trained turn, from the start of its text to the end of its footer."""

    def build_spans(end_offsets: Column) -> Column:
        def make_span(segment: Column, i: Column) -> Column:
            start = end_offsets[i] - F.length(segment["text"])
            bounds = F.struct(
                start.alias("start"), F.get(end_offsets, i + 1).alias("end")
            )
            return F.when(segment["trained"] & ~segment["markup"], bounds)

        return F.filter(
            F.transform(segments, make_span), lambda bounds: bounds.isNotNull()
        )

    return bind_once(
        prefix_sums(F.transform(segments, lambda segment: F.length(segment["text"]))),
        build_spans,
    )


def _tokenize_segments(tokenizer: TokenizerFile, segment_arrays: Column) -> Column:
    """Return the token ``ids`` and loss ``mask`` for each array in ``segment_arrays``."""

    @F.arrow_udf("array<struct<ids: array<int>, mask: array<tinyint>>>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for batch in batches:
            encoder = encoder or tokenizer.load()
            ids, mask, offsets = array("i"), array("b"), [0]
            for segments in batch.flatten():
                for segment in segments.as_py():
                    ids += encoder.encode(segment["text"], segment["markup"])
                    mask += array("b", [segment["trained"]]) * (len(ids) - len(mask))
                offsets.append(len(ids))
            list_arrays = [
                pa.ListArray.from_arrays(offsets, np.asarray(values))
                for values in (ids, mask)
            ]
            encoded = pa.StructArray.from_arrays(list_arrays, ["ids", "mask"])
            yield pa.ListArray.from_arrays(
                range(0, len(offsets), len(_TEXT_COLUMNS)), encoded
            )

    return encode(segment_arrays)
