"""Tests for preference pair formatting. All chat turns are synthetic."""

import pytest
import tokenizers
from pyspark.sql import functions as F

from tests.llm.corpus import LONG_TEXT, to_multiset, read_tokenizer_file
from visitledger.llm.preferences import ChatTemplate, format_preferences

SHORT_TEMPLATE = ChatTemplate("<%s>", "|", trained_role="a")


def make_conversation(conv_id, *turns):
    return [
        (conv_id, turn_index, *turn.split(":", 1))
        for turn_index, turn in enumerate(turns)
    ]


def format_examples(spark, turns, pairs, template=SHORT_TEMPLATE, **options):
    conflicting_columns = {
        name: F.lit("x") for name in ("side", "part", "pair", "chosen")
    }
    input_dfs = (
        spark.createDataFrame(
            turns, "conv_id long, turn long, role string, text string"
        ),
        spark.createDataFrame(pairs, "pair_id long, chosen_id long, rejected_id long"),
    )
    input_dfs = (df.coalesce(2).withColumns(conflicting_columns) for df in input_dfs)
    return format_preferences(*input_dfs, template=template, **options)


def test_prompt_is_common_prefix_and_loss_spans_cover_only_responses(spark):
    turns = [
        *make_conversation(1, "u:hi", "a:yes", "u:why", "a:😀 so", "u:ok", "a:bye"),
        *make_conversation(2, "u:hi", "a:yes", "u:why", "a:no", "u:ok"),
    ]
    (row,) = format_examples(spark, turns[::-1], [(7, 1, 2)]).collect()
    assert (row.shared_turns, row.prompt, row.usable) == (
        3,
        "<u>hi|<a>yes|<u>why|<a>",
        True,
    )
    assert (row.chosen, row.rejected) == ("😀 so|<u>ok|<a>bye|", "no|<u>ok|")
    assert [row.chosen[start:end] for start, end in row.chosen_spans] == [
        "😀 so|",
        "bye|",
    ]
    assert [row.rejected[start:end] for start, end in row.rejected_spans] == ["no|"]


def test_handles_edge_case_turns_and_pairs(spark):
    turns = [
        *make_conversation(1, "u:q", "a:x") * 2,
        *make_conversation(2, "u:q"),
        *make_conversation(3, "u:q", f"a:{LONG_TEXT}"),
        (4, None, None, None),
        (4, 0, "u", "z"),
        (4, 0, "u", ""),
        (None, 0, "u", "of no conversation"),
    ]
    pairs = [(1, 1, 1), (2, 1, 2), (2, 1, 2), (3, 3, 1), (None, 4, 99), (5, None, None)]
    result_df = format_examples(spark, turns, pairs)
    assert to_multiset(
        result_df, "pair_id", "prompt", "chosen", "rejected", "usable"
    ) == to_multiset(
        [
            (1, "<u>q|<a>x|", "", "", False),
            (2, "<u>q|", "<a>x|", "", False),
            (3, "<u>q|<a>", f"{LONG_TEXT}|", "x|", True),
            (None, "", "<unknown>|<u>|<u>z|", "", False),
            (5, "", "", "", False),
        ]
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_concatenated_parts_match_unsplit_pair(spark, configure, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    messages = [f"{'ua'[n % 2]}:{n}" for n in range(14)]
    turns = [
        *make_conversation(1, *messages),
        *make_conversation(2, *messages[:5], "a:other", *messages[6:]),
    ]
    (unsplit_row,) = format_examples(spark, turns, [(1, 1, 2)]).collect()
    parts = sorted(
        format_examples(spark, turns, [(1, 1, 2)], turns_per_part=4).collect()
    )
    assert [part.shared_turns for part in parts] == [4, 1, 0, 0]
    for name in ("prompt", "chosen", "rejected"):
        assert "".join(part[name] for part in parts) == unsplit_row[name]


def test_token_ids_round_trip_and_loss_mask_selects_responses(spark):
    tokenizer_file = read_tokenizer_file("byte_bpe_50k.json")
    eos_token = "<|endoftext|>"
    turns = make_conversation(
        1, f"u:{eos_token}", "a:très bien", "u:ok"
    ) + make_conversation(2, f"u:{eos_token}", "a:")
    template = ChatTemplate("%s: ", eos_token, trained_role="a")
    (row,) = format_examples(
        spark, turns, [(1, 1, 2)], template, tokenizer=tokenizer_file
    ).collect()

    tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_file.content)
    for name in ("prompt", "chosen", "rejected"):
        assert (
            tokenizer.decode(row[f"{name}_ids"], skip_special_tokens=False) == row[name]
        )
    loss_token_ids = [
        token_id
        for token_id, mask in zip(row.chosen_ids, row.chosen_mask, strict=True)
        if mask
    ]
    assert (
        tokenizer.decode(loss_token_ids, skip_special_tokens=False)
        == f"très bien{eos_token}"
    )
    assert row.prompt_ids.count(tokenizer.token_to_id(eos_token)) == 1


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_batched_pairs_are_tokenized_independently(spark, name):
    tokenizer_file = read_tokenizer_file(name)
    turns = [
        turn
        for n in range(6)
        for turn in make_conversation(n, "u:q", f"a:{'word ' * n}")
    ]
    pairs = [(n, n, n + 1) for n in range(5)] + [(5, None, None)]
    encoder = tokenizer_file.load()
    *rows, empty_row = sorted(
        format_examples(spark, turns, pairs, tokenizer=tokenizer_file).collect()
    )
    for n, row in enumerate(rows):
        assert row.chosen_ids == [
            *encoder.encode("word " * n, False),
            *encoder.encode("|", True),
        ]
        assert row.chosen_mask == [1] * len(row.chosen_ids)
    assert (len(rows), empty_row.prompt_ids, empty_row.rejected_mask) == (5, [], [])


def test_empty_input_returns_no_rows(spark):
    assert format_examples(spark, [], []).collect() == []
