import os
from dataclasses import dataclass
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    read_tokenizer_file,
)
from visitledger.llm import tokenizer
from visitledger.llm.batches import iter_array_batches
from visitledger.llm.token_counts import count_tokens

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


@dataclass(frozen=True)
class LoggingTokenizerFile(tokenizer.TokenizerFile):
    log: str

    def load(self):
        with open(self.log, "a") as log_file:
            log_file.write(f"{os.getpid()}\n")
        return super().load()


def make_reference_counter(file):
    if file.library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=file.content)
        return lambda text: len(processor.encode(text))
    model = tokenizers.Tokenizer.from_buffer(file.content)
    return lambda text: len(model.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_edge_case_counts_match_reference_tokenizer(spark, name):
    file = read_tokenizer_file(name)
    reference_count = make_reference_counter(file)
    rows = [*EDGE_CASE_ROWS, (20, "a <|endoftext|>  b<s>")]
    expected = [
        (row[0], len((row[1] or "").encode()), reference_count(row[1] or ""))
        for row in rows
    ]
    assert to_multiset(count_tokens(documents(spark, rows), file)) == to_multiset(
        expected
    )


def test_per_word_encoding_matches_reference_counts_and_token_ids():
    file = read_tokenizer_file(BYTE_LEVEL_TOKENIZER)
    encoder = file.load()
    reference_count = make_reference_counter(file)
    reference_tokenizer = tokenizers.Tokenizer.from_buffer(file.content)
    reference_tokenizer.encode_special_tokens = True
    edge_cases = [
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u180e",
        "'s",
        "a",
        "<|endoftext|>",
    ]
    edge_cases += [" word", " Größe", " çà", "í", " жук", ".", "?!", "×", "7"]
    edge_cases += [
        "'",
        "'ll",
        "'S",
        "\r\n",
        "_",
        "(",
        "\\",
        "«",
        "’",
        "…",
        "²",
        "<|",
        "Line",
    ]

    def assert_matches_reference(text):
        assert encoder.count(text) == reference_count(text)
        texts = [text, "", " ".join(text.split()), text]
        for batch in (texts, texts[:1], texts[1:3]):
            assert list(encoder.count_all(pa.array(["a b", *batch])[1:])) == list(
                map(reference_count, batch)
            )
        assert (
            list(encoder.encode(text, False))
            == reference_tokenizer.encode(text, add_special_tokens=False).ids
        )

    given_texts = given(
        st.lists(st.sampled_from(edge_cases) | st.text(max_size=3)).map("".join)
    )
    settings(max_examples=500, deadline=None, database=None, derandomize=True)(
        given_texts(assert_matches_reference)
    )()
    assert_matches_reference(" ".join(f"{chr(n)}a{chr(n)}," for n in range(1, 0x500)))
    for char in map(
        chr, [*range(0x100), 0x1680, 0x180E, *range(0x2000, 0x2070), 0x3000]
    ):
        assert_matches_reference(f"a the{char}s the{char}{char} \nb")


@pytest.mark.parametrize(
    "token",
    [tokenizers.AddedToken("a-b"), tokenizers.AddedToken("-b", single_word=True)],
    ids=str,
)
def test_added_tokens_adjacent_to_letters_match_reference_counts(token):
    model = tokenizers.Tokenizer.from_buffer(
        read_tokenizer_file(BYTE_LEVEL_TOKENIZER).content
    )
    model.add_tokens([token])
    file = tokenizer.TokenizerFile("tokenizers", model.to_str().encode())
    text = "x a-b -b"
    assert list(file.load().count_all(pa.array([text]))) == [
        make_reference_counter(file)(text)
    ]


def test_batching_and_cache_eviction_preserve_counts(monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_WORDS", 8)
    file = read_tokenizer_file(BYTE_LEVEL_TOKENIZER)
    texts = [generate_text(n, n * n) for n in range(12)]
    encoder = file.load()
    batches = list(iter_array_batches(pa.array(texts), 200))
    counts = [n for batch in batches for n in encoder.count_all(batch)]
    assert counts == list(map(make_reference_counter(file), texts))
    assert 1 < len(batches) < len(texts)
    assert len(encoder._word_counts) <= 8


def test_cached_words_joined_by_punctuation_are_not_reencoded(monkeypatch):
    length_spy = Mock(wraps=tokenizer._length)
    merged_length_spy = Mock(wraps=tokenizer._merged_length)
    monkeypatch.setattr(tokenizer, "_length", length_spy)
    monkeypatch.setattr(tokenizer, "_merged_length", merged_length_spy)
    file = read_tokenizer_file(BYTE_LEVEL_TOKENIZER)
    words = ["one", "two", "three"]
    text = " ".join(["Start", *(f"{a}.\n{b}" for a in words for b in words)])
    assert list(file.load().count_all(pa.array([text]))) == [
        make_reference_counter(file)(text)
    ]
    # _length handles the first word and three suffixes; _merged_length handles three stems.
    assert (length_spy.call_count, merged_length_spy.call_count) == (4, 3)


def test_tokenizer_is_loaded_once_per_worker_per_run(spark, configure, out):
    configure(
        {
            "spark.sql.shuffle.partitions": str(
                3 * spark.sparkContext.defaultParallelism
            ),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    file = read_tokenizer_file(BYTE_LEVEL_TOKENIZER)
    docs_df = spark.range(500).selectExpr("id AS doc_id", "string(id) AS text")
    for log_path in (f"{out}-first", f"{out}-second"):
        count_tokens(
            docs_df, LoggingTokenizerFile(file.library, file.content, log_path)
        )
        worker_pids = Path(log_path).read_text().split()
        assert len(worker_pids) == len(set(worker_pids)) > 0


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, out):
    def run(texts, name=BYTE_LEVEL_TOKENIZER):
        docs_df = documents(spark, enumerate(texts))
        counts_df = count_tokens(docs_df, read_tokenizer_file(name), cache_dir=out)
        return (
            sorted(row.n_tokens for row in counts_df.collect()),
            spark.read.parquet(out).count(),
        )

    assert run(["a", "a", "a b"]) == ([1, 1, 2], 2)
    assert run(["a b", "a"]) == ([1, 2], 2)
    assert run(["a", "a b c", "a b c"]) == ([1, 3, 3], 3)
    assert run(["a"], "piece_bpe_32k.model") == ([1], 4)


def test_text_is_hashed_once_per_scan(spark, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    count_tokens(
        documents(spark, [(1, "a")]), read_tokenizer_file(BYTE_LEVEL_TOKENIZER)
    )
    assert [plan.count("sha2(") for plan in plans] == [1, 0, 1]


def test_text_normalised_to_null_has_null_counts(spark):
    docs_df = documents(spark, [(1, "a"), (2, "b"), (3, None)])
    counts_df = count_tokens(
        docs_df,
        read_tokenizer_file(BYTE_LEVEL_TOKENIZER),
        normalise=lambda text: F.nullif(text, F.lit("b")),
    )
    assert to_multiset(counts_df) == to_multiset(
        [(1, 1, 1), (2, None, None), (3, 0, 0)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            documents(spark, []), read_tokenizer_file(BYTE_LEVEL_TOKENIZER)
        ).collect()
        == []
    )
