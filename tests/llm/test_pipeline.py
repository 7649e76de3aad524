"""Tests for the corpus pipeline. All toxic examples are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, generate_text

BENCHMARK_PASSAGE = generate_text(50, 30)
CLEAN_ROWS = [(n, generate_text(n, 60), "abc"[n % 3]) for n in range(100, 300)]
TOXIC_ROWS = [
    (n, f"{generate_text(n, 30)} nitwit blockhead", "a") for n in range(300, 330)
]
ORIGINAL_ROW = (400, generate_text(400, 3000), "a")
EXACT_DUPLICATE_ROW = (401, ORIGINAL_ROW[1].replace(" ", "\n"), "b")
NEAR_DUPLICATE_ROW = (402, ORIGINAL_ROW[1].upper(), "c")
CONTAMINATED_ROW = (403, f"{generate_text(403, 100)} {BENCHMARK_PASSAGE}", "a")
ROWS = [
    *CLEAN_ROWS,
    *TOXIC_ROWS,
    ORIGINAL_ROW,
    EXACT_DUPLICATE_ROW,
    NEAR_DUPLICATE_ROW,
    CONTAMINATED_ROW,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(row[0], int(row in TOXIC_ROWS)) for row in ROWS]
    tables = {
        "documents": documents(spark, ROWS).select("doc_id", "text", "source"),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_PASSAGE)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_run_drops_toxic_duplicate_and_contaminated_rows_before_mixing(spark, folder):
    clean_df = documents(spark, [*CLEAN_ROWS, ORIGINAL_ROW]).select(
        "doc_id", "text", "source"
    )
    mixed_rows = corpus_pipeline.run(spark, folder).collect()
    assert to_multiset(mixed_rows) == to_multiset(
        corpus_pipeline.mix(spark, clean_df, folder)
    )
    assert sum(len(row.text.split()) for row in mixed_rows) == pytest.approx(
        1.5 * 15_000, abs=3000
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, folder, out, monkeypatch, stop_before_recording
):
    stage_calls = []

    def make_filter_stage(limit):
        def stage(spark, docs, sf_dir):
            stage_calls.append(limit)
            return docs.filter(docs.doc_id < limit)

        return f"below_{limit}", stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_filter_stage(110), make_filter_stage(103)]
    )
    stop_before_recording("below_103")
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, folder, out)
    assert to_multiset(corpus_pipeline.run(spark, folder, out)) == to_multiset(
        CLEAN_ROWS[:3]
    )
    assert stage_calls == [110, 103, 103]
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.run(spark, f"file://{folder}", out)


@pytest.mark.parametrize(
    "name, planted, dropped",
    [
        ("toxicity", [TOXIC_ROWS[0], TOXIC_ROWS[0], (None, *TOXIC_ROWS[1][1:])], []),
        ("exact_dedup", [], [0, 1, 5, 8, 9, 12]),
        ("simhash_near_dedup", [], [1, 2, 5, 8, 9, 12]),
        (
            "decontamination",
            [
                CONTAMINATED_ROW,
                (5, BENCHMARK_PASSAGE, "a"),
                (None, BENCHMARK_PASSAGE, None),
            ],
            [],
        ),
    ],
)
def test_filters_handle_edge_case_rows_and_preserve_columns(
    spark, folder, name, planted, dropped
):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, EDGE_CASE_ROWS + planted), folder
    )
    expected_df = documents(
        spark, [row for n, row in enumerate(EDGE_CASE_ROWS) if n not in dropped]
    )
    assert result_df.columns == expected_df.columns
    assert to_multiset(result_df) == to_multiset(expected_df)


def test_mixing_upsamples_edge_case_rows_unchanged(spark, folder):
    docs = documents(spark, EDGE_CASE_ROWS)
    mixed_df = corpus_pipeline.mix(spark, docs, folder)
    assert mixed_df.columns == [*docs.columns, "copy_no_"]
    input_counts = to_multiset(docs)
    output_counts = to_multiset(mixed_df.drop("copy_no_"))
    assert output_counts <= input_counts + input_counts
    assert all(
        output_counts[row] == 2 * input_counts[row]
        for row in input_counts
        if row[2] != "b"
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, folder, name, stage):
    assert stage(spark, documents(spark, []), folder).collect() == []
