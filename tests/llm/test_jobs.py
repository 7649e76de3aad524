"""Integration tests that run the jobs against the sample tables."""

import hashlib
import html
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import to_multiset, documents
from tests.support import assert_df_equal, get_sample_dir
from visitledger.llm import jobs
from visitledger.llm.__main__ import main
from visitledger.sqlspec import build_spec_sql


@pytest.mark.parametrize("name", ["exact_duplicate_groups", "benchmark_contamination"])
def test_job_matches_sql_spec(spark, name):
    sf_dir = get_sample_dir("sf0.01")
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{sf_dir}/{table}.parquet").create_view(table)
    assert_df_equal(
        getattr(jobs, name)(spark, sf_dir), connection.sql(build_spec_sql(name))
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark):
    sf_dir = get_sample_dir("sf0.1")
    scores = jobs.toxicity_scores(spark, sf_dir).filter("held_out")
    rows = scores.join(jobs.read_corpus(spark, sf_dir, "labels"), "doc_id").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives / sum(row.predicted for row in rows) > 0.9
    assert true_positives / sum(row.toxic for row in rows) > 0.8


def test_source_totals_are_within_half_a_document_of_target(spark):
    by_source = jobs.source_mix(spark, get_sample_dir("sf0.01")).groupBy(
        "source", "target"
    )
    rows = by_source.agg(F.sum("taken"), F.sum("size"), F.max("size")).collect()
    assert sum(row.target for row in rows) == pytest.approx(
        1.5 * sum(row[3] for row in rows)
    )
    assert all(
        abs(sampled_size - target) <= max_size / 2
        for _, target, sampled_size, _, max_size in rows
    )


def test_extracts_article_blocks_from_sample_pages(spark):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<b>|<br>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    sf_dir = get_sample_dir("sf0.01")
    pages = jobs.read_corpus(spark, sf_dir, "pages").collect()
    expected = [
        (row.page_id, row.url, text := extract_article_text(row.html), len(text))
        for row in pages
    ]
    assert to_multiset(jobs.page_texts(spark, sf_dir)) == to_multiset(expected)


def test_cli_writes_secrets_report(spark, tmp_path, out):
    # This is a dummy token, not a real credential.
    documents(spark, [(1, f"token={'ab' * 12}")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["document_secrets", str(tmp_path), out])
    spans = "assign:0:30,hex:6:30"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert spark.read.parquet(out).collect() == [(1, 1, 0, 1, digest, spans)]
