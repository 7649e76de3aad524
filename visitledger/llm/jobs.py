"""Jobs that run the operators with production settings on a folder of ``<table>.parquet`` tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.llm.decontamination import benchmark_overlap
from visitledger.llm.exact_dedup import find_exact_duplicates
from visitledger.llm.html_extraction import extract_main_text, train_extractor
from visitledger.llm.license_scan import scan_licenses
from visitledger.llm.mixing import plan_mix, assign_round_robin_weights
from visitledger.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from visitledger.llm.simhash import simhash_components
from visitledger.llm.token_counts import count_tokens
from visitledger.llm.tokenizer import TokenizerFile
from visitledger.llm.toxicity import (
    ToxicityModel,
    explain_toxicity,
    score_toxicity,
    train_toxicity,
)
from visitledger.sources.tables import table_path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.5
NEAR_DUPLICATE_OPTIONS = {"shingle_words": 3, "max_bits": 2}
CONTAMINATION_OPTIONS = {"window_words": 13, "min_percent": 5}
MIX_OPTIONS = {"volume": 1.5, "max_epochs": 2.0, "round_last": True}
SOURCE_WEIGHTS = (3, 1, 2)


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def fit_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the folder's labels, excluding the 20% holdout set."""
    train_labels = read_corpus(spark, folder, "labels").filter(~_is_held_out())
    return train_toxicity(read_corpus(spark, folder), train_labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity. ``held_out`` flags the rows reserved for evaluation."""
    scores = score_toxicity(
        read_corpus(spark, folder), fit_toxicity_model(spark, folder)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def toxic_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position, term and context of each word that contributes to a toxicity score."""
    explanations = explain_toxicity(
        read_corpus(spark, folder), fit_toxicity_model(spark, folder)
    )
    return explanations.select("doc_id", F.inline("hits"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses declared in each document and how restrictive they are."""
    return scan_licenses(read_corpus(spark, folder))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's duplicate group, ignoring whitespace, and the document to keep."""
    return find_exact_duplicates(read_corpus(spark, folder)).drop("row_key")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap, with a digest of the matched item ids."""
    overlap = benchmark_overlap(
        read_corpus(spark, folder),
        read_corpus(spark, folder, "benchmark"),
        **CONTAMINATION_OPTIONS,
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the words sampled per document (``taken``) to approximate each source's target."""
    docs = read_corpus(spark, folder)
    plan = plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), **MIX_OPTIONS
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    return simhash_components(
        read_corpus(spark, folder), **NEAR_DUPLICATE_OPTIONS
    ).drop("row_key")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_corpus(spark, folder, "pages")
    extracted = extract_main_text(pages, train_extractor(pages))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end`` spans.

    The per-kind counts and the digest cover only the kinds in ``SECRET_PATTERNS``.
    """

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    known_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(read_corpus(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_findings(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def document_token_counts(
    spark: SparkSession,
    folder: str,
    *,
    tokenizer: str = DEFAULT_TOKENIZER,
    limit: int = 1024,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those over the context ``limit``."""
    docs = read_corpus(spark, folder)
    counts = count_tokens(docs, TokenizerFile.read(tokenizer), cache_dir=cache_dir)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
