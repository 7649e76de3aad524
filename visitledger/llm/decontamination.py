"""Benchmark decontamination of training documents using a positional inverted index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitledger.llm.columns import row_key
from visitledger.llm.inverted_index import PositionalIndex, join_queries, extract_terms
from visitledger.llm.rows import anti_join_keys
from visitledger.operators.joins import join_lookup
from visitledger.sources.workspace import materialize


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_words: int = 13,
    slop: int = 0,
    min_percent: int = 5,
) -> DataFrame:
    """Measure each document's n-gram overlap with a benchmark.

    Returns the id, ``n_words``, ``n_hit``, ``item_ids``, ``contaminated`` and ``row_key`` per row.

    ``benchmark`` must have ``item_id`` and ``text``. Items are searched as n-grams of
    ``window_words`` words, or whole if shorter. ``n_hit`` counts the words covered by any match. A
    document is contaminated if it has matches covering at least ``min_percent`` of its words.
    ``item_ids`` are sorted as strings. ``slop`` allows proximity matches, as in
    ``PositionalIndex.search``.

    Null and empty texts in either input have no words, and long texts are not truncated. Rows with
    null or duplicate ids are evaluated on their own text, and duplicate rows get the same result.
    Duplicate items count once. Items with a null id can match but are omitted from ``item_ids``.
    Other columns are ignored. An empty benchmark matches nothing, and empty ``docs`` produces an
    empty result.
    """
    ngrams = _build_benchmark_ngrams(benchmark, window_words)
    phrases = ngrams.select("phrase", "terms").distinct()
    index = PositionalIndex.build(
        docs,
        id_col=id_col,
        text_col=text_col,
        vocabulary=ngrams.select(F.explode("terms")),
    )
    matches = index.search(phrases, slop)

    item_hits = join_queries(matches, ngrams.select("phrase", "item_id"), "phrase")
    items = item_hits.groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    doc_hits = materialize(
        _count_covered_words(matches).join(items, "doc"), "benchmark-hits"
    )

    n_hit = F.coalesce("n_hit", F.lit(0))
    return join_lookup(index.lengths(), doc_hits, ["doc"]).select(
        F.col("id").alias(id_col),
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
        F.col("doc").alias("row_key"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    **options: int,
) -> DataFrame:
    """Drop the rows that ``benchmark_overlap`` flags as contaminated, preserving all columns."""
    overlap = benchmark_overlap(
        docs, benchmark, id_col=id_col, text_col=text_col, **options
    )
    contaminated_keys = overlap.filter("contaminated").select("row_key").distinct()
    return anti_join_keys(docs, row_key(id_col, text_col), contaminated_keys)


def _build_benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct n-grams (``terms``) per ``item_id``, with their hash as ``phrase``."""
    items = benchmark.select(
        F.col("item_id").cast("string"), extract_terms("text").alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    slices = F.transform(starts, lambda start: F.slice("words", start, window_words))
    ngrams = items.select("item_id", F.explode(slices).alias("terms")).filter(
        F.size("terms") > 0
    )
    phrase_key = F.unhex(F.substring(F.sha2(F.array_join("terms", " "), 256), 1, 32))
    return materialize(
        ngrams.distinct().withColumn("phrase", phrase_key), "benchmark-windows"
    )


def _count_covered_words(matches: DataFrame) -> DataFrame:
    """Count the words covered by matches in each document, without double-counting overlaps."""
    end = F.col("start") + F.col("length")
    doc_window = Window.partitionBy("doc").orderBy("start", "length")
    prev_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    n_added = F.greatest(end - F.greatest("start", prev_max_end), F.lit(0))
    return (
        matches.withColumn("added", n_added)
        .groupBy("doc")
        .agg(F.sum("added").alias("n_hit"))
    )
