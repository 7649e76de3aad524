"""A positional inverted index, stored as a table, with phrase and proximity search."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitledger.functions.text import ColumnOrName
from visitledger.llm.columns import empty_if_null, row_key
from visitledger.llm.rows import apply_bloom_filter
from visitledger.operators.joins import estimate_input_bytes, join_skewed
from visitledger.sources.workspace import materialize, new_scratch_path, write_table

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

# Sentinel term appended to every document, so its position equals the document's word count.
_END_SENTINEL = ""

# Query-side tables are broadcast up to this stored size. Larger ones use a shuffle join.
_QUERY_BROADCAST_BYTES = 8 * 2**20


def extract_terms(text: ColumnOrName) -> Column:
    """Tokenize text into index terms, lowercasing only ASCII letters. Null yields no terms."""
    return F.transform(_words(text), lambda word: _ascii_lower(word))


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index with one posting per word occurrence.

    Each posting has ``term``, ``doc`` (a row key), ``id`` and a zero-based ``position``. Postings
    stay in their document's partition, so building the index does not shuffle them and a frequent
    term's posting list is spread across all files.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        vocabulary: DataFrame | None = None,
        path: str | None = None,
    ) -> PositionalIndex:
        """Index full texts. If the query terms are known, pass ``vocabulary`` to skip all others."""
        words = F.concat(_words(text_col), F.array(F.lit(_END_SENTINEL)))
        tokenized = docs.select(
            row_key(id_col, text_col).alias("doc"),
            F.col(id_col).alias("id"),
            words.alias("words"),
        )
        postings = tokenized.select(
            "doc", "id", F.posexplode("words").alias("position", "term")
        )
        postings = postings.withColumn("term", _ascii_lower(F.col("term")))
        if vocabulary is not None:
            sentinel = docs.sparkSession.range(1).select(F.lit(_END_SENTINEL))
            indexed_terms = vocabulary.toDF("term").union(sentinel).distinct()
            postings = join_queries(postings, indexed_terms, "term", "left_semi")
        return cls(
            write_table(
                postings, path or new_scratch_path(docs.sparkSession, "postings")
            )
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        return cls(spark.read.parquet(path))

    def lengths(self) -> DataFrame:
        """Return ``doc``, ``id`` and ``n_words`` for every indexed row."""
        sentinels = self.postings.filter(F.col("term") == _END_SENTINEL)
        return sentinels.select(
            "doc", "id", F.col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return ``doc``, ``id``, ``phrase``, ``start`` and ``length`` for every phrase match.

        ``phrases`` must have a unique key ``phrase`` and an array ``terms``. Matching is exact when
        ``slop`` is 0. Otherwise each term may be up to ``slop`` words from its expected position
        relative to the phrase's rarest term. A phrase without terms never matches.

        The rarest term generates candidate start positions, and the second rarest prunes nearly all
        false positives. The longer posting lists of the other terms are shuffled only for the
        remaining documents.
        """
        terms = self._by_rarity(phrases)
        rarity = F.col("rarity")
        candidates = join_queries(
            self.postings, terms.filter(rarity == 1), "term"
        ).select(
            "doc",
            "id",
            "phrase",
            (F.col("position") - F.col("offset")).alias("start"),
            "length",
        )
        candidates = materialize(candidates, "phrase-starts")
        pruned = _intersect_postings(
            candidates, self.postings, terms.filter(rarity == 2), slop
        )
        doc_postings = apply_bloom_filter(self.postings, "doc", pruned)
        return _intersect_postings(
            pruned, doc_postings, terms.filter(rarity > 2), slop
        ).distinct()

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's terms and offsets, ranked by posting count (1 is the rarest)."""
        terms = phrases.select(
            "phrase",
            F.size("terms").alias("length"),
            F.posexplode("terms").alias("offset", "term"),
        )
        term_counts = join_skewed(
            terms, self.postings.groupBy("term").count(), ["term"]
        )
        window = Window.partitionBy("phrase").orderBy(
            F.col("count").asc_nulls_first(), "offset"
        )
        ranked = term_counts.withColumn("rarity", F.row_number().over(window))
        return materialize(ranked.drop("count"), "phrase-terms")


def join_queries(
    rows: DataFrame, queries: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a query-side table, broadcasting it when small to avoid shuffling ``rows``."""
    if estimate_input_bytes(queries) <= _QUERY_BROADCAST_BYTES:
        return rows.join(F.broadcast(queries), key, how)
    return join_skewed(rows, queries, [key], how)


def _intersect_postings(
    starts: DataFrame, postings: DataFrame, terms: DataFrame, slop: int
) -> DataFrame:
    """Keep the candidate starts where each given term occurs within ``slop`` of its offset."""
    term_postings = join_queries(postings, terms.select("term"), "term", "left_semi")
    if slop:
        slop_positions = F.sequence(F.col("position") - slop, F.col("position") + slop)
        term_postings = term_postings.withColumn("position", F.explode(slop_positions))
    expected = join_queries(starts, terms.drop("length"), "phrase").withColumn(
        "position", F.col("start") + F.col("offset")
    )
    missing = expected.join(term_postings, ["position", "doc", "term"], "left_anti")
    matched = starts.join(missing, ["start", "doc", "phrase"], "left_anti")
    return materialize(matched.select(starts.columns), "phrase-starts")


def _words(text: ColumnOrName) -> Column:
    return F.regexp_extract_all(empty_if_null(text), F.lit(_WORD_PATTERN), 0)


def _ascii_lower(word: Column) -> Column:
    """Lowercase ASCII letters only.

    ``lower`` is much faster than ``translate`` but also changes non-ASCII letters, so it is used
    only for pure ASCII words.
    """
    is_ascii = F.octet_length(word) == F.length(word)
    translated = F.translate(word, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(word)).otherwise(translated)
