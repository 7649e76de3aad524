"""Toxicity scoring with a learnt lexicon, fuzzy matching and context weighting.

Each labelled document contributes evidence for its words: positive if toxic, negative if clean.
Words with high enough log odds form the lexicon. The words within a small edit distance of a term
show whether its variants tend to be abusive or benign, which sets the log odds of unseen variants.
Logistic calibration converts the evidence in a text into a score.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from visitledger.llm.abuse_context import (
    compute_context_scores,
    get_token_spans,
    tokenize_text,
)
from visitledger.llm.batches import iter_text_batches
from visitledger.llm.columns import bind_once, empty_if_null
from visitledger.llm.lexicon import MAX_TERM_LENGTH, LexiconTrie
from visitledger.llm.sampling import sample_by_hash
from visitledger.sources.workspace import materialize

# Priors: a lexicon has about this many terms, documents with a term are clean a tenth as often
# as those with any other word, and most variants at edit distance one or two are abusive.
_EXPECTED_TERMS = 100
_CLEAN_RATIO = 0.1
_VARIANT_SHARES = (0.9, 0.6)
_SEED_LOG_ODDS = 6.0
_MIN_TERM_LOG_ODDS = -1.0

# Intercept, evidence weight and length weight. By default, one confident hit is borderline toxic.
_DEFAULT_CALIBRATION = (-4.0, 6.0, 0.0)
_CALIBRATION_REGULARIZATION = 0.5
_BATCH_CHARS = 3_000_000

_HIT_SPAN_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "word": pa.string(),
        "term": pa.string(),
        "edits": pa.int32(),
        "odds": pa.float64(),
        "context": pa.float64(),
    }
)


class _Hit(NamedTuple):
    word: str
    term: str
    edits: int
    odds: float
    context: float


@dataclass(frozen=True)
class ToxicityModel:
    """Log odds that each word is abusive, and the coefficients that map evidence to a score.

    ``words`` holds the terms and the variants seen in training. ``unseen`` maps each term to the
    log odds of other words at edit distances one and two.
    """

    words: dict[str, float]
    unseen: dict[str, Sequence[float]]
    curve: Sequence[float] = _DEFAULT_CALIBRATION

    def score(self, text_col: str) -> Column:
        """Return a toxicity score from 0 to 1 for each text."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            chunks = iter_text_batches(texts, _BATCH_CHARS)
            features = [
                row
                for chunk in chunks
                for row in self.features(chunk, [0.0] * len(chunk))
            ]
            return pa.array(_sigmoid(np.reshape(features, (-1, 3)) @ self.curve))

        return toxicity(F.make_valid_utf8(empty_if_null(text_col)))

    def hits(self, text_col: str) -> Column:
        """Return each text's lexicon matches, in the format described in ``explain_toxicity``."""
        return_type = pa.list_(_HIT_SPAN_TYPE)

        @F.arrow_udf(from_arrow_type(return_type))
        def toxic_words(texts: pa.Array) -> pa.Array:
            chunks = iter_text_batches(texts, _BATCH_CHARS)
            return pa.array(
                [row for chunk in chunks for row in self._placed_hits(chunk)],
                return_type,
            )

        return toxic_words(F.make_valid_utf8(empty_if_null(text_col)))

    def features(
        self, texts: Sequence[str], label_contributions: Iterable[float]
    ) -> Iterator[list[float]]:
        """Yield calibration features, excluding each training text's own label (leave-one-out)."""
        for (n_tokens, hits), label_contribution in zip(
            self._search(texts), label_contributions
        ):
            context_scores = defaultdict(list)
            for hit in hits.values():
                context_scores[hit.word, hit.odds].append(hit.context)
            # Repeats of one word are weaker evidence than several distinct words.
            evidence = sum(
                _sigmoid(log_odds - label_contribution)
                * sum(scores)
                / math.sqrt(len(scores))
                for (_, log_odds), scores in context_scores.items()
            )
            yield [1.0, math.log1p(evidence), math.log1p(n_tokens / 1000)]

    def to_json(self) -> str:
        return json.dumps(asdict(self), ensure_ascii=False)

    @classmethod
    def from_json(cls, text: str) -> ToxicityModel:
        return cls(**json.loads(text))

    def _search(self, texts: Sequence[str]) -> Iterator[tuple[int, dict[int, _Hit]]]:
        """Yield each text's token count and its hits keyed by token position."""
        tokenized = [tokenize_text(text) for text in texts]
        matches = {
            word: (
                word,
                term,
                edits,
                self.words.get(word, self.unseen[term][edits - 1]),
            )
            for word, (term, edits) in self._trie.nearest(
                set().union(*tokenized)
            ).items()
        }
        for tokens in tokenized:
            hits = {}
            if not matches.keys().isdisjoint(tokens):
                positions = [
                    pos for pos, token in enumerate(tokens) if token in matches
                ]
                for pos, context in zip(
                    positions, compute_context_scores(tokens, positions)
                ):
                    hits[pos] = _Hit(*matches[tokens[pos]], context)
            yield len(tokens), hits

    def _placed_hits(self, texts: Sequence[str]) -> Iterator[list[tuple]]:
        for text, (_, hits) in zip(texts, self._search(texts)):
            spans = get_token_spans(text) if hits else []
            yield [(*spans[pos], *hit) for pos, hit in hits.items()]

    @cached_property
    def _trie(self) -> LexiconTrie:
        return LexiconTrie(self.unseen)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    seed_terms: Iterable[str] = (),
    max_examples: int = 50_000,
    max_terms: int = 2_000,
    max_variants: int = 100_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled documents, sampled by a hash of their ids.

    The model holds the ``seed_terms``, at most ``max_terms`` learnt terms and their
    ``max_variants`` most frequent variants. Null ids and labels are dropped, and an id with
    conflicting labels is treated as toxic. Duplicates and most near-duplicates count once.
    Without labels, only the seed terms are used.
    """
    examples = _sample_training_examples(
        docs, labels, max_examples, id_col, text_col, label_col
    )
    counts = examples.mapInArrow(_count_words, "word string, toxic long, clean long")
    vocabulary = materialize(
        counts.groupBy("word").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        ),
        "word-labels",
    )
    n_words, n_toxic, n_clean = vocabulary.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    evidence = _LabelEvidence(
        ((n_toxic or 0) + 1) / ((n_toxic or 0) + (n_clean or 0) + 2)
    )

    prior = _logit(min(0.05, _EXPECTED_TERMS / max(n_words, 1)))
    scored_words = vocabulary.withColumn(
        "odds", prior + evidence.of(F.col("toxic"), F.col("clean"))
    )
    candidates = scored_words.where(
        (F.col("odds") >= _MIN_TERM_LOG_ODDS)
        & (F.col("toxic") > 1)
        & F.length("word").between(2, MAX_TERM_LENGTH)
    )
    top_terms = (
        candidates.orderBy(F.desc("odds"), "word")
        .limit(max_terms)
        .select("word", "odds")
    )
    terms = dict(top_terms.collect()) | {
        term.lower(): _SEED_LOG_ODDS for term in seed_terms
    }

    model = _build_model_with_variants(
        terms, _find_spelling_variants(vocabulary, terms, max_variants), evidence
    )
    return replace(model, curve=_fit_calibration(model, examples, evidence))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and a toxicity ``score`` from 0 to 1, based only on its full text.

    Null and empty texts are scored as texts with no hits. Rows are scored independently, regardless
    of ids or duplicates. Other columns are ignored. Empty input gives empty output.
    """
    return docs.select(id_col, model.score(text_col).alias("score"))


def explain_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and ``hits``, the words that contribute to its score, in text order.

    A hit has ``start`` and ``end`` (zero-based code point offsets, end exclusive), the ``word``,
    the lexicon ``term``, the ``edits`` between them, the log ``odds`` that the word is abusive, and
    its ``context`` score: below 1 if quoted or reported, above 1 if directed at someone.

    Null and empty texts have no hits, and long texts are not truncated. Rows are searched
    independently, regardless of ids or duplicates. Other columns are ignored. Empty input gives
    empty output.
    """
    return docs.select(id_col, model.hits(text_col).alias("hits"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all their columns."""
    return docs.where(model.score(text_col) < threshold)


@dataclass(frozen=True)
class _LabelEvidence:
    """Evidence from a word's label counts, relative to the base rate of toxic documents."""

    usual_share: float

    @property
    def term_share(self) -> float:
        return 1 - (1 - self.usual_share) * _CLEAN_RATIO

    def of[Count: (int, Column)](
        self, n_toxic: Count, n_clean: Count
    ) -> float | Column:
        """Return the log-likelihood ratio that a word with these counts is a lexicon term."""
        return n_toxic * math.log(
            self.term_share / self.usual_share
        ) + n_clean * math.log(_CLEAN_RATIO)

    def terms_among(self, words: Sequence[Row]) -> float:
        """Estimate how many of these words are terms from their toxic document rates."""
        excess = sum(
            word.toxic / (word.toxic + word.clean) - self.usual_share for word in words
        )
        return min(len(words), max(0.0, excess / (self.term_share - self.usual_share)))


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    limit: int,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    """Sample rows of ``text`` and ``toxic``, deduplicated by word-trigram MinHash and label."""
    valid_labels = (
        labels.select(id_col, F.col(label_col).cast("boolean"))
        .toDF("id", "toxic")
        .dropna()
    )
    valid_labels = valid_labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
    sample = F.broadcast(sample_by_hash(valid_labels, limit, "id"))
    texts = docs.select(
        F.col(id_col).alias("id"), empty_if_null(text_col).alias("text")
    )

    def compute_minhash(words: Column) -> Column:
        def hash_trigram(word: Column, pos: Column) -> Column:
            return F.xxhash64(word, F.get(words, pos + 1), F.get(words, pos + 2))

        return F.array_min(F.transform(words, hash_trigram))

    minhash = bind_once(F.split("text", " "), compute_minhash).alias("family")
    text = F.make_valid_utf8(F.min("text")).alias("text")
    deduplicated = texts.join(sample, "id").groupBy(minhash, "toxic").agg(text)
    return materialize(deduplicated.drop("family"), "examples")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"word": pa.string(), "toxic": pa.int64(), "clean": pa.int64()})
    for batch in batches:
        labels = iter(batch["toxic"].to_pylist())
        for texts in iter_text_batches(batch["text"], _BATCH_CHARS):
            toxic, clean = Counter(), Counter()
            for text, is_toxic in zip(texts, labels):
                (toxic if is_toxic else clean).update(set(tokenize_text(text)))
            yield pa.record_batch(
                [[*toxic], [*toxic.values()], [0] * len(toxic)], schema=schema
            )
            yield pa.record_batch(
                [[*clean], [0] * len(clean), [*clean.values()]], schema=schema
            )


def _find_spelling_variants(
    vocabulary: DataFrame, terms: Iterable[str], limit: int
) -> list[Row]:
    """Return the most frequent variants with their counts, nearest ``term`` and ``edits``."""
    trie = LexiconTrie(terms)
    match_schema = pa.schema({"term": pa.string(), "edits": pa.int64()})

    def match_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].to_pylist()
            matches = trie.nearest(words)
            if indices := [i for i, word in enumerate(words) if word in matches]:
                columns = [
                    *batch.take(indices).columns,
                    *zip(*(matches[words[i]] for i in indices)),
                ]
                yield pa.record_batch(
                    columns, schema=pa.unify_schemas([batch.schema, match_schema])
                )

    matched_words = vocabulary.mapInArrow(
        match_terms, f"{vocabulary.schema.toDDL()}, term string, edits long"
    )
    frequency_desc = (F.col("toxic") + F.col("clean")).desc()
    return (
        matched_words.where(F.col("edits") > 0)
        .orderBy(frequency_desc, "word")
        .limit(limit)
        .collect()
    )


def _build_model_with_variants(
    terms: dict[str, float], variants: list[Row], evidence: _LabelEvidence
) -> ToxicityModel:
    variant_groups = defaultdict(list)
    for variant in variants:
        variant_groups[variant.term, variant.edits].append(variant)

    def estimate_log_odds(term: str, edits: int) -> float:
        observed = variant_groups[term, edits]
        abusive_rate = (_VARIANT_SHARES[edits - 1] + evidence.terms_among(observed)) / (
            1 + len(observed)
        )
        return _logit(abusive_rate * _sigmoid(terms[term]))

    unseen_log_odds = {
        term: [estimate_log_odds(term, 1), estimate_log_odds(term, 2)] for term in terms
    }
    seen_log_odds = {
        variant.word: unseen_log_odds[variant.term][variant.edits - 1]
        + evidence.of(variant.toxic, variant.clean)
        for variant in variants
    }
    return ToxicityModel(seen_log_odds | terms, unseen_log_odds)


def _fit_calibration(
    model: ToxicityModel, examples: DataFrame, evidence: _LabelEvidence
) -> list[float]:
    """Fit a logistic regression with damped Newton steps, regularised towards the defaults."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label_contributions = (
                evidence.of(int(toxic), int(not toxic))
                for toxic in batch["toxic"].to_pylist()
            )
            chunks = iter_text_batches(batch["text"], _BATCH_CHARS)
            rows = [
                row
                for texts in chunks
                for row in model.features(texts, label_contributions)
            ]
            features = pa.array(rows, pa.list_(pa.float64()))
            yield pa.record_batch({"inputs": features, "toxic": batch["toxic"]})

    rows = sorted(
        examples.mapInArrow(
            extract_features, "inputs array<double>, toxic boolean"
        ).collect()
    )
    features = np.reshape([row.inputs for row in rows], (-1, 3))
    labels = np.array([row.toxic for row in rows], float)
    weights = np.array(_DEFAULT_CALIBRATION)
    for _ in range(100):
        scores = _sigmoid(features @ weights)
        gradient = features.T @ (scores - labels) + _CALIBRATION_REGULARIZATION * (
            weights - _DEFAULT_CALIBRATION
        )
        hessian = (
            features.T * scores * (1 - scores)
        ) @ features + _CALIBRATION_REGULARIZATION * np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return weights.round(6).tolist()


def _sigmoid(log_odds: float | np.ndarray) -> float | np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
