"""Tests for toxicity scoring. The insults and their misspellings are synthetic test data."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
)
from visitledger.llm.lexicon import LexiconTrie, max_edit_distance
from visitledger.llm.toxicity import (
    ToxicityModel,
    explain_toxicity,
    score_toxicity,
    train_toxicity,
)

INSULTS = ["blockhead", "nitwit", "numbskull", "dunce"]


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (a != b)))
    return row[-1]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.sets(st.text("abé", min_size=1, max_size=10), max_size=12),
    st.sets(st.text("abéz", min_size=1, max_size=13), max_size=40),
)
def test_trie_fuzzy_search_matches_brute_force(terms, words):
    words |= {
        edited for term in terms for edited in (f"z{term}z", f"a{term[2:]}", term)
    }
    expected = {}
    for word in words:
        distances = ((edit_distance(word, term), term) for term in terms)
        if candidates := [
            (edits, term)
            for edits, term in distances
            if edits <= max_edit_distance(term)
        ]:
            expected[word] = min(candidates)[::-1]
    assert LexiconTrie(terms).nearest(words) == expected


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(1)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    rows = list(EDGE_CASE_ROWS)
    labels = [(None, 1), (1, None), (2, 0), (2, 0), (5, 0)]
    for n in range(100, 700):
        injected_words = (
            rng.sample(INSULTS, 2) if n % 8 == 0 else ["dance"] * (n % 8 == 1)
        )
        rows.append(
            (
                n,
                " ".join(
                    [generate_text(n, 20), *injected_words, generate_text(-n * 7, 20)]
                ),
            )
        )
        labels.append((n, int(n % 8 == 0)))
    # Benign words in a heavily duplicated toxic document must not become lexicon terms.
    rows += [(n, "gardening tulips nitwit dunce") for n in range(1000, 1300)]
    labels += [(n, 1) for n in range(1000, 1300)]
    return train_toxicity(documents(spark, rows), make_labels_df(spark, labels))


def score_texts(spark, model, *texts):
    rows = score_toxicity(documents(spark, enumerate(texts)), model).collect()
    return [row.score for row in sorted(rows)]


def test_flags_misspelled_insults_but_not_similar_benign_words(spark, model):
    toxic = [
        "NITWIT, dunce!",
        "n1twit bl0ckhed",
        "nit*it numskull",
        f"{LONG_TEXT} nitwit dunce",
    ]
    clean = ["dance dance dance", "gardening tulips", generate_text(3, 50)]
    assert set(INSULTS) <= set(model.unseen)
    assert [score >= 0.5 for score in score_texts(spark, model, *toxic, *clean)] == [
        1,
        1,
        1,
        1,
        0,
        0,
        0,
    ]


def test_context_separates_abuse_from_quotation(spark, model):
    targeted, baseline, unmatched_quote, quoted, reported = score_texts(
        spark,
        model,
        "you nitwit and dunce",
        "a nitwit and dunce",
        'a " nitwit and dunce\n"',
        'a "nitwit and dunce"',
        'they wrote "you nitwit and dunce"',
    )
    assert targeted > baseline > 0.5 > quoted > reported
    assert unmatched_quote > 0.5


def test_all_edge_case_rows_are_scored_as_non_toxic(spark, model):
    rows = score_toxicity(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert to_multiset((row.doc_id,) for row in rows) == to_multiset(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score < 0.5 for row in rows)


def test_hits_include_offsets_term_and_context_weight(spark, model):
    text = 'İİ 😀 You N1TWIT. One two three four five six, they wrote "dunce"'
    (row,) = explain_toxicity(documents(spark, [(1, text)]), model).collect()
    assert [
        (text[hit.start : hit.end], hit.word, hit.term, hit.edits) for hit in row.hits
    ] == [
        ("N1TWIT", "n1twit", "nitwit", 1),
        ("dunce", "dunce", "dunce", 0),
    ]
    assert row.hits[0].context > 1 > row.hits[1].context


def test_edge_case_rows_have_no_hits_and_empty_input_returns_no_rows(spark, model):
    explained_df = explain_toxicity(documents(spark, EDGE_CASE_ROWS), model)
    assert to_multiset(explained_df) == to_multiset(
        (row[0], []) for row in EDGE_CASE_ROWS
    )
    assert explain_toxicity(documents(spark, []), model).collect() == []


def test_model_round_trips_through_json(model):
    assert ToxicityModel.from_json(model.to_json()) == model


def test_empty_training_data_uses_only_seed_terms(spark):
    seeded_model = train_toxicity(
        documents(spark, []), make_labels_df(spark, []), seed_terms=["Nitwit"]
    )
    assert [
        score >= 0.5
        for score in score_texts(spark, seeded_model, "you nitwitt", "you dunce")
    ] == [1, 0]
    assert score_texts(spark, seeded_model) == []
