import random
import re

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
)
from visitledger.llm import inverted_index
from visitledger.llm.decontamination import benchmark_overlap
from visitledger.llm.inverted_index import PositionalIndex

COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_overlap(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(1, len(words) - 12)) if words else []:
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    for doc_id, text, *_ in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for ngram_size in set(map(len, ngram_index)):
            for start in range(len(words) - ngram_size + 1):
                if item_ids := ngram_index.get(words[start : start + ngram_size]):
                    hit_positions.update(range(start, start + ngram_size))
                    matched_ids.update(item_ids)
        sorted_ids = sorted(map(str, matched_ids - {None}))
        yield doc_id, len(words), len(hit_positions), sorted_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def compute_overlap(spark, rows, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    return to_multiset(benchmark_overlap(documents(spark, rows), benchmark), *COLUMNS)


def test_edge_case_rows_and_items_match_brute_force(spark):
    passage = generate_text(30, 13)
    items = [
        (9, passage),
        (9, passage),
        (10, f"{passage} and more"),
        (11, LONG_TEXT[-139:]),
        (12, "Ünïcödé 😀"),
        (13, "ünïcödé"),
        (14, None),
        (15, "?!"),
        (None, generate_text(7, 20)),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"{passage.upper().replace(' ', ', ')} {generate_text(31, 247)}"),
        (21, f"{passage} {generate_text(31, 248)}"),
        (22, passage.rpartition(" ")[0]),
    ]
    expected = list(brute_force_overlap(rows, items))
    assert [row[-1] for row in expected[-3:]] == [True, False, False]
    assert compute_overlap(spark, rows, items) == to_multiset(expected)


def test_high_frequency_terms_match_brute_force_without_broadcast(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(inverted_index, "_QUERY_BROADCAST_BYTES", -1)
    rng = random.Random(2)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(200)))) for n in range(60)]
    items = [(n, " ".join(rng.choices("ab", k=rng.randint(8, 20)))) for n in range(12)]
    assert compute_overlap(spark, rows, items) == to_multiset(
        brute_force_overlap(rows, items)
    )


@pytest.mark.parametrize("rows, items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(spark, rows, items):
    assert compute_overlap(spark, rows, items) == to_multiset(
        brute_force_overlap(rows, items)
    )


def test_persisted_index_supports_phrase_and_proximity_queries(spark, out):
    rows = [
        (1, "x red rare fox"),
        (2, "red rare old fox"),
        (3, "red rare a b fox"),
        (4, "fox red"),
    ]
    PositionalIndex.build(documents(spark, rows), path=out)
    index = PositionalIndex.open(spark, out)
    phrases = spark.sql("SELECT 1 AS phrase, array('red', 'rare', 'fox') AS terms")
    assert to_multiset(index.search(phrases), "id", "start") == to_multiset([(1, 1)])
    assert to_multiset(index.search(phrases, slop=1), "id", "start") == to_multiset(
        [(1, 1), (2, 0)]
    )
