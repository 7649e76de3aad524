"""License detection by sentence matching.

Sentences with legal keywords are normalised and mapped to IDs. Ordered rules then match sequences
of IDs, which detects added, removed or reordered clauses while ignoring comment markers, line
breaks and names. The approach follows German, Manabe and Inoue, "A Sentence-Matching Method for
Automatic License Identification of Source Code Files" (ASE 2010).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitledger.llm.columns import bind_once, empty_if_null
from visitledger.llm.license_rules import (
    CATEGORIES,
    LEGAL_KEYWORDS,
    NEUTRAL_PATTERNS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN = "unknown"

_SENTENCE_END_PATTERN = r"(?:\.|(?<![!?])[!?])\s|\n[ \t\r/*#]*\n"

# A lookahead on the first letter avoids trying every keyword at most positions.
_KEYWORD_INITIALS = "".join(sorted({keyword[0] for keyword in LEGAL_KEYWORDS}))
_LEGAL_KEYWORD_PATTERN = f"(?i)(?=[{_KEYWORD_INITIALS}])(?:{'|'.join(LEGAL_KEYWORDS)})"


def scan_licenses(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Return each row's ID, ``licenses``, ``category``, ``sentence_ids`` and ``unmatched``.

    ``licenses`` holds distinct SPDX identifiers in order of appearance. ``unmatched`` holds the IDs
    of non-boilerplate legal sentences that matched no rule and need review. ``category`` is that of
    the most restrictive license. If no license is found, it is ``reserved`` for "all rights
    reserved", ``unknown`` if any sentence is unmatched, and ``none`` otherwise. When several rules
    match a sentence, the earliest takes precedence.

    Null and empty texts have no licenses, and long texts are not truncated. Rows are scanned
    independently, regardless of ID or duplicates. Other columns are ignored, and empty input
    produces empty output.
    """
    sentence_ids = _identify_sentences(empty_if_null(text_col), sentences)
    identified_df = docs.select(
        F.col(id_col).alias("id"), sentence_ids.alias("sentence_ids")
    )
    rewritten_df = identified_df.withColumn(
        "rewritten", _apply_rules(F.col("sentence_ids"), rules)
    )
    unmatched_ids = F.regexp_extract_all("rewritten", F.lit("<(.+?)>"), 1)
    matched_df = rewritten_df.withColumns(
        {
            "licenses": F.array_distinct(
                F.regexp_extract_all("rewritten", F.lit(r"\[(.+?)]"), 1)
            ),
            "unmatched": F.array_except(unmatched_ids, F.lit(list(NEUTRAL_PATTERNS))),
        }
    )
    return matched_df.select(
        F.col("id").alias(id_col),
        "licenses",
        _classify_licenses(rules),
        "sentence_ids",
        "unmatched",
    )


def _identify_sentences(text: Column, patterns: Mapping[str, str]) -> Column:
    def match_clauses(sentence: Column) -> Column:
        """Return the IDs of all clauses found in the sentence, ordered by end offset."""
        prefixes = (
            F.regexp_extract(sentence, f"^.*?(?:{pattern})", 0)
            for pattern in patterns.values()
        )
        end_offsets = F.array(*map(F.length, prefixes))
        candidates = F.arrays_zip(
            end_offsets.alias("place"), F.lit(list(patterns)).alias("name")
        )
        matched_ids = F.sort_array(
            F.filter(candidates, lambda clause: clause["place"] > 0)
        )["name"]
        return bind_once(
            matched_ids,
            lambda ids: F.when(F.size(ids) > 0, ids).otherwise(F.lit([UNKNOWN])),
        )

    legal_sentences = F.filter(
        F.split(text, _SENTENCE_END_PATTERN),
        lambda sentence: sentence.rlike(_LEGAL_KEYWORD_PATTERN),
    )
    sentence_ids = F.flatten(
        F.transform(
            legal_sentences,
            lambda sentence: bind_once(_normalise(sentence), match_clauses),
        )
    )
    return F.when(text.rlike(_LEGAL_KEYWORD_PATTERN), sentence_ids).otherwise(F.array())


def _normalise(sentence: Column) -> Column:
    us_spelling = F.replace(F.lower(sentence), F.lit("licenc"), F.lit("licens"))
    without_periods = F.regexp_replace(us_spelling, r"(?<!\d)\.|\.(?!\d)", " ")
    return F.trim(F.regexp_replace(without_periods, r"[^\p{L}\d.]+", " "))


def _apply_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Serialize the IDs as ``<a><b>...`` and replace each rule's sequence with ``[license]``."""
    rule_sequences = F.lit(
        ["".join(f"<{name}>" for name in rule.sentences.split()) for rule in rules]
    )
    licenses = F.lit([f"[{rule.license}]" for rule in rules])
    return F.aggregate(
        F.arrays_zip(rule_sequences.alias("run"), licenses.alias("license")),
        F.array_join(
            F.transform(sentence_ids, lambda name: F.printf(F.lit("<%s>"), name)), ""
        ),
        lambda acc, rule: F.replace(acc, rule["run"], rule["license"]),
    )


def _classify_licenses(rules: Sequence[LicenseRule]) -> Column:
    def match_category(category: str) -> Column:
        category_licenses = F.lit(
            [rule.license for rule in rules if rule.category == category]
        )
        return F.when(
            F.arrays_overlap("licenses", category_licenses.cast("array<string>")),
            category,
        )

    return F.coalesce(
        *map(match_category, CATEGORIES),
        F.when(F.array_contains("sentence_ids", "rights-reserved"), "reserved"),
        F.when(F.size("unmatched") > 0, UNKNOWN),
        F.lit("none"),
    ).alias("category")
