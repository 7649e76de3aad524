"""Credential detection using known regex patterns and sliding-window entropy.

The scan uses only column expressions, so it needs no shuffle and never persists a secret.
"""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_letters, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitledger.llm.columns import bind_once, empty_if_null, prefix_sums


@dataclass(frozen=True)
class SecretPattern:
    """A regex that flags a secret when capture ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet with its window size and entropy threshold, in bits per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Each threshold flags about 98% of random windows.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", hexdigits, 24, 3.1),
    CharacterClass("entropy_upper", ascii_uppercase + digits, 20, 3.45),
    CharacterClass("entropy_mixed", ascii_letters + digits + "+/_-", 20, 3.7),
)

# High-entropy strings that are not secrets: UUIDs, integrity hashes, placeholders, alphabets,
# and identifiers, paths or numbers made of whole words.
ALLOWLIST_PATTERNS = (
    r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z",
    r"\Asha(?:1|256|384|512)-",
    r"(?i)example|placeholder|changeme|dummy|xxxxxx",
    r"(?i)abcdefghij|0123456789",
    r"\A(?:[A-Z]?[a-z]{2,}+\d{0,2}+|(?:[A-Z]++|[a-z]?\d++|[a-z])(?![A-Za-z0-9])|[+/_=-])++\z",
)

_CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{20,}=?=?"
_WINDOWS_PER_CHUNK = 1024


def scan_secrets(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Return each row's ID and ``findings``, an array of ``kind``, ``start``, ``end`` and ``bits``.

    Matches of ``SECRET_PATTERNS`` are always reported. A run of 20 or more base64 or base64url
    characters is also reported if it has a high-entropy window in one of the ``classes`` and
    matches no ``allowed`` pattern. The first qualifying class determines ``kind``, and ``bits`` is
    the peak entropy for that class.

    Spans are 0-based, end-exclusive code point offsets and may overlap. They are sorted by start,
    with ties in ``SECRET_PATTERNS`` order and entropy findings last. Null and empty texts have no
    findings, and long texts are not truncated. Rows are scanned independently, regardless of ID or
    duplicates. Other columns are ignored, and empty input produces empty output.
    """
    text = empty_if_null(text_col)
    searches = [
        *((rule.pattern, _make_pattern_detector(rule)) for rule in SECRET_PATTERNS),
        (_CANDIDATE_PATTERN, _make_entropy_detector(classes, allowed)),
    ]
    spans = F.concat(
        *(_spans(text, order, *search) for order, search in enumerate(searches))
    )
    findings = F.transform(
        F.sort_array(spans),
        lambda span: F.struct(
            span["finding"]["kind"].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            span["finding"]["bits"].alias("bits"),
        ),
    )
    return docs.select(id_col, findings.alias("findings"))


def peak_entropy(text: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy over windows of ``char_class``, or null if none exist."""
    char_pattern = f"[{re.escape(char_class.alphabet)}]"
    max_chunk_length = char_class.window + _WINDOWS_PER_CHUNK - 1
    chunk_pattern = f"(?=({char_pattern}{{{char_class.window},{max_chunk_length}}})){char_pattern}{{1,{_WINDOWS_PER_CHUNK}}}"

    def score_chunk(chunk: Column) -> Column:
        codes = F.transform(
            F.split(chunk, ""), lambda c: F.position(c, F.lit(char_class.alphabet)) - 1
        )
        return bind_once(
            codes, lambda bound_codes: _sliding_window_entropy(bound_codes, char_class)
        )

    return F.array_max(
        F.transform(F.regexp_extract_all(text, F.lit(chunk_pattern), 1), score_chunk)
    )


def _sliding_window_entropy(codes: Column, char_class: CharacterClass) -> Column:
    """Compute the maximum window entropy incrementally.

    Entropy is log w - sum(c log c) / w, and each step changes only two of the counts c.
    """
    terms = [count * math.log2(count or 1) for count in range(char_class.window + 2)]
    term_deltas = F.lit([after - before for before, after in zip(terms, terms[1:])])

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def slide_window(acc: Column, i: Column) -> Column:
        counts = acc["counts"]
        incoming = codes[i]
        outgoing = F.get(codes, i - char_class.window)
        outgoing_delta = F.coalesce(
            F.get(term_deltas, F.get(counts, outgoing) - 1), F.lit(0.0)
        )
        total = acc["total"] + term_deltas[counts[incoming]] - outgoing_delta
        next_counts = F.transform(
            counts,
            lambda n, code: F.when(code == incoming, n + 1)
            .when(code == outgoing, n - 1)
            .otherwise(n),
        )
        min_total = F.least(acc["least"], F.when(i >= char_class.window - 1, total))
        return F.when(incoming == outgoing, acc).otherwise(
            make_state(next_counts, total, min_total)
        )

    initial_state = make_state(
        F.lit([0] * len(char_class.alphabet)), F.lit(0.0), F.lit(math.inf)
    )
    final_state = F.aggregate(
        F.sequence(F.lit(0), F.size(codes) - 1), initial_state, slide_window
    )
    return math.log2(char_class.window) - final_state["least"] / char_class.window


def _make_finding(kind: str, bits: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), bits.cast("double").alias("bits"))


def _make_pattern_detector(rule: SecretPattern) -> Callable[[Column], Column]:
    def detect(match: Column) -> Column:
        value = F.regexp_extract(match, rule.pattern, rule.group)
        return F.when(
            F.length(value) >= rule.min_length, _make_finding(rule.kind, F.lit(None))
        )

    return detect


def _make_entropy_detector(
    classes: Sequence[CharacterClass], allowed: Sequence[str]
) -> Callable[[Column], Column]:
    def check_entropy(match: Column, char_class: CharacterClass) -> Column:
        peak = peak_entropy(match, char_class)
        return bind_once(
            peak,
            lambda bits: F.when(
                bits >= char_class.min_bits, _make_finding(char_class.kind, bits)
            ),
        )

    def detect(match: Column) -> Column:
        is_allowlisted = match.rlike(
            "|".join(f"(?:{pattern})" for pattern in allowed) or "(?!)"
        )
        return F.when(
            ~is_allowlisted,
            F.coalesce(*(check_entropy(match, char_class) for char_class in classes)),
        )

    return detect


def _spans(
    text: Column, order: int, pattern: str, detector: Callable[[Column], Column]
) -> Column:
    """Return the spans of the leftmost non-overlapping matches that ``detector`` flags.

    Offsets are prefix sums of the gap and match lengths.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        end_offsets = prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        spans = F.zip_with(
            matches,
            end_offsets,
            lambda match, end: F.struct(
                (end - F.length(match)).alias("start"),
                F.lit(order).alias("order"),
                end.alias("end"),
                detector(match).alias("finding"),
            ),
        )
        flagged_spans = F.filter(spans, lambda span: span["finding"].isNotNull())
        return F.when(F.size(matches) > 0, flagged_spans).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
