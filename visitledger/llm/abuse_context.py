"""Context scoring for offensive words, to distinguish directed abuse from quoted or reported use."""

import re
from collections.abc import Sequence

# Symbols inside a word are kept because they often substitute for a letter. Quotation marks and
# newlines are separate tokens.
_TOKEN_PATTERN = re.compile(r'\w+(?:[*@$!]\w+)*|["“”„«»\n]')
_QUOTE_MARKS = frozenset('"“”„«»')

# Reported-speech cues and second-person words in English, German, French and Spanish.
_REPORTING_WORDS = frozenset(
    """said says wrote writes called calling quote quoted word words term slur insult
    sagte schrieb nannte zitat wort begriff
    dit écrit traité cité mot terme
    dijo escribió llamó palabra término""".split()
)
_SECOND_PERSON_WORDS = frozenset("""you your yours yourself
    du dich dir dein deine
    tu toi vous votre
    tú eres usted sois""".split())

CONTEXT_WINDOW = 6
_QUOTED, _REPORTED, _ADDRESSED = 0.25, 0.5, 1.5


def tokenize_text(text: str) -> list[str]:
    return _TOKEN_PATTERN.findall(text.lower())


def get_token_spans(text: str) -> list[tuple[int, int]]:
    """Return each token's span in the original text, even if lowercasing changes its length."""
    source_offsets = [offset for offset, char in enumerate(text) for _ in char.lower()]
    matches = _TOKEN_PATTERN.finditer(text.lower())
    return [
        (source_offsets[m.start()], source_offsets[m.end() - 1] + 1) for m in matches
    ]


def compute_context_scores(
    tokens: Sequence[str], hit_positions: Sequence[int]
) -> list[float]:
    """Return an abuse score for each token in ``hit_positions``, relative to a baseline of 1.

    Enclosing quotation marks and a reporting word within ``CONTEXT_WINDOW`` tokens each lower the
    score. A second-person word in that window raises it, unless the hit is quoted or reported.
    """
    quoted_positions = _find_quoted_positions(tokens)
    scores = []
    for position in hit_positions:
        window = tokens[
            max(0, position - CONTEXT_WINDOW) : position + CONTEXT_WINDOW + 1
        ]
        score = _QUOTED if position in quoted_positions else 1.0
        if not _REPORTING_WORDS.isdisjoint(window):
            score *= _REPORTED
        elif position not in quoted_positions and not _SECOND_PERSON_WORDS.isdisjoint(
            window
        ):
            score *= _ADDRESSED
        scores.append(score)
    return scores


def _find_quoted_positions(tokens: Sequence[str]) -> set[int]:
    """Return the positions of quoted tokens.

    A quotation must close on the same line, so an unmatched quotation mark cannot lower a score.
    """
    positions: set[int] = set()
    if _QUOTE_MARKS.isdisjoint(tokens):
        return positions
    quote_start = None
    for position, token in enumerate(tokens):
        if token == "\n":
            quote_start = None
        elif token in _QUOTE_MARKS and quote_start is None:
            quote_start = position
        elif token in _QUOTE_MARKS:
            positions.update(range(quote_start, position))
            quote_start = None
    return positions
