"""Fuzzy matching of words against a lexicon, using Levenshtein automata and a trie.

Each word has an automaton that accepts strings within a bounded edit distance. Its state is one
bit vector per edit count, where bit i is set if the word's first i characters can be consumed
(Wu and Manber, "Fast Text Searching Allowing Errors", 1992). A single trie traversal advances all
automata together and prunes a branch as soon as none of them has an active state.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np

# A matching word can be two characters longer than its term, and its states must fit in 32 bits.
MAX_TERM_LENGTH = 29


def max_edit_distance(term: str) -> int:
    """Return the allowed edit distance, which is lower for short terms to avoid false positives."""
    return (len(term) >= 5) + (len(term) >= 8)


@dataclass
class _TrieNode:
    children: dict[str, _TrieNode] = field(default_factory=dict)
    term: str | None = None
    most_edits: int = 0


class LexiconTrie:
    def __init__(self, terms: Iterable[str]) -> None:
        terms = sorted(terms)
        self._longest = max(map(len, terms), default=0)
        if self._longest > MAX_TERM_LENGTH:
            raise ValueError(f"terms may have at most {MAX_TERM_LENGTH} characters")
        self._letters = {char: i for i, char in enumerate(sorted(set("".join(terms))))}
        self._root = _TrieNode()
        for term in terms:
            node = self._root
            for char in term:
                node = node.children.setdefault(char, _TrieNode())
                node.most_edits = max(node.most_edits, max_edit_distance(term))
            node.term = term

    def nearest(self, words: Iterable[str]) -> dict[str, tuple[str, int]]:
        """Map each word to its closest term and edit distance, omitting words with no match.

        Each term matches up to its ``max_edit_distance``. Ties are broken lexicographically.
        """
        words = [word for word in words if len(word) <= self._longest + 2]
        matches: dict[str, tuple[str, int]] = {}
        if not words or not self._letters:
            return matches
        char_masks = self._letter_places(words)
        accept_masks = np.uint32(1) << np.fromiter(map(len, words), np.uint32)

        def traverse(
            node: _TrieNode, active: np.ndarray, states: list[np.ndarray]
        ) -> None:
            if node.term:
                for edits in range(max_edit_distance(node.term) + 1):
                    for i in active[states[edits] & accept_masks[active] != 0].tolist():
                        if words[i] not in matches or edits < matches[words[i]][1]:
                            matches[words[i]] = node.term, edits
            for char, child in node.children.items():
                next_states = _advance_states(
                    states[: child.most_edits + 1],
                    char_masks[self._letters[char]][active],
                )
                if (still_active := np.flatnonzero(next_states[-1])).size:
                    traverse(
                        child,
                        active[still_active],
                        [state[still_active] for state in next_states],
                    )

        initial_states = [
            np.full(len(words), (2 << edits) - 1, np.uint32) for edits in range(3)
        ]
        traverse(self._root, np.arange(len(words)), initial_states)
        return matches

    def _letter_places(self, words: list[str]) -> np.ndarray:
        """Build a mask per lexicon character and word; bit i + 1 marks an occurrence at index i."""
        code_points = (
            np.array(words, f"U{self._longest + 2}")
            .view(np.uint32)
            .reshape(len(words), -1)
        )
        alphabet = np.fromiter(map(ord, self._letters), np.uint32)
        row_lookup = np.full(max(code_points.max(), alphabet.max()) + 1, len(alphabet))
        row_lookup[alphabet] = np.arange(len(alphabet))
        char_masks = np.zeros((len(alphabet) + 1, len(words)), np.uint32)
        for position, column in enumerate(code_points.T):
            char_masks[row_lookup[column], np.arange(len(words))] |= np.uint32(
                2 << position
            )
        return char_masks


def _advance_states(
    states: list[np.ndarray], char_masks: np.ndarray
) -> list[np.ndarray]:
    """Consume one character of a term, allowing a match, deletion, substitution or insertion."""
    next_states = [states[0] << 1 & char_masks]
    for fewer_edits, state in zip(states, states[1:]):
        next_states.append(
            state << 1 & char_masks | fewer_edits | (fewer_edits | next_states[-1]) << 1
        )
    return next_states
