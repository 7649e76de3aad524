"""Tokenizers that travel with the tasks: ``.json`` of tokenizers, ``.model`` of SentencePiece."""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache, partial
from importlib import metadata
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

_LIBRARY_BY_SUFFIX = {".json": "tokenizers", ".model": "sentencepiece"}

# Byte-level tokens never reach over a space that follows a visible character.
_SAFE_SPLIT_PATTERN = re.compile(r" (?<=[^\s\u180e] )")
_SPACE_AFTER_INVISIBLE = r"[\pZ\pC] "
_REMEMBERED_WORDS = 500_000
_PIECE_CACHE_SIZE = 50_000
_MARKUP_CACHE_SIZE = 256

# Latin or Cyrillic letters, and the signs after them, are one pre-token each.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏЀ-џ"
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]*)([.,;:!?]*)")

# Nor do tokens reach from such letters into a digit, a sign or a line break.
_STEM_SUFFIX_PATTERN = (
    rf"(?s)^(?P<stem>[{_LETTERS}]+)(?P<ending>[\t\n\r0-9[:punct:]’”»…–—].*)"
)

# Byte-level vocabularies write the bytes that do not print as the characters from 256 on.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE_BYTES.index(n) if n in _UNPRINTABLE_BYTES else n)
    for n in range(256)
)


@dataclass(frozen=True)
class TokenizerFile:
    library: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, name: str | os.PathLike) -> TokenizerFile:
        """Read a file on this machine. A relative name starts at ``$TOKENIZER_DIR``, if set."""
        path = Path(os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in _LIBRARY_BY_SUFFIX:
            raise ValueError(
                f"{path} must end in one of {', '.join(_LIBRARY_BY_SUFFIX)}"
            )
        return cls(_LIBRARY_BY_SUFFIX[path.suffix], path.read_bytes())

    def version(self) -> str:
        """A digest of all that decides the tokens: the file and the release of its library."""
        release = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(release.encode() + self.content).hexdigest()

    def load(self) -> JsonEncoder | SentencePieceEncoder:
        return (JsonEncoder if self.library == "tokenizers" else SentencePieceEncoder)(
            self.content
        )


class SentencePieceEncoder:
    """SentencePiece, which reads the names of special tokens as ordinary text."""

    def __init__(self, content: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(self, text: str, markup: bool) -> array[int]:
        return array("i", self._model.encode(text))

    def count(self, text: str) -> int:
        return len(self._model.encode(text))

    def count_all(self, texts: pa.Array) -> np.ndarray:
        return _lengths(self.count, texts)


class JsonEncoder:
    """The tokenizers library, without truncation, padding or added begin and end tokens."""

    def __init__(self, content: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        self._by_word = _can_split_at_spaces(self._model)
        self._by_stem = self._by_word and _can_split_after_letters(self._model)
        model, merges = self._model, self._model.model
        self._word_counts = _WordTokenCache(
            partial(_length, model), partial(_merged_length, merges)
        )
        self._word_ids = _WordTokenCache(
            partial(_encode_packed_ids, model), partial(_bpe_encode_packed_ids, merges)
        )
        self._piece_count = lru_cache(_PIECE_CACHE_SIZE)(partial(_length, model))
        self._markup_ids = lru_cache(_MARKUP_CACHE_SIZE)(
            partial(_encode_packed_ids, model)
        )

    def encode(self, text: str, markup: bool) -> array[int]:
        """The names of special tokens become those tokens only in ``markup``."""
        self._model.encode_special_tokens = not markup
        if markup:
            return array("i", self._markup_ids(text))
        first, *others = self._cut(text)
        known = b"".join(map(self._word_ids.__getitem__, others))
        return array("i", _encode_packed_ids(self._model, first) + known)

    def count(self, text: str) -> int:
        """The names of special tokens count as one token each, as is the library's default."""
        self._model.encode_special_tokens = False
        first, *others = self._cut(text)
        return _length(self._model, first) + sum(
            map(self._word_counts.__getitem__, others)
        )

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """``count`` of each text. Arrow finds the distinct words, so Python sees each only once.

        A word's letters are counted apart from what follows them, as both repeat far more often
        than their combination.
        """
        if not self._by_stem:
            return _lengths(self.count, texts)
        self._model.encode_special_tokens = False
        cut = self._cut_all(texts)
        firsts = pc.list_element(cut, 0)
        others = pc.list_slice(cut, 1)
        words = others.flatten().dictionary_encode()
        stems, endings = pc.extract_regex(
            words.dictionary, _STEM_SUFFIX_PATTERN
        ).flatten()
        per_word = _lengths(
            self._word_counts.__getitem__, pc.coalesce(stems, words.dictionary)
        )
        per_word += _lengths(self._piece_count, endings.fill_null(""))
        counts = _lengths(self._piece_count, firsts)
        np.add.at(counts, others.value_parent_indices(), per_word[words.indices])
        return counts

    def _cut_all(self, texts: pa.Array) -> pa.ListArray:
        """Arrow's patterns cannot look behind, so it cuts only if every space is a safe place."""
        if not pc.any(pc.match_substring_regex(texts, _SPACE_AFTER_INVISIBLE)).as_py():
            return pc.split_pattern(texts, " ")
        lists = pa.list_(texts.type)
        return pa.concat_arrays(
            [pa.array([self._cut(text.as_py())], lists) for text in texts]
        )

    def _cut(self, text: str) -> list[str]:
        """Where words are encoded independently, a word that was seen need not be encoded again."""
        return _SAFE_SPLIT_PATTERN.split(text) if self._by_word else [text]


class _WordTokenCache[Tokens: (int, bytes)](dict):
    """The tokens of a word that follows a space, counted or packed, for a bounded number of words.

    Plain words go straight to the ``merges``. The ``whole`` tokenizer would spend most of its time
    on tracking offsets.
    """

    def __init__(
        self, whole: Callable[[str], Tokens], merges: Callable[[str], Tokens]
    ) -> None:
        self._whole, self._merges = whole, merges

    def __missing__(self, word: str) -> Tokens:
        plain = _PLAIN_WORD_PATTERN.fullmatch(word)
        if not plain or not plain[1]:
            tokens = self._whole(f" {word}")
        elif plain[2]:
            tokens = self[plain[1]] + self._merges(plain[2])
        else:
            tokens = self._merges(f" {word}")
        if len(self) >= _REMEMBERED_WORDS:
            # Common words are met early, so the oldest are kept.
            oldest = dict(islice(self.items(), _REMEMBERED_WORDS // 4))
            self.clear()
            self.update(oldest)
        self[word] = tokens
        return tokens


def _lengths(length: Callable[[str], int], texts: pa.Array) -> np.ndarray:
    """The ``length`` of every text, which is called once for each distinct one."""
    coded = texts.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(length, distinct), np.int64)[coded.indices]


def _length(model: tokenizers.Tokenizer, text: str) -> int:
    return len(model.encode_batch_fast([text], add_special_tokens=False)[0])


def _encode_packed_ids(model: tokenizers.Tokenizer, text: str) -> bytes:
    return array(
        "i", model.encode_batch_fast([text], add_special_tokens=False)[0].ids
    ).tobytes()


def _merged_length(merges: tokenizers.models.Model, piece: str) -> int:
    return len(merges.tokenize(_to_byte_level_chars(piece)))


def _bpe_encode_packed_ids(merges: tokenizers.models.Model, piece: str) -> bytes:
    return array(
        "i", [token.id for token in merges.tokenize(_to_byte_level_chars(piece))]
    ).tobytes()


def _to_byte_level_chars(piece: str) -> str:
    return codecs.charmap_decode(piece.encode(), "strict", _BYTE_LEVEL_ALPHABET)[0]


def _can_split_at_spaces(model: tokenizers.Tokenizer) -> bool:
    """Whether it is a plain byte-level tokenizer whose added tokens cannot hide in plain words."""
    splitter = model.pre_tokenizer
    added = model.get_added_tokens_decoder().values()
    return (
        model.normalizer is None
        and isinstance(splitter, tokenizers.pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and not any(
            t.rstrip or " " in t.content or _PLAIN_WORD_PATTERN.fullmatch(t.content)
            for t in added
        )
    )


def _can_split_after_letters(model: tokenizers.Tokenizer) -> bool:
    """Whether no added token can start within a word's letters, or depends on them."""
    added = model.get_added_tokens_decoder().values()
    return not any(token.single_word or token.content[:1].isalpha() for token in added)
