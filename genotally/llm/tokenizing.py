"""Encode text as token IDs using a vocabulary file from the `tokenizers` library."""

import os
import re
import string
from functools import cached_property
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from genotally.errors import InputError
from genotally.llm.words import Words
from genotally.runtime.cells import Cells, flat_bytes

_WORD_CACHE_SIZE = 2**19
_MAX_CACHED_WORD_LENGTH = 48
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]*")
_BYTES = np.arange(256)
_IS_SPACE = np.isin(_BYTES, list(string.whitespace.encode()))
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(_BYTES, list(b".,;:!?"))
# The four excluded values are the UTF-8 lead bytes of all non-ASCII whitespace.
_IS_WORD_START = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


class Encoder:
    """A tokenizer that can be broadcast, so that only the driver needs its file.

    `file` is a path or a file name in `folder`, which defaults to the TOKENIZER_DIR environment
    variable.

    With `by_words`, texts are pre-tokenized into words and punctuation, and each distinct piece is
    encoded once, which is many times faster. The IDs are identical provided the tokenizer itself
    splits text into runs of letters with their leading space, as standard byte-level and
    end-of-word BPE tokenizers do. Disable it for other tokenizers.
    """

    def __init__(self, file: str, folder: str | None = None, by_words: bool = True):
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
        if not path.is_file():
            raise InputError(f"Missing tokenizer file: {path}")
        self._definition = path.read_text(encoding="utf-8")
        self._by_words = by_words
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> Cells:
        """Encode texts as uint32 IDs without truncating or adding special tokens; null is empty."""
        texts = texts.fill_null("")
        if not self._by_words:
            return Cells.of(
                [np.array(self._ids(text), "<u4") for text in texts.to_pylist()]
            )
        words = _pretokenize(texts, self._opens_word)
        distinct = words.distinct.to_numpy(zero_copy_only=False).tolist()
        cached_ids = map(self._remembered.get, distinct)
        ids = [
            cached or self._learn(word) for word, cached in zip(distinct, cached_ids)
        ]
        return words.replaced(flat_bytes(pa.array(ids, pa.binary()), "<u4"))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _opens_word(self) -> np.ndarray:
        """Lookup table of the bytes that are guaranteed to start a word.

        Excludes the first byte of each added token, because the tokenizer treats whitespace before
        an added token as the end of a text.
        """
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return _IS_WORD_START & ~np.isin(
            _BYTES, [token.content.encode()[0] for token in added_tokens]
        )

    @cached_property
    def _spellings(self) -> list[str]:
        """Translation table from each Latin-1 character to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = map(
            normalizer.normalize_str if normalizer else str, map(chr, range(256))
        )
        return [
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(c))
            for c in normalized
        ]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, word: str) -> bytes:
        if _PLAIN_WORD_PATTERN.fullmatch(word):
            # Call the model directly: normalization and pre-tokenization cost far more, and for a
            # plain word they only substitute characters.
            tokens = self._tokenizer.model.tokenize(word.translate(self._spellings))
            ids = [token.id for token in tokens]
        else:
            ids = self._ids(word)
        encoded = pack(f"<{len(ids)}I", *ids)
        # Frequent words appear early, so the cache stops growing when full instead of evicting.
        if (
            len(self._remembered) < _WORD_CACHE_SIZE
            and len(word) <= _MAX_CACHED_WORD_LENGTH
        ):
            self._remembered[word] = encoded
        return encoded


def _pretokenize(texts: pa.Array, is_word_start: np.ndarray) -> Words:
    """Split texts before the whitespace character preceding a word, after that character unless it
    is a space, and between a letter and a punctuation mark."""
    data, bounds = flat_bytes(texts, "uint8")
    candidates = np.flatnonzero(data[1:-1] <= ord("?")) + 1
    space_offsets = candidates[
        _IS_SPACE[data[candidates]] & is_word_start[data[candidates + 1]]
    ]
    punct_offsets = candidates[
        _IS_PUNCTUATION[data[candidates]] & _IS_LETTER[data[candidates - 1]]
    ]
    is_split = np.zeros(len(data) + 1, dtype=bool)
    for offsets in (
        bounds,
        space_offsets,
        space_offsets[data[space_offsets] != ord(" ")] + 1,
        punct_offsets,
    ):
        is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    encoded = Cells(data, splits).as_bytes().view(pa.string()).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(splits, bounds)
    )
