"""Per-document word, line and repetition counts used by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from genotally.llm.words import Words, mix_uint64, map_text_batches, range_sums

SIGNALS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in 8-word windows that the text has more than once",
    "n_lines": "lines with a word",
    "n_letter_words": "words with a letter",
    "n_plain_words": "words of letters, perhaps in quotes or before one punctuation mark",
    "n_short_words": "words of up to three lower-case letters, as most function words are",
    "n_upper_words": "words whose letters are all capitals",
    "n_echo_words": "words that equal the word before them",
}
"""Names and descriptions of the fields returned by `text_signals`."""

_WORDS_PER_WINDOW = 8
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_PLAIN_WORD_PATTERN = (
    r"""^[("'\p{Pi}¿¡]?\pL[\pL\pM'’-]*[)"'\p{Pf}]?[.,;:!?]?["\p{Pf}]?$"""
)


def text_signals(text: Column | str) -> Column:
    """Return a struct column of the counts in `SIGNALS`. All counts are 0 for null text."""
    return map_text_batches(
        _compute_signals,
        f"struct<{', '.join(f'{name}: long' for name in SIGNALS)}>",
        text,
    )


def _compute_signals(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    lines = Words.from_lists(pc.split_pattern(texts.fill_null(""), "\n"))
    lines = lines.where(pc.invert(pc.ascii_is_space(lines.distinct)))
    word_keys = _text_word_keys(words)
    sorted_line_keys = np.sort(_text_word_keys(lines))
    lengths = pc.utf8_length(words.distinct)
    is_lower = pc.and_(
        pc.utf8_is_lower(words.distinct), pc.utf8_is_alpha(words.distinct)
    )
    signals = {
        "n_words": words.counts,
        "word_chars": words.total(lengths),
        "n_symbols": words.total(
            pc.count_substring_regex(words.distinct, _SYMBOL_PATTERN)
        ),
        "n_dup_lines": range_sums(_equals_previous(sorted_line_keys), lines.bounds),
        "n_repeat_words": range_sums(_in_repeated_window(word_keys), words.bounds),
        "n_lines": lines.counts,
        "n_letter_words": words.total(pc.match_substring_regex(words.distinct, r"\pL")),
        "n_plain_words": words.total(
            pc.match_substring_regex(words.distinct, _PLAIN_WORD_PATTERN)
        ),
        "n_short_words": words.total(pc.and_(is_lower, pc.less_equal(lengths, 3))),
        "n_upper_words": words.total(pc.utf8_is_upper(words.distinct)),
        "n_echo_words": range_sums(_equals_previous(word_keys), words.bounds),
    }
    return pa.record_batch(signals).to_struct_array()


def _text_word_keys(words: Words) -> np.ndarray:
    """Pack the text index (high 32 bits) and word code (low 32 bits) into a composite key."""
    return (words.owners << 32 | words.codes).astype(np.uint64)


def _equals_previous(values: np.ndarray) -> np.ndarray:
    is_equal = np.zeros(len(values), dtype=bool)
    is_equal[1:] = values[1:] == values[:-1]
    return is_equal


def _in_repeated_window(word_keys: np.ndarray) -> np.ndarray:
    """Flag words in repeated windows. Candidates are found by hash, then compared exactly."""
    is_covered = np.zeros(len(word_keys), dtype=bool)
    if len(word_keys) < _WORDS_PER_WINDOW:
        return is_covered
    windows = np.lib.stride_tricks.sliding_window_view(word_keys, _WORDS_PER_WINDOW)
    hashes, width = word_keys, 1
    while width < _WORDS_PER_WINDOW:
        hashes = mix_uint64(hashes[:-width] + width) + hashes[width:]
        width = 2 * width
    starts = np.flatnonzero(windows[:, 0] >> 32 == windows[:, -1] >> 32)
    candidates = starts[_is_duplicated(hashes[starts])]
    window_bytes = (
        windows[candidates].view(f"S{_WORDS_PER_WINDOW * word_keys.itemsize}").ravel()
    )
    is_covered[
        candidates[_is_duplicated(window_bytes), None] + np.arange(_WORDS_PER_WINDOW)
    ] = True
    return is_covered


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
