"""Vectorized per-line statistics for a batch of texts. Lines with no words are skipped."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartwatch.llm.arrays import run_start_mask, segment_sums, expand_run_lengths
from chartwatch.llm.words import (
    GOLDEN_RATIO_64,
    NEWLINE,
    Words,
    hash_ngrams,
    hash_spans,
)

SYMBOLS = "#*$%&|<>"

# Phrases typical of legal notices and site boilerplate.
_NOTICE_PATTERN = (
    r"(?i)all rights reserved|(licensed|released) under|copyright|©|privacy policy"
    r"|terms of (use|service)|uses? cookies|enable javascript|click here|sign (in|up)\b|subscribe"
)
_MAX_NOTICE_LENGTH = 30

FEATURES = (
    "bias",
    "log_words",
    "log_word_length",
    "capital_share",
    "digit_share",
    "symbol_share",
    "other_mark_share",
    "letterless_word_share",
    "repeated_word_share",
    "starts_in_lower_case",
    "ends_a_sentence",
    "is_duplicate",
    "is_notice",
)


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_UPPERCASE = _byte_mask(string.ascii_uppercase)
_LOWERCASE = _byte_mask(string.ascii_lowercase)
_DIGITS = _byte_mask(string.digits)
_SYMBOLS = _byte_mask(SYMBOLS)
_OTHER_PUNCTUATION = _byte_mask(string.punctuation) & ~_SYMBOLS & ~_byte_mask(".,'\"-")
_NON_ASCII = np.arange(256) >= 0x80
_LETTERS = _UPPERCASE | _LOWERCASE | _NON_ASCII
_UTF8_CONTINUATION_BYTES = np.arange(256) >> 6 == 0b10
_SENTENCE_ENDS = _byte_mask(".?\"'")


@dataclass(frozen=True)
class LineStats:
    """Counts and `FEATURES` for each line, with ``offsets`` delimiting each text's lines."""

    offsets: np.ndarray
    line_no: np.ndarray
    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    is_duplicate: np.ndarray
    n_repeat_words: np.ndarray
    is_notice: np.ndarray
    features: np.ndarray

    def per_text(self, counts: np.ndarray) -> np.ndarray:
        """Sum per-line counts for each text."""
        return segment_sums(counts, self.offsets)


def compute_line_stats(texts: pa.Array) -> LineStats:
    """Compute statistics for every line that contains at least one word."""
    words = Words.of(texts)
    data = words.data
    all_bounds = np.concatenate([[0], np.flatnonzero(data == NEWLINE) + 1])
    nonempty_lines = np.flatnonzero(np.diff(np.searchsorted(words.starts, all_bounds)))
    starts = all_bounds[nonempty_lines]
    ends = all_bounds[nonempty_lines + 1] - 1
    bounds = np.append(starts, len(data))
    word_bounds = np.searchsorted(words.starts, bounds)
    offsets = np.searchsorted(starts, words.byte_offsets)
    text_indices = expand_run_lengths(np.diff(offsets))[0]
    special_positions = np.flatnonzero(
        (data != 0x20) & ((data < ord("a")) | (data > ord("z")))
    )
    special_bytes = data[special_positions]
    special_bounds = np.searchsorted(special_positions, bounds)

    def count_per_line(byte_mask: np.ndarray) -> np.ndarray:
        return segment_sums(byte_mask[special_bytes], special_bounds)

    n_words = np.diff(word_bounds)
    word_chars = segment_sums(words.ends - words.starts, word_bounds) - count_per_line(
        _UTF8_CONTINUATION_BYTES
    )
    n_symbols = count_per_line(_SYMBOLS)
    n_repeat_words = segment_sums(_repeated_trigram_mask(words), word_bounds)
    is_duplicate = _duplicate_mask(
        hash_spans(data, starts, ends)
        + text_indices.astype(np.uint64) * GOLDEN_RATIO_64
    )
    lines = pa.LargeStringArray.from_buffers(
        len(starts), *map(pa.py_buffer, (bounds, data))
    )
    has_phrase = pc.match_substring_regex(lines, _NOTICE_PATTERN).to_numpy(
        zero_copy_only=False
    )
    is_notice = has_phrase & (n_words <= _MAX_NOTICE_LENGTH)
    midpoints = (words.starts + words.ends) // 2
    is_non_alpha = ~_LETTERS[data[words.starts]] & ~_LETTERS[data[midpoints]]
    features = {
        "bias": np.ones(len(starts)),
        "log_words": np.log1p(np.minimum(n_words, 100)) / 4,
        "log_word_length": np.log(word_chars / n_words / 5),
        "capital_share": count_per_line(_UPPERCASE) / (word_chars + 4),
        "digit_share": count_per_line(_DIGITS) / word_chars,
        "symbol_share": n_symbols / word_chars,
        "other_mark_share": count_per_line(_OTHER_PUNCTUATION) / word_chars,
        "letterless_word_share": segment_sums(is_non_alpha, word_bounds) / n_words,
        "repeated_word_share": n_repeat_words / n_words,
        "starts_in_lower_case": _LOWERCASE[data[words.starts[word_bounds[:-1]]]],
        "ends_a_sentence": _SENTENCE_ENDS[data[words.ends[word_bounds[1:] - 1] - 1]],
        "is_duplicate": is_duplicate,
        "is_notice": is_notice,
    }
    return LineStats(
        offsets=offsets,
        line_no=nonempty_lines
        - np.searchsorted(all_bounds, words.byte_offsets)[text_indices],
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=n_symbols,
        is_duplicate=is_duplicate,
        n_repeat_words=n_repeat_words,
        is_notice=is_notice,
        features=np.column_stack([features[name] for name in FEATURES]),
    )


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys, kind="stable")
    is_duplicate = np.empty(len(keys), bool)
    is_duplicate[order] = ~run_start_mask(keys[order])
    return is_duplicate


def _repeated_trigram_mask(words: Words) -> np.ndarray:
    """Return a mask of the words in any trigram that occurs more than once in the same text."""
    text_indices = expand_run_lengths(words.counts)[0]
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigram_hashes = hash_ngrams(words.hashes(fold_case=False), 3)[starts]
    keys = trigram_hashes + text_indices[starts].astype(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(~run_start_mask(keys[order]))
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices - 1, duplicate_indices])]
    ]
    mask = np.zeros(len(text_indices), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask
