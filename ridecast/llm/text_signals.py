"""Text statistics used by the quality rules, computed over full texts in a single pass."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridecast.llm.arrays import (
    HashSet,
    count_per_segment,
    ranges_to_mask,
    sizes_to_row_indices,
    mark_run_starts,
)
from ridecast.llm.batches import Columns, add_computed_columns
from ridecast.llm.words import NOT_SPACE, Words, mix

SIGNALS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in five-word windows that the text has twice or more",
    "n_lines": "lines with a word",
    "n_ended_lines": "lines whose last word ends like a sentence",
    "n_letters": "ASCII letters, and all characters beyond ASCII",
    "n_capitals": "the letters A to Z",
    "n_lettered_words": "words that begin or end with a letter",
    "n_plain_words": "words that both begin and end with a letter",
    "n_short_words": "plain words of at most three bytes, as most function words are",
    "n_echo_words": "words that equal the word before them",
}

_REPEAT_WINDOW = 5


def with_text_signals(docs: DataFrame) -> DataFrame:
    """Add a column for each count in ``SIGNALS``. All counts are 0 for a null or empty text."""
    return add_computed_columns(
        docs, _compute_signals, ", ".join(f"{name} long" for name in SIGNALS)
    )


def _compute_signals(texts: pa.Array) -> Columns:
    words = Words(texts)
    signals = (
        _compute_character_signals(words)
        | _compute_word_signals(words)
        | _compute_line_signals(words)
    )
    return [signals[name] for name in SIGNALS]


def _compute_character_signals(words: Words) -> dict[str, np.ndarray]:
    def count_matching(pattern: str) -> np.ndarray:
        return count_per_segment(words.bytes_in(pattern), words.text_bounds)

    def count_non_matching(pattern: str) -> np.ndarray:
        return np.diff(words.text_bounds) - count_matching(pattern)

    return {
        "word_chars": count_non_matching(rf"(?!{NOT_SPACE})|[\x80-\xBF]"),
        "n_symbols": count_matching(r"[#*$%&|<>]"),
        "n_letters": count_non_matching(r"[^A-Za-z\xC0-\xFF]"),
        "n_capitals": count_matching("[A-Z]"),
    }


def _compute_word_signals(words: Words) -> dict[str, np.ndarray]:
    is_letter_byte = words.bytes_in(r"[A-Za-z\x80-\xFF]")
    starts_with_letter = is_letter_byte[words.starts]
    ends_with_letter = is_letter_byte[words.ends - 1]
    masks = {
        "n_repeat_words": _mark_repeated_windows(words),
        "n_lettered_words": starts_with_letter | ends_with_letter,
        "n_plain_words": starts_with_letter & ends_with_letter,
        "n_short_words": starts_with_letter
        & ends_with_letter
        & (words.ends - words.starts <= 3),
        "n_echo_words": ~mark_run_starts(
            words.hashes, sizes_to_row_indices(words.counts)
        ),
    }
    return {"n_words": words.counts} | {
        name: count_per_segment(mask, words.bounds) for name, mask in masks.items()
    }


def _mark_repeated_windows(words: Words) -> np.ndarray:
    window_starts, hashes = words.windows(_REPEAT_WINDOW)
    hashes += np.repeat(
        mix(np.arange(len(words.counts), dtype=np.uint64)),
        words.window_counts(_REPEAT_WINDOW),
    )
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[~mark_run_starts(sorted_hashes)]
    match_indices, _ = HashSet(
        duplicate_hashes[mark_run_starts(duplicate_hashes)]
    ).matches(hashes)
    return ranges_to_mask(
        len(words),
        window_starts[match_indices],
        window_starts[match_indices] + _REPEAT_WINDOW,
    )


def _compute_line_signals(words: Words) -> dict[str, np.ndarray]:
    word_bounds = np.searchsorted(words.starts, words.line_starts)
    non_blank_lines = np.flatnonzero(np.diff(word_bounds))
    starts = words.line_starts[non_blank_lines]
    ends = words.line_starts[non_blank_lines + 1]
    line_bounds = np.searchsorted(starts, words.text_bounds)
    n_lines = np.diff(line_bounds)
    text_indices = sizes_to_row_indices(n_lines)
    line_codes = words.slices(starts, ends).dictionary_encode().indices.to_numpy()
    is_duplicate = ~mark_run_starts(
        text_indices, line_codes[np.lexsort([line_codes, text_indices])]
    )
    last_bytes = np.frombuffer(words.data, np.uint8)[
        words.ends[word_bounds[non_blank_lines + 1] - 1] - 1
    ]
    has_terminal_punctuation = np.isin(last_bytes, list(b".!?\"')"))
    return {
        "n_lines": n_lines,
        "n_dup_lines": count_per_segment(is_duplicate, line_bounds),
        "n_ended_lines": count_per_segment(has_terminal_punctuation, line_bounds),
    }
