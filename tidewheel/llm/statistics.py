"""Per-text counts and the derived ratio features that both quality operators train on."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, log1p

from tidewheel.functions.columns import ColumnLike, as_column
from tidewheel.llm.arrays import (
    segment_unique,
    mix,
    segment_ids,
    concat_ranges,
    segment_counts,
)
from tidewheel.llm.texts import (
    DIGIT,
    MARK,
    PUNCTUATION,
    SPACE,
    UPPER,
    TextBatch,
    WordBatch,
    struct_array,
    make_text_udf,
    window_hashes,
)

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_short_words",
    "n_letters",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)

_IS_SYMBOL = bytes(code in b"#*$%&|<>" for code in range(256))
_REPEAT_WINDOW = 5
_SHORT_WORD_BYTES = 3
_CHUNK_WORDS = 64


def text_statistics(text: ColumnLike) -> Column:
    """Return a struct of `COUNT_FIELDS` for the full text, all 0 if it is null, empty or blank.

    Words are split on ASCII whitespace, and characters are code points. `n_symbols` counts the
    characters in `#*$%&|<>`. Only lines containing a word are counted, and a line is a duplicate if
    it equals an earlier one. `n_repeat_words` counts the words covered by any repeated word 5-gram.
    `n_distinct_words` is summed over 64-word chunks, so long texts do not appear repetitive.
    """
    return make_text_udf(
        lambda: _count, ", ".join(f"{name} long" for name in COUNT_FIELDS)
    )(text)


def quality_features(statistics: ColumnLike) -> dict[str, Column]:
    """Return length-normalized features and the log word count, keyed by feature name."""
    counts = as_column(statistics)

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return {
        "log_words": log1p(counts["n_words"]),
        "mean_word_length": ratio("word_chars", "n_words"),
        "log_words_per_line": log1p(ratio("n_words", "n_lines")),
        "symbol_share": ratio("n_symbols", "word_chars"),
        "letter_share": ratio("n_letters", "word_chars"),
        "capital_share": ratio("n_capitals", "n_letters"),
        "digit_share": ratio("n_digits", "word_chars"),
        "punctuation_share": ratio("n_punctuation", "word_chars"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "short_word_share": ratio("n_short_words", "n_words"),
    }


def _count(batch: pa.Array) -> pa.Array:
    texts = TextBatch(batch)
    words = texts.words()
    char_classes = texts.kinds()
    char_classes[texts.continues()] = SPACE

    def count_chars(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, texts.bounds[:-1], dtype=np.int32).astype(np.int64)

    n_lines, n_dup_lines = _line_counts(texts, words)
    return struct_array(
        n_words=np.diff(words.bounds),
        word_chars=count_chars(char_classes != SPACE),
        n_symbols=count_chars(
            np.frombuffer(texts.data.tobytes().translate(_IS_SYMBOL), bool)
        ),
        n_lines=n_lines,
        n_dup_lines=n_dup_lines,
        n_repeat_words=segment_counts(_in_repeated_window(words), words.bounds),
        n_distinct_words=_count_distinct_per_chunk(words),
        n_short_words=segment_counts(
            words.ends - words.starts <= _SHORT_WORD_BYTES, words.bounds
        ),
        n_letters=count_chars(char_classes <= MARK),
        n_capitals=count_chars(char_classes == UPPER),
        n_digits=count_chars(char_classes == DIGIT),
        n_punctuation=count_chars(char_classes == PUNCTUATION),
    )


def _line_counts(texts: TextBatch, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    ends = np.flatnonzero(texts.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    line_offsets = np.searchsorted(starts, texts.bounds)
    _, distinct_offsets = segment_unique(texts.hashes(starts, ends), line_offsets)
    return np.diff(line_offsets), np.diff(line_offsets - distinct_offsets)


def _count_distinct_per_chunk(words: WordBatch) -> np.ndarray:
    counts = np.diff(words.bounds)
    chunk_ids = (concat_ranges(np.zeros_like(counts), counts) // _CHUNK_WORDS).astype(
        np.uint64
    )
    return np.diff(segment_unique(words.hashes + chunk_ids, words.bounds)[1])


def _in_repeated_window(words: WordBatch) -> np.ndarray:
    ngram_hashes = window_hashes(words.hashes, _REPEAT_WINDOW)
    text_ids = segment_ids(np.diff(words.bounds))
    starts = np.flatnonzero(
        text_ids[: len(ngram_hashes)] == text_ids[_REPEAT_WINDOW - 1 :]
    )
    keys = ngram_hashes[starts] + mix(text_ids[starts].astype(np.uint64))
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    is_covered = np.zeros(len(text_ids), bool)
    for offset in range(_REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return is_covered
