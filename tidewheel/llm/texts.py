"""Vectorized character classification, word splitting and shingling over Arrow batches."""

import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tidewheel.functions.columns import ColumnLike
from tidewheel.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    mix,
    concat_ranges,
    segment_sums,
)

BatchFunction = Callable[[pa.Array], pa.Array]

# Character classes. Order matters: letters come first, followed by the other word characters.
LOWER, UPPER, IDEOGRAPH, MARK, DIGIT, PUNCTUATION, OTHER, SPACE = range(8)

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default of 10,000 rows produces very large batches of documents, and several off-heap
    copies of each batch are held while it is transferred to Python.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, _BATCH_BYTES)


def make_text_udf(
    batch_fn_factory: Callable[[], BatchFunction],
    return_type: str,
    slice_bytes: int = 1 << 19,
) -> Callable[[ColumnLike], Column]:
    """Create an Arrow UDF from a batch function that `batch_fn_factory` builds once per task.

    The batch function receives slices of about `slice_bytes`, so its memory usage does not depend
    on the session's batch size. Null texts are passed to it as empty strings.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or batch_fn_factory()
            yield pa.concat_arrays(
                [batch_fn(chunk) for chunk in slices(batch, slice_bytes)]
            )

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(process_batches, return_type)


def slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    """Split an array at row boundaries into consecutive slices of about `slice_bytes`.

    Nulls become empty strings, and each row counts as at least 1 KiB.
    """
    texts = texts.fill_null("").cast(pa.string())
    offsets = counts_to_offsets(np.maximum(pc.binary_length(texts).to_numpy(), 1024))[
        :-1
    ]
    split_points = [0, *np.flatnonzero(np.diff(offsets // slice_bytes)) + 1, len(texts)]
    return (texts[start:end] for start, end in zip(split_points, split_points[1:]))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array with one list per segment of `values`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _char_class(character: str) -> int:
    category = unicodedata.category(character)
    if character in " \t\n\v\f\r":
        return SPACE
    if category in ("Lu", "Lt"):
        return UPPER
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return IDEOGRAPH
    return {"L": LOWER, "M": MARK, "N": DIGIT, "P": PUNCTUATION}.get(category[0], OTHER)


_ASCII_CHAR_CLASSES = bytes(_char_class(chr(code)) for code in range(128)).ljust(256)


class WordBatch(NamedTuple):
    """The words of a batch: byte ranges, 64-bit hashes, and per-text segment offsets (`bounds`)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `size`-word shingles and their per-text offsets.

        A text with at least one word but fewer than `size` yields a single shingle.
        """
        counts = np.diff(self.bounds)
        starts = self.bounds[:-1] + size * np.arange(len(counts))
        padded = np.zeros(len(self.hashes) + size * (len(counts) + 1), np.uint64)
        padded[concat_ranges(starts, counts)] = self.hashes
        n_shingles = np.maximum(counts - size + 1, np.minimum(counts, 1))
        return window_hashes(padded, size)[
            concat_ranges(starts, n_shingles)
        ], counts_to_offsets(n_shingles)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of `size` hashes."""
    n_windows = max(len(hashes) - size + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + n_windows]
    return mix(combined)


class TextBatch:
    """A batch of texts stored as one UTF-8 byte array, with a newline appended to each text."""

    def __init__(self, texts: pa.Array) -> None:
        _, offsets, data = pc.binary_join_element_wise(texts, "", "\n").buffers()
        self.bounds = np.frombuffer(offsets, np.int32, len(texts) + 1).astype(np.int64)
        self.data = np.frombuffer(data, np.uint8, self.bounds[-1])

    def kinds(self) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = np.frombuffer(
            bytearray(self.data).translate(_ASCII_CHAR_CLASSES), np.uint8
        )
        non_ascii = np.flatnonzero(self.data >= 0x80)
        codes = np.frombuffer(
            self.data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        lookup = np.bincount(codes)
        distinct_codes = np.flatnonzero(lookup)
        lookup[distinct_codes] = [
            _char_class(chr(code)) for code in distinct_codes.tolist()
        ]
        char_classes[non_ascii] = np.repeat(
            lookup[codes], 2 + (codes >= 0x800) + (codes >= 0x10000)
        )
        return char_classes

    def continues(self) -> np.ndarray:
        """Return a mask of the UTF-8 continuation bytes."""
        return (self.data & 0xC0) == 0x80

    def code_point_offsets(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in the batch to code point offsets within their own text."""
        text_starts = self.bounds[np.searchsorted(self.bounds, positions, "right") - 1]
        continuations = np.flatnonzero(self.continues())
        return (
            positions
            - text_starts
            - np.searchsorted(continuations, positions)
            + np.searchsorted(continuations, text_starts)
        )

    def words(self) -> WordBatch:
        """Split the texts into words on ASCII whitespace."""
        in_word = (self.data != 0x20) & (self.data - 0x09 > 4)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        return self._words(boundaries[0::2], boundaries[1::2])

    def terms(self, char_classes: np.ndarray) -> WordBatch:
        """Extract runs of letters, marks and digits. Each ideograph is a separate term."""
        in_term = char_classes <= DIGIT
        is_ideograph = char_classes == IDEOGRAPH
        transitions = np.diff(in_term, prepend=False) | np.diff(
            is_ideograph, prepend=False
        )
        boundaries = np.flatnonzero(transitions | (is_ideograph & ~self.continues()))
        start_idx = np.flatnonzero(in_term[boundaries])
        return self._words(boundaries[start_idx], boundaries[start_idx + 1])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range, computed in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            content = blocks[positions] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            return mix(mix(content) + remaining.astype(np.uint64))

        lengths = ends - starts
        hashes = hash_blocks(starts, lengths)
        multi_block = np.flatnonzero(lengths > 8)
        counts = (lengths[multi_block] - 1) >> 3
        range_idx = np.repeat(multi_block, counts)
        offsets = 8 * concat_ranges(np.ones_like(counts), counts)
        tail_hashes = hash_blocks(
            starts[range_idx] + offsets, lengths[range_idx] - offsets
        )
        hashes[multi_block] += segment_sums(tail_hashes, counts_to_offsets(counts))
        return hashes

    def _words(self, starts: np.ndarray, ends: np.ndarray) -> WordBatch:
        return WordBatch(
            starts,
            ends,
            self.hashes(starts, ends),
            np.searchsorted(starts, self.bounds),
        )
