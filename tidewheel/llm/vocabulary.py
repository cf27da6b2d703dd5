"""Load tokenizer files and cache tokenization results per distinct word."""

import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Built = TypeVar("Built")

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The word cache is scanned once per slice of texts, so slices must not be much smaller than it.
WORD_SLICE_BYTES = 4 << 20

_MEMO_BYTES = 16 << 20
_SPLIT_CHARS = " \n.,"


def read_tokenizer(path: str | None = None) -> str:
    """Return the JSON of a `tokenizers` file, by default the byte-level one in `TOKENIZER_DIR`.

    The file is read only on the driver. Its contents are serialized with the tasks.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return file.read_text(encoding="utf-8")


def cache_per_worker(
    spark: SparkSession, build: Callable[[], Built]
) -> Callable[[], Built]:
    """Wrap `build` so that each Python worker reuses its result across the tasks of a job.

    Workers keep their own copy of a broadcast variable between tasks, so an empty broadcast list
    can serve as the cache.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_build() -> Built:
        if not cache.value:
            cache.value.append(build())
        return cache.value[0]

    return get_or_build


def is_plain_byte_level(tokenizer_json: str) -> bool:
    """Return whether a tokenizer is byte-level BPE whose tokens never span `split_words` splits."""
    tokenizer = json.loads(tokenizer_json)
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported)
        and not tokenizer.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(map(_can_span_word_boundary, tokenizer.get("added_tokens", [])))
    )


def _can_span_word_boundary(token: dict) -> bool:
    depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
    return depends_on_context or any(
        character in token["content"] for character in _SPLIT_CHARS
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into independently tokenizable words, and return them with per-text offsets.

    Texts are split before a space or newline that is known not to follow whitespace, and before a
    period or comma that follows an ASCII letter. Skipping a valid split point is always safe.
    """
    _, offsets, buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    prev2 = data[:-2]
    prev = data[1:-1]
    current = data[2:]
    # In UTF-8, non-ASCII whitespace always has one of these values as its second-to-last byte.
    maybe_unicode_space = (prev >= 0x80) & _isin(prev2, b"\x80\x81\x9a\xa0\xc2")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = _isin(current, b" \n") & (prev > 0x20) & ~maybe_unicode_space
    is_boundary[2:-1] |= _isin(current, b".,") & ((prev | 0x20) - ord("a") < 26)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)


def _isin(data: np.ndarray, values: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == value for value in values])


class WordCache:
    """Applies a function to words and memoizes the results in a cache of bounded byte size.

    Entries are never evicted when the cache is full, because the earliest words seen include the
    most frequent ones.
    """

    def __init__(self, compute_fn: Callable[[list[str]], pa.Array]) -> None:
        self._function = compute_fn
        self._words = pa.array([], pa.string())
        self._results = compute_fn([])

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        # Probe the batch's dictionary with the cached words, as its hash table is much smaller.
        batch_idx = pc.index_in(self._words, encoded.dictionary)
        result_idx = np.full(len(encoded.dictionary), -1)
        result_idx[batch_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_idx.is_valid()
        )
        is_miss = result_idx < 0
        new_words = encoded.dictionary.filter(is_miss)
        result_idx[is_miss] = len(self._words) + np.arange(len(new_words))
        new_results = self._function(new_words.to_numpy(zero_copy_only=False).tolist())
        results = pa.concat_arrays([self._results, new_results])
        if self._words.nbytes + new_words.nbytes <= _MEMO_BYTES:
            self._words, self._results = (
                pa.concat_arrays([self._words, new_words]),
                results,
            )
        pa.default_memory_pool().release_unused()
        return results.take(result_idx).take(encoded.indices)
