"""Detect benchmark contamination, tolerating differences in case, punctuation or a few words.

An item-sized window slides over each document one word at a time. The window's SimHash is looked
up in a multi-index of item fingerprints, and each candidate is verified by the exact weighted
Jaccard similarity of its word shingles. Items of similar length share a window size, at least 80%
of their length, and each item is indexed at every window offset. Excerpts can be searched the same
way to detect partially quoted items.

Item words and shingles are IDF-weighted across the whole benchmark, so boilerplate from question
templates contributes little. Shingles that are not in the item get the maximum weight. The
benchmark is sent to the executors in blocks to avoid shuffling the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    inline_outer,
    octet_length,
    pmod,
    xxhash64,
)

from tidewheel.llm.arrays import (
    counts_to_offsets,
    segment_unique,
    find_sorted,
    mix,
    segment_ids,
    concat_ranges,
)
from tidewheel.llm.frames import (
    ScratchDir,
    deduplicate_by_id,
    materialize,
    anti_join_ids,
)
from tidewheel.llm.simhash import HammingIndex, SlidingSimHash
from tidewheel.llm.texts import (
    TextBatch,
    WordBatch,
    list_array,
    struct_array,
    make_text_udf,
    window_hashes,
)
from tidewheel.operators.joins import union_by_name

_LEAKS_SCHEMA = """array<struct<
    item_id: long, start: long, end: long, distance: long, similarity: double, is_excerpt: boolean
>>"""
_MAX_WORD_WEIGHT = 4
_MAX_SHINGLE_WEIGHT = 1000
_WEIGHT_BUCKETS = 1 << 18
_WINDOW_BATCH_SIZE = 8192
_SHINGLE_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class LeakRule:
    """Match criteria: a leak must be within Hamming distance `radius` and reach `min_similarity`.

    If `excerpt_words` is set, an exact match of that many consecutive words of an item is also a
    leak, provided its shingles average at least half the maximum weight, which excludes templates.

    Items shorter than `min_words` words are skipped because they can match by chance. The benchmark
    is processed in blocks of about `block_bytes` of text, with one corpus scan per block. Block size
    does not affect the results.
    """

    radius: int = 11
    shingle_words: int = 3
    min_similarity: float = 0.5
    min_words: int = 5
    block_bytes: int = 1 << 20
    excerpt_words: int | None = None

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words or self.radius < 0:
            raise ValueError(
                "shingles need 1 to min_words words, and the radius is not negative"
            )
        if self.excerpt_words is not None and self.excerpt_words < self.min_words:
            raise ValueError("an excerpt needs at least min_words words")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) found in it.

    Output columns are `doc_id`, `item_id`, the `start` and `end` code point offsets of the most
    similar passage (the earliest on a tie), its Hamming `distance` and its `similarity`. An excerpt
    match, flagged by `is_excerpt`, is reported only if the full item is not found.

    Null or empty texts and empty tables, on either side, produce no matches. Rows with a null ID
    are dropped, documents are deduplicated by ID, duplicate items count once, and other columns
    are ignored.
    """
    return _compute_leaks(
        deduplicate_by_id(docs.select("doc_id", "text")), benchmark, rule
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop documents flagged by `find_leaks`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return anti_join_ids(docs, _compute_leaks(docs, benchmark, rule))


class _BenchmarkBlock(NamedTuple):
    """A subset of benchmark `items`, with IDF statistics computed over all `n_items` items.

    `shared` holds the item `count` for each `shingle` in the block that occurs in multiple items.
    """

    items: pa.Table
    shared: pa.Table
    word_weights: np.ndarray
    n_items: int

    def shingle_weights(self, shingles: np.ndarray) -> np.ndarray:
        """Return IDF weights, rounded up so that floating-point sums are order-independent."""
        indices = pc.index_in(pa.array(shingles.view(np.int64)), self.shared["shingle"])
        doc_freqs = self.shared["count"].take(indices).fill_null(1).to_numpy()
        return np.ceil(_MAX_SHINGLE_WEIGHT * _normalized_idf(doc_freqs, self.n_items))


def _compute_leaks(docs: DataFrame, benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    def search_block(block: _BenchmarkBlock) -> DataFrame:
        leaks = make_text_udf(partial(_LeakSearcher, block, rule), _LEAKS_SCHEMA)(
            "text"
        )
        leaks_by_doc = docs.select("doc_id", leaks.alias("leaks"))
        # A non-outer explode would add a size filter, making Spark evaluate the UDF twice per text.
        return materialize(
            leaks_by_doc.select("doc_id", inline_outer("leaks")).filter(
                "item_id IS NOT NULL"
            )
        )

    with ScratchDir(docs.sparkSession) as scratch:
        return union_by_name(
            *map(search_block, _split_benchmark(benchmark, rule, scratch))
        )


def _split_benchmark(
    benchmark: DataFrame, rule: LeakRule, scratch: ScratchDir
) -> Iterator[_BenchmarkBlock]:
    """Yield benchmark blocks, each with the global word and shingle frequencies it needs."""

    def extract_vocabulary(texts: pa.Array) -> pa.Array:
        words = _normalize_words(pc.utf8_lower(texts))
        hashes, word_offsets = segment_unique(words.hashes, words.bounds)
        shingles, shingle_offsets = segment_unique(*words.shingles(rule.shingle_words))
        return struct_array(
            slot=list_array(word_offsets, _weight_buckets(hashes)),
            shingle=list_array(shingle_offsets, shingles.view(np.int64)),
        )

    def explode_vocabulary(field: str, df: DataFrame) -> DataFrame:
        return df.select(explode(f"vocabulary.{field}").alias(field))

    vocabulary = make_text_udf(
        lambda: extract_vocabulary, "slot array<long>, shingle array<long>"
    )("text")
    items = benchmark.select(col("item_id").cast("long"), "text").dropna().distinct()
    items = scratch.store(items.withColumn("vocabulary", vocabulary))
    n_items, n_bytes = items.agg(count("*"), F.sum(octet_length("text"))).first()
    bucket_counts = explode_vocabulary("slot", items).groupBy("slot").count().toArrow()
    doc_freqs = np.bincount(
        bucket_counts["slot"].to_numpy(),
        bucket_counts["count"].to_numpy(),
        _WEIGHT_BUCKETS,
    )
    word_weights = np.ceil(
        _MAX_WORD_WEIGHT * _normalized_idf(doc_freqs, n_items)
    ).astype(np.uint8)
    shared_shingles = scratch.store(
        explode_vocabulary("shingle", items)
        .groupBy("shingle")
        .count()
        .filter("count > 1")
    )

    n_blocks = math.ceil((n_bytes or 1) / rule.block_bytes)
    for block_id in range(n_blocks):
        block = items.filter(pmod(xxhash64("item_id", "text"), n_blocks) == block_id)
        block_shingles = shared_shingles.join(
            explode_vocabulary("shingle", block), "shingle", "left_semi"
        ).toArrow()
        yield _BenchmarkBlock(
            block.select("item_id", "text").toArrow(),
            block_shingles,
            word_weights,
            n_items,
        )


def _weight_buckets(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_WEIGHT_BUCKETS - 1)


def _window_size(n_words: int) -> int:
    """Round `n_words` down to a window size, where successive sizes grow by about 25%."""
    size = 1
    while (next_size := size + 1 + size // 4) <= n_words:
        size = next_size
    return size


def _normalize_words(lowercase_texts: pa.Array) -> WordBatch:
    """Case-fold and tokenize lowercase texts. Both replacements preserve byte offsets."""
    texts = TextBatch(
        pc.replace_substring(pc.replace_substring(lowercase_texts, "ß", "ss"), "ς", "σ")
    )
    return texts.terms(texts.kinds())


def _normalized_idf(doc_freqs: np.ndarray, n_items: int) -> np.ndarray:
    """Return IDF scaled to 1 for terms in at most one item, approaching 0 for terms in all."""
    return np.log((n_items + 2) / np.maximum(doc_freqs, 1)) / np.log(n_items + 2)


def _excerpt_starts(
    words: WordBatch, shingle_weights: np.ndarray, rule: LeakRule
) -> np.ndarray:
    """Return start indices of excerpts that meet the weight threshold, deduplicated per item."""
    if rule.excerpt_words is None:
        return np.empty(0, np.int64)
    counts = np.maximum(np.diff(words.bounds) - rule.excerpt_words + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    excerpt_hashes = window_hashes(words.hashes, rule.excerpt_words)[starts]
    dedup_keys = excerpt_hashes + mix(segment_ids(counts).astype(np.uint64))
    starts = starts[np.unique(dedup_keys, return_index=True)[1]]
    n_shingles = rule.excerpt_words - rule.shingle_words + 1
    prefix_sums = np.cumulative_sum(shingle_weights, include_initial=True)
    weights = prefix_sums[starts + n_shingles] - prefix_sums[starts]
    return starts[2 * weights >= n_shingles * _MAX_SHINGLE_WEIGHT]


class _WeightedShingles:
    """Weighted shingle multisets for exact verification, with `counts[i]` shingles in target `i`."""

    def __init__(
        self, shingles: np.ndarray, counts: np.ndarray, block: _BenchmarkBlock
    ) -> None:
        target_ids = segment_ids(counts)
        self._known, shingle_ids = np.unique(shingles, return_inverse=True)
        keys = target_ids * len(self._known) + shingle_ids
        self._keys, self._counts = np.unique(keys, return_counts=True)
        self._weights = block.shingle_weights(self._known)
        self._totals = np.bincount(target_ids, self._weights[shingle_ids], len(counts))

    def similarity(
        self, shingles: np.ndarray, counts: np.ndarray, target_ids: np.ndarray
    ) -> np.ndarray:
        """Compute the weighted multiset Jaccard similarity of each shingle segment to its target."""
        shingle_ids = find_sorted(self._known, shingles)
        keys = (segment_ids(counts) * len(self._known) + shingle_ids)[shingle_ids >= 0]
        keys, frequencies = np.unique(keys, return_counts=True)
        passage_ids, shingle_ids = np.divmod(keys, len(self._known))
        indices = find_sorted(
            self._keys, target_ids[passage_ids] * len(self._known) + shingle_ids
        )
        weights = np.where(
            indices >= 0, self._weights[shingle_ids], _MAX_SHINGLE_WEIGHT
        )
        overlap_counts = np.where(
            indices >= 0, np.minimum(frequencies, self._counts[indices]), 0
        )
        intersection = np.bincount(
            passage_ids, overlap_counts * weights, len(target_ids)
        )
        discount = np.bincount(
            passage_ids, frequencies * (_MAX_SHINGLE_WEIGHT - weights), len(target_ids)
        )
        return intersection / (
            _MAX_SHINGLE_WEIGHT * counts
            - discount
            + self._totals[target_ids]
            - intersection
        )


class _LeakSearcher:
    """Search texts for targets, where a target is a full benchmark item or one of its excerpts."""

    def __init__(self, block: _BenchmarkBlock, rule: LeakRule) -> None:
        # Append a blank item, which never matches, so the batch is non-empty even for an empty block.
        texts = pa.array([*block.items["text"].to_pylist(), ""], pa.string())
        words = _normalize_words(pc.utf8_lower(texts))
        shingles = window_hashes(words.hashes, rule.shingle_words)
        n_words = np.diff(words.bounds)
        eligible_items = np.flatnonzero(n_words >= rule.min_words)
        excerpt_starts = _excerpt_starts(words, block.shingle_weights(shingles), rule)
        target_starts = np.concatenate([words.bounds[eligible_items], excerpt_starts])

        self._rule = rule
        self._word_weights = block.word_weights
        self._item_ids = block.items["item_id"].to_numpy()
        self._items = segment_ids(n_words)[target_starts]
        self._is_excerpt = np.arange(len(target_starts)) >= len(eligible_items)
        self._lengths = np.where(
            self._is_excerpt, rule.excerpt_words or 0, n_words[self._items]
        )
        counts = self._lengths - rule.shingle_words + 1
        self._shingles = _WeightedShingles(
            shingles[concat_ranges(target_starts, counts)], counts, block
        )

        window_sizes = self._lengths.copy()
        window_sizes[: len(eligible_items)] = [
            _window_size(length) for length in n_words[eligible_items]
        ]
        radii = np.where(self._is_excerpt, 0, rule.radius)
        self._indexes = []
        for size, radius in sorted({*zip(window_sizes.tolist(), radii.tolist())}):
            target_ids = np.flatnonzero((window_sizes == size) & (radii == radius))
            lengths = self._lengths[target_ids]
            counts = lengths - size + 1
            hashes = words.hashes[concat_ranges(target_starts[target_ids], lengths)]
            fingerprints = self._fingerprints(hashes, size)[
                concat_ranges(counts_to_offsets(lengths)[:-1], counts)
            ]
            entries = np.repeat(target_ids, counts), concat_ranges(
                np.zeros_like(counts), counts
            )
            self._indexes.append((size, HammingIndex(fingerprints, radius), *entries))

    def __call__(self, texts: pa.Array) -> pa.Array:
        lowercase_texts = pc.utf8_lower(texts)
        words = _normalize_words(lowercase_texts)
        text_idx, target_ids, start, distance = self._candidates(words)
        end = np.minimum(start + self._lengths[target_ids], words.bounds[text_idx + 1])
        start = np.maximum(start, words.bounds[text_idx])
        similarity = self._verify(words, start, end, target_ids)

        item_idx = self._items[target_ids]
        is_excerpt = self._is_excerpt[target_ids]
        is_leak = similarity >= np.where(is_excerpt, 1.0, self._rule.min_similarity)
        order = np.lexsort(
            (distance, start, -similarity, is_excerpt, item_idx, text_idx)
        )
        order = order[is_leak[order]]
        best = order[
            np.unique(
                (text_idx * len(self._item_ids) + item_idx)[order], return_index=True
            )[1]
        ]
        byte_offsets = np.stack([words.starts[start[best]], words.ends[end[best] - 1]])
        char_starts, char_ends = TextBatch(lowercase_texts).code_point_offsets(
            byte_offsets
        )
        leaks = struct_array(
            item_id=self._item_ids[item_idx[best]],
            start=char_starts,
            end=char_ends,
            distance=distance[best],
            similarity=similarity[best],
            is_excerpt=is_excerpt[best],
        )
        return list_array(
            np.searchsorted(text_idx[best], np.arange(len(texts) + 1)), leaks
        )

    def _stretches(
        self, hashes: np.ndarray, max_window_size: int
    ) -> Iterator[tuple[int, SlidingSimHash]]:
        """Yield (start index, sliding SimHash) for overlapping chunks, to bound memory usage."""
        for chunk_start in range(0, len(hashes), _WINDOW_BATCH_SIZE):
            chunk = hashes[
                chunk_start : chunk_start + _WINDOW_BATCH_SIZE + max_window_size
            ]
            weights = self._word_weights.take(_weight_buckets(chunk))
            yield chunk_start, SlidingSimHash(
                chunk, weights, max_window_size * _MAX_WORD_WEIGHT
            )

    def _fingerprints(self, hashes: np.ndarray, size: int) -> np.ndarray:
        chunks = self._stretches(hashes, size)
        return np.concatenate(
            [simhash.windows(size)[:_WINDOW_BATCH_SIZE] for _, simhash in chunks]
        )

    def _candidates(self, words: WordBatch) -> np.ndarray:
        """Return a 4 x N array of text index, target ID, aligned start word and Hamming distance."""
        candidates = [np.empty((4, 0), np.int64)]
        max_window_size = max((size for size, *_ in self._indexes), default=0)
        for chunk_start, simhash in self._stretches(words.hashes, max_window_size):
            for size, index, target_ids, offsets in self._indexes:
                window_idx, entry_idx, distance = index.search(
                    simhash.windows(size)[:_WINDOW_BATCH_SIZE]
                )
                if len(window_idx):
                    start = chunk_start + window_idx
                    text_idx = np.searchsorted(words.bounds, start, "right") - 1
                    matches = np.stack(
                        [
                            text_idx,
                            target_ids[entry_idx],
                            start - offsets[entry_idx],
                            distance,
                        ]
                    )
                    candidates.append(
                        matches[:, start + size <= words.bounds[text_idx + 1]]
                    )
        return np.unique(np.hstack(candidates), axis=1)

    def _verify(
        self,
        words: WordBatch,
        start: np.ndarray,
        end: np.ndarray,
        target_ids: np.ndarray,
    ) -> np.ndarray:
        shingles = window_hashes(words.hashes, self._rule.shingle_words)
        counts = end - start - self._rule.shingle_words + 1
        similarity = np.empty(len(target_ids))
        for batch in np.array_split(
            np.arange(len(target_ids)), 1 + counts.sum() // _SHINGLE_BATCH_SIZE
        ):
            passage_shingles = shingles[concat_ranges(start[batch], counts[batch])]
            similarity[batch] = self._shingles.similarity(
                passage_shingles, counts[batch], target_ids[batch]
            )
        return similarity
