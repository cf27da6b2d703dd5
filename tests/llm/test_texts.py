"""Compare the vectorized text scanner with a per-text regex reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, words
from tidewheel.llm.arrays import segment_unique, concat_ranges, segment_sums
from tidewheel.llm.texts import TextBatch, slices

TEXT_BATCHES = st.lists(st.text("ab é海😀\n\t\0.", max_size=40), min_size=1, max_size=6)


@settings(deadline=None, database=None)
@given(TEXT_BATCHES)
def test_word_offsets_match_reference_and_hashes_identify_words(texts):
    batch = TextBatch(pa.array(texts))
    spans = batch.words()
    starts, ends = batch.code_point_offsets(np.stack([spans.starts, spans.ends]))
    all_words = []
    for text, lo, hi in zip(texts, spans.bounds, spans.bounds[1:]):
        text_words = [text[start:end] for start, end in zip(starts[lo:hi], ends[lo:hi])]
        assert text_words == words(text)
        all_words += text_words
    assert (
        len(set(all_words))
        == len(set(spans.hashes))
        == len(set(zip(all_words, spans.hashes)))
    )


def test_long_word_hashes_are_sensitive_to_each_byte_and_to_order():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    variants += ["a" * 8 + "b" * 8, "b" * 8 + "a" * 8, "a", "a\0"]
    assert len(set(TextBatch(pa.array(variants)).words().hashes)) == len(variants)


def test_terms_split_on_punctuation_and_at_each_ideograph():
    batch = TextBatch(pa.array(["it’s a b2 海外x é"]))
    spans = batch.terms(batch.kinds())
    terms = [batch.data[start:end].tobytes().decode() for start, end in zip(*spans[:2])]
    assert terms == ["it", "s", "a", "b2", "海", "外", "x", "é"]


def test_slices_preserve_text_boundaries_and_order():
    chunks = list(slices(pa.array(EDGE_CASE_TEXTS * 2), 4096))
    assert len(chunks) > 3
    assert pa.concat_arrays(chunks).to_pylist() == [
        text or "" for text in EDGE_CASE_TEXTS * 2
    ]


def test_array_helpers_handle_empty_segments():
    values = np.array([3, 1, 3, 3, 3])
    bounds = np.array([0, 0, 3, 3, 5, 5])
    assert segment_sums(values, bounds).tolist() == [0, 7, 0, 6, 0]
    assert [array.tolist() for array in segment_unique(values, bounds)] == [
        [1, 3, 3],
        [0, 0, 2, 2, 3, 3],
    ]
    assert concat_ranges(np.array([5, 0, 2]), np.array([2, 0, 1])).tolist() == [5, 6, 2]
