"""Count BPE tokens by merging with a heap and a linked list, without looking up token ids."""

import json
import re
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column
from tokenizers.pre_tokenizers import ByteLevel

from tidewheel.functions.columns import ColumnLike
from tidewheel.llm.arrays import segment_sums
from tidewheel.llm.texts import make_text_udf
from tidewheel.llm.vocabulary import (
    WORD_SLICE_BYTES,
    WordCache,
    is_plain_byte_level,
    read_tokenizer,
    split_words,
)

MergeRanks = dict[tuple[str, str], int]


def token_count(text: ColumnLike, tokenizer_path: str | None = None) -> Column:
    """Count the byte-level BPE tokens in the full text, without adding special tokens.

    A special token that appears in the text counts as one token. Null and empty texts give 0, and
    duplicate rows are each counted. A word of n bytes takes O(n log n), so long words are safe.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    if not is_plain_byte_level(tokenizer_json):
        raise ValueError(
            "token counts need a byte-level BPE tokenizer without a normalizer"
        )
    return make_text_udf(
        lambda: _TokenCounter(tokenizer_json), "long", WORD_SLICE_BYTES
    )(text)


def count_merges(word: str, ranks: MergeRanks) -> int:
    """Count the BPE merges in a word, applied lowest rank first and leftmost on a tie.

    Symbols form a doubly linked list that ends in a sentinel. A heap entry becomes stale once
    either of its symbols changes, and is skipped when popped.
    """
    get_rank = ranks.get
    pair_ranks = enumerate(map(get_rank, zip(word, word[1:])))
    heap = [(rank, position) for position, rank in pair_ranks if rank is not None]
    heapify(heap)
    symbols = [*word, None]
    prev_idx = list(range(-1, len(word)))
    next_idx = list(range(1, len(word) + 1))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        before, after = prev_idx[left], next_idx[right]
        next_idx[left], prev_idx[after] = after, left
        if (rank := get_rank((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := get_rank((merged, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class _TokenCounter:
    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = json.loads(tokenizer_json)
        self._ranks = {
            tuple(merge.split(" ") if isinstance(merge, str) else merge): rank
            for rank, merge in enumerate(tokenizer["model"]["merges"])
        }
        special_tokens = [
            token["content"] for token in tokenizer.get("added_tokens", [])
        ]
        longest_first = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self._split_at_special = re.compile("|".join(longest_first) or "(?!)").split
        self._split_into_symbols = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._memo = WordCache(
            lambda words: pa.array(map(self._count, words), pa.int32())
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts)
        return pa.array(segment_sums(self._memo(words).to_numpy(), offsets))

    def _count(self, word: str) -> int:
        parts = self._split_at_special(word)
        count = len(parts) - 1
        for part in parts:
            for symbols, _ in self._split_into_symbols(part):
                count += len(symbols) - count_merges(symbols, self._ranks)
        return count
