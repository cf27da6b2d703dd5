"""PII detection with regex patterns and a skip-chain CRF (Sutton and McCallum, 2004).

Pattern matches are treated as ground truth and always kept. The CRF adds entities that need
context to detect: names, national phone numbers, mistyped card numbers and obfuscated emails.
Besides chain edges between adjacent tokens, it has skip edges between repeated mentions of a word
or number anywhere in the document. For example, "Dr. Okafor" in the first line causes a bare
"Okafor" in the last line to be tagged as a name too.

Only tokens that could be part of an entity become graph nodes. Plain lowercase words are fixed to
"no entity" and contribute only through the features of their neighbours.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, substring

from tidewheel.functions.columns import ColumnLike
from tidewheel.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    mix,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from tidewheel.llm.frames import bounded_sample, hash_uniform
from tidewheel.llm.pii_examples import CUES, generate_examples
from tidewheel.llm.pii_patterns import PATTERN_KINDS, Span, pattern_spans
from tidewheel.llm.random_field import FEATURE_BUCKETS, Graph, RandomField
from tidewheel.llm.texts import DIGIT, UPPER, TextBatch, make_text_udf

KINDS = (*PATTERN_KINDS, "name")

_LABELS = {kind: label for label, kind in enumerate(KINDS, 1)}
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)
_PASSAGE_CHARS = 240
_MAX_GAP_BYTES = 2
_MIN_LINKED_BYTES = 3
_MIN_LINKED_DIGITS = 7
_MIN_SKIP_TOKENS = 4
# A token's shape encodes the character classes of its first and last characters.
_NUMBER_SHAPE = 8 * DIGIT + DIGIT


@dataclass(frozen=True)
class PiiTagger:
    """PII tagger that adds CRF spans with a mean token probability of at least `min_confidence`."""

    field: RandomField
    min_confidence: float = 0.7

    @classmethod
    def fit(cls, annotated_df: DataFrame, max_examples: int = 3000) -> Self:
        """Train on at most `max_examples` rows of `text` and `spans` (`kind`, `start`, `end`).

        Each `kind` must be in `KINDS`. Rows with null text are dropped, and null `spans` are
        treated as empty.
        """
        examples_df = annotated_df.select("text", "spans").dropna(subset="text")
        sample = bounded_sample(examples_df, "text", max_examples).collect()
        return cls._from_examples(
            (text, [(span.kind, span.start, span.end) for span in spans or []])
            for text, spans in sample
        )

    @classmethod
    def bootstrap(cls, docs: DataFrame, max_examples: int = 3000) -> Self:
        """Train without annotations, using synthetic entities in `max_examples` corpus passages.

        If `docs` contains no text, the passages are synthetic as well.
        """
        max_offset = greatest(F.length("text") - _PASSAGE_CHARS, lit(0))
        start = 1 + (hash_uniform("doc_id", 1) * max_offset).cast("int")
        passage = substring("text", start, _PASSAGE_CHARS).alias("passage")
        sample = bounded_sample(
            docs.select("doc_id", passage), "doc_id", max_examples
        ).collect()
        passages = [row.passage for row in sample if row.passage]
        return cls._from_examples(generate_examples(passages, max_examples))

    @classmethod
    def _from_examples(cls, examples: Iterable[tuple[str, list[Span]]]) -> Self:
        texts, spans = zip(("", []), *examples)
        tokens = _TokenGraph(pa.array(texts, pa.string()))
        gold_labels = tokens.labels_from(spans)
        labels = np.where(gold_labels > 0, gold_labels, tokens.pattern_labels)[
            tokens.nodes
        ]
        return cls(RandomField.fit(tokens.graph(), labels, 1 + len(KINDS)))

    def spans(self, text: ColumnLike) -> Column:
        """Return the PII spans in the full text as an array of (kind, start, end, by_pattern).

        Offsets are in code points. Spans are sorted by `KINDS` order, then by `start`. A span
        added by the CRF never overlaps another span. Null or empty text yields an empty array,
        and identical texts yield identical spans.
        """
        return make_text_udf(lambda: self._tag, _SPANS_SCHEMA)(text)

    def _tag(self, texts: pa.Array) -> pa.Array:
        tokens = _TokenGraph(texts)
        spans_by_row = [
            [(*span, True) for span in spans] for spans in tokens.pattern_spans
        ]
        marginals = self.field.marginals(tokens.graph())
        for row, label, start, end in tokens.entities(marginals, self.min_confidence):
            spans_by_row[row].append((KINDS[label - 1], start, end, False))
        for spans in spans_by_row:
            spans.sort(key=lambda span: (_LABELS[span[0]], span[1]))
        return pa.array(spans_by_row, pa.list_(_SPAN_TYPE))


def _cue_labels(second_last: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Return the label of the cue phrase matched by the two preceding words, or 0 if none.

    Using the label as a feature lets all cues for that label share a weight.
    """
    labels = np.zeros(len(last), np.uint64)
    for kind, phrases in CUES.items():
        texts = TextBatch(pa.array(phrases.lower().split("|")))
        cues = texts.terms(texts.kinds())
        ends = cues.bounds[1:]
        is_unigram = np.diff(cues.bounds) == 1
        bigrams = cues.hashes[ends - 2] * GOLDEN_RATIO_64 + cues.hashes[ends - 1]
        labels[np.isin(last, cues.hashes[ends[is_unigram] - 1])] = _LABELS[kind]
        labels[np.isin(second_last * GOLDEN_RATIO_64 + last, bigrams[~is_unigram])] = (
            _LABELS[kind]
        )
    return labels


class _TokenGraph:
    """Alphanumeric tokens of a text batch, and the CRF graph over the candidates in `nodes`."""

    def __init__(self, batch: pa.Array) -> None:
        self._texts = texts = TextBatch(batch)
        self._kinds = texts.kinds()
        self._starts, self._ends, _, bounds = texts.terms(self._kinds)
        self._rows = segment_ids(np.diff(bounds))
        self._words = TextBatch(pc.ascii_lower(batch)).hashes(self._starts, self._ends)

        self.pattern_spans = [[] for _ in batch]
        is_digit_or_at = (texts.data - ord("0") < 10) | (texts.data == ord("@"))
        for row in np.flatnonzero(
            np.logical_or.reduceat(is_digit_or_at, texts.bounds[:-1])
        ):
            self.pattern_spans[row] = pattern_spans(batch[row].as_py())
        self.pattern_labels = self.labels_from(self.pattern_spans)

        first_kind = self._kinds[self._starts]
        last_kind = self._kinds[self._ends - 1]
        self._shapes = 8 * first_kind + last_kind
        is_node = (
            (first_kind == UPPER) | (first_kind == DIGIT) | (self.pattern_labels > 0)
        )
        is_node[self._around_hidden_at()] = True
        self.nodes = np.flatnonzero(is_node)

        left, right = self.nodes[:-1], self.nodes[1:]
        is_adjacent = (right == left + 1) & (
            self._starts[right] - self._ends[left] <= _MAX_GAP_BYTES
        )
        gap_bytes = texts.data[np.stack([self._ends[left], self._starts[right] - 1])]
        is_repeat = (self._words[left] == self._words[right]) & (
            first_kind[left] != DIGIT
        )
        self._joins_previous = np.zeros(len(self.nodes), bool)
        self._joins_previous[1:] = (
            is_adjacent & ~is_repeat & (gap_bytes != ord("\n")).all(axis=0)
        )

    def labels_from(self, spans_by_row: Iterable[list[Span]]) -> np.ndarray:
        """Return, for each token, the label of an overlapping span, or 0 if there is none."""
        labels = np.zeros(len(self._starts), np.int64)
        is_continuation = self._texts.continues()
        for row_start, row_end, spans in zip(
            self._texts.bounds, self._texts.bounds[1:], spans_by_row
        ):
            if spans:
                byte_offsets = row_start + np.flatnonzero(
                    ~is_continuation[row_start:row_end]
                )
                for kind, start, end in spans:
                    first = np.searchsorted(self._ends, byte_offsets[start], "right")
                    labels[first : np.searchsorted(self._starts, byte_offsets[end])] = (
                        _LABELS[kind]
                    )
        return labels

    def graph(self) -> Graph:
        """Build chain edges between adjacent nodes and skip edges for repeated words or numbers."""
        linked = np.flatnonzero(self._joins_previous)
        edges = [(linked - 1, linked), self._words_again(), self._numbers_again()]
        return Graph(self._features(), edges)

    def entities(self, marginals: np.ndarray, min_confidence: float) -> Iterable[tuple]:
        """Return (row, label, start, end) for confident same-label runs outside pattern matches."""
        labels = np.where(
            self.pattern_labels[self.nodes] > 0, -1, marginals.argmax(axis=0)
        )
        run_starts = np.flatnonzero(
            ~self._joins_previous | (labels != np.roll(labels, 1))
        )
        sizes = np.diff(run_starts, append=len(labels))
        confidence = np.bincount(segment_ids(sizes), marginals.max(axis=0)) / sizes
        is_entity = (labels[run_starts] > 0) & (confidence >= min_confidence)
        first = self.nodes[run_starts[is_entity]]
        last = self.nodes[(run_starts + sizes - 1)[is_entity]]
        before, after = self._texts.data[
            np.stack([self._starts[first] - 1, self._ends[first]])
        ]
        has_area_code = (before == ord("(")) & (after == ord(")")) & (last > first)
        has_prefix = has_area_code | (before == ord("+"))
        byte_offsets = np.stack([self._starts[first] - has_prefix, self._ends[last]])
        columns = (
            self._rows[first],
            labels[run_starts[is_entity]],
            *self._texts.code_point_offsets(byte_offsets),
        )
        return zip(*(column.tolist() for column in columns))

    def _around_hidden_at(self) -> np.ndarray:
        """Return indices of tokens that may belong to an email obfuscated with "[at]" or "(at)"."""
        before = self._texts.data[self._starts - 1]
        at_hash = TextBatch(pa.array(["at"])).words().hashes[0]
        at_tokens = np.flatnonzero(
            (self._words == at_hash) & ((before == ord("[")) | (before == ord("(")))
        )
        window = (at_tokens[:, None] + np.arange(-2, 4)).clip(0, len(self._starts) - 1)
        return window[self._rows[window] == self._rows[at_tokens, None]]

    def _features(self) -> np.ndarray:
        nodes, rows = self.nodes, self._rows[self.nodes]
        word, shape, index, exists = {}, {}, {}, {}
        for offset in range(-2, 3):
            index[offset] = (nodes + offset).clip(0, len(self._starts) - 1)
            exists[offset] = (index[offset] == nodes + offset) & (
                self._rows[index[offset]] == rows
            )
            word[offset] = self._words[index[offset]] * exists[offset]
            kinds = self._shapes[index[offset]]
            length = self._ends[index[offset]] - self._starts[index[offset]]
            length = np.minimum(length, np.where(kinds == _NUMBER_SHAPE, 20, 3))
            shape[offset] = ((1 + kinds + 128 * length) * exists[offset]).astype(
                np.uint64
            )

        def hash_separator(left: int) -> np.ndarray:
            start = self._ends[index[left]]
            end = self._starts[index[left + 1]]
            return self._texts.hashes(
                start, np.where(exists[left] & exists[left + 1], end, start)
            )

        sep_before = hash_separator(-1)
        sep_after = hash_separator(0)
        base_shape = shape[0] & 127
        cue = _cue_labels(word[-2], word[-1])
        templates = [
            [self.pattern_labels[nodes].astype(np.uint64)],
            [word[0]],
            [base_shape, cue],
            [base_shape, cue, sep_before],
            [shape[0], sep_before],
            [shape[0], sep_after, shape[1]],
            [base_shape, word[-1]],
            [base_shape, word[-1], word[-2]],
            [base_shape, shape[-1] & 127, word[-2]],
            [base_shape, sep_after, word[1]],
            [base_shape, sep_after, word[2]],
            [shape[-1], sep_before, shape[0]],
            [
                shape[offset] * (base_shape == _NUMBER_SHAPE + 1)
                for offset in range(-2, 3)
            ],
        ]
        buckets = np.empty((len(templates), len(nodes)), np.intp)
        for template_id, parts in enumerate(templates):
            key = np.full(len(nodes), template_id + 1, np.uint64)
            for part in parts:
                key = key * GOLDEN_RATIO_64 + part
            buckets[template_id] = mix(key) & (FEATURE_BUCKETS - 1)
        return buckets

    def _words_again(self) -> tuple[np.ndarray, np.ndarray]:
        """Return skip edges between repeated words, ignoring case and including words in emails."""
        is_long = self._ends[self.nodes] - self._starts[self.nodes] >= _MIN_LINKED_BYTES
        node_ids = np.flatnonzero(is_long & (self._shapes[self.nodes] != _NUMBER_SHAPE))
        return self._link(node_ids, self._words[self.nodes[node_ids]])

    def _numbers_again(self) -> tuple[np.ndarray, np.ndarray]:
        """Return skip edges between first tokens of equal long numbers, ignoring digit grouping."""
        is_number = self._shapes[self.nodes] == _NUMBER_SHAPE
        is_start = is_number & ~(self._joins_previous & np.roll(is_number, 1))
        groups = self.nodes[is_number]
        lengths = self._ends[groups] - self._starts[groups]
        digits = self._texts.data[concat_ranges(self._starts[groups], lengths)]
        bounds = counts_to_offsets(lengths)[
            np.append(np.flatnonzero(is_start[is_number]), len(groups))
        ]
        sizes = np.diff(bounds)
        keys = segment_sums(
            mix((256 * concat_ranges(0 * sizes, sizes) + digits).astype(np.uint64)),
            bounds,
        )
        is_long = sizes >= _MIN_LINKED_DIGITS
        return self._link(np.flatnonzero(is_start)[is_long], keys[is_long])

    def _link(
        self, node_ids: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Link each node to the next with the same key and text, keeping the edge count linear."""
        keys = keys + mix(self._rows[self.nodes[node_ids]].astype(np.uint64))
        order = np.argsort(keys, kind="stable")
        is_distant = np.diff(self.nodes[node_ids[order]]) >= _MIN_SKIP_TOKENS
        matches = np.flatnonzero((np.diff(keys[order]) == 0) & is_distant)
        return node_ids[order[matches]], node_ids[order[matches + 1]]
