"""Hierarchical language identification: predict the family, then the language within it.

Both stages use voting among one-vs-one linear support vector machines (SVMs) on hashed byte
n-grams. The SVM for two closely related languages is trained on those two alone, so it focuses on
the features that distinguish them. The second stage only runs the SVMs of the predicted family.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    row_number,
    try_element_at,
)

from tidewheel.functions.columns import ColumnLike
from tidewheel.llm.frames import ScratchDir, hash_uniform
from tidewheel.llm.texts import (
    IDEOGRAPH,
    MARK,
    TextBatch,
    slices,
    struct_array,
    make_text_udf,
)

UNDETERMINED = "und"

# ISO 639-1 codes of languages that are easily mistaken for each other.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indic": ("hi", "mr", "ne"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_FEATURE_BITS = 13
_NUM_FEATURES = 1 << _FEATURE_BITS
_NGRAM_BYTES = (2, 4)
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EXCERPT_WORDS = (1, 2, 4, 8, 16)
_SVM_COST = 2.0
_EPOCHS = 8
# Sigmoid slope that maps an SVM margin of 1 to a pairwise probability of 98%.
_MARGIN_SLOPE = 4.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One SVM per pair of `classes`, each a column of `weights`; positive favors the first class."""

    classes: tuple[str, ...]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the class with the most votes, and its probability.

        Ties are broken by total margin. Pairwise probabilities are coupled as in Price et al. (1995).
        """
        num_classes = len(self.classes)
        row_indices = np.arange(len(features))
        first, second = np.triu_indices(num_classes, 1)
        margins = np.zeros((len(features), num_classes, num_classes))
        margins[:, first, second] = features @ self.weights
        margins[:, second, first] = -margins[:, first, second]
        votes = (margins > 0).sum(axis=2)
        has_max_votes = votes == votes.max(axis=1, keepdims=True)
        predicted = np.where(has_max_votes, margins.sum(axis=2), -np.inf).argmax(axis=1)
        return predicted, 1 / np.exp(
            -_MARGIN_SLOPE * margins[row_indices, predicted]
        ).sum(axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier over `families`, plus one classifier per family over its `languages`."""

    families: OneVsOneClassifier
    languages: tuple[OneVsOneClassifier, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        families: Mapping[str, Sequence[str]] = FAMILIES,
        max_examples: int = 600,
    ) -> Self:
        """Train on `text` and `lang`, using at most `max_examples` texts for each class of a pair.

        Each SVM is trained in its own task. Rows with a null language or no letters are ignored,
        and texts are deduplicated. A language not listed in `families` forms its own family.
        With no training data, the model predicts undetermined for every text.
        """
        family_by_lang = {
            code: name for name, codes in families.items() for code in codes
        }
        with ScratchDir(docs.sparkSession) as scratch:
            examples = scratch.store(_sample_examples(docs, max_examples))
            hierarchy: dict[str, list[str]] = {}
            for (lang,) in sorted(examples.select("lang").distinct().collect()):
                hierarchy.setdefault(family_by_lang.get(lang, lang), []).append(lang)
            class_maps = [
                hierarchy,
                *({lang: [lang] for lang in members} for members in hierarchy.values()),
            ]
            class_pairs = [
                pair
                for class_map in class_maps
                for pair in combinations(class_map.values(), 2)
            ]
            svm_weights = iter(
                _train_pairwise_svms(examples, class_pairs, max_examples)
            )
        classifiers = []
        for class_map in class_maps:
            weights = [next(svm_weights) for _ in combinations(class_map, 2)]
            matrix = np.array(weights, np.float32).reshape(-1, _NUM_FEATURES).T
            classifiers.append(OneVsOneClassifier(tuple(class_map), matrix))
        return cls(classifiers[0], tuple(classifiers[1:]))

    def predict(self, text: ColumnLike) -> Column:
        """Return a struct of `lang`, `family` and `score`, the joint probability of both stages.

        Null texts and texts without letters get `und` with score 0. Exact ties are broken by the
        alphabetical order of language codes.
        """
        schema = "lang string, family string, score double"
        return make_text_udf(lambda: self._predict, schema, 1 << 18)(text)

    def _predict(self, texts: pa.Array) -> pa.Array:
        features, has_letter = _features(texts)
        langs, families = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            family_ids, family_scores = self.families.decide(features)
            for family_id, classifier in enumerate(self.languages):
                row_indices = np.flatnonzero(has_letter & (family_ids == family_id))
                lang_ids, lang_scores = classifier.decide(features[row_indices])
                langs[row_indices] = np.array(classifier.classes, object)[lang_ids]
                families[row_indices] = self.families.classes[family_id]
                scores[row_indices] = np.round(
                    family_scores[row_indices] * lang_scores, 4
                )
        labels = {
            "lang": pa.array(langs, pa.string()),
            "family": pa.array(families, pa.string()),
        }
        return struct_array(**labels, score=scores)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the rows whose predicted language scores at least `min_score` and is in `languages`.

    Rows are returned unchanged. A model fitted on no data keeps every text that contains a letter.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = model.predict("text")
    is_allowed = (
        prediction["lang"].isin(*languages)
        if languages
        else prediction["lang"] != UNDETERMINED
    )
    return docs.filter(is_allowed & (prediction["score"] >= min_score))


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's unit vector of square-root n-gram frequencies, and a has-letter mask."""
    batch = TextBatch(pc.binary_join_element_wise("", pc.utf8_lower(texts), " "))
    char_classes = batch.kinds()
    has_letter = np.logical_or.reduceat(char_classes <= IDEOGRAPH, batch.bounds[:-1])
    in_word = char_classes <= MARK
    word_bytes = np.concatenate([batch.data * in_word, np.zeros(4, np.uint8)])
    four_grams = np.ndarray(len(in_word), "<u4", word_bytes, strides=(1,)).copy()
    # An n-gram may include the separators around its word, but never extends into the next word.
    four_grams[:-2] &= np.where(in_word[2:], np.uint32(0xFFFFFFFF), np.uint32(0xFFFF))
    four_grams[:-1] *= in_word[1:] | in_word[:-1]
    four_grams[:-1] &= np.where(in_word[1:], np.uint32(0xFFFFFFFF), np.uint32(0xFF))
    row_offsets = np.repeat(
        np.arange(len(texts)) << _FEATURE_BITS, np.diff(batch.bounds)
    )
    counts = np.zeros(len(texts) * _NUM_FEATURES, np.float32)
    for size in _NGRAM_BYTES:
        ngrams = four_grams & np.uint32((1 << 8 * size) - 1)
        buckets = (ngrams * _NGRAM_HASH_MULTIPLIER) >> (32 - _FEATURE_BITS)
        counts += np.bincount(row_offsets + buckets, minlength=len(counts))
    counts = counts.reshape(len(texts), _NUM_FEATURES)
    counts[:, 0] = 0
    return (
        np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)),
        has_letter,
    )


def _sample_examples(docs: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to `max_examples` distinct texts per language, deterministically by hash."""
    labelled = docs.select(
        "lang", "text", hash_uniform("text", 0).alias("draw")
    ).filter((col("lang") != UNDETERMINED) & col("text").rlike(r"\p{L}"))
    # Downsample first, so only about 2 * max_examples texts per language are shuffled and ranked.
    rates = labelled.groupBy("lang").agg(
        (2 * max_examples / approx_count_distinct("draw")).alias("rate")
    )
    rate_by_lang = create_map(*(lit(value) for row in rates.collect() for value in row))
    rate = try_element_at(rate_by_lang.cast("map<string, double>"), "lang")
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled = labelled.filter(col("draw") < rate).distinct()
    return sampled.select("lang", "text", rank.alias("rank")).filter(
        col("rank") <= max_examples
    )


def _train_pairwise_svms(
    examples: DataFrame,
    class_pairs: Sequence[tuple[list[str], list[str]]],
    max_examples: int,
) -> list[np.ndarray]:
    """Return the SVM weights for each pair of classes, where a class is a list of languages."""
    if not class_pairs:
        return []
    assignments = [
        {
            "contest": pair_id,
            "lang": lang,
            "sign": sign,
            "quota": max(max_examples // len(langs), 1),
        }
        for pair_id, pair in enumerate(class_pairs)
        for sign, langs in zip((1, -1), pair)
        for lang in langs
    ]

    def train(group: pa.Table) -> pa.Table:
        group = group.sort_by([("rank", "ascending"), ("lang", "ascending")])
        texts, labels = _augment_with_excerpts(
            group["text"].to_pylist(), group["sign"].to_pylist()
        )
        weights = _fit_svm(texts, labels).astype(np.float32).tobytes()
        return pa.table({"contest": group["contest"][:1], "weights": [weights]})

    spark = examples.sparkSession
    assigned = examples.join(
        spark.createDataFrame(pa.Table.from_pylist(assignments)), "lang"
    )
    partitioned = assigned.filter("rank <= quota").repartition(
        2 * len(class_pairs), "contest"
    )
    trained = partitioned.groupBy("contest").applyInArrow(
        train, "contest long, weights binary"
    )
    return [
        np.frombuffer(weights, np.float32) for _, weights in sorted(trained.collect())
    ]


def _augment_with_excerpts(
    texts: list[str], labels: list[int]
) -> tuple[pa.Array, np.ndarray]:
    """Return each text plus a few short excerpts of it, so the model also handles short texts."""
    rng = np.random.default_rng(0)
    augmented = []
    for text in texts:
        words = text.split()
        augmented.append(text)
        for size in _EXCERPT_WORDS:
            start = rng.integers(max(len(words) - size, 0) + 1)
            augmented.append(" ".join(words[start : start + size]))
    return pa.array(augmented, pa.large_string()), np.repeat(
        labels, 1 + len(_EXCERPT_WORDS)
    )


def _fit_svm(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Fit a class-balanced, squared-hinge linear SVM by dual coordinate descent (Hsieh, 2008).

    There is no bias term, so a text unlike either class gets a margin near 0.
    """
    sparse_rows = []
    for chunk in slices(texts, 1 << 18):
        for vector in _features(chunk)[0]:
            indices = np.flatnonzero(vector)
            sparse_rows.append((indices, vector[indices]))
    class_fractions = np.where(labels > 0, np.mean(labels > 0), np.mean(labels < 0))
    diagonal = (class_fractions / _SVM_COST).tolist()
    labels = labels.tolist()
    weights = np.zeros(_NUM_FEATURES, np.float32)
    duals = [0.0] * len(sparse_rows)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(sparse_rows)).tolist():
            indices, values = sparse_rows[i]
            gradient = (
                labels[i] * float(weights[indices] @ values)
                - 1
                + diagonal[i] * duals[i]
            )
            step = max(-gradient / (1 + diagonal[i]), -duals[i])
            if step:
                duals[i] += step
                weights[indices] += step * labels[i] * values
    return weights
