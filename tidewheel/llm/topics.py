"""Assign coarse topics to a corpus with no topic column, using k-means on bag-of-words vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, lit

from tidewheel.llm.arrays import segment_unique, segment_ids
from tidewheel.llm.frames import ScratchDir, materialize
from tidewheel.llm.texts import TextBatch, list_array, struct_array, make_text_udf

_DIMENSIONS = 64
_MIN_CONTENT_WORD_BYTES = 5


def profile_documents(
    docs: DataFrame, topics: int = 4, iterations: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `source` and `lang`, with `n_tokens` (words) and a `topic` id.

    The distinct longer words of each text are feature-hashed into a low-dimensional vector. The
    per-language mean is subtracted so that the clusters do not simply reproduce the languages.
    Every iteration scans all documents. A null or empty text has no tokens, and ties are broken by
    the lowest topic id.
    """
    profile = make_text_udf(
        lambda: _profile_batch, "n_tokens long, vector array<float>"
    )("text")
    profiles = docs.select("doc_id", "source", "lang", profile.alias("profile"))
    with ScratchDir(docs.sparkSession) as scratch:
        profiles = scratch.store(
            profiles.select("doc_id", "source", "lang", "profile.*")
        )
        mean_rows = profiles.groupBy("lang").agg(_mean_vector(lit(1))).collect()
        lang_means = {lang: np.array(mean) for lang, mean in mean_rows}
        centroids = np.random.default_rng(0).normal(size=(topics, _DIMENSIONS))
        for _ in range(iterations):
            centroids = _update_centroids(profiles, lang_means, centroids)

        def assign_topics(langs: pa.Array, vectors: pa.Array) -> pa.Array:
            return pa.array(
                _nearest_centroids(
                    _center_by_language(langs, vectors, lang_means), centroids
                )
            )

        topic = arrow_udf(assign_topics, "long")("lang", "vector")
        return materialize(
            profiles.select(
                "doc_id", "source", "lang", topic.alias("topic"), "n_tokens"
            )
        )


def _profile_batch(batch: pa.Array) -> pa.Array:
    texts = TextBatch(pc.utf8_lower(batch))
    words = texts.terms(texts.kinds())
    content_idx = np.flatnonzero(words.ends - words.starts >= _MIN_CONTENT_WORD_BYTES)
    hashes, offsets = segment_unique(
        words.hashes[content_idx], np.searchsorted(content_idx, words.bounds)
    )
    signed_hashes = hashes.view(np.int64)
    buckets = segment_ids(np.diff(offsets)) * _DIMENSIONS + signed_hashes % _DIMENSIONS
    vectors = np.bincount(
        buckets, np.sign(signed_hashes), len(batch) * _DIMENSIONS
    ).reshape(len(batch), -1)
    values = _l2_normalize(vectors).astype(np.float32).ravel()
    vector = list_array(_DIMENSIONS * np.arange(len(batch) + 1), values)
    return struct_array(n_tokens=np.diff(words.bounds), vector=vector)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _mean_vector(count: Column) -> Column:
    """Return the mean vector of a group in which each `vector` is a sum of `count` vectors."""
    return array(*(F.sum(col("vector")[i]) / F.sum(count) for i in range(_DIMENSIONS)))


def _center_by_language(
    langs: pa.Array, vectors: pa.Array, lang_means: dict
) -> np.ndarray:
    row_means = np.array([lang_means[lang] for lang in langs.to_pylist()])
    return vectors.flatten().to_numpy().reshape(-1, _DIMENSIONS) - row_means


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ _l2_normalize(centroids).T).round(9).argmax(axis=1)


def _update_centroids(
    profiles: DataFrame, lang_means: dict, centroids: np.ndarray
) -> np.ndarray:
    def sum_by_topic(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _center_by_language(batch["lang"], batch["vector"], lang_means)
            assignments = _nearest_centroids(vectors, centroids)
            topics, counts = np.unique(assignments, return_counts=True)
            sums = [vectors[assignments == topic].sum(axis=0) for topic in topics]
            yield pa.record_batch({"topic": topics, "members": counts, "vector": sums})

    schema = "topic long, members long, vector array<double>"
    partial_sums = profiles.select("lang", "vector").mapInArrow(sum_by_topic, schema)
    new_centroids = centroids.copy()
    for topic, mean in (
        partial_sums.groupBy("topic").agg(_mean_vector(col("members"))).collect()
    ):
        new_centroids[topic] = mean
    return new_centroids
