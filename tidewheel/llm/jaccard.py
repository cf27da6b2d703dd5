"""Exact Jaccard self-join on word shingles, by vertical partitioning (Rong et al., 2017).

Shingles are ordered by their 64-bit hash, and the hash range is split into fragments. The overlap
of two documents is counted per fragment, and the partial counts are summed per pair. Four filters
prune the candidate pairs without changing the connected components:

1. Deduplication: documents with identical shingle sets share one representative.
2. Unshared shingles: a set with too many shingles found in no other set cannot match.
3. Prefix filter: two similar sets must share a shingle in their prefixes, ordered rarest first.
4. Connectivity: a pair that is already in the same component is skipped.

The last filter keeps the cost of a large near-duplicate cluster linear: its members are compared
with one pivot rather than pairwise. `similarity_join` omits it, for callers who need every link.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
)

from tidewheel.llm.arrays import (
    counts_to_offsets,
    segment_unique,
    mix,
    segment_ids,
    segment_sums,
)
from tidewheel.llm.components import connected_components
from tidewheel.llm.frames import (
    ScratchDir,
    deduplicate_by_id,
    materialize,
    aggregate_for_skew_join,
    hash_uniform,
    semi_join_ids,
    anti_join_ids,
)
from tidewheel.llm.texts import (
    TextBatch,
    list_array,
    slices,
    struct_array,
    make_text_udf,
)
from tidewheel.operators.joins import join_lookup
from tidewheel.session import get_parallelism

_SHINGLES_PER_TASK = 1_000_000
_PIVOT_GROWTH_FACTOR = 32
_HOLDERS_PER_BLOCK = 256


@dataclass(frozen=True)
class JaccardRule:
    """Link documents whose `words`-word shingle sets have at least `percent`% Jaccard similarity.

    `fragments` is the number of vertical partitions for counting overlaps; it never affects results.
    """

    words: int = 5
    percent: int = 80
    fragments: int = 4

    def __post_init__(self) -> None:
        if self.words < 1 or self.fragments < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "words and fragments must be positive, and percent from 1 to 100"
            )


class SimilarityJoin(NamedTuple):
    """The result of `similarity_join`.

    `members` has `doc_id`, `n_shingles` and `set_id`, the smallest id with an identical shingle set.
    `links` has every similar pair of distinct sets: `left` < `right`, and their `similarity`.
    """

    members: DataFrame
    links: DataFrame

    def link_counts(self) -> DataFrame:
        """Return `members` with `n_links`, the number of linked documents, including duplicates."""
        copy_counts = aggregate_for_skew_join(
            self.members, "set_id", count("*").alias("copies")
        )
        edges = self.links.selectExpr(
            "stack(2, left, right, right, left) AS (own, set_id)"
        )
        neighbors = join_lookup(edges, copy_counts, ["set_id"]).select("own", "copies")
        counts = aggregate_for_skew_join(
            copy_counts.union(neighbors),
            "set_id",
            (F.sum("copies") - 1).alias("n_links"),
        )
        return self.members.join(counts, "set_id").select(
            *self.members.columns, "n_links"
        )


def similarity_join(
    docs: DataFrame, rule: JaccardRule = JaccardRule()
) -> SimilarityJoin:
    """Find all similar pairs, collapsing identical shingle sets into one representative.

    Edge cases are handled as in `similarity_classes`. Prefer that function if only the components
    are needed, since a cluster of n near-duplicates has up to n^2 / 2 links.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    with ScratchDir(docs.sparkSession) as scratch:
        members, segments = _prepare_sets(docs, rule, scratch)
        pairs = scratch.store(
            _all_candidates(scratch.store(_prefix_shingles(segments, rule)))
        )
        similarity = "overlap / (sizes - overlap) AS similarity"
        links = _links(pairs, segments, rule).selectExpr("left", "right", similarity)
        members = members.withColumnRenamed("component", "set_id")
        return SimilarityJoin(materialize(members), materialize(links))


def similarity_classes(docs: DataFrame, rule: JaccardRule = JaccardRule()) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id`, the smallest id in the connected component.

    Text is tokenized on ASCII whitespace, and A to Z are lowercased. A text shorter than one shingle
    becomes a single shingle. Null, empty or blank texts have no shingles and are never linked.
    The threshold is inclusive. Rows with a null id are dropped, rows are deduplicated by id, other
    columns are ignored, and empty input gives an empty result.
    """
    return _compute_classes(deduplicate_by_id(docs.select("doc_id", "text")), rule)


def drop_near_duplicates(
    docs: DataFrame, rule: JaccardRule = JaccardRule()
) -> DataFrame:
    """Keep the row with the smallest id in each `similarity_classes` component, with all columns."""
    docs = deduplicate_by_id(docs)
    classes = _compute_classes(docs.select("doc_id", "text"), rule)
    return anti_join_ids(docs, classes.filter("doc_id != component_id"))


def _compute_classes(docs: DataFrame, rule: JaccardRule) -> DataFrame:
    with ScratchDir(docs.sparkSession) as scratch:
        members, segments = _prepare_sets(docs, rule, scratch)
        for merged in _merge_similar(segments, rule, scratch):
            members = _relabel_components(members, merged)
        return materialize(
            members.selectExpr("doc_id", "n_shingles", "component AS component_id")
        )


def _prepare_sets(
    docs: DataFrame, rule: JaccardRule, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Return `_group_identical_sets` for all documents and `_build_segments` for candidate sets."""
    docs = docs.withColumn("doc_id", col("doc_id").cast("long"))
    members = _group_identical_sets(docs, rule, scratch)
    distinct_sets = members.filter("doc_id = component AND n_shingles > 0")
    distinct_docs = anti_join_ids(docs, members.filter("doc_id != component"))
    candidate_ids = scratch.store(
        _candidate_set_ids(distinct_docs, distinct_sets, rule)
    )
    return members, scratch.store(
        _build_segments(semi_join_ids(docs, candidate_ids), rule)
    )


def _shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    lowercased = TextBatch(pc.ascii_lower(texts))
    return segment_unique(*lowercased.words().shingles(words))


def _fragment_ids(shingles: np.ndarray, num_fragments: int) -> np.ndarray:
    return (((shingles >> 32) * np.uint64(num_fragments)) >> 32).astype(np.int64)


def _group_identical_sets(
    docs: DataFrame, rule: JaccardRule, scratch: ScratchDir
) -> DataFrame:
    """Return each document's set size and initial `component`, the smallest id with the same set."""

    def compute_digest(texts: pa.Array) -> pa.Array:
        shingles, offsets = _shingle_sets(texts, rule.words)
        high, low = (
            segment_sums(hashes, offsets).view(np.int64)
            for hashes in (shingles, mix(shingles))
        )
        return struct_array(n_shingles=np.diff(offsets), high=high, low=low)

    digest_col = make_text_udf(
        lambda: compute_digest, "n_shingles long, high long, low long"
    )("text")
    digests = scratch.store(
        docs.select("doc_id", digest_col.alias("set")).select("doc_id", "set.*")
    )
    groups = digests.filter("n_shingles > 0").groupBy("high", "low")
    group_stats = groups.agg(F.min("doc_id").alias("first"), count("*").alias("copies"))
    members = digests.join(
        scratch.store(group_stats.filter("copies > 1")), ["high", "low"], "left"
    )
    return scratch.store(
        members.select(
            "doc_id", "n_shingles", coalesce("first", "doc_id").alias("component")
        )
    )


def _candidate_set_ids(
    docs: DataFrame, distinct_sets: DataFrame, rule: JaccardRule
) -> DataFrame:
    """Return the set ids, excluding sets proven to have too many unshared shingles to match.

    The leading fragments are enough to prune a typical document, so the other fragments are only
    shuffled for the remaining candidates.
    """
    scan_fraction = min(1.0, 0.04 + 1.5 * (100 - rule.percent) / 100)
    total_shingles = distinct_sets.agg(F.sum("n_shingles")).first()[0] or 0
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_leading = max(
        math.ceil(scan_fraction * total_shingles / _SHINGLES_PER_TASK), num_cores
    )
    unshared = _count_unshared_shingles(
        docs, rule.words, num_leading, math.ceil(num_leading / scan_fraction)
    )
    max_overlap = col("n_shingles") - coalesce("n_own", lit(0))
    is_candidate = 100 * max_overlap >= rule.percent * col("n_shingles")
    return (
        distinct_sets.join(unshared, "doc_id", "left")
        .filter(is_candidate)
        .select("doc_id")
    )


def _count_unshared_shingles(
    docs: DataFrame, words: int, num_leading: int, num_fragments: int
) -> DataFrame:
    """Return a lower bound on each document's unshared shingles in the first `num_leading` fragments.

    Each batch emits a shingle at most twice, which is enough to mark it as shared, so boilerplate
    found in every document causes no skew. Hashes are truncated to 32 bits within a fragment; a
    collision only makes a shingle look shared. Both shuffles carry arrays rather than one row per
    document and fragment.
    """

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = [], []
            for texts in slices(batch["text"], 1 << 19):
                shingles, offsets = _shingle_sets(texts, words)
                fragment_ids = _fragment_ids(shingles, num_fragments)
                is_leading = fragment_ids < num_leading
                keys.append(
                    (fragment_ids[is_leading] << 32)
                    | shingles[is_leading].astype(np.uint32)
                )
                counts.append(segment_sums(is_leading, offsets))
            keys = np.concatenate(keys)
            order = np.argsort(keys)
            keys = keys[order]
            keep_mask = np.ones(len(keys), bool)
            keep_mask[2:] = keys[2:] != keys[:-2]
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.concatenate(counts))[
                order[keep_mask]
            ]
            keys = keys[keep_mask]
            yield _collect_lists_by_key(
                keys >> 32, shingles=keys.astype(np.int32), holders=doc_ids
            )

    def count_unshared(fragment: pa.Table) -> pa.Table:
        shingles = pc.list_flatten(fragment["shingles"]).to_numpy()
        posting_ids = pc.list_flatten(fragment["holders"]).to_numpy()
        _, first_indices, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        doc_ids, n_unshared = np.unique(
            posting_ids[first_indices[counts == 1]], return_counts=True
        )
        buckets = _fragment_ids(mix(doc_ids.view(np.uint64)), num_leading)
        order = np.argsort(buckets, kind="stable")
        return pa.table(
            _collect_lists_by_key(
                buckets[order], doc_ids=doc_ids[order], n_own=n_unshared[order]
            )
        )

    def sum_counts(bucket: pa.Table) -> pa.Table:
        flattened = {
            name: pc.list_flatten(bucket[name]) for name in ("doc_ids", "n_own")
        }
        sums = (
            pa.table(flattened)
            .group_by("doc_ids", use_threads=False)
            .aggregate([("n_own", "sum")])
        )
        return pa.table({"doc_id": sums["doc_ids"], "n_own": sums["n_own_sum"]})

    return (
        docs.mapInArrow(
            partition_shingles, "key long, shingles array<int>, holders array<long>"
        )
        .groupBy("key")
        .applyInArrow(
            count_unshared, "key long, doc_ids array<long>, n_own array<long>"
        )
        .groupBy("key")
        .applyInArrow(sum_counts, "doc_id long, n_own long")
    )


def _collect_lists_by_key(keys: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Group by `keys`, which must be sorted, and collect each column into one list per key."""
    unique_keys, sizes = np.unique(keys, return_counts=True)
    lists = {
        name: list_array(counts_to_offsets(sizes), values)
        for name, values in columns.items()
    }
    return pa.record_batch({"key": unique_keys, **lists})


def _build_segments(docs: DataFrame, rule: JaccardRule) -> DataFrame:
    """Split each document's `shingles` into one row per non-empty `fragment`."""

    def split_by_fragment(texts: pa.Array) -> pa.Array:
        shingles, offsets = _shingle_sets(texts, rule.words)
        segment_indices = rule.fragments * segment_ids(
            np.diff(offsets)
        ) + _fragment_ids(shingles, rule.fragments)
        sizes = np.bincount(segment_indices, minlength=rule.fragments * len(texts))
        segments = list_array(counts_to_offsets(sizes), shingles.view(np.int64))
        return list_array(rule.fragments * np.arange(len(texts) + 1), segments)

    parts = make_text_udf(lambda: split_by_fragment, "array<array<long>>")(
        "text"
    ).alias("parts")
    segments = posexplode_outer("parts").alias("fragment", "shingles")
    return (
        docs.select("doc_id", parts)
        .select("doc_id", segments)
        .filter("size(shingles) > 0")
    )


def _prefix_shingles(segments: DataFrame, rule: JaccardRule) -> DataFrame:
    """Return one posting per prefix shingle: any that could be the rarest shared with a match.

    The overlap is then bounded by that shingle plus the set's more frequent ones. `reach` is the
    size of the largest set for which that overlap would still meet the threshold.
    """
    postings = segments.select("doc_id", explode("shingles").alias("shingle"))
    shared_shingles = aggregate_for_skew_join(
        postings, "shingle", count("*").alias("holders")
    ).filter("holders > 1")
    sizes = segments.groupBy("doc_id").agg(F.sum(size("shingles")).alias("size"))
    ranked = (
        postings.join(shared_shingles, "shingle")
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("holders", "shingle"))).alias("ranked"))
        .join(sizes, "doc_id")
        .withColumn("n_shared", size("ranked").cast("long"))
    )
    min_overlap = expr(f"({rule.percent} * size + 99) DIV 100")
    prefix_length = greatest(col("n_shared") - min_overlap + 1, lit(0)).cast("int")
    prefix = posexplode(F.slice("ranked.shingle", lit(1), prefix_length)).alias(
        "rank", "shingle"
    )
    max_match_size = (
        f"({100 + rule.percent} * (n_shared - rank)) DIV {rule.percent} - size"
    )
    return ranked.select("doc_id", "size", "n_shared", prefix).selectExpr(
        "shingle", "doc_id", "size", f"{max_match_size} AS reach", "doc_id AS component"
    )


def _merge_similar(
    segments: DataFrame, rule: JaccardRule, scratch: ScratchDir
) -> Iterator[DataFrame]:
    """Yield component merges until no prefix shingle produces a cross-component candidate pair.

    Each iteration picks pivots among a shingle's postings, compares them with its postings from
    other components, then drops them. The first iteration picks one pivot per shingle, and later
    ones pick progressively more.
    """
    postings = scratch.store(_prefix_shingles(segments, rule))
    for iteration in itertools.count():
        postings = scratch.store(_choose_pivots(postings, iteration))
        if postings.isEmpty():
            return
        pairs = scratch.store(
            _candidate_pairs(postings.filter("is_pivot"), postings, ["shingle"])
        )
        merged = connected_components(_links(pairs, segments, rule), scratch)
        postings = postings.filter("NOT is_pivot").drop("is_pivot")
        if not merged.isEmpty():
            postings = _relabel_components(postings, merged)
            yield merged


def _choose_pivots(holders: DataFrame, iteration: int) -> DataFrame:
    """Keep the postings that may still have a match on their shingle, and add `is_pivot`."""
    component_stats = holders.groupBy("shingle", "component").agg(
        count("*").alias("members"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    # Break ties in component size by reach-to-size ratio, which favors the most central component.
    rank = struct("members", col("most_reach") / col("least_size"), "component")
    cross_component_shingles = aggregate_for_skew_join(
        component_stats,
        "shingle",
        F.max(rank)["component"].alias("main"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.min("least_size").alias("least_size"),
        F.max("most_reach").alias("most_reach"),
    ).filter("outsiders > 0")
    return (
        holders.join(cross_component_shingles, "shingle")
        .filter("reach >= least_size AND size <= most_reach")
        .select(*holders.columns, _is_pivot(iteration).alias("is_pivot"))
    )


def _is_pivot(iteration: int) -> Column:
    is_main = col("component") == col("main")
    if iteration == 0:
        return is_main
    return ~is_main & (
        hash_uniform("doc_id", iteration) * col("outsiders")
        < float(_PIVOT_GROWTH_FACTOR**iteration)
    )


def _all_candidates(holders: DataFrame) -> DataFrame:
    """Return all candidate pairs, treating every posting as a pivot.

    Frequent shingles are joined block by block, which spreads skewed keys across tasks.
    """
    block_counts = aggregate_for_skew_join(
        holders, "shingle", ceil(count("*") / _HOLDERS_PER_BLOCK).alias("n")
    )
    tiled = holders.join(block_counts, "shingle").selectExpr(
        *holders.columns,
        "true AS is_pivot",
        "pmod(xxhash64(doc_id), n) AS row",
        "explode(sequence(0L, n - 1)) AS column",
    )
    join_keys = ["shingle", "row", "column"]
    transposed = tiled.toDF(*tiled.columns[:-2], "column", "row")
    return _candidate_pairs(
        tiled.repartition(get_parallelism(tiled.sparkSession), *join_keys),
        transposed,
        join_keys,
    )


def _candidate_pairs(
    pivots: DataFrame, others: DataFrame, keys: list[str]
) -> DataFrame:
    return (
        others.alias("other")
        .join(pivots.alias("pivot"), keys)
        .filter("pivot.component != other.component")
        .filter("pivot.size <= other.reach AND other.size <= pivot.reach")
        .filter("NOT other.is_pivot OR pivot.doc_id < other.doc_id")
        .selectExpr(
            "pivot.doc_id AS pivot_id",
            "other.doc_id AS other_id",
            "pivot.component AS left",
            "other.component AS right",
            "pivot.size + other.size AS sizes",
        )
        .distinct()
    )


def _links(pairs: DataFrame, segments: DataFrame, rule: JaccardRule) -> DataFrame:
    """Sum each pair's per-fragment overlaps and keep the pairs that meet the Jaccard threshold."""

    def get_segments(side: str) -> DataFrame:
        side_segments = semi_join_ids(
            segments, pairs.select(col(f"{side}_id").alias("doc_id"))
        )
        return side_segments.toDF(f"{side}_id", "fragment", f"{side}_shingles")

    partial_overlap = size(array_intersect("other_shingles", "pivot_shingles"))
    return (
        pairs.join(get_segments("other"), "other_id")
        .join(get_segments("pivot"), ["pivot_id", "fragment"])
        .groupBy(*pairs.columns)
        .agg(F.sum(partial_overlap).alias("overlap"))
        .filter(f"100 * overlap >= {rule.percent} * (sizes - overlap)")
    )


def _relabel_components(rows: DataFrame, merged: DataFrame) -> DataFrame:
    joined = rows.join(
        merged.withColumnRenamed("node", "component"), "component", "left"
    )
    return joined.withColumn("component", coalesce("root", "component")).drop("root")
