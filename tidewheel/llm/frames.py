"""DataFrame utilities shared by the corpus operators."""

import uuid
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    max_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from tidewheel.filesystem import FileSystem
from tidewheel.functions.columns import ColumnLike
from tidewheel.session import new_scratch_path

MAX_BROADCAST_IDS_KEY = "spark.tidewheel.maxBroadcastIds"

_DEFAULT_MAX_BROADCAST_IDS = 2_000_000


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to Parquet and read it back. Defaults to a new path in shared scratch storage."""
    path = path or new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchDir:
    """Temporary directory for intermediate tables. It survives executor loss and is deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._root = new_scratch_path(spark)
        self._files = FileSystem(spark, self._root)

    def __enter__(self) -> Self:
        self._files.create_folder(self._root)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.remove_own_folder(self._root)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df`. The result is valid only inside the `with` block."""
        return materialize(df, f"{self._root}/{uuid.uuid4().hex}")


def join_by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join `docs` on `doc_id` to `ids`, which should be narrow and cheap to count.

    `ids` is broadcast if it is within the configured row limit, to avoid shuffling document text.
    """
    broadcast_limit = int(
        docs.sparkSession.conf.get(
            MAX_BROADCAST_IDS_KEY, str(_DEFAULT_MAX_BROADCAST_IDS)
        )
    )
    right = ids.withColumnRenamed("doc_id", join_key := f"id_{uuid.uuid4().hex}")
    right = broadcast(right) if right.count() <= broadcast_limit else right
    return docs.join(right, col("doc_id") == col(join_key), how).drop(join_key)


def semi_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids`."""
    return join_by_id(docs, ids.select("doc_id"), "left_semi")


def anti_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `ids`."""
    return join_by_id(docs, ids.select("doc_id"), "left_anti")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null IDs and deduplicate by `doc_id`, keeping the lexicographically greatest text.

    The uniqueness check reads only the ID column.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = docs.select("doc_id").groupBy("doc_id").count().filter("count > 1")
    if duplicate_ids.count() == 0:
        return docs
    duplicate_ids = materialize(duplicate_ids)
    max_row = max_by(struct("*"), struct("text", to_json(struct("*"))))
    deduplicated = (
        semi_join_ids(docs, duplicate_ids)
        .groupBy("doc_id")
        .agg(max_row.alias("row"))
        .select("row.*")
    )
    return anti_join_ids(docs, duplicate_ids).union(deduplicated)


def aggregate_for_skew_join(df: DataFrame, key: str, *aggs: Column) -> DataFrame:
    """Run `groupBy(key).agg(...)` for a result that will be joined back on a possibly skewed key.

    Spark cannot split a skewed join that reuses an aggregate's output partitioning. Returning the
    key as one of the aggregates hides that partitioning from the planner.
    """
    return (
        df.groupBy(col(key).alias("_key"))
        .agg(F.max(key).alias(key), *aggs)
        .drop("_key")
    )


def hash_uniform(key: ColumnLike, seed: int) -> Column:
    """Hash `key` to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the `limit` rows with the smallest hash of `key`, sorted by that hash.

    Rows are prefiltered to about twice the limit. Otherwise every partition would send `limit`
    rows to a single node.
    """
    key_hash = hash_uniform(key, 0)
    return (
        df.filter(key_hash * df.count() < 2 * limit + 100)
        .orderBy(key_hash)
        .limit(limit)
    )


def assign_fold(key: str, n_folds: int) -> Column:
    """Assign folds by CRC-32 of the key string modulo `n_folds`, so other tools can reproduce them."""
    return crc32(col(key).cast("string").cast("binary")) % n_folds
