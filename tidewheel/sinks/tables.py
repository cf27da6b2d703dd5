"""File-backed tables with idempotent writes, for use with `foreachBatch`.

Each write goes to a new directory, `batch_id=<n>/write_id=<random>`, and is committed once Spark
writes its `_SUCCESS` marker. Committed batches are skipped on replay and partial writes are never
read, so restarts neither lose nor duplicate rows and nothing is ever overwritten.

Compaction merges the committed batches into buckets by key hash, one directory per bucket. Key
lookups read only the matching buckets, and the next compaction rewrites only those that changed.
Each bucket is sorted by its first timestamp column so that scans for recent rows can skip old data.
"""

import json
import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tidewheel.filesystem import FileSystem
from tidewheel.operators.joins import join_null_safe, union_by_name
from tidewheel.operators.latest import latest_by_key
from tidewheel.session import cached
from tidewheel.sinks import DELETED, Sink
from tidewheel.sinks.records import RECORD_SCHEMA, decode_records, encode_records
from tidewheel.sources.files import READ_OPTIONS, WRITE_OPTIONS

Transform = Callable[[DataFrame], DataFrame]

BUCKET_BYTES_SETTING = "spark.tidewheel.bucketBytes"

_DEFAULT_BUCKET_BYTES = 16 << 20
_BATCH_COLUMN = "batch_id"
_BUCKET_COLUMN = "key_bucket"
_BUCKET_MANIFEST_FILE = "_buckets.json"
_METADATA_FILE = "_table.json"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Layout(StrEnum):
    """Storage layout of a table. The two record layouts store key/value pairs, like a topic."""

    PARQUET = "parquet"
    JSON_LINES = "json-lines"
    JSON_RECORDS = "json-records"
    RAW_KEY_RECORDS = "raw-key-records"

    @property
    def file_format(self) -> str:
        return "json" if self is Layout.JSON_LINES else "parquet"

    @property
    def holds_records(self) -> bool:
        return self in (Layout.JSON_RECORDS, Layout.RAW_KEY_RECORDS)


class Table:
    """An append-only table. `keys` is used only to build the record key in the record layouts.

    `mirrors` are secondary sinks that receive each batch after it is committed, and again on
    replay. Compaction buckets rows by the `bucket_by` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        layout: Layout = Layout.PARQUET,
        partition_by: Sequence[str] = (),
        mirrors: Sequence[Sink] = (),
        bucket_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.layout = Layout(layout)
        self.partition_by = list(partition_by)
        self.mirrors = mirrors
        self.bucket_by = list(bucket_by)
        self._files = FileSystem(spark, path)

    @cached_property
    def schema(self) -> StructType:
        """The table schema, fixed by the first batch."""
        return StructType.fromDDL(_read_metadata(self._files, self.path)["schema"])

    def exists(self) -> bool:
        """Return whether the table metadata exists, even if no batch is committed yet."""
        return self._files.exists(f"{self.path}/{_METADATA_FILE}")

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(self._committed())

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return bool(self._committed(batch_id))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed, then send it to the mirrors."""
        if not self.has_batch(batch_id):
            self._describe(rows.drop(DELETED).schema)
            self._store(
                rows, f"{self.path}/{_BATCH_COLUMN}={batch_id}", self.partition_by
            )
        self.send_to_mirrors(batch_id)

    def send_to_mirrors(self, batch_id: int) -> None:
        """Write a committed batch to each mirror sink."""
        for mirror in self.mirrors:
            mirror.write(self.batch(batch_id), batch_id)

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single committed batch."""
        return self._scan([self._committed(batch_id)[batch_id]]).drop(_BATCH_COLUMN)

    def nothing(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self._scan([]).drop(_BATCH_COLUMN)

    def read(
        self, through: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its snapshot as of batch `through` (inclusive).

        `near` enables bucket pruning: buckets that none of its rows hash to may be skipped.
        """
        return union_by_name(*map(self._scan, self._live(through, near))).drop(
            _BATCH_COLUMN
        )

    def compact(self, batch_id: int, transform: Transform | None = None) -> None:
        """Compact all batches up to and including `batch_id` into one set of buckets.

        If `transform` is given, it is applied to all rows. Otherwise unchanged buckets are reused
        until the table needs at least twice as many buckets, which triggers a full rewrite.
        """
        base_id, buckets = self._base(batch_id)
        if base_id == batch_id:
            return
        delta_dirs = self._batches_between(base_id, batch_id)
        target_buckets = self._buckets_for([*buckets, *delta_dirs])
        changes = self._scan(delta_dirs)
        if transform or target_buckets >= 2 * len(buckets):
            changes, buckets = None, [None] * target_buckets

        rows = self._compactable(batch_id, changes)
        rows = transform(rows) if transform else rows
        compaction_dir = self._compaction(batch_id)
        write_dir = self._store(
            rows, compaction_dir, [_BUCKET_COLUMN], self._bucket(len(buckets))
        )
        for bucket_id in self._buckets_of(changes, len(buckets)):
            bucket = f"{write_dir}/{_BUCKET_COLUMN}={bucket_id}"
            buckets[bucket_id] = bucket if self._files.exists(bucket) else None
        manifest = [bucket and bucket.removeprefix(self.path) for bucket in buckets]
        self._files.create_text(
            f"{compaction_dir}/{_BUCKET_MANIFEST_FILE}", json.dumps(manifest)
        )

    def has_outgrown_buckets(self, batch_id: int) -> bool:
        """Return whether most of a large table is uncompacted, so lookups must scan it in full.

        Always false for the first batch, since a job that runs once does not benefit from buckets.
        """
        if batch_id == 0:
            return False
        base_id, buckets = self._base(batch_id)
        return self._buckets_for(self._batches_between(base_id, batch_id)) > max(
            len(buckets), 1
        )

    def superseded(
        self, through: int | None = None, with_batches: bool = True
    ) -> list[str]:
        """List directories not needed by reads as of batch `through` (default: latest) or later."""
        base_id, buckets = self._base(through)
        referenced_ids = {_parse_batch_id(bucket) for bucket in buckets if bucket}
        stale_dirs = []
        for old_id in (n for n in self._compactions() if n < base_id):
            if old_id in referenced_ids:
                old_buckets = (
                    b
                    for b in self._base(old_id)[1]
                    if b and _parse_batch_id(b) == old_id
                )
                stale_dirs += filter(
                    self._files.exists, sorted(set(old_buckets).difference(buckets))
                )
            else:
                stale_dirs.append(self._compaction(old_id))
        stale_ids = [n for n in self.batch_ids() if n < base_id] if with_batches else []
        return stale_dirs + [
            f"{self.path}/{_BATCH_COLUMN}={batch_id}" for batch_id in stale_ids
        ]

    def release(self, through: int, with_batches: bool = True) -> None:
        """Delete `superseded` directories, but only those written by this instance."""
        for stale_dir in self.superseded(through, with_batches):
            self._files.remove_own_folder(stale_dir)

    def _compaction(self, batch_id: int | str) -> str:
        return f"{self.path}/_compacted/{_BATCH_COLUMN}={batch_id}"

    def _compactions(self) -> list[int]:
        return sorted(
            map(
                _parse_batch_id,
                self._files.glob(f"{self._compaction('*')}/{_BUCKET_MANIFEST_FILE}"),
            )
        )

    def _base(self, through: int | None) -> tuple[int, list[str | None]]:
        """Return the latest compaction's batch ID (or -1) and bucket paths (None where empty)."""
        base_id = max(
            (n for n in self._compactions() if through is None or n <= through),
            default=-1,
        )
        if base_id < 0:
            return base_id, []
        manifest = json.loads(
            self._files.read_text(
                f"{self._compaction(base_id)}/{_BUCKET_MANIFEST_FILE}"
            )
        )
        return base_id, [bucket and self.path + bucket for bucket in manifest]

    def _buckets_for(self, dirs: list[str | None]) -> int:
        total_bytes = sum(
            self._files.size(path) for path in dirs if path and self.bucket_by
        )
        bucket_bytes = int(
            self.spark.conf.get(BUCKET_BYTES_SETTING, str(_DEFAULT_BUCKET_BYTES))
        )
        return max(math.ceil(total_bytes / bucket_bytes), 1)

    def _bucket(self, num_buckets: int) -> Column:
        hash_cols = [
            col(name).cast(self.schema[name].dataType) for name in self.bucket_by
        ]
        return pmod(xxhash64(lit(0), *hash_cols), lit(num_buckets)).alias(
            _BUCKET_COLUMN
        )

    def _buckets_of(self, rows: DataFrame | None, num_buckets: int) -> Sequence[int]:
        if (
            rows is None
            or num_buckets <= 1
            or not set(self.bucket_by) <= set(rows.columns)
        ):
            return range(num_buckets)
        return [
            bucket_id
            for (bucket_id,) in rows.select(self._bucket(num_buckets))
            .distinct()
            .collect()
        ]

    def _compactable(self, through: int, near: DataFrame | None) -> DataFrame:
        return self.read(through, near)

    def _stored_schema(self) -> StructType:
        return self.schema

    def _describe(self, schema: StructType) -> None:
        schema_ddl = schema.toNullable().toDDL()
        if not self.exists():
            metadata = {
                "keyed": isinstance(self, KeyedTable),
                "keys": self.keys,
                "layout": self.layout,
                "partition_by": self.partition_by,
                "bucket_by": self.bucket_by,
                "schema": schema_ddl,
            }
            self._files.create_text(
                f"{self.path}/{_METADATA_FILE}", json.dumps(metadata)
            )
        elif {c.simpleString() for c in schema} != {
            c.simpleString() for c in self.schema
        }:
            raise ValueError(
                f"{self.path} holds ({self.schema.toDDL()}), not ({schema_ddl})"
            )

    def _store(
        self,
        rows: DataFrame,
        parent_dir: str,
        partition_by: list[str],
        *bucket_cols: Column,
    ) -> str:
        if self.layout.holds_records:
            rows = encode_records(
                rows, self.keys, self.layout is Layout.RAW_KEY_RECORDS, *bucket_cols
            )
        else:
            rows = rows.select("*", *bucket_cols)
        if bucket_cols:
            time_cols = [name for name, dtype in rows.dtypes if dtype == "timestamp"]
            rows = rows.hint("rebalance", _BUCKET_COLUMN).sortWithinPartitions(
                _BUCKET_COLUMN, *time_cols[:1]
            )
        self._files.create_folder(parent_dir)
        write_dir = f"{parent_dir}/write_id=w{uuid.uuid4().hex}"
        rows.write.save(
            write_dir,
            self.layout.file_format,
            partitionBy=partition_by or None,
            **WRITE_OPTIONS.get(self.layout.file_format, {}),
            **_SUCCESS_MARKER_OPTIONS,
        )
        return write_dir

    def _committed(self, batch_id: int | str = "*") -> dict[int, str]:
        markers = self._files.glob(f"{self.path}/{_BATCH_COLUMN}={batch_id}/*/_SUCCESS")
        return {
            _parse_batch_id(path): "/".join([self.path, *path.split("/")[-3:-1]])
            for path in markers
        }

    def _batches_between(self, base_id: int, through: int | None) -> list[str]:
        # Glob explicit batch IDs so that a long-running job does not list its entire history.
        id_glob = (
            "*"
            if through is None
            else f"{{{','.join(map(str, range(base_id, through + 1)))}}}"
        )
        batch_dirs = self._committed(id_glob)
        return [
            batch_dirs[batch_id]
            for batch_id in sorted(batch_dirs)
            if batch_id > base_id
        ]

    def _live(
        self, through: int | None, near: DataFrame | None
    ) -> tuple[list[str], list[str]]:
        """Return the base (latest compaction, or else first batch) and delta paths to read."""
        base_id, buckets = self._base(through)
        delta_dirs = self._batches_between(base_id, through)
        if base_id < 0:
            return delta_dirs[:1], delta_dirs[1:]
        matching_buckets = (
            buckets[bucket_id] for bucket_id in self._buckets_of(near, len(buckets))
        )
        return [bucket for bucket in matching_buckets if bucket], delta_dirs

    def _scan(self, dirs: list[str]) -> DataFrame:
        schema = self._stored_schema()
        if not dirs:
            null_cols = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            return (
                self.spark.range(0)
                .select(*null_cols, lit(-1).alias(_BATCH_COLUMN))
                .limit(0)
            )
        file_schema = RECORD_SCHEMA if self.layout.holds_records else schema.toDDL()
        rows = self.spark.read.load(
            dirs,
            self.layout.file_format,
            f"{file_schema}, {_BATCH_COLUMN} bigint",
            basePath=dirs[0].rpartition(f"/{_BATCH_COLUMN}=")[0],
            **READ_OPTIONS.get(self.layout.file_format, {}),
        )
        if self.layout.holds_records:
            raw_key = self.layout is Layout.RAW_KEY_RECORDS
            rows = decode_records(rows, self.schema, self.keys, raw_key)
        return rows.select(*schema.names, _BATCH_COLUMN)


class KeyedTable(Table):
    """A changelog table. Each batch has at most one row per key, and the latest batch wins.

    Rows with `_deleted` set to true are tombstones. Null is a valid key value.
    With `compact_every`, the table is compacted at least once in that many batches, bucketed by
    `bucket_by` (default: all keys), and superseded compactions are deleted. One previous version
    is retained for in-flight readers. Batches are also retained, since consumers may read them
    incrementally, unless `is_private` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        layout: Layout = Layout.PARQUET,
        mirrors: Sequence[Sink] = (),
        compact_every: int | None = None,
        bucket_by: Sequence[str] = (),
        is_private: bool = False,
    ) -> None:
        super().__init__(
            spark, path, keys, layout, mirrors=mirrors, bucket_by=bucket_by or keys
        )
        self._compact_every = compact_every
        self._is_private = is_private

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch of changes unless it is already committed, then compact if due."""
        super().write(rows, batch_id)
        if not self._compact_every:
            return
        if (batch_id + 1) % self._compact_every == 0 or self.has_outgrown_buckets(
            batch_id
        ):
            self.compact(batch_id)
            self.release(batch_id - 1, with_batches=self._is_private)

    def read(
        self,
        through: int | None = None,
        near: DataFrame | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally semi-joined with `among` on its (key) columns."""
        return self.latest(through, near, among).filter(~col(DELETED)).drop(DELETED)

    def latest(
        self,
        through: int | None = None,
        near: DataFrame | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Like `read`, but include tombstones and the `_deleted` column."""

        def scan_matching(dirs: list[str]) -> DataFrame:
            rows = self._scan(dirs)
            return (
                rows
                if among is None
                else join_null_safe(rows, among, among.columns, "semi")
            )

        base_dirs, delta_dirs = self._live(through, near if among is None else among)
        if not delta_dirs:
            return scan_matching(base_dirs).drop(_BATCH_COLUMN)
        # The base is usually much larger than the deltas, so use an anti join to avoid shuffling it.
        delta_df = scan_matching(delta_dirs)
        unchanged_df = join_null_safe(
            scan_matching(base_dirs),
            delta_df.select(*self.keys),
            self.keys,
            "left_anti",
        )
        return unchanged_df.unionByName(
            latest_by_key(delta_df, self.keys, [_BATCH_COLUMN])
        ).drop(_BATCH_COLUMN)

    def merge(self, rows: DataFrame, batch_id: int, combine: Transform) -> None:
        """Merge a batch with the existing rows for its keys and upsert the rows that changed.

        `combine` must reduce its input to one row per key and accept its own output. It receives
        tombstones only if `rows` has a `_deleted` column.
        """
        if batch_id == 0:
            self.write(combine(rows), batch_id)
            return
        with cached(combine(rows)) as updates_df:
            lookup = self.latest if DELETED in rows.columns else self.read
            existing_df = lookup(
                batch_id - 1, among=updates_df.select(*self.keys)
            ).select(*updates_df.columns)
            with cached(existing_df):
                self.write(
                    combine(existing_df.unionByName(updates_df)).subtract(existing_df),
                    batch_id,
                )

    def _compactable(self, through: int, near: DataFrame | None) -> DataFrame:
        return self.latest(through, near)

    def _stored_schema(self) -> StructType:
        return StructType(list(self.schema)).add(DELETED, "boolean")

    def _store(
        self,
        rows: DataFrame,
        parent_dir: str,
        partition_by: list[str],
        *bucket_cols: Column,
    ) -> str:
        if DELETED not in rows.columns:
            rows = rows.withColumn(DELETED, lit(False))
        return super()._store(rows, parent_dir, partition_by, *bucket_cols)


@dataclass(frozen=True)
class RoutingSink:
    """A sink that routes each row to the table named in its `branch` column."""

    tables: Mapping[str, Table]

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write each branch's rows to the corresponding table."""
        for branch, table in self.tables.items():
            table.write(rows.filter(col("branch") == branch), batch_id)

    def read(self) -> DataFrame:
        """Return the union of all branch tables."""
        return union_by_name(*(table.read() for table in self.tables.values()))


def open_table(spark: SparkSession, path: str) -> Table:
    """Open the existing table at `path`, using its metadata to determine its type and layout."""
    metadata = _read_metadata(FileSystem(spark, path), path)
    keys, layout, bucket_by = (
        metadata[name] for name in ("keys", "layout", "bucket_by")
    )
    if metadata["keyed"]:
        return KeyedTable(spark, path, keys, layout, bucket_by=bucket_by)
    return Table(
        spark, path, keys, layout, metadata["partition_by"], bucket_by=bucket_by
    )


def open_tables(spark: SparkSession, parent_dir: str) -> list[Table]:
    """Open all tables directly under `parent_dir`."""
    metadata_paths = FileSystem(spark, parent_dir).glob(
        f"{parent_dir}/*/{_METADATA_FILE}"
    )
    return [open_table(spark, path.rpartition("/")[0]) for path in metadata_paths]


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write a batch result to a new Parquet table and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _parse_batch_id(path: str) -> int:
    return int(path.rpartition(f"/{_BATCH_COLUMN}=")[2].partition("/")[0])


def _read_metadata(fs: FileSystem, path: str) -> dict:
    if not fs.exists(f"{path}/{_METADATA_FILE}"):
        raise FileNotFoundError(f"no batch has been written to {path} yet")
    return json.loads(fs.read_text(f"{path}/{_METADATA_FILE}"))
