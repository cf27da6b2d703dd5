"""Store token ids as length-delimited binary records, with an offset index for random access.

A dataset is a directory of shards in ascending `doc_id` order. All integers are little-endian.

- `shards/NAME.rec` holds one frame per document: the payload length (8 bytes), a masked CRC-32
  of that length (4), the payload, and a masked CRC-32 of the payload (4). A payload contains the
  `doc_id` (8), the token id width (1), and the token ids, two bytes each if the vocabulary fits.
- `shards/NAME.idx` holds the `doc_id`, byte offset and token count of each frame (8 bytes each).
- `manifest` is a Parquet table listing the shards and the starting token offset of each.

Each task attempt writes to unique file names, and only shards listed in the manifest are part of
the dataset. Retried or speculative tasks therefore cannot duplicate or overwrite data.
"""

import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tidewheel.llm.arrays import counts_to_offsets
from tidewheel.llm.frames import ScratchDir, deduplicate_by_id, hash_uniform
from tidewheel.llm.texts import limit_arrow_batch_size, slices
from tidewheel.llm.vocabulary import (
    WORD_SLICE_BYTES,
    WordCache,
    is_plain_byte_level,
    cache_per_worker,
    read_tokenizer,
    split_words,
)
from tidewheel.operators.ordered import KeyedOrdering, running_sum
from tidewheel.session import get_parallelism

Record = tuple[int, np.ndarray]

_PAYLOAD_HEADER_FORMAT = "<qB"
_MASK_DELTA = 0xA282EAD8
_SEQUENCE_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"
_ENCODE_BATCH_SIZE = 1024
_BATCH_BYTES = 4 << 20


class CorruptRecordError(OSError):
    """Raised when a frame is truncated, fails a checksum or does not match its index."""


def write_token_records(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_bytes: int = 256 << 20,
) -> None:
    """Tokenize each text in full, append `end_id`, and write a dataset to the new directory `path`.

    Null or empty text produces a record containing only `end_id`. Records are never split,
    regardless of length. Rows with a null `doc_id` are dropped, the rest are deduplicated by
    `doc_id`, and other columns are ignored. An empty input produces a dataset with no shards.
    `path` must be accessible to all executors, on a file system that PyArrow can write to.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    get_encoder = cache_per_worker(
        spark, partial(_Encoder, read_tokenizer(tokenizer_path), end_id)
    )
    shard_dir = _shard_dir_uri(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(
            _encode(batch, get_encoder()) for batch in batches
        )
        for first_record in records:
            shard = _write_shard(shard_dir, chain([first_record], records), shard_bytes)
            yield pa.RecordBatch.from_pylist([shard])

    docs = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
    sorted_df = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shard_schema = "shard string, first_doc_id long, n_records long, n_tokens long"
    with ScratchDir(spark) as scratch:
        shards_df = scratch.store(sorted_df.mapInArrow(write_partition, shard_schema))
        ordering = KeyedOrdering.fit(shards_df, [], ["first_doc_id"])
        offsets_df = ordering.scan(shards_df, end=running_sum("n_tokens"))
        manifest_df = offsets_df.selectExpr(
            *shards_df.columns, "end - n_tokens AS start"
        )
        manifest_df.write.parquet(f"{path}/manifest")


def read_token_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all records sequentially, validating them against their checksums and the index.

    The columns are `doc_id`, `start` (the total token count of all preceding documents),
    `n_tokens`, and `token_ids` as unsigned 32-bit integers, which can be decoded with
    `numpy.frombuffer(value, "<u4")`.
    """
    shard_dir = _shard_dir_uri(spark, path)

    def read_shards(shards: Iterable[dict]) -> Iterator[tuple[int, int, np.ndarray]]:
        fs, root = _resolve_filesystem(shard_dir)
        for shard in shards:
            index = _read_shard_index(shard_dir, shard).to_pylist()
            with fs.open_input_stream(
                f"{root}/{shard['shard']}.rec", None, 1 << 20
            ) as stream:
                yield from (_read_entry(stream, entry) for entry in index)

    return _read_manifest(spark, path).mapInArrow(
        lambda batches: _sequence_batches(read_shards(_rows(batches))), _SEQUENCE_SCHEMA
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's `doc_id`, `shard`, `offset`, `start` and `n_tokens` from the index only."""
    shard_dir = _shard_dir_uri(spark, path)
    return _read_manifest(spark, path).mapInArrow(
        lambda batches: (
            _read_shard_index(shard_dir, shard) for shard in _rows(batches)
        ),
        "doc_id long, shard string, offset long, start long, n_tokens long",
    )


def fetch_records(index_df: DataFrame, path: str) -> DataFrame:
    """Fetch the records for rows from `read_index`, in row order, with one seek per record."""
    shard_dir = _shard_dir_uri(index_df.sparkSession, path)

    def read_entries(entries: Iterable[dict]) -> Iterator[tuple[int, int, np.ndarray]]:
        fs, root = _resolve_filesystem(shard_dir)
        for shard, shard_entries in groupby(entries, lambda entry: entry["shard"]):
            with fs.open_input_file(f"{root}/{shard}.rec") as file:
                for entry in shard_entries:
                    file.seek(entry["offset"])
                    yield _read_entry(file, entry)

    return index_df.mapInArrow(
        lambda batches: _sequence_batches(read_entries(_rows(batches))),
        _SEQUENCE_SCHEMA,
    )


def read_shuffled(spark: SparkSession, path: str, seed: int) -> DataFrame:
    """Read each record once, in a random order determined by `seed`. Only the index is shuffled."""
    return fetch_records(
        read_index(spark, path).orderBy(hash_uniform("doc_id", seed), "doc_id"), path
    )


def encode_frame(payload: bytes) -> bytes:
    """Frame a payload with a length prefix and checksums of both the length and the payload."""
    length = len(payload).to_bytes(8, "little")
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def read_frame(stream: BinaryIO) -> bytes:
    """Read the next frame's payload, verifying the length's checksum before using the length."""
    return _read_checked(stream, int.from_bytes(_read_checked(stream, 8), "little"))


def _masked_checksum(data: bytes) -> bytes:
    """Return the CRC-32 of `data`, masked by rotating it and adding an offset.

    Masking is needed because the CRC of data that ends in its own unmasked CRC is a constant.
    """
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF).to_bytes(4, "little")


def _read_checked(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) != size or stream.read(4) != _masked_checksum(data):
        raise CorruptRecordError("a record is cut off or fails its checksum")
    return data


class _Encoder:
    """Encode full texts with `tokenizers`, caching results per word for byte-level tokenizers."""

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        use_word_cache = is_plain_byte_level(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        max_id = max(end_id, *tokenizer.get_vocab().values())
        id_lists = pa.list_(pa.uint16() if max_id < 1 << 16 else pa.uint32())
        self._end_id = end_id
        self._encode = partial(_encode_with_tokenizer, tokenizer, id_lists)
        self._memo = WordCache(self._encode) if use_word_cache else None

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        if self._memo:
            words, bounds = split_words(texts)
            encoded = self._memo(words)
        else:
            encoded = self._encode(texts.to_pylist())
            bounds = np.arange(len(texts) + 1)
        ends = encoded.offsets.to_numpy()[bounds[1:]]
        ids = np.insert(encoded.values.to_numpy(), ends, self._end_id)
        return np.split(ids, ends[:-1] + np.arange(1, len(ends)))


def _encode_with_tokenizer(
    tokenizer: Tokenizer, id_lists: pa.DataType, texts: list[str]
) -> pa.Array:
    chunks = [pa.array([], id_lists)]
    for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
        batch = texts[start : start + _ENCODE_BATCH_SIZE]
        encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        chunks.append(pa.array([encoding.ids for encoding in encodings], id_lists))
    return pa.concat_arrays(chunks)


def _encode(batch: pa.RecordBatch, encoder: _Encoder) -> Iterator[Record]:
    sequences = chain.from_iterable(
        map(encoder, slices(batch["text"], WORD_SLICE_BYTES))
    )
    return zip(batch["doc_id"].to_pylist(), sequences)


def _write_shard(shard_dir: str, records: Iterator[Record], shard_bytes: int) -> dict:
    """Write records until the shard is full or the input is exhausted, and return its metadata."""
    fs, root = _resolve_filesystem(shard_dir)
    fs.create_dir(root)
    name, index, size = uuid.uuid4().hex, [], 0
    with fs.open_output_stream(f"{root}/{name}.rec", None, 1 << 20) as stream:
        for doc_id, ids in records:
            index.append((doc_id, size, len(ids)))
            id_bytes = ids.astype(ids.dtype.newbyteorder("<"), copy=False).tobytes()
            size += stream.write(
                encode_frame(
                    struct.pack(_PAYLOAD_HEADER_FORMAT, doc_id, ids.itemsize) + id_bytes
                )
            )
            if size >= shard_bytes:
                break
    with fs.open_output_stream(f"{root}/{name}.idx", None) as stream:
        stream.write(np.array(index, "<i8").tobytes())
    total = sum(n_tokens for _, _, n_tokens in index)
    return {
        "shard": name,
        "first_doc_id": index[0][0],
        "n_records": len(index),
        "n_tokens": total,
    }


def _read_shard_index(shard_dir: str, shard: dict) -> pa.RecordBatch:
    fs, root = _resolve_filesystem(shard_dir)
    with fs.open_input_stream(f"{root}/{shard['shard']}.idx", None) as stream:
        index_bytes = stream.read()
    if len(index_bytes) != 3 * 8 * shard["n_records"]:
        raise CorruptRecordError(
            f"the index of shard {shard['shard']} has the wrong size"
        )
    doc_ids, offsets, n_tokens = np.frombuffer(index_bytes, "<i8").reshape(-1, 3).T
    columns = {
        "doc_id": doc_ids,
        "shard": pa.repeat(shard["shard"], len(doc_ids)),
        "offset": offsets,
        "start": shard["start"] + counts_to_offsets(n_tokens)[:-1],
        "n_tokens": n_tokens,
    }
    return pa.record_batch(columns)


def _read_entry(stream: BinaryIO, entry: dict) -> tuple[int, int, np.ndarray]:
    payload = read_frame(stream)
    doc_id, width = struct.unpack_from(_PAYLOAD_HEADER_FORMAT, payload)
    ids = np.frombuffer(
        payload, f"<u{width}", offset=struct.calcsize(_PAYLOAD_HEADER_FORMAT)
    )
    if (doc_id, len(ids)) != (entry["doc_id"], entry["n_tokens"]):
        raise CorruptRecordError(f"shard {entry['shard']} and its index disagree")
    return doc_id, entry["start"], ids


def _sequence_batches(
    records: Iterable[tuple[int, int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for doc_id, start, ids in records:
        packed = ids.astype("<u4").tobytes()
        rows.append(
            {
                "doc_id": doc_id,
                "start": start,
                "n_tokens": len(ids),
                "token_ids": packed,
            }
        )
        size += max(len(packed), 1024)
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/manifest").repartition(get_parallelism(spark))


def _shard_dir_uri(spark: SparkSession, path: str) -> str:
    """Return the shard directory's full URI, so tasks resolve scheme-less paths as Spark does."""
    shard_dir = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(f"{path}/shards")
    qualified = shard_dir.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(
        shard_dir
    )
    return qualified.toUri().toASCIIString().replace("s3a://", "s3://", 1)


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(uri)
