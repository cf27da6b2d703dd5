"""Compare token counts and token records with the tokenizers library run on whole texts."""

import json
import os
import struct
import zlib
from io import BytesIO
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    dataset,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support.rows import (
    assert_same_rows,
    make_df,
    read_rows,
    records,
    collect_tuples,
)
from tidewheel.llm import vocabulary
from tidewheel.llm.queries import document_token_counts, token_records
from tidewheel.llm.records import (
    CorruptRecordError,
    fetch_records,
    read_frame,
    read_index,
    read_shuffled,
    read_token_records,
    write_token_records,
)
from tidewheel.llm.records import encode_frame as framed
from tidewheel.llm.token_counts import count_merges, token_count

TEXT_FRAGMENTS = [
    *" \n\t\r \u0085    　\x1c.,'!é海😀à7Z",
    *(
        "  ",
        " the",
        "ing",
        "'s",
        "'ll",
        "...",
        "<|endoftext|>",
        "<|endof",
        "\U0001e4d0",
    ),
]


@pytest.fixture(scope="module")
def texts():
    rng = Random(1)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))) for _ in range(1500)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "x" + " a" * 511,
        "x" + " a" * 512,
        " ".join(random_words(1, 40_000)),
    ] * 2


@pytest.fixture(scope="module")
def odd_dir(spark, texts, tmp_path_factory):
    doc_ids = Random(2).sample(range(-9999, 9999), len(texts))
    return dataset(tmp_path_factory.mktemp("tokens"), list(zip(doc_ids, texts)))


@pytest.fixture(params=["medium_dir", "odd_dir"])
def encoded(request):
    """Return a dataset path and its (doc_id, text, reference token IDs) sorted by doc_id."""
    data_dir = request.getfixturevalue(request.param)
    tokenizer = Tokenizer.from_str(vocabulary.read_tokenizer())
    docs = sorted(
        (row["doc_id"], row["text"] or "") for row in read_rows(data_dir, "documents")
    )
    encodings = (tokenizer.encode(text, add_special_tokens=False) for _, text in docs)
    return data_dir, [(*doc, encoding.ids) for doc, encoding in zip(docs, encodings)]


@pytest.fixture
def written(spark, tmp_path):
    path = str(tmp_path / "two words")
    docs_df = documents(spark, (" ".join(random_words(seed, 20)) for seed in range(40)))
    write_token_records(docs_df, path, end_id=2, shard_bytes=1000)
    return path


def test_token_counts_match_reference_tokenizer(spark, encoded):
    data_dir, docs = encoded
    expected = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 512)
        for doc_id, text, ids in docs
    ]
    assert_same_rows(document_token_counts(spark, data_dir), expected)


def test_token_records_match_reference_tokenizer(spark, encoded):
    data_dir, docs = encoded
    starts = accumulate((len(ids) + 1 for _, _, ids in docs), initial=0)
    expected = [
        (
            doc_id,
            start,
            len(ids) + 1,
            zlib.crc32(struct.pack(f"<{len(ids) + 1}I", *ids, 2)),
        )
        for (doc_id, _, ids), start in zip(docs, starts)
    ]
    assert_same_rows(token_records(spark, data_dir), expected)


def test_bpe_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges("", {}) == 0


def test_word_cache_returns_correct_results_when_full(monkeypatch):
    monkeypatch.setattr(vocabulary, "_MEMO_BYTES", 16)
    cache = vocabulary.WordCache(lambda words: pa.array(map(len, words), pa.int32()))
    for batch in (
        ["a", "bb", "a"],
        ["cccccccccccccccc", "bb"],
        ["cccccccccccccccc", "ddd", "a"],
    ):
        assert cache(pa.array(batch)).to_pylist() == list(map(len, batch))


def test_non_byte_level_tokenizer_supports_writing_but_not_counting(spark, tmp_path):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = str(tmp_path / "records")
    text = "Hello, wide World"
    write_token_records(documents(spark, [text]), path, 70_000, tokenizer_path)
    ((ids,),) = collect_tuples(read_token_records(spark, path), "token_ids")
    expected = (
        Tokenizer.from_file(tokenizer_path).encode(text, add_special_tokens=False).ids
    )
    assert np.frombuffer(ids, "<u4").tolist() == [*expected, 70_000]
    with pytest.raises(ValueError, match="byte-level"):
        token_count("text", tokenizer_path)


def test_special_token_containing_space_disables_word_splitting():
    tokenizer_config = json.loads(vocabulary.read_tokenizer())
    tokenizer_config["added_tokens"][0]["content"] = "<end of text>"
    assert not vocabulary.is_plain_byte_level(json.dumps(tokenizer_config))


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, tmp_path):
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [(4, "a"), (4, "a"), (None, "a"), (1,)])
    )
    write_token_records(docs_df, str(tmp_path / "records"), end_id=2)
    records_df = read_token_records(spark, str(tmp_path / "records"))
    assert collect_tuples(records_df, "doc_id", "start", "n_tokens") == [
        (1, 0, 1),
        (4, 1, 2),
    ]
    counts_df = docs_df.select("n_tokens", token_count("text").alias("counted"))
    assert collect_tuples(counts_df) == [("own", 0), *[("own", 1)] * 3]


def test_frame_has_fixed_layout_and_detects_corruption():
    frame = framed(b"abc")
    assert frame[:8] == b"\3\0\0\0\0\0\0\0" and frame[12:] == b"abc" + bytes.fromhex(
        "20550726"
    )
    assert read_frame(BytesIO(frame)) == b"abc"
    for offset in range(len(frame)):
        flipped = frame[:offset] + bytes([frame[offset] ^ 1]) + frame[offset + 1 :]
        for corrupted in (flipped, frame[:offset]):
            with pytest.raises(CorruptRecordError):
                read_frame(BytesIO(corrupted))


def test_index_supports_shuffled_reads_and_point_lookups(spark, written):
    sorted_records = sorted(
        records(read_token_records(spark, written)), key=lambda row: row["doc_id"]
    )
    shuffled, same_seed, other_seed = (
        records(read_shuffled(spark, written, seed)) for seed in (1, 1, 2)
    )
    assert len(list(Path(written).glob("shards/*.rec"))) > 3
    assert shuffled == same_seed != other_seed and shuffled != sorted_records
    assert sorted(shuffled, key=lambda row: row["start"]) == sorted_records
    fetched_df = fetch_records(
        read_index(spark, written).filter("doc_id = 17"), written
    )
    assert records(fetched_df) == [sorted_records[17]]


def test_ignores_orphaned_shards_and_rejects_corrupt_shards(spark, written):
    shard = next(Path(written).glob("shards/*.rec"))
    shard.with_name("abandoned.rec").write_bytes(shard.read_bytes()[:50])
    assert len(records(read_token_records(spark, written))) == 40
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="checksum"):
        read_token_records(spark, written).collect()
