"""Helpers for small test corpora. All test text, including names and credentials, is synthetic."""

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.datasets import deliver
from tests.support.rows import make_arrow_table, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "\0",
    "12 ?!",
    "a b c\u0085 d\x1c e",
    "ÉTÉ été İstanbul ẞ ǅ",
    "海 海外の本 😀😀 é",
    "one\r\none\r\n\n \none",
    "w" * 70_000,
]

# Column names that operators use internally and that could collide with input columns.
CONFLICTING_COLUMNS = """
    bytes candidates component component_id count draw end high item_id key leaks low mix n_shingles
    n_tokens probability rank root row rule sampled score set shingle size start tokens topic vector
""".split()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition documents DataFrame with sequential IDs starting at zero."""
    return make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMNS if name not in docs.columns}
    )


def dataset(data_dir: Path, docs: list, benchmark: list = (), labels: list = ()) -> str:
    """Write the documents (two files), benchmark and labels as Parquet and return the directory."""
    for part in (docs[0::2], docs[1::2]):
        deliver(
            data_dir / "documents.parquet", make_arrow_table(DOCUMENTS_SCHEMA, part)
        )
    deliver(
        data_dir / "benchmark.parquet", make_arrow_table(BENCHMARK_SCHEMA, benchmark)
    )
    deliver(data_dir / "labels.parquet", make_arrow_table(LABELS_SCHEMA, labels))
    return str(data_dir)


def random_words(
    seed: object, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    """Generate `count` random words, deterministically for a given seed."""
    rng = Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def index_by_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
