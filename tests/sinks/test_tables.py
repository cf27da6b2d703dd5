from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support.rows import assert_same_rows, at, make_df, collect_tuples
from tidewheel.sinks.tables import (
    BUCKET_BYTES_SETTING,
    KeyedTable,
    Layout,
    Table,
    open_table,
)

CHANGE_SCHEMA = "key string, n int, _deleted boolean"


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


@pytest.mark.parametrize("layout", Layout)
def test_every_layout_preserves_values_and_applies_upserts_and_deletes(
    spark, path, layout
):
    schema = (
        "key string, time timestamp, amount decimal(38,2), x double, _deleted boolean"
    )
    edge_case_row = ('"a",\n海', at(0.000001), Decimal("9" * 36 + ".99"), 0.1 + 0.2)
    initial_rows = [
        (*edge_case_row, False),
        ("", None, None, None, False),
        ("gone", at(1), None, 1.0, False),
    ]
    table = KeyedTable(spark, path, ["key"], layout)
    table.write(
        make_df(spark, schema, [*initial_rows, (None, None, None, 1.0, False)]), 0
    )
    table.write(
        make_df(
            spark, schema, [("gone", *[None] * 3, True), (None, None, None, 2.0, False)]
        ),
        1,
    )

    expected = [edge_case_row, ("", None, None, None), (None, None, None, 2.0)]
    assert_same_rows(open_table(spark, path).read(), expected)
    assert table.read(through=0).count() == 4
    table.compact(1)
    assert_same_rows(open_table(spark, path).read(), expected)


def test_record_layouts_write_keys_and_encode_deletes_as_tombstones(spark, path):
    changes_df = make_df(spark, CHANGE_SCHEMA, [("a", None, False), ("b", 2, True)])
    KeyedTable(spark, f"{path}/json", ["key"], Layout.JSON_RECORDS).write(changes_df, 0)
    KeyedTable(spark, f"{path}/raw", ["key"], Layout.RAW_KEY_RECORDS).write(
        changes_df, 0
    )
    assert collect_tuples(spark.read.parquet(f"{path}/json"), "key", "value") == [
        (b'{"key":"a"}', b'{"key":"a","n":null}'),
        (b'{"key":"b"}', None),
    ]
    assert collect_tuples(spark.read.parquet(f"{path}/raw"), "key") == [
        (b"a",),
        (b"b",),
    ]


def test_write_is_idempotent_per_batch_id(spark, path):
    for df in (spark.range(2), spark.range(5)):
        Table(spark, path).write(df, 0)
    assert collect_tuples(open_table(spark, path).read()) == [(0,), (1,)]


def test_uncommitted_batch_is_ignored_and_overwritten(spark, path):
    table = Table(spark, path)
    table.write(spark.range(2), 0)
    next(Path(path).glob("*/*/_SUCCESS")).unlink()
    assert table.read().isEmpty()
    table.write(spark.range(3), 0)
    assert table.read().count() == 3


def test_partition_values_round_trip(spark, path):
    rows = [("007", 1), ("a/b=c %", 2), (None, 3)]
    Table(spark, path, partition_by=["key"]).write(
        make_df(spark, "key string, n int", rows), 0
    )
    assert collect_tuples(open_table(spark, path).read()) == rows


def test_empty_partitioned_batch_is_readable_without_data_files(spark, path):
    table = Table(spark, path, partition_by=["key"])
    table.write(make_df(spark, "key string, n int", []), 0)
    assert table.batch(0).isEmpty() and table.read().columns == ["key", "n"]


def test_write_rejects_schema_mismatch(spark, path):
    Table(spark, path).write(spark.range(1), 0)
    with pytest.raises(ValueError, match="holds"):
        Table(spark, path).write(spark.range(1).selectExpr("string(id) AS id"), 1)


def test_open_table_raises_when_no_batch_exists(spark, path):
    with pytest.raises(FileNotFoundError):
        open_table(spark, path)


def test_merge_writes_only_changed_keys(spark, path):
    def max_by_key(df):
        return df.groupBy("key").agg(F.max("n").alias("n"))

    table = KeyedTable(spark, path, ["key"])
    batches = [("a", 5), ("b", 5), ("c", 5)], [("a", 4), ("b", 6), ("d", 1)]
    for batch_id, rows in enumerate(batches):
        table.merge(make_df(spark, "key string, n int", rows), batch_id, max_by_key)
    assert collect_tuples(table.batch(1), "key") == [("b",), ("d",)]
    assert collect_tuples(table.read()) == [("a", 5), ("b", 6), ("c", 5), ("d", 1)]


def test_release_deletes_only_directories_from_current_run(spark, path):
    Table(spark, path).write(spark.range(1), 0)
    table = Table(spark, path)
    for batch_id in (1, 2, 3):
        table.write(spark.range(1), batch_id)
    table.compact(2)
    table.release(through=2)
    assert table.batch_ids() == [0, 2, 3]
    assert table.read().count() == 4


@pytest.mark.parametrize("layout", [Layout.PARQUET, Layout.JSON_RECORDS])
def test_small_batch_reads_and_rewrites_only_affected_buckets(
    spark, path, configure, layout
):
    def get_bucket_dirs(df):
        return {
            file.rpartition("/")[0] for file in df.inputFiles() if "_compacted" in file
        }

    configure({BUCKET_BYTES_SETTING: "10000"})
    table = KeyedTable(spark, path, ["id"], layout, compact_every=3)
    table.write(spark.range(2000).selectExpr("id", "sha2(string(id), 256) AS text"), 0)
    table.write(table.nothing(), 1)
    initial_buckets = get_bucket_dirs(table.read())
    key_df = spark.range(7, 8)
    assert (
        len(initial_buckets) > 10
        and len(get_bucket_dirs(table.read(among=key_df))) == 1
    )

    table.write(key_df.withColumn("text", lit("new")), 2)
    (replaced_bucket,) = initial_buckets - get_bucket_dirs(table.read())
    assert len(get_bucket_dirs(table.read()) - initial_buckets) == 1
    table.release(through=2)
    assert not Path(replaced_bucket.removeprefix("file://")).exists()
    reopened = open_table(spark, path)
    assert (
        collect_tuples(reopened.read(among=key_df)) == [(7, "new")]
        and reopened.read().count() == 2000
    )


def test_superseded_compactions_expire_in_current_run_and_are_listed_for_earlier_runs(
    spark, path
):
    def list_compactions():
        return sorted(
            directory.name for directory in Path(path, "_compacted").iterdir()
        )

    KeyedTable(spark, path, ["id"], compact_every=1).write(spark.range(1), 0)
    table = KeyedTable(spark, path, ["id"], compact_every=1)
    for batch_id in range(1, 5):
        table.write(spark.range(batch_id + 1), batch_id)
    assert list_compactions() == ["batch_id=0", "batch_id=3", "batch_id=4"]
    assert table.batch_ids() == [0, 1, 2, 3, 4] and table.read().count() == 5
    assert f"{path}/_compacted/batch_id=0" in table.superseded()
