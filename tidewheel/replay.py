"""Run a job once over a captured dataset: a directory with one `<table>.parquet` per input."""

from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tidewheel import schemas
from tidewheel.filesystem import FileSystem
from tidewheel.session import new_scratch_path
from tidewheel.sources import read_table
from tidewheel.streaming.job import JobConfig

# End time of the captured logs. Replays use it instead of the wall clock, so that idle times,
# recency and alert IDs are deterministic.
CAPTURED_AT = datetime(2025, 5, 1, tzinfo=UTC)


def get_table_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of a table in the dataset."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the dataset with its declared schema."""
    return read_table(
        spark, get_table_path(data_dir, table), schemas.SCHEMAS_BY_TABLE[table]
    )


class Replay:
    """Context manager providing input paths and a fresh `JobConfig` for one run over a dataset.

    A replay is never resumed, so its checkpoint directory is deleted on exit. The output is kept
    because the returned DataFrames read it lazily.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        scratch_dir = new_scratch_path(spark)
        self._data_dir = data_dir
        self._files = FileSystem(spark, scratch_dir)
        self.job = JobConfig(
            f"{scratch_dir}/output", f"{scratch_dir}/restart", as_of=CAPTURED_AT
        )

    def __getitem__(self, table: str) -> str:
        return get_table_path(self._data_dir, table)

    def __enter__(self) -> Self:
        self._files.create_folder(self.job.checkpoint)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.remove_own_folder(self.job.checkpoint)
