"""Test harness that runs a job incrementally, stopping it after each batch of input."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support.datasets import deliver
from tests.support.rows import make_arrow_table, records
from tidewheel import schemas
from tidewheel.replay import CAPTURED_AT
from tidewheel.sources import LookupLog, StreamSource, TableSource
from tidewheel.streaming.job import JobConfig, get_query_checkpoint_dir

# Maps source parameter names to table names where the two differ.
TABLE_BY_INPUT = {
    "changes": "profile_changes",
    "clicks": "clickstream",
    "metrics": "app_metrics",
    "movements": "inventory_transactions",
    "orders": "raw_orders",
    "readings": "sensor_readings",
    "records": "topic_records",
    "sales": "transactions",
    "snapshot": "customers",
    "thresholds": "sensor_thresholds",
}


@dataclass
class Recorder:
    """In-memory mirror sink that records every batch written to it."""

    batches: dict[int, list[dict]] = field(default_factory=dict)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        self.batches[batch_id] = records(rows)

    def rows(self) -> list[dict]:
        return [row for batch in self.batches.values() for row in batch]


class JobHarness:
    """Runs a single job in isolated directories. Lookup tables are written up front."""

    def __init__(
        self,
        spark: SparkSession,
        entry_point: Callable,
        base_dir: Path,
        tables: dict[str, pa.Table] | None = None,
        **settings: object,
    ) -> None:
        self._spark = spark
        self._entry_point = entry_point
        self._folder = base_dir
        settings = {"as_of": CAPTURED_AT, **settings}
        self.job = JobConfig(
            str(base_dir / "output"), str(base_dir / "restart"), **settings
        )
        self.streams, self._sources = [], {}
        for name, parameter in inspect.signature(entry_point).parameters.items():
            table = TABLE_BY_INPUT.get(name, name)
            if parameter.annotation == StreamSource:
                self.streams.append(table)
                self._sources[name] = str(base_dir / table)
            elif parameter.annotation in (TableSource, LookupLog):
                self._sources[name] = deliver(
                    base_dir / table, _build_lookup_table(tables, table)
                )

    def deliver(self, table: str, rows: pa.Table | list) -> None:
        if isinstance(rows, list):
            rows = make_arrow_table(schemas.SCHEMAS_BY_TABLE[table], rows)
        deliver(self._folder / table, rows)

    def run(self, **options: object) -> object:
        return self._entry_point(self._spark, job=self.job, **self._sources, **options)

    def send(self, rows: list, **options: object) -> object:
        """Append rows to the job's single input stream, then run the job."""
        (table,) = self.streams
        self.deliver(table, rows)
        return self.run(**options)

    def lose_last_commit(self) -> None:
        """Simulate a crash between writing a batch and committing it to the checkpoint."""
        commits_dir = Path(get_query_checkpoint_dir(self.job), "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def _build_lookup_table(tables: dict[str, pa.Table], name: str) -> pa.Table:
    if name != "warehouses":
        return tables[name]
    nations = tables["nation"].to_pylist()
    return make_arrow_table(
        schemas.WAREHOUSES, [(f"WH-{n['n_nationkey']}", n["n_name"]) for n in nations]
    )
