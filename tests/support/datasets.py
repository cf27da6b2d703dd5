"""A small edge-case dataset: skewed keys, ties, nulls, and boundary values and timestamps.

All data is synthetic, including the card numbers, chat messages and corrupt records.
"""

import json
import math
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

# Event-time column of each table that jobs read as a stream.
LOG_TIME_COLUMNS = {
    "transactions": "transaction_time",
    "raw_orders": "order_timestamp",
    "profile_changes": "changed_at",
    "inventory_transactions": "transaction_timestamp",
    "clickstream": "event_timestamp",
    "app_metrics": "metric_timestamp",
    "sensor_readings": "reading_timestamp",
    "topic_records": "record_time",
    "documents": None,
    "conversations": None,
}

USERS = [*["hot"] * 5, "u1", "u2", "u3", "u4", "u5", "U1", "stranger", "", None]
PRODUCTS = ["p1", "p1", "p1", "p2", "p3", "p4", "P1", None]
ORDERS = [*["o0"] * 8, *(f"o{n}" for n in range(1, 25)), None]
REGIONS = ["north", "south", "Süd", "", None]
TEXTS = [
    "hello, what time is it",
    "this",
    " QUIT\u00a0",
    "exit",
    "\u2003 ",
    "",
    "éhi hi_ hi2",
    "How's it going?",
    "thanks\nbye",
    'a "joke" 海',
    "Don't stop\ttoday\r\nplease  help",
    "who are you " + "x" * 200,
    None,
]


def write_dataset(data_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        deliver(data_dir / f"{name}.parquet", table)
    return str(data_dir)


def deliver(table_dir: Path, table: pa.Table) -> str:
    """Atomically add a Parquet file to a directory so a running job never reads a partial file."""
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(table, table_dir / f".{filename}")
    (table_dir / f".{filename}").rename(table_dir / filename)
    return str(table_dir)


def _nullable_decimals(*amounts: str) -> list[Decimal | None]:
    return [*map(Decimal, amounts), None]
