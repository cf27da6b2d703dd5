"""Route transactions by amount, so that high-value payments can be reviewed separately."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidewheel import schemas
from tidewheel.replay import Replay
from tidewheel.sinks.tables import RoutingSink
from tidewheel.sources import StreamSource, read_stream
from tidewheel.streaming.job import JobConfig
from tidewheel.streaming.publish import route_stream

VALUE_RULES = {"high": "amount > 1000", "low": "amount <= 1000"}

_ROUTED_COLUMNS = [
    "log_offset",
    "branch",
    "transaction_id",
    "user_id",
    "amount",
    "transaction_time",
]


def run_transaction_value_routing(
    spark: SparkSession,
    transactions: StreamSource,
    job: JobConfig,
    rules: Mapping[str, str] = VALUE_RULES,
) -> RoutingSink:
    """Append each transaction to the output of the first rule whose SQL predicate it matches."""
    conditions = {branch: expr(condition) for branch, condition in rules.items()}
    stream = read_stream(spark, transactions, schemas.TRANSACTIONS)
    return route_stream(stream, job, conditions, _ROUTED_COLUMNS)


def transaction_value_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the high-value and low-value outputs for a dataset."""
    with Replay(spark, data_dir) as replay:
        return run_transaction_value_routing(
            spark, replay["transactions"], replay.job
        ).read()
