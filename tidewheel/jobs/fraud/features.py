"""Point-in-time features of a user's spending as of each transaction."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from tidewheel import schemas
from tidewheel.functions.numbers import from_cents, safe_divide, to_cents
from tidewheel.functions.time import DAY, HOUR
from tidewheel.jobs.fraud.alerts import LATENESS, TIME
from tidewheel.operators.sessions import SESSION_START
from tidewheel.operators.temporal import RangeSum, look_up, range_sums
from tidewheel.plans.sessions import COUNTED_AT, expiring_totals_view
from tidewheel.plans.view import TimeBounds, IncrementalView
from tidewheel.replay import Replay
from tidewheel.sinks.tables import KeyedTable
from tidewheel.sources import StreamSource, read_stream
from tidewheel.streaming.job import JobConfig
from tidewheel.streaming.maintain import maintain_views

HORIZONS = {"1h": HOUR, "24h": DAY, "30d": 30 * DAY}


def compute_rolling_features(
    transactions: DataFrame, horizons: Mapping[str, timedelta] = HORIZONS
) -> DataFrame:
    """Compute the count, sum and mean of the user's strictly earlier transactions per horizon."""
    payments = transactions.filter(col("user_id").isNotNull())
    sum_specs, features = {}, []
    for name, lookback in horizons.items():
        sum_specs[f"count_{name}"] = RangeSum(lit(1), lookback)
        sum_specs[f"priced_{name}"] = RangeSum(
            col("amount").isNotNull().cast("int"), lookback
        )
        sum_specs[f"sum_{name}"] = RangeSum(to_cents("amount"), lookback)
        features += [
            col(f"count_{name}"),
            from_cents(f"sum_{name}").alias(f"sum_{name}"),
            safe_divide(f"sum_{name}", col(f"priced_{name}") * 100).alias(
                f"mean_{name}"
            ),
        ]
    rolling_sums = range_sums(payments, ["user_id"], TIME, "log_offset", **sum_specs)
    lookup_keys = payments.select("log_offset", "user_id", TIME)
    with_sums = look_up(
        lookup_keys, ["user_id"], TIME, rolling_sums, row_id="log_offset"
    )
    return with_sums.select("log_offset", "user_id", *features, TIME)


def run_transaction_rolling_features(
    spark: SparkSession,
    transactions: StreamSource,
    job: JobConfig,
    horizons: Mapping[str, timedelta] = HORIZONS,
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Maintain a feature table with the rolling features of every transaction.

    Late rows can update a transaction's features for the duration of the shortest horizon.
    """
    view = IncrementalView(
        lambda df: compute_rolling_features(df, horizons),
        scope=["user_id"],
        identity=["log_offset", TIME],
        horizon=TimeBounds(
            TIME, TIME, before=max(horizons.values()), after=min(horizons.values())
        ),
    )
    stream = read_stream(spark, transactions, schemas.TRANSACTIONS)
    payments = stream.select("log_offset", "user_id", "amount", TIME)
    return maintain_views(payments, job, view, time=TIME, lateness=lateness)


def run_user_spend_expiring_state(
    spark: SparkSession,
    transactions: StreamSource,
    job: JobConfig,
    expiry: timedelta = 30 * DAY,
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Publish each user's running spend per transaction, resetting after `expiry` of inactivity.

    A user's state is evicted once the watermark passes its expiry time. Without a lateness limit
    the state must be retained, because a late transaction could still fall in the inactivity gap.
    """

    def format_spend_state(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed(SESSION_START, "state_since")

    payments = (
        read_stream(spark, transactions, schemas.TRANSACTIONS)
        .filter(col("user_id").isNotNull())
        .select(
            "log_offset",
            "user_id",
            lit(1).cast("bigint").alias("state_count"),
            zeroifnull("amount").cast("decimal(20,2)").alias("state_total"),
            col(TIME).alias(SESSION_START),
            col(TIME).alias(COUNTED_AT),
            TIME,
        )
    )
    sum_columns = ["state_count", "state_total"]
    view = expiring_totals_view(
        ["user_id"], "log_offset", expiry, sum_columns, format_spend_state
    )
    return maintain_views(payments, job, view, time=TIME, lateness=lateness)


def transaction_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour, one-day and thirty-day features of every transaction in a dataset."""
    with Replay(spark, data_dir) as replay:
        features_table = run_transaction_rolling_features(
            spark, replay["transactions"], replay.job, lateness=None
        )
    return features_table.read().drop(TIME)


def user_spend_expiring_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's spend state after every transaction in a dataset."""
    with Replay(spark, data_dir) as replay:
        spend_table = run_user_spend_expiring_state(
            spark, replay["transactions"], replay.job, lateness=None
        )
    return spend_table.read().drop(TIME, COUNTED_AT)
