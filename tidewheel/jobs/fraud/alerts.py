"""Flag card transactions by velocity, amount, duplicate charges and the user's risk score."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from tidewheel import schemas
from tidewheel.functions.columns import first_match
from tidewheel.functions.time import (
    MINUTE,
    SECOND,
    floor_time,
    get_run_time,
    shift_time,
)
from tidewheel.operators.joins import join_lookup, join_null_safe
from tidewheel.operators.ordered import KeyedOrdering, next_value, previous_value
from tidewheel.operators.temporal import RangeSum, look_up, range_sums
from tidewheel.operators.windows import aggregate_windows, assign_windows
from tidewheel.plans.view import TimeBounds, IncrementalView
from tidewheel.replay import Replay, load
from tidewheel.sinks.tables import KeyedTable, Layout
from tidewheel.sources import StreamSource, TableSource, read_stream, read_table
from tidewheel.streaming.job import JobConfig, apply_watermark
from tidewheel.streaming.maintain import maintain_views
from tidewheel.streaming.publish import upsert_stream

TIME = "transaction_time"
LATENESS = 5 * SECOND

# Transactions that match on these columns are treated as the same charge.
_CHARGE_KEY = ["user_id", "merchant_id", "amount"]
_COLUMNS = ["log_offset", "transaction_id", *_CHARGE_KEY, TIME]


@dataclass(frozen=True)
class FraudRules:
    """Fraud rule thresholds. A rule fires when its metric is strictly above the threshold."""

    velocity_window: timedelta = 5 * MINUTE
    high_velocity: int = 10
    critical_velocity: int = 20
    high_amount: int = 10_000
    critical_amount: int = 50_000
    duplicate_within: timedelta = 2 * MINUTE
    high_risk_score: int = 80


def aggregate_velocity_windows(
    transactions: DataFrame, rules: FraudRules = FraudRules()
) -> DataFrame:
    """Return the transaction count and total amount per user and window."""
    return aggregate_windows(
        transactions,
        ["user_id"],
        TIME,
        rules.velocity_window,
        txn_count=count("*"),
        total_amount=F.sum("amount"),
    )


def find_duplicates(
    transactions: DataFrame, rules: FraudRules = FraudRules()
) -> DataFrame:
    """Return transactions with a matching charge within `duplicate_within`, and their match count.

    The count includes the self-match and is summed over all copies of a redelivered transaction.
    """
    match_count = RangeSum(
        lit(1), before=rules.duplicate_within, after=rules.duplicate_within
    )
    charges = transactions.select(*_COLUMNS).dropna(subset=_CHARGE_KEY)
    match_sums = range_sums(
        charges, _CHARGE_KEY, TIME, "log_offset", matches=match_count
    )
    return (
        look_up(charges, _CHARGE_KEY, TIME, match_sums, row_id="log_offset")
        .filter(col("matches") > 1)
        .groupBy("transaction_id", "user_id", "amount", "merchant_id", TIME)
        .agg(F.sum("matches").alias("duplicate_count"))
    )


def detect_fraud(
    transactions: DataFrame,
    customers: DataFrame,
    rules: FraudRules = FraudRules(),
    as_of: datetime | None = None,
) -> DataFrame:
    """Return one alert, with a risk level, per suspicious transaction and velocity window.

    A transaction exactly on a window boundary is also evaluated against the preceding window, if
    its user was active in that window.
    """
    risky_users = customers.filter(col("risk_score") > rules.high_risk_score).select(
        col("customer_id").alias("user_id"), lit(True).alias("is_risky")
    )
    velocity = col("velocity")
    amount = col("amount")
    is_high_velocity = velocity > rules.high_velocity
    is_high_amount = amount > rules.high_amount
    fraud_reason = first_match(
        {
            "HIGH_VELOCITY": is_high_velocity,
            "HIGH_AMOUNT": is_high_amount,
            "DUPLICATE_TRANSACTION": col("is_repeated")
            & col("transaction_id").isNotNull(),
            "HIGH_RISK_USER": col("is_risky"),
        }
    )
    is_critical = (velocity > rules.critical_velocity) | (
        amount > rules.critical_amount
    )
    risk_level = first_match(
        {"CRITICAL": is_critical, "HIGH": is_high_velocity | is_high_amount},
        default="MEDIUM",
    )

    flagged = _flag_duplicates(transactions.select(*_COLUMNS), rules.duplicate_within)
    return (
        _join_velocity_windows(flagged, transactions, rules)
        .join(risky_users, "user_id", "left")
        .select(
            "transaction_id",
            "user_id",
            "amount",
            fraud_reason.alias("fraud_reason"),
            risk_level.alias("risk_level"),
            get_run_time(as_of).alias("detected_at"),
            "log_offset",
            TIME,
            when(col("user_id").isNotNull(), col("window_start")).alias("window_start"),
        )
        .filter(col("fraud_reason").isNotNull())
    )


def _flag_duplicates(transactions: DataFrame, within: timedelta) -> DataFrame:
    """Add `is_repeated`. Only the previous and next row with the same charge key need checking."""
    with_lag_lead = KeyedOrdering.fit(
        transactions, _CHARGE_KEY, [TIME, "log_offset"]
    ).scan(transactions, earlier=previous_value(TIME), later=next_value(TIME))
    has_match = (shift_time("earlier", within) >= col(TIME)) | (
        shift_time(TIME, within) >= col("later")
    )
    keys_not_null = expr(
        " AND ".join(f"{column} IS NOT NULL" for column in _CHARGE_KEY)
    )
    return with_lag_lead.withColumn("is_repeated", has_match & keys_not_null).drop(
        "earlier", "later"
    )


def _join_velocity_windows(
    df: DataFrame, transactions: DataFrame, rules: FraudRules
) -> DataFrame:
    """Join each row to its velocity windows; `velocity` is null unless it exceeds a threshold.

    Only two kinds of window affect the result: high-velocity windows, and empty windows with a
    transaction on their end boundary. Filtering to those keeps the right side of the join small.
    """

    def with_windows(input_df: DataFrame) -> DataFrame:
        return assign_windows(input_df, TIME, rules.velocity_window, end_included=True)

    in_window = col(TIME) < shift_time("window_start", rules.velocity_window)
    has_user = col("user_id").isNotNull()
    relevant_windows = (
        with_windows(transactions.filter(has_user))
        .groupBy("user_id", "window_start")
        .agg(count_if(in_window).alias("velocity"))
        .filter(
            ~col("velocity").between(
                1, min(rules.high_velocity, rules.critical_velocity)
            )
        )
    )
    windowed = with_windows(df).filter(has_user | in_window)
    joined = join_null_safe(
        windowed, relevant_windows, ["user_id", "window_start"], "left"
    )
    return joined.filter(~col("velocity").eqNullSafe(0))


def run_fraud_alerts(
    spark: SparkSession,
    transactions: StreamSource,
    customers: TableSource,
    job: JobConfig,
    rules: FraudRules = FraudRules(),
    lateness: timedelta | None = LATENESS,
    report_velocity: bool = False,
) -> KeyedTable:
    """Publish fraud alerts and their risk levels as JSON records.

    When `lateness` is set, a transaction is accepted until its velocity window closes, and an alert
    is appended once the windows of all its possible duplicates have closed.
    """

    def build_alerts(df: DataFrame) -> DataFrame:
        customers_df = read_table(spark, customers, schemas.CUSTOMERS)
        alerts = detect_fraud(df, customers_df, rules, job.as_of)
        if not report_velocity:
            return alerts
        join_keys = ["user_id", "window_start"]
        counts = aggregate_velocity_windows(df, rules).select(
            *join_keys, col("txn_count").alias("velocity")
        )
        return join_lookup(alerts, counts, join_keys, "left")

    def window_end(event_time: Column) -> Column:
        return shift_time(
            floor_time(event_time, rules.velocity_window), rules.velocity_window
        )

    time_bound = rules.velocity_window + rules.duplicate_within
    view = IncrementalView(
        build_alerts,
        scope=["user_id"],
        identity=["log_offset", "window_start"],
        horizon=TimeBounds(TIME, TIME, before=time_bound, after=time_bound),
        admit=lambda df, watermark, _: df.filter(window_end(col(TIME)) > watermark),
        closes_at=window_end(shift_time(TIME, rules.duplicate_within)),
        stamps=["detected_at"],
    )
    stream = read_stream(spark, transactions, schemas.TRANSACTIONS).select(*_COLUMNS)
    return maintain_views(
        stream,
        job,
        view,
        time=TIME,
        lateness=lateness,
        closed_only=True,
        layout=Layout.JSON_LINES,
    )


def run_fraud_velocity_windows(
    spark: SparkSession,
    transactions: StreamSource,
    job: JobConfig,
    rules: FraudRules = FraudRules(),
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Upsert the windows in which a user's transaction count exceeds `rules.high_velocity`."""
    stream = apply_watermark(
        read_stream(spark, transactions, schemas.TRANSACTIONS), TIME, lateness
    )
    high_velocity_windows = aggregate_velocity_windows(stream, rules).filter(
        col("txn_count") > rules.high_velocity
    )
    return upsert_stream(high_velocity_windows, job, ["user_id", "window_start"])


def run_duplicate_transactions(
    spark: SparkSession,
    transactions: StreamSource,
    job: JobConfig,
    rules: FraudRules = FraudRules(),
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Report possible replay attacks: duplicate charges within `rules.duplicate_within`."""
    view = IncrementalView(
        lambda df: find_duplicates(df, rules),
        scope=_CHARGE_KEY,
        identity=["transaction_id", TIME],
        horizon=TimeBounds(
            TIME, TIME, before=rules.duplicate_within, after=rules.duplicate_within
        ),
    )
    stream = read_stream(spark, transactions, schemas.TRANSACTIONS).select(*_COLUMNS)
    return maintain_views(stream, job, view, time=TIME, lateness=lateness)


def fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fraud alerts for a dataset."""
    with Replay(spark, data_dir) as replay:
        alerts_table = run_fraud_alerts(
            spark,
            replay["transactions"],
            replay["customers"],
            replay.job,
            lateness=None,
        )
    return alerts_table.read().drop("log_offset", TIME, "window_start")


def fraud_velocity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute windows in a dataset where a user made more than ten transactions."""
    with Replay(spark, data_dir) as replay:
        windows_table = run_fraud_velocity_windows(
            spark, replay["transactions"], replay.job, lateness=None
        )
    return windows_table.read()


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions in a dataset that have a duplicate charge within two minutes."""
    with Replay(spark, data_dir) as replay:
        duplicates_table = run_duplicate_transactions(
            spark, replay["transactions"], replay.job, lateness=None
        )
    return duplicates_table.read()


def transaction_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every user's five-minute windows in a dataset, for tuning the velocity thresholds."""
    return aggregate_velocity_windows(load(spark, data_dir, "transactions"))
