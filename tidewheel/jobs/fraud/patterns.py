"""Detect suspicious behaviour: card testing, new devices and geofence violations."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, lit, substring_index, when

from tidewheel import schemas
from tidewheel.functions.numbers import great_circle_km, is_finite
from tidewheel.functions.time import MINUTE
from tidewheel.jobs.fraud.alerts import LATENESS, TIME
from tidewheel.operators.joins import union_by_name
from tidewheel.operators.latest import first_by_key
from tidewheel.operators.ordered import KeyedOrdering, running_sum
from tidewheel.operators.sequences import StepPredicate, match_sequence
from tidewheel.plans.sessions import COUNTED_AT, clamp_to_watermark
from tidewheel.plans.view import TimeBounds, IncrementalView
from tidewheel.replay import Replay
from tidewheel.sinks.tables import KeyedTable, Table
from tidewheel.sources import StreamSource, TableSource, read_stream, read_table
from tidewheel.streaming.job import JobConfig
from tidewheel.streaming.maintain import maintain_views
from tidewheel.streaming.publish import append_stream

_COORDINATES_PATTERN = r"\A-?\d+(\.\d+)?,-?\d+(\.\d+)?\z"


def is_tiny_charge(event: Column) -> Column:
    """Check whether a charge is small enough to test a stolen card unnoticed."""
    return (event["amount"] > 0) & (event["amount"] < 5)


def is_large_charge(event: Column) -> Column:
    """Check whether a charge is large enough to be the cash-out after card testing."""
    return event["amount"] > 500


CARD_TESTING_STEPS = (is_tiny_charge, is_tiny_charge, is_large_charge)


def find_charge_sequences(
    transactions: DataFrame,
    steps: Sequence[StepPredicate] = CARD_TESTING_STEPS,
    within: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Find sequences of a user's consecutive transactions that match `steps` within the time limit."""
    charges = _select_known_user_transactions(transactions, "amount")
    first_event = element_at("events", 1)
    last_event = element_at("events", -1)
    return match_sequence(
        charges, ["user_id"], TIME, "log_offset", steps, within
    ).select(
        "user_id",
        first_event["log_offset"].alias("first_offset"),
        last_event["log_offset"].alias("last_offset"),
        first_event[TIME].alias("started_at"),
        last_event[TIME].alias("ended_at"),
        last_event["transaction_id"].alias("transaction_id"),
        last_event["amount"].alias("amount"),
    )


def extract_device_uses(transactions: DataFrame) -> DataFrame:
    """Return one device-use row per payment with a user ID, as input to `new_devices_view`."""
    payments = _select_known_user_transactions(transactions, "device_id")
    return payments.withColumns({"uses": lit(1).cast("bigint"), COUNTED_AT: col(TIME)})


def new_devices_view() -> IncrementalView:
    """Build a view of each device's first use by a returning user, with prior payment and device counts.

    State never expires, but rows older than the watermark are compacted to one per user and device.
    Late payments are never dropped: they are evaluated against the state at the time they arrive.
    """
    device_key = ["user_id", "device_id"]

    def find_first_uses(device_uses: DataFrame) -> DataFrame:
        ordering = KeyedOrdering.fit(
            device_uses, ["user_id"], [COUNTED_AT, "log_offset"]
        )
        numbered = ordering.scan(device_uses, payment_number=running_sum("uses"))
        first_uses = first_by_key(
            numbered.dropna(subset=device_key), device_key, ["payment_number"]
        )
        return (
            ordering.scan(first_uses, device_number=running_sum(lit(1)))
            .filter(col("payment_number") > 1)
            .select(
                *device_key,
                "log_offset",
                "transaction_id",
                TIME,
                (col("payment_number") - 1).alias("prior_transactions"),
                (col("device_number") - 1).alias("prior_devices"),
                COUNTED_AT,
            )
        )

    def compact_state(state: DataFrame, watermark: Column) -> DataFrame:
        is_final = col(COUNTED_AT) < watermark
        aggregates = F.min(COUNTED_AT).alias(COUNTED_AT), F.sum("uses").alias("uses")
        return union_by_name(
            state.filter(~is_final),
            state.filter(is_final).groupBy(*device_key).agg(*aggregates),
        )

    return IncrementalView(
        find_first_uses,
        scope=["user_id"],
        identity=["device_id"],
        horizon=TimeBounds(COUNTED_AT, COUNTED_AT, before=None),
        retain=compact_state,
        admit=lambda df, watermark, _: clamp_to_watermark(df, watermark),
    )


def distance_from_home() -> Column:
    """Return the distance in km from `home_lat`, `home_lon` to `location`; null if either is invalid."""

    def is_valid_coordinate(lat: Column, lon: Column) -> Column:
        return lat.between(-90, 90) & lon.between(-180, 180)

    home = col("home_lat"), col("home_lon")
    location = [
        substring_index("location", ",", index).try_cast("double") for index in (1, -1)
    ]
    is_valid = (
        col("location").rlike(_COORDINATES_PATTERN)
        & is_valid_coordinate(*location)
        & is_valid_coordinate(*home)
    )
    return when(is_valid, great_circle_km(*home, *location))


def find_geofence_violations(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return transactions made more than `fence_km` from the user's home."""
    geofences = customers.filter(is_finite("fence_km")).withColumnRenamed(
        "customer_id", "user_id"
    )
    return (
        transactions.join(geofences, "user_id")
        .withColumn("distance_km", distance_from_home())
        .filter(col("distance_km") > col("fence_km"))
        .select("log_offset", "transaction_id", "user_id", "distance_km", "fence_km")
    )


def _select_known_user_transactions(
    transactions: DataFrame, extra_column: str
) -> DataFrame:
    columns = ["user_id", "log_offset", "transaction_id", TIME, extra_column]
    return transactions.filter(col("user_id").isNotNull()).select(*columns)


def run_card_testing_sequences(
    spark: SparkSession,
    transactions: StreamSource,
    job: JobConfig,
    steps: Sequence[StepPredicate] = CARD_TESTING_STEPS,
    within: timedelta = 10 * MINUTE,
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Report card testing. A charge arriving up to `within` late can complete or retract a match."""
    view = IncrementalView(
        lambda df: find_charge_sequences(df, steps, within),
        scope=["user_id"],
        identity=["first_offset"],
        horizon=TimeBounds(TIME, "ended_at", before=within, after=within),
    )
    stream = _select_known_user_transactions(
        read_stream(spark, transactions, schemas.TRANSACTIONS), "amount"
    )
    return maintain_views(stream, job, view, time=TIME, lateness=lateness)


def run_new_device_transactions(
    spark: SparkSession,
    transactions: StreamSource,
    job: JobConfig,
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Report the first use of each device by a user with earlier payments."""
    device_uses = extract_device_uses(
        read_stream(spark, transactions, schemas.TRANSACTIONS)
    )
    return maintain_views(
        device_uses, job, new_devices_view(), time=TIME, lateness=lateness
    )


def run_geofence_violations(
    spark: SparkSession,
    transactions: StreamSource,
    customers: TableSource,
    job: JobConfig,
) -> Table:
    """Append the transactions made outside their user's geofence."""

    def find_violations(batch: DataFrame) -> DataFrame:
        return find_geofence_violations(
            batch, read_table(spark, customers, schemas.CUSTOMERS)
        )

    stream = _select_known_user_transactions(
        read_stream(spark, transactions, schemas.TRANSACTIONS), "location"
    )
    return append_stream(stream, job, find_violations)


def card_testing_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's sequences of two tiny charges followed by a large one within ten minutes."""
    with Replay(spark, data_dir) as replay:
        sequences_table = run_card_testing_sequences(
            spark, replay["transactions"], replay.job, lateness=None
        )
    return sequences_table.read()


def new_device_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every first use of a device in a dataset by a user with earlier payments."""
    with Replay(spark, data_dir) as replay:
        first_uses_table = run_new_device_transactions(
            spark, replay["transactions"], replay.job, None
        )
    return first_uses_table.read().drop(COUNTED_AT)


def geofence_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction in a dataset made outside its user's geofence."""
    with Replay(spark, data_dir) as replay:
        sources = replay["transactions"], replay["customers"]
        return run_geofence_violations(spark, *sources, replay.job).read()
