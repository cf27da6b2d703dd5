"""Score transactions with a supervised fraud classifier and an unsupervised anomaly model."""

import json
from datetime import datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    size,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from tidewheel import schemas
from tidewheel.functions.time import (
    HOUR,
    MINUTE,
    SECOND,
    elapsed_units,
    get_run_time,
    shift_time,
)
from tidewheel.jobs.fraud.alerts import LATENESS, TIME
from tidewheel.jobs.fraud.patterns import distance_from_home
from tidewheel.operators.classifier import (
    fit_classifier,
    load_classifier,
    with_probability,
)
from tidewheel.operators.ordered import KeyedOrdering
from tidewheel.plans.view import TimeBounds, IncrementalView
from tidewheel.replay import CAPTURED_AT, Replay, get_table_path
from tidewheel.session import materialize, new_scratch_path
from tidewheel.sinks.tables import KeyedTable, store
from tidewheel.sources import StreamSource, TableSource, read_stream, read_table
from tidewheel.streaming.job import JobConfig
from tidewheel.streaming.maintain import maintain_views

BLOCK_THRESHOLD = 0.5
# Velocity features use up to this many of the user's previous transactions within this window.
VELOCITY_LOOKBACK_ROWS = 4
VELOCITY_WINDOW = 10 * MINUTE
# Replays train on the data before this cutoff and score the rest.
REPLAY_SCORING_START = CAPTURED_AT - 2 * HOUR

# Larger values of these features are more suspicious, so they are useful without labels.
ANOMALY_FEATURES = [
    "log_amount",
    "log_distance",
    "outside_fence",
    "recent_count",
    "haste",
]
FEATURES = [
    *ANOMALY_FEATURES,
    "log_amount_squared",
    "repeats_amount",
    "switched_device",
    "place_unknown",
    "risk",
]

_BINS_PER_UNIT = 4
_PAYMENT_COLUMNS = [
    "log_offset",
    "transaction_id",
    "user_id",
    "amount",
    "device_id",
    "location",
    TIME,
]


def add_payment_features(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `FEATURES` as non-null, non-negative columns, without looking ahead to later payments."""
    ordering = KeyedOrdering.fit(payments, ["user_id"], [TIME, "log_offset"])
    with_history = ordering.preceding(
        payments, struct(TIME, "amount", "device_id"), VELOCITY_LOOKBACK_ROWS, "recent"
    )

    def is_recent(prior_payment: Column) -> Column:
        return col("user_id").isNotNull() & (
            shift_time(prior_payment[TIME], VELOCITY_WINDOW) >= col(TIME)
        )

    previous = try_element_at("recent", lit(-1))
    log_amount = log1p(F.abs("amount"))
    features = {
        "log_amount": log_amount,
        "log_distance": log1p("distance_km"),
        "outside_fence": col("distance_km") > col("fence_km"),
        "recent_count": size("recent"),
        "haste": log(
            (VELOCITY_WINDOW // SECOND + 1)
            / (elapsed_units(previous[TIME], TIME, SECOND) + 1)
        ),
        "log_amount_squared": log_amount * log_amount,
        "repeats_amount": array_contains("recent.amount", col("amount")),
        "switched_device": previous["device_id"] != col("device_id"),
        "place_unknown": col("distance_km").isNull(),
        "risk": greatest("risk_score", lit(0)) / 100,
    }
    return (
        with_history.join(
            customers.withColumnRenamed("customer_id", "user_id"), "user_id", "left"
        )
        .withColumns(
            {
                "recent": F.filter("recent", is_recent),
                "distance_km": distance_from_home(),
            }
        )
        .select(
            *payments.columns,
            *(
                zeroifnull(value.cast("double")).alias(name)
                for name, value in features.items()
            ),
        )
    )


def fit_anomaly_model(features: DataFrame) -> DataFrame:
    """Compute `surprise`, the negative log of the upper-tail probability, per feature and bin.

    This is outlier detection by empirical tail probabilities (Li et al., 2022, "ECOD"). Features
    are logarithms or small counts, so the model has a few hundred rows at most.
    """
    binned = features.select(
        *(_bin_feature(name).alias(name) for name in ANOMALY_FEATURES)
    )
    counts = (
        binned.unpivot([], ANOMALY_FEATURES, "feature", "bin")
        .groupBy("feature", "bin")
        .count()
    )
    total_count = "sum(count) OVER (PARTITION BY feature)"
    tail_count = "sum(count) OVER (PARTITION BY feature ORDER BY bin DESC)"
    return counts.selectExpr(
        "feature", "bin", f"ln({total_count} / {tail_count}) AS surprise"
    )


def score_anomalies(features: DataFrame, model: DataFrame) -> DataFrame:
    """Sum `surprise` over each payment's features. Bins unseen in fitting use the nearest lower bin."""
    bin_scores = {(row.feature, row.bin): row.surprise for row in model.collect()}
    max_bin = max((bin_index for _, bin_index in bin_scores), default=0)
    score = lit(0.0)
    for name in ANOMALY_FEATURES:
        filled_scores = accumulate(
            (bin_scores.get((name, n), 0.0) for n in range(max_bin + 1)), max
        )
        lookup = from_json(lit(json.dumps(list(filled_scores))), "array<double>")
        score += get(lookup, least(_bin_feature(name), lit(max_bin)))
    return features.select("log_offset", "transaction_id", score.alias("anomaly_score"))


def _bin_feature(feature: str) -> Column:
    return floor(col(feature) * _BINS_PER_UNIT).cast("int")


def run_fraud_model_training(
    spark: SparkSession,
    transactions: TableSource,
    customers: TableSource,
    model_path: str,
    until: datetime | None = None,
) -> None:
    """Train the classifier on labelled transactions before `until` and save it to `model_path`."""
    history = read_table(spark, transactions, schemas.TRANSACTIONS)
    payments = history.filter(col(TIME) < get_run_time(until)).select(
        *_PAYMENT_COLUMNS, "is_fraud"
    )
    training_data = add_payment_features(
        payments, read_table(spark, customers, schemas.CUSTOMERS)
    )
    fit_classifier(training_data, FEATURES, "is_fraud", model_path)


def run_fraud_model_scores(
    spark: SparkSession,
    transactions: StreamSource,
    customers: TableSource,
    model_path: str,
    job: JobConfig,
    scoring_start: datetime | None = None,
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Score the stream with the saved model. Rows before `scoring_start` are used only as history."""
    classifier = load_classifier(model_path)
    payments = read_stream(spark, transactions, schemas.TRANSACTIONS).select(
        *_PAYMENT_COLUMNS
    )
    if scoring_start:
        payments = payments.filter(
            col(TIME) >= get_run_time(scoring_start - VELOCITY_WINDOW)
        )

    def score_payments(df: DataFrame) -> DataFrame:
        features = add_payment_features(
            df, read_table(spark, customers, schemas.CUSTOMERS)
        )
        if scoring_start:
            features = features.filter(col(TIME) >= get_run_time(scoring_start))
        decision = when(col("fraud_probability") >= BLOCK_THRESHOLD, "BLOCK").otherwise(
            "ALLOW"
        )
        return with_probability(
            features, classifier, FEATURES, "fraud_probability"
        ).select(
            "log_offset",
            "transaction_id",
            "fraud_probability",
            decision.alias("decision"),
            "user_id",
            TIME,
        )

    # Delay finalizing scores by one window, so that payments up to that late are still scored.
    time_bounds = TimeBounds(TIME, TIME, before=VELOCITY_WINDOW, after=VELOCITY_WINDOW)
    view = IncrementalView(score_payments, ["user_id"], ["log_offset"], time_bounds)
    return maintain_views(payments, job, view, time=TIME, lateness=lateness)


def run_transaction_anomaly_scores(
    spark: SparkSession, transactions: TableSource, customers: TableSource, output: str
) -> DataFrame:
    """Fit the anomaly model, save it to `<output>/model` and write scores to `<output>/scores`."""
    payments = read_table(spark, transactions, schemas.TRANSACTIONS).select(
        *_PAYMENT_COLUMNS
    )
    features = add_payment_features(
        payments, read_table(spark, customers, schemas.CUSTOMERS)
    )
    features = materialize(
        features.select("log_offset", "transaction_id", *ANOMALY_FEATURES)
    )
    model = store(fit_anomaly_model(features), f"{output}/model")
    return store(score_anomalies(features, model), f"{output}/scores")


def fraud_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last two hours of a dataset with a model trained on the earlier data."""
    model_path = new_scratch_path(spark)
    with Replay(spark, data_dir) as replay:
        job_args = replay["transactions"], replay["customers"], model_path
        run_fraud_model_training(spark, *job_args, until=REPLAY_SCORING_START)
        scores_table = run_fraud_model_scores(
            spark, *job_args, replay.job, REPLAY_SCORING_START, None
        )
    return scores_table.read().drop("user_id", TIME)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly score of every transaction in a dataset."""
    sources = (
        get_table_path(data_dir, table) for table in ("transactions", "customers")
    )
    return run_transaction_anomaly_scores(spark, *sources, new_scratch_path(spark))
