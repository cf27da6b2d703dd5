"""Build customer profiles from a changelog in which each row is a full version or a deletion.

The current profile is determined by arrival order (`log_offset`), while point-in-time lookups use
the version timestamp (`changed_at`).
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, max_by, struct, when

from tidewheel import schemas
from tidewheel.functions.columns import first_match
from tidewheel.operators.joins import union_by_name
from tidewheel.operators.latest import changelog_snapshot, latest_by_key
from tidewheel.operators.ordered import KeyedOrdering, next_value
from tidewheel.operators.temporal import asof_join
from tidewheel.replay import Replay, get_table_path
from tidewheel.session import cached, new_scratch_path
from tidewheel.sinks import DELETED
from tidewheel.sinks.tables import KeyedTable, Layout, Table, store
from tidewheel.sources import (
    LookupLog,
    StreamSource,
    TableSource,
    read_stream,
    read_table,
)
from tidewheel.streaming.job import JobConfig, run_stream
from tidewheel.streaming.publish import upsert_stream

KEY = ["customer_id"]
CONTACT_COLUMNS = ["customer_name", "email", "segment", "country"]
ATTRIBUTE_COLUMNS = [*CONTACT_COLUMNS, "region"]


def get_current_profiles(changes: DataFrame) -> DataFrame:
    """Return the latest profile version for each customer, excluding deleted customers."""
    return changelog_snapshot(changes, KEY, ["log_offset"], "is_deleted")


def enrich_from_profiles(
    events: DataFrame,
    customer_col: str,
    changes: LookupLog,
    attributes: list[str],
    job: JobConfig,
    enrich: Callable[[DataFrame, DataFrame], DataFrame],
) -> Table:
    """Append `enrich(events, profiles)` for each batch, using its customers' current `attributes`.

    Each change is read once and upserted into a keyed state table. Each batch then looks up its
    profiles in that table by `customer_col`.
    """
    spark = events.sparkSession
    profiles = job.keyed_state(spark, "profiles", KEY)
    output = Table(spark, job.output, mirrors=job.mirrors)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            profiles.merge(
                batch.dropna(subset="_change").select("_change.*"),
                batch_id,
                _get_latest_versions,
            )
            batch_events = batch.filter(col("_change").isNull()).drop("_change")
            lookup_keys = batch_events.select(customer_col).distinct().toDF(*KEY)
            output.write(
                enrich(batch_events, profiles.read(batch_id, among=lookup_keys)),
                batch_id,
            )

    versions = _read_profile_versions(spark, changes, attributes).select(
        struct("*").alias("_change")
    )
    run_stream(union_by_name(events, versions), job, process_batch)
    return output


def _read_profile_versions(
    spark: SparkSession, changes: StreamSource, attributes: list[str]
) -> DataFrame:
    stream = read_stream(spark, changes, schemas.PROFILE_CHANGES)
    return stream.select(
        *KEY, *attributes, "log_offset", col("is_deleted").alias(DELETED)
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return latest_by_key(versions, KEY, ["log_offset"])


def with_profile_as_of(
    events: DataFrame,
    changes: DataFrame,
    join_key: str,
    time_col: str,
    attributes: list[str],
) -> DataFrame:
    """Add `attributes` and `version_time` from the profile version valid at each event's time.

    The added columns are null before a customer's first version and after a deletion.
    """
    changelog = changes.select(
        col("customer_id").alias(join_key),
        "changed_at",
        "log_offset",
        "is_deleted",
        *attributes,
    )
    joined = asof_join(
        events,
        changelog,
        [join_key],
        time_col,
        "changed_at",
        "log_offset",
        "version",
        row_id="log_offset",
    )
    active_version = when(~col("version.is_deleted"), col("version"))
    profile_columns = {name: active_version[name] for name in attributes} | {
        "version_time": active_version["changed_at"]
    }
    return joined.withColumns(profile_columns).drop("version")


def build_profile_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a validity interval `[valid_from, valid_to)` per version.

    If versions share a timestamp, only the last to arrive is kept. A deletion leaves a gap.
    """
    ordering = KeyedOrdering.fit(changes, KEY, ["changed_at", "log_offset"])
    return (
        ordering.scan(changes, valid_to=next_value("changed_at"))
        .filter(~col("is_deleted") & ~col("valid_to").eqNullSafe(col("changed_at")))
        .select(
            *KEY,
            col("changed_at").alias("valid_from"),
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
            *ATTRIBUTE_COLUMNS,
        )
    )


def apply_changes(rows: DataFrame) -> DataFrame:
    """Reduce stored rows and changes to the latest row per customer and derive its `origin`."""
    latest_row = max_by(
        struct(*CONTACT_COLUMNS, "last_offset", DELETED), struct("last_offset")
    )
    in_snapshot = bool_or(col("origin") != "INSERTED")
    origin = first_match(
        {"SNAPSHOT": col("last_offset").isNull(), "UPDATED": col("in_snapshot")},
        "INSERTED",
    )
    return (
        rows.groupBy(*KEY)
        .agg(latest_row.alias("deciding"), in_snapshot.alias("in_snapshot"))
        .select(*KEY, "deciding.*", "in_snapshot")
        .select(*KEY, *CONTACT_COLUMNS, origin.alias("origin"), "last_offset", DELETED)
    )


def run_profile_snapshot(
    spark: SparkSession, changes: StreamSource, job: JobConfig
) -> KeyedTable:
    """Republish the changelog as keyed JSON records, then compact it to one record per customer."""
    version = struct(
        *ATTRIBUTE_COLUMNS, "changed_at", "log_offset", col("is_deleted").alias(DELETED)
    )
    latest_versions = (
        read_stream(spark, changes, schemas.PROFILE_CHANGES)
        .groupBy(*KEY)
        .agg(max_by(version, "log_offset").alias("version"))
        .select(*KEY, "version.*")
    )
    table = upsert_stream(latest_versions, job, KEY, Layout.JSON_RECORDS)
    batch_ids = table.batch_ids()
    if len(batch_ids) > 1:
        table.compact(batch_ids[-1])
    return table


def run_customer_cdc_apply(
    spark: SparkSession, snapshot: TableSource, changes: StreamSource, job: JobConfig
) -> KeyedTable:
    """Load the initial customer snapshot once, then merge CDC inserts, updates and deletes into it.

    Tombstones retain their offset, so a redelivered change cannot restore a deleted customer.
    """
    table = job.keyed_output(spark, KEY)
    initial_snapshot = read_table(spark, snapshot, schemas.CUSTOMERS).selectExpr(
        *KEY,
        *CONTACT_COLUMNS,
        "'SNAPSHOT' AS origin",
        "CAST(NULL AS bigint) AS last_offset",
    )
    table.write(initial_snapshot, batch_id=0)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id + 1, apply_changes)

    stream = read_stream(spark, changes, schemas.PROFILE_CHANGES).selectExpr(
        *KEY,
        *CONTACT_COLUMNS,
        "'INSERTED' AS origin",
        "log_offset AS last_offset",
        f"is_deleted AS {DELETED}",
    )
    run_stream(stream, job, merge_batch)
    return table


def run_customer_profile_history(
    spark: SparkSession, changes: TableSource, output: str
) -> DataFrame:
    """Write the history of all profiles to a new table."""
    return store(
        build_profile_history(read_table(spark, changes, schemas.PROFILE_CHANGES)),
        output,
    )


def run_customers_per_region(
    spark: SparkSession, changes: StreamSource, job: JobConfig
) -> KeyedTable:
    """Maintain customer counts per region and segment, deleting groups whose count reaches zero.

    Each changed customer increments their new group and decrements their previous one. Unchanged
    customers are not read.
    """
    group_keys = ["region", "segment"]
    profiles = job.keyed_state(spark, "profiles", KEY)
    counts = job.keyed_output(spark, group_keys)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        profiles.merge(batch, batch_id, _get_latest_versions)
        changed_profiles = profiles.batch(batch_id)
        deltas = changed_profiles.filter(~col(DELETED)).selectExpr(
            *group_keys, "1L AS customer_count"
        )
        if batch_id > 0:
            previous_profiles = profiles.read(
                batch_id - 1, among=changed_profiles.select(*KEY)
            )
            deltas = deltas.union(previous_profiles.selectExpr(*group_keys, "-1L"))
        totals = sum_counts(deltas).filter("customer_count <> 0")
        if batch_id > 0:
            previous_counts = counts.read(
                batch_id - 1, among=totals.select(*group_keys)
            )
            totals = sum_counts(totals.unionByName(previous_counts))
        counts.write(totals.withColumn(DELETED, col("customer_count") == 0), batch_id)

    def sum_counts(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*group_keys).agg(
            F.sum("customer_count").alias("customer_count")
        )

    run_stream(_read_profile_versions(spark, changes, group_keys), job, process_batch)
    return counts


def profile_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return the final profiles from the republished changelog."""
    with Replay(spark, data_dir) as replay:
        return run_profile_snapshot(spark, replay["profile_changes"], replay.job).read()


def customer_cdc_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return the customer table with all changes applied."""
    with Replay(spark, data_dir) as replay:
        sources = replay["customers"], replay["profile_changes"]
        return run_customer_cdc_apply(spark, *sources, replay.job).read()


def customer_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile version in a dataset with its validity interval."""
    changes = get_table_path(data_dir, "profile_changes")
    return run_customer_profile_history(spark, changes, new_scratch_path(spark))


def customers_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return the final customer counts per region and segment."""
    with Replay(spark, data_dir) as replay:
        return run_customers_per_region(
            spark, replay["profile_changes"], replay.job
        ).read()
