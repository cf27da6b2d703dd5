"""Build user-assistant exchanges and model context windows from stored conversations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, size, struct

from tidewheel import schemas
from tidewheel.functions.text import render_template
from tidewheel.functions.time import get_run_time
from tidewheel.jobs.chat.requests import BOT_NAME
from tidewheel.operators.latest import first_by_key
from tidewheel.operators.ordered import KeyedOrdering, next_value
from tidewheel.plans.view import IncrementalView
from tidewheel.replay import CAPTURED_AT, load, get_table_path
from tidewheel.session import new_scratch_path
from tidewheel.sinks.tables import KeyedTable, Layout
from tidewheel.sources import StreamSource, TableSource, read_stream, read_table
from tidewheel.streaming.job import JobConfig
from tidewheel.streaming.maintain import maintain_views
from tidewheel.streaming.refresh import publish_snapshot

CONTEXT_TURNS = 4

_TURN_KEY = ["conv_id", "turn"]


def pair_exchanges(turns: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Pair each user turn with the assistant turn directly after it, ignoring other roles."""
    dialogue_turns, ordering = _deduplicate_and_order_turns(
        turns.filter("role IN ('user', 'assistant')")
    )
    return (
        ordering.scan(dialogue_turns, following=next_value(struct("role", "text")))
        .filter("role = 'user' AND following.role = 'assistant'")
        .select(
            *_TURN_KEY,
            col("text").alias("user_input"),
            col("following.text").alias("bot_response"),
            lit(BOT_NAME).alias("bot_name"),
            get_run_time(as_of).alias("timestamp"),
        )
    )


def with_context(turns: DataFrame, count: int = CONTEXT_TURNS) -> DataFrame:
    """Add up to `count` preceding turns to each turn as `role: text` lines, oldest first."""
    unique_turns, ordering = _deduplicate_and_order_turns(turns)
    return ordering.preceding(
        unique_turns, render_template("{role}: {text}"), count, "earlier"
    ).select(
        *_TURN_KEY,
        "role",
        size("earlier").alias("context_turns"),
        array_join("earlier", "\n").alias("context"),
    )


def _deduplicate_and_order_turns(turns: DataFrame) -> tuple[DataFrame, KeyedOrdering]:
    """Drop incomplete turns, deduplicate by turn key, and return the rows with their ordering.

    Among duplicates, the row that sorts first by role and text is kept.
    """
    complete_turns = turns.dropna(subset=["turn", "role", "text"])
    ordering = KeyedOrdering.fit(turns, ["conv_id"], ["turn"])
    return first_by_key(complete_turns, _TURN_KEY, ["role", "text"]), ordering


def run_conversation_log(
    spark: SparkSession,
    conversations: TableSource,
    output: str,
    as_of: datetime | None = None,
) -> KeyedTable:
    """Publish each exchange as a keyed JSON record. Subsequent runs write only the changes."""
    log_table = KeyedTable(spark, output, _TURN_KEY, Layout.JSON_RECORDS)
    exchanges = pair_exchanges(
        read_table(spark, conversations, schemas.CONVERSATIONS), as_of
    )
    publish_snapshot(log_table, exchanges, stamps=["timestamp"])
    return log_table


def run_conversation_context_windows(
    spark: SparkSession,
    conversations: StreamSource,
    job: JobConfig,
    count: int = CONTEXT_TURNS,
) -> KeyedTable:
    """Incrementally maintain each turn's context window, handling out-of-order turns."""
    view = IncrementalView(
        lambda turns: with_context(turns, count), scope=["conv_id"], identity=["turn"]
    )
    return maintain_views(
        read_stream(spark, conversations, schemas.CONVERSATIONS), job, view
    )


def conversation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return the logged exchanges."""
    conversations_path = get_table_path(data_dir, "conversations")
    log_table = run_conversation_log(
        spark, conversations_path, new_scratch_path(spark), CAPTURED_AT
    )
    return log_table.read().withColumnRenamed("timestamp", "logged_at")


def conversation_context_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turn in a dataset with up to four preceding turns as context."""
    return with_context(load(spark, data_dir, "conversations"))
