"""Running word counts over a text stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from tidewheel import schemas
from tidewheel.functions.text import ascii_words, unicode_words
from tidewheel.replay import Replay
from tidewheel.sinks.tables import KeyedTable, Layout
from tidewheel.sources import StreamSource, read_stream
from tidewheel.streaming.job import JobConfig
from tidewheel.streaming.publish import upsert_stream

TOKENIZERS = {"ascii": ascii_words, "unicode": unicode_words}


def count_words(documents: DataFrame, tokenizer: str = "ascii") -> DataFrame:
    """Count each word in `text`, in batch or streaming mode. Rows without text are ignored."""
    words = documents.select(explode(TOKENIZERS[tokenizer]("text")).alias("word"))
    return words.groupBy("word").count()


def run_word_counts(
    spark: SparkSession,
    documents: StreamSource,
    job: JobConfig,
    tokenizer: str = "ascii",
) -> KeyedTable:
    """Upsert each word's count, with the word as raw key and a JSON value."""
    stream = read_stream(spark, documents, schemas.DOCUMENTS, fill_cores=True)
    return upsert_stream(
        count_words(stream, tokenizer), job, ["word"], Layout.RAW_KEY_RECORDS
    )


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset's documents and return the final word counts, using the ASCII tokenizer."""
    with Replay(spark, data_dir) as replay:
        return run_word_counts(spark, replay["documents"], replay.job).read()


def word_counts_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset's documents and return the final word counts, using the Unicode tokenizer."""
    with Replay(spark, data_dir) as replay:
        return run_word_counts(spark, replay["documents"], replay.job, "unicode").read()
