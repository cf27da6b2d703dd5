"""Output sinks. Every write carries a batch ID so that the sink can detect replayed batches."""

from typing import Protocol

from pyspark.sql import DataFrame

# Tombstone flag: marks the rows of a keyed batch that delete their key.
DELETED = "_deleted"


class Sink(Protocol):
    """A destination for batches, such as a file-backed table, a database table or a topic."""

    def write(self, rows: DataFrame, batch_id: int) -> None: ...
