"""File source for batch and streaming reads."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidewheel.filesystem import FileSystem
from tidewheel.session import ensure_parallelism

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Options for lossless round trips through text formats. In CSV, null is written as an empty field
# and an empty string as a quoted empty field.
WRITE_OPTIONS = {
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    "csv": {**_TIMESTAMP_OPTIONS, **_CSV_DIALECT},
}
READ_OPTIONS = {
    "json": {"timeZone": "UTC", "mode": "FAILFAST"},
    # The reader converts any value equal to `nullValue` to null, even if quoted. Use a random
    # sentinel so that empty strings and other real values are never read as null.
    "csv": {
        **_CSV_DIALECT,
        "timeZone": "UTC",
        "mode": "FAILFAST",
        "multiLine": "true",
        "nullValue": uuid.uuid4().hex,
    },
}


@dataclass(frozen=True)
class FileSource:
    """A file or directory of files in any format that the session supports.

    `files_per_batch` limits the number of files per micro-batch (`maxFilesPerTrigger`).
    """

    path: str
    format: str = "parquet"
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the existing files as a batch DataFrame."""
        return spark.read.load(
            self.path, self.format, schema, **READ_OPTIONS.get(self.format, {})
        )

    def stream(
        self, spark: SparkSession, schema: str, fill_cores: bool = False
    ) -> DataFrame:
        """Read the files as a stream, processing each file once, oldest first."""
        options = dict(READ_OPTIONS.get(self.format, {}))
        if self.files_per_batch:
            options["maxFilesPerTrigger"] = str(self.files_per_batch)
        df = spark.readStream.load(self._pattern(spark), self.format, schema, **options)
        return (
            ensure_parallelism(df, like=self.read(spark, schema)) if fill_cores else df
        )

    def _pattern(self, spark: SparkSession) -> str:
        """Convert a single-file path to a glob, as Spark streams only from a directory or glob."""
        parent_dir, sep, name = self.path.rpartition("/")
        is_file = FileSystem(spark, self.path).is_file(self.path)
        return f"{parent_dir}{sep}{{{name}}}" if is_file else self.path
