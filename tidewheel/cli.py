"""Command-line interface. Each job's options are derived from its `run_<job>` signature."""

import argparse
import dataclasses
import inspect
import re
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tidewheel.functions.avro import AvroField, parse_schema
from tidewheel.functions.time import DAY, HOUR, MILLISECOND, MINUTE, SECOND
from tidewheel.jobs import get_entry_points, get_replays
from tidewheel.session import build_session
from tidewheel.sinks import Sink
from tidewheel.sinks.jdbc import JdbcSink
from tidewheel.sinks.kafka import KafkaSink
from tidewheel.sinks.tables import open_table, store
from tidewheel.sources import LookupLog, StreamSource, TableSource
from tidewheel.sources.files import FileSource
from tidewheel.sources.jdbc import Database, JdbcTable
from tidewheel.sources.kafka import KafkaTopic
from tidewheel.streaming.quarantine import quarantining

NOTATION_HELP = """\
SOURCE    a Parquet path, json:PATH, csv:PATH, kafka://SERVERS/TOPIC or jdbc:URL#TABLE
SINK      kafka://SERVERS/TOPIC or jdbc:URL#TABLE, followed by (KEY,KEY) for a keyed one
DURATION  such as 500ms, 5s, 30m, 1h or 30d; 'off' lifts a lateness limit
TIME      ISO 8601, in UTC unless it names an offset

A topic may be followed by ?NAME=VALUE&NAME=VALUE. Any topic takes kafka.SETTING for a client
setting, and client_config=FILE for a properties file of them, which keeps passwords off the command
line. A source also takes start, records_per_batch, key_column, key_format, deleted_column,
time_column and avro.ID=FILE, and a sink key_format. What a source cannot decode goes to
OUTPUT/_quarantine."""

_DURATION_UNITS = {"ms": MILLISECOND, "s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}
_KAFKA_URL_PATTERN = r"kafka://([^/]+)/([\w.,-]+)(?:\?(.*))?"
_KAFKA_RECORD_OPTIONS = "key_column", "key_format", "deleted_column", "time_column"
_JDBC_TABLE_PATTERN = r"(jdbc:.+)#([\w.]+)"
_KEYED_ADDRESS_PATTERN = r"(?s)(.*?)(?:\(([^()]*)\))?"


def parse_duration(text: str) -> timedelta:
    """Parse a duration such as `5s` or `30m`."""
    match = re.fullmatch(rf"(\d+)({'|'.join(_DURATION_UNITS)})", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a duration such as 5s or 30m"
        )
    return int(match[1]) * _DURATION_UNITS[match[2]]


def parse_optional_duration(text: str) -> timedelta | None:
    """Parse a duration, returning None for `off`."""
    return None if text == "off" else parse_duration(text)


def parse_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def parse_source(text: str) -> FileSource | KafkaTopic | JdbcTable:
    """Parse a source address into a file source, Kafka topic or JDBC table."""
    if match := re.fullmatch(_KAFKA_URL_PATTERN, text):
        allowed_keys = "start", "records_per_batch", *_KAFKA_RECORD_OPTIONS
        settings = _parse_topic_settings(match[3], allowed_keys, takes_schemas=True)
        if "records_per_batch" in settings:
            settings["records_per_batch"] = int(settings["records_per_batch"])
        return KafkaTopic(match[1], match[2], **settings)
    if match := re.fullmatch(_JDBC_TABLE_PATTERN, text):
        return JdbcTable(Database(match[1]), match[2])
    if match := re.fullmatch("(json|csv|orc|avro):(.+)", text):
        return FileSource(match[2], match[1])
    return FileSource(text)


def parse_sink(text: str) -> Sink:
    """Parse a Kafka or JDBC sink address, with optional key columns in parentheses."""
    address, keys = re.fullmatch(_KEYED_ADDRESS_PATTERN, text).groups()
    keys = keys.split(",") if keys else []
    if match := re.fullmatch(_KAFKA_URL_PATTERN, address):
        settings = _parse_topic_settings(match[3], ["key_format"])
        raw_key = settings.pop("key_format", "json") == "raw"
        return KafkaSink(match[1], match[2], keys, raw_key, **settings)
    if match := re.fullmatch(_JDBC_TABLE_PATTERN, address):
        return JdbcSink(Database(match[1]), match[2], keys)
    raise argparse.ArgumentTypeError(
        f"{text!r} is neither a topic nor a database table"
    )


def read_avro_schema(path: str) -> list[AvroField]:
    """Read a record schema from an `.avsc` file and return its fields."""
    return parse_schema(Path(path).read_text(encoding="utf-8"))


def _parse_topic_settings(
    query: str | None, allowed_keys: Sequence[str], takes_schemas: bool = False
) -> dict:
    client_options = {}
    settings = {"client_options": client_options}
    for pair in query.split("&") if query else []:
        name, _, value = map(unquote, pair.partition("="))
        if name in allowed_keys:
            settings[name] = value
        elif name.startswith("kafka."):
            client_options[name.removeprefix("kafka.")] = value
        elif name == "client_config":
            properties = Path(value).read_text(encoding="utf-8").replace("\\\n", "")
            client_options.update(
                re.findall(r"^\s*([\w.]+)\s*=[ \t]*(.*?)\s*$", properties, re.MULTILINE)
            )
        elif takes_schemas and (match := re.fullmatch(r"avro\.(\d+)", name)):
            settings.setdefault("avro_schemas", {})[int(match[1])] = read_avro_schema(
                value
            )
        else:
            raise argparse.ArgumentTypeError(f"this topic has no setting {name!r}")
    return settings


class _KeyValueAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes NAME=VALUE pairs")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


# Parameters of unlisted types, such as functions and models, can only be passed from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {"metavar": "TEXT"},
    str | None: {"metavar": "TEXT"},
    int: {"type": int, "metavar": "N"},
    int | None: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "X"},
    float | None: {"type": float, "metavar": "X"},
    bool: {"action": "store_true"},
    timedelta: {"type": parse_duration, "metavar": "DURATION"},
    timedelta | None: {"type": parse_optional_duration, "metavar": "DURATION"},
    datetime: {"type": parse_time, "metavar": "TIME"},
    datetime | None: {"type": parse_time, "metavar": "TIME"},
    StreamSource: {"type": parse_source, "metavar": "SOURCE"},
    LookupLog: {"type": parse_source, "metavar": "SOURCE"},
    TableSource: {"type": parse_source, "metavar": "SOURCE"},
    Sequence[str]: {"nargs": "+", "metavar": "TEXT"},
    Sequence[AvroField]: {"type": read_avro_schema, "metavar": "AVSC_FILE"},
    Sequence[Sink]: {"type": parse_sink, "nargs": "+", "metavar": "SINK"},
    Mapping[str, str]: {
        "action": _KeyValueAction,
        "nargs": "+",
        "metavar": "NAME=VALUE",
    },
}


def _is_option_group(annotation: type) -> bool:
    """Return whether `annotation` is a dataclass whose fields can all become CLI options."""
    return dataclasses.is_dataclass(annotation) and all(
        field.type in _ARGPARSE_KWARGS_BY_TYPE
        for field in dataclasses.fields(annotation)
    )


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, parameter in inspect.signature(target).parameters.items():
        if _is_option_group(parameter.annotation):
            _add_options(parser, parameter.annotation)
        elif parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE:
            required = parameter.default is parameter.empty
            show_default = isinstance(parameter.default, int | float | timedelta)
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=required,
                default=argparse.SUPPRESS,
                help=f"default: {parameter.default}" if show_default else None,
                **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
            )


def _build_arguments(target: Callable, options: dict[str, object]) -> dict[str, object]:
    arguments = {}
    for name, parameter in inspect.signature(target).parameters.items():
        if _is_option_group(parameter.annotation):
            arguments[name] = parameter.annotation(
                **_build_arguments(parameter.annotation, options)
            )
        elif name in options:
            arguments[name] = options[name]
    return arguments


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tidewheel", description="Event analytics jobs on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    jobs = commands.add_parser("run", help="run a job on its sources")
    jobs = jobs.add_subparsers(dest="name", required=True, metavar="JOB")
    for name, entry_point in get_entry_points().items():
        description = inspect.getdoc(entry_point)
        job_parser = jobs.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=NOTATION_HELP,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(job_parser, entry_point)

    replay_parser = commands.add_parser(
        "replay", help="compute a result over a captured dataset"
    )
    replay_parser.add_argument(
        "name", choices=get_replays(), metavar="NAME", help="one of: %(choices)s"
    )
    replay_parser.add_argument(
        "data_dir", help="a folder with one <table>.parquet per input"
    )
    show_parser = commands.add_parser(
        "show", help="read the current content of a job's output"
    )
    show_parser.add_argument("table", help="the folder of the table")
    superseded_parser = commands.add_parser(
        "superseded", help="list a table's folders that no read needs"
    )
    superseded_parser.add_argument("table", help="the folder of the table")
    for subparser in (replay_parser, show_parser):
        subparser.add_argument(
            "--export", metavar="PATH", help="write all rows to new Parquet files"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"tidewheel {options.command}"
    )
    if options.command == "run":
        entry_point = get_entry_points()[options.name]
        _run_entry_point(
            spark, entry_point, _build_arguments(entry_point, vars(options))
        )
    elif options.command == "superseded":
        for directory in open_table(spark, options.table).superseded():
            print(directory)
    elif options.command == "replay":
        _show_or_export(
            get_replays()[options.name](spark, options.data_dir), options.export
        )
    else:
        _show_or_export(open_table(spark, options.table).read(), options.export)


def _run_entry_point(
    spark: SparkSession, entry_point: Callable, arguments: dict[str, object]
) -> None:
    # The `records` source is passed to the job undecoded, so the job handles its malformed records.
    topics = {
        name: source
        for name, source in arguments.items()
        if isinstance(source, KafkaTopic) and name != "records"
    }
    with (
        quarantining(spark, topics, arguments["job"])
        if "job" in arguments
        else nullcontext()
    ):
        entry_point(spark, **arguments)


def _show_or_export(df: DataFrame, export_path: str | None) -> None:
    if export_path:
        store(df, export_path)
    else:
        df.show(truncate=40)
