"""Column expressions for arrays of spans: structs of `kind`, `start` and `end` in code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from tidewheel.functions.columns import ColumnLike, as_column


def format_spans(spans: ColumnLike) -> Column:
    """Format spans as comma-separated `kind:start:end` in input order, or '' if there are none."""
    parts = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return concat_ws(",", parts)


def count_spans_of_kind(spans: ColumnLike, kind: str) -> Column:
    """Count the spans of the given kind."""
    count = array_size(F.filter(spans, lambda span: span.kind == kind))
    return coalesce(count, lit(0)).cast("long")


def redact(text: ColumnLike, spans: ColumnLike) -> Column:
    """Replace each span with `[kind]`. Overlapping spans are merged and use the first's kind."""
    text = as_column(text)
    sortable_spans = transform(
        spans, lambda span: struct(span.start, span.end, span.kind)
    )
    sorted_spans = sort_array(
        sortable_spans.cast("array<struct<start: int, end: int, kind: string>>")
    )

    def make_state(output: Column, offset: Column) -> Column:
        return struct(output.alias("written"), offset.alias("read"))

    def redact_span(acc: Column, span: Column) -> Column:
        gap = text.substr(acc.read + 1, span.start - acc.read)
        with_placeholder = concat(acc.written, gap, lit("["), span.kind, lit("]"))
        output = when(span.start < acc.read, acc.written).otherwise(with_placeholder)
        return make_state(output, greatest(acc.read, span.end))

    def append_tail(acc: Column) -> Column:
        return concat(acc.written, substr(text, acc.read + 1))

    return coalesce(
        aggregate(sorted_spans, make_state(lit(""), lit(0)), redact_span, append_tail),
        text,
    )
