"""Unicode-aware trimming, tokenising, phrase matching and message templates."""

import re
from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
)

from tidewheel.functions.columns import ColumnLike, as_column


def strip_whitespace(text: ColumnLike) -> Column:
    """`text` without leading and trailing Unicode white space; `trim` removes only spaces."""
    return regexp_extract(text, r"(?sU)\S(.*\S)?", 0)


def has_content(text: ColumnLike) -> Column:
    """True if `text` holds anything but Unicode white space; null for null."""
    return as_column(text).rlike(r"(?U)\S")


def split_on_whitespace(text: ColumnLike) -> Column:
    """The pieces of `text` between Unicode white space, unchanged."""
    return regexp_extract_all(text, lit(r"(?U)\S+"), 0)


def ascii_words(text: ColumnLike) -> Column:
    """Lower-case words between spaces and line ends, keeping only ASCII letters and digits.

    Other characters are deleted rather than split at: "Don't" gives "dont".
    """
    # The named class is ASCII only, and in the JVM many times faster than the same three ranges.
    kept = lower(regexp_replace(text, r"[^\p{Alnum}\s]", ""))
    return array_remove(split(replace(kept, lit("\n"), lit(" ")), " "), "")


def unicode_words(text: ColumnLike) -> Column:
    """Lower-case runs of Unicode word characters: "Don't" gives "don" and "t"."""
    return regexp_extract_all(lower(text), lit(r"(?U)\w+"), 0)


def contains_phrase(text: ColumnLike, phrases: Sequence[str]) -> Column:
    """True if one of `phrases` occurs literally, not touching a letter, number or underscore."""
    if not phrases:
        return lit(False)
    choices = "|".join(map(re.escape, phrases))
    return as_column(text).rlike(
        rf"(?<![\p{{L}}\p{{N}}_])(?:{choices})(?![\p{{L}}\p{{N}}_])"
    )


def render_template(template: str, **values: ColumnLike) -> Column:
    """Fill each `{name}` from `values`, or else from the column of that name.

    The result is null if any filled-in value is null.
    """
    pieces = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            pieces.append(lit(literal))
        if name:
            pieces.append(as_column(values.get(name, name)).cast("string"))
    return concat(*pieces)
