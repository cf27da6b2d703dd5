"""Numeric helpers that return null instead of raising and round monetary amounts only once."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    cos,
    format_string,
    lit,
    radians,
    regexp_replace,
    sin,
    sqrt,
    try_divide,
    when,
)

from tidewheel.functions.columns import ColumnLike, as_column

EARTH_RADIUS_KM = 6371.0


def is_finite(value: ColumnLike) -> Column:
    """Check that `value` is neither NaN nor infinite. Null input returns null.

    A single comparison covers both cases because Spark orders NaN above infinity.
    """
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def decimal_literal(number: float) -> Column:
    """Create an exact decimal literal, so that `decimal_literal(0.3) * 10` is exactly 3."""
    return lit(Decimal(str(number)))


def to_cents(amount: ColumnLike) -> Column:
    """Convert a two-decimal amount to integer cents, which window functions sum much faster."""
    return (as_column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnLike) -> Column:
    """Convert integer cents to a two-decimal amount. This is the inverse of `to_cents`."""
    return (as_column(cents) * decimal_literal(0.01)).cast("decimal(20,2)")


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return try_divide(as_column(numerator).cast("double"), as_column(denominator))


def rounded_ratio(
    numerator: ColumnLike, denominator: ColumnLike, decimal_type: str
) -> Column:
    """Divide an amount or count by a count, rounding half away from zero to `decimal_type`.

    Uses decimal division because floating-point error can round ties the wrong way. Returns null
    if the denominator is zero or the result overflows the type.
    """
    quotient = try_divide(
        as_column(numerator).cast("decimal(22,2)"),
        as_column(denominator).cast("decimal(19,0)"),
    )
    return quotient.try_cast(decimal_type)


def deviation(z_score: ColumnLike) -> Column:
    """Return the absolute z-score, rounded to nine decimal places.

    Rounding prevents floating-point error from pushing a score across a threshold.
    """
    return F.round(F.abs(z_score), 9)


def format_double(value: ColumnLike) -> Column:
    """Format a double with the fewest digits that round-trip, such as `80.0` or `1.0E7`.

    Before Java 19, casting some large values to string produces extra digits: 2.0E23 becomes
    1.9999999999999998E23.
    """
    value = as_column(value)
    text = value.cast("string")
    candidates = []
    for precision in (14, 15):
        rounded = format_string(f"%.{precision}E", value)
        normalized = regexp_replace(rounded, r"(\.\d+?)0*E\+?(-?)0*", "$1E$2")
        candidates.append(
            when(text.contains("E") & (rounded.try_cast("double") == value), normalized)
        )
    return coalesce(*candidates, text)


def great_circle_km(
    from_lat: ColumnLike, from_lon: ColumnLike, to_lat: ColumnLike, to_lon: ColumnLike
) -> Column:
    """Return the haversine distance in kilometres between two points given in degrees."""
    lat_1, lon_1, lat_2, lon_2 = map(radians, (from_lat, from_lon, to_lat, to_lon))
    lat_term = F.pow(sin((lat_2 - lat_1) / 2), 2)
    lon_term = cos(lat_1) * cos(lat_2) * F.pow(sin((lon_2 - lon_1) / 2), 2)
    haversine = lat_term + lon_term
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )
