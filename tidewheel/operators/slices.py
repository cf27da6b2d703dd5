"""Range-partition the rows of hot keys into slices of similar size."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tidewheel.functions.columns import ColumnLike, as_column
from tidewheel.session import get_parallelism

SLICE = "_slice"
MIN_SLICE_ROWS_SETTING = "spark.tidewheel.minSliceRows"

_DEFAULT_MIN_SLICE_ROWS = 5000
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries for hot keys, i.e. keys with too many rows for a single task.

    There are only a few boundaries per task slot, regardless of data size. Rows with equal sort
    keys always fall in the same slice.
    """

    is_hot: Column
    place: Column
    cuts: Column
    cut_count: int

    @classmethod
    def choose(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
    ) -> Self | None:
        """Choose boundaries from a bounded-size sample, as a range partitioner does.

        Returns None if there are no hot keys.
        """
        spark = df.sparkSession
        min_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS))
        )
        row_count = df.count()
        rows_per_slice = max(
            row_count // (_SLICES_PER_TASK * get_parallelism(spark)), min_rows
        )
        if row_count < 2 * rows_per_slice:
            return None

        key_hash = xxhash64(*keys or [lit(0)])
        sort_key = as_sort_key([key_hash, *order_by])
        samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
        samples = df.sample(fraction=samples_per_slice / rows_per_slice, seed=0).select(
            sort_key.alias("place")
        )
        boundary_count, boundaries_json, hot_key_hashes = (
            samples.groupBy("place.c0")
            .agg(sort_array(collect_list("place")).alias("places"))
            .filter(f"size(places) >= {2 * samples_per_slice}")
            .selectExpr("posexplode(places) AS (rank, place)")
            .filter(f"rank % {samples_per_slice} = {samples_per_slice - 1}")
            .selectExpr(
                "count(*)", "to_json(collect_list(place))", "collect_set(place.c0)"
            )
            .first()
        )
        if boundary_count == 0:
            return None
        sort_key_type = samples.schema["place"].dataType.toNullable()
        boundaries = sort_array(
            from_json(lit(boundaries_json), ArrayType(sort_key_type))
        )
        return cls(
            key_hash.isin(hot_key_hashes),
            sort_key.cast(sort_key_type),
            boundaries,
            boundary_count,
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add `_slice`: the number of boundaries before the row for hot keys, otherwise null.

        The binary search is unrolled into one projection per step, because projections support
        code generation and lambda expressions do not.
        """
        slice_id = col(SLICE)
        df = df.withColumn(SLICE, when(self.is_hot, 0))
        df = df.withColumn("_place", when(slice_id.isNotNull(), self.place))
        for bit in reversed(range(self.cut_count.bit_length())):
            candidate_id = slice_id + (1 << bit)
            is_past_boundary = get(self.cuts, candidate_id - 1) < col("_place")
            df = df.withColumn(
                SLICE, when(is_past_boundary, candidate_id).otherwise(slice_id)
            )
        return df.drop("_place")


def as_sort_key(columns: Sequence[ColumnLike]) -> Column:
    """Build a struct that sorts lexicographically by `columns`."""
    return struct(
        *(as_column(column).alias(f"c{n}") for n, column in enumerate(columns))
    )
