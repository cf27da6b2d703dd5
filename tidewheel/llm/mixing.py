"""Mix a corpus to target token shares by iterative proportional fitting (Deming and Stephan, 1940).

Targets are given separately for each dimension, such as source, language and topic, and they
interact: upweighting a source also upweights its languages. Raking finds one factor per value so
that their products meet all targets at once and otherwise preserve the corpus's proportions. The
product, capped at 1, is the sampling probability for each document in that stratum.

Spark aggregates token counts per stratum, and only that table is fitted: on the driver if it is
small, and otherwise by running the same iterations as distributed joins.
"""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tidewheel.llm.frames import ScratchDir, materialize, hash_uniform
from tidewheel.operators.joins import join_null_safe, union_by_name

_TOLERANCE = 1e-7
_MAX_ITERATIONS = 2000
_MAX_WEIGHT = 1e100


@dataclass(frozen=True)
class PowerSmoothing:
    """A target that raises the current shares to `power`: 1 keeps them, and 0 makes them uniform."""

    power: float


# Explicit weights need not sum to 1. Unlisted values get a share of 0.
Target = Mapping[object, float] | PowerSmoothing


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling probabilities for each stratum.

    `strata` has the dimension columns, then the token count, then the sampling probability.
    `deviation` is the maximum absolute error between any value's expected and target share.
    """

    dimensions: tuple[str, ...]
    strata: DataFrame
    deviation: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        targets: Mapping[str, Target],
        budget: float,
        tokens: str = "n_tokens",
        local_strata: int = 500_000,
    ) -> Self:
        """Fit probabilities that sample the fraction `budget` of all tokens, split by `targets`.

        Null is a regular dimension value, and null or negative token counts are treated as 0. The
        weight of a value with no tokens is redistributed to the others. Sampling is without
        replacement, so a target can be infeasible; the closest fit found is then returned with a
        warning. Empty input has no strata. Up to `local_strata` strata are collected to the driver
        and broadcast; larger tables are fitted in Spark, with the same result.
        """
        if not 0 < budget <= 1 or not targets:
            raise ValueError(
                "a mixture needs a target, and a budget above 0 and at most 1"
            )
        explicit_targets = (
            target
            for target in targets.values()
            if not isinstance(target, PowerSmoothing)
        )
        if any(weight < 0 for target in explicit_targets for weight in target.values()):
            raise ValueError("target weights cannot be negative")
        token_sum = F.sum(greatest(col(tokens), lit(0)).cast("double"))
        aliased_targets = {
            f"value_{i}": target for i, target in enumerate(targets.values())
        }
        with ScratchDir(docs.sparkSession) as scratch:
            token_counts = scratch.store(
                docs.groupBy(*targets).agg(token_sum).toDF(*aliased_targets, "tokens")
            )
            if token_counts.count() <= local_strata:
                strata, deviation = _fit_in_memory(
                    token_counts, aliased_targets, budget
                )
            else:
                strata, deviation = _fit_by_joins(
                    token_counts, aliased_targets, budget, scratch
                )
        if deviation > 1e-4:
            warnings.warn(
                f"the corpus cannot meet the targets: one share is {deviation:.1%} off"
            )
        return cls(tuple(targets), strata, deviation)

    def draw(self, docs: DataFrame, seed: int = 0, output: str = "mix") -> DataFrame:
        """Add a struct column `output` with each row's `probability` and `sampled` flag.

        Sampling hashes `doc_id` and `seed`, so it is stable across retries and repartitioning, and
        rows with the same id, including null, get the same random draw. Strata not seen during
        fitting are never sampled.
        """
        strata = self.strata.toDF(*self.strata.columns)
        join_conditions = [
            docs[name].eqNullSafe(strata[i]) for i, name in enumerate(self.dimensions)
        ]
        probability = coalesce(strata["probability"], lit(0.0))
        is_sampled = hash_uniform(docs["doc_id"], seed) < probability
        result = struct(probability.alias("probability"), is_sampled.alias("sampled"))
        return docs.join(strata, join_conditions, "left").select(
            docs["*"], result.alias(output)
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the rows sampled by `draw`, with the input schema. Any column names are safe."""
        temp_col = "_" * (1 + max(map(len, docs.columns)))
        return (
            self.draw(docs, seed, temp_col)
            .filter(col(temp_col)["sampled"])
            .drop(temp_col)
        )


def rake(
    masses: np.ndarray, margins: list[tuple[np.ndarray, np.ndarray]], budget: float
) -> tuple[np.ndarray, float]:
    """Return each cell's sampling probability and the largest remaining error in any share.

    Each margin holds the cells' category codes for one dimension and the target share of each code.
    """
    if masses.sum() == 0:
        return np.full(len(masses), float(budget)), 0.0
    masses = masses / (budget * masses.sum())
    weights = np.full(len(masses), float(budget))

    def compute_shares(codes: np.ndarray) -> np.ndarray:
        return np.bincount(codes, masses * np.minimum(weights, 1))

    for _ in range(_MAX_ITERATIONS):
        previous = np.minimum(weights, 1)
        for codes, shares in margins:
            current_shares = compute_shares(codes)
            is_nonzero = current_shares > 1 / _MAX_WEIGHT
            factors = np.divide(
                shares, current_shares, out=np.zeros_like(shares), where=is_nonzero
            )
            weights = np.minimum(weights * factors[codes], _MAX_WEIGHT)
        deviation = max(
            np.abs(compute_shares(codes) - shares).max() for codes, shares in margins
        )
        if _has_converged(deviation, np.abs(np.minimum(weights, 1) - previous).max()):
            break
    return np.minimum(weights, 1), float(deviation)


def _has_converged(deviation: float, max_delta: float) -> bool:
    """Return whether the targets are met or the probabilities have stopped changing."""
    return min(deviation, 1e3 * max_delta) < _TOLERANCE


def _fit_in_memory(
    token_counts: DataFrame, targets: Mapping[str, Target], budget: float
) -> tuple[DataFrame, float]:
    strata = token_counts.orderBy(*targets).toArrow()
    masses, margins = strata["tokens"].to_numpy(), []
    for dimension, target in targets.items():
        encoded = strata[dimension].combine_chunks().dictionary_encode("encode")
        codes = encoded.indices.to_numpy()
        shares = _target_shares(
            target, encoded.dictionary.to_pylist(), np.bincount(codes, masses)
        )
        margins.append((codes, shares))
    probabilities, deviation = rake(masses, margins, budget)
    fitted = strata.append_column("probability", [probabilities])
    return broadcast(token_counts.sparkSession.createDataFrame(fitted)), deviation


def _target_shares(target: Target, values: list, masses: np.ndarray) -> np.ndarray:
    if isinstance(target, PowerSmoothing):
        weights = masses**target.power
    else:
        weights = np.array([target.get(value, 0) for value in values], float)
    weights = np.where(masses > 0, weights, 0.0)
    return weights / (weights.sum() or 1)


def _fit_by_joins(
    token_counts: DataFrame,
    targets: Mapping[str, Target],
    budget: float,
    scratch: ScratchDir,
) -> tuple[DataFrame, float]:
    """Run the `rake` algorithm in Spark: each step aggregates one margin and joins it back."""
    total_tokens = token_counts.agg(F.sum("tokens")).first()[0]
    if not total_tokens:
        return (
            materialize(token_counts.withColumn("probability", lit(float(budget)))),
            0.0,
        )
    probability = least("weight", lit(1.0))
    current_share = F.sum(col("tokens") / (budget * total_tokens) * probability)

    def rescale(cells: DataFrame, dimension: str) -> DataFrame:
        factor = when(
            current_share > 1 / _MAX_WEIGHT, F.max(f"{dimension}_share") / current_share
        ).otherwise(0.0)
        joined = join_null_safe(
            cells, cells.groupBy(dimension).agg(factor.alias("factor")), [dimension]
        )
        weight = least(col("weight") * col("factor"), lit(_MAX_WEIGHT))
        return joined.withColumn("weight", weight).drop("factor")

    def compute_errors(cells: DataFrame, dimension: str) -> DataFrame:
        return cells.groupBy(dimension).agg(
            F.abs(current_share - F.max(f"{dimension}_share")).alias("miss")
        )

    cells = token_counts.withColumn("weight", lit(float(budget)))
    for dimension, target in targets.items():
        cells = join_null_safe(
            cells, _target_share_table(token_counts, dimension, target), [dimension]
        )
    for _ in range(_MAX_ITERATIONS):
        cells = cells.withColumn("before", probability)
        for dimension in targets:
            cells = scratch.store(rescale(cells, dimension))
        deltas = cells.select(F.abs(probability - col("before")).alias("move"))
        metrics = union_by_name(
            deltas, *(compute_errors(cells, dimension) for dimension in targets)
        )
        deviation, max_delta = metrics.agg(F.max("miss"), F.max("move")).first()
        if _has_converged(deviation, max_delta):
            break
    return (
        materialize(
            cells.select(*token_counts.columns, probability.alias("probability"))
        ),
        deviation,
    )


def _target_share_table(
    token_counts: DataFrame, dimension: str, target: Target
) -> DataFrame:
    """Return each distinct value of `dimension` with its target share in `<dimension>_share`."""
    values = token_counts.groupBy(dimension).agg(F.sum("tokens").alias("mass"))
    if isinstance(target, PowerSmoothing):
        values = values.withColumn("wanted", col("mass") ** target.power)
    else:
        schema = StructType([token_counts.schema[dimension]]).add("wanted", "double")
        weights = [(value, float(weight)) for value, weight in target.items()]
        weights_df = token_counts.sparkSession.createDataFrame(weights, schema)
        values = join_null_safe(values, weights_df, [dimension], "left")
    weight = zeroifnull(when(col("mass") > 0, col("wanted")))
    total_weight = values.agg(F.sum(weight)).first()[0]
    return values.select(
        dimension, (weight / (total_weight or 1)).alias(f"{dimension}_share")
    )
