"""Unsupervised record linkage weights (Fellegi and Sunter, 1969) without materializing pairs."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardloom.operators.reshape import union_by_name
from wardloom.operators.skew import split_by_block_size
from wardloom.sources.storage import checkpoint, release_checkpoints


@dataclass(frozen=True)
class MixtureModel:
    """The match prior and per-field agreement probabilities for matches (m) and non-matches (u)."""

    match_share: float
    m: np.ndarray
    u: np.ndarray


def agreement_flags(field_count: int) -> np.ndarray:
    """Return a pattern-by-field boolean agreement matrix. Bit ``i`` of a pattern is field ``i``."""
    return (np.arange(2**field_count)[:, None] >> np.arange(field_count)) & 1 == 1


def count_agreement_patterns(
    df: DataFrame, blocking_key: str, fields: Sequence[str]
) -> list[int]:
    """For each pattern, count the pairs sharing ``blocking_key`` that agree on exactly its fields.

    Nulls never agree. A group of n rows with equal values in some fields contains n(n-1)/2 pairs
    that agree on at least those fields, so group sizes and inclusion-exclusion give exact counts.
    Rows are exploded by pattern after the shuffle, unless their block is too large for one task.
    Only one count per pattern is collected to the driver.
    """
    patterns = range(2 ** len(fields))
    in_pattern = {
        name: F.getbit("pattern", F.lit(bit)) == 1 for bit, name in enumerate(fields)
    }

    def count_by_group(subset_df: DataFrame) -> DataFrame:
        exploded_df = subset_df.withColumn("pattern", F.explode(F.lit(list(patterns))))
        for name in fields:
            exploded_df = exploded_df.filter(
                ~in_pattern[name] | F.col(name).isNotNull()
            )
        masked_cols = (
            F.when(in_pattern[name], F.col(name)).alias(name) for name in fields
        )
        return exploded_df.groupBy("pattern", blocking_key, *masked_cols).count()

    checkpoint_df = checkpoint(df.select(blocking_key, *fields))
    groups_df = union_by_name(
        map(
            count_by_group,
            split_by_block_size(checkpoint_df, blocking_key, len(patterns)),
        )
    )
    size = F.col("count").cast("decimal(18,0)")
    ordered_pair_counts = dict(
        groups_df.groupBy("pattern").agg(F.sum(size * (size - 1))).collect()
    )
    release_checkpoints(checkpoint_df)

    inclusive_counts = [
        int(ordered_pair_counts.get(pattern, 0)) // 2 for pattern in patterns
    ]
    return [
        sum(
            (-1) ** (superset ^ pattern).bit_count() * inclusive_counts[superset]
            for superset in patterns
            if superset & pattern == pattern
        )
        for pattern in patterns
    ]


def fit_mixture(
    counts: Sequence[int], initial_model: MixtureModel, iterations: int
) -> MixtureModel:
    """Fit the model to the output of `count_agreement_patterns` by expectation-maximization.

    Assumes that fields are conditionally independent given match status.
    """
    is_observed = np.array(counts, dtype=float) > 0
    pair_counts = np.array(counts, dtype=float)[is_observed]
    agrees = agreement_flags(len(initial_model.m))[is_observed]

    def compute_likelihood(probabilities: np.ndarray) -> np.ndarray:
        return np.where(agrees, probabilities, 1 - probabilities).prod(axis=1)

    def estimate_rates(weights: np.ndarray, fallback: np.ndarray) -> np.ndarray:
        return (
            np.clip(weights @ agrees / weights.sum(), 0, 1)
            if weights.any()
            else fallback
        )

    model = initial_model
    for _ in range(iterations):
        p_match = model.match_share * compute_likelihood(model.m)
        p_non_match = (1 - model.match_share) * compute_likelihood(model.u)
        matches = pair_counts * p_match / (p_match + p_non_match)
        non_matches = pair_counts * p_non_match / (p_match + p_non_match)
        model = MixtureModel(
            matches.sum() / pair_counts.sum(),
            estimate_rates(matches, model.m),
            estimate_rates(non_matches, model.u),
        )
    return model
