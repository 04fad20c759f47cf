"""Sample a corpus to match target token shares on several margins at once, using raking.

Documents are aggregated into *cells*, one per combination of levels, such as source, language and
topic. Iterative proportional fitting rescales the cell weights to each margin in turn until they
converge. A cell's weight then gives the sampling probability of its documents. The algorithm uses
only DataFrame operations, so there is no limit on the number of levels.
"""

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardloom.llm.corpus import (
    DOC_KEY,
    WORD_PATTERN,
    key_columns,
    text_or_empty,
    anti_join_by_key,
)
from wardloom.llm.runtime import store
from wardloom.operators.skew import is_broadcastable, lookup_join
from wardloom.sources.storage import release_checkpoints

_SWEEPS_PER_STEP = 4
# Rake up to this many cells in a single partition, avoiding a shuffle per margin and sweep.
_CELLS_PER_TASK = 100_000
# Any weight above 1 means probability 1. The cap keeps weights finite.
_MAX_WEIGHT = 1e12


@dataclass(frozen=True)
class Margin:
    """A categorical document attribute and the target token share of each of its levels.

    ``level`` is an expression over the documents; null is treated as its own level. ``shares`` maps
    levels to relative weights, and omitted levels get zero. Without ``shares``, a level's weight is
    its token count raised to ``exponent``: 1 preserves the distribution and 0 makes it uniform.
    """

    name: str
    level: Column
    shares: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def share(self, level: Column, tokens: Column) -> Column:
        """Return the relative weight of a level with the given token count."""
        if self.shares is None:
            return F.pow(tokens, self.exponent)
        non_null_shares = {
            name: float(share)
            for name, share in self.shares.items()
            if name is not None
        }
        share_map = F.map_from_arrays(
            F.lit(list(non_null_shares)), F.lit(list(non_null_shares.values()))
        )
        level_share = F.coalesce(
            F.try_element_at(share_map.cast("map<string,double>"), level), F.lit(0.0)
        )
        return F.when(level.isNull(), float(self.shares.get(None, 0))).otherwise(
            level_share
        )


def vocabulary_topic(n_topics: int = 8) -> Column:
    """Derive a coarse topic id from a MinHash of a text's long words, for unlabelled corpora.

    Two texts get the same topic with a probability of at least the Jaccard similarity of their
    long-word sets. The topic is null for texts without long words.
    """
    long_words = F.regexp_extract_all(text_or_empty(), F.lit(r"\p{L}{8,}"), 0)
    return F.pmod(
        F.array_min(F.transform(long_words, lambda word: F.hash(word))), F.lit(n_topics)
    )


def standard_margins() -> list[Margin]:
    """Return the default margins, which upweight small sources, languages and topics."""
    return [
        Margin("source", F.col("source"), exponent=0.5),
        Margin("lang", F.col("lang"), exponent=0.7),
        Margin("topic", vocabulary_topic(), exponent=0.7),
    ]


def plan_mixture(
    docs: DataFrame,
    margins: Sequence[Margin] | None = None,
    budget: float = 0.5,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan for a mixture containing the fraction ``budget`` of all tokens.

    ``tokens`` is the per-document token count and defaults to the word count. Returns one row per
    input row: `DOC_KEY`, its level for each margin, ``n_tokens``, its sampling ``probability`` and
    a ``sampled`` flag. Sampling uses a hash of `DOC_KEY` and ``seed``, so it is deterministic
    across runs and duplicate rows, and supports null ids.

    Null and empty texts have no tokens and are sampled like the rest of their cell; a cell with no
    tokens gets probability 0. Long texts are not truncated. Columns not used by any margin are
    ignored, and empty input produces an empty result.
    """
    margins = standard_margins() if margins is None else margins
    if not margins or not 0 <= budget <= 1:
        raise ValueError("give at least one margin and a budget between 0 and 1")
    tokens = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        if tokens is None
        else tokens
    )
    doc_stats = store(
        docs.select(
            *key_columns(),
            F.array(*(margin.level.cast("string") for margin in margins)).alias("cell"),
            F.greatest(tokens, F.lit(0)).cast("long").alias("n_tokens"),
        )
    )
    cells = rake_to_margins(
        doc_stats.groupBy("cell").agg(F.sum("n_tokens").alias("tokens")),
        margins,
        budget,
    )
    with_probability = lookup_join(
        doc_stats, cells, ["cell"], "left", is_broadcastable(cells)
    )
    probability = F.coalesce("probability", F.lit(0.0))
    uniform_draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *DOC_KEY), 11) / float(
        2**53
    )
    return with_probability.select(
        *DOC_KEY,
        *(F.col("cell")[i].alias(margin.name) for i, margin in enumerate(margins)),
        "n_tokens",
        probability.alias("probability"),
        (uniform_draw < probability).alias("sampled"),
    )


def sample_mixture(
    docs: DataFrame,
    margins: Sequence[Margin] | None = None,
    budget: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return the rows sampled by `plan_mixture`, preserving all input columns."""
    return anti_join_by_key(
        docs, plan_mixture(docs, margins, budget, seed=seed).filter(~F.col("sampled"))
    )


def rake_to_margins(
    cells: DataFrame,
    margins: Sequence[Margin],
    budget: float,
    tolerance: float = 1e-5,
    max_sweeps: int = 60,
) -> DataFrame:
    """Fit a sampling ``probability`` for each ``cell`` with a positive ``tokens`` count.

    A cell is an array with one level per margin. Sampling is without replacement: a level too small
    for its target share is included in full, and the other levels fill the remaining budget.
    Fitting stops when a sweep changes every probability by less than ``tolerance``, or with a
    warning after ``max_sweeps``. Conflicting margins cannot all be satisfied.
    """
    non_empty_cells = cells.filter(F.col("tokens") > 0)
    fitted = _with_targets(non_empty_cells, margins, budget).withColumn(
        "weight", F.lit(1.0)
    )
    fits_single_partition = fitted.count() <= _CELLS_PER_TASK
    for _ in range(0, max_sweeps, _SWEEPS_PER_STEP):
        previous = fitted
        updated = fitted.coalesce(1) if fits_single_partition else fitted
        for _ in range(_SWEEPS_PER_STEP):
            updated = _run_raking_sweep(
                updated.withColumn("before", _sampling_probability()), len(margins)
            )
        fitted = store(updated)
        release_checkpoints(previous)
        if fitted.filter(
            F.abs(_sampling_probability() - F.col("before")) >= tolerance
        ).isEmpty():
            break
    else:
        warnings.warn(
            f"the margins are not met after {max_sweeps} sweeps", stacklevel=2
        )
    return fitted.select("cell", _sampling_probability().alias("probability"))


def _sampling_probability() -> Column:
    return F.least("weight", F.lit(1.0))


def _with_targets(
    cells: DataFrame, margins: Sequence[Margin], budget: float
) -> DataFrame:
    """Add ``level_<i>`` and its target token count, ``target_<i>``, for each margin."""
    for i, margin in enumerate(margins):
        level = F.col(f"level_{i}")
        available = F.sum("tokens").over(Window.partitionBy(level))
        cells = cells.withColumn(f"level_{i}", F.col("cell")[i]).withColumns(
            {f"share_{i}": margin.share(level, available), f"available_{i}": available}
        )
    cells, tokens = store(cells), F.col("tokens")
    margin_columns = [
        (F.col(f"share_{i}"), F.col(f"available_{i}")) for i in range(len(margins))
    ]

    def compute_next_scale(scale: float, share: Column, available: Column) -> Column:
        """Return tokens per unit share, redistributing the shortfall of levels exhausted at ``scale``."""
        has_capacity = available > share * scale
        remaining_budget = budget * F.sum(tokens) - F.sum(
            F.when(has_capacity, 0).otherwise(tokens)
        )
        remaining_shares = F.sum(F.when(has_capacity, share * tokens / available))
        return F.greatest(
            F.try_divide(remaining_budget, remaining_shares), F.lit(scale)
        )

    scales, changed = [0.0] * len(margins), True
    while changed:
        previous = scales
        scales = cells.agg(
            *map(compute_next_scale, scales, *zip(*margin_columns, strict=True))
        ).first()
        changed = not all(map(math.isclose, previous, scales))
    for i, (share, available) in enumerate(margin_columns):
        # A very large target gives an exhausted level probability 1 immediately, not asymptotically.
        target = share * scales[i]
        target = F.when(target < available, target).otherwise(available * _MAX_WEIGHT)
        cells = cells.withColumn(f"target_{i}", target).drop(
            f"share_{i}", f"available_{i}"
        )
    return cells


def _run_raking_sweep(cells: DataFrame, n_margins: int) -> DataFrame:
    for i in range(n_margins):
        expected_tokens = F.sum(F.col("tokens") * _sampling_probability()).over(
            Window.partitionBy(f"level_{i}")
        )
        factor = F.coalesce(
            F.try_divide(F.col(f"target_{i}"), expected_tokens), F.lit(0.0)
        )
        cells = cells.withColumn(
            "weight", F.least(F.col("weight") * factor, F.lit(_MAX_WEIGHT))
        )
    return cells
