"""Approximate statistics from mergeable sketches, whose size is independent of the row count."""

import math
from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.functions.coded import consent_status
from wardloom.functions.text import search_form
from wardloom.operators.reshape import union_by_name
from wardloom.plans import cleaning, identity
from wardloom.plans.population import Population
from wardloom.sources.layouts import EXTRACT_COLUMNS, Tables

# Distinct-count sketches keep 2**14 entries, for a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
ALL_TOWNS = "*"
# Per-task sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 256


def estimate_patients_by_town(population: Population) -> DataFrame:
    """Count address rows and estimate distinct patients, per town and overall."""
    addresses = identity.remap_to_reference_keys(
        population.addresses.select("ipp", "ville"), population.key_map
    )
    sketches = addresses.groupBy("ville").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("ipp"), SKETCH_BITS).alias("patients"),
    )
    town_stats = (
        sketches.withColumn("town", search_form(F.col("ville")))
        .filter(F.col("town").isNotNull())
        .rollup("town")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias(
                "patient_estimate"
            ),
        )
    )
    return town_stats.fillna({"town": ALL_TOWNS})


def answer_age_quantiles(population: Population, run_date: date) -> DataFrame:
    """Estimate the p50, p90 and p99 age in days of current consent answers, per status."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    age = F.datediff(F.lit(run_date), "date_recueil")
    status_stats = (
        population.standing_answers.filter(age.isNotNull())
        .groupBy(consent_status(F.col("opposition")).alias("status"))
        .agg(
            F.count("*").alias("answer_count"),
            F.percentile_approx(
                age, list(percentiles.values()), QUANTILE_ACCURACY
            ).alias("ages"),
        )
    )
    quantile_cols = (
        F.col("ages")[index].alias(name) for index, name in enumerate(percentiles)
    )
    return status_stats.select("status", "answer_count", *quantile_cols)


def _keys_by_source(tables: Tables, sources: Sequence[str]) -> DataFrame:
    keys = union_by_name(
        cleaning.drop_null_keys(cleaning.keys(tables[source])).withColumn(
            "source", F.lit(source)
        )
        for source in sources
    )
    return keys.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)


def find_frequent_keys(
    tables: Tables, sources: Sequence[str], min_share: float
) -> DataFrame:
    """Find heavy hitters: keys that account for at least ``min_share`` of a source's rows.

    The frequent-items sketch is sized for an error below ``min_share / 20``, and the reporting
    threshold is ``0.75 * min_share``. Keys below ``min_share / 2`` are never reported.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(80 / min_share)
    partial_sketches = (
        _keys_by_source(tables, sources)
        .groupBy("source", "merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(ipp, {max_tracked})").alias("sketch"),
        )
    )
    merged_sketches = partial_sketches.groupBy("source").agg(
        F.sum("rows").alias("total_rows"),
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    top_keys = merged_sketches.select(
        "source",
        "total_rows",
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")),
    )
    return top_keys.filter(
        F.col("count") >= F.col("total_rows") * min_share * 0.75
    ).select(
        "source",
        F.col("item").alias("ipp"),
        "total_rows",
        F.col("count").alias("row_estimate"),
    )


def estimate_source_overlap(extracts: Tables) -> DataFrame:
    """For each pair of extracts, estimate the distinct keys in each and in their intersection."""
    sources = sorted(EXTRACT_COLUMNS)
    partial_sketches = (
        _keys_by_source(extracts, sources)
        .groupBy("source", "merge_group")
        .agg(F.theta_sketch_agg(F.xxhash64("ipp"), SKETCH_BITS).alias("sketch"))
    )

    def merge_source_sketches(source: str) -> Column:
        source_sketch = F.when(F.col("source") == source, F.col("sketch"))
        return F.theta_union_agg(source_sketch, SKETCH_BITS).alias(source)

    def estimate_overlap(a: str, b: str) -> Column:
        keys_a = F.theta_sketch_estimate(a)
        keys_b = F.theta_sketch_estimate(b)
        shared_keys = F.theta_sketch_estimate(F.theta_intersection(a, b))
        return F.struct(
            F.lit(a).alias("source_a"),
            F.lit(b).alias("source_b"),
            keys_a.alias("keys_a"),
            keys_b.alias("keys_b"),
            F.least(shared_keys, keys_a, keys_b).alias("shared_keys"),
        )

    sketches = partial_sketches.agg(*map(merge_source_sketches, sources))
    return sketches.select(
        F.inline(
            F.array(*(estimate_overlap(a, b) for a, b in combinations(sources, 2)))
        )
    )
