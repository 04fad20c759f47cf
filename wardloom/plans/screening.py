"""Models that flag suspect records for review. They are fit on the records and never modify them."""

from collections.abc import Iterable
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardloom.codes import UNKNOWN_SEX
from wardloom.functions.conditions import all_matching_rules
from wardloom.functions.text import search_form
from wardloom.operators.skew import salted_join
from wardloom.plans import identity
from wardloom.plans.duplicates import MAX_NAME_DISTANCE, known_birth_date
from wardloom.plans.population import Population
from wardloom.sources.storage import checkpoint

# Name suffixes are weighted relative to 1 for the full name. They are the fallback for unseen names.
SUFFIX_LENGTH = 3
SUFFIX_WEIGHT = 0.3
# The fraction of records assumed to be miscoded regardless of their names.
MISCODING_RATE = 0.01
# A record is flagged if its score crosses the threshold that contradicts its sex code.
MALE_BELOW, FEMALE_ABOVE = 0.1, 0.9

# The features of `compute_record_features`, grouped by the anomaly that a high value indicates.
FEATURES_BY_ANOMALY_TYPE = {
    "wrong_merge": (
        "former_keys",
        "merged_birth_dates",
        "merged_sexes",
        "merged_names",
    ),
    "shared_key": (
        "address_rows",
        "towns",
        "open_addresses",
        "answer_rows",
        "contrary_answers",
    ),
    "test_patient": ("unknown_fields", "name_digits", "name_length", "given_names"),
}
# A feature is reported as evidence if at most 1% of the patients have a value that high.
EVIDENCE_SURPRISAL_THRESHOLD = 2.0
_NUM_BINS = 128


def sex_code_scores(records: DataFrame) -> DataFrame:
    """Return ``(ipp, sexe, female_score, suspect)`` for records with a sex and a given name.

    Uses naive Bayes over names and their suffixes. Counts are leave-one-out, so a miscoded record
    cannot bias its own score.
    """
    named_records = records.filter(
        (F.col("sexe") != UNKNOWN_SEX) & (F.array_join("prenoms", "") != "")
    ).select("ipp", "sexe", F.transform("prenoms", search_form).alias("names"))
    suffixes = F.transform(
        "names", lambda name: F.concat(F.lit("-"), F.right(name, F.lit(SUFFIX_LENGTH)))
    )
    tokens = checkpoint(
        named_records.select(
            "ipp", "sexe", F.explode(F.array_union("names", suffixes)).alias("clue")
        )
    )
    sexes = ("female", "male")
    counts = tokens.groupBy("clue").agg(
        *(F.count_if(F.col("sexe") == s).alias(s) for s in sexes)
    )

    female_count, male_count = (
        F.col(s) - (F.col("sexe") == s).cast("int") + 0.5 for s in sexes
    )
    weight = F.when(F.col("clue").startswith("-"), SUFFIX_WEIGHT).otherwise(1.0)
    log_odds = F.coalesce(F.sum(weight * F.log(female_count / male_count)), F.lit(0.0))
    probability = MISCODING_RATE + (1 - 2 * MISCODING_RATE) / (1 + F.exp(-log_odds))
    scored = (
        salted_join(tokens, counts, ["clue"], "left")
        .groupBy("ipp", "sexe")
        .agg(F.round(probability, 9).alias("female_score"))
    )
    score = F.col("female_score")
    is_suspect = F.when(F.col("sexe") == "male", score > FEMALE_ABOVE).otherwise(
        score < MALE_BELOW
    )
    return scored.withColumn("suspect", is_suspect)


def _compute_merge_features(population: Population) -> DataFrame:
    """Count each principal's former keys and how many of their records conflict with its own."""
    fields = {
        "merged_birth_dates": known_birth_date(),
        "merged_sexes": F.nullif("sexe", F.lit(UNKNOWN_SEX)),
        "merged_names": F.col("nom_naissance"),
    }
    records = population.records.select(
        "ipp", F.struct(*(v.alias(n) for n, v in fields.items()))
    )
    former_keys = identity.former_keys(population.key_map)
    merges = salted_join(former_keys, records.toDF("ipp", "own"), ["ipp"])
    record_pairs = merges.join(records.toDF("former_ipp", "old"), "former_ipp", "left")
    mismatches = {name: F.col("own")[name] != F.col("old")[name] for name in fields}
    mismatches["merged_names"] = (
        F.levenshtein("own.merged_names", "old.merged_names", MAX_NAME_DISTANCE) < 0
    )
    return record_pairs.groupBy("ipp").agg(
        F.count("*").alias("former_keys"),
        *(F.count_if(condition).alias(name) for name, condition in mismatches.items()),
    )


def compute_record_features(population: Population) -> DataFrame:
    """Compute the count features in `FEATURES_BY_ANOMALY_TYPE` for each published patient."""
    addresses = population.addresses.select("ipp", "ville", "date_fin")
    address_counts = (
        identity.remap_to_reference_keys(addresses, population.key_map)
        .groupBy("ipp")
        .agg(
            F.count("*").alias("address_rows"),
            F.count_distinct("ville").alias("towns"),
            F.count_if(F.col("date_fin").isNull()).alias("open_addresses"),
        )
    )
    opted_out = F.col("opposition")
    answer_counts = (
        identity.remap_to_reference_keys(
            population.answers.select("ipp", opted_out), population.key_map
        )
        .groupBy("ipp")
        .agg(
            F.count("*").alias("answer_rows"),
            F.least(F.count_if(opted_out), F.count_if(~opted_out)).alias(
                "contrary_answers"
            ),
        )
    )
    full_name = F.concat_ws(" ", "nom_naissance", "prenoms")
    missing_field_rules = {
        "family": F.col("nom_naissance").isNull(),
        "given": F.get("prenoms", 0).isNull(),
        "birth": known_birth_date().isNull(),
        "sex": F.col("sexe") == UNKNOWN_SEX,
    }
    features = population.patients_with(
        _compute_merge_features(population), address_counts, answer_counts
    ).withColumns(
        {
            "unknown_fields": F.size(all_matching_rules(missing_field_rules)),
            "name_digits": F.regexp_count(full_name, F.lit("[0-9]")),
            "name_length": F.length("nom_naissance"),
            "given_names": F.array_size("prenoms"),
        }
    )
    feature_cols = (
        feature for group in FEATURES_BY_ANOMALY_TYPE.values() for feature in group
    )
    return features.select("ipp", *feature_cols).fillna(0)


def _histogram_bin(count_col: str) -> Column:
    """Bin a count on a log scale with two bins per doubling; `_NUM_BINS` bins cover any bigint."""
    return F.floor(2 * F.log2(F.col(count_col) + 1)).cast("int")


def _compute_surprisals(
    features: DataFrame, feature_cols: list[str]
) -> dict[str, Column]:
    """Return, per feature, -log10 of the fraction of patients in the same bin or a higher one.

    The model is one histogram per feature, so at most `_NUM_BINS` rows per feature are collected.
    """
    binned = features.select(
        *(_histogram_bin(name).alias(name) for name in feature_cols)
    )
    histograms = {name: np.zeros(_NUM_BINS) for name in feature_cols}
    bin_counts = (
        binned.unpivot([], feature_cols, "measure", "level")
        .groupBy("measure", "level")
        .count()
    )
    for feature, bin_index, count in bin_counts.collect():
        histograms[feature][bin_index] = count

    surprisals = {}
    for name, histogram in histograms.items():
        tail_counts = np.trim_zeros(histogram[::-1].cumsum()[::-1], "b")
        surprisal_by_bin = np.log10(histogram.sum() / tail_counts).tolist() or [0.0]
        surprisals[name] = F.lit(surprisal_by_bin)[_histogram_bin(name)]
    return surprisals


def score_outliers(population: Population) -> DataFrame:
    """Return ``(ipp, rank, score, suspicion, evidence)`` for every published patient.

    The score is a histogram-based outlier score (Goldstein and Dengel, 2012) over upper tails.
    ``evidence`` lists the features with rare values, and ``suspicion`` is the highest-scoring
    anomaly type. Rank 1 is the most anomalous, and equal scores share a rank.
    """
    features = checkpoint(compute_record_features(population))
    feature_cols = features.drop("ipp").columns
    surprisals = features.withColumns(_compute_surprisals(features, feature_cols))

    def sum_columns(names: Iterable[str]) -> Column:
        return reduce(add, map(F.col, names))

    anomaly_scores = (
        F.struct(sum_columns(names).alias("weight"), F.lit(anomaly_type).alias("cause"))
        for anomaly_type, names in FEATURES_BY_ANOMALY_TYPE.items()
    )
    evidence = all_matching_rules(
        {name: F.col(name) >= EVIDENCE_SURPRISAL_THRESHOLD for name in feature_cols}
    )
    scored = surprisals.select(
        "ipp",
        F.round(sum_columns(feature_cols), 2).alias("score"),
        F.when(F.size(evidence) > 0, F.greatest(*anomaly_scores)["cause"]).alias(
            "suspicion"
        ),
        evidence.alias("evidence"),
    )
    return _with_score_rank(checkpoint(scored))


def _with_score_rank(scored: DataFrame) -> DataFrame:
    """Add the rank of each score, using patient counts per score to avoid a full sort."""
    # Each surprisal is below 20 and scores have two decimals, so under 30,000 distinct scores exist.
    num_higher = F.sum("count").over(Window.orderBy(F.desc("score"))) - F.col("count")
    ranks = (
        scored.groupBy("score").count().select("score", (num_higher + 1).alias("rank"))
    )
    return scored.join(F.broadcast(ranks), "score").select(
        "ipp", "rank", "score", "suspicion", "evidence"
    )
