"""Record linkage models, either trained on clerical review labels or fitted unsupervised."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.codes import UNKNOWN_SEX
from wardloom.functions.dates import format_iso_date
from wardloom.functions.text import search_form, trimmed
from wardloom.operators.agreement import (
    MixtureModel,
    agreement_flags,
    fit_mixture,
    count_agreement_patterns,
)
from wardloom.operators.pairs import distinct_pairs
from wardloom.operators.reshape import clean_columns
from wardloom.operators.skew import (
    HeavyKeys,
    find_heavy_keys,
    prefilter_for_join,
    salted_join,
)
from wardloom.plans import residence
from wardloom.plans.duplicates import PAIR_COLUMNS, known_birth_date
from wardloom.plans.places import PLACE_COLUMNS, with_place
from wardloom.plans.population import Population
from wardloom.sources.storage import checkpoint

EM_ITERATIONS = 50
_SIDES = ("a", "b")


def _known_sex() -> Column:
    return F.nullif("sexe", F.lit(UNKNOWN_SEX))


def estimate_field_weights(population: Population, run_date: date) -> DataFrame:
    """Estimate field agreement rates for matches (m) and non-matches (u), and the match share.

    Pairs are blocked on known birth date, and each pair is one observation. Spark counts the pairs
    per agreement pattern; the model is fitted on the driver from only those sixteen counts.
    """
    fields = {
        "family": search_form(F.col("nom_naissance")),
        "given": search_form(F.get("prenoms", 0)),
        "sex": _known_sex(),
        "town": search_form(F.col("ville")),
    }
    patients = residence.with_current_address(population, run_date)
    patients = patients.filter(known_birth_date().isNotNull()).withColumns(fields)
    counts = count_agreement_patterns(patients, "date_naissance", list(fields))

    num_fields = len(fields)
    initial_model = MixtureModel(
        match_share=0.01, m=np.full(num_fields, 0.9), u=np.full(num_fields, 0.1)
    )
    model = (
        fit_mixture(counts, initial_model, EM_ITERATIONS)
        if any(counts)
        else initial_model
    )
    weights = pa.table(
        {
            "field": list(fields),
            "pair_count": [sum(counts)] * num_fields,
            "agree_count": np.array(counts) @ agreement_flags(num_fields),
            "m": model.m.round(9),
            "u": model.u.round(9),
            "match_share": np.full(num_fields, model.match_share).round(9),
        }
    )
    return patients.sparkSession.createDataFrame(weights).filter(
        F.col("pair_count") > 0
    )


def _edit_similarity(left: Column, right: Column) -> Column:
    """Return 1 - Levenshtein distance / length of the longer string; null if either is null."""
    return 1 - F.levenshtein(left, right) / F.greatest(F.length(left), F.length(right))


def _comparison_features(a: Column, b: Column) -> dict[str, Column]:
    """Build the comparison features for two records. Every feature is symmetric."""
    family_fields = ("birth_name", "usual_name")
    family_similarity = F.greatest(
        *(_edit_similarity(a[x], b[y]) for x in family_fields for y in family_fields)
    )
    given_similarity = _edit_similarity(a["first_given"], b["first_given"])
    dob_a, dob_b = a["born"], b["born"]
    day_month_swapped = (
        (F.year(dob_a) == F.year(dob_b))
        & (F.month(dob_a) == F.day(dob_b))
        & (F.day(dob_a) == F.month(dob_b))
    )
    return {
        "family_likeness": family_similarity,
        "family_close": family_similarity >= 0.75,
        "given_likeness": given_similarity,
        "given_close": given_similarity >= 0.7,
        "given_shared": F.arrays_overlap(a["given_words"], b["given_words"]),
        "given_missing": given_similarity.isNull(),
        "birth_equal": dob_a == dob_b,
        "birth_close": (
            F.levenshtein(format_iso_date(dob_a), format_iso_date(dob_b)) <= 1
        )
        | day_month_swapped,
        "birth_missing": dob_a.isNull() | dob_b.isNull(),
        "sex_differs": a["sex"] != b["sex"],
        "death_equal": a["died"] == b["died"],
    }


def _pairs_with_shared_address(
    pairs: DataFrame, addresses: DataFrame, heavy_keys: HeavyKeys
) -> DataFrame:
    """Return the distinct pairs whose keys have an address in common.

    Each pair is expanded on the key with fewer addresses, then semi-joined on the other key. This
    avoids join fan-out from a catch-all key that has many addresses and appears in many pairs.
    """
    normalized = with_place(addresses).filter(F.col("street").isNotNull())
    places = checkpoint(
        normalized.select("ipp", F.xxhash64(*PLACE_COLUMNS).alias("place")).distinct()
    )
    place_counts = places.groupBy("ipp").agg(
        F.struct(F.count("*").alias("places"), "ipp")
    )
    with_counts = pairs.select(*PAIR_COLUMNS).distinct()
    for side in _SIDES:
        with_counts = salted_join(
            with_counts,
            place_counts.toDF(f"ipp_{side}", side),
            [f"ipp_{side}"],
            heavy=heavy_keys,
        )
    ordered_pairs = with_counts.select(
        *PAIR_COLUMNS,
        F.least(*_SIDES)["ipp"].alias("ipp"),
        F.greatest(*_SIDES)["ipp"].alias("other"),
    )
    pair_places = salted_join(ordered_pairs, places, ["ipp"], heavy=heavy_keys)
    matched = pair_places.join(
        places.toDF("other", "place"), ["other", "place"], "left_semi"
    )
    return matched.select(*PAIR_COLUMNS).distinct()


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Trim the key columns of the clerical reviews."""
    return clean_columns(reviews, dict.fromkeys(PAIR_COLUMNS, trimmed))


def filter_unlabelled_pairs(candidates: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the candidate pairs (``ipp_a < ipp_b``) with no label in `clean_reviews` output."""
    labelled = distinct_pairs(reviews.dropna(subset="meme_personne"), *PAIR_COLUMNS)
    return candidates.join(
        labelled.toDF(*PAIR_COLUMNS), list(PAIR_COLUMNS), "left_anti"
    )


def with_pair_features(pairs: DataFrame, population: Population) -> DataFrame:
    """Add a ``features`` vector to ``pairs``, keeping only those where both keys have a record.

    Features come from each key's own record and addresses. The registry is excluded to avoid label
    leakage, since its merges result from review decisions. Null features are filled with zero.
    """
    pair_keys = pairs.select(F.explode(F.array(*PAIR_COLUMNS)).alias("ipp"))
    heavy_keys = find_heavy_keys(pair_keys, ["ipp"])
    distinct_keys = pair_keys.distinct()
    demographics = F.struct(
        search_form(F.col("nom_naissance")).alias("birth_name"),
        search_form(F.col("nom_usuel")).alias("usual_name"),
        search_form(F.get("prenoms", 0)).alias("first_given"),
        F.split(search_form(F.array_join("prenoms", " ")), " ").alias("given_words"),
        known_birth_date().alias("born"),
        _known_sex().alias("sex"),
        F.col("date_deces").alias("died"),
    )
    records = population.records.join(distinct_keys, "ipp", "left_semi").select(
        "ipp", demographics
    )
    record_pairs = pairs
    for side in _SIDES:
        key = f"ipp_{side}"
        record_pairs = salted_join(
            record_pairs, records.toDF(key, side), [key], heavy=heavy_keys
        )

    addresses = population.addresses.select("ipp", "ligne_adresse", "ville")
    addresses = prefilter_for_join(addresses, pair_keys, ["ipp"])
    addresses = salted_join(addresses, distinct_keys, ["ipp"], "left_semi")
    address_matches = _pairs_with_shared_address(
        pairs, addresses, heavy_keys
    ).withColumn("place_shared", F.lit(True))
    feature_exprs = {
        **_comparison_features(F.col("a"), F.col("b")),
        "place_shared": F.col("place_shared"),
    }
    features = salted_join(
        record_pairs,
        address_matches,
        PAIR_COLUMNS,
        "left",
        find_heavy_keys(pairs, PAIR_COLUMNS),
    ).select(
        *pairs.columns,
        *(
            F.coalesce(v.cast("double"), F.lit(0.0)).alias(name)
            for name, v in feature_exprs.items()
        ),
    )
    assembler = VectorAssembler(inputCols=list(feature_exprs), outputCol="features")
    return assembler.transform(features).select(*pairs.columns, "features")


def is_training_pair(cutoff: date) -> Column:
    """Return whether a reviewed pair was labelled before ``cutoff``."""
    return F.col("meme_personne").isNotNull() & (F.col("date_revue") < F.lit(cutoff))


def train_matcher(features: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression on `with_pair_features` output; None unless both classes occur."""
    labelled = features.select(
        "features", F.col("meme_personne").cast("double").alias("label")
    )
    labelled = labelled.dropna(subset="label")
    if labelled.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(regParam=1e-3, tol=1e-4).fit(labelled)


def score_pairs(
    features: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add ``score`` and ``same_person`` to each pair. Without a model, every score is 0.5."""
    if model is None:
        scored = features.withColumn("score", F.lit(0.5))
    else:
        scored = model.transform(features).withColumn(
            "score", vector_to_array("probability")[1]
        )
    passthrough_cols = features.drop("features").columns
    return scored.select(
        *passthrough_cols, "score", (F.col("score") >= 0.5).alias("same_person")
    )


def evaluate(scored: DataFrame) -> dict[str, float | None]:
    """Compute the precision, recall and accuracy of `score_pairs` on the labelled pairs."""
    label = F.col("meme_personne")
    prediction = F.col("same_person")
    true_positives = F.count_if(label & prediction)
    metrics = scored.filter(label.isNotNull()).agg(
        F.count("*").alias("verdicts"),
        F.try_divide(true_positives, F.count_if(prediction)).alias("precision"),
        F.try_divide(true_positives, F.count_if(label)).alias("recall"),
        F.try_divide(F.count_if(label == prediction), F.count("*")).alias("accuracy"),
    )
    return metrics.first().asDict()
