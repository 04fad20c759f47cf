"""Identity resolution jobs: audit the key registry and detect unmerged duplicate patients."""

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.jobs import EXTRACT_DATE
from wardloom.operators.minhash import BAND_WIDTH
from wardloom.operators.reshape import union_by_name
from wardloom.plans import duplicates, linkage, merges, registry
from wardloom.plans.population import Population
from wardloom.session import run_concurrently
from wardloom.sources import storage
from wardloom.sources.layouts import REGISTRY, REVIEWED_PAIRS
from wardloom.sources.sinks import write_table
from wardloom.sources.tables import TableFolder, read_table

TRAINING_CUTOFF = date(2023, 1, 1)
MODEL_FOLDER = "matcher_model"


def registry_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registry conflicts and broken references that cause misattributed or dropped data.

    Returns distinct ``(ipp, anomaly)`` rows, with anomalies such as active_and_retired or
    principal_unregistered.
    """
    return registry.find_anomalies(read_table(spark, data_dir, REGISTRY))


def registry_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the registry, keeping the latest state of each key.

    A retirement takes precedence over an activation on the same date. ``state_count`` is the
    number of distinct states among the key's rows.
    """
    return registry.get_current_state(read_table(spark, data_dir, REGISTRY))


def resolve_key_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each merge chain to its final active key, or report why it cannot be resolved.

    Returns ``(ipp, outcome, end_ipp, hops)`` for each key, based on its current state. Chains may
    be of any length.
    """
    return registry.resolve_chains(read_table(spark, data_dir, REGISTRY))


def key_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List merge cycles for manual correction, and count the keys whose chains lead into them.

    Returns one row per cycle, with its members in traversal order starting from the smallest key.
    """
    return registry.find_merge_cycles(read_table(spark, data_dir, REGISTRY))


def duplicate_candidates(
    spark: SparkSession, data_dir: str, max_distance: int = duplicates.MAX_NAME_DISTANCE
) -> DataFrame:
    """Find all pairs of published patients with the same birth date and a fuzzy name match.

    Returns each pair once, with the minimum edit ``distance`` between their names. Patients
    without a known birth date are excluded.
    """
    return duplicates.match_by_birth_date(
        Population.read(spark, data_dir), max_distance
    )


def approx_similar_identities(
    spark: SparkSession,
    data_dir: str,
    threshold: float = duplicates.MIN_SIMILARITY,
    band_width: int = BAND_WIDTH,
) -> DataFrame:
    """Find near-duplicate identities with MinHash LSH, even if birth dates differ or are missing.

    Returns ``(ipp_a, ipp_b, similarity)``. Each similarity is exact, but a few pairs just above
    ``threshold`` are missed. Whether a pair is found depends only on its two patients and the
    options. A larger ``band_width`` costs more hashing but needs fewer comparisons, which suits
    very large populations.
    """
    return duplicates.find_similar_identities(
        Population.read(spark, data_dir), threshold, band_width
    )


def person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster keys by person, using merges, reviewer-confirmed matches and duplicate candidates.

    Returns one row per linked key, with the smallest key and the size of its cluster. A
    ``published_count`` above one suggests that a person has several documents.
    """
    reviews = read_table(spark, data_dir, REVIEWED_PAIRS)
    return duplicates.person_clusters(Population.read(spark, data_dir), reviews)


def merge_confirmed_duplicates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = EXTRACT_DATE,
) -> DataFrame:
    """Merge the keys that reviewers confirmed as duplicates, unless the reviews conflict.

    Writes ``registry_after_merges``, a copy of the registry with the extract's schema, and
    ``merges_to_review``, the reviews within each cluster that is on hold. Also writes and returns
    ``merge_decisions``, with ``(ipp, principal_ipp, key_count, action)`` for each key in a cluster,
    where ``action`` is keep, retire or hold.
    """
    tables, out_dir = TableFolder(spark, data_dir), storage.resolve_output_folder(
        spark, out_dir
    )
    decisions, held_reviews = merges.plan_merges(tables)
    decisions = write_table(decisions, f"{out_dir}/merge_decisions")
    merged_registry = merges.apply_merges(tables[REGISTRY], decisions, run_date)
    run_concurrently(
        spark,
        lambda: write_table(merged_registry, f"{out_dir}/registry_after_merges"),
        lambda: write_table(held_reviews, f"{out_dir}/merges_to_review"),
    )
    return decisions


def learn_duplicate_matcher(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a matcher on pairs labelled before ``cutoff``, then score later and unlabelled pairs.

    Returns ``(paire_id, score, same_person)``. Saves the scores, the model, and its precision and
    recall on the later labels. If the training labels contain only one class, training is skipped:
    no model is saved and every score is 0.5.
    """
    out_dir = storage.resolve_output_folder(spark, out_dir)
    reviews = linkage.clean_reviews(read_table(spark, data_dir, REVIEWED_PAIRS))
    features = storage.checkpoint(
        linkage.with_pair_features(reviews, Population.read(spark, data_dir))
    )
    is_training = linkage.is_training_pair(cutoff)
    model = linkage.train_matcher(features.filter(is_training))
    if model is not None:
        model.write().overwrite().save(f"{out_dir}/{MODEL_FOLDER}")
    scores = linkage.score_pairs(features.filter(~is_training), model)
    stored_scores = write_table(scores, f"{out_dir}/matcher_scores")
    report = {"trained": model is not None, **linkage.evaluate(stored_scores)}
    storage.write_summary(spark, f"{out_dir}/matcher_report.json", report)
    return stored_scores.select("paire_id", "score", "same_person")


def score_unreviewed_duplicates(
    spark: SparkSession, data_dir: str, trained_dir: str | None = None
) -> DataFrame:
    """Score unlabelled duplicate candidates to prioritise manual review.

    Returns ``(ipp_a, ipp_b, score, same_person)`` for every pair from `duplicate_candidates`
    without a label. ``trained_dir`` is the output folder of `learn_duplicate_matcher`; if omitted,
    a matcher is first trained on all labelled pairs.
    """
    population = Population.read(spark, data_dir)
    reviews = linkage.clean_reviews(read_table(spark, data_dir, REVIEWED_PAIRS))
    candidates = duplicates.match_by_birth_date(population).select(
        *duplicates.PAIR_COLUMNS
    )
    pending_pairs = linkage.filter_unlabelled_pairs(candidates, reviews).withColumn(
        "pending", F.lit(True)
    )
    pairs = storage.checkpoint(
        pending_pairs if trained_dir else union_by_name([pending_pairs, reviews])
    )
    features = storage.checkpoint(linkage.with_pair_features(pairs, population))
    if trained_dir:
        model = LogisticRegressionModel.load(f"{trained_dir}/{MODEL_FOLDER}")
    else:
        model = linkage.train_matcher(features)
    scores = linkage.score_pairs(features.filter("pending"), model)
    return scores.select(*duplicates.PAIR_COLUMNS, "score", "same_person")


def learn_linkage_weights(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Estimate per-field record linkage weights without labelled data.

    Returns one row each for family name, given name, sex and city, with the probability that the
    field agrees for a true match (``m``) and for a non-match with the same birth date (``u``).
    """
    return linkage.estimate_field_weights(Population.read(spark, data_dir), run_date)
