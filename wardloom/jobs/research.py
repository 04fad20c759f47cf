"""Enforce and monitor patients' objections to the use of their data for research."""

import os
import secrets
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.jobs import EXTRACT_DATE
from wardloom.operators.reshape import union_by_name
from wardloom.plans import duplicates, estimates, research, studies
from wardloom.plans.population import Population
from wardloom.session import run_concurrently
from wardloom.sources.layouts import REVIEWED_PAIRS
from wardloom.sources.sinks import write_table
from wardloom.sources.storage import (
    checkpoint,
    resolve_output_folder,
    release_checkpoints,
)
from wardloom.sources.tables import read_table

SECRET_VARIABLE = "WARDLOOM_STUDY_SECRET"
# A fixed default would let anyone with this code recompute the pseudonyms.
_PROCESS_SECRET = secrets.token_hex()


def research_cohort(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split published patients into a research cohort and a withheld list by consent status.

    Writes the records of patients known not to object to ``research_cohort``, and only the key and
    exclusion reason of all others to ``research_withheld``. Returns every published patient's
    ``status``: not_opposed, opposed, unreadable or never_asked.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    patients = checkpoint(
        research.with_consent_status(Population.read(spark, data_dir))
    )
    decision_columns = ("ipp", "status", "date_recueil", "released")
    withheld = patients.filter(~F.col("released")).select(*decision_columns)
    stored_tables = run_concurrently(
        spark,
        lambda: write_table(patients.filter("released"), f"{out_dir}/research_cohort"),
        lambda: write_table(withheld, f"{out_dir}/research_withheld"),
    )
    return union_by_name(df.select(*decision_columns) for df in stored_tables)


def export_research_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = EXTRACT_DATE,
    k: int = studies.MIN_GROUP_SIZE,
    secret: str | None = None,
) -> DataFrame:
    """Export the released patients as a pseudonymised, ``k``-anonymous dataset.

    ``research_dataset`` is for the researchers: pseudonym, sex, birth period and area.
    ``research_keys`` stays with the hospital and maps each key to its pseudonym and generalisation
    level. Both are null for patients who are suppressed because their group is smaller than ``k``
    at every level. Returns the join of the two tables.

    A pseudonym depends only on the key and the study's ``secret``, which defaults to the
    environment variable named by `SECRET_VARIABLE`. If neither is set, a random per-process secret
    is used, and exports from later processes cannot be linked to this one.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    if secret is None:
        secret = os.environ.get(SECRET_VARIABLE, _PROCESS_SECRET)
    quasi_identifiers = checkpoint(
        studies.get_released_quasi_identifiers(
            Population.read(spark, data_dir), run_date
        )
    )
    patients = studies.k_anonymise(quasi_identifiers, k, secret)
    key_mapping = patients.select("ipp", "pseudonym", "level")
    dataset = patients.dropna(subset="level").select(
        "pseudonym", *studies.QUASI_IDENTIFIERS
    )
    # Rows arrive ordered by patient key; reorder them so the output files do not leak that order.
    dataset = dataset.repartition("pseudonym").sortWithinPartitions("pseudonym")
    stored_keys, stored_dataset = run_concurrently(
        spark,
        lambda: write_table(key_mapping, f"{out_dir}/research_keys"),
        lambda: write_table(dataset, f"{out_dir}/research_dataset"),
    )
    release_checkpoints(quasi_identifiers)
    return stored_keys.join(stored_dataset, "pseudonym", "left").select(
        *patients.columns
    )


def consent_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure consent collection coverage by sex and birth decade, with subtotals.

    Returns the patient count per status and the fraction with a valid answer. In subtotal rows,
    the aggregated dimension is set to ``all``.
    """
    return research.summarize_consent_coverage(Population.read(spark, data_dir))


def consent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validity periods from consent answers, for point-in-time audits of a patient's status.

    Returns one row per reference key and change of answer. ``valid_to`` is exclusive (the first
    day of the next period), and undated answers are dropped.
    """
    return research.build_consent_periods(Population.read(spark, data_dir))


def monthly_consent_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the objections in effect at each month end, and those raised and withdrawn that month.

    Returns one row per calendar month from the first change to the last, including months with no
    changes.
    """
    return research.count_monthly_statuses(Population.read(spark, data_dir))


def merge_consent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consent statuses changed by a merge, since a wrong merge could override an objection.

    Returns the answer under the patient's own key and the effective answer after merging.
    ``objection_lost`` flags the cases to review first.
    """
    return research.find_answers_changed_by_merges(Population.read(spark, data_dir))


def overlooked_objections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find released patients who have since objected under another key of the same person.

    Keys are grouped by person as in `wardloom.jobs.identities.person_clusters`. Returns each
    affected patient with the key and date of the objection.
    """
    population = Population.read(spark, data_dir)
    clusters = duplicates.person_clusters(
        population, read_table(spark, data_dir, REVIEWED_PAIRS)
    )
    return research.find_missed_objections(population, checkpoint(clusters))


def suggest_keys_for_unknown_consents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For consent answers with unregistered keys, suggest the registered keys one edit away.

    Returns one row per unregistered key, with its ``candidates`` and whether any of its answers is
    an objection. Reassigning the answers is left to manual review.
    """
    return research.suggest_key_corrections(Population.read(spark, data_dir))


def approx_consent_age_quantiles(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Estimate age quantiles of the current consent answers, to plan consent renewal.

    Returns, per status, the number of dated answers and their median, 90th and 99th percentile of
    age in days.
    """
    return estimates.answer_age_quantiles(Population.read(spark, data_dir), run_date)
