"""Pseudonymized, k-anonymous research data for patients who have not opted out."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardloom.codes import PLACEHOLDER_BIRTH_DATE
from wardloom.functions.dates import format_iso_date
from wardloom.operators.anonymity import k_anonymize, pseudonym
from wardloom.plans.population import Population
from wardloom.plans.research import with_consent_status
from wardloom.plans.residence import get_latest_valid_addresses

QUASI_IDENTIFIERS = ("sexe", "birth_period", "area")
MIN_GROUP_SIZE = 10
UNKNOWN, HIDDEN = "unknown", "*"


def get_released_quasi_identifiers(population: Population, run_date: date) -> DataFrame:
    """Return ``ipp`` and the ungeneralized sex, birth year and postal area of released patients."""
    birth_date = F.col("date_naissance")
    postal_code = F.col("code_postal")
    year = F.when(
        birth_date != F.lit(PLACEHOLDER_BIRTH_DATE),
        F.substring(format_iso_date(birth_date), 1, 4),
    )
    area = F.when(postal_code.rlike(r"\A[0-9]{5}\z"), F.substring(postal_code, 1, 2))
    released = with_consent_status(population).filter("released")
    return released.join(
        get_latest_valid_addresses(population, run_date).hint("merge"), "ipp", "left"
    ).select(
        "ipp",
        "sexe",
        year.otherwise(UNKNOWN).alias("birth_period"),
        area.otherwise(UNKNOWN).alias("area"),
    )


def k_anonymise(patients: DataFrame, k: int, secret: str) -> DataFrame:
    """Return ``(ipp, pseudonym, level)`` and quasi-identifiers shared by at least ``k`` patients.

    ``patients`` is the output of `get_released_quasi_identifiers`. Level 1 generalizes years to
    decades, level 2 masks the area and level 3 masks the birth period. Patients still in a group
    smaller than ``k`` are suppressed and keep only their ``ipp``.
    """
    year = F.col("birth_period")
    decade = F.format_string("%1$s0-%1$s9", F.substring(year, 1, 3))
    generalization_steps = [
        {"birth_period": F.when(year != UNKNOWN, decade).otherwise(UNKNOWN)},
        {"area": F.lit(HIDDEN)},
        {"birth_period": F.lit(HIDDEN)},
    ]
    pseudonym_col = F.when(F.col("level").isNotNull(), pseudonym(F.col("ipp"), secret))
    anonymized = k_anonymize(patients, QUASI_IDENTIFIERS, generalization_steps, k)
    return anonymized.select(
        "ipp", pseudonym_col.alias("pseudonym"), "level", *QUASI_IDENTIFIERS
    )
