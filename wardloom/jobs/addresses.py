"""Standardise and validate addresses, and report where patients live."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardloom.jobs import EXTRACT_DATE
from wardloom.jobs.publication import Outputs, publish_patient_table
from wardloom.plans import estimates, places, residence
from wardloom.plans.population import Population
from wardloom.sources.layouts import STREETS
from wardloom.sources.tables import read_table


def standardise_street_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct address line into house number, standard street name and remark.

    Street names are normalized for search and street type abbreviations are expanded, so that
    spelling variants compare equal.
    """
    return places.parse_address_lines(Population.read(spark, data_dir).addresses)


def repair_post_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate post codes against the street reference table and fix the unambiguous errors.

    Returns every address row with its ``status`` (valid, repaired, ambiguous or unknown_town) and
    its ``final_code``.
    """
    addresses = Population.read(spark, data_dir).addresses
    return places.repaired_post_codes(addresses, read_table(spark, data_dir, STREETS))


def match_misspelt_streets(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match each misspelt street to the closest official street name in the same town.

    Returns one row per unrecognised street in a known town. ``voie_id`` and ``distance`` are null
    if no official street is within ``max_distance`` edits.
    """
    addresses = Population.read(spark, data_dir).addresses
    return places.find_misspelt_streets(
        addresses, read_table(spark, data_dir, STREETS), max_distance
    )


def merge_address_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate address histories by location, merging spelling variants within each town.

    Returns one row per reference key, town, street and house number, with the latest entry and the
    number of source rows and distinct spellings.
    """
    return places.merged_variants(Population.read(spark, data_dir))


def current_address(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Select each published patient's current address as of the run date.

    Among addresses valid on that date and not marked as former, the one with the latest start date
    is selected. Patients with no such address have a ``current_count`` of zero.
    """
    return residence.summarize_current_addresses(
        Population.read(spark, data_dir), run_date
    )


def address_gaps_and_overlaps(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Count the gap days and overlap days in each patient's address history.

    Returns one row per patient with a dated address. End dates are inclusive, and periods are
    capped at the run date.
    """
    return residence.compute_address_gaps_and_overlaps(
        Population.read(spark, data_dir), run_date
    )


def shared_addresses(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Find addresses shared by multiple patients, such as households, care homes and placeholders.

    Returns one row per town, street and house number, with the number of patients and distinct
    birth names at that current address.
    """
    return residence.find_shared_addresses(Population.read(spark, data_dir), run_date)


def relocation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients' moves between towns per year.

    A move is a change of town between two consecutive dated addresses. It is attributed to the
    year in which the second address starts.
    """
    return residence.count_relocations(Population.read(spark, data_dir))


def population_by_age_and_area(
    spark: SparkSession,
    data_dir: str,
    run_date: date = EXTRACT_DATE,
    published_dir: str | None = None,
) -> DataFrame:
    """Count the living, active patients in the published table by area, gender and age.

    The area is the first two digits of the latest home post code. ``published_dir`` is the output
    directory of a previous run. If it is omitted, the table is published first.
    """
    if published_dir is None:
        patients = publish_patient_table(spark, data_dir, run_date=run_date)
    else:
        patients = Outputs(published_dir).read_table(spark)
    return residence.count_by_age_and_area(patients, run_date)


def approx_patients_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct patients who have ever had an address in each town.

    The row with town ``*`` is the distinct count across all towns.
    """
    return estimates.estimate_patients_by_town(Population.read(spark, data_dir))
