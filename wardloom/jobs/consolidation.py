"""Expose each consolidation stage as a DataFrame that can be inspected independently."""

from pyspark.sql import DataFrame, SparkSession

from wardloom.plans.cleaning import ADDRESS_CLEANERS
from wardloom.plans.population import Population


def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and cast patient records, and deduplicate them by key.

    Family names are uppercased, given names are parsed into an array, and sex is mapped to male,
    female or unknown. When duplicates conflict, the row that sorts highest is kept in full.
    """
    return Population.read(spark, data_dir).records


def clean_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and cast every address row, and add a match key with normalized case and whitespace.

    No rows are dropped and post codes are not corrected. Towns and countries are title-cased.
    """
    return Population.read(spark, data_dir).addresses


def clean_consents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each research consent response as objection, no objection or unknown.

    No rows are dropped. ``opposition`` is false only for a recognised "no" value.
    """
    return Population.read(spark, data_dir).answers


def key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each usable key to its reference key: itself, or the principal it was merged into.

    Returns distinct ``(ipp, ipp_ref, statut)`` rows. Merges are followed for one hop only, and
    conflicting rows for a key are all retained.
    """
    return Population.read(spark, data_dir).key_map


def remap_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap every address row to its reference key, preserving the source key.

    Rows whose key is not in the key map are dropped; `wardloom.jobs.audits.full_reject_ledger`
    lists them.
    """
    return Population.read(spark, data_dir).remapped_addresses


def dedupe_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest entry per patient and address line, across former and current keys.

    Returns one row per reference key and ``line_key``. Towns are not compared, and abbreviated
    and full spellings of a line are treated as distinct.
    """
    fields = (name for name in ADDRESS_CLEANERS if name != "ipp")
    return Population.read(spark, data_dir).distinct_addresses.select(
        "ipp", "line_key", *fields
    )


def latest_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest research consent response per reference key, across merged keys.

    The latest response is kept even if it is unparseable. Same-day ties are broken in this order:
    objection, no objection, unparseable response.
    """
    return Population.read(spark, data_dir).standing_answers


def consolidate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one typed record per published patient, with former keys, addresses and consent.

    ``ipp_anciens`` and ``adresses`` are sorted arrays, with the oldest address first. Each is null
    if the patient has no entries.
    """
    return Population.read(spark, data_dir).consolidated
