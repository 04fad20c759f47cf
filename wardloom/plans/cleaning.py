"""Clean raw string extracts and convert them to typed rows.

Unparseable values become null and never fail a job. Values that cannot be validated, such as
postal codes, are kept as is.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardloom.functions.coded import given_names, key_status, objection, sex_code
from wardloom.functions.dates import parse_date
from wardloom.functions.text import (
    lower_label,
    match_key,
    title_case,
    trimmed,
    upper_name,
)
from wardloom.operators.reshape import Cleaners, clean_columns
from wardloom.operators.skew import prepare_for_aggregation
from wardloom.operators.survivors import greatest_per_key

PATIENT_CLEANERS: Cleaners = {
    "ipp": trimmed,
    "nom_naissance": upper_name,
    "nom_usuel": upper_name,
    "prenoms": given_names,
    "date_naissance": parse_date,
    "sexe": sex_code,
    "date_deces": parse_date,
    "date_fin_validite": parse_date,
}
REGISTRY_CLEANERS: Cleaners = {
    "ipp": trimmed,
    "statut": key_status,
    "ipp_principal": trimmed,
}
ADDRESS_CLEANERS: Cleaners = {
    "ipp": trimmed,
    "ligne_adresse": trimmed,
    "code_postal": trimmed,
    "ville": title_case,
    "pays": title_case,
    "type_adresse": lower_label,
    "date_debut": parse_date,
    "date_fin": parse_date,
}
ANSWER_CLEANERS: Cleaners = {
    "ipp": trimmed,
    "opposition": objection,
    "date_recueil": parse_date,
}

PATIENT_FIELDS = tuple(name for name in PATIENT_CLEANERS if name != "ipp")


def drop_null_keys(rows: DataFrame) -> DataFrame:
    """Drop rows with a null patient key."""
    return rows.filter(F.col("ipp").isNotNull())


def keys(raw_df: DataFrame) -> DataFrame:
    """Select the cleaned patient key from each row of an extract or feed."""
    return raw_df.select(trimmed(F.col("ipp")).alias("ipp"))


def patient_rows(raw_df: DataFrame) -> DataFrame:
    """Clean every row of the patient extract or feed."""
    return clean_columns(raw_df, PATIENT_CLEANERS)


def _deduplicate_patients(rows: DataFrame) -> DataFrame:
    return greatest_per_key(rows, ["ipp"], PATIENT_FIELDS)


def clean_patient_records(
    raw_df: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Clean and deduplicate patients, keeping the greatest row per key without merging fields."""
    rows = drop_null_keys(patient_rows(raw_df))
    return _deduplicate_patients(
        prepare_for_aggregation(rows, ["ipp"], num_partitions, _deduplicate_patients)
    )


def registry_rows(raw_df: DataFrame) -> DataFrame:
    """Clean the keys and status in every row of the registry extract or feed."""
    return clean_columns(raw_df, REGISTRY_CLEANERS)


def with_line_key(addresses: DataFrame) -> DataFrame:
    """Add ``line_key``, the deduplication key for cleaned addresses."""
    return addresses.withColumn("line_key", match_key(F.col("ligne_adresse")))


def address_rows(raw_df: DataFrame) -> DataFrame:
    """Clean every address row and add its ``line_key``."""
    return with_line_key(clean_columns(raw_df, ADDRESS_CLEANERS))


def answer_rows(raw_df: DataFrame) -> DataFrame:
    """Clean research consent answers; ``opposition`` is true (opt-out), false or null (unknown)."""
    return clean_columns(raw_df, ANSWER_CLEANERS)
