"""Report-only audits of the data that the consolidation rules discard or accept."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.codes import UNKNOWN_SEX
from wardloom.functions.conditions import all_matching_rules, first_matching_rule
from wardloom.functions.dates import format_iso_date
from wardloom.functions.text import null_if_empty, search_form, trimmed
from wardloom.operators.reshape import explode_rule_matches
from wardloom.operators.skew import salted_join
from wardloom.plans import cleaning, identity
from wardloom.plans.population import ADDRESS_ORDER, Population
from wardloom.sources.storage import checkpoint

MAX_AGE_YEARS = 120


def find_conflicting_duplicates(patients: DataFrame) -> DataFrame:
    """Find keys in a raw patient extract whose cleaned rows conflict, with the differing fields.

    Duplicate keys are rare, so they are found first and only their rows are cleaned and compared.
    """
    counts = cleaning.keys(patients).groupBy(F.col("ipp").alias("key")).count()
    keyed = patients.withColumn("key", trimmed(F.col("ipp")))
    duplicates = salted_join(
        keyed, counts.filter(F.col("count") > 1), ["key"], "left_semi"
    )
    variants = (
        cleaning.patient_rows(duplicates)
        .groupBy("ipp", *cleaning.PATIENT_FIELDS)
        .count()
    )
    # Wrap each field in a struct so that min and max do not ignore nulls.
    conflict_rules = {
        name: F.min(F.struct(name)) != F.max(F.struct(name))
        for name in cleaning.PATIENT_FIELDS
    }
    key_stats = variants.groupBy("ipp").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("variant_count"),
        all_matching_rules(conflict_rules).alias("differing_fields"),
    )
    return key_stats.filter(F.col("variant_count") > 1)


def _comparable_values() -> dict[str, Column]:
    """Return a cleaned record's identity fields as string columns, with null for unknown values."""
    return {
        "nom_naissance": F.col("nom_naissance"),
        "nom_usuel": F.col("nom_usuel"),
        "prenoms": null_if_empty(F.array_join(F.array_remove("prenoms", ""), "|")),
        "date_naissance": format_iso_date(F.col("date_naissance")),
        "sexe": F.nullif("sexe", F.lit(UNKNOWN_SEX)),
        "date_deces": format_iso_date(F.col("date_deces")),
    }


def diff_retired_records(population: Population) -> DataFrame:
    """Return retired record values that are missing or different in the principal record."""
    values = _comparable_values()
    records = population.records.select("ipp", F.array(*values.values()))
    merges = identity.former_keys(population.key_map).toDF(
        "principal_ipp", "retired_ipp"
    )
    pairs = salted_join(
        merges, records.toDF("principal_ipp", "principal_value"), ["principal_ipp"]
    )
    pairs = pairs.join(records.toDF("retired_ipp", "retired_value"), "retired_ipp")
    fields = pairs.withColumn("field", F.lit(list(values))).select(
        "retired_ipp",
        "principal_ipp",
        F.inline(F.arrays_zip("field", "retired_value", "principal_value")),
    )
    retired = F.col("retired_value")
    principal = F.col("principal_value")
    diff_type = F.when(principal.isNull(), "only_retired").otherwise("different")
    return fields.filter(retired.isNotNull() & ~retired.eqNullSafe(principal)).select(
        "retired_ipp",
        "principal_ipp",
        "field",
        diff_type.alias("kind"),
        retired,
        principal,
    )


def superseded_addresses(population: Population) -> DataFrame:
    """Return the distinct addresses superseded by a different entry with the same address line.

    Deduplication compares only the address line, so ``kind`` classifies what was discarded:
    other_town, other_post_code, lost_detail (a town or postal code missing from the surviving
    entry), or older_entry (an older entry for the same address).
    """
    # Wrap the line key in a struct to make the join null-safe.
    join_keys = ["ipp", "line"]
    entries = checkpoint(
        population.remapped_addresses.groupBy(
            "ipp",
            F.struct("line_key").alias("line"),
            F.struct(*ADDRESS_ORDER).alias("entry"),
        ).agg(F.count("*").alias("row_count"))
    )
    survivors = entries.groupBy(*join_keys).agg(
        F.max("entry").alias("kept"), F.count("*").alias("entries")
    )
    duplicates = salted_join(entries, survivors.filter(F.col("entries") > 1), join_keys)
    candidate = F.col("entry")
    survivor = F.col("kept")
    town, survivor_town = (
        search_form(entry["ville"]) for entry in (candidate, survivor)
    )
    postal_code = candidate["code_postal"]
    survivor_postal_code = survivor["code_postal"]
    diff_rules = {
        "other_town": town != survivor_town,
        "other_post_code": postal_code != survivor_postal_code,
        "lost_detail": (survivor_town.isNull() & town.isNotNull())
        | (survivor_postal_code.isNull() & postal_code.isNotNull()),
    }
    return duplicates.filter(candidate != survivor).select(
        "ipp",
        first_matching_rule(diff_rules, "older_entry").alias("kind"),
        "entry.*",
        "row_count",
        survivor["code_postal"].alias("kept_code_postal"),
        survivor["ville"].alias("kept_ville"),
    )


def find_implausible_dates(population: Population, run_date: date) -> DataFrame:
    """Return ``(ipp, rule)`` for each date plausibility rule that a published patient violates."""
    first_address = population.distinct_addresses.groupBy("ipp").agg(
        F.min("date_debut").alias("moved_in")
    )
    patients = population.patients_with(first_address, population.standing_answers)
    birth = F.col("date_naissance")
    death = F.col("date_deces")
    consent_date = F.col("date_recueil")
    today = F.lit(run_date)
    rules = {
        "birth_in_future": birth > today,
        "death_in_future": death > today,
        "death_before_birth": death < birth,
        "too_old": death.isNull() & (birth < F.add_months(today, -12 * MAX_AGE_YEARS)),
        "address_before_birth": F.col("moved_in") < birth,
        "consent_before_birth": consent_date < birth,
        "consent_after_death": consent_date > death,
    }
    return explode_rule_matches(patients, ["ipp"], rules, "rule")
