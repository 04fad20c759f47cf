"""Prepare Patient documents for release to an API: repair, prune, then validate."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.functions import fhir
from wardloom.plans import documents, places, profile
from wardloom.plans.documents import Uris
from wardloom.plans.population import Population


def candidates(
    population: Population, street_list: DataFrame, run_date: date, uris: Uris
) -> DataFrame:
    """Return ``ipp``, the pruned ``document`` and post code ``repairs`` per published patient.

    Post codes are checked after addresses are deduplicated. Addresses keep the order given by their
    original codes, and each repair refers to its address by zero-based ``position`` in the document.
    """

    def apply_repair(address: Column) -> Column:
        return address.withField("code_postal", address["final_code"])

    def build_repair_record(address: Column, position: Column) -> Column:
        repair = fhir.element(
            position=position,
            ligne_adresse=address["ligne_adresse"],
            ville=address["ville"],
            former_code=address["code_postal"],
            final_code=address["final_code"],
        )
        return F.when(address["status"] == places.REPAIRED, repair)

    population = population.partitioned
    checked_addresses = places.with_checked_post_code(
        population.addresses_by_patient, street_list
    )
    patients = population.consolidated_with(
        checked_addresses, "status", "final_code"
    ).withColumns(
        {
            "adresses": F.transform("adresses", apply_repair),
            "repairs": F.array_compact(F.transform("adresses", build_repair_record)),
        }
    )
    document = fhir.element(**documents.patient_members(run_date, uris))
    unpruned_df = patients.select("ipp", document.alias("document"), "repairs")
    pruned_document = fhir.prune_empty_values(
        F.col("document"), unpruned_df.schema["document"].dataType
    )
    return unpruned_df.withColumn("document", pruned_document)


def validate_release_candidates(candidates_df: DataFrame, uris: Uris) -> DataFrame:
    """Validate the output of `candidates`, returning ``(ipp, repairs, errors, fhir_json, released)``.

    The profile allows a resource without an id, but an API cannot store one. The id is therefore
    validated as it was before pruning, so an empty id fails the format rule.
    """
    document = F.col("document")
    document_with_id = document.withField("id", F.col("ipp"))
    errors = profile.failed_error_rules(
        document_with_id, candidates_df.schema["document"].dataType, uris
    )
    return candidates_df.select(
        "ipp",
        "repairs",
        errors.alias("errors"),
        fhir.to_json(document).alias("fhir_json"),
    ).withColumn("released", F.size("errors") == 0)
