"""Lookup tables that an API uses to search for published patients."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.functions.text import search_form
from wardloom.operators.reshape import union_by_name
from wardloom.operators.skew import salted_join
from wardloom.plans import identity, registry
from wardloom.plans.population import Population
from wardloom.sources.layouts import REGISTRY
from wardloom.sources.storage import checkpoint


def build_identifier_index(population: Population) -> DataFrame:
    """Return ``(identifier_value, identifier_use, ipp)`` for current and former patient keys."""
    published = population.patients.select("ipp")
    former_keys = salted_join(
        identity.former_keys(population.key_map), published, ["ipp"], "left_semi"
    )
    return union_by_name(
        df.select(value_col, F.lit(use), "ipp").toDF(
            "identifier_value", "identifier_use", "ipp"
        )
        for df, value_col, use in (
            (published, "ipp", "official"),
            (former_keys, "former_ipp", "old"),
        )
    )


def identifiers_with_owner_counts(population: Population) -> DataFrame:
    """Return `build_identifier_index` rows with the number of patients per identifier value."""
    identifiers = checkpoint(build_identifier_index(population))
    owner_counts = identifiers.groupBy("identifier_value").agg(
        F.count_distinct("ipp").alias("owner_count")
    )
    # Shared values are rare, which usually lets Spark broadcast them.
    shared_values = owner_counts.filter(F.col("owner_count") > 1)
    return salted_join(identifiers, shared_values, ["identifier_value"], "left").fillna(
        {"owner_count": 1}
    )


def find_successors(population: Population) -> DataFrame:
    """Return ``(ipp, replaced_by, reason)`` for each key whose latest registry row is retired.

    ``replaced_by`` is the last key in the merge chain. If the retired key cannot be linked to it,
    ``reason`` is still_published (an earlier row keeps the key published), no_patient (the chain
    ends at an active key without a patient), or another outcome of `registry.resolve_chains`.
    """
    chains = registry.resolve_chains(population.extracts[REGISTRY])
    outcome = F.col("outcome")
    retired = checkpoint(
        chains.filter(~F.col("hops").eqNullSafe(0) | (outcome == "orphan"))
    )
    published = population.patients.select("ipp", F.lit(True))
    successors = salted_join(
        retired, published.toDF("end_ipp", "has_patient"), ["end_ipp"], "left"
    )
    flagged = successors.join(published.toDF("ipp", "is_published"), "ipp", "left")
    chain_error = F.when(outcome == registry.RESOLVED, "no_patient").otherwise(outcome)
    unlinked_reason = F.when(F.col("has_patient").isNull(), chain_error)
    reason = F.when(F.col("is_published"), "still_published").otherwise(unlinked_reason)
    return flagged.select(
        "ipp", F.col("end_ipp").alias("replaced_by"), reason.alias("reason")
    )


def build_name_index(population: Population) -> DataFrame:
    """Return the distinct ``(ipp, kind, term)`` for normalised birth, usual and given names."""

    def build_entry(kind: str, name: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), search_form(name).alias("term"))

    family_terms = F.array(
        build_entry("birth", F.col("nom_naissance")),
        build_entry("usual", F.col("nom_usuel")),
    )
    given_terms = F.transform(
        F.coalesce("prenoms", F.array()), lambda name: build_entry("given", name)
    )
    terms = population.patients.select(
        "ipp", F.concat(family_terms, given_terms).alias("terms")
    )
    return terms.select("ipp", F.inline(F.array_distinct("terms"))).filter(
        F.col("term").isNotNull()
    )
