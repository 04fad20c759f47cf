"""Key registry audits and transitive resolution of merge chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardloom.codes import ACTIVE, RETIRED
from wardloom.functions.conditions import first_matching_rule
from wardloom.functions.dates import parse_date
from wardloom.operators.chains import find_chain_ends, find_cycles
from wardloom.operators.reshape import explode_rule_matches, union_by_name
from wardloom.operators.skew import salted_join
from wardloom.operators.survivors import greatest_per_key
from wardloom.plans import cleaning, identity
from wardloom.sources.storage import checkpoint

RESOLVED = "resolved"


def get_current_state(registry: DataFrame) -> DataFrame:
    """Return each key's latest row and its number of distinct states.

    Date ties are broken by the greater status, so retired takes precedence over active.
    """
    cleaned = cleaning.drop_null_keys(cleaning.registry_rows(registry))
    latest = greatest_per_key(
        cleaned.withColumn("date_modification", parse_date(F.col("date_modification"))),
        ["ipp"],
        ["date_modification", "statut", "ipp_principal"],
        state_count=F.count_distinct(F.struct("statut", "ipp_principal")),
    )
    return latest.select(
        "ipp", "statut", "ipp_principal", "date_modification", "state_count"
    )


def find_anomalies(registry: DataFrame) -> DataFrame:
    """Return distinct ``(ipp, anomaly)`` pairs for conflicting rows and broken links."""
    cleaned = cleaning.drop_null_keys(cleaning.registry_rows(registry))
    key = F.col("ipp")
    principal = F.col("ipp_principal")
    is_active = identity.is_active()
    is_retired = identity.is_retired()
    key_checks = {
        "repeated": F.count("*") > 1,
        "active_and_retired": F.bool_or(is_active) & F.bool_or(is_retired),
        "several_principals": F.min(principal) != F.max(principal),
        "bad_status": F.bool_or(identity.has_bad_status()),
        "active_with_principal": F.bool_or(is_active & (principal != key)),
        "no_principal": F.bool_or(identity.is_orphan()),
        "own_principal": F.bool_or(is_retired & (principal == key)),
    }
    principals = cleaned.groupBy(key.alias("ipp_principal")).agg(
        F.count_if(is_retired).alias("retirements")
    )
    merges = cleaned.filter(identity.is_merged()).select(key, principal)
    principal_checks = {
        "principal_unregistered": F.bool_or(F.col("retirements").isNull()),
        "principal_retired": F.bool_or((F.col("retirements") > 0) & (principal != key)),
    }
    joined = salted_join(merges, principals, ["ipp_principal"], "left")
    return union_by_name(
        [_check_per_key(cleaned, key_checks), _check_per_key(joined, principal_checks)]
    )


def _check_per_key(df: DataFrame, checks: dict) -> DataFrame:
    results = df.groupBy("ipp").agg(
        *(check.alias(name) for name, check in checks.items())
    )
    return explode_rule_matches(
        results, ["ipp"], {name: F.col(name) for name in checks}, "anomaly"
    )


def resolve_chains(registry: DataFrame) -> DataFrame:
    """Follow each key's merge chain to its end and return ``(ipp, outcome, end_ipp, hops)``.

    The outcome is resolved if the chain ends at an active key; otherwise it is orphan, bad_status,
    unregistered or cycle.
    """
    state = get_current_state(registry).select("ipp", "statut", "ipp_principal")
    return resolve_chains_from_state(checkpoint(state))


def resolve_chains_from_state(state: DataFrame) -> DataFrame:
    """Resolve chains like `resolve_chains`, from a materialized `get_current_state` result."""
    outcome = first_matching_rule(
        {
            RESOLVED: identity.is_active(),
            "orphan": identity.is_orphan(),
            "bad_status": identity.has_bad_status(),
        }
    )
    terminal_keys = state.select(
        "ipp",
        outcome.alias("outcome"),
        F.col("ipp").alias("end_ipp"),
        F.lit(0).alias("hops"),
    ).filter(F.col("outcome").isNotNull())

    chain_ends = find_chain_ends(
        state.filter(identity.is_merged()), "ipp", "ipp_principal"
    )
    chain_ends = chain_ends.withColumnRenamed("end", "end_ipp")
    fallback_outcome = F.when(F.col("end_ipp").isNull(), "cycle").otherwise(
        "unregistered"
    )
    merged_keys = salted_join(
        chain_ends, terminal_keys.select("end_ipp", "outcome"), ["end_ipp"], "left"
    ).select(
        "ipp",
        F.coalesce("outcome", fallback_outcome).alias("outcome"),
        "end_ipp",
        F.col("hops").cast("int"),
    )
    return union_by_name([terminal_keys, merged_keys])


def build_resolved_key_map(chains: DataFrame) -> DataFrame:
    """Map each resolved key from `resolve_chains` directly to its active key."""
    return chains.filter(F.col("outcome") == RESOLVED).select(
        "ipp",
        F.col("end_ipp").alias("ipp_ref"),
        F.when(F.col("hops") == 0, ACTIVE).otherwise(RETIRED).alias("statut"),
    )


def unresolved_keys(chains: DataFrame) -> DataFrame:
    """Return ``(ipp, motif)`` for keys that `resolve_chains` could not resolve to an active key."""
    unresolved = chains.filter(F.col("outcome") != RESOLVED)
    return unresolved.select("ipp", F.col("outcome").alias("motif"))


def find_merge_cycles(registry: DataFrame) -> DataFrame:
    """Find cycles in the current merges, with the number of keys that lead into each."""
    merges = get_current_state(registry).filter(identity.is_merged())
    return find_cycles(merges, "ipp", "ipp_principal").withColumnRenamed(
        "first", "first_ipp"
    )
