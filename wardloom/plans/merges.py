"""Merge registry keys based on clerical reviews. Similarity alone never triggers a merge."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardloom.codes import RETIRED
from wardloom.functions.conditions import first_matching_rule
from wardloom.operators.components import connected_components
from wardloom.operators.reshape import union_by_name
from wardloom.operators.skew import find_heavy_keys, salted_join
from wardloom.plans import cleaning, identity, linkage, registry
from wardloom.sources.layouts import (
    EXTRACT_COLUMNS,
    PATIENTS,
    REGISTRY,
    REVIEWED_PAIRS,
    Tables,
)
from wardloom.sources.storage import checkpoint, release_checkpoints

KEEP, RETIRE, HOLD = "keep", "retire", "hold"


def plan_merges(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the merge action for each confirmed duplicate key, and the reviews to recheck.

    A group is a connected component of active keys linked by reviews labelled as matches. Its
    principal is the key that has been in its current state longest, with null dates last and ties
    broken by the smallest key. A single non-match label within a group puts all of it on hold.

    The first result has ``(ipp, principal_ipp, key_count, action)`` for each key in a group. The
    second has all labelled reviews within the groups on hold, with their ``principal_ipp``.
    """
    state = checkpoint(registry.get_current_state(tables[REGISTRY]).drop("state_count"))
    reviews = _resolve_reviewed_pairs(tables, state)
    components = connected_components(reviews.filter("meme_personne"), "end_a", "end_b")
    members = checkpoint(
        components.toDF("ipp", "group").join(
            state.select("ipp", "date_modification"), "ipp"
        )
    )
    heavy_keys = {
        **find_heavy_keys(reviews, ["end_a"]),
        **find_heavy_keys(reviews, ["end_b"]),
    }
    grouped_reviews = reviews
    for end_col, group_col in (("end_a", "group"), ("end_b", "other_group")):
        groups = members.select("ipp", "group").toDF(end_col, group_col)
        grouped_reviews = salted_join(
            grouped_reviews, groups, [end_col], heavy=heavy_keys
        )
    intra_group_reviews = checkpoint(
        grouped_reviews.filter(F.col("group") == F.col("other_group"))
    )

    modified_date = F.col("date_modification")
    groups = members.groupBy("group").agg(
        F.min(F.struct(modified_date.isNull(), modified_date, "ipp"))["ipp"].alias(
            "principal_ipp"
        ),
        F.count("*").alias("key_count"),
    )
    conflicts = intra_group_reviews.groupBy("group").agg(
        F.bool_or(~F.col("meme_personne")).alias("disputed")
    )
    groups = checkpoint(groups.join(conflicts, "group"))
    release_checkpoints(state, reviews)

    action_rules = {
        HOLD: F.col("disputed"),
        KEEP: F.col("ipp") == F.col("principal_ipp"),
    }
    decisions = salted_join(members, groups, ["group"]).select(
        "ipp",
        "principal_ipp",
        "key_count",
        first_matching_rule(action_rules, RETIRE).alias("action"),
    )
    disputed_reviews = salted_join(
        intra_group_reviews, groups.filter("disputed"), ["group"]
    )
    return decisions, disputed_reviews.select(
        "principal_ipp", "key_count", *reviews.columns
    )


def _resolve_reviewed_pairs(tables: Tables, state: DataFrame) -> DataFrame:
    """Checkpoint the labelled reviews that resolve to distinct patients ``end_a`` and ``end_b``."""
    resolved = registry.resolve_chains_from_state(state).filter(
        F.col("outcome") == registry.RESOLVED
    )
    chain_ends = checkpoint(resolved.select("ipp", "end_ipp"))
    patient_keys = cleaning.keys(tables[PATIENTS]).distinct().toDF("end_ipp")
    valid_mappings = salted_join(
        chain_ends, patient_keys, ["end_ipp"], "left_semi"
    ).select("ipp", "end_ipp")

    labelled = linkage.clean_reviews(tables[REVIEWED_PAIRS]).dropna(
        subset="meme_personne"
    )
    reviews = labelled
    for key, end_col in (("ipp_a", "end_a"), ("ipp_b", "end_b")):
        heavy_keys = find_heavy_keys(labelled, [key])
        reviews = salted_join(
            reviews, valid_mappings.toDF(key, end_col), [key], heavy=heavy_keys
        )
    unmerged_pairs = reviews.filter(F.col("end_a") != F.col("end_b"))
    checkpointed = checkpoint(
        unmerged_pairs.select(*labelled.columns, "end_a", "end_b")
    )
    release_checkpoints(chain_ends)
    return checkpointed


def apply_merges(
    raw_registry: DataFrame, decisions: DataFrame, run_date: date
) -> DataFrame:
    """Apply the retire actions in the materialised ``decisions`` to a raw registry.

    A retired key's rows are replaced by a single row, since any active row would keep it published.
    Rows that reference a retired key are redirected to its principal, except the principal's own.
    They keep their dates, so that no stale row becomes current. All other rows are unchanged.
    """
    registry_cols = EXTRACT_COLUMNS[REGISTRY]
    retired = decisions.filter(F.col("action") == RETIRE).select("ipp", "principal_ipp")
    cleaned = cleaning.registry_rows(
        raw_registry.withColumn("raw", F.struct(*registry_cols))
    )
    cleaned = cleaned.select("raw", "ipp", identity.reference_key().alias("target"))
    remaining = salted_join(cleaned, retired.select("ipp"), ["ipp"], "left_anti")
    successors = retired.toDF("target", "successor")
    remaining = salted_join(
        remaining, successors, ["target"], "left", find_heavy_keys(cleaned, ["target"])
    )

    successor = F.nullif("successor", "ipp")
    redirected = F.col("raw").withField(
        "ipp_principal", F.coalesce(successor, "raw.ipp_principal")
    )
    retirements = retired.select(
        "ipp", F.lit(RETIRED), "principal_ipp", F.lit(str(run_date))
    )
    return union_by_name(
        [
            remaining.select(F.inline(F.array(redirected))),
            retirements.toDF(*registry_cols),
        ]
    )
