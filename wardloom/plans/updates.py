"""Apply patient and registry update messages sent after the extracts.

Each message holds the full new state of a key. The latest message per key is chosen by emission
time, with ties broken by the highest message ID. This ordering is independent of arrival, so
messages may be late, duplicated or batched in any way.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardloom.functions.dates import time_bucket
from wardloom.operators.reshape import union_by_name
from wardloom.operators.sequences import with_neighbours
from wardloom.operators.skew import find_heavy_keys
from wardloom.operators.survivors import get_latest_versions, latest_per_key
from wardloom.plans import cleaning, identity
from wardloom.plans.cleaning import PATIENT_FIELDS
from wardloom.plans.population import Population
from wardloom.sources.layouts import PATIENT_FEED, REGISTRY_FEED, Tables
from wardloom.sources.storage import checkpoint

VERSION_COLUMNS = ("emis_le", "maj_id")


def with_initial_version(df: DataFrame) -> DataFrame:
    """Add null version columns to extract rows, so that any message supersedes them."""
    return df.withColumns(
        {
            "emis_le": F.lit(None).cast("timestamp_ntz"),
            "maj_id": F.lit(None).cast("long"),
        }
    )


def build_record_versions(messages: DataFrame) -> DataFrame:
    """Return the cleaned record and version of each raw patient message that has a key."""
    cleaned = cleaning.drop_null_keys(cleaning.patient_rows(messages))
    return cleaned.select("ipp", *PATIENT_FIELDS, *VERSION_COLUMNS)


def build_link_versions(messages: DataFrame) -> DataFrame:
    """Return the key map row and version of each raw registry message that has a key.

    A message that invalidates its key has a null ``ipp_ref``. This tombstone must be kept, or an
    older, late-arriving message would restore the key.
    """
    cleaned = cleaning.drop_null_keys(cleaning.registry_rows(messages))
    return cleaned.select(
        "ipp", identity.reference_key().alias("ipp_ref"), "statut", *VERSION_COLUMNS
    )


def get_latest_messages(versions: DataFrame) -> DataFrame:
    """Return the latest message for each key."""
    return latest_per_key(versions, ["ipp"], VERSION_COLUMNS)


def winners(versions: DataFrame) -> DataFrame:
    """Return the latest message for each key, or its initial rows if it has no messages."""
    return get_latest_versions(versions, ["ipp"], VERSION_COLUMNS)


def get_active_links(links: DataFrame) -> DataFrame:
    """Filter tombstones out of the latest link versions returned by `winners`."""
    return links.filter(F.col("ipp_ref").isNotNull())


def build_updated_population(tables: Tables) -> Population:
    """Build the population from the extracts with all patient and registry messages applied."""
    baseline = Population(tables).partitioned
    records = winners(
        union_by_name(
            [
                with_initial_version(baseline.records),
                build_record_versions(tables[PATIENT_FEED]),
            ]
        )
    )
    links = winners(
        union_by_name(
            [
                with_initial_version(baseline.key_map),
                build_link_versions(tables[REGISTRY_FEED]),
            ]
        )
    )
    return Population(
        tables,
        records=records.drop(*VERSION_COLUMNS),
        key_map=checkpoint(get_active_links(links).drop(*VERSION_COLUMNS)),
        partitions=baseline.partitions,
    )


def build_record_history(records: DataFrame, messages: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of every record, skipping messages that change nothing."""
    updates = latest_per_key(
        build_record_versions(messages), ["ipp", "emis_le"], ["maj_id"]
    )
    versions = union_by_name([with_initial_version(records), updates]).drop("maj_id")
    heavy_keys = find_heavy_keys(
        cleaning.drop_null_keys(cleaning.keys(messages)), ["ipp"]
    )
    minute_bucket = F.coalesce(
        time_bucket(F.col("emis_le"), timedelta(minutes=1)), F.lit(-1)
    )

    with_previous = with_neighbours(
        versions, "ipp", ["emis_le"], PATIENT_FIELDS, minute_bucket, heavy_keys
    )
    is_change = ~F.struct(*PATIENT_FIELDS).eqNullSafe(F.col("previous"))
    changes = with_previous.filter(is_change).select(*versions.columns)
    return with_neighbours(
        changes, "ipp", ["emis_le"], ["emis_le"], minute_bucket, heavy_keys
    ).select(
        "ipp",
        F.col("position").cast("int").alias("version"),
        *PATIENT_FIELDS,
        F.col("emis_le").alias("valid_from"),
        F.col("next.emis_le").alias("valid_to"),
    )
