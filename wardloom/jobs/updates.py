"""Build the streaming output tables from the archived feeds.

Except for the history job, each job replays the archive through a `wardloom.streaming` job, in its
own directory under ``out_dir``. Reruns resume from that directory instead of overwriting it, and
ingest any new files in its ``inbox/<feed>``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardloom.jobs import REFRESH_DATE
from wardloom.plans import updates
from wardloom.plans.documents import DEFAULT_URIS, Uris
from wardloom.plans.population import Population
from wardloom.sources.layouts import PATIENT_FEED, PATIENTS, REGISTRY
from wardloom.sources.sinks import write_table
from wardloom.sources.storage import resolve_output_folder
from wardloom.sources.tables import TableFolder
from wardloom.streaming.feeds import replay
from wardloom.streaming.messages import (
    EditBursts,
    FeedHealth,
    MessageLog,
    RegistrationPairing,
)
from wardloom.streaming.routing import AddressRouter, ConsentStatus
from wardloom.streaming.upserts import (
    DOCUMENT_BUCKETS,
    DocumentRefresh,
    KeyMapUpserts,
    PatientUpserts,
)


def patient_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of patient records for identity audits.

    ``patient_history`` has one row per key and version. The initial version from the extract has a
    null ``valid_from``. Messages that leave a record unchanged do not create a new version.
    """
    tables = TableFolder(spark, data_dir)
    history = updates.build_record_history(
        Population(tables).records, tables[PATIENT_FEED]
    )
    return write_table(
        history, f"{resolve_output_folder(spark, out_dir)}/patient_history"
    )


def upsert_patients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert batches of patient messages into the cleaned patient table.

    Maintains ``live_patients``. The latest message by event time overwrites the whole record, and
    its ID is stored in ``maj_id``. Messages without a key are rejected.
    """
    tables = TableFolder(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    return replay(
        PatientUpserts(spark, f"{out_dir}/live_patients", tables[PATIENTS]), tables
    )


def upsert_key_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the key mapping table as keys are issued, merged, orphaned and unmerged.

    Maintains ``live_key_map``. The latest message by event time replaces all rows for its key, or
    deletes them if it makes the key unusable.
    """
    tables = TableFolder(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    return replay(
        KeyMapUpserts(spark, f"{out_dir}/live_key_map", tables[REGISTRY]), tables
    )


def stream_refresh_resources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = REFRESH_DATE,
    uris: Uris = DEFAULT_URIS,
    buckets: int = DOCUMENT_BUCKETS,
) -> DataFrame:
    """Incrementally refresh FHIR Patient documents from the patient and registry feeds.

    Maintains ``live_documents`` and returns ``(ipp, fhir_json)``. A merge reassigns a key's
    addresses and consent responses to its principal key, and an unmerge reverts that. Running with
    a later date also refreshes documents that have since expired. Set ``buckets`` once, to about
    one per million patients.
    """
    tables = TableFolder(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    job = DocumentRefresh(
        spark, f"{out_dir}/live_documents", tables, run_date, uris, buckets
    )
    return replay(job, tables)


def stream_latest_consent(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each patient's research consent status from responses that may arrive out of order.

    Maintains ``live_consents`` and returns the current response and response count per reference
    key. Responses that cannot be matched to a patient go to a reject table.
    """
    tables = TableFolder(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    return replay(
        ConsentStatus(spark, f"{out_dir}/live_consents", tables[REGISTRY]), tables
    )


def stream_route_addresses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean incoming addresses and route each exactly once to the matched or rejected output.

    Maintains ``live_addresses`` and returns the union of both outputs. The ``route`` column holds
    either ``attached`` or the rejection reason.
    """
    tables = TableFolder(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    return replay(
        AddressRouter(spark, f"{out_dir}/live_addresses", tables[REGISTRY]), tables
    )


def stream_land_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the at-least-once patient feed into a cleaned, deduplicated message log.

    Maintains ``message_log``. Messages are deduplicated on ``maj_id`` alone, and those without a
    patient key are retained.
    """
    tables = TableFolder(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    return replay(MessageLog(spark, f"{out_dir}/message_log"), tables)


def stream_feed_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute hourly counts of late messages, missing keys and invalid values in the patient feed.

    Maintains ``feed_health``. Each message is counted once, in its event-time hour, no matter how
    late it arrives.
    """
    tables = TableFolder(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    return replay(FeedHealth(spark, f"{out_dir}/feed_health"), tables)


def stream_edit_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each record's edits into bursts so that consumers are notified once per burst.

    Maintains ``edit_bursts``. A gap of more than ten minutes ends a burst, so a late message can
    merge two bursts.
    """
    tables = TableFolder(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    return replay(EditBursts(spark, f"{out_dir}/edit_bursts"), tables)


def stream_pair_registrations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join key activations to patient records to identify keys whose record is overdue.

    Maintains ``registration_pairs``. Returns each activation with the number of records emitted for
    its key within an hour of it, and the ID of the earliest one.
    """
    tables = TableFolder(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    return replay(RegistrationPairing(spark, f"{out_dir}/registration_pairs"), tables)
