"""Ingest, validate and link Patient resources from other healthcare facilities."""

from pyspark.sql import DataFrame, SparkSession

from wardloom.plans import external
from wardloom.plans.documents import DEFAULT_URIS, Uris
from wardloom.plans.population import Population
from wardloom.session import run_concurrently
from wardloom.sources.layouts import EXTERNAL_RESOURCES
from wardloom.sources.sinks import write_table
from wardloom.sources.storage import checkpoint, resolve_output_folder
from wardloom.sources.tables import read_table


def read_external_resources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    uris: Uris = DEFAULT_URIS,
) -> DataFrame:
    """Flatten external Patient resources into a typed table, and quarantine all other lines.

    Writes ``external_patients``, which is returned, and ``external_quarantine``. Fields with the
    wrong JSON type are parsed as null, and values are not cleaned.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    raw_resources = read_table(spark, data_dir, EXTERNAL_RESOURCES)
    flattened = checkpoint(external.flatten(raw_resources, uris.identifier_system))
    patients, _ = run_concurrently(
        spark,
        lambda: write_table(
            external.patients(flattened), f"{out_dir}/external_patients"
        ),
        lambda: write_table(
            external.unreadable(flattened), f"{out_dir}/external_quarantine"
        ),
    )
    return patients


def validate_external_resources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each received line and write its rule violations for reporting to the sender.

    Writes ``(ligne_id, rule, emetteur)`` to ``external_violations``. The rules cover JSON syntax,
    resource type, ids, empty values, codes and dates.
    """
    violations = external.find_violations(
        read_table(spark, data_dir, EXTERNAL_RESOURCES)
    )
    return write_table(
        violations, f"{resolve_output_folder(spark, out_dir)}/external_violations"
    )


def match_external_patients(
    spark: SparkSession, data_dir: str, uris: Uris = DEFAULT_URIS
) -> DataFrame:
    """Match external Patients to published patients by referenced key or by name and birth date.

    Returns one row per external Patient, with the match ``basis`` and the candidate count.
    ``ipp`` is populated only if there is exactly one candidate.
    """
    raw_resources = read_table(spark, data_dir, EXTERNAL_RESOURCES)
    external_patients = external.patients(
        external.flatten(raw_resources, uris.identifier_system)
    )
    return external.matches(external_patients, Population.read(spark, data_dir))
