"""Reconcile input rows and audit what the consolidation rules drop or retain."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardloom.jobs import EXTRACT_DATE
from wardloom.plans import audits, rejects, screening
from wardloom.plans.population import Population
from wardloom.sources.layouts import PATIENTS
from wardloom.sources.sinks import write_csv, write_table
from wardloom.sources.storage import resolve_output_folder
from wardloom.sources.tables import TableFolder, read_table


def full_reject_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every source row that maps to no published patient, with its values and reject reason.

    Writes ``(source, ipp, reason, raw_values)`` to ``rejects_full``. Rows that are only superseded
    by a duplicate or a newer entry are excluded.
    """
    rejected_rows = rejects.build_rejects_table(
        Population(TableFolder(spark, data_dir, spread=False))
    )
    return write_table(
        rejected_rows, f"{resolve_output_folder(spark, out_dir)}/rejects_full"
    )


def row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the published, superseded and rejected rows in each extract.

    Returns one row per extract. The three counts sum to the input row count plus ``copies``, the
    extra rows created when conflicting registry entries map a row to multiple patients.
    """
    return rejects.reconcile_row_counts(Population.read(spark, data_dir))


def reject_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's monthly reject rate with its rate over the preceding twelve months.

    Covers the basic rejects table, grouped by month of registry change or consent response. Rows
    without a parseable date are grouped under the month ``unknown``.
    """
    return rejects.monthly_reject_rates(TableFolder(spark, data_dir))


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with conflicting duplicate rows, where deduplication loses information.

    Returns one row per such key, with its row count, variant count and differing fields. Values
    that are equal after cleaning do not count as conflicts.
    """
    return audits.find_conflicting_duplicates(read_table(spark, data_dir, PATIENTS))


def retired_record_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values in retired records that are missing or different in their principal record.

    Consolidation ignores retired records, so this reports the resulting data loss. Returns one
    row per merge and field, with both values as strings.
    """
    return audits.diff_retired_records(Population.read(spark, data_dir))


def superseded_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List addresses dropped by address line deduplication, and whether their location differed.

    Returns each distinct dropped entry with its row count, along with the post code and town of
    the retained entry.
    """
    return audits.superseded_addresses(Population.read(spark, data_dir))


def implausible_dates(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_DATE
) -> DataFrame:
    """Flag patients with implausible or inconsistent birth, death, address or consent dates.

    Returns ``(ipp, rule)``, with rules such as death_before_birth. A missing date is not itself
    a violation.
    """
    return audits.find_implausible_dates(Population.read(spark, data_dir), run_date)


def learn_sex_code_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each record's sex code against its given names, and write suspect records for review.

    Writes ``sex_code_scores``, which is returned, and ``sex_code_review``. Codes are never
    modified, and unknown values are not imputed.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    scores = screening.sex_code_scores(Population.read(spark, data_dir).records)
    stored_scores = write_table(scores, f"{out_dir}/sex_code_scores")
    write_csv(stored_scores.filter("suspect"), f"{out_dir}/sex_code_review")
    return stored_scores


def learn_unusual_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all patients by outlier score to detect incorrect merges, shared keys and test patients.

    Returns ``(ipp, rank, score, suspicion, evidence)``; rank 1 has the highest review priority.
    """
    return screening.score_outliers(Population.read(spark, data_dir))
