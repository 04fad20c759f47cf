"""Ingestion jobs: parse, profile and validate delivered files before consolidation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.plans import deliveries, estimates, quality
from wardloom.session import run_concurrently
from wardloom.sources import storage
from wardloom.sources.layouts import ADDRESSES, ANSWERS, CSV_LINES, PATIENT_FEED
from wardloom.sources.sinks import write_table
from wardloom.sources.tables import (
    TableFolder,
    missing_columns,
    read_table,
    read_extracts_as_stored,
)


def read_csv_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse a site's raw CSV lines into string columns, using each file's own header.

    Returns one row per non-blank data line, with its file, its extract and the columns of all four
    extracts. Short lines are padded with nulls and long lines are truncated. Each extract is
    written under its own name, so ``out_dir`` can be used as input to the other jobs.
    """
    out_dir = storage.resolve_output_folder(spark, out_dir)
    records = storage.checkpoint(
        deliveries.records(read_table(spark, data_dir, CSV_LINES))
    )
    write_tasks = (
        partial(write_table, df, f"{out_dir}/{name}.parquet")
        for name, df in deliveries.extracts(records).items()
    )
    run_concurrently(spark, *write_tasks)
    return records


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the CSV lines that parsing would pad or truncate, so the sender can fix them.

    Writes each malformed line unchanged to ``csv_quarantine``, with its ``reason`` (unclosed_quote,
    too_few_fields or too_many_fields) and the expected and actual field counts.
    """
    malformed_lines = deliveries.find_malformed_lines(
        read_table(spark, data_dir, CSV_LINES)
    )
    return write_table(
        malformed_lines,
        f"{storage.resolve_output_folder(spark, out_dir)}/csv_quarantine",
    )


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, padded and distinct values in every raw column of the extracts.

    Returns one row per extract and column. All counts are exact, and an empty string counts as
    null.
    """
    return quality.profile_columns(TableFolder(spark, data_dir))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw value in the date columns with its parsed date, or null if invalid.

    Returns one row per date column and raw value, with the matching date format and the row count.
    Frequent values that match no format show what a source system should fix.
    """
    return quality.profile_date_values(TableFolder(spark, data_dir))


def code_value_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw value in the coded columns with its code, or null if unmapped.

    Returns one row per coded column and raw value, with its row count. A frequent unmapped value
    is a candidate for the code lists in `wardloom.codes`.
    """
    return quality.profile_code_values(TableFolder(spark, data_dir))


def input_quality_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tolerance: float = 0.01,
) -> DataFrame:
    """Run data quality checks on the extracts and write a report and a pass/fail summary.

    Writes one row per extract and rule to ``quality_checks``. A check passes if the fraction of
    failing rows is within ``tolerance``. The overall result is written to ``quality_verdict.json``
    and also fails if an extract is missing a column. Failures are reported, never raised.
    """
    out_dir = storage.resolve_output_folder(spark, out_dir)
    missing = missing_columns(read_extracts_as_stored(spark, data_dir))
    checks = quality.run_quality_gate(TableFolder(spark, data_dir), tolerance)
    report = write_table(checks, f"{out_dir}/quality_checks")
    # Safe to collect: at most one row per extract and rule.
    failed_checks = [
        f"{row.source}.{row.rule}" for row in report.filter(~F.col("passed")).collect()
    ]
    summary = {
        "passed": not failed_checks and not missing,
        "failed": failed_checks,
        "missing_columns": missing,
    }
    storage.write_summary(spark, f"{out_dir}/quality_verdict.json", summary)
    return report


def approx_overused_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy-hitter keys with at least ``share`` of the address, consent or message rows.

    Such a key may be a placeholder that would combine many people in one document. Returns one row
    per source and key, with the source's exact row count and the key's estimated row count.
    """
    sources = (ADDRESSES, ANSWERS, PATIENT_FEED)
    return estimates.find_frequent_keys(TableFolder(spark, data_dir), sources, share)


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the key overlap between extracts, to check that they cover the same population.

    Returns one row per pair of extracts. Source keys are compared without resolving merges.
    """
    return estimates.estimate_source_overlap(TableFolder(spark, data_dir))
