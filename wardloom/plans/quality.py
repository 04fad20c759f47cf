"""Data profiling and quality checks on the raw extracts, before consolidation."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom import codes
from wardloom.functions.coded import key_status, objection, sex_code
from wardloom.functions.conditions import decode, case_when
from wardloom.functions.dates import date_layout, parse_date
from wardloom.functions.text import lower_label, null_if_empty
from wardloom.operators.reshape import union_by_name
from wardloom.plans import cleaning
from wardloom.sources.layouts import (
    ADDRESSES,
    ANSWERS,
    EXTRACT_COLUMNS,
    PATIENTS,
    REGISTRY,
    Tables,
    date_columns,
)

CODED_COLUMNS = {
    PATIENTS: ["sexe"],
    REGISTRY: ["statut"],
    ADDRESSES: ["type_adresse"],
    ANSWERS: ["opposition"],
}
GATE_RULES = {
    PATIENTS: ("key_present", "key_unique", "key_registered", "dates_readable"),
    REGISTRY: ("key_present", "key_unique", "dates_readable", "status_known"),
    ADDRESSES: ("key_present", "key_registered", "dates_readable"),
    ANSWERS: ("key_present", "key_registered", "dates_readable", "answer_readable"),
}


def _value_counts(
    extracts: Tables, columns_by_source: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return ``(source, field, raw, row_count)`` per column value, treating empty as null."""
    unpivoted = union_by_name(
        extracts[source]
        .unpivot([], list(names), "field", "raw")
        .select(
            F.lit(source).alias("source"),
            "field",
            null_if_empty(F.col("raw")).alias("raw"),
        )
        for source, names in columns_by_source.items()
    )
    return unpivoted.groupBy("source", "field", "raw").agg(
        F.count("*").alias("row_count")
    )


def profile_date_values(extracts: Tables) -> DataFrame:
    """Return the distinct values of each date column with their parsed date and detected format."""
    value_counts = _value_counts(
        extracts, {source: date_columns(source) for source in EXTRACT_COLUMNS}
    )
    raw = F.col("raw")
    return value_counts.filter(raw.isNotNull()).select(
        "field",
        "raw",
        parse_date(raw).alias("parsed"),
        date_layout(raw).alias("layout"),
        "row_count",
    )


def _known_status(raw_status: Column) -> Column:
    return decode(
        key_status(raw_status),
        {status: [status] for status in (codes.ACTIVE, codes.RETIRED)},
    )


def profile_code_values(extracts: Tables) -> DataFrame:
    """Return the distinct values of each coded column with their standard code, if recognized."""
    raw = F.col("raw")
    decoded_by_field = {
        "sexe": F.nullif(sex_code(raw), F.lit(codes.UNKNOWN_SEX)),
        "statut": _known_status(raw),
        "type_adresse": decode(lower_label(raw), codes.ADDRESS_USE_SPELLINGS),
        "opposition": objection(raw).cast("string"),
    }
    code = case_when(
        (F.col("field") == name, decoded) for name, decoded in decoded_by_field.items()
    )
    value_counts = _value_counts(extracts, CODED_COLUMNS).filter(raw.isNotNull())
    return value_counts.select("field", "raw", code.alias("code"), "row_count")


def profile_columns(extracts: Tables) -> DataFrame:
    """Compute null, blank, padded and distinct counts and the maximum length of each raw column."""
    value_counts = _value_counts(extracts, EXTRACT_COLUMNS)
    fields = (
        F.struct(F.lit(source).alias("source"), F.lit(name).alias("field"))
        for source, names in EXTRACT_COLUMNS.items()
        for name in names
    )
    # Add a zero-count row per column so that empty extracts still appear in the report.
    placeholder_rows = value_counts.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*fields)), F.lit(0).alias("row_count")
    )
    raw, trimmed = F.col("raw"), F.trim("raw")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("row_count")).otherwise(0))

    return (
        union_by_name([value_counts, placeholder_rows])
        .groupBy("source", "field")
        .agg(
            F.sum("row_count").alias("row_count"),
            count_rows_where(raw.isNull()).alias("null_count"),
            count_rows_where(trimmed == "").alias("blank_count"),
            count_rows_where((trimmed != "") & (trimmed != raw)).alias("padded_count"),
            F.count(raw).alias("distinct_count"),
            F.max(F.length(raw)).alias("max_length"),
        )
    )


def _check_result(
    source: str, rule: str, row_count: Column, failed_count: Column
) -> Column:
    return F.struct(
        F.lit(source).alias("source"),
        F.lit(rule).alias("rule"),
        F.coalesce(row_count, F.lit(0)).alias("row_count"),
        F.coalesce(failed_count, F.lit(0)).alias("failed"),
    )


def _aggregate_results(df: DataFrame, results: Iterable[Column]) -> DataFrame:
    """Return one row per `_check_result`, all aggregated in a single pass over ``df``."""
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _run_row_checks(extracts: Tables, source: str) -> DataFrame:
    """Run the row-level checks on one extract."""
    invalid_date_flags = (
        (F.trim(name) != "") & parse_date(F.col(name)).isNull()
        for name in date_columns(source)
    )
    failure_conditions = {
        "key_present": null_if_empty(F.trim("ipp")).isNull(),
        "dates_readable": reduce(or_, invalid_date_flags),
        "status_known": _known_status(F.col("statut")).isNull(),
        "answer_readable": objection(F.col("opposition")).isNull(),
    }
    results = (
        _check_result(source, rule, F.count("*"), F.count_if(condition))
        for rule, condition in failure_conditions.items()
        if rule in GATE_RULES[source]
    )
    return _aggregate_results(extracts[source], results)


def _run_key_checks(extracts: Tables) -> DataFrame:
    """Check key uniqueness and referential integrity, using per-key counts to avoid a join."""
    keys = union_by_name(
        cleaning.keys(extracts[source]).withColumn(source, F.lit(True))
        for source in GATE_RULES
    )
    key_counts = keys.groupBy("ipp").agg(
        *(F.count(source).alias(source) for source in GATE_RULES)
    )
    has_key, results = F.col("ipp").isNotNull(), []
    for source, rules in GATE_RULES.items():
        row_count = F.col(source)
        failure_counts = {
            "key_unique": F.when(has_key & (row_count > 1), row_count - 1),
            "key_registered": F.when(has_key & (F.col(REGISTRY) == 0), row_count),
        }
        results += [
            _check_result(source, rule, F.sum(row_count), F.sum(count))
            for rule, count in failure_counts.items()
            if rule in rules
        ]
    return _aggregate_results(key_counts, results)


def run_quality_gate(extracts: Tables, tolerance: float) -> DataFrame:
    """Count the rows failing each of `GATE_RULES` and check the rate against ``tolerance``."""
    report = union_by_name(
        [
            *(_run_row_checks(extracts, source) for source in GATE_RULES),
            _run_key_checks(extracts),
        ]
    )
    max_failures = F.col("row_count") * F.lit(str(tolerance)).cast("decimal(12,10)")
    return report.withColumn("passed", F.col("failed") <= max_failures)
