"""Parse a delivery of raw CSV lines using each file's own header.

A file's header is its line with the lowest ``ligne_id``. Headers are found with an aggregation and
joined back, so a file of any size is parsed in parallel across the partitions holding its lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardloom.functions.conditions import first_matching_rule
from wardloom.functions.csv_fields import field_value, is_unclosed, split_fields
from wardloom.operators.bloom import bloom_prefilter
from wardloom.operators.skew import salted_join
from wardloom.sources.layouts import EXTRACT_COLUMNS, Tables
from wardloom.sources.storage import checkpoint

KNOWN_COLUMNS = tuple(
    dict.fromkeys(name for names in EXTRACT_COLUMNS.values() for name in names)
)


def _parse_data_lines(lines: DataFrame) -> DataFrame:
    """Split non-blank data lines into ``fields`` and attach their file's header metadata."""
    header_ids = lines.groupBy("fichier").agg(F.min("ligne_id").alias("ligne_id"))
    header_lines = bloom_prefilter(lines, header_ids, header_ids.columns).join(
        header_ids, header_ids.columns, "left_semi"
    )
    parsed_headers = header_lines.withColumn(
        "names", F.transform(split_fields(F.col("texte")), field_value)
    )
    positions = F.transform(
        F.lit(list(KNOWN_COLUMNS)),
        lambda name: (F.array_position("names", name) - 1).cast("int"),
    )
    headers = parsed_headers.select(
        "fichier",
        F.col("ligne_id").alias("header_id"),
        F.size("names").alias("expected_fields"),
        positions.alias("positions"),
    )
    # Checkpoint so the headers' size is known; if small, a broadcast avoids shuffling the lines.
    joined = salted_join(lines, checkpoint(headers), ["fichier"])
    data_lines = joined.filter(
        (F.col("ligne_id") != F.col("header_id")) & (F.trim("texte") != "")
    )
    return data_lines.withColumn("fields", split_fields(F.col("texte")))


def records(lines: DataFrame) -> DataFrame:
    """Parse each data line into a record of strings with the columns of all four extracts.

    Parsing is permissive: columns missing from the header or line are null, and unnamed, unknown
    or extra fields are dropped. `find_malformed_lines` reports lines that do not match the header.
    """
    values = (
        field_value(F.get("fields", F.col("positions")[index])).alias(name)
        for index, name in enumerate(KNOWN_COLUMNS)
    )
    return _parse_data_lines(lines).select("fichier", "extrait", *values)


def extracts(parsed: DataFrame) -> Tables:
    """Split `records` into the four extracts, each with its own schema; empty if not delivered."""
    return {
        name: parsed.filter(F.col("extrait") == name).select(*columns)
        for name, columns in EXTRACT_COLUMNS.items()
    }


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return raw data lines with an unclosed quote or wrong field count, along with the reason."""
    actual_count = F.size("fields")
    expected_count = F.col("expected_fields")
    reason = first_matching_rule(
        {
            "unclosed_quote": is_unclosed(F.element_at("fields", -1)),
            "too_few_fields": actual_count < expected_count,
            "too_many_fields": actual_count > expected_count,
        }
    )
    validated = _parse_data_lines(lines).select(
        "ligne_id",
        "fichier",
        reason.alias("reason"),
        "expected_fields",
        actual_count.alias("found_fields"),
        "texte",
    )
    return validated.filter(F.col("reason").isNotNull())
