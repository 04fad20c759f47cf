"""Strict date parsing, and timestamp arithmetic that is independent of the session time zone."""

import re
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardloom.codes import DATE_FORMATS
from wardloom.functions.conditions import case_when, first_matching_rule

ISO_DATE_FORMAT = "yyyy-MM-dd"


def _format_to_regex(fmt: str) -> str:
    """Convert a numeric date format to a regex with a named group per field, excluding year 0."""
    pattern = re.sub(
        "yyyy|MM|dd",
        lambda match: f"(?<{match[0]}>[0-9]{{{len(match[0])}}})",
        re.escape(fmt),
    )
    return pattern.replace("<yyyy>", "<yyyy>(?!0000)")


def _format_to_padded_regex(fmt: str) -> str:
    return rf"\A *{_format_to_regex(fmt)} *\z"


def _reorder_to_iso(text: Column, fmt: str) -> Column:
    if fmt == ISO_DATE_FORMAT:
        return text
    return F.regexp_replace(text, _format_to_padded_regex(fmt), "${yyyy}-${MM}-${dd}")


def parse_date(text: Column, layouts: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date in any format in ``layouts``, ignoring surrounding spaces; null if invalid.

    Formats consist of ``yyyy``, ``MM``, ``dd`` and separators, and must not match the same strings.
    Selecting the format by regex and casting is several times cheaper than trying each formatter.
    """
    cases = (
        (text.rlike(_format_to_padded_regex(fmt)), _reorder_to_iso(text, fmt))
        for fmt in layouts
    )
    return case_when(cases).try_cast("date")


def date_layout(text: Column, layouts: Sequence[str] = DATE_FORMATS) -> Column:
    """Return the format that `parse_date` uses for ``text``, or null if it is unparseable."""
    matched_format = first_matching_rule(
        {fmt: text.rlike(_format_to_padded_regex(fmt)) for fmt in layouts}
    )
    return F.when(parse_date(text, layouts).isNotNull(), matched_format)


def parse_iso_day(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if it is invalid or space-padded."""
    return F.when(
        text.rlike(rf"\A{_format_to_regex(ISO_DATE_FORMAT)}\z"), text.try_cast("date")
    )


def is_partial_date(text: Column) -> Column:
    """Check whether ``text`` is a valid ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd``. False for null."""
    matches_format = text.rlike(r"\A(?!0000)[0-9]{4}(-[0-9]{2}){0,2}\z")
    return text.try_cast("date").isNotNull() & matches_format


def format_iso_date(date_col: Column) -> Column:
    """Format a date as a ``yyyy-MM-dd`` string."""
    return date_col.cast("string")


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the bucket index of a ``timestamp_ntz``, truncating ``width`` to whole seconds."""
    seconds = (timestamp - F.expr("timestamp_ntz'0001-01-01 00:00:00'")).cast("long")
    return F.call_function("div", seconds, F.lit(int(width.total_seconds())))
