"""Parsers for the coded and structured columns of the extracts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardloom import codes
from wardloom.functions.conditions import decode, first_matching_rule
from wardloom.functions.json_text import parse_string_list
from wardloom.functions.text import fold_e_accents, lower_label, trimmed


def sex_code(text: Column) -> Column:
    """Map a sex code to ``male`` or ``female``, or to ``unknown`` if missing or unrecognized."""
    return decode(lower_label(text), codes.SEX_SPELLINGS, codes.UNKNOWN_SEX)


def objection(text: Column) -> Column:
    """Return true if the patient objects to research, false if not, or null if unparseable.

    Never coalesce null to false: that would release the data of a patient whose consent status
    is unknown.
    """
    return decode(fold_e_accents(lower_label(text)), codes.OBJECTION_SPELLINGS)


def consent_status(is_opposed: Column) -> Column:
    """Map the result of `objection` to ``opposed``, ``not_opposed`` or ``unreadable``."""
    return first_matching_rule(
        {"opposed": is_opposed, "not_opposed": ~is_opposed}, "unreadable"
    )


def key_status(text: Column) -> Column:
    """Normalize a registry status to unaccented uppercase, even if it is unrecognized."""
    is_normalized = text.isin(codes.ACTIVE, codes.RETIRED)
    return F.when(is_normalized, text).otherwise(fold_e_accents(F.upper(trimmed(text))))


def address_use(label: Column) -> Column:
    """Map a normalized label to ``old`` for a former address, else ``home`` (including null)."""
    return decode(label, codes.ADDRESS_USE_SPELLINGS, "home")


def given_names(text: Column) -> Column:
    """Parse a JSON array into trimmed, title-cased given names, preserving blanks and nulls."""
    return F.transform(parse_string_list(text), lambda name: F.initcap(F.trim(name)))
