"""Parse free-text address lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardloom.codes import STREET_TYPE_SPELLINGS
from wardloom.functions.conditions import decode
from wardloom.functions.text import null_if_empty, search_form

# Match up to the comma that starts the remark, skipping a comma right after the house number.
_STREET_ADDRESS_PATTERN = r"\A(?:[0-9]++,)?+[^,]*+"
_HOUSE_NUMBER_PATTERN = r"\A[0-9]++(?: (?:bis|ter))?(?= |\z)"


def remark(line: Column) -> Column:
    """Extract the text after the street address, such as a floor or door; null if absent."""
    return null_if_empty(
        F.trim(F.regexp_replace(line, _STREET_ADDRESS_PATTERN + ",?", ""))
    )


def normalize_street_address(line: Column) -> Column:
    """Strip the remark from an address line and normalize the rest for search."""
    return search_form(F.regexp_extract(line, _STREET_ADDRESS_PATTERN, 0))


def house_number(address: Column) -> Column:
    """Extract a normalized address's leading number, including bis or ter; null if absent."""
    return null_if_empty(F.regexp_extract(address, _HOUSE_NUMBER_PATTERN, 0))


def strip_house_number(address: Column) -> Column:
    """Remove the house number from a normalized address; null if the result is empty."""
    return null_if_empty(F.ltrim(F.regexp_replace(address, _HOUSE_NUMBER_PATTERN, "")))


def expand_street_type(street: Column) -> Column:
    """Expand the first word of a `strip_house_number` result if it is a known abbreviation."""
    first_word = F.substring_index(street, " ", 1)
    rest = F.substr(street, F.length(first_word) + 1)
    return F.concat(decode(first_word, STREET_TYPE_SPELLINGS, first_word), rest)
