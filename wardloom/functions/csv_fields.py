"""Parse individual CSV lines whose field count and order are not known in advance.

``from_csv`` requires a fixed schema and does not report a line's field count, so it cannot
support per-file headers or the quarantine of malformed lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardloom.functions.text import null_if_empty

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^,]*+'


def split_fields(line: Column) -> Column:
    """Split a line into raw fields, keeping quotes. An unclosed quote runs to the line's end."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )


def field_value(field: Column) -> Column:
    """Unquote and unescape a field from `split_fields`, returning null if it is empty."""
    inner = F.regexp_replace(field, rf'\A"({_QUOTED_TEXT_PATTERN})"?', "$1")
    unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
    return null_if_empty(F.when(field.startswith('"'), unescaped).otherwise(field))


def is_unclosed(field: Column) -> Column:
    """Check whether a field from `split_fields` has an unclosed quote."""
    return field.rlike(rf'\A"{_QUOTED_TEXT_PATTERN}\z')
