"""Clean free text and normalize it for comparison.

Empty source strings are treated as null. Trimming removes U+0020 only: tabs and no-break spaces
are preserved, so a key with a trailing tab is a distinct key.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def trimmed(text: Column) -> Column:
    """Trim leading and trailing spaces. A value containing only spaces becomes '', not null."""
    return F.when(text != "", F.trim(text))


def upper_name(text: Column) -> Column:
    """Trim and uppercase a family name; null if blank."""
    return F.when(F.trim(text) != "", F.upper(F.trim(text)))


def lower_label(text: Column) -> Column:
    """Trim and lowercase a label."""
    return F.lower(trimmed(text))


def title_case(text: Column) -> Column:
    """Trim and title-case text. Words are delimited by spaces, not hyphens."""
    return F.initcap(trimmed(text))


def fold_e_accents(text: Column) -> Column:
    """Strip accents from the letter e, the only accented letter in coded values."""
    return F.translate(text, "éèêëÉÈÊË", "eeeeEEEE")


def match_key(text: Column) -> Column:
    """Build a comparison key by lowercasing text and collapsing runs of ASCII whitespace."""
    # The pattern skips single spaces so that most values need no replacement.
    return F.regexp_replace(F.lower(text), r"\s{2,}|[\t-\r]", " ")


def search_form(text: Column) -> Column:
    """Normalize to lowercase words without accents or punctuation; null if no letters or digits.

    Spark has no Unicode decomposition function, so non-ASCII text goes through its bundled ICU
    library. Spark treats the ``reflect`` call as non-deterministic: select the result as a
    column before using it in a join condition or an aggregate.
    """
    decomposed = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), text, F.lit(False)
    )
    has_non_ascii = F.octet_length(text) > F.length(text)
    unaccented = F.when(
        has_non_ascii, F.regexp_replace(decomposed, r"\p{M}+", "")
    ).otherwise(text)
    normalized = F.regexp_replace(F.lower(unaccented), r"[^\p{L}\p{Nd}]+", " ")
    return null_if_empty(F.trim(normalized))
