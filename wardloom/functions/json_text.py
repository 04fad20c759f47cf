"""Strict JSON parsing for string columns.

Spark's JSON parsers stop after the first value and ignore trailing content. To require exactly
one value, the input is parsed as the first element of an array whose second element holds the
input's checksum. The checksum stays in second position only if the input is one complete value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardloom.functions.conditions import evaluate_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PLAIN_STRING_PATTERN = r'"([^"\\\x00-\x1F]*+)"'
_PLAIN_LIST_PATTERN = (
    rf"\A\[{_PLAIN_STRING_PATTERN}(?:, ?{_PLAIN_STRING_PATTERN})*+\]\z"
)
_STRING_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def _checksum(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _wrap_with_checksum(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(',["'), _checksum(text), F.lit('"]]'))


def parse_string_list(text: Column) -> Column:
    """Parse a JSON array into strings, preserving nulls. Return null for any other input.

    The common case, an array of strings without escapes, uses a regex to bypass the JSON parser.
    """
    wrapper = F.from_json(
        _wrap_with_checksum(text), "array<array<string>>", _STRICT_JSON_OPTIONS
    )
    parsed = evaluate_once(
        wrapper,
        lambda arr: F.when(F.get(F.get(arr, 1), 0) == _checksum(text), F.get(arr, 0)),
    )
    regex_matches = F.regexp_extract_all(text, F.lit(_PLAIN_STRING_PATTERN))
    return F.when(text.rlike(_PLAIN_LIST_PATTERN), regex_matches).otherwise(parsed)


def parse_value(text: Column) -> Column:
    """Parse ``text`` into a variant, returning null unless it is exactly one JSON value."""

    def verify_and_unwrap(wrapper: Column) -> Column:
        checksum_matches = F.try_variant_get(wrapper, "$[1][0]", "string") == _checksum(
            text
        )
        return F.when(checksum_matches, F.try_variant_get(wrapper, "$[0]", "variant"))

    return evaluate_once(F.try_parse_json(_wrap_with_checksum(text)), verify_and_unwrap)


def has_empty_value(value: Column) -> Column:
    """Check whether a variant contains a null or an empty string, array or object at any depth."""
    empty_pattern = r'(?:""(?!:)|null|\[\]|\{\})'
    other_token_pattern = rf'(?!{empty_pattern})(?:{_STRING_TOKEN_PATTERN}|[^"])'
    return F.to_json(value).rlike(rf"\A(?:{other_token_pattern})*+{empty_pattern}")
