"""Build column expressions from named conditions and code mappings."""

from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often it is referenced.

    Spark does not eliminate common subexpressions around or inside lambda functions.
    """
    return F.get(F.transform(F.array(value), func), 0)


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, value)`` pairs."""
    (condition, value), *remaining_cases = cases
    result = F.when(condition, value)
    for condition, value in remaining_cases:
        result = result.when(condition, value)
    return result if default is None else result.otherwise(default)


def first_matching_rule(rules: Mapping[Any, Column], default: Any = None) -> Column:
    """Return the name of the first matching rule. Null conditions are treated as false."""
    return case_when(((condition, name) for name, condition in rules.items()), default)


def all_matching_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of all matching rules as an array, in the order of ``rules``."""
    names = (F.when(condition, name).otherwise("") for name, condition in rules.items())
    return F.array_remove(F.array(*names), "")


def decode(
    text: Column, aliases_by_value: Mapping[Any, Iterable[str]], default: Any = None
) -> Column:
    """Map ``text`` to its canonical value, or to ``default`` if it is null or unrecognized."""
    return first_matching_rule(
        {value: text.isin(*aliases) for value, aliases in aliases_by_value.items()},
        default,
    )
