"""Validate the structure of generated Patient documents, in one pass and without a shuffle.

A check returns an array column with the ``(path, rule)`` violations of one element. Checks for
arrays and structs are composed from the checks for their elements and fields.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.functions import fhir

Check = Callable[[Column, Column], Column]


def check_rules(path: Column, **rules: Column) -> Column:
    """Return an array with one entry per rule: the violation if its condition holds, else null."""
    return F.array(
        *(
            F.when(violated, fhir.element(path=path, rule=rule))
            for rule, violated in rules.items()
        )
    )


def _members(value: Column, path: Column | None, /, **checks: Check) -> Column:
    def field_path(name: str) -> Column:
        return F.lit(name) if path is None else F.concat(path, F.lit(f".{name}"))

    return F.concat(
        *(check(value[name], field_path(name)) for name, check in checks.items())
    )


def make_array_check(element_check: Check, empty_rule: str) -> Check:
    """Build a check that validates each array element; an empty array violates ``empty_rule``."""

    def check_array(values: Column, path: Column) -> Column:
        def check_at_index(element: Column, index: Column) -> Column:
            return element_check(
                element, F.concat(path, F.lit("["), index.cast("string"), F.lit("]"))
            )

        element_violations = F.coalesce(
            F.flatten(F.transform(values, check_at_index)), F.array()
        )
        return F.concat(
            check_rules(path, **{empty_rule: F.size(values) == 0}), element_violations
        )

    return check_array


def _find_violations(df: DataFrame, **checks: Check) -> DataFrame:
    violations = F.array_compact(_members(F.struct(*df.columns), None, **checks))
    return df.select("ipp", F.inline(violations))


def find_structural_violations(patients: DataFrame) -> DataFrame:
    """Return ``(ipp, path, rule)`` for each invalid ID, empty value and reversed period."""

    def check_text(value: Column, path: Column) -> Column:
        return check_rules(path, empty_text=value == "")

    def check_text_element(value: Column, path: Column) -> Column:
        return check_rules(path, empty_text=value == "", null_element=value.isNull())

    def check_period(value: Column, path: Column) -> Column:
        start, end = value["start"], value["end"]
        return check_rules(
            path, empty_period=start.isNull() & end.isNull(), period_order=end < start
        )

    def make_struct_array_check(**checks: Check) -> Check:
        return make_array_check(
            lambda value, path: _members(value, path, **checks), "empty_list"
        )

    check_text_array = make_array_check(check_text_element, "empty_list")
    return _find_violations(
        patients,
        id=lambda value, path: check_rules(path, bad_id=~fhir.is_resource_id(value)),
        identifier=make_struct_array_check(value=check_text),
        name=make_struct_array_check(given=check_text_array),
        address=make_struct_array_check(
            line=check_text_array,
            postalCode=check_text,
            city=check_text,
            country=check_text,
            period=check_period,
        ),
    )
