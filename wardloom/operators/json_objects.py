"""Parse JSON objects against a declared shape, keeping type mismatches detectable.

A *shape* is `SCALAR`, a list of one shape, or a dict of field shapes. Spark's variant parser
handles nearly all input. It rejects some valid JSON, such as duplicate keys and strings longer
than twenty million characters, so rejected input falls back to a Python parser.
"""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wardloom.functions.conditions import evaluate_once
from wardloom.functions.json_text import has_empty_value, parse_value
from wardloom.operators.reshape import with_column_no_pushdown

SCALAR = None
type Shape = None | list[Shape] | dict[str, Shape]


def with_parsed_object(
    df: DataFrame, json_col: str, shape: dict[str, Shape]
) -> DataFrame:
    """Add ``members`` and ``has_empty_value``, both null unless ``json_col`` is one JSON object.

    Each scalar becomes a struct with ``text`` set for strings and ``flag`` set for booleans; both
    are null for other types. Missing values, JSON nulls, and type mismatches where an array or
    object is expected become null. For duplicate keys, the last value is used. The only limit is
    nesting depth: input on the order of a thousand levels deep is not recognised as an object.
    """
    value = F.col("_value")
    members = F.col("_members")
    variant_df = with_column_no_pushdown(
        df, "_value", parse_value(F.col(json_col))
    ).withColumn("_members", F.try_variant_get(value, "$", _sql_type(shape, "variant")))
    rejected_json = F.when(
        value.isNull() & F.col(json_col).rlike(r"\A\s*\{"), F.col(json_col)
    )
    parsed_df = variant_df.withColumn(
        "_second", _make_fallback_parser(shape)(rejected_json)
    )
    has_empty = F.when(members.isNotNull(), has_empty_value(value))
    return parsed_df.select(
        *df.columns,
        F.coalesce(_cast_variants(members, shape), "_second.members").alias("members"),
        F.coalesce(has_empty, "_second.has_empty_value").alias("has_empty_value"),
    )


def _sql_type(shape: Shape, scalar_type: str) -> str:
    if shape is SCALAR:
        return scalar_type
    if isinstance(shape, list):
        return f"array<{_sql_type(shape[0], scalar_type)}>"
    return f"struct<{', '.join(f'{name}: {_sql_type(shape[name], scalar_type)}' for name in shape)}>"


def _cast_variants(value: Column, shape: Shape) -> Column:
    """Recursively convert the variants in ``value`` to ``(text, flag)`` scalar structs."""
    if shape is SCALAR:

        def to_scalar_struct(variant_type: Column) -> Column:
            text = F.when(variant_type == "STRING", value.cast("string")).alias("text")
            flag = F.when(variant_type == "BOOLEAN", value.try_cast("boolean")).alias(
                "flag"
            )
            return F.when(variant_type != "VOID", F.struct(text, flag))

        return evaluate_once(F.schema_of_variant(value), to_scalar_struct)
    if isinstance(shape, list):
        return F.transform(value, lambda element: _cast_variants(element, shape[0]))
    fields = (
        _cast_variants(value[name], field_shape).alias(name)
        for name, field_shape in shape.items()
    )
    return F.when(value.isNotNull(), F.struct(*fields))


def _make_fallback_parser(shape: Shape):
    """Build a UDF that parses a JSON string into ``members`` and ``has_empty_value``.

    The UDF is a closure, so executors do not need this package installed.
    """
    members_ddl = _sql_type(shape, "struct<text: string, flag: boolean>")
    return_type = DataType.fromDDL(
        f"struct<members: {members_ddl}, has_empty_value: boolean>"
    )
    arrow_type = to_arrow_type(return_type)

    def conform_to_shape(value, expected_shape):
        if isinstance(expected_shape, dict) and isinstance(value, dict):
            return {
                name: conform_to_shape(value.get(name), field_shape)
                for name, field_shape in expected_shape.items()
            }
        if isinstance(expected_shape, list) and isinstance(value, list):
            return [conform_to_shape(element, expected_shape[0]) for element in value]
        if expected_shape is not SCALAR or value is None:
            return None
        # Replace unpaired surrogates with a question mark, as Spark does.
        text = (
            value.encode(errors="replace").decode() if isinstance(value, str) else None
        )
        return {"text": text, "flag": value if isinstance(value, bool) else None}

    def contains_empty_value(value) -> bool:
        stack = [value]
        while stack:
            if (value := stack.pop()) in (None, "", [], {}):
                return True
            if isinstance(value, dict | list):
                stack += value.values() if isinstance(value, dict) else value
        return False

    def parse(text: str | None) -> dict | None:
        if text is None:
            return None
        try:
            # parse_int=float allows integers of any length; parse_constant=int rejects NaN and
            # Infinity.
            value = json.loads(text, parse_int=float, parse_constant=int)
        except (ValueError, RecursionError):
            return None
        return {
            "members": conform_to_shape(value, shape),
            "has_empty_value": contains_empty_value(value),
        }

    @F.arrow_udf(return_type)
    def parse_json_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(parse, texts.to_pylist())), arrow_type)

    return parse_json_batch
