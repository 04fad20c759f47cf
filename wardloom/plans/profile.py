"""Validate a table of Patient documents against the R4 profile, in one pass and without a shuffle.

The table's schema is traversed alongside the definitions in `wardloom.patient_profile` to build a
single column expression, with checks for exactly the members that the table can hold.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from wardloom.functions.dates import is_partial_date
from wardloom.patient_profile import (
    COMPLEX_TYPES,
    INTEGER_MIN_VALUES,
    TEXT_FORMATS,
    Element,
    json_names,
)
from wardloom.plans.documents import DEFAULT_URIS, Uris
from wardloom.plans.validation import check_rules, make_array_check

MAX_STRING_LENGTH = 1024 * 1024
# Rules that FHIR specifies as SHOULD rather than SHALL.
WARNING_RULES = ("dom_6", "string_blank", "string_control_character")
# HTML elements and event attributes that are not allowed in a narrative.
_ACTIVE_CONTENT_PATTERN = (
    r"(?i)<(base|body|embed|form|frame|head|iframe|link|object|script)\b|<[^>]*\son\w+="
)


def validate_patients(df: DataFrame, uris: Uris = DEFAULT_URIS) -> DataFrame:
    """Return ``(ipp, path, rule, severity)`` violations for a table of ``ipp`` and Patient members.

    The rules cover unknown and missing members, cardinalities, types and their formats, required
    value sets, invariants, and the objection extension (a boolean, at most once). Any other
    extension is reported as unknown. Document-level violations have the path ``Patient``.
    """
    members = df.drop("ipp")
    violations = _collect_violations(F.struct(*members.columns), members.schema, uris)
    return df.select("ipp", F.inline(violations)).select(
        "ipp",
        F.regexp_replace("path", r"\APatient\.", "").alias("path"),
        F.translate("rule", "_", "-").alias("rule"),
        F.when(F.col("rule").isin(*WARNING_RULES), "warning")
        .otherwise("error")
        .alias("severity"),
    )


def failed_error_rules(
    document: Column, schema: StructType, uris: Uris = DEFAULT_URIS
) -> Column:
    """Return the sorted error-level rules of `validate_patients` that a Patient struct violates."""
    rules = F.array_except(
        _collect_violations(document, schema, uris)["rule"], F.lit(list(WARNING_RULES))
    )
    return F.sort_array(F.transform(rules, lambda rule: F.translate(rule, "_", "-")))


def _collect_violations(value: Column, schema: StructType, uris: Uris) -> Column:
    document = _Object(value, schema)
    validator = _ProfileValidator(uris.extension_url, document)
    return F.array_compact(
        validator.check_object(document, F.lit("Patient"), "Patient")
    )


@dataclass(frozen=True)
class _Object:
    """A struct column wrapper that allows safe access to members missing from its schema."""

    value: Column
    schema: StructType

    def has(self, *names: str) -> Column:
        """Return whether any of the named members is non-null."""
        return self.count(*names) > 0

    def count(self, *names: str) -> Column:
        """Count the named members that are non-null."""
        non_null_flags = (
            self.value[name].isNotNull() for name in names if name in self.schema.names
        )
        return sum((flag.cast("int") for flag in non_null_flags), F.lit(0))

    def text(self, name: str) -> Column:
        """Return a member cast to string, or null if it is missing."""
        return (self.value[name] if name in self.schema.names else F.lit(None)).cast(
            "string"
        )

    def inner(self, name: str) -> "_Object":
        """Return a nested struct, or an empty object if the member is missing or not a struct."""
        data_type = self._type_of(name)
        if isinstance(data_type, StructType):
            return _Object(self.value[name], data_type)
        return _Object(F.lit(None), StructType())

    def texts(self, name: str, member: str) -> Column:
        """Return the non-null ``member`` values in the struct array ``name``, as strings."""
        data_type = self._type_of(name)
        empty_array = F.array().cast("array<string>")
        if not (
            isinstance(data_type, ArrayType)
            and isinstance(data_type.elementType, StructType)
        ):
            return empty_array
        values = F.transform(
            self.value[name], lambda v: _Object(v, data_type.elementType).text(member)
        )
        return F.coalesce(F.array_compact(values), empty_array)

    def _type_of(self, name: str) -> DataType | None:
        return self.schema[name].dataType if name in self.schema.names else None


@dataclass(frozen=True)
class _ProfileValidator:
    """Builds arrays of violations for one ``document``, with nulls for the rules that pass."""

    extension_url: str
    document: _Object

    def check_object(self, obj: _Object, path: Column, fhir_type: str) -> Column:
        """Check the members and invariants of a complex type."""
        violations = [check_rules(path, **self._invariants(obj, fhir_type))]
        unknown_members = dict.fromkeys(obj.schema.names)
        for name, element in COMPLEX_TYPES[fhir_type].items():
            choices = json_names(name, element)
            if element.cardinality.startswith("1"):
                violations.append(
                    check_rules(
                        _child_path(path, name), required_member=~obj.has(*choices)
                    )
                )
            if len(choices.keys() & unknown_members) > 1:
                violations.append(
                    check_rules(
                        _child_path(path, name), cardinality=obj.count(*choices) > 1
                    )
                )
            for member in [choice for choice in choices if choice in unknown_members]:
                del unknown_members[member]
                typed_element = element._replace(types=choices[member])
                violations.append(self._member(obj, path, member, typed_element))
        if "extension" in obj.schema.names:
            urls = F.filter(
                obj.texts("extension", "url"), lambda url: url == self.extension_url
            )
            violations.append(
                check_rules(
                    _child_path(path, "extension"), cardinality=F.size(urls) > 1
                )
            )
        violations += (
            check_rules(_child_path(path, name), unknown_member=obj.has(name))
            for name in unknown_members
        )
        return F.concat(*violations)

    def _member(
        self, parent: _Object, path: Column, name: str, element: Element
    ) -> Column:
        value = parent.value[name]
        data_type = parent.schema[name].dataType
        path = _child_path(path, name)
        if isinstance(data_type, ArrayType) != element.cardinality.endswith("*"):
            return check_rules(path, cardinality=value.isNotNull())
        if not isinstance(data_type, ArrayType):
            return self._value(value, data_type, path, element)

        def check_entry(entry: Column, entry_path: Column) -> Column:
            violations = self._value(entry, data_type.elementType, entry_path, element)
            return F.concat(check_rules(entry_path, ele_1=entry.isNull()), violations)

        return make_array_check(check_entry, "ele_1")(value, path)

    def _value(
        self, value: Column, data_type: DataType, path: Column, element: Element
    ) -> Column:
        fhir_type = element.types
        if not isinstance(data_type, _spark_types(fhir_type)):
            return check_rules(path, wrong_type=value.isNotNull())
        if not isinstance(data_type, StructType):
            return check_rules(
                path, **_primitive_rules(value, fhir_type, element.codes)
            )
        obj = _Object(value, data_type)
        if fhir_type in COMPLEX_TYPES:
            violations = self.check_object(obj, path, fhir_type)
        else:
            violations = check_rules(path, **self._invariants(obj, fhir_type))
        return F.when(value.isNotNull(), violations).otherwise(F.array())

    def _invariants(self, obj: _Object, fhir_type: str) -> dict[str, Column]:
        """Map each invariant's key to the condition under which the object violates it."""
        rules = {
            "ele_1": ~obj.has(*(name for name in obj.schema.names if name != "id"))
        }
        match fhir_type:
            case "Patient":
                rules = {"dom_6": ~obj.inner("text").has("div")}
            case "Resource":
                reference = F.concat(F.lit('"#'), obj.text("id"), F.lit('"'))
                is_referenced = F.contains(
                    F.to_json(self.document.value), reference
                ).eqNullSafe(True)
                rules["dom_2"] = obj.has("contained")
                rules["dom_3"] = ~is_referenced & ~F.to_json(obj.value).contains('"#"')
                rules["dom_4"] = obj.inner("meta").has("versionId", "lastUpdated")
                rules["dom_5"] = obj.inner("meta").has("security")
            case "Patient.contact":
                rules["pat_1"] = ~obj.has("name", "telecom", "address", "organization")
            case "Attachment":
                rules["att_1"] = obj.has("data") & ~obj.has("contentType")
            case "ContactPoint":
                rules["cpt_2"] = obj.has("value") & ~obj.has("system")
            case "Extension":
                value_fields = [
                    name for name in obj.schema.names if name.startswith("value")
                ]
                is_known = obj.text("url") == self.extension_url
                rules["ext_1"] = obj.has(*value_fields) == obj.has("extension")
                rules["unknown_extension"] = ~is_known
                rules["wrong_type"] = (
                    is_known & obj.has(*value_fields) & ~obj.has("valueBoolean")
                )
            case "Narrative":
                rules["txt_1"] = obj.text("div").rlike(_ACTIVE_CONTENT_PATTERN)
                rules["txt_2"] = ~obj.text("div").rlike(r"<img\b|>\s*+[^<\s]")
            case "Period":
                rules["per_1"] = _is_definitely_after(
                    obj.text("start"), obj.text("end")
                )
            case "Reference":
                target = obj.text("reference")
                contained_ids = self.document.texts("contained", "id")
                target_exists = F.array_contains(
                    contained_ids, F.substr(target, F.lit(2))
                )
                rules["ref_1"] = target.startswith("#") & ~target_exists
        return rules


def _child_path(path: Column, name: str) -> Column:
    return F.concat(path, F.lit(f".{name}"))


def _spark_types(fhir_type: str) -> tuple[type[DataType], ...]:
    """Return the Spark types whose JSON serialization matches a FHIR type."""
    if fhir_type in ("date", "dateTime"):
        return StringType, DateType
    if fhir_type in TEXT_FORMATS:
        return (StringType,)
    if fhir_type in INTEGER_MIN_VALUES:
        return (IntegralType,)
    return (
        {"boolean": BooleanType, "decimal": NumericType}.get(fhir_type, StructType),
    )


def _primitive_rules(
    value: Column, fhir_type: str, allowed_codes: tuple[str, ...]
) -> dict[str, Column]:
    text = value.cast("string")
    if fhir_type in INTEGER_MIN_VALUES:
        return {
            "integer_range": ~value.between(INTEGER_MIN_VALUES[fhir_type], 2**31 - 1)
        }
    if allowed_codes:
        return {"required_binding": ~text.isin(*allowed_codes)}
    if fhir_type in ("string", "markdown"):
        return {
            "ele_1": text == "",
            "string_too_long": F.length(text) > MAX_STRING_LENGTH,
            "string_blank": text.rlike(r"\A\s+\z"),
            "string_control_character": text.rlike(r"[\x00-\x08\x0B\x0C\x0E-\x1F]"),
        }
    if fhir_type not in TEXT_FORMATS:
        return {}
    is_malformed = ~text.rlike(rf"\A(?=[\s\S])(?:{TEXT_FORMATS[fhir_type]})\z")
    if fhir_type in ("date", "dateTime", "instant"):
        is_malformed |= text.isNotNull() & ~is_partial_date(F.substring(text, 1, 10))
    return {"format": is_malformed}


def _is_definitely_after(start: Column, end: Column) -> Column:
    """Return whether the ``dateTime`` ``start`` is after ``end`` at their common precision."""
    common_length = F.least(F.length(start), F.length(end))
    is_later_timestamp = start.try_cast("timestamp") > end.try_cast("timestamp")
    return F.when(common_length > 10, is_later_timestamp).otherwise(
        F.left(start, common_length) > F.left(end, common_length)
    )
