"""Build FHIR R4 elements as nested columns. Struct field order determines JSON member order."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from wardloom.functions.coded import address_use
from wardloom.functions.conditions import evaluate_once
from wardloom.functions.text import null_if_empty

# The value sets that FHIR R4 requires for the coded elements of a Patient.
GENDERS = ("male", "female", "other", "unknown")
ADDRESS_USES = ("home", "work", "temp", "old", "billing")
IDENTIFIER_USES = ("usual", "official", "temp", "secondary", "old")
NAME_USES = ("usual", "official", "temp", "nickname", "anonymous", "old", "maiden")


def element(**members: Column | str) -> Column:
    """Build a struct from ``members``. Plain strings are literals, not column names."""
    return F.struct(*(F.lit(value).alias(name) for name, value in members.items()))


def identifiers(key: Column, former_keys: Column, system: str) -> Column:
    """Build an Identifier array: the current key as ``official``, then former keys as ``old``."""
    keys = F.array_prepend(F.coalesce(former_keys, F.array()), key)
    return F.transform(
        keys,
        lambda value, index: element(
            use=F.when(index == 0, "official").otherwise("old"),
            system=system,
            value=value,
        ),
    )


def human_names(birth_name: Column, usual_name: Column, given: Column) -> Column:
    """Build a HumanName array: the birth name as ``official``, then the usual name if present."""
    names = F.array(
        element(use="official", family=birth_name, given=given),
        element(use="usual", family=usual_name, given=given),
    )
    return F.slice(names, 1, F.when(usual_name.isNull(), 1).otherwise(2))


def postal_address(entry: Column) -> Column:
    """Convert a consolidated address history entry to a FHIR Address."""
    return element(
        use=address_use(entry["type_adresse"]),
        line=F.array(entry["ligne_adresse"]),
        postalCode=entry["code_postal"],
        city=entry["ville"],
        country=entry["pays"],
        period=element(start=entry["date_debut"], end=entry["date_fin"]),
    )


def boolean_extension(url: str, value: Column) -> Column:
    """Return an array containing one boolean Extension, or null if ``value`` is null."""
    return F.when(value.isNotNull(), F.array(element(url=url, valueBoolean=value)))


def patient_reference(key: Column) -> Column:
    """Return the relative URL of a Patient resource."""
    return F.concat(F.lit("Patient/"), key)


def is_resource_id(text: Column) -> Column:
    """Check whether ``text`` is a valid resource id. False for null."""
    return text.isNotNull() & text.rlike(r"\A[A-Za-z0-9.-]{1,64}\z")


def to_json(resource: Column) -> Column:
    """Serialize to compact JSON, omitting null fields regardless of the session configuration."""
    return F.to_json(resource, {"ignoreNullFields": "true"})


def prune_empty_values(value: Column, data_type: DataType) -> Column:
    """Recursively remove null array elements and empty strings, arrays and structs.

    A value that is or becomes empty is replaced with null so that `to_json` omits it.
    """
    if isinstance(data_type, StringType):
        return null_if_empty(value)
    if isinstance(data_type, ArrayType):
        entries = F.transform(
            value, lambda entry: prune_empty_values(entry, data_type.elementType)
        )
        return evaluate_once(
            F.array_compact(entries), lambda pruned: F.when(F.size(pruned) > 0, pruned)
        )
    if isinstance(data_type, StructType):
        members = element(
            **{f.name: prune_empty_values(value[f.name], f.dataType) for f in data_type}
        )
        return evaluate_once(
            members,
            lambda pruned: F.when(
                reduce(or_, (pruned[f.name].isNotNull() for f in data_type)), pruned
            ),
        )
    return value
