"""Declarative FHIR R4 base Patient profile: elements, primitive formats and value sets."""

from typing import NamedTuple

from wardloom.functions import fhir


class Element(NamedTuple):
    """A FHIR element definition: cardinality, type (or choice of types) and required value set."""

    cardinality: str
    types: str
    codes: tuple[str, ...] = ()


# Regular expressions for the primitive types serialized as JSON strings. Dates are also checked
# for calendar validity.
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:([0-5][0-9]|60)(\.[0-9]+)?"
_INSTANT_PATTERN = rf"[0-9]{{4}}(-[0-9]{{2}}){{2}}T{_TIME_PATTERN}(Z|[+-]((0[0-9]|1[0-3]):[0-5][0-9]|14:00))"
_DATE_PATTERN = r"[0-9]{4}(-[0-9]{2}){0,2}"
TEXT_FORMATS = {
    "base64Binary": r"(\s*+[0-9a-zA-Z+/=]{4})++\s*",
    "canonical": r"\S*",
    "code": r"\S++(\s\S++)*+",
    "date": _DATE_PATTERN,
    "dateTime": f"{_DATE_PATTERN}|{_INSTANT_PATTERN}",
    "id": r"[A-Za-z0-9.-]{1,64}",
    "instant": _INSTANT_PATTERN,
    "markdown": r"(?s).*",
    "oid": r"urn:oid:[0-2](\.(0|[1-9][0-9]*))++",
    "string": r"(?s).*",
    "time": _TIME_PATTERN,
    "uri": r"\S*",
    "url": r"\S*",
    "uuid": r"urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    "xhtml": r"(?s)\s*<div\b.*</div>\s*",
    # Not an R4 type, but the spec text requires absolute URIs for code and identifier systems.
    "absoluteUri": r"[A-Za-z][A-Za-z0-9+.-]*:\S+",
}
# Minimum value of each integer type.
INTEGER_MIN_VALUES = {"integer": -(2**31), "unsignedInt": 0, "positiveInt": 1}

# Elements of Patient and of the complex types it uses, in specification order.
_MEMBERS = {
    "Patient": {
        "resourceType": Element("1..1", "code", ("Patient",)),
        "id": Element("0..1", "id"),
        "meta": Element("0..1", "Meta"),
        "implicitRules": Element("0..1", "uri"),
        "language": Element("0..1", "code"),
        "text": Element("0..1", "Narrative"),
        "contained": Element("0..*", "Resource"),
        "modifierExtension": Element("0..*", "Extension"),
        "identifier": Element("0..*", "Identifier"),
        "active": Element("0..1", "boolean"),
        "name": Element("0..*", "HumanName"),
        "telecom": Element("0..*", "ContactPoint"),
        "gender": Element("0..1", "code", fhir.GENDERS),
        "birthDate": Element("0..1", "date"),
        "deceased[x]": Element("0..1", "boolean dateTime"),
        "address": Element("0..*", "Address"),
        "maritalStatus": Element("0..1", "CodeableConcept"),
        "multipleBirth[x]": Element("0..1", "boolean integer"),
        "photo": Element("0..*", "Attachment"),
        "contact": Element("0..*", "Patient.contact"),
        "communication": Element("0..*", "Patient.communication"),
        "generalPractitioner": Element("0..*", "Reference"),
        "managingOrganization": Element("0..1", "Reference"),
        "link": Element("0..*", "Patient.link"),
    },
    "Patient.contact": {
        "modifierExtension": Element("0..*", "Extension"),
        "relationship": Element("0..*", "CodeableConcept"),
        "name": Element("0..1", "HumanName"),
        "telecom": Element("0..*", "ContactPoint"),
        "address": Element("0..1", "Address"),
        "gender": Element("0..1", "code", fhir.GENDERS),
        "organization": Element("0..1", "Reference"),
        "period": Element("0..1", "Period"),
    },
    "Patient.communication": {
        "modifierExtension": Element("0..*", "Extension"),
        "language": Element("1..1", "CodeableConcept"),
        "preferred": Element("0..1", "boolean"),
    },
    "Patient.link": {
        "modifierExtension": Element("0..*", "Extension"),
        "other": Element("1..1", "Reference"),
        "type": Element(
            "1..1", "code", ("replaced-by", "replaces", "refer", "seealso")
        ),
    },
    "Address": {
        "use": Element("0..1", "code", fhir.ADDRESS_USES),
        "type": Element("0..1", "code", ("postal", "physical", "both")),
        "text": Element("0..1", "string"),
        "line": Element("0..*", "string"),
        "city": Element("0..1", "string"),
        "district": Element("0..1", "string"),
        "state": Element("0..1", "string"),
        "postalCode": Element("0..1", "string"),
        "country": Element("0..1", "string"),
        "period": Element("0..1", "Period"),
    },
    "Attachment": {
        "contentType": Element("0..1", "code"),
        "language": Element("0..1", "code"),
        "data": Element("0..1", "base64Binary"),
        "url": Element("0..1", "url"),
        "size": Element("0..1", "unsignedInt"),
        "hash": Element("0..1", "base64Binary"),
        "title": Element("0..1", "string"),
        "creation": Element("0..1", "dateTime"),
    },
    "CodeableConcept": {
        "coding": Element("0..*", "Coding"),
        "text": Element("0..1", "string"),
    },
    "Coding": {
        "system": Element("0..1", "absoluteUri"),
        "version": Element("0..1", "string"),
        "code": Element("0..1", "code"),
        "display": Element("0..1", "string"),
        "userSelected": Element("0..1", "boolean"),
    },
    "ContactPoint": {
        "system": Element(
            "0..1", "code", ("phone", "fax", "email", "pager", "url", "sms", "other")
        ),
        "value": Element("0..1", "string"),
        "use": Element("0..1", "code", ("home", "work", "temp", "old", "mobile")),
        "rank": Element("0..1", "positiveInt"),
        "period": Element("0..1", "Period"),
    },
    "Extension": {
        "url": Element("1..1", "uri"),
        "value[x]": Element(
            "0..1",
            "base64Binary boolean canonical code date dateTime decimal id instant integer markdown"
            " oid positiveInt string time unsignedInt uri url uuid Address Attachment"
            " CodeableConcept Coding ContactPoint HumanName Identifier Period Reference Meta",
        ),
    },
    "HumanName": {
        "use": Element("0..1", "code", fhir.NAME_USES),
        "text": Element("0..1", "string"),
        "family": Element("0..1", "string"),
        "given": Element("0..*", "string"),
        "prefix": Element("0..*", "string"),
        "suffix": Element("0..*", "string"),
        "period": Element("0..1", "Period"),
    },
    "Identifier": {
        "use": Element("0..1", "code", fhir.IDENTIFIER_USES),
        "type": Element("0..1", "CodeableConcept"),
        "system": Element("0..1", "absoluteUri"),
        "value": Element("0..1", "string"),
        "period": Element("0..1", "Period"),
        "assigner": Element("0..1", "Reference"),
    },
    "Meta": {
        "versionId": Element("0..1", "id"),
        "lastUpdated": Element("0..1", "instant"),
        "source": Element("0..1", "uri"),
        "profile": Element("0..*", "canonical"),
        "security": Element("0..*", "Coding"),
        "tag": Element("0..*", "Coding"),
    },
    "Narrative": {
        "status": Element(
            "1..1", "code", ("generated", "extensions", "additional", "empty")
        ),
        "div": Element("1..1", "xhtml"),
    },
    "Period": {
        "start": Element("0..1", "dateTime"),
        "end": Element("0..1", "dateTime"),
    },
    "Reference": {
        "reference": Element("0..1", "string"),
        "type": Element("0..1", "uri"),
        "identifier": Element("0..1", "Identifier"),
        "display": Element("0..1", "string"),
    },
}
_COMMON_MEMBERS = {
    "id": Element("0..1", "string"),
    "extension": Element("0..*", "Extension"),
}
COMPLEX_TYPES = {name: _COMMON_MEMBERS | members for name, members in _MEMBERS.items()}


def json_names(name: str, element: Element) -> dict[str, str]:
    """Map an element's JSON property names to their types, expanding ``[x]`` choice types."""
    types = element.types.split()
    return {name.replace("[x]", type_[0].upper() + type_[1:]): type_ for type_ in types}
