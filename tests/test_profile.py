"""Test that each Patient profile rule reports its injected violation and nothing else."""

import json

import pytest

from tests.helpers import assert_same_rows, tuples
from wardloom.plans import profile
from wardloom.plans.documents import DEFAULT_URIS

OBJECTION_EXTENSION = {"url": DEFAULT_URIS.extension_url, "valueBoolean": True}
NARRATIVE = {"status": "generated", "div": "<div>Ana Brunol</div>"}
PERIOD = {"start": "2001-05-01T10:00:00+02:00", "end": "2001-05-01T09:00:00Z"}
VALID_PATIENT = {
    "resourceType": "Patient",
    "id": "a-1",
    "meta": {
        "lastUpdated": "2024-01-01T00:00:00.5Z",
        "profile": ["http://example.org/p"],
    },
    "text": NARRATIVE,
    "contained": [{"resourceType": "Organization", "id": "org"}],
    "extension": [OBJECTION_EXTENSION],
    "identifier": [{"use": "old", "system": "urn:x", "value": "1", "period": PERIOD}],
    "active": True,
    "name": [
        {
            "family": "Brunol",
            "given": ["Ana"],
            "period": {"start": "2001-05", "end": "2001"},
        }
    ],
    "telecom": [{"system": "email", "value": "ana@example.org", "rank": 1}],
    "gender": "other",
    "birthDate": "2000-02-29",
    "deceasedBoolean": False,
    "address": [{"type": "both", "line": ["1 rue des Ormes"]}],
    "multipleBirthInteger": 2,
    "photo": [{"contentType": "image/png", "data": "AAAA"}],
    "contact": [{"name": {"text": "Ino"}}],
    "communication": [
        {"language": {"coding": [{"system": "urn:ietf:bcp:47", "code": "fr"}]}}
    ],
    "managingOrganization": {"reference": "#org"},
    "link": [{"other": {"reference": "Patient/b"}, "type": "seealso"}],
}
CONTAINED_REFERENCE = {"managingOrganization": {"reference": "#a"}}
# Invalid cases that can share one DataFrame schema: (members, path, rule).
INVALID_CASES = [
    ({"resourceType": None}, "resourceType", "required-member"),
    ({"link": [{"type": "refer"}]}, "link[0].other", "required-member"),
    ({"resourceType": "Person"}, "resourceType", "required-binding"),
    ({"gender": "M"}, "gender", "required-binding"),
    ({"nickname": "Nana"}, "nickname", "unknown-member"),
    ({"name": [{"family": "B", "middle": "C"}]}, "name[0].middle", "unknown-member"),
    (
        {"deceasedBoolean": True, "deceasedDateTime": "2020"},
        "deceased[x]",
        "cardinality",
    ),
    (
        {"extension": [OBJECTION_EXTENSION, OBJECTION_EXTENSION]},
        "extension",
        "cardinality",
    ),
    (
        {"extension": [OBJECTION_EXTENSION | {"url": "urn:x"}]},
        "extension[0]",
        "unknown-extension",
    ),
    (
        {"extension": [{"url": OBJECTION_EXTENSION["url"], "valueCode": "O"}]},
        "extension[0]",
        "wrong-type",
    ),
    ({"extension": [{"url": OBJECTION_EXTENSION["url"]}]}, "extension[0]", "ext-1"),
    ({"id": "a b"}, "id", "format"),
    ({"birthDate": "2001-02-30"}, "birthDate", "format"),
    ({"deceasedDateTime": "2020-01-01T10:00"}, "deceasedDateTime", "format"),
    ({"identifier": [{"system": "no uri"}]}, "identifier[0].system", "format"),
    ({"language": " fr"}, "language", "format"),
    ({"photo": [{"hash": "A"}]}, "photo[0].hash", "format"),
    ({"telecom": [{"rank": 0}]}, "telecom[0].rank", "integer-range"),
    ({"name": [{"family": "x" * (2**20 + 1)}]}, "name[0].family", "string-too-long"),
    ({"name": [{"family": "A\x01"}]}, "name[0].family", "string-control-character"),
    ({"name": [{"family": "\t"}]}, "name[0].family", "string-blank"),
    ({"name": []}, "name", "ele-1"),
    ({"name": [{"given": ["Ana", None]}]}, "name[0].given[1]", "ele-1"),
    ({"maritalStatus": {"id": "only"}}, "maritalStatus", "ele-1"),
    (
        {"name": [{"period": {"start": "2002", "end": "2001-12-31"}}]},
        "name[0].period",
        "per-1",
    ),
    ({"contact": [{"gender": "male"}]}, "contact[0]", "pat-1"),
    ({"telecom": [{"value": "1"}]}, "telecom[0]", "cpt-2"),
    ({"photo": [{"data": "AAAA"}]}, "photo[0]", "att-1"),
    (CONTAINED_REFERENCE, "managingOrganization", "ref-1"),
    (
        CONTAINED_REFERENCE | {"contained": [{"id": "a", "contained": [{"id": "b"}]}]},
        "contained[0]",
        "dom-2",
    ),
    ({"contained": [{"id": "a", "name": "x"}]}, "contained[0]", "dom-3"),
    (
        CONTAINED_REFERENCE | {"contained": [{"id": "a", "meta": {"versionId": "1"}}]},
        "contained[0]",
        "dom-4",
    ),
    (
        CONTAINED_REFERENCE | {"contained": [{"id": "a", "meta": {"security": ["R"]}}]},
        "contained[0]",
        "dom-5",
    ),
    ({"text": None}, "Patient", "dom-6"),
    ({"text": NARRATIVE | {"div": "<div><script>x</script></div>"}}, "text", "txt-1"),
    ({"text": NARRATIVE | {"div": "<div> <p/> </div>"}}, "text", "txt-2"),
]


def validate_documents(spark, tmp_path, documents):
    base = {"resourceType": "Patient", "text": NARRATIVE}
    lines = (
        json.dumps({"ipp": key} | base | members)
        for key, members in enumerate(documents)
    )
    (tmp_path / "patients.json").write_text("\n".join(lines))
    return profile.validate_patients(spark.read.json(str(tmp_path / "patients.json")))


def test_reports_all_violations_and_accepts_valid_document(spark, tmp_path):
    violations_df = validate_documents(
        spark, tmp_path, [*(members for members, *_ in INVALID_CASES), VALID_PATIENT]
    )
    warning_rules = ("dom-6", "string-blank", "string-control-character")
    expected = [
        (key, path, rule, "warning" if rule in warning_rules else "error")
        for key, (_, path, rule) in enumerate(INVALID_CASES)
    ]
    assert_same_rows(violations_df, expected)


@pytest.mark.parametrize(
    ("members", "rule"),
    [
        ({"active": "true"}, "wrong-type"),
        ({"maritalStatus": "single"}, "wrong-type"),
        ({"gender": ["male"]}, "cardinality"),
        ({"name": {"family": "Brunol"}}, "cardinality"),
    ],
)
def test_reports_column_with_wrong_type_or_cardinality(spark, tmp_path, members, rule):
    assert tuples(validate_documents(spark, tmp_path, [members, {}])) == [
        (0, *members, rule, "error")
    ]
