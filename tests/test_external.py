"""Test that external resource parsing matches Python's ``json``. All input lines are synthetic."""

import json

import pyarrow.parquet as pq

from tests.helpers import assert_same_rows, create_df, tuples, write_tables
from wardloom.jobs import exchange
from wardloom.operators.json_objects import with_parsed_object
from wardloom.plans.external import PATIENT_SHAPE

PATIENT_JSON_FRAGMENT = (
    '"resourceType":"Patient","identifier":[{"system":"urn:example:ipp","value":"k"}]'
)
OVERSIZED_STRING = "A" * 21_000_000


def test_resources_with_duplicate_keys_or_oversized_values_are_parsed_validated_and_matched(
    spark, tmp_path
):
    json_suffixes = [
        '"id":"0","x":1,"x":2}',
        '"id":"1","meta":{"tag":1,"tag":[]}}',
        '"id":"x","id":"2","gender":"M"}',
        f'"id":"3","photo":[{{"data":"{OVERSIZED_STRING}"}}]}}',
        f'"id":"4","name":[{{"use":"official","family":"{OVERSIZED_STRING}"}}]}}',
        f'"id":"5","n":{"9" * 5000}}}',
        '"id":"6","x":1,"x":NaN}',
        '"id":"7","x":1,"x":2} {}',
        '"id":"8","x":1,"x":2',
    ]
    lines = [
        (line_id, "s", f"{{{PATIENT_JSON_FRAGMENT},{suffix}")
        for line_id, suffix in enumerate(json_suffixes)
    ]
    folder = write_tables(
        tmp_path,
        ressources_externes=lines,
        patients=[("k",)],
        identifiants_ipp=[("k", "ACTIF")],
    )
    parsed_df = exchange.read_external_resources(spark, folder)
    assert_same_rows(
        parsed_df.selectExpr("ligne_id", "id", "length(family)"),
        [
            (line_id, str(line_id), len(OVERSIZED_STRING) if line_id == 4 else None)
            for line_id in range(6)
        ],
    )
    assert_same_rows(
        exchange.validate_external_resources(spark, folder).drop("emetteur"),
        [
            (1, "empty_value"),
            (2, "bad_gender"),
            *((line_id, "not_object") for line_id in (6, 7, 8)),
        ],
    )
    matched_df = exchange.match_external_patients(spark, folder)
    assert_same_rows(
        matched_df, [(line_id, "identifier", 1, "k") for line_id in range(6)]
    )


def test_fast_path_and_fallback_parsers_agree(spark, sample_dir, awkward_dir):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    def parse_lines(texts):
        df = create_df(spark, "number bigint, text string", enumerate(texts))
        return sorted(
            tuples(with_parsed_object(df, "text", PATIENT_SHAPE).drop("text"))
        )

    texts = [
        '{"id":"\\ud800","name":{"use":1},"address":[1,null,{"period":[]}],"active":[true]}'
    ]
    for folder in (sample_dir, awkward_dir):
        texts += pq.read_table(f"{folder}/ressources_externes.parquet")[
            "texte"
        ].to_pylist()
    fast_path_rows = parse_lines(texts)
    assert [row[1] is not None for row in fast_path_rows] == list(
        map(is_json_object, texts)
    )
    assert (
        parse_lines(text.replace('{"', '{"x":1,"x":1,"', 1) for text in texts)
        == fast_path_rows
    )
