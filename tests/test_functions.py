"""Unit tests for column functions. All names and addresses are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import apply_column_function, create_df, tuples
from wardloom.functions import coded, csv_fields, dates, json_text, text
from wardloom.plans import places


def check(spark, function, cases):
    results = dict(
        zip(cases, apply_column_function(spark, function, cases), strict=True)
    )
    # Compare reprs because False == 0 would hide a type mismatch.
    assert repr(results) == repr(cases)


def test_parses_all_four_date_formats(spark):
    formats_by_input = {
        "2001-04-03": "yyyy-MM-dd",
        "03/04/2001": "dd/MM/yyyy",
        " 03-04-2001  ": "dd-MM-yyyy",
        "2001/04/03": "yyyy/MM/dd",
    }
    check(spark, dates.parse_date, dict.fromkeys(formats_by_input, date(2001, 4, 3)))
    check(spark, dates.date_layout, formats_by_input)


@pytest.mark.parametrize(
    "function", [dates.parse_date, dates.date_layout, dates.parse_iso_day]
)
def test_invalid_dates_return_null(spark, function):
    invalid_dates = [
        None,
        "",
        "inconnue",
        "7/4/1991",
        "1991-4-7",
        "31/02/2020",
        "1900-02-29",
        "19910407",
    ]
    invalid_dates += [
        "2001-04-03T00:00:00",
        "\t2001-04-03",
        "2001-04-03\n",
        "0000-01-01",
        "2001/04-03",
    ]
    check(spark, function, dict.fromkeys(invalid_dates))


def test_parse_date_accepts_custom_formats(spark):
    cases = {"04.03.2001": date(2001, 4, 3), "2001-04-03": None, "04x03x2001": None}
    check(spark, lambda value: dates.parse_date(value, ["MM.dd.yyyy"]), cases)


def test_partial_dates(spark):
    valid_cases = dict.fromkeys(["2001", "2001-04", "2000-02-29"], True)
    invalid_cases = dict.fromkeys(
        [None, "", "0000", "2001-13", "2001-4", "2001-02-29", " 2001"], False
    )
    check(spark, dates.is_partial_date, valid_cases | invalid_cases)


def test_sex_codes(spark):
    check(
        spark,
        coded.sex_code,
        dict.fromkeys(["M", "1", "Homme", " male "], "male")
        | dict.fromkeys(["F", "2", "Femme", "FEMALE"], "female")
        | dict.fromkeys([None, "", " ", "autre", "3", "m\t"], "unknown"),
    )


def test_unparseable_objection_is_null_not_false(spark):
    check(
        spark,
        coded.objection,
        dict.fromkeys(["O", "oui", "oui ", "true", "1", "Opposé", "OPPOSÈ"], True)
        | dict.fromkeys(["N", " non", "false", "0"], False)
        | dict.fromkeys([None, "", " ", "?", "opposée", "non opposé", "non\t"]),
    )


def test_key_statuses(spark):
    cases = {
        "actif": "ACTIF",
        " déprécié ": "DEPRECIE",
        "Supprimé": "SUPPRIME",
        " ": "",
        "": None,
    }
    check(spark, coded.key_status, cases)


def test_given_name_normalization_preserves_positions(spark):
    cases = {
        '["noa "]': ["Noa"],
        '[" ILSE","LOU-Éva","van  dor"]': ["Ilse", "Lou-éva", "Van  Dor"],
        '["\\u00e9lo",null,"",2]': ["Élo", None, "", "2"],
        " [] ": [],
    }
    check(spark, coded.given_names, cases)


def test_string_list_fast_path_matches_json_parser(spark):
    name_lists = [[""], ["a,b", ",", "]"], ["é😀", "\x7f", " "], ["x"] * 20_000]
    cases = {json.dumps(names, ensure_ascii=False): names for names in name_lists}
    check(
        spark,
        json_text.parse_string_list,
        cases | {f" {key}": cases[key] for key in cases},
    )
    check(
        spark,
        json_text.parse_string_list,
        dict.fromkeys(['["a\tb"]', '["a",]', '["a""b"]']),
    )


def test_given_names_require_valid_json_array(spark):
    invalid_inputs = [
        None,
        "",
        "null",
        '"Noa"',
        "Noa",
        '["Noa"',
        "['Noa']",
        '["Noa"] x',
        '["a"],["b"]',
    ]
    check(
        spark,
        coded.given_names,
        dict.fromkeys([*invalid_inputs, '["a"]]', "{}", "[NaN]"]),
    )


def test_trimming_removes_ascii_spaces_only(spark):
    check(
        spark,
        text.trimmed,
        {" 007 ": "007", "007\t": "007\t", "  ": "", "": None, None: None},
    )
    check(
        spark, text.upper_name, {" de brève": "DE BRÈVE", "  ": None, "\xa0a": "\xa0A"}
    )


def test_title_case_and_match_key(spark):
    check(
        spark,
        text.title_case,
        {"LA BRÈVE-SUR-ON ": "La Brève-sur-on", " ": "", "": None},
    )
    check(
        spark,
        text.match_key,
        {"1  RUE\t Brève\t": "1 rue brève ", "1\xa0R.": "1\xa0r."},
    )


def test_search_normalization(spark):
    cases = {"D'Éloc-Vañ ": "d eloc van", "Tørvik": "tørvik", "Élo": "elo", "--": None}
    check(spark, text.search_form, cases | {"": None, None: None, "a_b² 3": "a b 3"})


def test_search_normalization_matches_brute_force_across_unicode_scripts(spark):
    code_points = [
        *range(0x20, 0x530),
        *range(0x1E00, 0x2000),
        *range(0xAC00, 0xAC40),
        0x212B,
        0x1F600,
    ]
    values = [f"a{chr(code_point)}b" for code_point in code_points]
    check(
        spark,
        text.search_form,
        {value: brute_force.normalize_for_search(value) for value in values},
    )


def test_parses_address_lines_into_components(spark):
    cases = {
        "14 R. des Ormes": ("14", "rue des ormes", None),
        "14, av du Lac, 2e étage, porte B ": (
            "14",
            "avenue du lac",
            "2e étage, porte B",
        ),
        "3 Bis bd Nord,": ("3 bis", "boulevard nord", None),
        "3 bis, bd Nord": ("3 bis", None, "bd Nord"),
        "3 bisou": ("3", "bisou", None),
        "21B rue R": (None, "21b rue r", None),
        "Allée Ch": (None, "allee ch", None),
        ", ?": (None, None, "?"),
    }
    lines_df = create_df(
        spark, "ligne_adresse string", [(line,) for line in [*cases, *cases, None]]
    )
    assert {
        line: tuple(parts)
        for line, *parts in tuples(places.parse_address_lines(lines_df))
    } == cases


def test_csv_fields(spark):
    def parse_fields(line):
        return F.transform(csv_fields.split_fields(line), csv_fields.field_value)

    cases = {
        "a, b ,": ["a", " b ", None],
        '"a,""b""","",c\\': ['a,"b"', None, "c\\"],
        'a""b, "c,d"': ['a""b', ' "c', 'd"'],
        'a,"b,""c': ["a", 'b,"c'],
        '"' + '""' * 20_000 + '"': ['"' * 20_000],
    }
    check(spark, parse_fields, cases)
    check(
        spark,
        csv_fields.is_unclosed,
        {'"a': True, '"a""': True, '"': True, '"a"': False},
    )


def test_detects_empty_json_values_only_outside_string_literals(spark):
    with_empty_values = [
        '{"a":null}',
        '{"a":[{"b":""}]}',
        '{"a":[ ]}',
        '{"a":{}}',
        '["x\\\\",""]',
    ]
    without_empty_values = [
        '{"a":"null [] {}"}',
        '{"a":"\\"\\""}',
        '{"a":"x\\""}',
        '{"":false}',
        '["a","b"]',
    ]
    check(
        spark,
        lambda value: json_text.has_empty_value(json_text.parse_value(value)),
        dict.fromkeys(with_empty_values, True)
        | dict.fromkeys(without_empty_values, False),
    )
