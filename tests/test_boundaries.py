"""Edge-case tests for jobs, using synthetic rows and hand-computed expected results."""

import json
from datetime import date

import pytest

from tests.helpers import JOBS, assert_same_rows, write_tables

RETIRED = "DEPRECIE"
# "both" maps to two patients, "empty" is active with no patient record, and "odd" has an invalid status.
INCONSISTENT_REGISTRY_TABLES = {
    "identifiants_ipp": [
        *((key, "ACTIF") for key in ("a", "a", "b", "empty", None)),
        *(("both", RETIRED, key) for key in "ab"),
        ("lost", RETIRED, "empty"),
        ("orphan", RETIRED),
        ("odd", "?"),
    ],
    "patients": [(key,) for key in ("a", " a", "b", "both", "odd", "stranger", None)],
    "adresses": [(key, "1 rue") for key in ("a", "both", "lost", "orphan", " x", " x")],
    "opposition_recherche": [(key, "?") for key in ("a", "a", "empty", "")],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](spark, write_tables(tmp_path, **tables))


def test_full_reject_ledger(run):
    def build_reject_row(source, key, reason, *raw_values):
        n_columns = {"identifiants_ipp": 4, "opposition_recherche": 3}.get(source, 8)
        return (
            source,
            key,
            reason,
            [*raw_values, *[None] * (n_columns - len(raw_values))],
        )

    assert_same_rows(
        run("full_reject_ledger", **INCONSISTENT_REGISTRY_TABLES),
        [
            build_reject_row("identifiants_ipp", None, "missing_key", None, "ACTIF"),
            build_reject_row(
                "identifiants_ipp", "empty", "no_patient", "empty", "ACTIF"
            ),
            build_reject_row(
                "identifiants_ipp", "lost", "no_patient", "lost", RETIRED, "empty"
            ),
            build_reject_row(
                "identifiants_ipp", "orphan", "no_principal", "orphan", RETIRED
            ),
            build_reject_row("identifiants_ipp", "odd", "bad_status", "odd", "?"),
            build_reject_row("patients", "both", "retired_record", "both"),
            build_reject_row("patients", "odd", "unusable_key", "odd"),
            build_reject_row("patients", "stranger", "unknown_key", "stranger"),
            build_reject_row("patients", None, "missing_key"),
            build_reject_row("adresses", "lost", "no_patient", "lost", "1 rue"),
            build_reject_row("adresses", "orphan", "unusable_key", "orphan", "1 rue"),
            *[build_reject_row("adresses", "x", "unknown_key", " x", "1 rue")] * 2,
            build_reject_row(
                "opposition_recherche", "empty", "no_patient", "empty", "?"
            ),
            build_reject_row("opposition_recherche", None, "missing_key", "", "?"),
        ],
    )


def test_row_accounting(run):
    assert_same_rows(
        run("row_accounting", **INCONSISTENT_REGISTRY_TABLES),
        [
            ("identifiants_ipp", 10, 0, 5, 1, 4),
            ("patients", 7, 0, 4, 1, 2),
            ("adresses", 6, 1, 4, 1, 2),
            ("opposition_recherche", 4, 0, 2, 1, 1),
        ],
    )


def test_reject_rate_baseline_covers_preceding_twelve_months(run):
    registry = [("a", RETIRED, None, "31/01/2020"), ("b", "ACTIF", None, "2020-01-01")]
    registry += [
        ("c", "ACTIF", None, day) for day in ("2021-01-31", "2021/02/01", "2022-03-01")
    ]
    consent_rows = [("a", "O", "2020-02-30"), ("x", "O"), (None, "O"), (None, "O")]
    assert_same_rows(
        run(
            "reject_rate_by_month",
            identifiants_ipp=registry,
            opposition_recherche=consent_rows,
        ),
        [
            ("identifiants_ipp", "2020-01", 2, 1, 0.5, None),
            ("identifiants_ipp", "2021-01", 1, 0, 0.0, 0.5),
            ("identifiants_ipp", "2021-02", 1, 0, 0.0, 0.0),
            ("identifiants_ipp", "2022-03", 1, 0, 0.0, None),
            ("opposition_recherche", "unknown", 4, 3, 0.75, None),
        ],
    )


CONSENT_CHANGE_TABLES = {
    "identifiants_ipp": [("a", "ACTIF"), ("old", RETIRED, "a"), ("b", "ACTIF")],
    "opposition_recherche": [
        ("a", "non", "2020-01-31"),
        ("old", "oui", "2020-01-31"),
        ("a", "oui", "2020-02-10"),
        ("a", "?", "2020-03-01"),
        ("a", "non", "2020-03-01"),
        ("a", "oui", None),
        ("b", "oui", "2020-03-05"),
        ("b", "?", "2020-03-31"),
        ("b", None, "2020-04-01"),
        ("b", "non", "2020-04-30"),
    ],
}


def test_consent_periods(run):
    assert_same_rows(
        run("consent_periods", **CONSENT_CHANGE_TABLES),
        [
            ("a", date(2020, 1, 31), date(2020, 3, 1), True),
            ("a", date(2020, 3, 1), None, False),
            ("b", date(2020, 3, 5), date(2020, 3, 31), True),
            ("b", date(2020, 3, 31), date(2020, 4, 30), None),
            ("b", date(2020, 4, 30), None, False),
        ],
    )


def test_non_objection_after_unparseable_answer_is_not_a_withdrawal(run):
    assert_same_rows(
        run("monthly_consent_census", **CONSENT_CHANGE_TABLES),
        [
            (date(2020, 1, 31), 1, 0, 0, 1, 0),
            (date(2020, 2, 29), 1, 0, 0, 0, 0),
            (date(2020, 3, 31), 0, 1, 1, 1, 1),
            (date(2020, 4, 30), 0, 2, 0, 0, 0),
        ],
    )


def test_repairs_post_code_only_when_unambiguous(run):
    streets = [
        (1, "rue des Ormes", "11111", "Valmont"),
        (2, "rue Haute", "22222", "Valmont"),
        (3, "rue Haute", "33333", "VALMONT"),
        (4, "rue Basse", "44444", "Pré-Vert"),
    ]
    cases = [
        ("1 r. des Ormes", "valmont", "22222", "repaired", "11111"),
        ("2 rue Haute", "Valmont", "33333", "valid", "33333"),
        ("2 rue Haute", "Valmont", "11111", "ambiguous", "11111"),
        ("3 rue Neuve", "Valmont", "11111", "valid", "11111"),
        (None, "Valmont", None, "ambiguous", None),
        (None, "pre vert", None, "repaired", "44444"),
        ("4 rue Basse", None, "9", "unknown_town", "9"),
    ]
    addresses = [
        (str(i), line, code, town) for i, (line, town, code, *_) in enumerate(cases)
    ]
    result_df = run("repair_post_codes", adresses=addresses * 2, voies=streets)
    expected = [(str(i), *case[3:]) for i, case in enumerate(cases)]
    assert_same_rows(result_df.select("ipp", "status", "final_code"), expected * 2)


def test_registry_anomalies(run):
    registry = [("fine", "actif", "fine"), ("merged", "Déprécié", " fine"), (None, "?")]
    registry += [
        ("a", "ACTIF", "fine"),
        ("a", RETIRED, "nobody"),
        ("b", None),
        ("c", RETIRED),
    ]
    registry += [
        ("d", RETIRED, "d"),
        ("e", RETIRED, "a"),
        ("f", RETIRED, "b"),
        ("f", RETIRED, "b"),
    ]
    key_a_anomalies = (
        "repeated active_and_retired several_principals active_with_principal".split()
    )
    assert_same_rows(
        run("registry_anomalies", identifiants_ipp=registry),
        [
            *(
                ("a", anomaly)
                for anomaly in [*key_a_anomalies, "principal_unregistered"]
            ),
            ("b", "bad_status"),
            ("c", "no_principal"),
            ("d", "own_principal"),
            ("e", "principal_retired"),
            ("f", "repeated"),
        ],
    )


def test_matching_prefers_identifier_and_leaves_ambiguous_matches_unresolved(run):
    def build_resource_row(line_id, key, family_name, birth_date):
        resource = {
            "resourceType": "Patient",
            "identifier": [{"system": "urn:example:ipp", "value": key}],
            "name": [
                {"use": "official", "family": family_name, "given": ["ANA", "Other"]}
            ],
            "birthDate": birth_date,
        }
        return line_id, "sender", json.dumps(resource)

    names_by_key = {"a": "Brunol", "b": "Dévi-Tor", "c": "Twin", "d": "Twin"}
    matched_df = run(
        "match_external_patients",
        patients=[
            (key, name, None, '["Ana"]', "02/01/1980")
            for key, name in names_by_key.items()
        ],
        identifiants_ipp=[
            *((key, "ACTIF") for key in names_by_key),
            ("old", RETIRED, "a"),
        ],
        ressources_externes=[
            build_resource_row(1, "old", "Twin", "1980-01-02"),
            build_resource_row(2, " a", "devi tor", "1980-01-02"),
            build_resource_row(3, None, "Twin", "1980-01-02"),
            build_resource_row(4, None, "Brunol", "1980-01"),
        ],
    )
    expected = [
        (1, "identifier", 1, "a"),
        (2, "demographics", 1, "b"),
        (4, "none", 0, None),
    ]
    assert_same_rows(matched_df, [*expected, (3, "demographics", 2, None)])


def test_superseded_addresses_are_classified_by_data_loss(run):
    cases = {
        "other_town": (("11111", "Valmont"), ("22222", "Brenac")),
        "other_post_code": (("11111", "Valmont"), ("22222", None)),
        "lost_detail": (("11111", "Valmont"), (None, None)),
        "older_entry": ((None, "VALMONT"), ("11111", "Valmont")),
    }
    addresses = [
        (key, "1 rue", *location, None, None, start_date)
        for key, locations in cases.items()
        for location, start_date in zip(
            locations, ("2001-01-01", "2002-01-01"), strict=True
        )
    ]
    registry = [(key, "ACTIF") for key in cases]
    superseded_df = run(
        "superseded_addresses", adresses=addresses * 2, identifiants_ipp=registry
    )
    expected = [(key, key, date(2001, 1, 1), 2) for key in cases]
    assert_same_rows(
        superseded_df.select("ipp", "kind", "date_debut", "row_count"), expected
    )
