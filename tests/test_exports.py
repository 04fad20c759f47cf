"""Test the output files of export and report jobs by reading them without Spark."""

import csv
import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, run_duckdb_query, tuples, write_tables
from wardloom.jobs import exchange, intake, research
from wardloom.jobs.publication_sql import PATIENT_DOCUMENTS
from wardloom.sources.layouts import EXTRACT_COLUMNS


def read_json_lines(folder: Path) -> list[dict]:
    texts = (
        part_file.read_text(encoding="utf-8") for part_file in folder.rglob("part-*")
    )
    return [json.loads(line) for text in texts for line in text.split("\n") if line]


def documents_by_key(folder: str, query: str = PATIENT_DOCUMENTS) -> dict[str, dict]:
    return {
        key: json.loads(text) for key, text in tuples(run_duckdb_query(folder, query))
    }


def test_research_cohort_requires_explicit_non_objection(spark, tmp_path):
    consent_rows = [
        ("no", "oui", "2001-01-01"),
        ("no", "non", "2002-01-01"),
        ("tie", "N"),
        ("tie", "O"),
    ]
    consent_rows += [("blank", "non", "2001-01-01"), ("blank", " ", "2002-01-01")]
    keys = ["no", "tie", "blank", "unasked"]
    folder = write_tables(
        tmp_path,
        patients=[(key, "Name") for key in keys],
        identifiants_ipp=[(key, "ACTIF") for key in keys],
        opposition_recherche=consent_rows,
    )
    research.research_cohort(spark, folder, folder)
    cohort = pq.read_table(tmp_path / "research_cohort")
    withheld = pq.read_table(tmp_path / "research_withheld")
    assert_same_rows(cohort.select(["ipp", "nom_naissance"]), [("no", "NAME")])
    assert "nom_naissance" not in withheld.column_names
    expected_reasons = [
        ("tie", "opposed"),
        ("blank", "unreadable"),
        ("unasked", "never_asked"),
    ]
    assert_same_rows(withheld.select(["ipp", "status"]), expected_reasons)


def test_detects_missed_objection_across_two_hop_merge_chain(spark, tmp_path):
    def build_merge_chain(key, objection_date):
        return {
            "patients": [(key,)],
            "identifiants_ipp": [
                (key, "ACTIF"),
                (f"{key}1", "DEPRECIE", key),
                (f"{key}2", "DEPRECIE", f"{key}1"),
            ],
            "opposition_recherche": [
                (key, "non", "2010-01-01"),
                (f"{key}2", "oui", objection_date),
            ],
        }

    later = build_merge_chain("later", "2011-01-01")
    earlier = build_merge_chain("earlier", "2009-01-01")
    folder = write_tables(
        tmp_path, **{table: later[table] + earlier[table] for table in later}
    )
    expected = [("later", date(2010, 1, 1), "later2", date(2011, 1, 1))]
    assert_same_rows(research.overlooked_objections(spark, folder), expected)


def test_every_input_line_is_parsed_or_quarantined_unchanged(
    spark, awkward_dir, tmp_path
):
    parsed_df = exchange.read_external_resources(spark, awkward_dir, str(tmp_path))
    parsed_ids = {row[0] for row in tuples(parsed_df)}
    lines = tuples(run_duckdb_query(awkward_dir, "FROM ressources_externes"))
    quarantined = pq.read_table(tmp_path / "external_quarantine").drop_columns("fault")
    assert_same_rows(quarantined, [line for line in lines if line[0] not in parsed_ids])


def test_ingested_extracts_match_python_csv_reader(spark, awkward_dir, tmp_path):
    intake.read_csv_extracts(spark, awkward_dir, str(tmp_path))
    headers = {}
    expected = {table: [] for table in EXTRACT_COLUMNS}
    for _, file, table, text in sorted(
        tuples(run_duckdb_query(awkward_dir, "FROM lignes_csv"))
    ):
        fields = next(csv.reader([text]))
        if (
            headers.setdefault(file, fields) is not fields
            and table in expected
            and text.strip(" ")
        ):
            record = dict(zip(headers[file], fields, strict=False))
            expected[table].append(
                [record.get(column) or None for column in EXTRACT_COLUMNS[table]]
            )
    for table, rows in expected.items():
        actual = pq.read_table(tmp_path / f"{table}.parquet")
        assert tuple(actual.column_names) == EXTRACT_COLUMNS[table]
        assert_same_rows(actual, rows)


def test_quality_gate_writes_verdict_file(spark, tmp_path):
    def run_quality_gate(n_null_keys, dropped_columns=()):
        registry = [(str(i), "ACTIF") for i in range(100 - n_null_keys)]
        folder = write_tables(
            tmp_path, identifiants_ipp=registry + [(None, "ACTIF")] * n_null_keys
        )
        patients_path = tmp_path / "patients.parquet"
        pq.write_table(
            pq.read_table(patients_path).drop_columns(list(dropped_columns)),
            patients_path,
        )
        intake.input_quality_gate(spark, folder, folder)
        return list(
            json.loads((tmp_path / "quality_verdict.json").read_text()).values()
        )

    assert run_quality_gate(1) == [True, [], []]
    assert run_quality_gate(2) == [False, ["identifiants_ipp.key_present"], []]
    assert run_quality_gate(0, ["sexe"]) == [False, [], ["patients.sexe"]]
