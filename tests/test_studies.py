"""Tests for the research dataset export. All patients and secrets are synthetic."""

import hmac

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    apply_column_function,
    assert_same_rows,
    create_df,
    run_duckdb_query,
    tuples,
    write_tables,
)
from wardloom.jobs.research import SECRET_VARIABLE, export_research_dataset
from wardloom.jobs.research_sql import COARSENED_RESEARCH_TRAITS
from wardloom.operators import skew
from wardloom.operators.anonymity import k_anonymize, pseudonym

# Input (sex, birth date, postal code), and the expected generalization level and values for k=2.
PEOPLE = {
    "a": (("F", "1981-01-01", "75001"), (0, "female", "1981", "75")),
    "b": (("F", "1981-12-31", "75020"), (0, "female", "1981", "75")),
    "c": (("M", "1900-01-01", "7500"), (0, "male", "unknown", "unknown")),
    "d": (("M", None, None), (0, "male", "unknown", "unknown")),
    "e": (("F", "1970-01-01", "13001"), (1, "female", "1970-1979", "13")),
    "f": (("F", "1979-01-01", "13002"), (1, "female", "1970-1979", "13")),
    "g": (("F", "1982-01-01", "75001"), (2, "female", "1980-1989", "*")),
    "h": (("F", "1983-01-01", "69001"), (2, "female", "1980-1989", "*")),
    "i": (("M", "1950-01-01", "75001"), (3, "male", "*", "*")),
    "j": (("M", "1960-01-01", "75001"), (3, "male", "*", "*")),
    "alone": (("F", "1930-01-01", "75001"), (None, None, None, None)),
}


def digest(secret: str, key: str) -> str:
    return hmac.new(secret.encode(), key.encode(), "sha256").hexdigest()


@pytest.fixture(scope="module")
def people_dir(tmp_path_factory):
    responses = {**dict.fromkeys(PEOPLE, "non"), "objects": "oui", "unclear": "?"}
    demographics = {
        key: PEOPLE.get(key, PEOPLE["alone"])[0] for key in [*responses, "unasked"]
    }
    return write_tables(
        tmp_path_factory.mktemp("people"),
        patients=[
            (key, None, None, None, birth_date, sex)
            for key, (sex, birth_date, _) in demographics.items()
        ],
        identifiants_ipp=[(key, "ACTIF") for key in demographics],
        adresses=[
            (key, "1 rue", postal_code)
            for key, (_, _, postal_code) in demographics.items()
            if postal_code
        ],
        opposition_recherche=responses.items(),
    )


def test_patients_are_generalized_to_lowest_k_anonymous_level(
    spark, people_dir, tmp_path
):
    result_df = export_research_dataset(
        spark, people_dir, str(tmp_path), k=2, secret="study"
    )
    expected = [
        (key, None if key == "alone" else digest("study", key), *generalized)
        for key, (_, generalized) in PEOPLE.items()
    ]
    assert_same_rows(result_df, expected)
    assert_same_rows(
        pq.read_table(tmp_path / "research_keys"), [row[:3] for row in expected]
    )
    expected_export = [
        (hashed_key, *quasi_ids)
        for _, hashed_key, _, *quasi_ids in expected
        if hashed_key
    ]
    assert tuples(pq.read_table(tmp_path / "research_dataset")) == sorted(
        expected_export
    )

    export_research_dataset(spark, people_dir, str(tmp_path), k=100)
    assert pq.read_table(tmp_path / "research_dataset").num_rows == 0


def test_reads_secret_from_environment(spark, people_dir, monkeypatch):
    monkeypatch.setenv(SECRET_VARIABLE, "another study")
    result_df = export_research_dataset(spark, people_dir, k=1).select(
        "ipp", "pseudonym", "level"
    )
    assert_same_rows(
        result_df, [(key, digest("another study", key), 0) for key in PEOPLE]
    )


@pytest.mark.parametrize("secret", ["é", "s" * 64, "s" * 65])
def test_pseudonyms_match_hmac_sha256(spark, secret):
    keys = ["", "00000000196", "clé"]
    actual = apply_column_function(
        spark, lambda key: pseudonym(key, secret), [*keys, None]
    )
    assert actual == [*(digest(secret, key) for key in keys), None]


def test_rejects_empty_secret_and_non_positive_k(spark):
    with pytest.raises(ValueError, match="secret"):
        pseudonym(F.col("id"), "")
    with pytest.raises(ValueError, match="at least 1"):
        k_anonymize(spark.range(1), ["id"], [], 0)


def test_k_anonymize_handles_nulls_and_skew_without_broadcast(shuffling, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    df = create_df(
        shuffling, "key bigint, town string", enumerate([None] * 9000 + ["a", "b"])
    )
    anonymized_df = k_anonymize(df, ["town"], [{"town": F.lit("*")}], 2)
    assert_same_rows(
        anonymized_df.groupBy("level", "town").count(), [(0, None, 9000), (1, "*", 2)]
    )


@pytest.mark.parametrize("name", ["export_research_dataset"])
@pytest.mark.parametrize(
    "folder", ["larger_dir", "awkward_dir", "empty_dir"], indirect=True
)
def test_generalized_quasi_identifiers_match_reference_sql(job_result, name, folder):
    actual = job_result.drop_columns("pseudonym")
    assert_same_rows(actual, run_duckdb_query(folder, COARSENED_RESEARCH_TRAITS))
    pseudonyms = job_result["pseudonym"].drop_null().unique()
    assert len(pseudonyms) == len(job_result["level"].drop_null())
