"""Test that approximate jobs match exact results within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from tests import brute_force
from tests.helpers import run_duckdb_query, tuples, write_tables
from wardloom.jobs import EXTRACT_DATE, consolidation_sql, intake


def parametrize_job_cases(job_name, sample="larger_dir"):
    cases = [(job_name, folder) for folder in (sample, "awkward_dir", "empty_dir")]
    return pytest.mark.parametrize(("name", "folder"), cases, indirect=["folder"])


def count_rows_by_key(folder, table):
    keys = tuples(run_duckdb_query(folder, f"SELECT ipp FROM {table}"))
    return Counter(key.strip(" ") for (key,) in keys if key)


@parametrize_job_cases("approx_patients_by_town")
def test_patients_by_town(job_result, name, folder):
    patients_by_town = defaultdict(list)
    for row in run_duckdb_query(folder, consolidation_sql.REMAP_ADDRESSES).to_pylist():
        if town := brute_force.normalize_for_search(row["ville"]):
            patients_by_town[town].append(row["ipp"])
            patients_by_town["*"].append(row["ipp"])
    rows = tuples(job_result)
    assert sorted(row[:2] for row in rows) == sorted(
        (t, len(p)) for t, p in patients_by_town.items()
    )
    for town, _, estimate in rows:
        assert estimate == pytest.approx(
            len(set(patients_by_town[town])), rel=0.05, abs=2
        )


@parametrize_job_cases("approx_consent_age_quantiles")
def test_consent_age_quantiles(job_result, name, folder):
    ages_by_status = defaultdict(list)
    status_labels = {True: "opposed", False: "not_opposed", None: "unreadable"}
    for _, answer, answer_date in tuples(
        run_duckdb_query(folder, consolidation_sql.LATEST_CONSENT)
    ):
        if answer_date:
            ages_by_status[status_labels[answer]].append(
                (EXTRACT_DATE - answer_date).days
            )
    rows = tuples(job_result)
    assert sorted(row[:2] for row in rows) == sorted(
        (s, len(a)) for s, a in ages_by_status.items()
    )
    for status, count, *quantiles in rows:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in ages_by_status[status]
            assert (
                sum(age < value for age in ages_by_status[status])
                <= (probability + 0.005) * count
            )
            assert (
                sum(age <= value for age in ages_by_status[status])
                >= (probability - 0.005) * count
            )


@parametrize_job_cases("approx_overused_keys")
def test_heavy_hitter_keys(job_result, name, folder):
    rows = tuples(job_result)
    for source in ("adresses", "opposition_recherche", "patients_maj"):
        counts = count_rows_by_key(folder, source)
        reported = {key: metrics for name, key, *metrics in rows if name == source}
        assert {
            key for key, n in counts.items() if n >= 0.01 * counts.total()
        } <= reported.keys()
        for key, (total, estimate) in reported.items():
            assert total == counts.total() and counts[key] >= 0.005 * total
            assert abs(estimate - counts[key]) <= 0.005 * total


def assert_overlap_is_close(overlap_df, folder):
    rows = tuples(overlap_df)
    assert len({row[:2] for row in rows}) == len(rows) == 6
    for source_a, source_b, estimate_a, estimate_b, overlap_estimate in rows:
        exact_keys_a = set(count_rows_by_key(folder, source_a))
        exact_keys_b = set(count_rows_by_key(folder, source_b))
        assert source_a < source_b and 0 <= overlap_estimate <= min(
            estimate_a, estimate_b
        )
        assert (estimate_a, estimate_b) == pytest.approx(
            (len(exact_keys_a), len(exact_keys_b)), rel=0.05, abs=2
        )
        assert abs(overlap_estimate - len(exact_keys_a & exact_keys_b)) <= max(
            2, 0.05 * len(exact_keys_a | exact_keys_b)
        )


@parametrize_job_cases("approx_source_overlap")
def test_source_overlap(job_result, name, folder):
    assert_overlap_is_close(job_result, folder)


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark, tmp_path):
    def generate_key_rows(*bounds):
        return [(str(i),) for i in range(*bounds)]

    addresses = (
        generate_key_rows(60_000, 158_500) + [("frequent",)] * 1010 + [("less",)] * 490
    )
    folder = write_tables(
        tmp_path, patients=generate_key_rows(100_000), adresses=addresses
    )
    assert_overlap_is_close(intake.approx_source_overlap(spark, folder), folder)
    ((_, key, total, estimate),) = tuples(intake.approx_overused_keys(spark, folder))
    assert (key, total) == ("frequent", 100_000) and abs(estimate - 1010) <= 500


@parametrize_job_cases("approx_similar_identities", sample="sample_dir")
def test_similar_identities(job_result, name, folder):
    identity_texts = {}
    for row in run_duckdb_query(
        folder, consolidation_sql.CONSOLIDATE_PATIENTS
    ).to_pylist():
        birth_date = row["date_naissance"] and f"{row['date_naissance']:%Y%m%d}"
        parts = [row["nom_naissance"], *(row["prenoms"] or []), birth_date]
        if row["nom_naissance"]:
            identity_texts[row["ipp"]] = (
                brute_force.normalize_for_search(" ".join(filter(None, parts))) or ""
            )
    expected = brute_force.find_similar_pairs(identity_texts, 0.7)

    rows = tuples(job_result)
    actual = {(key_a, key_b): similarity for key_a, key_b, similarity in rows}
    assert len(actual) == len(rows)
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    missed_similarities = [
        similarity for pair, similarity in expected.items() if pair not in actual
    ]
    assert (
        len(missed_similarities) <= math.ceil(0.1 * len(expected))
        and 1 not in missed_similarities
    )
