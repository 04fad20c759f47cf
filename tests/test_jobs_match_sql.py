"""Check that each job with a SQL equivalent matches it on sample, edge-case and empty data."""

import pytest

from tests.helpers import SQL_BY_JOB, assert_same_rows, run_duckdb_query


@pytest.mark.parametrize("name", SQL_BY_JOB)
@pytest.mark.parametrize(
    "folder", ["sample_dir", "awkward_dir", "empty_dir"], indirect=True
)
def test_job_matches_reference_sql(job_result, name, folder):
    expected = run_duckdb_query(folder, SQL_BY_JOB[name])
    assert job_result.column_names == expected.column_names
    assert_same_rows(job_result, expected)
