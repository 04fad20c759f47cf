"""Test consolidation invariants and physical plans, which example-based tests cannot cover."""

import random
import re

import pytest
from tests.helpers import create_df, get_physical_plan
from wardloom.jobs import EXTRACT_DATE, consolidation, research
from wardloom.operators.chains import find_chain_ends
from wardloom.plans import documents
from wardloom.plans.population import Population
from wardloom.sources import storage
from wardloom.sources.layouts import EXTRACT_COLUMNS


def get_scanned_columns(df) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.fixture(scope="module")
def table(shuffling, awkward_dir):
    consolidated_df = Population.read(shuffling, awkward_dir).consolidated
    return documents.build_patient_table(consolidated_df, EXTRACT_DATE)


def test_document_plan_has_no_python_udf_broadcast_or_single_partition(table):
    plan = get_physical_plan(documents.to_fhir_json(table))
    assert not re.search("Python|Broadcast|Cartesian|SinglePartition", plan)


def test_patient_count_scans_only_key_columns(table):
    assert get_scanned_columns(table.groupBy().count()) == {
        "ipp",
        "statut",
        "ipp_principal",
    }


def test_consent_coverage_does_not_scan_addresses(spark, awkward_dir):
    assert "ligne_adresse" not in get_scanned_columns(
        research.consent_coverage(spark, awkward_dir)
    )


def test_address_deduplication_uses_partial_aggregation(shuffling, awkward_dir):
    plan = get_physical_plan(consolidation.dedupe_addresses(shuffling, awkward_dir))
    assert "partial_max" in plan and "Window" not in plan


def test_registry_is_scanned_once_under_skew(shuffling, skewed_dir):
    consolidated_df = Population.read(shuffling, skewed_dir).consolidated
    consolidated_df.collect()
    final_plan = (
        consolidated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial")[0]
    )
    assert len(re.findall(r"FileScan parquet \[[^\]]*statut", final_plan)) == 1


def test_find_chain_ends_keeps_only_last_checkpoint(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    original_shared_root = storage.shared_root
    monkeypatch.setattr(
        storage,
        "shared_root",
        lambda s: tmp_path if s is session else original_shared_root(s),
    )
    links_df = create_df(
        session, "key string, next string", [(str(n), str(n + 1)) for n in range(20)]
    )
    assert find_chain_ends(links_df, "key", "next").filter("end = '20'").count() == 20
    assert len(list(tmp_path.iterdir())) == 1
