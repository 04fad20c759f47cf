"""Test merges driven by clerical review, using synthetic keys and hand-computed results."""

from datetime import date

import pytest

from tests.helpers import JOBS, assert_same_rows, tuples, write_tables
from wardloom.jobs.identities import merge_confirmed_duplicates

UNCHANGED_REGISTRY_ROWS = [
    ("old", "actif", None, "01/01/2006"),
    ("old", "DEPRECIE", "new", "2005-01-01"),
    ("far", "DEPRECIE", "near", "2011-01-01"),
    *(
        (key, "ACTIF", None, "2010-01-01")
        for key in ("x", "y", "z", "tie1", "unrecorded")
    ),
    ("loop", "DEPRECIE", "loop", None),
    ("odd", "?", "new", None),
    (None, "ACTIF", None, None),
]
CHANGED_REGISTRY_ROWS = [
    (" new", "ACTIF", None, "2020-01-01"),
    ("new", "ACTIF", None, "2030-01-01"),
    ("undated", "ACTIF", None, None),
    ("tie2", "ACTIF", None, "2010-01-01"),
    ("near ", "Déprécié", " new", "01/01/2012"),
]
PATIENTS = [
    (key,) for key in ("old", "new", "undated", "x", "y", "z", "tie1", "tie2", "loop")
]
VERDICTS = [
    ("far", " old", True),
    ("undated", "new", True),
    ("new", "undated", True),
    ("old", "undated", None),
    ("near", "new", False),
    ("old", "x", False),
    ("old", "unrecorded", True),
    ("old", "loop", True),
    ("tie2", "tie1", True),
    ("x", "y", True),
    ("y", "z", True),
    ("z", "x", False),
]


def build_review_rows(verdicts):
    return [
        (pair_id, a, b, date(2024, 1, 1), is_match)
        for pair_id, (a, b, is_match) in enumerate(verdicts)
    ]


def write_merge_inputs(folder, registry):
    reviews = build_review_rows(VERDICTS)
    return write_tables(
        folder, patients=PATIENTS, identifiants_ipp=registry, paires_revues=reviews
    )


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("merges")
    merge_confirmed_duplicates(
        spark,
        write_merge_inputs(
            folder / "in", UNCHANGED_REGISTRY_ROWS + CHANGED_REGISTRY_ROWS
        ),
        str(folder),
    )
    return lambda name: spark.read.parquet(f"{folder}/{name}")


def test_keeps_oldest_key_unless_verdicts_conflict(stored):
    assert_same_rows(
        stored("merge_decisions"),
        [
            ("old", "old", 3, "keep"),
            ("new", "old", 3, "retire"),
            ("undated", "old", 3, "retire"),
            ("tie1", "tie1", 2, "keep"),
            ("tie2", "tie1", 2, "retire"),
            *((key, "x", 3, "hold") for key in "xyz"),
        ],
    )


def test_held_groups_are_listed_with_their_verdicts(stored):
    held_df = stored("merges_to_review").select(
        "principal_ipp", "ipp_a", "ipp_b", "meme_personne"
    )
    assert_same_rows(held_df, [("x", *verdict) for verdict in VERDICTS[-3:]])


def test_registry_updates_only_retired_and_redirected_keys(stored):
    principals = {"new": "old", "undated": "old", "tie2": "tie1"}
    retired_rows = [
        (key, "DEPRECIE", principal, "2024-06-30")
        for key, principal in principals.items()
    ]
    redirected_row = ("near ", "Déprécié", "old", "01/01/2012")
    assert_same_rows(
        stored("registry_after_merges"),
        [*UNCHANGED_REGISTRY_ROWS, *retired_rows, redirected_row],
    )


def test_merged_patient_is_published_once_and_merge_is_idempotent(
    spark, stored, tmp_path
):
    merged_registry = tuples(stored("registry_after_merges"))
    folder = write_merge_inputs(tmp_path / "in", merged_registry)
    former_keys = dict(
        tuples(JOBS["consolidate_patients"](spark, folder).select("ipp", "ipp_anciens"))
    )
    assert former_keys == {
        "old": ("near", "new", "undated"),
        "tie1": ("tie2",),
        **dict.fromkeys("xyz"),
    }

    stored("merge_decisions").write.parquet(f"{tmp_path}/merge_decisions")
    rerun_df = merge_confirmed_duplicates(spark, folder, str(tmp_path))
    assert_same_rows(rerun_df, [(key, "x", 3, "hold") for key in "xyz"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/registry_after_merges"), merged_registry
    )


def test_merges_heavy_key_with_thousands_of_verdicts_and_prior_merges(
    shuffling, tmp_path
):
    keys, retired_keys = (
        [f"{prefix}{number:04}" for number in range(6000)] for prefix in "ae"
    )
    folder = write_tables(
        tmp_path / "in",
        patients=zip([*keys, "hub"]),
        identifiants_ipp=[
            *((key, "ACTIF") for key in [*keys, "hub"]),
            *((key, "DEPRECIE", "hub") for key in retired_keys),
        ],
        paires_revues=build_review_rows((key, "hub", True) for key in keys),
    )
    decisions_df = merge_confirmed_duplicates(shuffling, folder, str(tmp_path))
    assert_same_rows(
        decisions_df.groupBy("principal_ipp", "key_count", "action").count(),
        [("a0000", 6001, "keep", 1), ("a0000", 6001, "retire", 6000)],
    )
    registry_df = shuffling.read.parquet(f"{tmp_path}/registry_after_merges")
    assert_same_rows(
        registry_df.groupBy("ipp_principal").count(), [(None, 1), ("a0000", 12_000)]
    )
