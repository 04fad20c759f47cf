"""Test the ML jobs for held-out accuracy, agreement with brute force, and invariance."""

import json
import math
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest
from pyspark.ml.classification import LogisticRegressionModel

from tests import brute_force
from tests.awkward import generate_edge_case_tables
from tests.helpers import run_duckdb_query, tuples, write_tables
from wardloom.jobs import (
    addresses_sql,
    audits,
    consolidation_sql,
    identities,
    identities_sql,
)
from wardloom.sources.layouts import EXTRACT_COLUMNS


@pytest.fixture(scope="module")
def trained(spark, larger_dir, tmp_path_factory):
    """Train the duplicate matcher and return its output folder and scored pairs."""
    folder = tmp_path_factory.mktemp("matcher")
    return folder, tuples(
        identities.learn_duplicate_matcher(spark, larger_dir, str(folder))
    )


def test_matcher_predicts_held_out_verdicts(larger_dir, trained):
    out_dir, scored = trained
    keys = {
        row[0]
        for row in tuples(
            run_duckdb_query(larger_dir, consolidation_sql.CLEAN_PATIENTS)
        )
    }
    verdicts = {
        pair_id: verdict
        for pair_id, a, b, review_date, verdict in tuples(
            run_duckdb_query(larger_dir, "FROM paires_revues")
        )
        if {a.strip(" "), b.strip(" ")} <= keys
        and (verdict is None or review_date.year >= 2023)
    }
    assert sorted(row[0] for row in scored) == sorted(verdicts)
    assert all(
        0 <= score <= 1 and is_match == (score >= 0.5) for _, score, is_match in scored
    )
    correct = [
        is_match == verdicts[pair_id]
        for pair_id, _, is_match in scored
        if verdicts[pair_id] is not None
    ]
    assert sum(correct) >= 0.93 * len(correct)

    report = json.loads((out_dir / "matcher_report.json").read_text())
    assert report["accuracy"] == pytest.approx(sum(correct) / len(correct))
    assert min(report["precision"], report["recall"]) > 0.9
    assert LogisticRegressionModel.load(str(out_dir / "matcher_model")).numClasses == 2


def test_saved_matcher_scores_duplicate_above_twin_sibling(spark, trained, tmp_path):
    # Synthetic data: one person under two keys, and a twin of the opposite sex.
    people = {"a": ("Ana", "F"), "b": ("Ana", "F"), "twin": ("Ino", "M")}
    folder = write_tables(
        tmp_path,
        patients=[
            (key, "Brunol", None, f'["{name}"]', "1980-01-01", sex)
            for key, (name, sex) in people.items()
        ],
        identifiants_ipp=[(key, "ACTIF") for key in people],
        adresses=[(key, "1 rue des Ormes", None, "Valmont") for key in people],
    )
    rows = tuples(
        identities.score_unreviewed_duplicates(spark, folder, str(trained[0]))
    )
    scores = {(a, b): score for a, b, score, _ in rows}
    assert scores.keys() == {("a", "b"), ("a", "twin"), ("b", "twin")}
    assert scores["a", "b"] > max(0.9, scores["a", "twin"])


def test_scores_last_unreviewed_pair_of_three_patients_with_same_name(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        patients=[(key, "Brunol", None, '["Ana"]', "1980-01-01") for key in "abc"],
        identifiants_ipp=[(key, "ACTIF") for key in "abc"],
        paires_revues=[
            (1, "a", "b", date(2020, 1, 1), False),
            (2, "c", "a", date(2020, 1, 1), False),
            (3, "b", "c", date(2020, 1, 1), None),
        ],
    )
    scored_df = identities.score_unreviewed_duplicates(spark, folder)
    assert tuples(scored_df.select("ipp_a", "ipp_b")) == [("b", "c")]


def test_scores_all_unreviewed_candidates(spark, sample_dir):
    reviewed = {
        tuple(sorted([a.strip(" "), b.strip(" ")]))
        for _, a, b, _, verdict in tuples(
            run_duckdb_query(sample_dir, "FROM paires_revues")
        )
        if verdict is not None
    }
    candidates = {
        row[:2]
        for row in tuples(
            run_duckdb_query(sample_dir, identities_sql.DUPLICATE_CANDIDATES)
        )
    }
    rows = tuples(identities.score_unreviewed_duplicates(spark, sample_dir))
    scored = {row[:2] for row in rows}
    assert len(scored) == len(rows) > 0 and scored == candidates - reviewed
    assert all(
        0 <= score <= 1 and is_match == (score >= 0.5) for *_, score, is_match in rows
    )


def test_pair_scores_are_symmetric(spark, tmp_path):
    def score_pairs(name, reviews):
        folder = write_tables(tmp_path / name, **tables | {"paires_revues": reviews})
        return {
            row[0]: row[1]
            for row in tuples(identities.learn_duplicate_matcher(spark, folder))
        }

    tables = generate_edge_case_tables(seed=1)
    original = score_pairs("given", tables["paires_revues"])
    swapped = score_pairs(
        "swapped", [(n, b, a, *rest) for n, a, b, *rest in tables["paires_revues"]]
    )
    assert len(set(original.values())) > 1 and original == pytest.approx(swapped)


def test_single_class_training_data_gives_neutral_scores(spark, tmp_path):
    train_date = date(2022, 12, 31)
    holdout_date = date(2023, 1, 1)
    reviews = [
        (1, "a", "b", train_date, True),
        (2, "a ", "b", holdout_date, False),
        (3, "a", "b", train_date),
    ]
    reviews.append((4, "a", "no record", train_date, False))
    folder = write_tables(tmp_path, patients=[("a",), ("b",)], paires_revues=reviews)
    scored = sorted(tuples(identities.learn_duplicate_matcher(spark, folder)))
    assert scored == [(2, 0.5, True), (3, 0.5, True)]


def count_agreement_patterns(folder):
    towns = {
        row[0]: row[4]
        for row in tuples(run_duckdb_query(folder, addresses_sql.CURRENT_ADDRESS))
    }
    blocks = defaultdict(list)
    patients = tuples(run_duckdb_query(folder, consolidation_sql.CONSOLIDATE_PATIENTS))
    for key, family, _, given, birth_date, sex, *_ in patients:
        values = (
            family,
            (given or [None])[0],
            None if sex == "unknown" else sex,
            towns[key],
        )
        if birth_date not in (None, date(1900, 1, 1)):
            blocks[birth_date].append(
                [brute_force.normalize_for_search(value) for value in values]
            )
    return Counter(
        tuple(a is not None and a == b for a, b in zip(*pair, strict=True))
        for records in blocks.values()
        for pair in combinations(records, 2)
    )


@pytest.mark.parametrize(
    "folder", ["larger_dir", "sample_dir", "awkward_dir"], indirect=True
)
def test_linkage_weights_match_brute_force_em_fit(spark, folder):
    def likelihood(pattern, rates):
        return math.prod(
            r if agrees else 1 - r for agrees, r in zip(pattern, rates, strict=True)
        )

    def estimate_rates(weights):
        total = sum(weights.values())
        return [sum(w for p, w in weights.items() if p[i]) / total for i in range(4)]

    patterns = count_agreement_patterns(folder)
    prior, m, u = 0.01, [0.9] * 4, [0.1] * 4
    for _ in range(50):
        joint_probs = {
            p: (prior * likelihood(p, m), (1 - prior) * likelihood(p, u))
            for p in patterns
        }
        matches = {
            p: n * joint_probs[p][0] / sum(joint_probs[p]) for p, n in patterns.items()
        }
        non_matches = {
            p: n * joint_probs[p][1] / sum(joint_probs[p]) for p, n in patterns.items()
        }
        prior, m, u = (
            sum(matches.values()) / patterns.total(),
            estimate_rates(matches),
            estimate_rates(non_matches),
        )

    rows = sorted(tuples(identities.learn_linkage_weights(spark, folder)))
    assert [row[0] for row in rows] == ["family", "given", "sex", "town"]
    for i, (_, *metrics) in enumerate(rows):
        agreement_count = sum(n for pattern, n in patterns.items() if pattern[i])
        assert metrics == pytest.approx(
            [patterns.total(), agreement_count, m[i], u[i], prior], abs=2e-9
        )


def test_given_names_predict_recorded_sex(spark, larger_dir, tmp_path):
    rows = tuples(audits.learn_sex_code_check(spark, larger_dir, str(tmp_path)))
    correct = [
        score > 0.5 if sex == "female" else score < 0.5 for _, sex, score, _ in rows
    ]
    assert sum(correct) >= 0.93 * len(rows)
    review_df = spark.read.csv(str(tmp_path / "sex_code_review"), header=True)
    flagged_keys = sorted(key for key, *_, is_flagged in rows if is_flagged)
    assert sorted(row.ipp for row in review_df.collect()) == flagged_keys
    assert 0.003 < len(flagged_keys) / len(rows) < 0.03


def test_sex_label_does_not_leak_into_own_score(spark, tmp_path):
    def score_patients(own_sex):
        patients = [(f"f{n}", None, None, '["Ana"]', None, "F") for n in range(30)]
        patients += [
            ("own", None, None, '["ANA","Zana","Aná"]', None, own_sex),
            ("unseen", None, None, '["?"]', None, "M"),
            ("no name", None, None, '[null," "]', None, "M"),
            ("no sex", None, None, '["Ana"]'),
        ]
        folder = write_tables(tmp_path / own_sex, patients=patients)
        return {
            key: rest
            for key, _, *rest in tuples(audits.learn_sex_code_check(spark, folder))
        }

    as_male = score_patients("M")
    as_female = score_patients("F")
    assert as_male["own"] == [as_female["own"][0], True] and not as_female["own"][1]
    assert as_male["unseen"] == [0.5, False] and len(as_male) == 32


def test_injected_anomalies_rank_near_top(spark, sample_dir, tmp_path):
    tables = {
        name: tuples(run_duckdb_query(sample_dir, f"FROM {name}"))
        for name in EXTRACT_COLUMNS
    }
    # Three synthetic records, one per anomaly type.
    tables["patients"] += [
        ("test_patient", "TEST 0001"),
        ("wrong_merge", "Brunol", None, '["Ana"]', "1980-01-01", "F"),
        ("shared_key", "Brunol", None, '["Ana"]', "1980-01-01", "F"),
        *((f"m{n}", "Tørvik", None, '["Tom"]', f"195{n}-01-01", "M") for n in range(3)),
    ]
    anomaly_keys = ["test_patient", "wrong_merge", "shared_key"]
    tables["identifiants_ipp"] += [(key, "ACTIF") for key in anomaly_keys]
    tables["identifiants_ipp"] += [
        (f"m{n}", "DEPRECIE", "wrong_merge") for n in range(3)
    ]
    tables["adresses"] += [
        ("shared_key", f"{n} rue", None, f"Town {n}") for n in range(60)
    ]
    folder = write_tables(tmp_path, **tables)

    rows = tuples(audits.learn_unusual_records(spark, folder))
    assert (
        len(rows)
        == run_duckdb_query(folder, consolidation_sql.CONSOLIDATE_PATIENTS).num_rows
    )
    for key, rank, score, anomaly_type, evidence in rows:
        assert rank == 1 + sum(other[2] > score for other in rows)
        assert (anomaly_type is None) == (not evidence)
        if key in anomaly_keys:
            assert anomaly_type == key and rank <= 0.02 * len(rows)


@pytest.mark.parametrize(
    "job",
    [
        identities.learn_duplicate_matcher,
        identities.score_unreviewed_duplicates,
        identities.learn_linkage_weights,
        audits.learn_sex_code_check,
        audits.learn_unusual_records,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert tuples(job(spark, empty_dir)) == []
