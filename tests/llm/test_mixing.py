"""Test raking (iterative proportional fitting) and sampling on synthetic documents."""

import random
from bisect import bisect
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df, get_physical_plan, tuples
from tests.llm.samples import documents, edge_case_rows, generate_text, read_sample_rows
from wardloom.llm import jobs, mixing
from wardloom.llm.mixing import Margin, plan_mixture, rake_to_margins, sample_mixture


def shares(rows, margin_col, weight_col):
    totals = Counter()
    for row in rows:
        totals[row[margin_col]] += row.n_tokens * (row[weight_col] if weight_col else 1)
    return {level: tokens / totals.total() for level, tokens in totals.items()}


def test_raking_matches_dense_reference_fit(spark):
    table = np.random.default_rng(1).integers(1, 1000, (4, 3, 2)) ** 2
    targets = [[0.4, 0.3, 0.2, 0.1], [0.2, 0.2, 0.6], [0.5, 0.5]]
    fitted = table.astype(float)
    for axis in [0, 1, 2] * 200:
        sums = np.minimum(fitted, table).sum(tuple({0, 1, 2} - {axis}), keepdims=True)
        fitted *= 0.05 * table.sum() * np.reshape(targets[axis], sums.shape) / sums

    cells = [
        (list(map(str, cell)), int(tokens)) for cell, tokens in np.ndenumerate(table)
    ]
    margins = [
        Margin("", F.lit(0), {str(i): x for i, x in enumerate(target)})
        for target in targets
    ]
    raked = tuples(
        rake_to_margins(
            create_df(spark, "cell array<string>, tokens bigint", cells), margins, 0.05
        )
    )
    expected = {
        tuple(map(str, cell)): min(x, 1) for cell, x in np.ndenumerate(fitted / table)
    }
    assert dict(raked) == pytest.approx(expected, abs=2e-4)


def test_sample_matches_target_shares_for_correlated_margins(shuffling, monkeypatch):
    monkeypatch.setattr(mixing, "_CELLS_PER_TASK", 0)
    rng, rows = random.Random(2), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None, "spam"], [6, 2, 1, 1])[0]
        lang = rng.choices(["en", "fr"], [9, 1] if source == "web" else [1, 1])[0]
        rows.append((doc_id, "word " * rng.randint(1, 20), lang, source))
    targets = {
        "source": {"web": 0.4, "books": 0.4, None: 0.2},
        "lang": {"en": 0.6, "fr": 0.4},
    }
    margins = [Margin(name, F.col(name), target) for name, target in targets.items()]
    plan = plan_mixture(documents(shuffling, rows), margins, budget=0.3).collect()

    targets["source"]["spam"] = 0
    for name, target in targets.items():
        assert shares(plan, name, "probability") == pytest.approx(target, abs=1e-3)
        assert shares(plan, name, "sampled") == pytest.approx(target, abs=0.02)
    assert shares(plan, "sampled", None)[True] == pytest.approx(0.3, abs=0.01)


def test_fully_samples_level_too_small_for_target_share(spark):
    cells_df = create_df(
        spark, "cell array<string>, tokens bigint", [(["a"], 100), (["b"], 900)]
    )
    raked = dict(
        tuples(
            rake_to_margins(cells_df, [Margin("source", F.lit(0), exponent=0)], 0.55)
        )
    )
    assert raked == pytest.approx({("a",): 1, ("b",): 0.5}, abs=1e-3)


def test_sampling_edge_case_rows_is_independent_of_partitioning(spark):
    rng = random.Random(3)
    rows = [
        (i, generate_text(rng, 50), "en", rng.choice("ab")) for i in range(60)
    ] + edge_case_rows()
    rows.append((99, "word " * 300_000, "fr", "c"))
    plan_df = plan_mixture(documents(spark, rows, 1))
    expected_counts = [(row[0], len((row[1] or "").encode().split())) for row in rows]
    assert_same_rows(plan_df.select("doc_id", "n_tokens"), expected_counts)
    assert plan_df.filter("probability between 0 and 1").count() == len(rows)

    docs_df = documents(spark, rows[::-1], 5)
    sample_df = sample_mixture(docs_df)
    assert sample_df.columns == docs_df.columns
    assert_same_rows(
        sample_df.select("doc_id"), plan_df.filter("sampled").select("doc_id")
    )


def test_empty_input_produces_empty_sample(spark):
    assert tuples(sample_mixture(documents(spark, []))) == []


def test_job_applies_temperature_sampling_to_all_three_margins(spark, larger_dir):
    result = jobs.source_mixing(spark, larger_dir)
    plan = result.collect()
    assert len(plan) == len(
        read_sample_rows(larger_dir)
    ) and "Python" not in get_physical_plan(result)
    for name, exponent in {"source": 0.5, "lang": 0.7, "topic": 0.7}.items():
        input_shares = shares(plan, name, None)

        def get_capped_shares(scale):
            return {
                level: min(x, scale * x**exponent) for level, x in input_shares.items()
            }

        scales = np.linspace(0, 1, 100_000)
        scale = scales[
            bisect(
                scales, 0.5, key=lambda scale: sum(get_capped_shares(scale).values())
            )
        ]
        expected = {
            level: share / 0.5 for level, share in get_capped_shares(scale).items()
        }
        assert shares(plan, name, "probability") == pytest.approx(expected, abs=1e-3)
