"""Test quality signals against brute-force counts and the label model against ground truth."""

import random
import re
from collections import Counter

import pytest

from tests.helpers import assert_same_rows, create_df, get_physical_plan, tuples
from tests.llm.samples import documents, edge_case_rows, generate_text, read_sample_rows
from wardloom.llm import jobs
from wardloom.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from wardloom.llm.quality import drop_low_quality, score_quality, compute_text_signals

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "a",
        "b",
        "é😀",
        "<#>",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        " ",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(100)]
    texts += [" ".join(rng.choices("ab", k=n_words)) for n_words in range(40)]
    texts += [
        f"{generate_text(rng, n_words)} a b c d e a b c d e" for n_words in (39, 40)
    ]
    texts += ["a " * 6, "a\n" * 150_000, generate_text(rng, 100_000) + " x y z" * 3]
    rows = [*enumerate(texts), *edge_case_rows()]
    scored_df = score_quality(documents(spark, rows))
    assert_same_rows(
        scored_df.select("doc_id", *METRIC_COLUMNS),
        [brute_force_metrics(*row) for row in rows],
    )
    assert scored_df.where("kept and base_failed or kept is null").isEmpty()


def test_text_signals_use_no_python_udf_or_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        compute_text_signals(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)


def test_label_model_recovers_accuracies_without_labels(spark):
    rng, rows = random.Random(2), []
    accuracies = [(0.95, 0.9), (0.9, 0.6), (0.7, 0.95), (0.8, 0.8), (0.6, 0.6)]
    for truth in rng.choices([GOOD, BAD], [7, 3], k=30_000):
        votes = (
            truth if rng.random() < class_accuracies[truth == BAD] else -truth
            for class_accuracies in accuracies
        )
        rows.append([rng.choice([ABSTAIN, None, *[vote] * 5]) for vote in votes])
    model = LabelModel.fit(
        create_df(spark, ", ".join(f"{name} bigint" for name in "abcde"), rows)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    for estimate, truth in zip(model.accuracies.values(), accuracies, strict=True):
        assert tuple(estimate) == pytest.approx(truth, abs=0.03)


@pytest.mark.parametrize("junk_copies", [0, 1, 10, 100])
def test_filter_tolerates_single_anomaly_and_drops_junk_at_any_ratio(
    spark, junk_copies
):
    rng = random.Random(3)
    good_texts = [generate_text(rng, rng.randint(20, 400)) for _ in range(150)]
    good_texts += [
        generate_text(rng, 200).replace(".\n", "\n"),
        generate_text(rng, 100) + "\nYes." * 4,
    ]
    # Synthetic junk: symbol-heavy words, a pipe-delimited menu, and all-caps exclamations.
    corruptions = [
        lambda text: text.replace(" ", "### "),
        lambda text: text.replace(" ", " | "),
        lambda text: text.upper().replace(" ", "!!! "),
    ]
    junk_texts = [
        corrupt(generate_text(rng, 150))
        for corrupt in corruptions
        for _ in range(junk_copies)
    ]
    docs_df = documents(spark, list(enumerate(good_texts + junk_texts)))
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id"), [(doc_id,) for doc_id in range(len(good_texts))]
    )


def test_empty_input_returns_no_rows(spark):
    assert tuples(drop_low_quality(documents(spark, []))) == []


def test_job_agrees_with_held_out_labels(spark, larger_dir):
    scored_by_id = {
        row.doc_id: row for row in jobs.quality_rules(spark, larger_dir).collect()
    }
    expected = [brute_force_metrics(*row) for row in read_sample_rows(larger_dir)]
    assert_same_rows([row[:7] for row in scored_by_id.values()], expected)
    labelled_rows = [
        (scored_by_id[doc_id], is_good)
        for doc_id, is_good in read_sample_rows(larger_dir, "labels")
    ]
    agreements = [
        row.kept == is_good for row, is_good in labelled_rows if not row.base_failed
    ]
    assert sum(agreements) >= 0.99 * len(agreements)
