"""Test spaced seed matching against a brute-force check of all alignments on synthetic text."""

import random
import re
from collections import defaultdict

import pytest

from tests.helpers import assert_same_rows, create_df, tuples
from tests.llm.samples import (
    documents,
    mutate_text,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from wardloom.llm import jobs
from wardloom.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    drop_contaminated,
)


def benchmark(spark, items):
    return with_clashing_columns(create_df(spark, "item_id bigint, text string", items))


def brute_force_overlaps(rows, items):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    inverted_index = defaultdict(list)
    for item_id, text in set(items):
        for pos, token in enumerate(words := tokenize(text)):
            if len(words) >= 7:
                inverted_index[token].append((item_id, min(len(words), 11), pos))
    for doc_id, text in set(rows):
        alignments = defaultdict(list)
        for pos, token in enumerate(tokenize(text)):
            for item_id, min_matches, item_pos in inverted_index[token]:
                alignments[item_id, min_matches, pos - item_pos].append(pos)
        for (item_id, min_matches, offset), matches in alignments.items():
            windows = zip(matches, matches[min_matches - 1 :], strict=False)
            if hits := [(first, last) for first, last in windows if last - first < 13]:
                span = range(hits[0][0], hits[-1][1] + 1)
                yield doc_id, item_id, span[0], span[0] - offset, len(span), len(
                    {*span} - {*matches}
                )


def test_overlaps_match_brute_force(shuffling):
    rng = random.Random(1)
    items = [
        (i, generate_text(rng, n_words))
        for i, n_words in enumerate([6, 7, 10, 11, 13, 20, 40, 60])
    ]
    items += [
        items[-1],
        (None, generate_text(rng, 30)),
        (20, edge_case_rows()[4][1]),
        (21, "la " * 15),
    ]
    rows = []
    for doc_id in range(300):
        words = rng.choice(items)[1].split()
        passage = " ".join(words[rng.choice([0, 0, 2]) : rng.choice([None, None, -2])])
        passage = mutate_text(rng, passage, rng.randint(0, len(passage.split()) // 4))
        padding = [generate_text(rng, 20) * rng.randint(0, 1) for _ in range(2)]
        rows.append(
            (
                doc_id,
                f"{padding[0]} {rng.choice([passage, passage.title()])} {padding[1]}",
            )
        )
    rows += [(400, f"{generate_text(rng, 160_000)} «{items[5][1]}»"), *edge_case_rows()]
    items += [(30, None), (31, "")]

    overlaps_df = find_benchmark_overlaps(
        documents(shuffling, rows), benchmark(shuffling, items)
    )
    expected = list(brute_force_overlaps(rows, items))
    assert {row[5] for row in expected} >= {0, 1, 2, 3} and 400 in {
        row[0] for row in expected
    }
    assert_same_rows(overlaps_df.drop("text_hash"), expected)


def test_drops_passage_with_every_seventh_word_replaced(spark):
    words = [f"w{i}" for i in range(40)]
    light_edit, heavy_edit = (
        [w if i % n else "x" for i, w in enumerate(words)] for n in (7, 4)
    )
    rows = [
        (1, " ".join(light_edit)),
        (2, " ".join(heavy_edit)),
        (None, " ".join(words)),
        (None, "w1"),
    ]
    rows += [(3, " ".join(words[:10])), (4, " ".join(words[10:20]))]
    docs_df = documents(spark, rows, 1)
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, " ".join(words))]))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), [rows[1], *rows[3:]])


@pytest.mark.parametrize(
    ("rows", "items"), [([], edge_case_rows()), (edge_case_rows(), [])]
)
def test_empty_input_has_no_overlaps(spark, rows, items):
    assert (
        tuples(find_benchmark_overlaps(documents(spark, rows), benchmark(spark, items)))
        == []
    )


@pytest.mark.parametrize("masks", [("#######",), ("-###",), ("#x#",), ("",)])
def test_rejects_masks_that_could_miss_overlaps(masks):
    with pytest.raises(ValueError):
        SpacedSeeds(masks)


def test_job_matches_brute_force(spark, sample_dir):
    expected = list(
        brute_force_overlaps(
            read_sample_rows(sample_dir), read_sample_rows(sample_dir, "benchmark")
        )
    )
    assert expected
    assert_same_rows(jobs.decontamination(spark, sample_dir), expected)
