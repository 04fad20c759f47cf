"""Test the Jaccard join against a brute-force all-pairs comparison on synthetic text."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from tests.helpers import assert_same_rows, create_df, tuples
from tests.llm.samples import (
    documents,
    last_if_null,
    mutate_text,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from wardloom.llm import jobs
from wardloom.llm.components import components
from wardloom.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)

OUTPUT_COLUMNS = ("doc_id", "n_shingles", "component_id", "group_size")


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def connected_components(nodes, edges):
    node_components = {node: {node} for node in nodes}
    for src, dst in edges:
        if node_components[src] is not node_components[dst]:
            node_components[src] |= node_components[dst]
            node_components |= dict.fromkeys(node_components[dst], node_components[src])
    return node_components


def brute_force_groups(rows, n, percent):
    shingle_sets = [shingles(text, n) for _, text in rows]
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= percent * (len(a) + len(b) - overlap)
    ]
    for i, group in connected_components(range(len(rows)), edges).items():
        component_id = min((rows[member][0] for member in group), key=last_if_null)
        yield rows[i][0], len(shingle_sets[i]), component_id, len(group)


def generate_near_duplicates(seed):
    rng = random.Random(seed)
    base_texts = [generate_text(rng, n_words) for n_words in (12, 60, 90, 200)]
    boilerplate = generate_text(rng, 8)
    texts = [
        mutate_text(rng, rng.choice(base_texts), rng.randint(0, 5)) for _ in range(160)
    ]
    texts += [
        f"{boilerplate} {mutate_text(rng, rng.choice(base_texts), rng.randint(0, 2))}"
        for _ in range(50)
    ]
    texts += [
        " ".join(base_texts[3].split()[: rng.randint(100, 200)]) for _ in range(20)
    ]
    revision = generate_text(rng, 150)
    for _ in range(40):
        texts.append(revision := mutate_text(rng, revision, rng.randint(1, 3)))
    texts += [
        "One",
        "one",
        "one two",
        "ONE\ttwo ",
        "two one",
        "É",
        "é",
        "a a a a a a a",
        "a a a",
    ]
    return [
        *zip(rng.sample(range(1000), len(texts)), texts, strict=True),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80), (1, 50), (2, 100)])
def test_groups_match_brute_force(shuffling, n, percent):
    rows = generate_near_duplicates(n)
    groups_df = find_similar_groups(documents(shuffling, rows), n, percent / 100)
    assert_same_rows(
        groups_df.select(*OUTPUT_COLUMNS), list(brute_force_groups(rows, n, percent))
    )


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (1, 50)])
def test_pairs_and_link_counts_match_brute_force(shuffling, n, percent):
    def is_similar(a, b):
        return bool(a & b) and 100 * len(a & b) >= percent * len(a | b)

    rows = sorted(generate_near_duplicates(n), key=lambda row: last_if_null(row[0]))
    shingle_sets = [(doc_id, frozenset(shingles(text, n))) for doc_id, text in rows]
    ids_by_shingles = defaultdict(list)
    for doc_id, shingle_set in shingle_sets:
        ids_by_shingles[shingle_set].append(doc_id)
    expected_pairs = [
        (
            ids_by_shingles[a][0],
            ids_by_shingles[b][0],
            len(a & b),
            len(a & b) / len(a | b),
        )
        for a, b in combinations(ids_by_shingles, 2)
        if is_similar(a, b)
    ]
    expected_members = [
        (
            (
                doc_id,
                ids_by_shingles[a][0],
                len(ids_by_shingles[a]),
                sum(is_similar(a, b) for _, b in shingle_sets) - 1,
            )
            if a
            else (doc_id, doc_id, 1, 0)
        )
        for doc_id, a in shingle_sets
    ]

    pairs_df, members_df = find_similar_pairs(
        documents(shuffling, rows), n, percent / 100
    )
    assert_same_rows(pairs_df, expected_pairs)
    assert_same_rows(members_df.drop("text_hash"), expected_members)


def test_groups_match_brute_force_with_relays(spark, relayed):
    rows = generate_near_duplicates(0)
    groups_df = find_similar_groups(documents(spark, rows, 8))
    assert_same_rows(
        groups_df.select(*OUTPUT_COLUMNS), list(brute_force_groups(rows, 5, 80))
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 2))

    rows = [
        (1, make_text("a", 90)),
        (2, make_text("a", 100)),
        (3, make_text("b", 89)),
        (4, make_text("b", 99)),
    ]
    groups_df = find_similar_groups(documents(spark, rows), 3, 0.9)
    assert_same_rows(
        groups_df.select("doc_id", "component_id"), [(1, 1), (2, 1), (3, 3), (4, 4)]
    )


def test_keeps_one_row_per_group_regardless_of_text_length(spark):
    rng = random.Random(4)
    long_text = generate_text(rng, 160_000)
    rows = [
        (3, long_text),
        (2, mutate_text(rng, long_text, 500)),
        (4, long_text[:600_000]),
        *edge_case_rows(),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected_ids = [2, 4, -7, 9001, 9002, 9003, 9004, 9005, 9006, 9006, None, None]
    assert_same_rows(
        deduped_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )


def test_empty_input_has_no_groups(spark):
    assert tuples(drop_near_duplicates(documents(spark, []))) == []
    assert list(map(tuples, find_similar_pairs(documents(spark, [])))) == [[], []]


def test_job_matches_brute_force(spark, sample_dir):
    expected = brute_force_groups(read_sample_rows(sample_dir), 3, 90)
    assert_same_rows(jobs.jaccard_join(spark, sample_dir), list(expected))


def test_connected_components_merge_across_tasks(spark):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(150)] + [
        (200, leaf) for leaf in range(201, 300)
    ]
    edges += [tuple(rng.choices(range(300, 450), k=2)) for _ in range(90)]
    roots = dict(
        tuples(
            components(create_df(spark, "a bigint, b bigint", edges), edges_per_task=60)
        )
    )
    expected = connected_components({node for edge in edges for node in edge}, edges)
    assert {
        node: {n for n in roots if roots[n] == roots[node]} for node in roots
    } == expected
