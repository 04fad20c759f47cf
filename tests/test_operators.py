"""Test the generic operators against brute-force results on small random datasets."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import assert_same_rows, create_df, tuples
from wardloom.operators import skew
from wardloom.operators.agreement import count_agreement_patterns
from wardloom.operators.bloom import bloom_prefilter
from wardloom.operators.chains import find_chain_ends, find_cycles
from wardloom.operators.components import connected_components
from wardloom.operators.edit_distance import edit_distance_join, single_edit_join
from wardloom.operators.minhash import BAND_WIDTH, band_count, find_similar_texts
from wardloom.operators.pairs import expand_to_key_pairs
from wardloom.operators.sequences import with_neighbours
from wardloom.operators.survivors import greatest_per_key, get_latest_versions
from wardloom.operators.timelines import (
    compute_day_coverage,
    with_nearby_events,
    merge_sessions,
)


@pytest.fixture
def chance():
    return random.Random(7)


def words(rng, count, alphabet="abø😀", longest=8):
    lengths = (rng.randint(0, longest) for _ in range(count))
    return sorted({"".join(rng.choices(alphabet, k=length)) for length in lengths})


def test_greatest_per_key_keeps_entire_row(spark):
    rows = [
        ("k", "a", ["z"]),
        ("k", "b", None),
        ("k", "b", [None]),
        ("k", "b", [None, "a"]),
    ]
    rows = create_df(
        spark, "key string, x string, y array<string>", [*rows, ("k", None, ["z"]), ()]
    )
    greatest_df = greatest_per_key(rows, ["key"], ["x", "y"], rows=F.count("*"))
    assert_same_rows(greatest_df, [("k", "b", (None, "a"), 5), (None, None, None, 1)])


def test_latest_version_replaces_all_initial_rows(spark):
    rows = [
        ("a", "x"),
        ("a", "y"),
        ("b", "x"),
        ("b", "y"),
        ("b", "z", 1),
        ("b", None, 2),
    ]
    latest_df = get_latest_versions(
        create_df(spark, "k string, v string, n bigint", rows), ["k"], ["n"]
    )
    assert_same_rows(latest_df, [("a", "x", None), ("a", "y", None), ("b", None, 2)])


def generate_links_with_cycles(rng):
    """Generate a long chain, a long cycle with a long tail, a self-loop, and random links."""
    nodes = [f"n{number}" for number in rng.sample(range(1000), 600)]
    chain = nodes[:300]
    cycle = nodes[300:337]
    tail = nodes[337:450]
    rest = nodes[450:]
    links = {node: rng.choice(rest) for node in rest[:140]}
    for path in (chain, [*cycle, cycle[0]], [*tail, cycle[5]], ["self", "self"]):
        links.update(zip(path, path[1:], strict=False))
    return links


def test_find_chain_ends(spark, chance):
    links = generate_links_with_cycles(chance)
    traversals = {node: brute_force.follow_links(links, node) for node in links}
    expected = [
        (node, None, None) if cycle_start else (node, path[-1], len(path) - 1)
        for node, (path, cycle_start) in traversals.items()
    ]
    links_df = create_df(spark, "a string, b string", links.items())
    assert_same_rows(find_chain_ends(links_df, "a", "b"), expected)


def test_find_cycles(spark, chance):
    links = generate_links_with_cycles(chance)
    component_sizes = Counter()
    for node in links:
        path, cycle_start = brute_force.follow_links(links, node)
        if cycle_start:
            component_sizes[min(path[path.index(cycle_start) :])] += 1
    members = {
        min_node: brute_force.follow_links(links, min_node)[0]
        for min_node in component_sizes
    }
    expected = [
        (a, members[a], len(members[a]), component_sizes[a] - len(members[a]))
        for a in component_sizes
    ]
    assert_same_rows(
        find_cycles(create_df(spark, "a string, b string", links.items()), "a", "b"),
        expected,
    )


def test_find_cycles_excludes_ascending_tail_from_members(spark):
    path = [f"{number:02}" for number in range(40)]
    links_df = create_df(
        spark, "a string, b string", zip(path, [*path[1:], "39"], strict=True)
    )
    assert_same_rows(find_cycles(links_df, "a", "b"), [("39", ["39"], 1, 39)])


def test_connected_components(shuffling, chance):
    edges = [
        *generate_links_with_cycles(chance).items(),
        *(("hub", f"leaf{n}") for n in range(3000)),
    ]
    edges += [(None, "hub"), ("alone", "alone"), ("leaf1", "hub")]
    actual = defaultdict(set)
    labels_df = connected_components(
        create_df(shuffling, "x string, y string", edges), "x", "y"
    )
    for node, component in tuples(labels_df):
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == brute_force.components(edges)


@pytest.mark.parametrize(
    ("limit", "crowded_above"), [(1, 1000), (2, 1000), (2, 3), (3, 10)]
)
def test_edit_distance_self_join(spark, chance, limit, crowded_above):
    rows = [(block, text) for block in "xy" for text in words(chance, 150)]
    expected = [
        (block, *sorted([text, other]), distance)
        for (block, text), (other_block, other) in combinations(rows, 2)
        if block == other_block
        and (distance := brute_force.edit_distance(text, other)) <= limit
    ]
    texts_df = create_df(spark, "block string, text string", rows)
    actual = tuples(
        edit_distance_join(texts_df, None, "block", "text", limit, crowded_above)
    )
    assert_same_rows(
        [(block, *sorted(pair), n) for block, *pair, n in actual], expected
    )


@pytest.mark.parametrize("crowded_above", [1000, 2])
def test_edit_distance_join_between_two_tables(spark, chance, crowded_above):
    left = words(chance, 150)
    right = words(chance, 150)
    expected = [
        ("x", text, other, distance)
        for text, other in product(left, right)
        if 0 < (distance := brute_force.edit_distance(text, other)) <= 2
    ]
    dfs = (
        create_df(spark, "block string, text string", product("x", s))
        for s in (left, right)
    )
    assert_same_rows(
        edit_distance_join(*dfs, "block", "text", 2, crowded_above), expected
    )


def test_long_texts_with_common_prefix_are_compared_in_full(spark):
    # Enumerating all deletion variants of these texts would produce a billion signatures.
    suffixes = ["anna", "anne", "toma", "yves", "zizi"]
    rows = [("x", "see file " * 2500 + suffix) for suffix in suffixes]
    texts_df = create_df(spark, "block string, text string", rows)
    actual = tuples(
        edit_distance_join(texts_df, None, "block", "text", 2, crowded_above=2)
    )
    assert [(text[-4:], other[-4:], n) for _, text, other, n in actual] == [
        ("anne", "anna", 1)
    ]


def test_single_edit_join(spark, chance):
    def is_single_edit(text, other):
        transpositions = (
            text[:i] + text[i + 1] + text[i] + text[i + 2 :]
            for i in range(len(text) - 1)
        )
        return text != other and (
            brute_force.edit_distance(text, other) == 1 or other in transpositions
        )

    input_keys = words(chance, 100, longest=5)
    known_keys = words(chance, 200, longest=5)
    dfs = (
        create_df(spark, "key string", zip(keys)) for keys in (input_keys, known_keys)
    )
    expected = [
        pair for pair in product(input_keys, known_keys) if is_single_edit(*pair)
    ]
    assert_same_rows(single_edit_join(*dfs, "key"), expected)


@pytest.mark.parametrize("width", [4, BAND_WIDTH])
def test_find_similar_texts_has_exact_scores_and_high_recall(spark, chance, width):
    stems = words(chance, 150, "abcdefgh ø😀", 40)
    texts = {
        *stems,
        "abab",
        "ababab",
        *(stem + "xyz"[:n] for stem in stems for n in (1, 3)),
    }
    expected = brute_force.find_similar_pairs({text: text for text in texts}, 0.7)
    texts_df = create_df(spark, "text string", zip(texts))
    rows = tuples(find_similar_texts(texts_df, "text", 0.7, width))
    actual = {(text, other): similarity for text, other, similarity in rows}
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert len(rows) == len(actual) >= 0.95 * len(expected) > 100
    assert actual["abab", "ababab"] == 1


def test_adding_many_same_name_records_does_not_change_existing_pairs(
    shuffling, chance
):
    def find_pairs(texts):
        pairs_df = find_similar_texts(
            create_df(shuffling, "text string", zip(texts)), "text", 0.7, recall=0.5
        )
        return set(
            tuples(
                pairs_df.filter(
                    F.col("text").isin(base_texts) & F.col("other").isin(base_texts)
                )
            )
        )

    same_name_texts = [
        f"brunol anastasia {day:08}" for day in chance.sample(range(10**8), 3000)
    ]
    base_texts = [
        f"brunol anastasia 1980{number:04}" for number in chance.sample(range(1300), 60)
    ]
    baseline = find_pairs(base_texts)
    assert (
        0
        < len(baseline)
        < len(brute_force.find_similar_pairs({text: text for text in base_texts}, 0.7))
    )
    assert find_pairs({*base_texts, *same_name_texts}) == baseline


@pytest.mark.parametrize("width", [1, BAND_WIDTH, 12])
def test_band_count_meets_target_recall_at_any_width(width):
    assert 1 - (1 - 0.7**width) ** band_count(width, 0.7, 0.95) >= 0.95


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(shuffling):
    df = shuffling.range(200_000)
    keys_df = shuffling.range(0, 200_000, 10)
    filtered_df = bloom_prefilter(df, keys_df, ["id"])
    assert (
        filtered_df.filter("id % 10 = 0").count() == 20_000
        and filtered_df.count() < 20_100
    )


def test_expand_to_key_pairs(spark):
    df = create_df(spark, "id string, v string", zip("54321", "xxxyz", strict=True))
    matches_df = create_df(
        spark, "v string, other string, n bigint", [("x", "x", 0), ("x", "y", 1)]
    )
    expected = [
        *((a, b, 0) for a, b in combinations("345", 2)),
        *(("2", b, 1) for b in "345"),
    ]
    assert_same_rows(expand_to_key_pairs(matches_df, df, "id", "v"), expected)


def test_with_neighbours_links_heavy_key_across_buckets(shuffling, chance):
    times_by_key = {
        "heavy": sorted(chance.sample(range(50_000), 5000)),
        "light": [3, 900],
        "one": [5],
    }
    expected = [
        (
            key,
            ts,
            i + 1,
            (times[i - 1],) if i else None,
            tuple(times[i + 1 : i + 2]) or None,
        )
        for key, times in times_by_key.items()
        for i, ts in enumerate(times)
    ]
    df = create_df(shuffling, "key string, at bigint", [row[:2] for row in expected])
    heavy_keys = skew.find_heavy_keys(df, ["key"])
    assert len(heavy_keys) == 1
    bucket = F.floor(F.col("at") / 40)
    assert_same_rows(
        with_neighbours(df, "key", ["at"], ["at"], bucket, heavy_keys), expected
    )


def test_day_coverage(spark, chance):
    keys = (chance.choice("abcdef") for _ in range(40))
    spans = [(key, chance.randrange(60), chance.randrange(9)) for key in keys]
    spans += [("touching", 0, 4), ("touching", 5, 0)]

    def to_date(offset):
        return date(2020, 2, 1) + timedelta(offset)

    expected = []
    for key, count in Counter(key for key, _, _ in spans).items():
        days = Counter(
            d
            for k, start, duration in spans
            if k == key
            for d in range(start, start + duration + 1)
        )
        gaps = max(days) - min(days) + 1 - len(days)
        overlaps = sum(n > 1 for n in days.values())
        expected.append(
            (key, count, to_date(min(days)), to_date(max(days)), gaps, overlaps)
        )
    periods = [
        (key, to_date(start), to_date(start + duration))
        for key, start, duration in spans
    ]
    periods_df = create_df(spark, "k string, a date, b date", periods)
    assert_same_rows(compute_day_coverage(periods_df, "k", "a", "b"), expected)


def timestamp_at_minute(minute):
    return datetime(2024, 3, 31) + timedelta(minutes=minute)


def test_late_event_merges_two_sessions(spark):
    def run_merge(*sessions):
        bounds = "start timestamp_ntz, end timestamp_ntz"
        schema = f"k string, {bounds}, events bigint, last_event bigint"
        return tuples(
            merge_sessions(
                create_df(spark, schema, sessions), "k", timedelta(minutes=10)
            )
        )

    def make_event(minute, event_id):
        return (
            "k",
            timestamp_at_minute(minute),
            timestamp_at_minute(minute),
            1,
            event_id,
        )

    initial_sessions = run_merge(
        make_event(115, 9),
        make_event(135, 1),
        make_event(135, 2),
        make_event(145.01, 3),
    )
    assert len(initial_sessions) == 3
    expected = [
        ("k", timestamp_at_minute(115), timestamp_at_minute(135), 4, 2),
        make_event(145.01, 3),
    ]
    assert_same_rows(run_merge(*initial_sessions, make_event(125, 7)), expected)


def test_with_nearby_events(spark, chance):
    def generate_events(count):
        return [
            (n, chance.choice("abc"), timestamp_at_minute(15 * chance.randrange(80)))
            for n in range(count)
        ]

    anchors = generate_events(100)
    events = generate_events(60)
    radius = timedelta(hours=1)
    expected = []
    for anchor_id, key, anchor_time in anchors:
        nearby = sorted(
            (t, n) for n, k, t in events if k == key and abs(t - anchor_time) <= radius
        )
        expected.append(
            (anchor_id, key, anchor_time, len(nearby), nearby[0][1] if nearby else None)
        )
    dfs = (
        create_df(spark, "n bigint, k string, t timestamp_ntz", s)
        for s in (anchors, events)
    )
    assert_same_rows(with_nearby_events(*dfs, "k", "t", "n", radius), expected)


def test_count_agreement_patterns(spark, chance):
    rows = [
        (chance.choice("xy"), *chance.choices(["a", "b", None], k=3)) for _ in range(80)
    ]
    expected = Counter(
        sum(
            (a is not None and a == b) << bit
            for bit, (a, b) in enumerate(zip(p, q, strict=True))
        )
        for (block, *p), (other_block, *q) in combinations(rows, 2)
        if block == other_block
    )
    df = create_df(spark, "block string, f string, g string, h string", rows)
    assert count_agreement_patterns(df, "block", ["f", "g", "h"]) == [
        expected[n] for n in range(8)
    ]
