"""Test that a key with a third of the rows is spread across tasks without changing results."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    JOBS,
    SQL_BY_JOB,
    assert_same_rows,
    create_df,
    run_duckdb_query,
    write_tables,
)
from wardloom.operators import skew


@pytest.fixture(scope="module")
def sides(shuffling):
    keys = (
        ["hot"] * 10_000 + [None] * 10_000 + [str(number) for number in range(10_000)]
    )
    lookup_rows = [
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        *((str(n), n) for n in range(0, 12_000, 2)),
    ]
    skewed_df = create_df(shuffling, "key string", zip(keys)).repartition(32)
    return skewed_df, create_df(shuffling, "key string, found bigint", lookup_rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(sides, how):
    skewed_df, lookup_df = sides
    assert_same_rows(
        skew.salted_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salted_join_spreads_identical_heavy_key_rows_across_partitions(
    shuffling, sides
):
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    shuffling.conf.set(coalesce_conf_key, "false")
    joined_df = skew.salted_join(*sides, ["key"], "left").withColumn(
        "task", F.spark_partition_id()
    )
    max_row_count = (
        joined_df.groupBy("key", "found", "task").count().agg(F.max("count")).first()[0]
    )
    shuffling.conf.unset(coalesce_conf_key)
    assert max_row_count < 3500


def test_estimates_heavy_key_sizes_unless_input_is_small(spark, sides):
    sizes = skew.find_heavy_keys(sides[0], ["key"]).values()
    assert list(sizes) == pytest.approx([10_000, 10_000], rel=0.3)
    assert not skew.find_heavy_keys(
        create_df(spark, "key string", [("hot",)] * 10_000), ["key"]
    )


def test_large_lookup_is_pruned_only_for_small_input(spark):
    small_df = spark.range(3)
    large_df = spark.range(2_000_000)
    lookup_df = spark.range(3_000_000)
    assert skew.prune_lookup(lookup_df, small_df, ["id"]).count() == 3
    assert skew.prune_lookup(lookup_df, large_df, ["id"]) is lookup_df


def test_salted_join_rejects_full_outer_join(sides):
    with pytest.raises(ValueError, match="full"):
        skew.salted_join(*sides, ["key"], "full")


def test_table_is_broadcastable_only_within_size_threshold(sides, monkeypatch):
    _, lookup_df = sides
    assert skew.is_broadcastable(lookup_df) and skew.is_broadcastable(
        lookup_df.limit(0)
    )
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1000)
    assert not skew.is_broadcastable(lookup_df)


def test_joins_street_lookup_too_large_to_broadcast(shuffling, skewed_dir, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    name = "repair_post_codes"
    assert_same_rows(
        JOBS[name](shuffling, skewed_dir),
        run_duckdb_query(skewed_dir, SQL_BY_JOB[name]),
    )


def test_clusters_duplicate_identities_without_generating_all_pairs(spark, tmp_path):
    keys = [f"{number:05}" for number in range(30_000)]
    names = {**dict.fromkeys([" ", *keys], "Brunol"), "near": "Brumol"}
    folder = write_tables(
        tmp_path,
        patients=[
            (key, name, None, '["Ana"]', "1980-01-01") for key, name in names.items()
        ],
        identifiants_ipp=[(key, "ACTIF") for key in names],
    )
    expected = [(key, keys[0], 30_001, 30_001) for key in [*keys, "near"]]
    assert_same_rows(JOBS["person_clusters"](spark, folder), expected)
