"""Tests for the jobs' shuffle and storage volumes. All patients and addresses are synthetic."""

import gzip
import random

import pytest

from tests.helpers import assert_same_rows, create_df, tuples, write_tables
from tests.volumes import shuffled
from wardloom.operators import skew
from wardloom.operators.agreement import count_agreement_patterns
from wardloom.operators.bloom import bloom_anti_join
from wardloom.operators.edit_distance import edit_distance_join
from wardloom.operators.minhash import BAND_WIDTH, band_count, find_similar_texts
from wardloom.plans import rejects
from wardloom.plans.population import Population
from wardloom.sources.layouts import EXTRACT_COLUMNS
from wardloom.streaming.store import BatchTable, KeyLookup, make_hash_layout

KEYS = [str(i) for i in range(1000, 1300)]
LINES = [f"{i} rue des Essais" for i in range(40)]
ADDRESS_COUNT = len(KEYS) * len(LINES)


@pytest.fixture(scope="module")
def movers_dir(tmp_path_factory):
    """Write extracts with many addresses per patient; the first key is merged into the second."""
    return write_tables(
        tmp_path_factory.mktemp("movers"),
        patients=[
            (key, f"Nom{key}", None, '["Anna"]', "1980-01-02", "F") for key in KEYS
        ],
        identifiants_ipp=[
            (KEYS[0], "DEPRECIE", KEYS[1]),
            *((key, "ACTIF") for key in KEYS[1:]),
        ],
        adresses=[(key, line, "10000", "Ville") for key in KEYS for line in LINES],
    )


def read_gzipped_lines(directory) -> list[str]:
    contents = (
        gzip.decompress(part_file.read_bytes()).decode()
        for part_file in directory.rglob("part-*")
    )
    return sorted(line for content in contents for line in content.splitlines())


def test_same_name_pairs_below_similarity_threshold_are_not_shuffled(shuffling):
    suffixes = random.Random(1).sample(range(10**8), 3000)
    texts_df = create_df(
        shuffling, "text string", [(f"brunol anna {suffix:08}",) for suffix in suffixes]
    )
    with shuffled(shuffling) as metrics:
        assert tuples(find_similar_texts(texts_df, "text", 0.7))
    assert 0 < metrics["rows"] < 1.5 * len(suffixes) * band_count(BAND_WIDTH, 0.7, 0.95)


def test_consolidation_shuffles_addresses_of_unmerged_keys_once(shuffling, movers_dir):
    with shuffled(shuffling) as metrics:
        assert (
            len(tuples(Population.read(shuffling, movers_dir).consolidated))
            == len(KEYS) - 1
        )
    assert ADDRESS_COUNT < metrics["rows"] < 1.5 * ADDRESS_COUNT


@pytest.mark.parametrize("folder", ["awkward_dir", "skewed_dir"], indirect=True)
def test_addresses_by_patient_match_distinct_addresses(shuffling, folder):
    population = Population.read(shuffling, folder)
    assert_same_rows(population.addresses_by_patient, population.distinct_addresses)


def test_bulk_key_lookup_does_not_shuffle_unmatched_rows(shuffling, tmp_path):
    table = BatchTable(
        shuffling, str(tmp_path), "id bigint", layout=make_hash_layout("id", 4)
    )
    table.load(lambda: shuffling.range(50_000))
    lookup = KeyLookup(shuffling.range(500), table.layout)
    with shuffled(shuffling) as metrics:
        assert_same_rows(lookup.rows_in(table), list(zip(range(500))))
    assert 0 < metrics["rows"] < 5000


def test_bloom_anti_join_does_not_shuffle_unmatched_rows(shuffling):
    unmatched_df = bloom_anti_join(
        shuffling.range(50_000), shuffling.range(500), ["id"]
    )
    with shuffled(shuffling) as metrics:
        assert_same_rows(unmatched_df, list(zip(range(500, 50_000))))
    assert 0 < metrics["rows"] < 5000


def test_agreement_patterns_are_expanded_after_shuffle(shuffling):
    df = shuffling.range(4000).selectExpr(
        "id % 100 AS block", "id AS f", "id AS g", "0 AS h"
    )
    with shuffled(shuffling) as metrics:
        assert count_agreement_patterns(df, "block", ["f", "g", "h"]) == [
            0,
            0,
            0,
            0,
            78_000,
            0,
            0,
            0,
        ]
    assert 0 < metrics["rows"] < 5000


def test_counts_agreement_patterns_in_skewed_block(shuffling):
    df = shuffling.range(80_010).selectExpr("id < 10 AS block", "id DIV 2 AS f")
    pair_count = 80_000 * 79_999 // 2 + 45
    assert count_agreement_patterns(df, "block", ["f"]) == [pair_count - 40_005, 40_005]


def create_blocks_with_one_match(spark, num_rows: int, blocks: int):
    unmatched_df = spark.range(num_rows).selectExpr(
        f"id % {blocks} AS block", "md5(string(id)) AS text"
    )
    return unmatched_df.union(
        create_df(spark, "block bigint, text string", [(0, "brunol"), (0, "brunols")])
    )


def test_edit_distance_join_does_not_shuffle_unmatched_segments(shuffling):
    texts_df = create_blocks_with_one_match(shuffling, 4000, blocks=100)
    with shuffled(shuffling) as metrics:
        assert tuples(edit_distance_join(texts_df, None, "block", "text", 2)) == [
            (0, "brunols", "brunol", 1)
        ]
    assert 0 < metrics["rows"] < 5000


def test_edit_distance_join_finds_matches_in_skewed_block(shuffling):
    texts_df = create_blocks_with_one_match(shuffling, 15_000, blocks=1)
    assert tuples(edit_distance_join(texts_df, None, "block", "text", 2)) == [
        (0, "brunols", "brunol", 1)
    ]


def test_rejects_table_task_count_scales_with_row_count(
    shuffling, movers_dir, monkeypatch
):
    def scaled_task_count(df, num_rows):
        return skew.task_count(
            df, num_rows * (10_000 if df.sparkSession is shuffling else 1)
        )

    monkeypatch.setattr(rejects, "task_count", scaled_task_count)
    with shuffled(shuffling) as metrics:
        rejects_df = rejects.build_rejects_table(Population.read(shuffling, movers_dir))
    assert metrics["tasks"] >= ADDRESS_COUNT * 10_000 / skew.ROWS_PER_TASK
    assert_same_rows(
        rejects_df.drop("raw_values"), [("patients", KEYS[0], "retired_record")]
    )
