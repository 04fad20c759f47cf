"""Test that task count, not task size, grows with input. People and addresses are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import create_no_broadcast_session
from tests.helpers import assert_same_rows, tuples, write_tables
from tests.volumes import shuffled
from wardloom.operators import skew
from wardloom.plans import rejects
from wardloom.plans.population import Population
from wardloom.sources.tables import TableFolder

KEYS = [str(number) for number in range(1000, 1600)]
LINES_PER_KEY = 40


@pytest.fixture(scope="module")
def narrow(spark):
    """Return a session with far fewer shuffle partitions than its input needs."""
    session = create_no_broadcast_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory):
    """Write about 50 MB of extracts, using long random strings as address lines."""
    rng = random.Random(1)
    return write_tables(
        tmp_path_factory.mktemp("bulky"),
        patients=[(key, f"Nom{key}") for key in KEYS],
        identifiants_ipp=[
            (KEYS[0], "DEPRECIE", KEYS[1]),
            *((key, "ACTIF") for key in KEYS[1:]),
        ],
        adresses=[(key, rng.randbytes(1000).hex()) for key in KEYS * LINES_PER_KEY],
    )


def test_large_extracts_are_consolidated_in_small_partitions_with_one_shuffle(
    narrow, bulky_dir
):
    consolidated_df = Population(
        TableFolder(narrow, bulky_dir, spread=False)
    ).consolidated
    address_counts_df = consolidated_df.select(
        F.spark_partition_id().alias("task"), F.size("adresses").alias("n")
    )
    with shuffled(narrow) as shuffle_metrics:
        partition_sizes = [
            size for _, size in tuples(address_counts_df.groupBy("task").sum("n"))
        ]
    assert sum(partition_sizes) == len(KEYS) * LINES_PER_KEY
    assert max(partition_sizes) < sum(partition_sizes) / 4
    assert shuffle_metrics["rows"] < 1.5 * sum(partition_sizes)


def test_large_extract_keys_are_validated_in_small_partitions(narrow, tmp_path):
    keys = [str(number) for number in range(6000)]
    rng = random.Random(2)
    folder = write_tables(
        tmp_path,
        patients=[(key, rng.randbytes(6000).hex()) for key in keys],
        identifiants_ipp=[
            (keys[0], "DEPRECIE", keys[1]),
            *((key, "ACTIF") for key in keys[1:]),
        ],
    )
    with shuffled(narrow) as shuffle_metrics:
        rejects_df = rejects.build_rejects_table(
            Population(TableFolder(narrow, folder, spread=False))
        )
    assert 0 < shuffle_metrics["share"] < 0.75 * len(keys)
    assert_same_rows(
        rejects_df.drop("raw_values"), [("patients", keys[0], "retired_record")]
    )


def test_partition_count_is_left_to_spark_for_small_or_unknown_input_size(narrow):
    assert skew.estimate_partition_count(narrow.range(1000)) is None
    assert (
        skew.estimate_partition_count(
            narrow.createDataFrame(narrow.range(1).rdd, "id bigint")
        )
        is None
    )
    assert (
        skew.estimate_partition_count(narrow.range(skew.INPUT_BYTES_PER_TASK * 10))
        == 80
    )
