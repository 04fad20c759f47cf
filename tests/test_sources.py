"""Tests for readers, writers and shared storage."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    get_physical_plan,
)
from wardloom.plans import deliveries
from wardloom.sources import csv_files, sinks, storage, tables
from wardloom.sources.layouts import SCHEMAS


def test_raw_csv_reads_strings_and_drops_unnamed_columns(spark, tmp_path):
    path = tmp_path / "raw.csv"
    path.write_text('_code,,note,\n007,x," a ""b"", c\\",\n1,,""\n2\n3,,z,,surplus\n')
    df = csv_files.read_raw_csv(spark, str(path))
    assert df.dtypes == [("_code", "string"), ("note", "string")]
    assert_same_rows(df, [("007", ' a "b", c\\'), ("1", None), ("2", None), ("3", "z")])


def test_extract_files_must_have_matching_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b,\n1,2,\n")
    (tmp_path / "2.csv").write_text("a,b,\n3,4,\n")
    assert_same_rows(
        csv_files.read_raw_csv(spark, str(tmp_path)), [("1", "2"), ("3", "4")]
    )
    (tmp_path / "3.csv").write_text("b,a,\n6,5,\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.read_raw_csv(spark, str(tmp_path)).collect()


def test_header_is_detected_when_file_spans_multiple_partitions(spark, tmp_path):
    keys = [(f"{i:04}",) for i in range(500)]
    (tmp_path / "patients_7.csv").write_text(
        "x,ipp\n" + "".join(f",{key}\n" for (key,) in keys)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "256")
    lines_df = csv_files.read_delivery_lines(session, str(tmp_path))
    assert lines_df.rdd.getNumPartitions() > 10
    assert_same_rows(
        deliveries.extracts(deliveries.records(lines_df))["patients"].select("ipp"),
        keys,
    )


def test_read_table_falls_back_to_csv_when_parquet_is_missing(spark, tmp_path):
    (tmp_path / "opposition_recherche.csv").write_text(
        "opposition,note,ipp,\noui,x,007,\n"
    )
    consent_df = tables.read_table(spark, str(tmp_path), "opposition_recherche")
    assert consent_df.columns == ["ipp", "opposition", "date_recueil"]
    assert_same_rows(consent_df, [("007", "oui", None)])


@pytest.mark.parametrize(("rows_per_group", "shuffled"), [(400, True), (1, False)])
def test_only_unsplittable_files_are_repartitioned(
    spark, tmp_path, monkeypatch, rows_per_group, shuffled
):
    monkeypatch.setattr(tables, "_BYTES_PER_TASK", 1)
    monkeypatch.setattr(tables, "_MIN_SPREAD", 1)
    name = "opposition_recherche"
    rows = [(str(i), "O", None) for i in range(400)]
    pq.write_table(
        create_arrow_table(SCHEMAS[name], rows),
        tmp_path / f"{name}.parquet",
        rows_per_group,
    )
    df = tables.read_table(spark, str(tmp_path), name)
    assert ("Exchange" in get_physical_plan(df)) == shuffled
    assert_same_rows(df, rows)


def test_csv_round_trip_preserves_keys(spark, tmp_path):
    rows = [
        (key, "why")
        for key in ["007", "007\t", " 7", 'a,"b"', "#7", "a\nb", "\\", None]
    ]
    stored_df = sinks.write_csv(
        create_df(spark, "ipp string, motif string", rows), str(tmp_path / "csv")
    )
    assert_same_rows(stored_df, rows)


def test_checkpoints_are_written_to_configured_directory(spark):
    checkpointed_df, counts = storage.checkpoint_with_counts(
        spark.range(5), even=F.col("id") % 2 == 0
    )
    assert counts == {"rows": 5, "even": 3}
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in checkpointed_df.inputFiles()
    )


def test_cluster_does_not_fall_back_to_local_directory():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_root(SimpleNamespace(conf={}, sparkContext=sc))


def test_move_does_not_overwrite_destination(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(name)
    with pytest.raises(OSError, match="cannot move"):
        storage.move(spark, str(tmp_path / "a"), str(tmp_path / "b"))
    assert (tmp_path / "b").read_text() == "b"
