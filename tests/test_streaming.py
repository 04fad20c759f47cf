"""Streaming tests for crash recovery, redelivery and out-of-order data. All data is synthetic."""

import json
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.helpers import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    run_duckdb_query,
    tuples,
    write_tables,
)
from wardloom.jobs import REFRESH_DATE, updates_sql
from wardloom.sources.layouts import (
    PATIENT_FEED,
    PATIENTS,
    REGISTRY,
    REGISTRY_FEED,
    SCHEMAS,
)
from wardloom.sources.tables import TableFolder
from wardloom.streaming.feeds import replay
from wardloom.streaming.messages import FeedHealth, MessageLog, RegistrationPairing
from wardloom.streaming.routing import ConsentStatus
from wardloom.streaming.store import BatchTable, PartitionLayout, KeyLookup
from wardloom.streaming.upserts import DocumentRefresh, KeyMapUpserts, PatientUpserts


def build_message(message_id, hour, *payload):
    return message_id, datetime(2024, 7, 1, hour), datetime(2024, 7, 2), *payload


def process_messages(job, feed, *messages):
    """Write the messages to a new inbox file and run the job until it has processed them."""
    inbox = Path(job.folder, "inbox")
    for name in job.feeds:
        (inbox / name).mkdir(parents=True, exist_ok=True)
    path = inbox / feed / f"{len(list((inbox / feed).iterdir()))}.parquet"
    pq.write_table(create_arrow_table(SCHEMAS[feed], messages), path)
    job.drain(str(inbox))


@pytest.fixture
def opened_parts(monkeypatch):
    """Record the ``(table, partition)`` of each partitioned input file in `BatchTable` reads."""
    scanned_partitions = set()
    original_unmerged = BatchTable.unmerged

    def spy_unmerged(table, *args, **kwargs):
        df = original_unmerged(table, *args, **kwargs)
        paths = (Path(file).parts for file in df.inputFiles())
        scanned_partitions.update(
            (path[-4], path[-2]) for path in paths if path[-2].startswith("part=")
        )
        return df

    monkeypatch.setattr(BatchTable, "unmerged", spy_unmerged)
    return scanned_partitions


def test_batch_table_reads_each_committed_batch_once(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    def create_batch(n):
        return create_df(spark, schema, [("k", n)])

    schema = "key string, n bigint"
    table = BatchTable(spark, str(tmp_path), schema, sum_by_key, runs_per_compaction=2)
    assert tuples(table.read()) == []
    for initial_value in (1000, 5000):
        table.load(lambda n=initial_value: create_batch(n))
    for batch_id in (0, 1, 1, 2):
        table.add(create_batch(10**batch_id), batch_id)
    (tmp_path / "batch=3").mkdir()
    pq.write_table(
        create_arrow_table(schema, [("k", 7)]),
        tmp_path / "batch=3" / "unfinished.parquet",
    )

    assert tuples(table.read()) == [("k", 1111)]
    assert_same_rows(table.unmerged(), [("k", 1000), ("k", 11), ("k", 100)])
    assert_same_rows(table.unmerged(before=1), [("k", 1000), ("k", 1)])


def test_log_supports_tiered_compaction_and_partition_pruning(spark, tmp_path):
    layout = PartitionLayout("n", lambda n: n % 3)
    table = BatchTable(
        spark, str(tmp_path), "n bigint", layout=layout, runs_per_compaction=2
    )
    for batch_id in range(7):
        table.add(create_df(spark, "n bigint", [(batch_id,), (batch_id,)]), batch_id)

    assert_same_rows(table.read(), [(batch_id,) for batch_id in range(7)] * 2)
    scanned_dirs = {Path(file).parts[-3] for file in table.read().inputFiles()}
    assert scanned_dirs == {"batches=0-3", "batches=4-5", "batch=6"}
    assert_same_rows(table.unmerged(before=5, parts={1, 9}), [(1,), (4,)] * 2)
    assert tuples(table.unmerged(parts=set())) == []


@pytest.mark.parametrize(
    ("build", "statement"),
    [
        (lambda spark, folder, _: MessageLog(spark, folder), "STREAM_LAND_UPDATES"),
        (lambda spark, folder, _: FeedHealth(spark, folder), "STREAM_FEED_HEALTH"),
        (
            lambda spark, folder, _: RegistrationPairing(spark, folder),
            "STREAM_PAIR_REGISTRATIONS",
        ),
        (
            lambda *args: ConsentStatus(*args[:2], args[2][REGISTRY]),
            "STREAM_LATEST_CONSENT",
        ),
        (
            lambda *args: DocumentRefresh(*args, REFRESH_DATE),
            "STREAM_REFRESH_RESOURCES",
        ),
    ],
)
def test_restart_is_idempotent_after_crash_between_write_and_commit(
    spark, awkward_dir, tmp_path, build, statement
):
    tables = TableFolder(spark, awkward_dir)
    crashing_job, resumed_job = (build(spark, str(tmp_path), tables) for _ in range(2))

    def store_then_crash(batch_df, batch_id):
        resumed_job.store(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("crash made up for the test")

    crashing_job.store = store_then_crash
    with pytest.raises(StreamingQueryException):
        replay(crashing_job, tables, deliveries=2)
    expected = run_duckdb_query(awkward_dir, getattr(updates_sql, statement))
    assert_same_rows(replay(resumed_job, tables, deliveries=2), expected)


def test_deduplicates_messages_redelivered_after_restart(spark, tmp_path):
    first = build_message(1, 9, " a", "x")
    same_payload = build_message(2, 9, " a", "x")
    process_messages(MessageLog(spark, str(tmp_path)), PATIENT_FEED, first, first)
    process_messages(
        job := MessageLog(spark, str(tmp_path)), PATIENT_FEED, same_payload, first
    )
    assert_same_rows(job.read().select("maj_id", "ipp"), [(1, "a"), (2, "a")])
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_deduplicates_messages_across_micro_batches(spark, tmp_path):
    inbox = tmp_path / "inbox" / PATIENT_FEED
    inbox.mkdir(parents=True)
    for i in (1, 2, 3):
        messages = create_arrow_table(
            SCHEMAS[PATIENT_FEED], [build_message(0, 9)] * 100 + [build_message(i, 9)]
        )
        pq.write_table(messages, inbox / f"{i}.parquet")
    job = MessageLog(spark, str(tmp_path))
    job.drain(str(inbox.parent), bytes_per_batch=1)
    assert (tmp_path / "log" / "batch=2").exists()
    assert_same_rows(job.read().select("maj_id"), [(0,), (1,), (2,), (3,)])


def test_patient_upserts_ignore_stale_and_replayed_messages(spark, tmp_path):
    patients_df = create_df(
        spark, SCHEMAS[PATIENTS], [("a", "first", "usual"), ("b", "first")]
    )
    job = PatientUpserts(spark, str(tmp_path), patients_df)
    newer = [
        build_message(5, 10, "a", "newer"),
        build_message(4, 10, "a", "tied"),
        build_message(6, 10, None, "x"),
    ]
    for delivery in (newer, [build_message(9, 8, "a", "late")], newer[:2]):
        process_messages(job, PATIENT_FEED, *delivery)
        stored_df = job.read().select("ipp", "nom_naissance", "nom_usuel", "maj_id")
        assert_same_rows(
            stored_df, [("a", "NEWER", None, 5), ("b", "FIRST", None, None)]
        )
    assert_same_rows(job.keyless.read().select("maj_id", "nom_naissance"), [(6, "x")])


def test_late_message_does_not_restore_orphaned_key(spark, tmp_path):
    registry_df = create_df(
        spark, SCHEMAS[REGISTRY], [("a", "ACTIF"), ("a", "DEPRECIE", "b")]
    )
    job = KeyMapUpserts(spark, str(tmp_path), registry_df)
    orphaning_message = build_message(1, 10, "a", "déprécié")
    process_messages(job, REGISTRY_FEED, orphaning_message)
    process_messages(
        job, REGISTRY_FEED, build_message(2, 9, "a", "ACTIF"), orphaning_message
    )
    assert tuples(job.read()) == []
    assert tuples(job.rejects.read()) == [(1, "a", "IPP deprecie sans IPP principal")]


def test_merge_moves_data_to_surviving_patient_and_unmerge_restores_it(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        patients=[("a",), ("b",), ("untouched",)],
        identifiants_ipp=[("a", "ACTIF"), ("b", "ACTIF"), ("untouched", "ACTIF")],
        adresses=[("b", "2 rue des Ormes")],
        opposition_recherche=[("b", "oui")],
    )
    job = DocumentRefresh(
        spark, str(tmp_path), TableFolder(spark, data_dir), date(2024, 7, 31)
    )
    job.prepare()
    initial_docs = dict(tuples(job.read()))

    process_messages(job, REGISTRY_FEED, build_message(1, 9, "b", "DEPRECIE", "a"))
    merged_docs = dict(tuples(job.read()))
    assert merged_docs.keys() == {"a", "untouched"}
    assert all(
        fragment in merged_docs["a"]
        for fragment in ('"value":"b"', "Ormes", '"valueBoolean":true')
    )
    rebuilt_keys = pq.read_table(tmp_path / "documents" / "batch=0")["ipp"]
    assert sorted(rebuilt_keys.to_pylist()) == ["a", "b"]

    process_messages(job, REGISTRY_FEED, build_message(2, 10, "b", "ACTIF"))
    assert dict(tuples(job.read())) == initial_docs


@pytest.mark.parametrize("pushed_keys", [0, KeyLookup.PUSHED_KEYS])
def test_single_message_reads_one_bucket_per_store(
    spark, tmp_path, opened_parts, monkeypatch, pushed_keys
):
    monkeypatch.setattr(KeyLookup, "PUSHED_KEYS", pushed_keys)
    keys = [str(i) for i in range(300)]
    values = {
        PATIENTS: "old",
        REGISTRY: "ACTIF",
        "adresses": "1 rue",
        "opposition_recherche": "N",
    }
    extracts = {name: [(key, value) for key in keys] for name, value in values.items()}
    tables = TableFolder(spark, write_tables(tmp_path / "in", **extracts))
    job = DocumentRefresh(spark, str(tmp_path), tables, REFRESH_DATE, buckets=8)
    job.prepare()
    assert len(opened_parts) == 4 * 8

    opened_parts.clear()
    process_messages(job, PATIENT_FEED, build_message(1, 9, "7", "new"))
    stores = ("records", "links", "addresses", "answers")
    assert Counter(table for table, _ in opened_parts) == dict.fromkeys(stores, 1)
    document = dict(tuples(job.read()))["7"]
    assert all(
        fragment in document for fragment in ("NEW", "1 rue", '"valueBoolean":false')
    )


def test_restart_with_different_run_date_refreshes_active_status(spark, tmp_path):
    def build_record(key, valid_until):
        return key, *[None] * 6, valid_until

    def run_and_get_active_keys(year, *messages):
        job = DocumentRefresh(spark, str(tmp_path), tables, date(year, 1, 1), buckets=2)
        process_messages(job, PATIENT_FEED, *messages) if messages else job.prepare()
        return {
            key
            for key, document in tuples(job.read())
            if json.loads(document)["active"]
        }

    patients = [
        build_record("a", "2026-01-01"),
        build_record("b", "2026-01-02"),
        build_record("c", None),
    ]
    registry = [(key, "ACTIF") for key in "abc"]
    data_dir = write_tables(
        tmp_path / "in", patients=patients, identifiants_ipp=registry
    )
    tables = TableFolder(spark, data_dir)
    assert run_and_get_active_keys(
        2025, build_message(1, 9, *build_record("c", "2025-06-01"))
    ) == {"a", "b", "c"}
    assert run_and_get_active_keys(2026) == {"b"}
    assert run_and_get_active_keys(
        2030, build_message(2, 9, *build_record("b", None))
    ) == {"b"}
    assert run_and_get_active_keys(2025) == {"a", "b", "c"}
    with pytest.raises(ValueError, match="2 buckets"):
        DocumentRefresh(spark, str(tmp_path), tables, REFRESH_DATE, buckets=3).prepare()


def test_late_message_reads_only_its_date_partition(spark, tmp_path, opened_parts):
    def build_message_at(message_id, day, hour, minute, *payload):
        return (
            message_id,
            datetime(2024, 7, day, hour, minute),
            datetime(2024, 7, 20),
            "a",
            *payload,
        )

    job = RegistrationPairing(spark, str(tmp_path))
    activations = [build_message_at(day, day, 12, 0, "ACTIF") for day in range(1, 15)]
    process_messages(
        job, REGISTRY_FEED, *activations, build_message_at(20, 5, 23, 30, "ACTIF")
    )
    opened_parts.clear()
    process_messages(
        job, PATIENT_FEED, build_message_at(1, 2, 11, 0), build_message_at(2, 14, 13, 0)
    )
    assert len(opened_parts) == 2

    process_messages(job, PATIENT_FEED, build_message_at(3, 6, 0, 30))
    matched_df = (
        job.read().filter("record_count > 0").select("maj_id", "first_record_id")
    )
    assert_same_rows(matched_df, [(2, 1), (14, 2), (20, 3)])


def test_multi_file_archive_is_streamed_in_place_in_bounded_batches(spark, tmp_path):
    archive = tmp_path / "in" / f"{PATIENT_FEED}.parquet"
    archive.mkdir(parents=True)
    for i in range(6):
        messages = create_arrow_table(
            SCHEMAS[PATIENT_FEED], [build_message(i, 9), build_message(0, 9)]
        )
        pq.write_table(messages, archive / f"{i}.parquet")
    max_batch_bytes = 2 * max(file.stat().st_size for file in archive.iterdir())

    job = MessageLog(spark, str(tmp_path))
    tables = TableFolder(spark, str(archive.parent))
    ingested_df = replay(job, tables, deliveries=1, bytes_per_batch=max_batch_bytes)
    assert_same_rows(ingested_df.select("maj_id"), [(i,) for i in range(6)])
    assert (
        len(list((tmp_path / "log").iterdir())) == 3
        and not (tmp_path / "replay").exists()
    )

    later_messages = create_arrow_table(
        SCHEMAS[PATIENT_FEED], [build_message(6, 9), build_message(5, 9)]
    )
    pq.write_table(later_messages, tmp_path / "inbox" / PATIENT_FEED / "later.parquet")
    assert replay(job, tables).count() == 7
