"""Upsert patient records, the key map and published documents from the streaming feeds."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardloom.codes import ORPHAN_KEY_REASON
from wardloom.functions.text import trimmed
from wardloom.operators.bloom import bloom_anti_join
from wardloom.operators.reshape import union_by_name
from wardloom.operators.survivors import get_latest_versions
from wardloom.plans import cleaning, documents, identity, updates
from wardloom.plans.documents import DEFAULT_URIS, Uris
from wardloom.plans.population import Population
from wardloom.session import run_concurrently
from wardloom.sources.layouts import (
    PATIENTS,
    PATIENT_FEED,
    REGISTRY,
    REGISTRY_FEED,
    SCHEMAS,
    Tables,
)
from wardloom.sources.sinks import write_table
from wardloom.streaming.feeds import FeedJob
from wardloom.streaming.messages import RECORD_FIELDS
from wardloom.streaming.routing import ADDRESS_FIELDS, ANSWER_FIELDS
from wardloom.streaming.store import (
    BatchTable,
    PartitionLayout,
    KeyLookup,
    make_hash_layout,
)

DOCUMENT_BUCKETS = 16

_VERSION_FIELDS = "emis_le timestamp_ntz, maj_id bigint"


def _get_keyless_messages(messages: DataFrame) -> DataFrame:
    return messages.filter(trimmed(F.col("ipp")).isNull()).drop("feed")


class PatientUpserts(FeedJob):
    """Loads the cleaned patient table from the extract, then upserts the latest message per key.

    Messages with a missing key are quarantined unchanged in ``keyless``.
    """

    feeds = (PATIENT_FEED,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        patients: DataFrame,
        layout: PartitionLayout | None = None,
    ):
        super().__init__(spark, folder)
        self._patients = patients
        schema = f"{RECORD_FIELDS}, {_VERSION_FIELDS}"
        self.table = BatchTable(
            spark, f"{folder}/records", schema, updates.winners, layout
        )
        self.keyless = BatchTable(spark, f"{folder}/keyless", SCHEMAS[PATIENT_FEED])

    def prepare(self) -> None:
        self.table.load(
            lambda: updates.with_initial_version(
                cleaning.clean_patient_records(self._patients)
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.table.add(
                updates.get_latest_messages(updates.build_record_versions(batch)),
                batch_id,
            ),
            lambda: self.keyless.add(_get_keyless_messages(batch), batch_id),
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("emis_le")


class KeyMapUpserts(FeedJob):
    """Loads the key map from the registry, then replaces each key's rows with its latest message.

    Messages with a missing key are quarantined in ``keyless``. Retired keys with no principal key
    are logged in ``rejects``.
    """

    feeds = (REGISTRY_FEED,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: DataFrame,
        layout: PartitionLayout | None = None,
    ):
        super().__init__(spark, folder)
        self._registry = registry
        schema = f"ipp string, ipp_ref string, statut string, {_VERSION_FIELDS}"
        self.table = BatchTable(
            spark, f"{folder}/links", schema, updates.winners, layout
        )
        self.keyless = BatchTable(spark, f"{folder}/keyless", SCHEMAS[REGISTRY_FEED])
        self.rejects = BatchTable(
            spark,
            f"{folder}/rejects",
            "maj_id bigint, ipp string, motif string",
            lambda rejects: rejects.distinct(),
        )

    def prepare(self) -> None:
        self.table.load(
            lambda: updates.with_initial_version(identity.key_map(self._registry))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        orphans = cleaning.drop_null_keys(cleaning.registry_rows(batch)).filter(
            identity.is_orphan()
        )
        rejects = orphans.select(
            "maj_id", "ipp", F.lit(ORPHAN_KEY_REASON).alias("motif")
        )
        run_concurrently(
            self.spark,
            lambda: self.table.add(
                updates.get_latest_messages(updates.build_link_versions(batch)),
                batch_id,
            ),
            lambda: self.keyless.add(_get_keyless_messages(batch), batch_id),
            lambda: self.rejects.add(rejects, batch_id),
        )

    def read(self) -> DataFrame:
        return updates.get_active_links(self.table.read()).drop("emis_le")


def _get_merged_keys(links: DataFrame) -> DataFrame:
    return (
        links.filter(F.col("ipp_ref") != F.col("ipp"))
        .select("ipp_ref", "ipp")
        .distinct()
    )


def _get_latest_documents(stored: DataFrame) -> DataFrame:
    return get_latest_versions(stored, ["ipp"], ["revision", "batch_id"])


class DocumentRefresh(FeedJob):
    """Incrementally refreshes Patient documents on new records, merges, unmerges and date changes.

    Each batch rebuilds only the documents its messages can affect. The input tables are
    hash-partitioned by key into ``buckets`` partitions, and a batch reads only those it needs. The
    bucket count must not change between runs. Addresses and answers are stored under their source
    keys, so an unmerge restores them automatically. Each change of ``run_date`` starts a
    *revision*, which first rebuilds the documents whose validity ends between the two dates.
    """

    feeds = (PATIENT_FEED, REGISTRY_FEED)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        extracts: Tables,
        run_date: date,
        uris: Uris = DEFAULT_URIS,
        buckets: int = DOCUMENT_BUCKETS,
    ):
        super().__init__(spark, folder)
        self._extracts = extracts
        self._run_date = run_date
        self._uris = uris
        self._buckets = buckets
        self._by_key = key_layout = make_hash_layout("ipp", buckets)

        def make_table(name: str, schema: str, **options) -> BatchTable:
            return BatchTable(spark, f"{folder}/{name}", schema, **options)

        self.patients = PatientUpserts(
            spark, f"{folder}/patients", extracts[PATIENTS], key_layout
        )
        self.key_map = KeyMapUpserts(
            spark, f"{folder}/key_map", extracts[REGISTRY], key_layout
        )
        # All keys ever merged into a principal key; the key map shows which merges still apply.
        self._merged_keys = make_table(
            "merges",
            "ipp_ref string, ipp string",
            merge=_get_merged_keys,
            layout=make_hash_layout("ipp_ref", buckets),
        )
        address_schema = f"ipp string, {ADDRESS_FIELDS}"
        self._addresses = make_table("addresses", address_schema, layout=key_layout)
        self._answers = make_table(
            "answers", f"ipp string, {ANSWER_FIELDS}", layout=key_layout
        )
        self._revisions = make_table(
            "revisions", "revision int, run_date date, buckets int"
        )
        # A null fhir_json is a tombstone that marks the document as deleted.
        document_schema = "ipp string, fhir_json string, revision int, batch_id bigint"
        self.documents = make_table(
            "documents", document_schema, merge=_get_latest_documents
        )
        self._redated = make_table(
            "redated", document_schema, merge=_get_latest_documents
        )

    def prepare(self) -> None:
        run_dates = self._run_dates
        population = Population(self._extracts)
        run_concurrently(
            self.spark,
            self.patients.prepare,
            self.key_map.prepare,
            lambda: self._addresses.load(lambda: population.entered_addresses),
            lambda: self._answers.load(lambda: population.own_answers),
        )

        def build_initial_documents() -> DataFrame:
            tables = (
                self.patients.table,
                self.key_map.table,
                self._addresses,
                self._answers,
            )
            initial_loads = (table.unmerged(0) for table in tables)
            return self._build(
                *initial_loads, run_dates[0], population.partitioned.partitions
            )

        run_concurrently(
            self.spark,
            lambda: self._merged_keys.load(
                lambda: _get_merged_keys(self.key_map.table.unmerged(0))
            ),
            lambda: self.documents.load(build_initial_documents),
        )
        for prev_revision in range(self._redated.batch_count(), len(run_dates) - 1):
            validity_changed = F.col("date_fin_validite").between(
                *sorted(run_dates[prev_revision : prev_revision + 2])
            )
            affected_keys = (
                self.patients.table.unmerged()
                .filter(validity_changed)
                .select("ipp")
                .distinct()
            )
            # Batch ID -1 sorts before every micro-batch in the same revision.
            rebuilt = self._rebuilt(
                self._scratch(affected_keys, "affected"), prev_revision + 1, batch_id=-1
            )
            self._redated.add(rebuilt, prev_revision)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        patient_updates, registry_updates = (
            self._messages(batch, feed) for feed in self.feeds
        )
        *_, affected_keys = run_concurrently(
            self.spark,
            lambda: self.patients.store(patient_updates, batch_id),
            lambda: self.key_map.store(registry_updates, batch_id),
            lambda: self._merged_keys.add(
                _get_merged_keys(updates.build_link_versions(registry_updates)),
                batch_id,
            ),
            lambda: self._scratch(
                self._affected(patient_updates, registry_updates, batch_id), "affected"
            ),
        )
        self.documents.add(
            self._rebuilt(affected_keys, len(self._run_dates) - 1, batch_id), batch_id
        )

    def read(self) -> DataFrame:
        stored = union_by_name([self.documents.unmerged(), self._redated.unmerged()])
        rebuilt = stored.filter(F.col("revision").isNotNull())
        unchanged = bloom_anti_join(
            self.documents.unmerged(0), rebuilt.select("ipp"), ["ipp"]
        )
        latest = union_by_name([unchanged, _get_latest_documents(rebuilt)])
        return latest.select("ipp", "fhir_json").filter(F.col("fhir_json").isNotNull())

    @cached_property
    def _run_dates(self) -> list[date]:
        """Return each revision's run date, appending a new revision if the date has changed."""

        def build_revision(revision: int) -> DataFrame:
            values = {
                "revision": revision,
                "run_date": self._run_date,
                "buckets": self._buckets,
            }
            columns = (F.lit(value).alias(name) for name, value in values.items())
            return self.spark.range(1, numPartitions=1).select(*columns)

        self._revisions.load(lambda: build_revision(0))
        revisions = sorted(self._revisions.read().collect())
        if revisions[0].buckets != self._buckets:
            raise ValueError(
                f"{self.folder} was written with {revisions[0].buckets} buckets"
            )
        run_dates = [row.run_date for row in revisions]
        if run_dates[-1] != self._run_date:
            self._revisions.add(build_revision(len(run_dates)), len(run_dates) - 1)
            run_dates.append(self._run_date)
        return run_dates

    @staticmethod
    def _messages(batch: DataFrame, feed: str) -> DataFrame:
        return batch.filter(F.col("feed") == feed).select(
            *StructType.fromDDL(SCHEMAS[feed]).names
        )

    def _scratch(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` in a scratch table that the next batch overwrites."""
        return write_table(df, f"{self.folder}/scratch/{name}")

    def _affected(
        self, patient_updates: DataFrame, registry_updates: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the updated keys, plus the old and new reference keys of registry updates."""
        new_links = updates.build_link_versions(registry_updates)
        changed_keys = new_links.select("ipp").distinct()
        old_links = KeyLookup(changed_keys, self._by_key).rows_in(
            self.key_map.table, batch_id
        )
        reference_keys = (
            links.select(F.col("ipp_ref").alias("ipp"))
            for links in (new_links, old_links)
        )
        return cleaning.drop_null_keys(
            union_by_name(
                [cleaning.keys(patient_updates), changed_keys, *reference_keys]
            )
        ).distinct()

    def _rebuilt(
        self, affected_keys: DataFrame, revision: int, batch_id: int
    ) -> DataFrame:
        """Return a rebuilt document or a tombstone for each key in ``affected_keys``."""
        affected_lookup = KeyLookup(affected_keys, self._by_key)
        merged_keys = affected_lookup.rows_in(self._merged_keys).select("ipp")
        member_lookup = KeyLookup(
            self._scratch(affected_keys.union(merged_keys), "members"), self._by_key
        )
        links = updates.get_active_links(
            updates.winners(member_lookup.rows_in(self.key_map.table))
        )
        rebuilt = self._build(
            updates.winners(affected_lookup.rows_in(self.patients.table)),
            self._scratch(links, "links"),
            member_lookup.rows_in(self._addresses),
            member_lookup.rows_in(self._answers),
            self._run_dates[revision],
        )
        version_columns = {
            "revision": F.lit(revision),
            "batch_id": F.lit(batch_id).cast("long"),
        }
        return affected_keys.join(rebuilt, "ipp", "left").withColumns(version_columns)

    def _build(
        self,
        records: DataFrame,
        links: DataFrame,
        addresses: DataFrame,
        answers: DataFrame,
        run_date: date,
        num_partitions: int | None = None,
    ) -> DataFrame:
        population = Population(
            self._extracts,
            records=records.drop(*updates.VERSION_COLUMNS),
            key_map=links.drop(*updates.VERSION_COLUMNS),
            addresses=addresses,
            own_answers=answers,
            partitions=num_partitions,
        )
        patient_table = documents.build_patient_table(
            population.consolidated, run_date, self._uris
        )
        return documents.to_fhir_json(patient_table)
