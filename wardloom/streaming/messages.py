"""Streaming jobs that ingest and monitor the patient feed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.codes import UNKNOWN_SEX
from wardloom.functions.dates import time_bucket
from wardloom.functions.text import null_if_empty
from wardloom.operators.skew import salted_join
from wardloom.operators.survivors import greatest_per_key
from wardloom.operators.timelines import with_nearby_events, merge_sessions
from wardloom.plans import cleaning, identity
from wardloom.sources.layouts import PATIENT_FEED, REGISTRY_FEED
from wardloom.streaming.feeds import FeedJob
from wardloom.streaming.store import BatchTable, PartitionLayout

RECORD_FIELDS = (
    "ipp string, nom_naissance string, nom_usuel string, prenoms array<string>, "
    "date_naissance date, sexe string, date_deces date, date_fin_validite date"
)
LATENESS_THRESHOLD = timedelta(hours=1)
BURST_GAP = timedelta(minutes=10)
PAIRING_RADIUS = timedelta(hours=1)
PAIRING_SPAN = timedelta(days=1)

# Message IDs are assigned sequentially, so a batch touches only a few ID range partitions.
_IDS_PER_PARTITION = 2**20
_NUM_ID_PARTITIONS = 2**16


class _DeduplicatedLog(BatchTable):
    """An append-only log deduplicated by message ID, however late a duplicate arrives.

    Duplicates are checked against the log itself, so the stream is stateless and needs no
    watermark.
    """

    def __init__(self, spark: SparkSession, folder: str, fields: str):
        def id_partition(message_id: Column) -> Column:
            return F.pmod(
                F.floor(message_id / _IDS_PER_PARTITION), F.lit(_NUM_ID_PARTITIONS)
            )

        schema = f"maj_id bigint, emis_le timestamp_ntz, {fields}"
        super().__init__(
            spark, folder, schema, layout=PartitionLayout("maj_id", id_partition)
        )

    def add_new(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate the messages, then append and return those not seen in earlier batches."""
        existing = self.unmerged(batch_id, self.layout.parts(messages))
        new_messages = messages.dropDuplicates(["maj_id"]).join(
            existing, "maj_id", "left_anti"
        )
        return self.add(new_messages, batch_id)


class MessageLog(FeedJob):
    """Ingests patient messages into a cleaned, typed and deduplicated log."""

    feeds = (PATIENT_FEED,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._log = _DeduplicatedLog(
            spark, f"{folder}/log", f"recu_le timestamp_ntz, {RECORD_FIELDS}"
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return cleaning.patient_rows(messages)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._log.add_new(batch, batch_id)

    def read(self) -> DataFrame:
        return self._log.read()


def _health_conditions() -> dict[str, Column]:
    """Map each `FeedHealth` metric to its predicate on cleaned patient messages."""
    return {
        "message_count": F.lit(True),
        "late_count": F.col("recu_le") > F.col("emis_le") + F.lit(LATENESS_THRESHOLD),
        "missing_key_count": null_if_empty(F.col("ipp")).isNull(),
        "bad_birth_count": F.col("date_naissance").isNull(),
        "unknown_sex_count": F.col("sexe") == UNKNOWN_SEX,
    }


def _sum_by_hour(counts: DataFrame) -> DataFrame:
    metric_columns = counts.drop("hour_start").columns
    return counts.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )


class FeedHealth(FeedJob):
    """Counts late, missing-key and invalid patient messages per event-time hour."""

    feeds = (PATIENT_FEED,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        counts = ", ".join(f"{name} bigint" for name in _health_conditions())
        schema = f"hour_start timestamp_ntz, {counts}"
        self._hours = BatchTable(spark, f"{folder}/hours", schema, _sum_by_hour)
        flag_fields = ", ".join(f"{name} boolean" for name in _health_conditions())
        self._counted = _DeduplicatedLog(spark, f"{folder}/counted", flag_fields)

    def transform(self, messages: DataFrame) -> DataFrame:
        flags = (
            condition.alias(name) for name, condition in _health_conditions().items()
        )
        return cleaning.patient_rows(messages).select("maj_id", "emis_le", *flags)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        hour_start = F.window("emis_le", "1 hour")["start"].alias("hour_start")
        counts = (
            F.count_if(name).alias(name)
            for name in batch.drop("maj_id", "emis_le").columns
        )
        new_messages = self._counted.add_new(batch, batch_id)
        self._hours.add(new_messages.groupBy(hour_start).agg(*counts), batch_id)

    def read(self) -> DataFrame:
        return self._hours.read()


def _select_envelopes(messages: DataFrame) -> DataFrame:
    return cleaning.drop_null_keys(messages).select("maj_id", "ipp", "emis_le")


class EditBursts(FeedJob):
    """Sessionizes each key's messages into bursts, splitting on inactivity longer than ``gap``.

    Spark's session windows need a watermark to emit results, so they drop late messages. Instead,
    each batch writes its own sessions, and stored sessions within ``gap`` of each other are merged.
    """

    feeds = (PATIENT_FEED,)

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = BURST_GAP):
        super().__init__(spark, folder)
        self._gap = gap
        schema = "ipp string, start timestamp_ntz, end timestamp_ntz, events bigint, last_event bigint"
        self._bursts = BatchTable(spark, f"{folder}/bursts", schema, self._merge)
        self._counted = _DeduplicatedLog(spark, f"{folder}/counted", "ipp string")

    def _merge(self, sessions: DataFrame) -> DataFrame:
        return merge_sessions(sessions, "ipp", self._gap)

    def transform(self, messages: DataFrame) -> DataFrame:
        return _select_envelopes(cleaning.patient_rows(messages))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        edits = self._counted.add_new(batch, batch_id).select(
            "ipp",
            F.col("emis_le").alias("start"),
            F.col("emis_le").alias("end"),
            F.lit(1).alias("events"),
            F.col("maj_id").alias("last_event"),
        )
        self._bursts.add(self._merge(edits), batch_id)

    def read(self) -> DataFrame:
        output_columns = (
            "ipp",
            "first_edit",
            "last_edit",
            "message_count",
            "last_maj_id",
        )
        return self._bursts.read().toDF(*output_columns)


class RegistrationPairing(FeedJob):
    """Counts the patient records emitted within ``radius`` of each activation of their key.

    A stream-stream join would produce every pair for a hot key, and emit an unmatched activation
    only after the watermark passes. Instead, both feeds are logged, and each batch recomputes the
    counts for activations near its messages. The log is partitioned by event time into intervals
    of ``span``, which must not change between runs, so a late message only requires scanning the
    partitions around its own event time.
    """

    feeds = (REGISTRY_FEED, PATIENT_FEED)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        radius: timedelta = PAIRING_RADIUS,
        span: timedelta = PAIRING_SPAN,
    ):
        super().__init__(spark, folder)
        self._radius = radius
        envelope_fields = "maj_id bigint, ipp string, emis_le timestamp_ntz"
        time_layout = PartitionLayout(
            "emis_le", lambda event_time: time_bucket(event_time, max(span, 3 * radius))
        )
        self.log = BatchTable(
            spark,
            f"{folder}/log",
            f"{envelope_fields}, feed string",
            layout=time_layout,
        )
        schema = f"{envelope_fields}, record_count bigint, first_record_id bigint"
        self._pairings = BatchTable(spark, f"{folder}/pairings", schema, self._fullest)

    @staticmethod
    def _fullest(pairings: DataFrame) -> DataFrame:
        """Keep each activation's highest count, which is the latest as records are append-only."""
        keys = ["maj_id", "ipp", "emis_le"]
        return greatest_per_key(pairings, keys, ["record_count", "first_record_id"])

    def transform(self, registry: DataFrame, patients: DataFrame) -> DataFrame:
        activations = _select_envelopes(
            cleaning.registry_rows(registry).filter(identity.is_active())
        )
        records = _select_envelopes(cleaning.patient_rows(patients))
        return super().transform(activations, records)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        dedup_keys = ["feed", "maj_id"]
        partitions = self._parts_around(batch)
        deduplicated = batch.dropDuplicates(dedup_keys).join(
            self.log.unmerged(batch_id, partitions), dedup_keys, "left_anti"
        )
        new_messages = self.log.add(deduplicated, batch_id)
        log = self.log.unmerged(parts=partitions)
        activations = self._near(
            log.filter(F.col("feed") == REGISTRY_FEED), new_messages, slots=1
        )
        records = self._near(
            log.filter(F.col("feed") == PATIENT_FEED), new_messages, slots=2
        )
        pairings = with_nearby_events(
            activations, records, "ipp", "emis_le", "maj_id", self._radius
        )
        column_mapping = {
            "event_count": "record_count",
            "first_event": "first_record_id",
        }
        self._pairings.add(pairings.withColumnsRenamed(column_mapping), batch_id)

    def _parts_around(self, messages: DataFrame) -> set[int]:
        """Return the log partitions that a batch can affect."""
        offset_times = (
            F.col("emis_le") + F.lit(sign * 3 * self._radius) for sign in (-1, 0, 1)
        )
        return self.log.layout.parts(
            messages.select(F.explode(F.array(*offset_times)).alias("emis_le"))
        )

    def _near(self, log: DataFrame, new_messages: DataFrame, slots: int) -> DataFrame:
        """Return logged messages within ``slots`` time buckets of a new message with the same key.

        Each bucket is ``radius`` wide.
        """
        bucket = time_bucket(F.col("emis_le"), self._radius)
        nearby_buckets = F.explode(F.sequence(bucket - slots, bucket + slots)).alias(
            "slot"
        )
        lookup_keys = new_messages.select("ipp", nearby_buckets).distinct()
        matched = salted_join(
            log.withColumn("slot", bucket), lookup_keys, ["ipp", "slot"], "left_semi"
        )
        return _select_envelopes(matched)

    def read(self) -> DataFrame:
        return self._pairings.read()
