"""Consolidate the extracts into one record per published patient, with all related data."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.operators.reshape import with_column_no_pushdown
from wardloom.operators.skew import (
    NO_HEAVY_KEYS,
    HeavyKeys,
    prepare_for_aggregation,
    repartition_by_keys,
    estimate_partition_count,
    salted_join,
    preaggregate_heavy_keys,
)
from wardloom.operators.survivors import greatest_per_key, collect_sorted_list
from wardloom.plans import cleaning, identity
from wardloom.sources.layouts import ADDRESSES, ANSWERS, PATIENTS, REGISTRY, Tables
from wardloom.sources.tables import TableFolder

# Sort columns used to rank duplicate addresses and to order an address history.
ADDRESS_ORDER = (
    "date_debut",
    "date_fin",
    "ligne_adresse",
    "code_postal",
    "ville",
    "pays",
    "type_adresse",
)
# Keep the latest answer, even if unparseable. Same-day ties rank as yes > no > unparseable.
ANSWER_ORDER = ("date_recueil", "opposition")

# Maps each `Population` stage that can be precomputed to the extract it replaces.
_EXTRACTS = {
    "records": PATIENTS,
    "key_map": REGISTRY,
    "addresses": ADDRESSES,
    "own_answers": ANSWERS,
}


def get_latest_addresses(addresses: DataFrame) -> DataFrame:
    """Return the cleaned address row with the latest start date for each key and address line."""
    return greatest_per_key(addresses, ["ipp", "line_key"], ADDRESS_ORDER)


def _deduplicate_address_lines(addresses: DataFrame) -> DataFrame:
    return get_latest_addresses(cleaning.with_line_key(addresses))


def latest_answers(answers: DataFrame) -> DataFrame:
    """Return the latest cleaned answer for each key."""
    latest = greatest_per_key(answers, ["ipp"], ANSWER_ORDER)
    return latest.select("ipp", "opposition", "date_recueil")


class Population:
    """Patient data from the four raw extracts, at each stage of consolidation.

    A patient is *published* if their key is active and has a record. Stages are planned lazily,
    so a job reads only the extracts that it needs. Some stages can be passed in precomputed, for
    instance a key map that resolves merges transitively. ``partitions`` sets the number of
    partitions used when grouping by key; by default, Spark chooses it.
    """

    def __init__(
        self,
        extracts: Tables,
        *,
        records: DataFrame | None = None,
        key_map: DataFrame | None = None,
        addresses: DataFrame | None = None,
        own_answers: DataFrame | None = None,
        partitions: int | None = None,
    ):
        self.extracts = extracts
        self.partitions = partitions
        stages = zip(_EXTRACTS, (records, key_map, addresses, own_answers), strict=True)
        self._given = {stage: df for stage, df in stages if df is not None}
        vars(self).update(self._given)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Population":
        """Load a population from the extracts stored as Parquet tables in ``folder``."""
        return cls(TableFolder(spark, folder))

    @cached_property
    def partitioned(self) -> "Population":
        """This population with ``partitions`` sized for the extracts that it reads.

        Intended for steps that use all four extracts. The data volume per task stays constant as
        the input grows, which avoids spilling to disk on each sort.
        """
        raw_extracts = (
            self.extracts[name]
            for stage, name in _EXTRACTS.items()
            if stage not in self._given
        )
        partitions = self.partitions or estimate_partition_count(*raw_extracts)
        if partitions == self.partitions:
            return self
        return Population(self.extracts, partitions=partitions, **self._given)

    @cached_property
    def records(self) -> DataFrame:
        """One cleaned patient record per key, published or not."""
        return cleaning.clean_patient_records(self.extracts[PATIENTS], self.partitions)

    @cached_property
    def key_map(self) -> DataFrame:
        """The distinct ``(ipp, ipp_ref, statut)`` mappings from keys to reference keys."""
        return identity.key_map(self.extracts[REGISTRY], self.partitions)

    @cached_property
    def addresses(self) -> DataFrame:
        """The cleaned address rows, with their source keys."""
        return cleaning.address_rows(self.extracts[ADDRESSES])

    @cached_property
    def answers(self) -> DataFrame:
        """The cleaned research opt-out answers, with their source keys."""
        return cleaning.answer_rows(self.extracts[ANSWERS])

    @cached_property
    def own_answers(self) -> DataFrame:
        """The latest answer for each source key, regardless of the registry."""
        return latest_answers(
            prepare_for_aggregation(
                self.answers, ["ipp"], self.partitions, latest_answers
            )
        )

    @cached_property
    def patients(self) -> DataFrame:
        """The records of the published patients. Retired records are excluded."""
        return self._only_active(self.records)

    @cached_property
    def remapped_addresses(self) -> DataFrame:
        """The address rows, remapped to their reference keys."""
        # The line key is as large as the line itself, so derive it after the join's shuffle.
        return cleaning.with_line_key(
            identity.remap_to_reference_keys(
                self.addresses.drop("line_key"), self.key_map
            )
        )

    @cached_property
    def distinct_addresses(self) -> DataFrame:
        """One row per reference key and line, deduplicated across former and current keys."""
        return get_latest_addresses(self.remapped_addresses)

    @cached_property
    def entered_addresses(self) -> DataFrame:
        """The `addresses` with non-null keys, without the line key, deduplicated for skewed keys."""
        keyed_addresses = cleaning.drop_null_keys(
            self.addresses.select("ipp", *ADDRESS_ORDER)
        )
        return preaggregate_heavy_keys(
            keyed_addresses, ["ipp"], _deduplicate_address_lines
        )

    @cached_property
    def addresses_by_patient(self) -> DataFrame:
        """The `distinct_addresses`, partitioned by key for downstream grouping by patient.

        Most keys map to themselves, so their rows are shuffled only once, for the key lookup.
        Only the rows of merged keys are shuffled again.
        """
        columns = ("ipp", *ADDRESS_ORDER)
        source_addresses = self._by_key(self.entered_addresses)
        routed = source_addresses.join(
            identity.routes(self.key_map).hint("merge"), "ipp"
        )
        # Block filter pushdown below the join, so that both branches reuse the same shuffles.
        routed = with_column_no_pushdown(
            routed, "moves", F.col("ipp") != F.col("ipp_ref")
        )
        unchanged = routed.filter(~F.col("moves")).select(*columns)
        remapped = _deduplicate_address_lines(
            routed.filter("moves").withColumn("ipp", F.col("ipp_ref"))
        )
        repartitioned = (
            self._by_key(remapped) if self.partitions else remapped.repartition("ipp")
        )
        return _deduplicate_address_lines(
            unchanged.union(repartitioned.select(*columns))
        )

    @cached_property
    def standing_answers(self) -> DataFrame:
        """The latest answer for each reference key, across all keys merged into it."""
        remapped = identity.remap_to_reference_keys(
            self.own_answers, self.key_map, NO_HEAVY_KEYS
        )
        return latest_answers(self._by_key(remapped))

    @cached_property
    def consolidated(self) -> DataFrame:
        """Published patients with their former keys, address history and latest answer.

        All inputs are co-partitioned by patient key, so joining them needs no further shuffle.
        Arrays are collected last, from deduplicated rows and for active keys only, so a key with
        millions of rows needs no more memory than its output document.
        """
        return self.partitioned.consolidated_with(self.partitioned.addresses_by_patient)

    def consolidated_with(self, addresses: DataFrame, *extra_fields: str) -> DataFrame:
        """Build `consolidated` from `addresses_by_patient` rows, also keeping ``extra_fields``."""
        former_keys = self._only_active(identity.former_keys(self.key_map))
        address_struct = F.struct(*ADDRESS_ORDER, *extra_fields)
        return self.patients_with(
            collect_sorted_list(
                former_keys, ["ipp"], F.col("former_ipp"), "ipp_anciens"
            ),
            collect_sorted_list(
                self._only_active(addresses), ["ipp"], address_struct, "adresses"
            ),
            self.standing_answers,
        )

    def patients_with(self, *aggregates: DataFrame) -> DataFrame:
        """Left-join per-patient ``aggregates`` onto the published patients by ``ipp``."""
        result = self.patients
        for aggregate in aggregates:
            result = result.join(aggregate.hint("merge"), "ipp", "left")
        return result

    def only_published(
        self, df: DataFrame, heavy_keys: HeavyKeys = NO_HEAVY_KEYS
    ) -> DataFrame:
        """Keep rows whose ``ipp`` is a published patient. Pass any skewed keys as ``heavy_keys``."""
        return salted_join(
            df, self.patients.select("ipp"), ["ipp"], "left_semi", heavy_keys
        )

    def _only_active(self, df: DataFrame) -> DataFrame:
        return df.join(
            identity.active_keys(self.key_map, self.partitions), "ipp", "left_semi"
        )

    def _by_key(self, df: DataFrame) -> DataFrame:
        return repartition_by_keys(df, ["ipp"], self.partitions)
