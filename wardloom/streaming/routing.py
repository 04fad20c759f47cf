"""Match streaming addresses and consent answers to patients using a static registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.operators.reshape import union_by_name
from wardloom.operators.skew import prune_lookup
from wardloom.operators.survivors import greatest_per_key
from wardloom.plans import cleaning, identity
from wardloom.plans.population import ANSWER_ORDER
from wardloom.sources.layouts import ADDRESSES, ANSWERS
from wardloom.streaming.feeds import FeedJob
from wardloom.streaming.store import BatchTable

ADDRESS_FIELDS = (
    "ligne_adresse string, code_postal string, ville string, pays string, type_adresse string, "
    "date_debut date, date_fin date"
)
ANSWER_FIELDS = "opposition boolean, date_recueil date"
_ROUTE_FIELDS = "route string, ipp string, source_ipp string"


class _RoutingJob(FeedJob):
    """Writes matched rows to ``attached`` under their reference key, and others to ``rejects``."""

    attached: BatchTable
    rejects: BatchTable

    def __init__(self, spark: SparkSession, folder: str, registry: DataFrame):
        super().__init__(spark, folder)
        self._registry = registry
        self._routes = BatchTable(
            spark, f"{folder}/routes", "ipp string, ipp_ref string"
        )

    def prepare(self) -> None:
        # Materialize once, so batches don't resolve the registry again and retries are deterministic.
        self._routes.load(lambda: identity.build_routing_table(self._registry))

    def reduce(self, matched: DataFrame) -> DataFrame:
        """Hook for aggregating a batch's matched rows before writing. A no-op by default."""
        return matched

    def store(self, batch: DataFrame, batch_id: int) -> None:
        routed = identity.route(
            batch, prune_lookup(self._routes.read(), batch, ["ipp"])
        ).persist()
        is_matched = F.col("route") == identity.ATTACHED
        try:
            self.attached.add(self.reduce(routed.filter(is_matched)), batch_id)
            self.rejects.add(routed.filter(~is_matched), batch_id)
        finally:
            routed.unpersist()


class AddressRouter(_RoutingJob):
    """Cleans incoming address rows and appends each to the ``attached`` or ``rejects`` table."""

    feeds = (ADDRESSES,)

    def __init__(self, spark: SparkSession, folder: str, registry: DataFrame):
        super().__init__(spark, folder, registry)
        schema = f"{_ROUTE_FIELDS}, {ADDRESS_FIELDS}"
        self.attached = BatchTable(spark, f"{folder}/addresses", schema)
        self.rejects = BatchTable(spark, f"{folder}/rejects", schema)

    def transform(self, addresses: DataFrame) -> DataFrame:
        return cleaning.address_rows(addresses).drop("line_key")

    def read(self) -> DataFrame:
        return union_by_name([self.attached.read(), self.rejects.read()])


def _get_effective_answers(answers: DataFrame) -> DataFrame:
    return greatest_per_key(
        answers, ["ipp"], ANSWER_ORDER, answer_count=F.sum("answer_count")
    )


class ConsentStatus(_RoutingJob):
    """Maintains the effective consent answer for each reference key.

    An older answer that arrives late only increments ``answer_count``.
    """

    feeds = (ANSWERS,)

    def __init__(self, spark: SparkSession, folder: str, registry: DataFrame):
        super().__init__(spark, folder, registry)
        schema = f"ipp string, {ANSWER_FIELDS}, answer_count bigint"
        self.attached = BatchTable(
            spark, f"{folder}/status", schema, _get_effective_answers
        )
        self.rejects = BatchTable(
            spark, f"{folder}/rejects", f"{_ROUTE_FIELDS}, {ANSWER_FIELDS}"
        )

    def transform(self, answers: DataFrame) -> DataFrame:
        return cleaning.answer_rows(answers)

    def reduce(self, matched: DataFrame) -> DataFrame:
        return _get_effective_answers(matched.withColumn("answer_count", F.lit(1)))

    def read(self) -> DataFrame:
        return self.attached.read()
