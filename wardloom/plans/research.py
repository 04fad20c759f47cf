"""Patient consent to research use. A missing or unparseable answer does not count as consent."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardloom.functions.coded import consent_status
from wardloom.operators.edit_distance import single_edit_join
from wardloom.operators.skew import find_heavy_keys, salted_join
from wardloom.operators.survivors import greatest_per_key, collect_sorted_list
from wardloom.plans import identity
from wardloom.plans.population import Population, latest_answers
from wardloom.sources.layouts import REGISTRY
from wardloom.sources.storage import checkpoint

ANSWER_STATUSES = ("opposed", "not_opposed", "unreadable")
NEVER_ASKED = "never_asked"


def with_consent_status(population: Population) -> DataFrame:
    """Return the published records with their consent ``status``, its date and a ``released`` flag."""
    answers = population.standing_answers.select(
        "ipp", consent_status(F.col("opposition")).alias("status"), "date_recueil"
    )
    patients = population.patients_with(answers).fillna({"status": NEVER_ASKED})
    return patients.withColumn("released", F.col("status") == "not_opposed")


def summarize_consent_coverage(population: Population) -> DataFrame:
    """Count patients per consent status by sex and birth decade, including all subtotals."""
    decade = (F.floor(F.year("date_naissance") / 10) * 10).cast("string")
    statuses = (*ANSWER_STATUSES, NEVER_ASKED)
    status_counts = (
        with_consent_status(population)
        .withColumn("birth_decade", F.coalesce(decade, F.lit("unknown")))
        .cube("sexe", "birth_decade")
        .agg(
            F.count("*").alias("patient_count"),
            *(
                F.count_if(F.col("status") == status).alias(status)
                for status in statuses
            ),
        )
    )
    known_share = (F.col("opposed") + F.col("not_opposed")) / F.col("patient_count")
    return status_counts.fillna("all", ["sexe", "birth_decade"]).withColumn(
        "known_share", known_share
    )


def _get_status_changes(population: Population) -> DataFrame:
    """Return the dates on which a reference key's status changes, with the prior one as ``was``.

    Answers are first aggregated to one per key and day, which bounds each window partition's size.
    """
    dated_answers = population.answers.filter(F.col("date_recueil").isNotNull())
    daily_statuses = (
        identity.remap_to_reference_keys(dated_answers, population.key_map)
        .groupBy("ipp", F.col("date_recueil").alias("valid_from"))
        .agg(F.max("opposition").alias("opposition"))
        .withColumn("status", consent_status(F.col("opposition")))
    )
    with_previous = daily_statuses.withColumn(
        "was", F.lag("status").over(_status_history_window())
    )
    return with_previous.filter(~F.col("status").eqNullSafe(F.col("was")))


def _status_history_window():
    return Window.partitionBy("ipp").orderBy("valid_from")


def build_consent_periods(population: Population) -> DataFrame:
    """Build consent periods per reference key; ``valid_to`` is exclusive and null for the latest."""
    valid_to = F.lead("valid_from").over(_status_history_window()).alias("valid_to")
    return _get_status_changes(population).select(
        "ipp", "valid_from", valid_to, "opposition"
    )


def count_monthly_statuses(population: Population) -> DataFrame:
    """Count keys per status at each month end, and objections raised and withdrawn that month.

    To avoid exploding periods into months, each change increments one status and decrements
    another, and the running total is computed over one row per calendar month.
    """

    def changed_to(status: str) -> Column:
        return F.col("status") == status

    def changed_from(status: str) -> Column:
        return F.col("was") == status

    transitions = {
        "raised": changed_to("opposed"),
        "withdrawn": changed_to("not_opposed") & changed_from("opposed"),
    }
    monthly_deltas = (
        _get_status_changes(population)
        .groupBy(F.trunc("valid_from", "month").alias("month"))
        .agg(
            *(
                (F.count_if(changed_to(s)) - F.count_if(changed_from(s))).alias(s)
                for s in ANSWER_STATUSES
            ),
            *(
                F.count_if(condition).alias(name)
                for name, condition in transitions.items()
            ),
        )
    )
    # An unpartitioned window is safe here: four-digit years span fewer than 120,000 months.
    month_window = Window.orderBy("month")
    months_to_next = F.months_between(F.lead("month").over(month_window), "month").cast(
        "int"
    )
    running_totals = monthly_deltas.withColumns(
        {
            "quiet_months": F.coalesce(months_to_next - 1, F.lit(0)),
            **{status: F.sum(status).over(month_window) for status in ANSWER_STATUSES},
        }
    )
    return running_totals.withColumn(
        "later", F.explode(F.sequence(F.lit(0), "quiet_months"))
    ).select(
        F.last_day(F.add_months("month", F.col("later"))).alias("month_end"),
        *ANSWER_STATUSES,
        *(
            F.when(F.col("later") == 0, F.col(name)).otherwise(0).alias(name)
            for name in transitions
        ),
    )


def find_answers_changed_by_merges(population: Population) -> DataFrame:
    """Find patients whose effective answer differs from the one recorded under their own key."""
    own_answers = population.own_answers.toDF("ipp", "own_opposition", "own_date")
    merged_answers = population.standing_answers.toDF(
        "ipp", "merged_opposition", "merged_date"
    )
    before = F.col("own_opposition")
    after = F.col("merged_opposition")
    objection_lost = before.eqNullSafe(True).alias("objection_lost")
    changed = population.patients_with(own_answers, merged_answers).filter(
        ~before.eqNullSafe(after)
    )
    return changed.select(
        "ipp", before, "own_date", after, "merged_date", objection_lost
    )


def find_missed_objections(population: Population, clusters: DataFrame) -> DataFrame:
    """Find released patients who object under another key in their ``(ipp, cluster_ipp)`` cluster.

    The cluster's latest objection counts if it would have superseded the answer that released them.
    """
    members = clusters.select("ipp", "cluster_ipp")
    objections = latest_answers(population.answers.filter("opposition")).join(
        members, "ipp"
    )
    latest_objections = greatest_per_key(
        objections, ["cluster_ipp"], ["date_recueil", "ipp"]
    )
    released = population.only_published(
        population.standing_answers.filter(~F.col("opposition"))
    )
    joined = salted_join(
        released.join(members, "ipp"),
        latest_objections.toDF("cluster_ipp", "objection_date", "objection_ipp"),
        ["cluster_ipp"],
        heavy=find_heavy_keys(members, ["cluster_ipp"]),
    )
    answer_date = F.col("date_recueil")
    return joined.filter(
        answer_date.isNull() | (F.col("objection_date") >= answer_date)
    ).select("ipp", answer_date, "objection_ipp", "objection_date")


def suggest_key_corrections(population: Population) -> DataFrame:
    """Return each unregistered key in the answers, with the registered keys one edit away."""
    registered_keys = identity.registered_keys(population.extracts[REGISTRY])
    answer_keys = (
        population.answers.filter(F.col("ipp") != "")
        .groupBy("ipp")
        .agg(
            F.count("*").alias("row_count"),
            (F.count_if("opposition") > 0).alias("any_objection"),
        )
    )
    joined = answer_keys.join(
        registered_keys.withColumn("registered", F.lit(True)), "ipp", "left"
    )
    unregistered_keys = checkpoint(
        joined.filter(F.col("registered").isNull()).drop("registered")
    )
    fuzzy_matches = collect_sorted_list(
        single_edit_join(unregistered_keys, registered_keys, "ipp"),
        ["ipp"],
        F.col("other"),
        "candidates",
    )
    suggestions = unregistered_keys.join(fuzzy_matches, "ipp", "left")
    return suggestions.withColumn("candidates", F.coalesce("candidates", F.array()))
