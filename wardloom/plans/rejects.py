"""Rejected rows and their reasons. In a hospital, every dropped row must be traceable."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardloom import codes
from wardloom.functions.conditions import first_matching_rule
from wardloom.functions.dates import format_iso_date, parse_date
from wardloom.functions.text import trimmed
from wardloom.operators.bloom import bloom_prefilter
from wardloom.operators.reshape import union_by_name
from wardloom.operators.skew import (
    estimate_partition_count,
    salted_join,
    task_count,
    preaggregate_heavy_keys,
)
from wardloom.plans import cleaning, identity
from wardloom.plans.population import Population
from wardloom.sources.layouts import (
    ADDRESSES,
    ANSWERS,
    EXTRACT_COLUMNS,
    PATIENTS,
    REGISTRY,
    Tables,
)
from wardloom.sources.storage import checkpoint

BASELINE_MONTHS = 12
# Row-level rejection reasons, which apply regardless of the key's mapping status.
OWN_FAULTS = ("missing_key", "bad_status", "no_principal")


def _tag_reject_reasons(extracts: Tables) -> DataFrame:
    """Return ``(source, ipp, day, motif)`` per registry row and answer; null motif if accepted."""
    registry = cleaning.registry_rows(extracts[REGISTRY]).select(
        F.lit(REGISTRY).alias("source"),
        "ipp",
        parse_date(F.col("date_modification")).alias("day"),
        F.when(identity.is_orphan(), codes.ORPHAN_KEY_REASON).alias("motif"),
    )
    num_partitions = estimate_partition_count(extracts[REGISTRY], extracts[ANSWERS])
    keys = identity.registered_keys(extracts[REGISTRY], num_partitions)
    registered_keys = keys.withColumn("registered", F.lit(True))
    answer_dates = extracts[ANSWERS].select(
        trimmed(F.col("ipp")).alias("ipp"), "date_recueil"
    )
    answers = salted_join(
        answer_dates, registered_keys, ["ipp"], "left", partitions=num_partitions
    ).select(
        F.lit(ANSWERS).alias("source"),
        "ipp",
        parse_date(F.col("date_recueil")).alias("day"),
        F.when(F.col("registered").isNull(), codes.UNKNOWN_KEY_REASON).alias("motif"),
    )
    return union_by_name([registry, answers])


def build_basic_reject_log(extracts: Tables) -> DataFrame:
    """Return ``(ipp, motif)`` per row retired without a principal and per unknown-key answer."""
    return (
        _tag_reject_reasons(extracts)
        .filter(F.col("motif").isNotNull())
        .select("ipp", "motif")
    )


def monthly_reject_rates(extracts: Tables) -> DataFrame:
    """Compute the reject rate per source and month, with the preceding 12 months as a baseline.

    Rejects are the rows reported by `build_basic_reject_log`.
    """
    monthly_counts = (
        _tag_reject_reasons(extracts)
        .groupBy("source", F.trunc("day", "month").alias("start"))
        .agg(F.count("*").alias("row_count"), F.count("motif").alias("rejected"))
    )
    baseline_window = (
        Window.partitionBy("source")
        .orderBy(F.year("start") * 12 + F.month("start"))
        .rangeBetween(-BASELINE_MONTHS, -1)
    )
    baseline_rate = F.sum("rejected").over(baseline_window) / F.sum("row_count").over(
        baseline_window
    )
    return monthly_counts.select(
        "source",
        F.coalesce(
            F.substring(format_iso_date(F.col("start")), 1, 7), F.lit("unknown")
        ).alias("month"),
        "row_count",
        "rejected",
        (F.col("rejected") / F.col("row_count")).alias("reject_rate"),
        F.when(F.col("start").isNotNull(), baseline_rate).alias("baseline_rate"),
    )


def _key_mapping_status(population: Population, *extra_keys: DataFrame) -> DataFrame:
    """Return each ``key`` with mapped and published flags and the number of patients it maps to.

    Covers the registered keys and ``extra_keys``; ``mapped`` is null for unregistered keys.
    """
    population = population.partitioned
    registered_keys = cleaning.drop_null_keys(
        cleaning.keys(population.extracts[REGISTRY])
    )
    # Checkpoint the joins; under a union, Spark would coalesce them into very few partitions.
    published_keys = checkpoint(
        population.patients.select("ipp", F.lit(True).alias("published"))
    )
    routes = identity.routes(population.key_map)
    targets = published_keys.toDF("ipp_ref", "reaches")
    heavy_keys = identity.heavy_principals(population.extracts[REGISTRY])
    all_keys = union_by_name(
        [
            registered_keys.withColumn("mapped", F.lit(False)),
            *(keys.toDF("ipp") for keys in extra_keys),
        ]
    )
    joined = salted_join(
        routes, targets, ["ipp_ref"], "left", heavy_keys, population.partitions
    )
    mapped_keys = checkpoint(joined.drop("ipp_ref"))
    status_dfs = [
        preaggregate_heavy_keys(all_keys, ["ipp"], lambda df: df.distinct()),
        mapped_keys.withColumn("mapped", F.lit(True)),
        published_keys,
    ]
    num_partitions = max(
        task_count(all_keys, all_keys.count()), population.partitions or 0
    )
    # Repartition first: map-side aggregation would hold all of a task's keys but combine few rows.
    return (
        union_by_name(status_dfs)
        .repartition(num_partitions, "ipp")
        .groupBy(F.col("ipp").alias("key"))
        .agg(
            F.bool_or("mapped").alias("mapped"),
            F.bool_or("published").alias("published"),
            F.count("reaches").alias("reached"),
        )
    )


def _classify_source_rows(extracts: Tables) -> DataFrame:
    """Union the four extracts, tagging each row with a row-level ``fault`` or its join ``key``."""
    classified_dfs = []
    for source, columns in EXTRACT_COLUMNS.items():
        df = extracts[source].withColumn("raw_values", F.array(*columns))
        if source == REGISTRY:
            df = cleaning.registry_rows(df)
            join_key = F.when(identity.is_retired(), F.col("ipp_principal")).otherwise(
                F.col("ipp")
            )
            fault_rules = {
                "bad_status": identity.has_bad_status(),
                "no_principal": identity.is_orphan(),
            }
        else:
            df = df.withColumn("ipp", trimmed(F.col("ipp")))
            join_key, fault_rules = F.col("ipp"), {}
        fault = first_matching_rule(
            {"missing_key": F.col("ipp").isNull(), **fault_rules}
        )
        classified_dfs.append(
            df.select(
                F.lit(source).alias("source"),
                "ipp",
                F.when(fault.isNull(), join_key).alias("key"),
                fault.alias("fault"),
                "raw_values",
            )
        )
    return union_by_name(classified_dfs)


def _rejection_reason() -> Column:
    """Return a row's rejection reason, or null if it is accepted.

    Applies to the output of `_classify_source_rows` joined with `_key_mapping_status`.
    """
    is_unpublished = ~F.col("published").eqNullSafe(True)
    non_registry_reason = first_matching_rule(
        {
            "unknown_key": F.col("mapped").isNull(),
            "unusable_key": ~F.col("mapped"),
            "retired_record": (F.col("source") == PATIENTS) & is_unpublished,
            "no_patient": (F.col("source") != PATIENTS) & (F.col("reached") == 0),
        }
    )
    registry_reason = F.when(is_unpublished, "no_patient")
    key_reason = F.when(F.col("source") == REGISTRY, registry_reason).otherwise(
        non_registry_reason
    )
    return F.coalesce("fault", key_reason)


def build_rejects_table(population: Population) -> DataFrame:
    """Return ``(source, ipp, reason, raw_values)`` for each row that maps to no published patient.

    A row superseded by a duplicate or a newer entry is not a reject. Keys are evaluated first so
    that the raw values of accepted rows, the vast majority, are never shuffled.
    """
    source_rows = _classify_source_rows(population.extracts)
    faults = F.when(F.col("key").isNull(), F.lit(list(OWN_FAULTS)))
    combinations = (
        _key_mapping_status(population, source_rows.select("key"))
        .withColumn("source", F.explode(F.lit(list(EXTRACT_COLUMNS))))
        .withColumn("fault", F.explode_outer(faults))
    )
    # Joining on a struct makes the comparison null-safe for key and fault.
    join_key = F.struct("source", "key", "fault").alias("case")
    reject_reasons = checkpoint(
        combinations.select(join_key, _rejection_reason().alias("reason")).dropna(
            subset="reason"
        )
    )
    source_rows = source_rows.select(join_key, "ipp", "raw_values")
    # Both sides come directly from a shuffle, so Spark splits skewed partitions automatically.
    rejected = bloom_prefilter(source_rows, reject_reasons, ["case"]).join(
        reject_reasons, "case"
    )
    return rejected.select("case.source", "ipp", "reason", "raw_values")


def reconcile_row_counts(population: Population) -> DataFrame:
    """Reconcile counts per extract: ``input_rows + copies = rejected + superseded + published``.

    Copies arise when conflicting registry rows fan out an address or answer to several patients.
    """
    key_counts = (
        _classify_source_rows(population.extracts)
        .groupBy("source", "key", "fault")
        .count()
    )
    counts_with_status = key_counts.join(_key_mapping_status(population), "key", "left")
    row_count = F.col("count")
    is_accepted = _rejection_reason().isNull()
    can_fan_out = is_accepted & F.col("source").isin(ADDRESSES, ANSWERS)
    input_counts = counts_with_status.select(
        "source",
        row_count.alias("input_rows"),
        F.when(can_fan_out, row_count * (F.col("reached") - 1)).alias("copies"),
        F.when(~is_accepted, row_count).alias("rejected"),
    )
    sources = counts_with_status.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(EXTRACT_COLUMNS))).alias("source")
    )
    metrics = ("input_rows", "copies", "rejected", "published")
    totals = (
        union_by_name([sources, input_counts, _count_published_rows(population)])
        .groupBy("source")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics))
    )
    accepted_count = F.col("input_rows") + F.col("copies") - F.col("rejected")
    superseded = (accepted_count - F.col("published")).alias("superseded")
    return totals.select(
        "source", "input_rows", "copies", "rejected", superseded, "published"
    )


def _count_published_rows(population: Population) -> DataFrame:
    """Count each extract's rows in each published patient record, as ``(source, published)``."""
    related_dfs = {
        "former": identity.former_keys(population.key_map),
        ADDRESSES: population.distinct_addresses,
        ANSWERS: population.standing_answers,
    }
    patient_counts = population.patients_with(
        *(
            df.groupBy("ipp").agg(F.count("*").alias(name))
            for name, df in related_dfs.items()
        )
    )
    base_count = F.lit(1).cast("long")
    published_counts = patient_counts.withColumns(
        {PATIENTS: base_count, REGISTRY: base_count + F.coalesce("former", F.lit(0))}
    )
    return published_counts.unpivot([], list(EXTRACT_COLUMNS), "source", "published")
