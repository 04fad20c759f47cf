"""Interval and time-range operators.

Rows are pre-aggregated by key and day or time bucket, so the amount of data a task has to sort is
bounded by the time span rather than by the number of rows per key.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardloom.functions.dates import time_bucket
from wardloom.operators.reshape import union_by_name


def compute_day_coverage(
    periods: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Compute coverage per key from non-empty, inclusive ``[start_col, end_col]`` date ranges.

    Returns ``(key, period_count, first_day, last_day, gap_days, overlap_days)``. Between the first
    and last day, gap days are covered by no period and overlap days by two or more.
    """
    boundaries = F.array(
        F.struct(F.col(start_col).alias("day"), F.lit(1).alias("step")),
        F.struct(F.date_add(end_col, 1).alias("day"), F.lit(-1).alias("step")),
    )
    daily_deltas = (
        periods.select(key, F.inline(boundaries))
        .groupBy(key, "day")
        .agg(
            F.sum("step").alias("change"), F.count_if(F.col("step") > 0).alias("opened")
        )
    )
    day_window = Window.partitionBy(key).orderBy("day")
    segments = daily_deltas.withColumns(
        {
            "depth": F.sum("change").over(day_window),
            "length": F.coalesce(
                F.datediff(F.lead("day").over(day_window), "day"), F.lit(0)
            ),
        }
    )
    depth, length = F.col("depth"), F.col("length")
    return segments.groupBy(key).agg(
        F.sum("opened").alias("period_count"),
        F.min("day").alias("first_day"),
        F.date_sub(F.max("day"), 1).alias("last_day"),
        F.sum(F.when(depth == 0, length).otherwise(0)).alias("gap_days"),
        F.sum(F.when(depth > 1, length).otherwise(0)).alias("overlap_days"),
    )


def merge_sessions(sessions: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge sessions with the same key that overlap or are at most ``gap`` apart.

    The input and output schema is ``(key, start, end, events, last_event)``, where ``last_event``
    is the highest event ID at ``end``. A single event counts as a session. Merging incrementally
    gives the same result as merging in one batch, so late events can be added at any time.
    """
    session_aggs = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("events").alias("events"),
        F.max(F.struct("end", "last_event"))["last_event"].alias("last_event"),
    ]
    # Sessions starting in the same bucket are less than `gap` apart, so they can be pre-merged.
    buckets = sessions.groupBy(key, time_bucket(F.col("start"), gap).alias("slot")).agg(
        *session_aggs
    )
    window = Window.partitionBy(key).orderBy("slot")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = buckets.withColumn("opens", F.col("start") > prev_max_end + F.lit(gap))
    sessionized = flagged.withColumn("session", F.count_if("opens").over(window))
    return sessionized.groupBy(key, "session").agg(*session_aggs).drop("session")


def with_nearby_events(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    id_col: str,
    radius: timedelta,
) -> DataFrame:
    """Add ``event_count`` and ``first_event`` for same-key events within ``radius`` of each anchor.

    Bounds are inclusive. The first event is the earliest, with ties broken by lowest ID. The rows
    of ``anchors`` must be distinct.

    This avoids a range join between anchors and events. With time buckets twice the radius wide,
    each anchor's range spans the suffix of one bucket and the prefix of the next, and both parts
    are computed from running aggregates within the bucket.
    """
    event_counts = events.groupBy(key, F.col(time_col).alias("_at")).agg(
        F.count("*").alias("_events"), F.min(id_col).alias("_id")
    )
    bounds = F.array(
        F.struct(
            (F.col(time_col) - F.lit(radius)).alias("_at"), F.lit(-1).alias("_side")
        ),
        F.struct(
            (F.col(time_col) + F.lit(radius)).alias("_at"), F.lit(1).alias("_side")
        ),
    )
    endpoints = anchors.select(
        key, F.struct(*anchors.columns).alias("_anchor"), F.inline(bounds)
    )
    timeline = union_by_name(
        [event_counts.withColumn("_side", F.lit(0)), endpoints]
    ).withColumn("_slot", time_bucket(F.col("_at"), 2 * radius))

    bucket_window = Window.partitionBy(key, "_slot").rowsBetween(
        Window.unboundedPreceding, 0
    )
    asc_window = bucket_window.orderBy("_at", "_side")
    desc_window = bucket_window.orderBy(F.desc("_at"), F.desc("_side"))
    event = F.when(F.col("_side") == 0, F.struct("_at", "_id"))
    aggs = {"_count": F.sum("_events"), "_first": F.min(event)}
    running_aggs = timeline.withColumns(
        {
            name: F.when(F.col("_side") > 0, agg.over(asc_window)).otherwise(
                agg.over(desc_window)
            )
            for name, agg in aggs.items()
        }
    )
    anchor_stats = (
        running_aggs.filter(F.col("_side") != 0)
        .groupBy("_anchor")
        .agg(
            F.coalesce(F.sum("_count"), F.lit(0)).alias("event_count"),
            F.min("_first")["_id"].alias("first_event"),
        )
    )
    return anchor_stats.select("_anchor.*", "event_count", "first_event")
