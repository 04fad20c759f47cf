"""Deduplicate lines, paragraphs or sentences across a corpus by content hash."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardloom.llm import arrays
from wardloom.llm.corpus import (
    DOC_KEY,
    MAX_LONG,
    evaluate_once,
    key_columns,
    text_or_empty,
)
from wardloom.llm.runtime import Batches, map_batches, store
from wardloom.operators.skew import salted_join
from wardloom.sources.storage import release_checkpoints

# Patterns that split a text into units losslessly.
PARAGRAPHS = r"(?s).+?(?:\n{2,}|\z)"
LINES = r"(?!\z)[^\n]*+\n*"
# Lines split further at sentence boundaries, to detect duplicates embedded mid-line.
SENTENCES = r"(?!\z)(?:[^.!?。\n]++|[.!?](?!\s))*+[.!?。]?[^\S\n]*\n*"

_RESULT_SCHEMA = "doc_id long, text string, removed array<struct<start: long, end: long, kept_in: long>>"


def remove_repeated_units(
    docs: DataFrame,
    unit_pattern: str = SENTENCES,
    min_chars: int = 50,
    rank: Column | None = None,
) -> DataFrame:
    """Deduplicate the text units matched by ``unit_pattern``, keeping each first occurrence.

    Units are compared after lowercasing, collapsing whitespace and trimming. Occurrences are
    ordered by ``rank`` (an expression over ``docs``, such as source priority), then ``doc_id``,
    then position, with nulls last.

    Duplicates of a full non-blank line (or paragraph, with `PARAGRAPHS`) are removed regardless of
    length. Partial lines and blank lines can match by chance, so they are removed only within a run
    of consecutive duplicates totalling at least ``min_chars`` characters. A removal that starts
    mid-line preserves the trailing newline.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``removed_chars``, and the
    ``removed`` spans. Each span has ``start`` and ``end`` code point offsets into the original
    text, and ``kept_in``, the id of the document that retains the span's longest unit.

    Null texts become empty and long texts are not truncated. Rows with the same id and text are
    treated as one document and get the same result. Different texts with the same id are ordered by
    hash. Other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select(
        F.struct(*key_columns()).alias("key"),
        (F.lit(0) if rank is None else rank).alias("rank"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    unit_array = F.regexp_extract_all("text", F.lit(unit_pattern), 0)
    units = store(
        _with_digests(
            texts.select(
                "key.*", "rank", F.inline(evaluate_once(unit_array, _build_passages))
            )
        )
    )
    first_occurrences = store(_find_first_occurrences(units))
    runs = store(_find_duplicate_runs(units, first_occurrences, min_chars))
    release_checkpoints(units, first_occurrences)

    docs_with_runs = texts.join(runs, "key", "left").select(
        "key.doc_id", unit_array.alias("units"), "runs"
    )
    span_lengths = F.transform("removed", lambda span: span.end - span.start)
    removed_chars = F.aggregate(
        span_lengths, F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    deduplicated = map_batches(docs_with_runs, _remove_runs, _RESULT_SCHEMA)
    return deduplicated.select(
        "doc_id", "text", removed_chars.alias("removed_chars"), "removed"
    )


def _build_passages(units: Column) -> Column:
    """Build a passage struct for each unit and each multi-unit line.

    A passage spans ``n_units`` units from index ``at``; ``whole`` is true if it covers a full line.
    """

    def is_line_start(index: Column) -> Column:
        return (index == 0) | F.get(units, index - 1).endswith("\n")

    def is_line_end(index: Column) -> Column:
        return (index == F.size(units) - 1) | units[index].endswith("\n")

    def build_passage(
        text: Column, index: Column, n_units: Column, is_full_line: Column
    ) -> Column:
        fields = {"unit": text, "at": index, "n_units": n_units, "whole": is_full_line}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def build_unit_passage(unit: Column, index: Column) -> Column:
        return build_passage(
            unit, index, F.lit(1), is_line_start(index) & is_line_end(index)
        )

    def build_line_passage(first: Column, last: Column) -> Column:
        n_units = last - first + 1
        text = F.array_join(F.slice(units, first + 1, n_units), "")
        return build_passage(text, first, n_units, F.lit(True))

    indices = F.transform(units, lambda _, index: index)
    lines = F.zip_with(
        F.filter(indices, is_line_start),
        F.filter(indices, is_line_end),
        build_line_passage,
    )
    return F.concat(
        F.transform(units, build_unit_passage),
        F.filter(lines, lambda line: line.n_units > 1),
    )


def _with_digests(units: DataFrame) -> DataFrame:
    # The pattern skips single spaces, which are by far the most common case and need no replacement.
    normalized = F.trim(F.regexp_replace(F.lower("unit"), r"(?U)\s{2,}|[^\S ]", " "))
    derived_columns = {"length": F.length("unit"), "digest": F.unhex(F.md5(normalized))}
    return units.withColumns(derived_columns).drop("unit")


def _occurrence_sort_key() -> Column:
    ordinal = F.coalesce("doc_id", F.lit(MAX_LONG)).alias("ordinal")
    return F.struct(
        F.col("rank").isNull().alias("unranked"), "rank", ordinal, "text_hash", "at"
    )


def _find_first_occurrences(units: DataFrame) -> DataFrame:
    """Find each duplicated digest's first occurrence as a unit (``first``) and line (``first_whole``)."""
    digest_stats = units.groupBy("digest").agg(
        F.min(F.when(F.col("n_units") == 1, _occurrence_sort_key())).alias("first"),
        F.min(F.when(F.col("whole"), _occurrence_sort_key())).alias("first_whole"),
        F.count("*").alias("n"),
    )
    return digest_stats.filter(F.col("n") > 1).drop("n")


def _find_duplicate_passages(
    units: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Find passages that duplicate an earlier unit (``is_repeat``) or line (``is_copy``)."""
    has_text = F.col("digest") != F.unhex(F.md5(F.lit("")))
    is_duplicate_unit = (F.col("n_units") == 1) & (
        _occurrence_sort_key() != F.col("first")
    )
    is_duplicate_line = (
        F.col("whole") & has_text & (_occurrence_sort_key() != F.col("first_whole"))
    )
    source_doc_id = F.when(is_duplicate_unit, F.col("first.ordinal")).otherwise(
        F.col("first_whole.ordinal")
    )
    duplicates = salted_join(units, first_occurrences, ["digest"]).filter(
        is_duplicate_unit | is_duplicate_line
    )
    return duplicates.select(
        F.struct(*DOC_KEY).alias("key"),
        "at",
        (F.col("at") + F.col("n_units") - 1).alias("last"),
        "length",
        is_duplicate_unit.alias("is_repeat"),
        is_duplicate_line.alias("is_copy"),
        F.nullif(source_doc_id, F.lit(MAX_LONG)).alias("kept_in"),
    ).distinct()


def _find_duplicate_runs(
    units: DataFrame, first_occurrences: DataFrame, min_chars: int
) -> DataFrame:
    """Return the ``runs`` of units to remove from each affected document."""
    index = F.col("at")
    window = Window.partitionBy("key").orderBy("at", "last")
    duplicates = _find_duplicate_passages(units, first_occurrences).withColumn(
        "run", index - F.count_if("is_repeat").over(window)
    )
    run_chars = F.sum(F.when(F.col("is_repeat"), F.col("length")))
    with_run_chars = duplicates.withColumn(
        "chars", run_chars.over(Window.partitionBy("key", "run"))
    )
    to_remove = with_run_chars.filter(F.col("is_copy") | (F.col("chars") >= min_chars))

    # Merge overlapping or adjacent passages into a single run.
    previous_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_gap_flags = to_remove.withColumn("after_gap", index > previous_end + 1)
    with_run_ids = with_gap_flags.withColumn(
        "run", F.count_if("after_gap").over(window)
    )
    source_doc_id = F.max_by("kept_in", F.struct("is_repeat", "length", "at")).alias(
        "kept_in"
    )
    run = F.struct(
        F.min(index).alias("first"), F.max("last").alias("last"), source_doc_id
    ).alias("units")
    runs = with_run_ids.groupBy("key", "run").agg(run)
    return runs.groupBy("key").agg(F.sort_array(F.collect_list("units")).alias("runs"))


def _remove_runs(batches: Batches) -> Batches:
    for batch in batches:
        units = batch["units"].flatten()
        runs = batch["runs"].flatten()
        unit_offsets, run_offsets = (
            arrays.lengths_to_offsets(batch[name].value_lengths().fill_null(0))
            for name in ("units", "runs")
        )
        data, byte_offsets = arrays.get_bytes_and_offsets(units)
        char_offsets = arrays.lengths_to_offsets(pc.utf8_length(units))
        doc_starts = unit_offsets[arrays.offsets_to_run_ids(run_offsets)]
        run_starts = doc_starts + runs.field("first")
        run_ends = doc_starts + runs.field("last") + 1
        starts_mid_line = (run_starts > doc_starts) & (
            data[byte_offsets[run_starts] - 1] != ord("\n")
        )
        keep_newline = starts_mid_line & (data[byte_offsets[run_ends] - 1] == ord("\n"))

        removed_sizes = byte_offsets[run_ends] - keep_newline - byte_offsets[run_starts]
        split_points = np.column_stack(
            [byte_offsets[run_starts], byte_offsets[run_starts] + removed_sizes]
        ).ravel()
        remaining_bytes = np.concatenate(np.split(data, split_points)[::2])
        text_offsets = (
            byte_offsets[unit_offsets]
            - arrays.lengths_to_offsets(removed_sizes)[run_offsets]
        )
        spans = arrays.to_struct_array(
            start=char_offsets[run_starts] - char_offsets[doc_starts],
            end=char_offsets[run_ends] - keep_newline - char_offsets[doc_starts],
            kept_in=runs.field("kept_in"),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": arrays.to_binary_array(remaining_bytes, text_offsets).view(
                    pa.string()
                ),
                "removed": arrays.to_list_array(spans, run_offsets),
            }
        )
