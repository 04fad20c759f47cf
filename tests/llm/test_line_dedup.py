"""Test line, paragraph and sentence deduplication against brute force on synthetic text."""

import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, tuples
from tests.llm.samples import (
    documents,
    last_if_null,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from wardloom.llm import jobs
from wardloom.llm.line_dedup import LINES, PARAGRAPHS, SENTENCES, remove_repeated_units

COPYRIGHT_NOTICE = "All rights to this made-up text are reserved by its author."
UNIT_DELIMITER_PATTERNS = {
    LINES: r"\n+",
    PARAGRAPHS: r"(?s)(?<=.)\n\n+",
    SENTENCES: r"(?a)[.!?](?=\s)[^\S\n]*\n*|\n+",
}


def flag_duplicate_units(doc_id, text, unit, seen):
    bounds = sorted(
        {
            0,
            len(text),
            *(
                match.end()
                for match in re.finditer(UNIT_DELIMITER_PATTERNS[unit], text)
            ),
        }
    )
    for start, end in zip(bounds, bounds[1:], strict=False):
        normalized = " ".join(text[start:end].lower().split())
        yield normalized in seen, start, end, seen.setdefault(normalized, doc_id)


def brute_force_dedup(rows, unit=SENTENCES, min_chars=50):
    seen_units, seen_lines, results = {}, {}, {}
    for row in sorted(set(rows), key=lambda row: last_if_null(row[0])):
        doc_id, text, removals = row[0], row[1] or "", []
        # For each character to remove, record the duplicate line or unit it belongs to.
        marks = [None] * len(text)
        lines = flag_duplicate_units(
            doc_id, text, LINES if unit == SENTENCES else unit, seen_lines
        )
        for is_duplicate, start, end, first_doc_id in lines:
            if is_duplicate and text[start:end].strip():
                marks[start:end] = [(False, end - start, start, first_doc_id)] * (
                    end - start
                )
        for is_duplicate_run, (*run,) in groupby(
            flag_duplicate_units(doc_id, text, unit, seen_units), lambda x: x[0]
        ):
            for _, start, end, first_doc_id in run:
                if is_duplicate_run and (
                    run[-1][2] - run[0][1] >= min_chars or marks[start]
                ):
                    marks[start:end] = [(True, end - start, start, first_doc_id)] * (
                        end - start
                    )
        for is_removed, (*span,) in groupby(
            range(len(text)), lambda pos: bool(marks[pos])
        ):
            if is_removed:
                start, end = span[0], span[-1] + 1
                longest = max(marks[start:end])
                end -= start > 0 and text[start - 1] != "\n" == text[end - 1]
                removals.append((start, end, longest[3]))
        bounds = [
            0,
            *(offset for removal in removals for offset in removal[:2]),
            len(text),
        ]
        deduped_text = "".join(
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )
        results[row] = doc_id, deduped_text, len(text) - len(deduped_text), removals
    return [results[row] for row in rows]


@pytest.mark.parametrize(
    ("unit", "min_chars"), [(SENTENCES, 50), (LINES, 1), (PARAGRAPHS, 20)]
)
def test_dedup_matches_brute_force(shuffling, unit, min_chars):
    def make_text(n_parts):
        return "".join(
            rng.choice(parts) + rng.choice([" ", "\n", "\n\n"]) for _ in range(n_parts)
        )

    rng = random.Random(1)
    parts = [generate_text(rng, rng.randint(1, 9)) for _ in range(80)]
    parts += [
        COPYRIGHT_NOTICE,
        f" {COPYRIGHT_NOTICE.upper()}\r",
        COPYRIGHT_NOTICE.replace(" ", " \t"),
        "v1.2",
        "😀" * 20,
    ]
    rows = [(doc_id, make_text(rng.randint(1, 9))) for doc_id in range(40)]
    rows += [(50, make_text(40_000)), *edge_case_rows()[:7], (None, COPYRIGHT_NOTICE)]
    result = remove_repeated_units(documents(shuffling, rows), unit, min_chars)
    assert_same_rows(result, brute_force_dedup(rows, unit, min_chars))


def test_removes_inline_duplicate_passage_and_keeps_short_repeats(spark):
    passage = f"It starts here. {COPYRIGHT_NOTICE} No."
    rows = [
        (1, f"Yes. {passage}"),
        (2, f"Yes. Then {passage}\nThe end."),
        (3, "No. Yes."),
    ]
    result = remove_repeated_units(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(
        result, [rows[0], (2, "Yes. Then It starts here. \nThe end."), rows[2]]
    )


@pytest.mark.parametrize("unit", [SENTENCES, LINES, PARAGRAPHS])
def test_keeps_only_first_occurrence_of_short_footer(spark, unit):
    footers = ["All rights reserved.", "Thanks. Come again!", "©"]
    rows = [(i, f"Page {i}\n\n{footers[i % 3]}") for i in range(300)]
    expected = [(*row, []) for row in rows[:3]]
    expected += [(i, f"Page {i}\n\n", [i % 3]) for i in range(3, 300)]
    result = remove_repeated_units(documents(spark, rows), unit)
    assert_same_rows(result.select("doc_id", "text", "removed.kept_in"), expected)


def test_removes_short_duplicate_lines_and_preserves_adjacent_lines(spark):
    cases = [
        (
            "One. Yes.\n \nBye. See you.\nMenu\nMenu",
            "One. Yes.\n \nBye. See you.\nMenu\n",
        ),
        (
            "Two. Yes.\nBYE.  See you.\r\nmenu\n \nYes. Three.",
            "Two. Yes.\n \nYes. Three.",
        ),
        ("Bye.\u00a0See you.\nFour. Bye. See you.", "Four. Bye. See you."),
        ("Yes.\nGo.\u00a0Now.\nYes.\nGo. Now.", "Yes.\nGo.\u00a0Now.\n"),
    ]
    rows, expected = (list(enumerate(column)) for column in zip(*cases, strict=True))
    result = remove_repeated_units(documents(spark, rows))
    assert_same_rows(result.select("doc_id", "text"), expected)
    assert_same_rows(result, brute_force_dedup(rows))


def test_rank_takes_precedence_over_doc_id(spark):
    rows = [
        (1, COPYRIGHT_NOTICE, None, None),
        (2, COPYRIGHT_NOTICE, None, "b"),
        (3, f"Hi\n{COPYRIGHT_NOTICE}", None, "a"),
    ]
    result = remove_repeated_units(documents(spark, rows), rank=F.col("source"))
    removals = [(0, len(COPYRIGHT_NOTICE), 3)]
    expected = [
        (1, "", removals),
        (2, "", removals),
        (3, f"Hi\n{COPYRIGHT_NOTICE}", []),
    ]
    assert_same_rows(result.select("doc_id", "text", "removed"), expected)


def test_keeps_shared_line_exactly_once_when_doc_ids_collide(spark):
    result = remove_repeated_units(
        documents(spark, [(1, f"a\n{COPYRIGHT_NOTICE}"), (1, f"b\n{COPYRIGHT_NOTICE}")])
    )
    assert_same_rows(result.select("removed_chars"), [(0,), (len(COPYRIGHT_NOTICE),)])


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert tuples(remove_repeated_units(documents(spark, rows))) == tuples(
        brute_force_dedup(rows)
    )


def test_job_matches_brute_force(spark, sample_dir):
    assert_same_rows(
        jobs.line_dedup(spark, sample_dir),
        brute_force_dedup(read_sample_rows(sample_dir)),
    )
