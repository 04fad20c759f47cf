"""Score text quality with weak supervision: rules vote or abstain, and a label model weights them.

Requiring every rule to pass would reject good texts with a single anomaly. Instead, each rule's
accuracy is estimated from agreement between rules (`label_model`), and texts are filtered by their
posterior probability of being good. Signals use only column expressions; texts are never shuffled.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.llm.corpus import (
    DOC_KEY,
    WORD_PATTERN,
    evaluate_once,
    key_columns,
    text_or_empty,
    anti_join_by_key,
)
from wardloom.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from wardloom.llm.runtime import store

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

# Matches a run of plain lowercase words. Collapsing it to one letter preserves the counts below.
_PLAIN_TEXT_PATTERN = "[a-z][a-z ]*[a-z]"
_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_non_letters": r"[^a-z\x20\x09-\x0D\p{L}\p{M}]",
    "n_capitals": r"\p{Lu}",
    "n_letterless_words": r"(?:^|[\x20\x09-\x0D])[^\x20\x09-\x0D\p{L}]++(?![^\x20\x09-\x0D])",
}
_SENTENCE_ENDS = tuple(".!?:\"')…”»。！？")


def vote(is_good: Column, is_bad: Column) -> Column:
    """Build a rule's vote, abstaining where neither condition is true."""
    return F.when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


def standard_rules() -> dict[str, Column]:
    """Return the default rules over `compute_text_signals` columns, for space-delimited prose."""

    def vote_on_ratio(
        numerator: str, denominator: str, good_threshold: float, bad_threshold: float
    ) -> Column:
        ratio = F.try_divide(numerator, denominator)
        return vote(ratio <= good_threshold, ratio > bad_threshold)

    n_words = F.col("n_words")
    n_distinct_words = F.col("n_distinct_words")
    has_typical_word_length = F.try_divide("word_chars", "n_words").between(3, 10)
    return {
        "length": vote(n_words >= 50, n_words < MIN_WORDS),
        "word_length": vote(has_typical_word_length, ~has_typical_word_length),
        # Vocabulary size in prose grows as a power of text length (Heaps' law).
        "vocabulary": vote(
            n_distinct_words >= n_words**0.8, n_distinct_words < n_words**0.6
        ),
        "symbols": vote_on_ratio("n_symbols", "n_words", 0.02, 0.1),
        "non_letters": vote_on_ratio("n_non_letters", "word_chars", 0.1, 0.2),
        "letterless_words": vote_on_ratio("n_letterless_words", "n_words", 0.05, 0.2),
        "capitals": vote_on_ratio("n_capitals", "word_chars", 0.1, 0.4),
        "open_lines": vote_on_ratio("n_open_lines", "n_lines", 0.05, 0.5),
        "repeated_lines": vote_on_ratio("n_dup_lines", "n_lines", 0, 0.3),
        "repeated_words": vote_on_ratio("n_repeat_words", "n_words", 0.05, 0.2),
    }


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return `DOC_KEY` and counts over each full text. All counts are zero for null or empty texts.

    ``word_chars`` counts the code points in words, and ``n_lines`` the lines containing a word. Of
    those lines, ``n_dup_lines`` duplicate an earlier line and ``n_open_lines`` lack terminal
    punctuation. ``n_repeat_words`` counts the words covered by repeated n-grams of length
    `REPEAT_WINDOW`.
    """

    def compute_word_stats(words: Column) -> Column:
        return evaluate_once(
            F.transform(words, lambda word: F.xxhash64(word)),
            lambda hashes: _counts_struct(
                n_words=F.size(words),
                word_chars=F.length(F.concat_ws("", words)),
                n_distinct_words=F.size(F.array_distinct(hashes)),
                n_repeat_words=_count_repeated_words(
                    words, _candidate_repeat_starts(hashes)
                ),
            ),
        )

    def count_pattern_matches(collapsed: Column) -> Column:
        return _counts_struct(
            **{
                key: F.regexp_count(collapsed, F.lit(_COUNT_PATTERNS[key]))
                for key in _COUNT_PATTERNS
            }
        )

    def compute_line_stats(lines: Column) -> Column:
        def is_unterminated(line: Column) -> Column:
            return ~F.right(F.rtrim(line, F.lit(" \t\r")), F.lit(1)).isin(
                *_SENTENCE_ENDS
            )

        return _counts_struct(
            n_lines=F.size(lines),
            n_dup_lines=F.size(lines) - F.size(F.array_distinct(lines)),
            n_open_lines=F.size(F.filter(lines, is_unterminated)),
        )

    text = text_or_empty()
    return docs.select(
        *key_columns(),
        evaluate_once(
            F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_word_stats
        ).alias("words"),
        evaluate_once(
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
            compute_line_stats,
        ).alias("lines"),
        evaluate_once(
            F.regexp_replace(text, _PLAIN_TEXT_PATTERN, "a"), count_pattern_matches
        ).alias("matches"),
    ).select(*DOC_KEY, "words.*", "lines.*", "matches.*")


def _counts_struct(**counts: Column) -> Column:
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _filter_adjacent_duplicates(
    sorted_entries: Column, key_func: Callable[[Column], Column]
) -> Column:
    """Keep the entries of a sorted array whose ``key_func`` value matches an adjacent entry's."""

    def keep_duplicates(entries: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            return key_func(entry).isin(
                *(key_func(F.get(entries, index + offset)) for offset in (-1, 1))
            )

        return F.filter(entries, has_duplicate)

    return evaluate_once(sorted_entries, keep_duplicates)


def _candidate_repeat_starts(hashes: Column) -> Column:
    """Return the start indices of word n-grams with duplicate hashes, or null if there are none."""

    def hash_ngram(start: Column) -> Column:
        return F.hash(
            hashes[start],
            *(hashes[start + offset] for offset in range(1, REPEAT_WINDOW)),
        )

    def find_duplicate_starts(ngram_hashes: Column) -> Column:
        # Pack the hash and start index into one long, since primitives sort much faster than structs.
        packed = F.transform(
            ngram_hashes, lambda ngram_hash, start: ngram_hash * F.lit(2**32) + start
        )
        duplicates = _filter_adjacent_duplicates(
            F.sort_array(packed), lambda entry: F.shiftright(entry, 32)
        )
        has_duplicates = F.size(F.array_distinct(ngram_hashes)) < F.size(ngram_hashes)
        return F.when(
            has_duplicates,
            F.transform(duplicates, lambda entry: F.pmod(entry, F.lit(2**32))),
        )

    ngram_hashes = F.transform(
        F.sequence(F.lit(0), F.size(hashes) - REPEAT_WINDOW), hash_ngram
    )
    return F.when(
        F.size(hashes) > REPEAT_WINDOW,
        evaluate_once(ngram_hashes, find_duplicate_starts),
    ).cast("array<int>")


def _count_repeated_words(words: Column, candidates: Column) -> Column:
    """Count the words covered by repeated n-grams starting at ``candidates``, excluding hash collisions."""

    def build_ngram(start: Column) -> Column:
        ngram = F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(ngram.alias("run"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_newly_covered), F.lit(0), lambda acc, x: acc + x
        )

    repeated = _filter_adjacent_duplicates(
        F.sort_array(F.transform(candidates, build_ngram)), lambda entry: entry.run
    )
    return F.coalesce(
        evaluate_once(F.sort_array(repeated.start), count_covered_words), F.lit(0)
    )


def score_quality(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return `compute_text_signals` for each row, plus ``votes``, ``quality`` and a ``kept`` flag.

    ``base_failed`` flags texts that are rejected regardless of votes: those with fewer than
    `MIN_WORDS` words (including null and empty texts), or with more than `MAX_REPEATED_PERCENT` of
    their words in repeated n-grams. Any other text is ``kept`` if its ``quality`` is greater than
    or equal to ``min_probability``.

    The model is fitted on all rows, including duplicates. Ids may be null and texts may be any
    length. Other columns are ignored, and empty input produces an empty result.
    """
    rules = standard_rules() if rules is None else rules
    votes = F.struct(*(rule.alias(name) for name, rule in rules.items()))
    with_votes = store(compute_text_signals(docs)).withColumn("votes", votes)
    model = LabelModel.fit(with_votes.select("votes.*"))
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    scored = with_votes.withColumns(
        {"quality": model.posterior(F.col("votes")), "base_failed": base_failed}
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
    )


def drop_low_quality(docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Return the rows that pass `score_quality`, preserving all input columns."""
    scored = score_quality(docs, min_probability=min_probability)
    return anti_join_by_key(docs, scored.filter(~F.col("kept")))
