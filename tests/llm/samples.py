"""Small synthetic corpora, including edge cases that every operator must handle."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import create_df

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "block bucket cell count digest first gram kept key n_tokens n_words node probability rank"
    " removed root sampled seed size spans start text_hash tokens topic unit votes weight"
).split()


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random words, varied enough to avoid long accidental overlaps."""
    syllables = ["ka", "lo", "mi", "ne", "ru", "sé", "ta", "vo", "ßi", "do", "pa", "ñu"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    separators = (
        ".\n" if i % 36 == 35 else ". " if i % 12 == 11 else " " for i in range(n_words)
    )
    return "".join(map(str.__add__, words, separators)).rstrip(" .\n") + "."


def mutate_text(rng: random.Random, text: str, n_changes: int) -> str:
    """Return the text with ``n_changes`` randomly chosen words replaced."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = generate_text(rng, 1).rstrip(".")
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null/empty/blank texts, null/negative/duplicate ids and a duplicate row."""
    rng = random.Random(99)
    text_a = generate_text(rng, 40)
    text_b = generate_text(rng, 40)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t\n"),
        (9004, "\0 😀 İ   ǅ"),
        (9005, text_a),
        (9005, text_a),
        (9006, text_b),
        (9006, f"{generate_text(rng, 20)}\n{text_b}"),
        (None, text_a),
        (None, generate_text(rng, 40)),
        (None, None),
        (-7, generate_text(rng, 15)),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def documents(spark, rows, n_partitions: int = 3) -> DataFrame:
    """Build a repartitioned ``(doc_id, text[, lang, source])`` DataFrame with `CLASHING_COLUMNS`."""
    df = create_df(
        spark, "doc_id bigint, text string, lang string, source string", rows
    )
    return with_clashing_columns(df).repartition(n_partitions)


def read_sample_rows(
    data_dir: str, table_name: str = "documents", *columns: str
) -> list[tuple]:
    """Read the given columns of a sample table as tuples, defaulting to the first two."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*table.select(columns or [0, 1]).to_pydict().values(), strict=True))


def last_if_null(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id
