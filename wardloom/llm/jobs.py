"""Jobs that run each corpus operator on a directory of tables and return a per-document report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.llm.corpus import read_corpus_table
from wardloom.llm.decontamination import find_benchmark_overlaps
from wardloom.llm.jaccard_join import find_similar_groups
from wardloom.llm.line_dedup import remove_repeated_units
from wardloom.llm.mixing import plan_mixture
from wardloom.llm.quality import score_quality
from wardloom.llm.secret_scan import SHAPE_KINDS, find_secrets
from wardloom.llm.suffix_dedup import remove_repeated_strings
from wardloom.llm.token_files import read_token_files, write_token_files
from wardloom.sources.storage import resolve_output_folder


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and sentences already seen earlier in the corpus, and report their positions."""
    return remove_repeated_units(_read_documents(spark, data_dir))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, and report per-document statistics."""
    return remove_repeated_strings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word trigram sets have a Jaccard similarity of at least 0.9."""
    groups = find_similar_groups(_read_documents(spark, data_dir), n=3, threshold=0.9)
    return groups.select("doc_id", "n_shingles", "component_id", "group_size")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every overlap between a document and a benchmark item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_overlaps(_read_documents(spark, data_dir), benchmark).drop(
        "text_hash"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's secrets; ``base_sha256`` hashes the pattern-matched spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SHAPE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*SHAPE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main counts, probability of being good, and keep/drop decision."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_docs = score_quality(_read_documents(spark, data_dir))
    return scored_docs.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality"
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half the corpus by word count, flattening the source, language and topic mix."""
    return plan_mixture(_read_documents(spark, data_dir)).drop("text_hash")


def token_blocks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token shards, then read them back to report on each document."""
    return export_tokens(_read_documents(spark, data_dir), out_dir)


def export_tokens(docs: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write shards to ``<out_dir>/tokens``; return each document's offset, length and checksum."""
    tokens_dir = f"{resolve_output_folder(docs.sparkSession, out_dir)}/tokens"
    write_token_files(docs, tokens_dir)
    exported_docs = read_token_files(docs.sparkSession, tokens_dir)
    return exported_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
