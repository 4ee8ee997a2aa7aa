"""Corpus pipeline from raw documents to token ids: filter, deduplicate documents and passages, mix and encode.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but
the last return exactly the columns of the documents table, so any extra columns are dropped,
regardless of name. Every stage accepts empty input, and long texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from postingflow.llm import bpe, jaccard_join, mixing, quality_rules, substring_dedup
from postingflow.llm.queries import (
    DOCUMENT_COLUMNS,
    SOURCE_WEIGHTS,
    read_documents,
    read_labels,
    read_vocabulary,
)
from postingflow.session import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Duplicate rows get the same result."""
    return quality_rules.drop_low_quality(
        docs.select(*DOCUMENT_COLUMNS), read_labels(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping the row with the lowest id (nulls last) in each group."""
    return jaccard_join.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a repeated 35-word window, recompute `n_chars`, and drop rows with no words left."""
    deduplicated_df = substring_dedup.remove_repeated_windows(
        docs.select(*DOCUMENT_COLUMNS)
    )
    non_empty_df = deduplicated_df.filter(col("n_removed") < col("n_words"))
    return non_empty_df.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times, preserving its id, to match the target source weights.

    A null source is treated as a separate source, and rows with no words are excluded.
    """
    return mixing.mix_sources(docs.select(*DOCUMENT_COLUMNS), SOURCE_WEIGHTS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text of every row, including duplicates, with token `ids` and `n_tokens`. Null text has no tokens."""
    return bpe.encode(docs.select(*DOCUMENT_COLUMNS), read_vocabulary())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        path = new_scratch_path(spark, name)
        result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs
