"""The corpus operators with their production settings, as functions of `(spark, data_dir)`.

`data_dir` contains `documents.parquet` and, for the operators that read them, `labels.parquet` and `embeddings.parquet`.
"""

import hashlib
import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    transform,
)

from postingflow.llm import (
    bpe,
    chat_trees,
    clustering,
    filter_audit,
    jaccard_join,
    language_id,
    language_model,
    mixing,
    quality_classifier,
    quality_rules,
    substring_dedup,
    suffix_dedup,
)
from postingflow.llm.arrays import WORD_PATTERN
from postingflow.sources import files

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY_SCORE = 0.3
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

_TASK_BYTES = 1 << 20


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{table}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if there are too few file splits for the cores, as text processing is slow."""
    path = posixpath.join(data_dir, "documents.parquet")
    docs = spark.read.parquet(path)
    n_tasks = files.get_size_bytes(spark, path) // _TASK_BYTES
    n_cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(min(n_tasks, n_cores))
        if 1 < n_tasks < 4 * n_cores and len(docs.inputFiles()) < n_cores
        else docs
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "labels").select("doc_id", "quality")


def read_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Read the multilingual vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def held_out(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id, cast to string, falls in `fold`. Rows with a null id are always held out."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % n_folds == fold, lit(True)
    ).alias("held_out")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated probability of being good. A fifth of the labels is held out."""
    docs = read_documents(spark, data_dir).select("doc_id", held_out(5, 0), "text")
    scored = quality_classifier.score_quality(
        docs, read_labels(spark, data_dir).filter(~held_out(5, 0))
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents is held out."""
    docs = read_documents(spark, data_dir)
    return language_id.fit(docs.filter(~held_out(3, 1))).predict(
        docs.select("doc_id", held_out(3, 1), "text")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using 5-word shingles and a Jaccard similarity of at least 75%."""
    return jaccard_join.near_duplicate_groups(read_documents(spark, data_dir))


def likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a corpus language model. A seventh of the documents is held out."""
    docs = read_documents(spark, data_dir).select("doc_id", held_out(7, 2), "text")
    return language_model.score_likelihood(docs, training=~col("held_out"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the quality rules calibrated for its language."""
    docs = read_documents(spark, data_dir).select("doc_id", "lang", "text")
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = quality_rules.evaluate_quality(docs, read_labels(spark, data_dir))
    return evaluated.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("reasons"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return each document's removal counts and a digest of the remaining bytes."""
    deduplicated = suffix_dedup.remove_repeated_bytes(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return each document's removal count and a digest of the remaining words."""
    deduplicated = substring_dedup.remove_repeated_windows(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    remaining_words = concat_ws(" ", regexp_extract_all("text", lit(WORD_PATTERN), 0))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(remaining_words, 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document in a mixture weighted by `SOURCE_WEIGHTS`."""
    plan = mixing.plan_mixture(
        read_documents(spark, data_dir).select("doc_id", "source", "text"),
        SOURCE_WEIGHTS,
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "rate", "copies"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return bpe.round_trip(docs, read_vocabulary(tokenizer_dir)).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def conversation_digests(turns: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Format `turns` as prefix trees, decode them, and return digests of each conversation's turns and loss text."""
    decoded = chat_trees.decode_conversations(
        chat_trees.format_trees(turns, vocabulary), vocabulary
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return decoded.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's k-means cluster (k=40, 5 iterations), with the inertias and a digest of the centroid."""
    result = clustering.cluster_vectors(
        read_input(spark, data_dir, "embeddings").select("vec_id", "embedding")
    )
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in result.centroids
    ]
    return result.assignments.select(
        "*",
        clustering.lookup_by_cluster(result.inertias, "long").alias("cluster_inertia"),
        lit(str(sum(result.inertias))).try_cast("long").alias("inertia"),
        clustering.lookup_by_cluster(digests, "string").alias("centroid_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source, what each of the five cleaning filters removes at each step of all 120 filter orderings."""
    return filter_audit.audit_filters(
        read_documents(spark, data_dir), read_input(spark, data_dir, "labels")
    )
