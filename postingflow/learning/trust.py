"""Score job trustworthiness with a sparse logistic regression on words and traits, trained on labeled jobs."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count_if,
    exp,
    lit,
    when,
    xxhash64,
)

from postingflow.functions.text import words
from postingflow.learning import features, linear
from postingflow.learning.scam_signals import traits
from postingflow.rules import SCAM, TRUSTED

MIN_TRUST_SCORE = 40
NEUTRAL_SCORE = 50.0


def job_terms(
    jobs: DataFrame, raw_jobs: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return each job's hash, `passthrough_cols` and `terms`: description unigrams and bigrams, title words and traits."""
    tokens = col("tokens")
    terms = (
        tokens,
        features.word_ngrams(tokens, 2),
        features.prefixed_words("title"),
        traits(),
    )
    tokenized = features.with_text(jobs, raw_jobs).withColumn(
        "tokens", words(col("text"))
    )
    return linear.with_term_vector(tokenized, *terms).select(
        "job_hash", *passthrough_cols, "terms"
    )


def _training_examples(labeled_terms: DataFrame) -> DataFrame:
    return labeled_terms.filter(col("label").isNotNull() & ~features.is_held_out())


def training_data_checksum(labeled_terms: DataFrame) -> int:
    """Return a checksum of the examples `train` would use, to detect changes in the training data."""
    return (
        _training_examples(labeled_terms)
        .agg(bit_xor(xxhash64("job_hash", "label", linear.buckets())))
        .first()[0]
        or 0
    )


def train(labeled_terms: DataFrame) -> DataFrame:
    """Fit term weights on the rows that have a `label` and are not in the holdout set.

    Regularization strength scales as 1 / sqrt(sample size), like the standard error of a term's effect.
    """

    def make_estimator(num_examples: int) -> LogisticRegression:
        reg_param = 0.7 / math.sqrt(num_examples)
        return LogisticRegression(
            labelCol="target",
            family="binomial",
            elasticNetParam=0.9,
            regParam=reg_param,
            maxIter=30,
            tol=1e-4,
        )

    target = (col("label") == TRUSTED).cast("double")
    return linear.fit(
        _training_examples(labeled_terms).withColumn("target", target), make_estimator
    )


def rate(terms: DataFrame, weights: DataFrame) -> DataFrame:
    """Replace `terms` with `trust_score`, the percent probability that a job is genuine, and `trust_classification`."""
    probability_pct = F.round(100 / (1 + exp(-col("prediction"))), 2)
    return (
        linear.predict(terms, weights)
        .withColumn("trust_score", coalesce(probability_pct, lit(NEUTRAL_SCORE)))
        .withColumn(
            "trust_classification",
            when(col("trust_score") >= MIN_TRUST_SCORE, TRUSTED).otherwise(SCAM),
        )
        .drop("prediction")
    )


def held_out_quality(scored: DataFrame) -> dict[str, float | None]:
    """Return the job count per label and the ROC AUC on the holdout set, counting ties as half.

    Scores have two decimals, so the collected histogram has at most 10,001 rows.
    """
    histogram = (
        scored.filter(features.is_held_out())
        .groupBy("trust_score")
        .agg(count_if(col("label") == TRUSTED), count_if(col("label") == SCAM))
    )
    num_trusted = num_scams = u_statistic = 0
    for _, trusted_in_bin, scams_in_bin in sorted(histogram.collect()):
        u_statistic += trusted_in_bin * (num_scams + scams_in_bin / 2)
        num_trusted += trusted_in_bin
        num_scams += scams_in_bin
    return {
        "trusted": num_trusted,
        "scams": num_scams,
        "auc": (
            u_statistic / (num_trusted * num_scams)
            if num_trusted and num_scams
            else None
        ),
    }
