"""Estimate a job's annual pay with a sparse linear regression on the log of disclosed pay.

Seniority, region and skills affect pay multiplicatively rather than additively. The log scale also
limits the influence of the few amounts in other currencies that are mislabeled as dollars.
"""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    log,
    percentile_approx,
    rint,
    when,
)

from postingflow.functions.identity import employer_key
from postingflow.functions.labels import experience_level
from postingflow.functions.salary import usd_midpoint
from postingflow.functions.text import fold, words
from postingflow.learning import features, linear

_MAX_LOG_PAY = math.log(1e12)


def job_terms(jobs: DataFrame, raw_jobs: DataFrame) -> DataFrame:
    """Return each job's hash, `stated_pay` in US dollars and `terms`, which use no salary or score column."""
    categorical_features = {
        "employer": employer_key(col("company_name")),
        "feed": col("source"),
        "stored level": fold(col("experience_level")),
        "title level": experience_level(col("title")),
    }
    with_terms = linear.with_term_vector(
        features.with_text(jobs, raw_jobs),
        words(col("text")),
        features.prefixed_words("title"),
        features.prefixed_words("location"),
        features.prefixed_values(categorical_features),
    )
    pay = usd_midpoint(col("salary_min"), col("salary_max"), col("salary_currency"))
    return with_terms.select("job_hash", pay.alias("stated_pay"), "terms")


def train(terms: DataFrame) -> DataFrame:
    """Fit term weights on the rows that have a finite `stated_pay` and are not in the holdout set."""

    def make_estimator(num_examples: int) -> LinearRegression:
        reg_param = 0.5 / math.sqrt(num_examples)
        return LinearRegression(
            labelCol="target",
            elasticNetParam=0.9,
            regParam=reg_param,
            solver="l-bfgs",
            maxIter=30,
        )

    train_df = terms.filter((col("stated_pay") < math.inf) & ~features.is_held_out())
    return linear.fit(train_df.withColumn("target", log("stated_pay")), make_estimator)


def estimate(terms: DataFrame, weights: DataFrame) -> DataFrame:
    """Predict each job's `estimated_pay` in whole US dollars; null only if `weights` is empty."""
    log_pay = col("prediction")
    clipped_log_pay = (
        when(log_pay < 0, 0.0)
        .when(log_pay > _MAX_LOG_PAY, _MAX_LOG_PAY)
        .otherwise(log_pay)
    )
    return linear.predict(terms, weights).select(
        "job_hash",
        "stated_pay",
        features.is_held_out().alias("held_out"),
        rint(exp(clipped_log_pay)).alias("estimated_pay"),
    )


def evaluate_holdout(predictions: DataFrame) -> dict[str, float | None]:
    """Return the holdout mean absolute error of the model and of a baseline that predicts the training median."""
    pay = col("stated_pay")
    train_median = (
        predictions.filter(~features.is_held_out())
        .agg(percentile_approx(pay, 0.5))
        .scalar()
    )
    holdout_df = predictions.filter(features.is_held_out()).withColumn(
        "median", train_median
    )
    metrics = holdout_df.agg(
        count(pay).alias("jobs"),
        avg(F.abs(pay - col("estimated_pay"))).alias("mean_error"),
        avg(F.abs(pay - col("median"))).alias("median_guess_error"),
    )
    return metrics.first().asDict()
