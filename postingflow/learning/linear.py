"""Linear models over hashed job terms, fitted with MLlib and stored as a (`bucket`, `weight`) table.

Feature hashing bounds the model size without dropping any term, however large the vocabulary. Storing
a model as a table lets it be committed together with the scores it produced.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.feature import CountVectorizer, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array_append, concat, lit, unwrap_udt

from postingflow.session import materialize

NUM_BUCKETS = 1 << 20

# Sentinel bucket present in every job. Its weight is the intercept.
_INTERCEPT_BUCKET = -1

# Minimum document frequency: one or two examples are too few to separate a term's effect from noise.
_MIN_EXAMPLES = 3

_WEIGHTS_SCHEMA = pa.schema({"bucket": pa.int32(), "weight": pa.float64()})


def with_term_vector(df: DataFrame, *term_arrays: Column) -> DataFrame:
    """Add `terms`, a sparse binary vector with a 1 in the hash bucket of each term."""
    hashing_tf = HashingTF(
        inputCol="term_texts", outputCol="terms", numFeatures=NUM_BUCKETS, binary=True
    )
    return hashing_tf.transform(df.withColumn("term_texts", concat(*term_arrays))).drop(
        "term_texts"
    )


def buckets() -> Column:
    """Return the non-zero bucket indices of a row's `terms` vector."""
    return unwrap_udt("terms")["indices"]


def fit(examples: DataFrame, make_estimator: Callable[[int], Estimator]) -> DataFrame:
    """Fit `make_estimator(num_examples)` to predict `target` from `terms`; return its weights, empty without examples."""
    bucket_ids = (
        array_append(buckets(), _INTERCEPT_BUCKET)
        .cast("array<string>")
        .alias("buckets")
    )
    # Rebalance because the examples are a small fraction of the jobs and every iteration has per-partition overhead.
    examples = materialize(examples.select(bucket_ids, "target").hint("rebalance"))
    weights = {}
    if num_examples := examples.count():
        # Reindex the buckets in use so the optimizer can skip the empty ones.
        vectorizer = CountVectorizer(
            inputCol="buckets",
            outputCol="features",
            vocabSize=NUM_BUCKETS + 1,
            minDF=min(num_examples, _MIN_EXAMPLES),
        ).fit(examples)
        model = make_estimator(num_examples).fit(vectorizer.transform(examples))
        coefficients = model.coefficients.toArray().tolist()
        weights = {
            int(bucket): weight
            for bucket, weight in zip(vectorizer.vocabulary, coefficients, strict=True)
            if weight
        }
        weights[_INTERCEPT_BUCKET] = (
            weights.get(_INTERCEPT_BUCKET, 0.0) + model.intercept
        )
    return examples.sparkSession.createDataFrame(
        pa.table([list(weights), list(weights.values())], schema=_WEIGHTS_SCHEMA)
    )


def predict(jobs_with_terms: DataFrame, weights: DataFrame) -> DataFrame:
    """Replace `terms` with `prediction`, the intercept plus the sum of the term weights; null if `weights` is empty.

    There is at most one weight per bucket, so the weights are collected to the driver and applied without a shuffle.
    """
    bucket_weights = dict(weights.select("bucket", "weight").collect())
    intercept = lit(bucket_weights.pop(_INTERCEPT_BUCKET, None)).cast("double")
    scaler = ElementwiseProduct(
        scalingVec=Vectors.sparse(NUM_BUCKETS, bucket_weights),
        inputCol="terms",
        outputCol="weighed",
    )
    prediction = aggregate(
        unwrap_udt("weighed")["values"], intercept, lambda acc, weight: acc + weight
    )
    return (
        scaler.transform(jobs_with_terms)
        .withColumn("prediction", prediction)
        .drop("terms", "weighed")
    )
