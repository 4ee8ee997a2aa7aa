"""Mine scam-indicating phrases and traits from labeled jobs and report them per job and employer.

The trust model produces only a score; these signals provide a human-readable explanation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_remove,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    flatten,
    get,
    least,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    sort_array,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from postingflow.functions.columns import matching_labels, string_array
from postingflow.functions.identity import employer_key
from postingflow.functions.text import split_sentences, strip, words
from postingflow.learning.features import (
    prefixed_values,
    with_label,
    with_text,
    word_ngrams,
)
from postingflow.operators.skew import lookup_join
from postingflow.rules import SCAM

PHRASE_WORDS = 3
PAY_THRESHOLDS = (150_000, 200_000, 250_000, 400_000)
MIN_EMPLOYER_SHARE = 0.2

# The lower confidence bound of a marker's scam rate, at this z-score, must exceed twice the base rate.
# This is strict enough to account for multiple testing across many thousands of phrases.
_Z_SCORE = 3.5
_MIN_LIFT = 2.0

# An employer's reposts repeat the same wording, so a phrase must appear in scams from several employers.
_MIN_PHRASE_EMPLOYERS = 3


def traits() -> Column:
    """Return a job's metadata features as an array of terms. Requires the `text` column."""
    employer = employer_key(col("company_name"))
    conditions = {
        "no description": strip(col("text")) == "",
        "no named employer": employer.isNull(),
        **{
            f"pay of {threshold:,} or more": col("salary_max") >= threshold
            for threshold in PAY_THRESHOLDS
        },
    }
    host = nullif(regexp_extract(lower("url"), r"://([^/?#\s]+)", 1), lit(""))
    return concat(
        matching_labels(conditions),
        prefixed_values({"employer": employer, "feed": col("source"), "site": host}),
    )


def _extract_phrases() -> Column:
    """Return the word n-grams of a row's `text` in order, with an empty string as a separator after each sentence."""
    return flatten(
        transform(
            split_sentences(col("text")),
            lambda text: array_append(word_ngrams(words(text), PHRASE_WORDS), ""),
        )
    )


def _explode_candidates(phrases: Column) -> Column:
    return explode(create_map(lit("phrase"), phrases, lit("trait"), traits())).alias(
        "kind", "candidates"
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval."""
    z_squared = _Z_SCORE**2
    margin = _Z_SCORE * sqrt(
        successes * ((trials - successes) / trials) + z_squared / 4
    )
    return (successes + z_squared / 2 - margin) / (trials + z_squared)


def discover_markers(
    jobs: DataFrame, raw_jobs: DataFrame, trust_records: DataFrame
) -> DataFrame:
    """Find markers: phrases and traits that are significantly more common in scams than in other labeled jobs.

    Each marker has counts of the labeled jobs that contain it, the scams among them and those scams' distinct
    employers, plus its `strength`, the Wilson lower bound of its scam rate.
    """
    labeled_jobs = with_label(jobs, trust_records).filter(col("label").isNotNull())
    is_scam = col("label") == SCAM
    base_rate = labeled_jobs.agg(avg(is_scam.cast("int"))).scalar()
    scam_employer_hash = when(
        is_scam, xxhash64(coalesce(employer_key(col("company_name")), "text"))
    )
    return (
        with_text(labeled_jobs, raw_jobs)
        .withColumn("author", scam_employer_hash)
        .select(
            "label",
            "author",
            _explode_candidates(array_remove(array_distinct(_extract_phrases()), "")),
        )
        .withColumn("signal", explode("candidates"))
        .groupBy("kind", "signal")
        .agg(
            count("*").alias("judged_jobs"),
            count_if(is_scam).alias("scam_jobs"),
            count_distinct("author").alias("scam_employers"),
        )
        .withColumn(
            "strength", _wilson_lower_bound(col("scam_jobs"), col("judged_jobs"))
        )
        .filter(
            col("scam_employers")
            >= when(col("kind") == "phrase", _MIN_PHRASE_EMPLOYERS).otherwise(1)
        )
        .filter(col("strength") > least(base_rate * _MIN_LIFT, (base_rate + 1) / 2))
    )


def _merge_passages(matches: Column) -> Column:
    """Merge matched phrases at consecutive positions into passages. `matches` must be sorted by `position`."""

    def to_fragment(match: Column, index: Column) -> Column:
        is_consecutive = get(matches, index - 1)["position"] == match["position"] - 1
        last_word = concat(lit(" "), substring_index(match["signal"], " ", -1))
        return when(is_consecutive, last_word).otherwise(
            concat(lit("|"), match["signal"])
        )

    return array_remove(
        split(array_join(transform(matches, to_fragment), ""), r"\|"), ""
    )


def detect_job_signals(
    jobs: DataFrame, raw_jobs: DataFrame, markers: DataFrame
) -> DataFrame:
    """Return every job, labeled or not, with `scam_signals`: its passages and traits that match `markers`."""
    candidates = (
        with_text(jobs, raw_jobs)
        .select("job_hash", _explode_candidates(_extract_phrases()))
        .select(
            "job_hash", "kind", posexplode("candidates").alias("position", "signal")
        )
    )
    is_phrase = col("kind") == "phrase"
    matches = (
        lookup_join(candidates, markers, ["kind", "signal"], "left_semi")
        .groupBy("job_hash")
        .agg(
            sort_array(
                collect_list(when(is_phrase, struct("position", "signal")))
            ).alias("phrases"),
            collect_list(when(~is_phrase, col("signal"))).alias("traits"),
        )
    )
    signals = coalesce(
        sort_array(array_union(_merge_passages(col("phrases")), "traits")),
        string_array(()),
    )
    return jobs.join(matches, "job_hash", "left").select(
        "job_hash", "company_name", signals.alias("scam_signals")
    )


def flag_employers(
    job_signals: DataFrame, min_share: float = MIN_EMPLOYER_SHARE
) -> DataFrame:
    """Return each company name's `scam_flags`: the signals present in at least `min_share` of its jobs.

    The threshold is relative so that a large agency is not flagged for an occasional bad posting. Placeholder
    names that identify no employer get no flags.
    """
    job_counts = (
        job_signals.filter(col("company_name").isNotNull())
        .groupBy("company_name")
        .agg(count("*").alias("jobs"))
    )
    signal_counts = (
        job_signals.filter(employer_key(col("company_name")).isNotNull())
        .select("company_name", explode("scam_signals").alias("signal"))
        .groupBy("company_name", "signal")
        .count()
    )
    flags = (
        lookup_join(signal_counts, job_counts, ["company_name"])
        .filter(col("count") / col("jobs") >= min_share)
        .groupBy("company_name")
        .agg(sort_array(collect_list("signal")).alias("scam_flags"))
    )
    return job_counts.join(flags, "company_name", "left").select(
        "company_name", coalesce("scam_flags", string_array(())).alias("scam_flags")
    )
