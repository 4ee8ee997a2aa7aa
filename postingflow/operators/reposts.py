"""Detect reposts: jobs whose description is a near-duplicate of an earlier one from the same employer.

Similarity is the Jaccard index over three-word shingles. Every reported pair is verified
exactly; most of the work goes into keeping the set of candidate pairs small:

1. Identical shingle sets are deduplicated with an aggregate, and only one of each continues.
2. MinHash LSH assigns similar sets to shared buckets. This is the only step that can produce
   false negatives: about 1 in 100 at the threshold, and far fewer above it.
3. In a small bucket, each text is compared with all earlier ones. In a hot bucket, it is compared only
   with the earliest, which resolves large groups of near-duplicates in linear time.
4. Hot buckets that could contain an earlier match are searched exactly, using the prefix and
   positional filters of Xiao, Wang, Lin and Yu (2008). These prune pairs that share only boilerplate,
   so such buckets need neither truncation nor an all-pairs comparison.

Bucket size affects only the search strategy. The reported match is always the earliest identical text
or, if there is none, the earliest similar text that shares a bucket.
"""

from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    log,
    lower,
    min_by,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from postingflow.functions.columns import with_column_once
from postingflow.functions.identity import employer_key
from postingflow.operators.ranking import with_row_number
from postingflow.operators.scoring import with_description_repartitioned
from postingflow.operators.skew import lookup_join
from postingflow.session import materialize

MIN_WORDS = 20
MIN_SIMILARITY = 0.8
CROWDED_BUCKET = 16

# Each bucket key combines 7 MinHash values, so two sets with similarity s collide in a band with probability s^7.
_BANDS = 20
_BAND_WIDTH = 7

# Looking up and updating an aggregation buffer costs far more than a hash, so batch several bands and shingles per row.
_BANDS_PER_ROW = 2
_SHINGLES_PER_ROW = 8

_ROUNDING_SLACK = 1e-9

# Growth factor for the number of candidates checked per group in each successive round.
_TURN_GROWTH = 8


def _build_shingle_sets(jobs: DataFrame, raw_jobs: DataFrame) -> DataFrame:
    """Return each eligible job's hashed three-word shingles and `place`, its unique row number in id order.

    The employer is part of the hash, so different employers share no shingles.
    """
    with_employer = jobs.select(
        "job_hash", "id", employer_key(col("company_name")).alias("employer")
    ).dropna()
    descriptions = with_description_repartitioned(
        with_row_number(with_employer, "place", ["id", "job_hash"]), raw_jobs
    )
    words = col("words")
    shingles = transform(
        sequence(lit(0), size(words) - 3),
        lambda start: xxhash64(
            "employer", words[start], words[start + 1], words[start + 2]
        ),
    )
    return (
        with_column_once(
            descriptions,
            "words",
            regexp_extract_all(lower("description"), lit("[a-z0-9]+"), 0),
        )
        .filter(size(words) >= MIN_WORDS)
        .select(
            "place",
            "job_hash",
            "id",
            sort_array(array_distinct(shingles)).alias("shingles"),
        )
    )


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    fingerprint = array(xxhash64(lit(1), "shingles"), xxhash64(lit(2), "shingles"))
    fingerprinted = texts.withColumn("fingerprint", fingerprint).drop("shingles")
    duplicate_groups = (
        fingerprinted.groupBy("fingerprint")
        .agg(F.min("id").alias("original_job_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    duplicates = lookup_join(fingerprinted, duplicate_groups, ["fingerprint"]).filter(
        col("original_job_id") < col("id")
    )
    return duplicates.select(
        "place", "job_hash", "original_job_id", lit(1.0).alias("duplicate_confidence")
    )


def _build_lsh_buckets(texts: DataFrame) -> DataFrame:
    """Return one (`place`, `bucket`) row per text and LSH band."""
    hashes_per_row = _BANDS_PER_ROW * _BAND_WIDTH
    last_index = size("shingles") - 1
    salts = {
        f"salt_{index}": col("first_salt") + index for index in range(hashes_per_row)
    }
    # Pad each text's final row with its last shingle, which does not affect the MinHash values.
    shingles = {
        f"shingle_{index}": col("shingles")[least(col("start") + index, last_index)]
        for index in range(_SHINGLES_PER_ROW)
    }
    exploded = (
        texts.withColumn(
            "first_salt",
            explode(lit(list(range(0, _BANDS * _BAND_WIDTH, hashes_per_row)))),
        )
        .withColumn(
            "start", explode(sequence(lit(0), last_index, lit(_SHINGLES_PER_ROW)))
        )
        .withColumns(salts | shingles)
    )
    minhashes = [
        F.min(least(*(xxhash64(col(name).bitwiseXOR(col(salt))) for name in shingles)))
        for salt in salts
    ]
    buckets = array(*(xxhash64(*band) for band in batched(minhashes, _BAND_WIDTH)))
    grouped = exploded.groupBy("place", "first_salt").agg(buckets.alias("buckets"))
    return grouped.select("place", explode("buckets").alias("bucket"))


def _find_shared_buckets(texts: DataFrame) -> DataFrame:
    """Return (`bucket`, `place`) for buckets with multiple texts, plus their `earliest` place and `members` count."""
    bucketed = materialize(_build_lsh_buckets(texts))
    bucket_stats = bucketed.groupBy("bucket").agg(
        F.min("place").alias("earliest"), count("*").alias("members")
    )
    return lookup_join(bucketed, bucket_stats.filter(col("members") > 1), ["bucket"])


def _get_earliest_matches(matches: DataFrame) -> DataFrame:
    earliest_aggs = (
        min_by(name, "partner").alias(name)
        for name in ("original_job_id", "duplicate_confidence")
    )
    return matches.groupBy("place", "job_hash").agg(
        F.min("partner").alias("partner"), *earliest_aggs
    )


def _earliest_matches(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Verify (`place`, `partner`) pairs by exact Jaccard similarity and keep each text's earliest match."""
    pairs = (
        candidates.filter(col("partner") < col("place"))
        .select("place", "partner")
        .distinct()
    )
    partner_texts = texts.select("place", "id", "shingles").toDF(
        "partner", "partner_id", "others"
    )
    joined = lookup_join(
        lookup_join(pairs, texts, ["place"]), partner_texts, ["partner"]
    ).filter(col("partner_id") < col("id"))
    overlap = col("common")
    similarity = overlap / (size("shingles") + size("others") - overlap)
    return materialize(
        with_column_once(joined, "common", size(array_intersect("shingles", "others")))
        .filter(similarity >= MIN_SIMILARITY)
        .withColumns(
            {"original_job_id": col("partner_id"), "duplicate_confidence": similarity}
        )
        .transform(_get_earliest_matches)
    )


def _filter_earlier_candidates(
    candidates: DataFrame, matches: DataFrame, partner: str
) -> DataFrame:
    """Keep candidates whose `partner` column precedes both their own `place` and their current match, if any."""
    joined = lookup_join(
        candidates,
        matches.select("place", col("partner").alias("matched")),
        ["place"],
        "left",
    )
    return joined.filter(col(partner) < coalesce("matched", "place")).drop("matched")


def _select_rarest_shingles(texts: DataFrame) -> DataFrame:
    """Select each text's prefix: enough of its rarest shingles that any similar text must share at least one.

    `size` is the text's shingle count, and `rest` is the shingle's rank by descending frequency.
    """
    shingles = texts.withColumn("size", size("shingles")).select(
        "place", "size", explode("shingles").alias("shingle")
    )
    frequency_window = Window.partitionBy("place").orderBy(desc("count"), "shingle")
    return (
        lookup_join(shingles, shingles.groupBy("shingle").count(), ["shingle"])
        .withColumn("rest", row_number().over(frequency_window))
        .filter(
            (col("rest") >= col("size") * MIN_SIMILARITY - _ROUNDING_SLACK)
            & (col("count") > 1)
        )
        .drop("count")
    )


def _match_in_rounds(
    pending: DataFrame,
    partners: DataFrame,
    key: list[str],
    texts: DataFrame,
    matches: DataFrame,
) -> DataFrame:
    """Update `matches` by checking `pending` texts against the `partners` in their `key` groups, earliest first.

    A text stops searching a group once all remaining partners come after its current match. This avoids an
    all-pairs comparison of many near-duplicates when a false-positive candidate precedes them.
    """
    ranked = with_row_number(
        lookup_join(partners, pending.select(*key).distinct(), key),
        "rank",
        ["partner"],
        key,
    )
    partners_by_round = ranked.select(
        *key, "partner", floor(log(float(_TURN_GROWTH), "rank")).alias("turn")
    )
    earliest_per_round = partners_by_round.groupBy(*key, "turn").agg(
        F.min("partner").alias("partner")
    )
    pending = pending.select("place", *key, lit(0).cast("long").alias("turn"))
    while not pending.isEmpty():
        candidates = _filter_earlier_candidates(
            lookup_join(pending, partners_by_round, [*key, "turn"]), matches, "partner"
        )
        matches = _get_earliest_matches(
            matches.union(_earliest_matches(candidates, texts))
        )
        next_round = lookup_join(
            pending.withColumn("turn", col("turn") + 1),
            earliest_per_round,
            [*key, "turn"],
        )
        pending = materialize(
            _filter_earlier_candidates(next_round, matches, "partner").drop("partner")
        )
    return matches


def _search_hot_buckets(
    hot_buckets: DataFrame, probes: DataFrame, texts: DataFrame, matches: DataFrame
) -> DataFrame:
    """Update `matches` by searching all earlier texts in each probe's hot buckets.

    Texts of equal size with the same prefix shingle at the same position form a group, and the positional
    filter prunes groups that cannot reach the required overlap. Each probe checks the earliest remaining text,
    then the earliest of each group, then the rest, skipping any that do not precede its current match.
    """
    bucket_members = lookup_join(
        hot_buckets.select("bucket", "place"),
        probes.select("bucket").distinct(),
        ["bucket"],
    )
    prefix_index = materialize(
        bucket_members.join(
            _select_rarest_shingles(texts.join(bucket_members, "place", "left_semi")),
            "place",
        )
    )
    partners = prefix_index.withColumnsRenamed(
        {"place": "partner", "size": "partner_size", "rest": "partner_rest"}
    )
    group_cols = ["bucket", "shingle", "partner_size", "partner_rest"]
    groups = partners.groupBy(*group_cols).agg(
        F.min("partner").alias("partner"), count("*").alias("members")
    )

    min_overlap = (
        (col("size") + col("partner_size")) * MIN_SIMILARITY / (1 + MIN_SIMILARITY)
    )
    candidate_groups = materialize(
        lookup_join(
            prefix_index.join(probes, ["bucket", "place"], "left_semi"),
            groups,
            ["bucket", "shingle"],
        )
        .filter(least("rest", "partner_rest") >= min_overlap - _ROUNDING_SLACK)
        .transform(_filter_earlier_candidates, matches, "partner")
    )
    for candidates in (
        candidate_groups.groupBy("place").agg(F.min("partner").alias("partner")),
        candidate_groups,
    ):
        matches = _get_earliest_matches(
            matches.union(
                _earliest_matches(
                    _filter_earlier_candidates(candidates, matches, "partner"), texts
                )
            )
        )
    pending = materialize(
        _filter_earlier_candidates(
            candidate_groups.filter(col("members") > 1), matches, "partner"
        )
    )
    return (
        matches
        if pending.isEmpty()
        else _match_in_rounds(pending, partners, group_cols, texts, matches)
    )


def find_reposts(
    jobs: DataFrame, raw_jobs: DataFrame, hot_bucket_threshold: int = CROWDED_BUCKET
) -> DataFrame:
    """Return one row per repost, with the earlier job it duplicates and their exact Jaccard similarity."""
    texts = materialize(_build_shingle_sets(jobs, raw_jobs))
    exact_duplicates = materialize(_find_exact_duplicates(texts))
    bucketed = materialize(
        _find_shared_buckets(texts.join(exact_duplicates, "place", "left_anti"))
    )

    is_hot = col("members") > hot_bucket_threshold
    is_earliest = col("place") == col("earliest")
    partners = bucketed.filter(~is_hot | is_earliest).select(
        "bucket", col("place").alias("partner")
    )
    matches = _earliest_matches(lookup_join(bucketed, partners, ["bucket"]), texts)

    probes = _filter_earlier_candidates(bucketed.filter(is_hot), matches, "earliest")
    if not probes.isEmpty():
        matches = _search_hot_buckets(bucketed.filter(is_hot), probes, texts, matches)
    return exact_duplicates.unionByName(matches.drop("partner")).drop("place")
