"""Tests for duplicate clustering, employer aliases and repost detection.

Detected reposts are validated against a brute-force pairwise comparison.
"""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import explode, expr, lit, sequence, xxhash64

from postingflow.operators import duplicates, reposts
from postingflow.plans import enrichment
from postingflow.queries.history import repost_confidence
from postingflow.schemas import JOBS, POSTINGS, RAW_JOBS
from tests.support import (
    run_duckdb_query,
    frame,
    job,
    make_posting,
    seed,
    collect_sorted,
)


def test_clusters_link_url_and_listing_matches_transitively(store):
    jobs = [
        job(5, url="a", title="One"),
        job(4, url=" a\t", title="Two", location=None),
        job(3, url="b", title=" TWO", company_name="acme", location=""),
        job(9, url="b", title="Three"),
        job(1, url="A", title="Same", company_name="Unknown"),
        job(2, url="", title="Same", company_name="unknown"),
        job(6, url=" ", title=None),
        job(7, url=None, title=None),
    ]
    clusters_df = enrichment.link_duplicates(seed(store, jobs=jobs))
    assert collect_sorted(
        clusters_df.filter("cluster_size > 1"), "id", "original_job_id", "cluster_size"
    ) == [(3, None, 4), (4, 3, 4), (5, 3, 4), (9, 3, 4)]
    assert collect_sorted(store.read(JOBS), "id", "original_job_id") == collect_sorted(
        clusters_df, "id", "original_job_id"
    )


def test_most_frequent_alias_is_canonical_employer_name(spark):
    company_urls = [
        ("Acme", "a"),
        ("acme inc", " a"),
        ("ACME INC ", "b"),
        ("Zed", "b"),
        ("zed", None),
        ("solo", None),
        ("solo", ""),
        ("unknown", "a"),
        (None, "a"),
    ]
    postings_df = frame(
        spark,
        POSTINGS,
        [
            make_posting(seq, company=company, url=url)
            for seq, (company, url) in enumerate(company_urls)
        ],
    )
    assert collect_sorted(duplicates.resolve_employer_aliases(postings_df)) == [
        ("acme", "acme inc", 1, 3),
        ("acme inc", "acme inc", 2, 3),
        ("solo", "solo", 2, 1),
        ("zed", "acme inc", 2, 3),
    ]


def assert_finds_reposts(reposts_df, records):
    by_employer = defaultdict(list)
    for record in sorted(records, key=lambda record: record["id"]):
        words = re.findall("[a-z0-9]+", (record["description"] or "").lower())
        employer = (record["company_name"] or "").strip().lower()
        if len(words) >= 20 and employer not in ("", "unknown"):
            by_employer[employer].append(
                (record, set(zip(words, words[1:], words[2:])))
            )
    similar_pairs = {
        (later["job_hash"], earlier["id"], similarity)
        for shingled_records in by_employer.values()
        for (earlier, earlier_shingles), (later, later_shingles) in combinations(
            shingled_records, 2
        )
        if (
            similarity := len(earlier_shingles & later_shingles)
            / len(earlier_shingles | later_shingles)
        )
        >= 0.8
    }
    actual_pairs = collect_sorted(reposts_df)
    assert set(actual_pairs) <= similar_pairs
    assert len({job_hash for job_hash, *_ in actual_pairs}) == len(actual_pairs)
    assert (
        len(actual_pairs)
        >= 0.95 * len({job_hash for job_hash, *_ in similar_pairs})
        > 0
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_finds_reposts_in_sample_data(spark, data_root, scale):
    descriptions = run_duckdb_query(
        "SELECT job_hash, j.id, company_name, description FROM jobs j JOIN raw_jobs USING (job_hash)",
        data_root / scale,
    )
    assert_finds_reposts(
        repost_confidence(spark, str(data_root / scale)), descriptions.to_pylist()
    )


@pytest.mark.parametrize("crowded", [1, reposts.CROWDED_BUCKET])
def test_finds_reposts_near_threshold_and_with_shared_boilerplate(spark, crowded):
    rng = random.Random(5)

    def generate_words(count):
        return [f"w{rng.randrange(10**9)}" for _ in range(count)]

    texts = []
    for _ in range(100):
        base_words = generate_words(42)
        texts += [
            ("Acme", base_words),
            (" ACME", base_words + generate_words(rng.choice([9, 10, 11]))),
        ]
    boilerplate = generate_words(80)
    for _ in range(100):
        pair_words = generate_words(6)
        texts += [
            ("Agency", boilerplate + pair_words + generate_words(rng.randint(6, 12)))
            for _ in range(2)
        ]
    for _ in range(20):
        repeated_words = generate_words(4) * 6
        texts += [
            ("Loops", repeated_words),
            ("Loops", repeated_words + generate_words(1)),
        ]
    texts += [
        (company, boilerplate)
        for company in (
            "Other",
            "unknown",
            "unknown",
            None,
            None,
            "Copies",
            "Copies",
            "Copies",
        )
    ]
    texts += [("Short", boilerplate[:19])] * 2

    records = [
        job(job_id, company_name=company, description=" ".join(words))
        for job_id, (company, words) in enumerate(texts)
    ]
    records.append(job(-1, description=None))
    assert_finds_reposts(
        reposts.find_reposts(
            frame(spark, JOBS, records), frame(spark, RAW_JOBS, records), crowded
        ),
        records,
    )


@pytest.mark.parametrize("spacing, choices, letters", [(9, 3, 300), (5, 2, 1_500)])
def test_skewed_bucket_search_matches_pairwise_comparison(
    spark, spacing, choices, letters
):
    rng = random.Random(10)

    def make_templated_description():
        return " ".join(
            f"w{index}v{rng.randrange(choices) if index % spacing == 4 else 0}"
            for index in range(70)
        )

    records = [
        job(job_id, description=make_templated_description())
        for job_id in range(letters)
    ]
    input_dfs = frame(spark, JOBS, records), frame(spark, RAW_JOBS, records)
    search_df, pairwise_df = (
        reposts.find_reposts(*input_dfs, skew_threshold)
        for skew_threshold in (1, len(records))
    )
    assert collect_sorted(search_df) == collect_sorted(pairwise_df)
    assert_finds_reposts(search_df, records)


def test_skewed_buckets_from_one_template_need_fewer_comparisons_than_records(
    spark, monkeypatch
):
    rng = random.Random(11)
    pair_counts = []
    earliest_matches = reposts._earliest_matches

    def spy_earliest_matches(candidates, texts):
        pair_counts.append(
            candidates.filter("partner < place")
            .select("place", "partner")
            .distinct()
            .count()
        )
        return earliest_matches(candidates, texts)

    descriptions = (
        " ".join(f"w{i}v{rng.randrange(40) if i % 25 == 12 else 0}" for i in range(300))
        for _ in range(600)
    )
    records = [
        job(job_id, description=description)
        for job_id, description in enumerate(descriptions)
    ]
    monkeypatch.setattr(reposts, "_earliest_matches", spy_earliest_matches)
    assert_finds_reposts(
        reposts.find_reposts(
            frame(spark, JOBS, records), frame(spark, RAW_JOBS, records)
        ),
        records,
    )
    # Skip the first call: it covers small buckets, where bucket size already bounds the number of comparisons.
    assert 0 < sum(pair_counts[1:]) < len(records)


def test_match_rounds_stop_at_first_match_after_false_positive_candidates(
    spark, monkeypatch
):
    shingles_expr = "IF(id < 10, array(id), array_append(sequence(100L, 120L), 1000 + id)) AS shingles"
    texts_df = spark.range(0, 600, 1, 2).selectExpr(
        "id AS place", "string(id) AS job_hash", "id", shingles_expr
    )
    probe_df = texts_df.selectExpr("place", "0 AS class")
    empty_matches_df = texts_df.limit(0).selectExpr(
        "place",
        "job_hash",
        "place AS partner",
        "id AS original_job_id",
        "0D AS duplicate_confidence",
    )
    calls = []
    earliest_matches = reposts._earliest_matches
    monkeypatch.setattr(
        reposts,
        "_earliest_matches",
        lambda *args: calls.append(args) or earliest_matches(*args),
    )
    matches_df = reposts._match_in_rounds(
        probe_df,
        probe_df.toDF("partner", "class"),
        ["class"],
        texts_df,
        empty_matches_df,
    )
    assert set(collect_sorted(matches_df, "place", "partner")) == {
        (position, 10) for position in range(11, 600)
    }
    assert len(calls) == 2


def test_each_lsh_band_uses_all_shingles_regardless_of_text_length(spark):
    texts_df = spark.range(1, 40).selectExpr(
        "id AS place", "transform(sequence(1, id), n -> xxhash64(id, n)) AS shingles"
    )
    bands_df = texts_df.select("*", explode(sequence(lit(0), lit(19))).alias("band"))
    minhashes = (
        expr(f"array_min(transform(shingles, own -> xxhash64(own ^ (band * 7 + {i}))))")
        for i in range(7)
    )
    assert collect_sorted(reposts._build_lsh_buckets(texts_df)) == collect_sorted(
        bands_df.select("place", xxhash64(*minhashes))
    )


def test_jobs_with_colliding_ids_are_not_merged(spark):
    text = " ".join(f"w{index}" for index in range(30))
    records = [
        job(1, job_hash="first", url="a", title=None, description=text),
        job(1, job_hash="twin", url="b", title=None, description=text),
        job(2, job_hash="later", url="b", title=None, description=f"{text} more"),
        job(2, job_hash="other", url="c", title=None, description=None),
    ]
    jobs_df = frame(spark, JOBS, records)
    assert collect_sorted(
        reposts.find_reposts(jobs_df, frame(spark, RAW_JOBS, records))
    ) == [("later", 1, 28 / 29)]
    cluster_sizes = collect_sorted(
        duplicates.duplicate_clusters(jobs_df), "job_hash", "cluster_size"
    )
    assert cluster_sizes == [("first", 1), ("later", 2), ("other", 1), ("twin", 2)]
