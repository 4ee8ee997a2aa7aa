"""Test that filtering, deduplication and mixing select the correct rows even if all row hashes collide."""

import random
import re

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from postingflow.llm import jaccard_join, mixing, quality_rules
from tests.llm.corpus import documents, labels, generate_text
from tests.support import settings, collect_sorted

ONE, OTHER = (generate_text(random.Random(seed), 40) for seed in range(2))


def same_hash(*_):
    return lit(0).cast("long")


def test_drop_low_quality_drops_only_rejected_rows_on_hash_collision(
    spark, monkeypatch
):
    monkeypatch.setattr(F, "xxhash64", same_hash)
    docs = documents(spark, [ONE, "too short", OTHER, dict(doc_id=None, text=None)])
    assert collect_sorted(
        quality_rules.drop_low_quality(docs, labels(spark, [])), "doc_id"
    ) == [(0,), (2,)]


def test_drop_near_duplicates_keeps_one_row_per_group_on_hash_collision(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_row_key", same_hash)
    docs = documents(spark, [ONE, ONE, dict(doc_id=None, text=OTHER)])
    assert collect_sorted(
        jaccard_join.drop_near_duplicates(docs), "doc_id", "text"
    ) == [(None, OTHER), (0, ONE)]


def test_drop_near_duplicates_shuffles_rows_once(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = jaccard_join.drop_near_duplicates(documents(spark, [ONE, OTHER]))
        plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    # One exchange for the input rows and one for the group representatives.
    assert len(re.findall(r"Exchange hashpartitioning\(\S*identity", plan)) == 2


def test_mix_sources_selects_correct_rows_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", same_hash)
    mixed_df = mixing.mix_sources(
        documents(spark, [ONE, dict(doc_id=None, text=OTHER)]), (1,)
    )
    assert collect_sorted(mixed_df, "doc_id", "text") == [(None, OTHER), (0, ONE)]
