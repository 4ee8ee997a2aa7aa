"""Job market analytics: skill demand and salary benchmarks."""

import math
from datetime import date
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_prepend,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    inline,
    lit,
    lower,
    map_from_entries,
    nullif,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    unix_date,
    when,
)

from postingflow import rules
from postingflow.functions import points
from postingflow.functions.columns import string_array
from postingflow.functions.salary import usd_midpoint, midpoint
from postingflow.functions.text import fold
from postingflow.functions.times import week_start
from postingflow.operators.loading import get_first_observations, get_valid_observations
from postingflow.operators.marts import filter_active
from postingflow.operators.ranking import exact_quantiles
from postingflow.operators.scoring import with_description, with_skills
from postingflow.operators.scrapers import relevant
from postingflow.rules import DEFAULT_RUBRIC, DEFAULT_SEARCH, Rubric, Search
from postingflow.session import materialize

# Sentinel skill that is added to every job and sorts first. Counting it gives the group size in the same pass.
_ANY_SKILL = ""


def extract_job_skills(
    jobs: DataFrame, raw_jobs: DataFrame, rubric: Rubric = DEFAULT_RUBRIC
) -> DataFrame:
    """Add each job's `role_type` and the `skills` for that role found in its title and description.

    Skills are deliberately extracted after the join. Extracting them first would mean searching every raw
    row for the skills of every role, which costs more than shuffling the descriptions once.
    """
    return with_skills(with_description(jobs, raw_jobs), rubric).drop("description")


def _role_skills(rubric: Rubric) -> Column:
    return points.skills_for_role(
        col("role_type"), rubric, lambda role: string_array(sorted(role.skills))
    )


def build_trend_snapshot(job_skills: DataFrame, snapshot_date: date) -> DataFrame:
    """Return the job count, average USD salary and remote count per role and skill, labelled with `snapshot_date`."""
    salary_usd = usd_midpoint(
        col("salary_min"), col("salary_max"), col("salary_currency")
    )
    return (
        job_skills.withColumn("skill", explode("skills"))
        .groupBy(lit(snapshot_date).alias("snapshot_date"), "role_type", "skill")
        .agg(
            count("*").alias("job_count"),
            avg(salary_usd).alias("avg_salary"),
            count_if("is_remote").alias("remote_count"),
        )
    )


def skill_trends(job_skills: DataFrame) -> DataFrame:
    """Compute each skill's weekly share of a role's new jobs, alongside its share in the previous week."""
    weekly = (
        job_skills.filter(col("created_at").isNotNull())
        .withColumn("skill", explode(array_prepend("skills", _ANY_SKILL)))
        .groupBy(
            week_start(col("created_at")).alias("week_start"), "role_type", "skill"
        )
        .count()
        .groupBy("week_start", "role_type")
        .agg(map_from_entries(collect_list(struct("skill", "count"))).alias("counts"))
    )
    previous_week_window = (
        Window.partitionBy("role_type")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    with_previous = weekly.withColumn(
        "previous", first("counts").over(previous_week_window)
    )

    def skill_share(counts_col: str) -> Column:
        return (
            coalesce(try_element_at(counts_col, col("skill")), lit(0))
            / col(counts_col)[_ANY_SKILL]
        )

    return (
        with_previous.select("*", explode("counts").alias("skill", "job_count"))
        .filter(col("skill") != _ANY_SKILL)
        .select(
            "week_start",
            "role_type",
            "skill",
            "job_count",
            col("counts")[_ANY_SKILL].alias("role_jobs"),
            skill_share("counts").alias("job_share"),
            skill_share("previous").alias("previous_share"),
        )
    )


def skill_pairs(job_skills: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and `lift` of each skill pair within a role.

    Jobs with identical skills are pre-aggregated, and the rubric bounds the number of pairs per row.
    """
    pair_counts = (
        job_skills.groupBy(
            "role_type", array_prepend("skills", _ANY_SKILL).alias("skills")
        )
        .count()
        .select("*", posexplode("skills").alias("index", "skill_a"))
        .withColumn(
            "skill_b", explode(F.slice("skills", col("index") + 1, size("skills")))
        )
        .groupBy("role_type", "skill_a", "skill_b")
        .agg(F.sum("count").alias("jobs_both"))
    )
    # Pairing a skill with itself gives the number of jobs that require it.
    self_pair = when(col("skill_a") == col("skill_b"), struct("skill_a", "jobs_both"))
    skill_count_map = map_from_entries(
        collect_list(self_pair).over(Window.partitionBy("role_type"))
    )
    jobs_by_skill = col("jobs_with")
    jobs_a = jobs_by_skill[col("skill_a")]
    jobs_b = jobs_by_skill[col("skill_b")]
    lift = (
        col("jobs_both").cast("double")
        * jobs_by_skill[_ANY_SKILL]
        / (jobs_a.cast("double") * jobs_b)
    )
    return (
        pair_counts.withColumn("jobs_with", skill_count_map)
        .filter((col("skill_a") != _ANY_SKILL) & (col("skill_a") != col("skill_b")))
        .withColumns({"jobs_a": jobs_a, "jobs_b": jobs_b, "lift": lift})
        .drop("jobs_with")
    )


def mine_frequent_skill_sets(
    job_skills: DataFrame, min_support: float = 0.05
) -> DataFrame:
    """Find every skill set, of any size, contained in at least a `min_support` fraction of a role's jobs.

    Runs FP-growth once per rubric role. Its tasks merge identical transactions before the shuffle.
    """
    transactions = materialize(job_skills.select("role_type", "skills"))
    support = Fraction(min_support).limit_denominator()
    results = transactions.limit(0).select(
        "role_type", "skills", lit(0).alias("job_count"), lit(0.0).alias("support")
    )
    for role, num_jobs in transactions.groupBy("role_type").count().collect():
        # Subtract 0.5 from the minimum count so that floating-point rounding cannot shift the threshold.
        fp_growth = FPGrowth(
            itemsCol="skills",
            minSupport=max(math.ceil(support * num_jobs) - 0.5, 0) / num_jobs,
        )
        role_itemsets = fp_growth.fit(
            transactions.filter(col("role_type").eqNullSafe(role))
        ).freqItemsets
        results = results.union(
            role_itemsets.select(
                lit(role), sort_array("items"), "freq", col("freq") / num_jobs
            )
        )

    itemsets = materialize(results)
    immediate_subsets = transform("skills", lambda skill: array_remove("skills", skill))
    non_maximal = itemsets.select(
        "role_type",
        explode(immediate_subsets).alias("skills"),
        lit(True).alias("is_contained"),
    )
    return itemsets.join(
        non_maximal.distinct(), ["role_type", "skills"], "left"
    ).select(
        "role_type",
        array_join("skills", ",").alias("bundle"),
        size("skills").alias("bundle_size"),
        col("job_count").cast("bigint"),
        "support",
        col("is_contained").isNull().alias("is_maximal"),
    )


def tag_demand(postings: DataFrame, search: Search = DEFAULT_SEARCH) -> DataFrame:
    """Count distinct postings and companies per role and source-provided tag, flagging tags the rubric scores."""
    first_seen = get_first_observations(
        get_valid_observations(relevant(postings, search.titles)),
        ["title", "company", "skills_raw"],
    )
    tags = array_distinct(array_remove(transform(split("skills_raw", ","), fold), ""))
    employer = nullif(fold(col("company")), lit(rules.UNKNOWN_COMPANY))
    return (
        first_seen.withColumns(
            {
                "role_type": points.role_type(col("title"), search.rubric),
                "employer": employer,
            }
        )
        .withColumn("tag", explode(tags))
        .groupBy("role_type", "tag")
        .agg(
            count("*").alias("posting_count"),
            count_distinct("employer").alias("companies"),
        )
        .withColumn(
            "in_rubric", array_contains(_role_skills(search.rubric), col("tag"))
        )
    )


def salary_benchmarks(jobs: DataFrame, rubric: Rubric = DEFAULT_RUBRIC) -> DataFrame:
    """Compute exact salary quartiles of active jobs by currency, role and seniority, with subtotals labelled 'all'."""
    level = lower("experience_level")
    counts = (
        filter_active(jobs)
        .filter(col("salary_currency").isNotNull())
        .groupBy(
            "salary_currency",
            points.role_type(col("title"), rubric).alias("role"),
            when(level.isin(*rules.LEVELS), level).otherwise("other").alias("level"),
            midpoint(col("salary_min"), col("salary_max")).alias("pay"),
        )
        .count()
    )
    all_label = lit("all")
    rollups = [
        struct(role.alias("role_type"), seniority.alias("seniority"))
        for role, seniority in (
            (col("role"), col("level")),
            (col("role"), all_label),
            (all_label, all_label),
        )
    ]
    group_cols = ["salary_currency", "role_type", "seniority"]
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    rolled_up = counts.select(
        "salary_currency", inline(array(*rollups)), "pay", "count"
    )
    return exact_quantiles(rolled_up, "pay", "count", group_cols, quartiles).select(
        *group_cols,
        col("rows").alias("job_count"),
        col("valued_rows").alias("with_salary"),
        *quartiles
    )
