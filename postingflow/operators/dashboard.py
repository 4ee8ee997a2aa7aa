"""Compute the dashboard's job lists, cards and metrics for all role filter values at once."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    avg,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    format_number,
    format_string,
    inline,
    least,
    lit,
    lower,
    rint,
    sequence,
    struct,
    when,
)

from postingflow import rules
from postingflow.functions import labels
from postingflow.functions.columns import is_true, string_array
from postingflow.functions.salary import has_salary
from postingflow.functions.text import default_if_empty
from postingflow.operators.marts import filter_active, job_sort_order
from postingflow.operators.ranking import top_k, with_row_number
from postingflow.operators.scoring import with_description

ALL_ROLES = "all"
ANY_LEVEL = "any"
MAX_BARS = 8
KPI_COLUMNS = ("total", "companies", "matched", "strong", "entry_level", "unrestricted")

# Maps each card tag to the flag column that enables it. These tags follow the experience level.
CARD_TAGS = {
    "Unrestricted": "unrestricted",
    "Entry-level": "beginner_friendly",
    "Verify": "has_warning",
}


@dataclass(frozen=True)
class Controls:
    """The dashboard's five filters. Empty `levels` matches any level; an unset `role` selects every role filter."""

    min_score: float = rules.MATCH_SCORE_THRESHOLD
    levels: tuple[str, ...] = ("junior", "mid")
    beginner_only: bool = False
    unrestricted_only: bool = False
    role: str | None = None
    audiences: tuple[rules.Audience, ...] = rules.DEFAULT_AUDIENCES

    @property
    def role_filters(self) -> tuple[str, ...]:
        """The role filter values to compute metrics for."""
        return (
            (self.role,)
            if self.role
            else (ALL_ROLES, *(audience.name for audience in self.audiences))
        )

    def passed_filters(self) -> Column:
        """Return the array of role filters that a job matches; empty if the job fails any other filter."""
        predicate = col("ranking_score") >= self.min_score
        if self.levels:
            predicate &= lower("experience_level").isin(*self.levels)
        if self.beginner_only:
            predicate &= col("beginner_friendly")
        if self.unrestricted_only:
            predicate &= labels.is_unrestricted(col("location"))
        matching_roles = _matching_role_filters(self.audiences)
        if self.role:
            matching_roles = array_intersect(matching_roles, string_array([self.role]))
        return when(predicate, matching_roles).otherwise(string_array(()))


DEFAULT_FILTERS = Controls()


def _matching_role_filters(audiences: tuple[rules.Audience, ...]) -> Column:
    return concat(
        string_array([ALL_ROLES]), labels.audiences_of(col("title"), audiences)
    )


def ranked_jobs(jobs: DataFrame, raw_jobs: DataFrame) -> DataFrame:
    """Return all active jobs with `list_rank`, `description`, `unrestricted` and `has_warning`.

    Descriptions are joined after the sort.
    """
    active_jobs = filter_active(jobs).select(
        "job_hash",
        "title",
        "company_name",
        "location",
        "ranking_score",
        "experience_level",
        "source",
        "salary_min",
        "salary_max",
        "beginner_friendly",
        "url",
        "posted_at",
    )
    ranked = with_row_number(active_jobs, "list_rank", job_sort_order()).select(
        "job_hash", "list_rank", *active_jobs.columns[1:]
    )
    return with_description(ranked, raw_jobs).withColumns(
        {
            "unrestricted": labels.is_unrestricted(col("location")),
            "has_warning": labels.has_warning(col("description")),
        }
    )


def with_flags(jobs: DataFrame, raw_jobs: DataFrame) -> DataFrame:
    """Add `unrestricted` and `has_warning`. Descriptions are reduced to a flag before the join to avoid shuffling them."""
    warning_flags = raw_jobs.select(
        "job_hash", labels.has_warning(col("description")).alias("has_warning")
    )
    return jobs.join(warning_flags, "job_hash", "left").withColumns(
        {
            "unrestricted": labels.is_unrestricted(col("location")),
            "has_warning": is_true(col("has_warning")),
        }
    )


def matching_jobs(jobs: DataFrame, filters: Controls = DEFAULT_FILTERS) -> DataFrame:
    """Return the active jobs that pass `filters`, with one row per matching `role_filter`."""
    return filter_active(jobs).withColumn(
        "role_filter", explode(filters.passed_filters())
    )


def with_list_rank(matches: DataFrame) -> DataFrame:
    """Add `list_rank`, ranking the jobs within each role filter by `job_sort_order`."""
    return with_row_number(matches, "list_rank", job_sort_order(), ["role_filter"])


def with_card_fields(flagged_jobs: DataFrame) -> DataFrame:
    """Add `score`, `featured`, `tags` and `salary_label` to the output of `with_flags`, dropping null scores."""
    score = col("ranking_score")
    salary_min = col("salary_min")
    salary_max = col("salary_max")
    level = default_if_empty(col("experience_level"), lit("N/A"))
    salary_label = format_string(
        "$%s - $%s", format_number(salary_min, 0), format_number(salary_max, 0)
    )
    return flagged_jobs.filter(score.isNotNull()).withColumns(
        {
            "score": score.try_cast("int"),
            "featured": score >= rules.FEATURED_SCORE_THRESHOLD,
            "tags": concat_ws(
                ",", level, *(when(col(flag), tag) for tag, flag in CARD_TAGS.items())
            ),
            "salary_label": when(has_salary(salary_min, salary_max), salary_label),
        }
    )


def _header_aggregates() -> list[Column]:
    # Wrap the name in a struct so that null counts as one distinct company.
    return [
        count("*").alias("total"),
        count_distinct(struct("company_name")).alias("companies"),
    ]


def header_counts(jobs: DataFrame) -> DataFrame:
    """Count active jobs and their distinct companies."""
    return filter_active(jobs).agg(*_header_aggregates())


def compute_kpis(jobs: DataFrame, filters: Controls = DEFAULT_FILTERS) -> DataFrame:
    """Compute the header and readout KPIs per role filter in a single scan. Only `matched` depends on `filters`."""
    match_counts = [
        struct(
            lit(role_filter).alias("role_filter"),
            count_if(array_contains("passed", role_filter)).alias("matched"),
        )
        for role_filter in filters.role_filters
    ]
    kpis = (
        filter_active(jobs)
        .withColumn("passed", filters.passed_filters())
        .agg(
            *_header_aggregates(),
            count_if(col("ranking_score") >= rules.STRONG_SCORE_THRESHOLD).alias(
                "strong"
            ),
            count_if("beginner_friendly").alias("entry_level"),
            count_if(labels.is_unrestricted(col("location"))).alias("unrestricted"),
            array(*match_counts).alias("per_setting"),
        )
    )
    return kpis.select("*", inline("per_setting")).select("role_filter", *KPI_COLUMNS)


def build_bar_chart(counts: DataFrame, label: str) -> DataFrame:
    """Return the top rows by `job_count` per role filter, with `list_rank` and `bar_percent` relative to the maximum."""
    top_rows = top_k(
        counts, "list_rank", MAX_BARS, [desc("job_count"), label], ["role_filter"]
    )
    max_count = F.max("job_count").over(Window.partitionBy("role_filter"))
    return top_rows.withColumn(
        "bar_percent", rint(col("job_count") / max_count * 100).cast("int")
    )


def skills_demand(job_skills: DataFrame) -> DataFrame:
    """Return the most requested skills overall and per role, ignoring the other dashboard filters."""
    role_counts = (
        job_skills.select("role_type", explode("skills").alias("skill"))
        .groupBy("role_type", "skill")
        .count()
    )
    exploded_counts = role_counts.withColumn(
        "role_filter", explode(array(lit(ALL_ROLES), "role_type"))
    )
    return build_bar_chart(
        exploded_counts.groupBy("role_filter", "skill").agg(
            F.sum("count").alias("job_count")
        ),
        "skill",
    )


def top_companies(matches: DataFrame) -> DataFrame:
    """Return the known companies with the most `matching_jobs` rows per role filter, with their average score."""
    counts = (
        matches.filter(col("company_name") != rules.UNKNOWN_COMPANY)
        .groupBy("role_filter", "company_name")
        .agg(count("*").alias("job_count"), avg("ranking_score").alias("avg_score"))
    )
    return build_bar_chart(counts, "company_name")


def _build_count_panel(metrics: DataFrame, panel: str) -> DataFrame:
    return metrics.unpivot("role_filter", None, "label", "amount").withColumn(
        "panel", lit(panel)
    )


def _build_bar_panel(chart: DataFrame, panel: str, label: str) -> DataFrame:
    renamed_chart = chart.withColumnsRenamed({label: "label", "job_count": "amount"})
    return renamed_chart.select(
        "role_filter", lit(panel).alias("panel"), "label", "amount", "bar_percent"
    )


def build_bar_panels(job_skills: DataFrame, matches: DataFrame) -> DataFrame:
    """Union the skill and company bar charts into rows of (`role_filter`, `panel`, `label`, `amount`, `bar_percent`)."""
    skills_panel = _build_bar_panel(skills_demand(job_skills), "skill", label="skill")
    return skills_panel.unionByName(
        _build_bar_panel(top_companies(matches), "company", label="company_name")
    )


def build_panels(
    enriched_jobs: DataFrame, filters: Controls = DEFAULT_FILTERS
) -> DataFrame:
    """Compute all dashboard metrics from active jobs that already have their flag and skill columns."""
    matches = matching_jobs(enriched_jobs, filters)
    # Add a placeholder row per role filter so that filters with no jobs still report zero counts.
    placeholder_rows = enriched_jobs.sparkSession.range(1).select(
        explode(string_array(filters.role_filters)).alias("role_filter")
    )
    card_counts = (
        with_card_fields(matches)
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("role_filter")
        .agg(
            *(
                count_if(flag).alias(label)
                for label, flag in {"featured": "featured", **CARD_TAGS}.items()
            )
        )
    )
    count_panels = _build_count_panel(
        compute_kpis(enriched_jobs, filters), "readout"
    ).unionByName(_build_count_panel(card_counts, "card"))
    panels = build_bar_panels(enriched_jobs, matches).unionByName(
        count_panels, allowMissingColumns=True
    )
    return panels.filter(col("role_filter").isin(*filters.role_filters))


def compute_facet_counts(
    jobs: DataFrame, audiences: tuple[rules.Audience, ...] = rules.DEFAULT_AUDIENCES
) -> DataFrame:
    """Count the matching jobs for every combination of filter values.

    Jobs are pre-aggregated once into a few thousand buckets. Only those buckets are exploded across
    the filter values they match, followed by a cumulative sum in descending score order.
    """
    level = lower("experience_level")
    bucket_counts = (
        filter_active(jobs)
        .filter(col("ranking_score") >= 0)
        .groupBy(
            _matching_role_filters(audiences).alias("roles"),
            when(level.isin(*rules.LEVELS), level).otherwise(ANY_LEVEL).alias("level"),
            is_true(col("beginner_friendly")).alias("beginner"),
            labels.is_unrestricted(col("location")).alias("unrestricted"),
            floor(least("ranking_score", lit(rules.MAX_SCORE)))
            .cast("int")
            .alias("score"),
        )
        .count()
    )

    def build_filter_values(unfiltered_value: object, value_col: str) -> Column:
        return array_distinct(array(lit(unfiltered_value), value_col))

    matching_values = {
        "role_filter": col("roles"),
        "level_filter": build_filter_values(ANY_LEVEL, "level"),
        "beginner_only": build_filter_values(False, "beginner"),
        "unrestricted_only": build_filter_values(False, "unrestricted"),
        "min_score": array("score"),
    }
    all_values = {
        "role_filter": string_array(Controls(audiences=audiences).role_filters),
        "level_filter": string_array([ANY_LEVEL, *rules.LEVELS]),
        "beginner_only": lit([False, True]),
        "unrestricted_only": lit([False, True]),
        "min_score": sequence(lit(0), lit(rules.MAX_SCORE)),
    }
    zero_counts = (
        jobs.sparkSession.range(1)
        .withColumns({**all_values, "count": lit(0)})
        .drop("id")
    )
    facet_rows = (
        bucket_counts.withColumns(matching_values)
        .select(zero_counts.columns)
        .union(zero_counts)
    )
    for filter_col in matching_values:
        facet_rows = facet_rows.withColumn(filter_col, explode(filter_col))

    partition_cols = [
        filter_col for filter_col in matching_values if filter_col != "min_score"
    ]
    cumulative_window = Window.partitionBy(*partition_cols).orderBy(desc("min_score"))
    return (
        facet_rows.groupBy(*matching_values)
        .agg(F.sum("count").alias("jobs"))
        .select(
            "role_filter",
            "min_score",
            *partition_cols[1:],
            F.sum("jobs").over(cumulative_window).alias("matched"),
        )
    )
