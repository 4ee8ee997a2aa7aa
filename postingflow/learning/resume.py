"""Score how well a job matches a user's skill profile, even when it uses different terms for the same work.

A profile is either a role from the user's rubric or the skills in a resume. Each profile is expanded from
the job corpus: a word is weighted by how strongly its use correlates with mentions of the profile's skills.
A posting that asks for Flink can therefore earn credit from a profile that lists only Kafka.

The score gives equal weight to the job's coverage of the profile's skills and to the cosine similarity
between the job's words and the expanded profile.
"""

from collections.abc import Iterable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from postingflow import rules
from postingflow.functions.columns import string_array, with_column_once
from postingflow.functions.points import skills_for_role
from postingflow.functions.text import words
from postingflow.learning.features import with_text
from postingflow.operators.skew import lookup_join
from postingflow.operators.skill_mentions import find_mentioned_skills
from postingflow.rules import Role, Rubric
from postingflow.session import materialize

# A word is added to a profile only if its correlation reaches this minimum and is this many standard errors above zero.
_MIN_CORRELATION = 0.05
_Z_SCORE = 3.0
# Maximum document frequency: words found in nearly every description only indicate that a description exists.
_MAX_WORD_SHARE = 0.75

# Floor on a profile's total points, so matching the only skill of a small profile does not give a perfect score.
_MIN_PROFILE_POINTS = 20

MAX_PROFILES = 200


def build_profiles(
    resumes: DataFrame, skills: Iterable[str], max_profiles: int = MAX_PROFILES
) -> Rubric:
    """Build one 'resume:<resume_id>' profile per row from the `skills` mentioned in its `resume_text`.

    Every job is scored against all profiles in one pass, so more than `max_profiles` rows raise a ValueError.
    """
    rows = resumes.select(
        "resume_id", find_mentioned_skills(lower("resume_text"), skills)
    ).take(max_profiles + 1)
    if len(rows) > max_profiles:
        raise ValueError(f"match at most {max_profiles} résumés at a time")
    return tuple(
        Role(f"resume:{resume_id}", (), tuple(matched or ()), tuple(matched or ()))
        for resume_id, matched in rows
    )


def _skill_coverage(role: Role) -> Column:
    """Return the fraction of the role's points earned by the skills in a row's `named` column."""
    priority_skills = [skill for skill in role.skills if skill in role.priority_skills]
    bonus = rules.PRIORITY_SKILL_POINTS - rules.SKILL_POINTS
    earned_points = (
        size(array_intersect("named", string_array(role.skills))) * rules.SKILL_POINTS
        + size(array_intersect("named", string_array(priority_skills))) * bonus
    )
    return earned_points / max(
        len(role.skills) * rules.SKILL_POINTS + len(priority_skills) * bonus,
        _MIN_PROFILE_POINTS,
    )


def _role_skill_words(role: Role) -> Column:
    """Tokenize the role's skills, including their plural forms."""
    return words(lit(" ".join(f"{skill} {skill}s {skill}es" for skill in role.skills)))


def _build_documents(jobs: DataFrame, raw_jobs: DataFrame, rubric: Rubric) -> DataFrame:
    """Return each job's distinct `words`, mentioned rubric skills (`named`) and skill `coverage` per role."""
    text = concat_ws("\n", lower("title"), "text")
    skills = rules.get_all_skills(rubric)
    return with_column_once(
        with_text(jobs, raw_jobs), "named", find_mentioned_skills(text, skills)
    ).select(
        "job_hash",
        "named",
        array_distinct(words(text)).alias("words"),
        array(*map(_skill_coverage, rubric)).cast("array<double>").alias("coverage"),
    )


def _expand_profiles(documents: DataFrame, num_roles: int) -> DataFrame:
    """Return (`role_no`, `word`, `weight`) rows for significantly correlated words, L2-normalized per role."""
    coverages = [col("coverage")[index] for index in range(num_roles)]

    def agg_per_role(agg_func) -> Column:
        return array(*map(agg_func, coverages)).cast("array<double>")

    corpus_stats = documents.agg(
        struct(
            count("*").alias("jobs"),
            agg_per_role(avg).alias("mean"),
            agg_per_role(stddev_pop).alias("deviation"),
        )
    ).scalar()
    word_stats = (
        documents.select(explode("words").alias("word"), "coverage")
        .filter(~col("word").isin(StopWordsRemover.loadDefaultStopWords("english")))
        .groupBy("word")
        .agg(count("*").alias("uses"), agg_per_role(avg).alias("means"))
        .withColumn("overall", corpus_stats)
        .filter(col("uses") <= col("overall.jobs") * _MAX_WORD_SHARE)
        .select("*", posexplode("means").alias("role_no", "mean"))
    )
    role_index = col("role_no")
    num_jobs = col("overall.jobs")
    effect_size = try_divide(
        col("mean") - col("overall.mean")[role_index],
        col("overall.deviation")[role_index],
    )
    correlation = F.round(
        effect_size * sqrt(try_divide("uses", num_jobs - col("uses"))), 9
    )
    word_weights = word_stats.withColumn("weight", correlation).filter(
        col("weight") >= greatest(lit(_MIN_CORRELATION), _Z_SCORE / sqrt(num_jobs))
    )
    word_weights = materialize(word_weights.select("role_no", "word", "weight"))
    norms = word_weights.groupBy("role_no").agg(
        F.round(sqrt(F.sum(col("weight") ** 2)), 9).alias("length")
    )
    return (
        lookup_join(word_weights, norms, ["role_no"])
        .withColumn("weight", col("weight") / col("length"))
        .drop("length")
    )


def _context_similarity(
    documents: DataFrame, profiles: DataFrame, num_roles: int
) -> DataFrame:
    """Return the `cosine` similarity per profile and the matched words (`evidence`) for jobs with any profile word."""
    product = col("weight") / sqrt("length")
    cosines = array(
        *(F.sum(when(col("role_no") == index, product)) for index in range(num_roles))
    )
    with_length = documents.withColumn("length", size("words"))
    job_words = with_length.select("job_hash", "length", explode("words").alias("word"))
    return (
        lookup_join(job_words, profiles, ["word"])
        .groupBy("job_hash")
        .agg(
            collect_list(struct(-col("weight"), "role_no", "word")).alias("evidence"),
            cosines.cast("array<double>").alias("cosine"),
        )
    )


def _with_role_scores(
    jobs: DataFrame, raw_jobs: DataFrame, rubric: Rubric
) -> DataFrame:
    """Return each job's score per role (`fits`), mentioned skills (`named`) and matched profile words (`evidence`)."""
    documents = materialize(_build_documents(jobs, raw_jobs, rubric))
    similarities = _context_similarity(
        documents, _expand_profiles(documents, len(rubric)), len(rubric)
    )
    scores = transform(
        "coverage",
        lambda coverage, i: F.round(50 * (coverage + zeroifnull(get("cosine", i))), 2),
    )
    return (
        documents.drop("words")
        .join(similarities, "job_hash", "left")
        .withColumn("fits", scores)
    )


def score_profiles(jobs: DataFrame, raw_jobs: DataFrame, profiles: Rubric) -> DataFrame:
    """Return the `resume_match_score` (0 to 100) for every job and `profile`. A profile without skills scores 0."""
    scores = _with_role_scores(jobs, raw_jobs, profiles).select(
        "job_hash", posexplode("fits").alias("role_no", "fit")
    )
    profile_name = string_array(role.name for role in profiles)[col("role_no")]
    return scores.select(
        profile_name.alias("profile"),
        "job_hash",
        col("fit").alias("resume_match_score"),
    )


def match_resumes(jobs: DataFrame, raw_jobs: DataFrame, rubric: Rubric) -> DataFrame:
    """Return each job's best-matching `role_name`, its `resume_match_score` (0 to 100) and the terms that explain it.

    `matched_skills` lists the role's skills that the job mentions. `related_terms` lists all its other words in the
    role's expanded profile, by descending weight. A job that matches no role has a null role name and scores 0.
    """
    score = col("resume_match_score")
    role_index = col("role_no")
    role_name = col("role_name")
    best_matches = (
        _with_role_scores(jobs, raw_jobs, rubric)
        .withColumn("resume_match_score", coalesce(array_max("fits"), lit(0.0)))
        .withColumn(
            "role_no", when(score > 0, array_position("fits", score) - 1).cast("int")
        )
        .withColumn(
            "role_name", get(string_array(role.name for role in rubric), role_index)
        )
    )
    role_skills = skills_for_role(
        role_name, rubric, lambda role: string_array(role.skills)
    )
    skill_words = skills_for_role(role_name, rubric, _role_skill_words)
    ranked_words = sort_array(
        F.filter("evidence", lambda entry: entry["role_no"] == role_index)
    )["word"]
    related_terms = coalesce(array_except(ranked_words, skill_words), string_array(()))
    return best_matches.select(
        "job_hash",
        "role_name",
        "resume_match_score",
        array_intersect("named", role_skills).alias("matched_skills"),
        related_terms.alias("related_terms"),
    )
