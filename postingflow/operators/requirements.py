"""Extract skill, visa sponsorship and time zone requirements from job descriptions.

Unlike the ranking score, this parses the visible text clause by clause and matches whole words. As a
result, 'digital' does not match git, a negation is scoped to its verb, and text about the employer or
its benefits is not treated as a requirement.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    lower,
    min_by,
    regexp_replace,
    regexp_substr,
    struct,
    translate,
    upper,
    when,
)

from postingflow.functions.columns import is_true, string_array, with_column_once
from postingflow.functions.text import PrefilteredPattern, contains_any
from postingflow.operators import adverts, skill_mentions
from postingflow.rules import DEFAULT_RUBRIC, get_all_skills
from postingflow.session import materialize, set_aside

# Skills that are common in postings but earn no points in the default rubric.
UNSCORED_SKILLS = (
    "api design",
    "avro",
    "aws",
    "bigquery",
    "c++",
    "dashboard",
    "data modeling",
    "data modelling",
    "flink",
    "forecasting",
    "funnel",
    "gcp",
    "java",
    "kafka",
    "kubernetes",
    "lakehouse",
    "looker",
    "negotiation",
    ".net",
    "parquet",
    "pricing",
    "redshift",
    "scala",
    "star schema",
    "statistics",
    "tableau",
    "terraform",
    "infrastructure as code",
    "ruby on rails",
)
KNOWN_SKILLS = (*get_all_skills(DEFAULT_RUBRIC), *UNSCORED_SKILLS)

_PERMIT = r"\b(?:visas?(?! cards?)|permits?|immigration|h-?1b|(?:green|blue) cards?|work authori[sz]ation)\b"
_VISA_TOPIC = PrefilteredPattern(
    f"sponsor|{_PERMIT}",
    ("sponsor", "visa", "permit", "immigration", "1b", " card", "work authori"),
)
_HELP = r"(?:support|assist\w*|help)"
_SPONSORSHIP = (
    rf"\bsponsor.{{0,40}}{_PERMIT}|{_PERMIT}.{{0,40}}\bsponsor"
    rf"|{_PERMIT}(?: (?:and|or|&) \w+)? (?:costs|fees) (?:are|will be) (?:\w+ )?(?:covered|paid)"
    rf"|{_PERMIT}(?: (?:and|or|&) \w+)? {_HELP}|\b(?:{_HELP}|arrange|handle|sort out|take care of"
    rf"|cover)(?: \w+){{0,4}} {_PERMIT}"
    r"|\b(?:offer\w*|provid\w+|requir\w+|need\w*|eligible for|without|no) sponsorship\b(?! (?:packages"
    r"|deals|sales|revenue))"
    r"|\A\W*+sponsorship(?::| is| will| can| may| not| (?:un)?available| offered| provided)"
    r"|\bsponsor(?: (?:\w+ )?(?:candidates|applicants|you)\b| at this time| for this|\W*+\z)"
)
_REFUSAL = (
    r"(?:\b(?:not|cannot|never|unable|without|no|nor|neither)\b|n['’]t\b)(?! only| cost| charge| problem| worr)"
    rf"(?: [\w'’-]++,?){{0,7}}? (?:sponsor|{_PERMIT})"
    rf"|(?:sponsor\w*+|{_PERMIT})(?: (?!who|that|which|if\b)\w++){{0,6}}?(?: (?:is|are|will|can|do))?+"
    r"(?:(?:(?<=is|are|will|can|ship) (?:\w+ly )?not|n['’]t| cannot| won['’]t)\b(?! (?:an? (?:problem|issue)|cost))"
    r"| (?:unavailable|impossible|off the table|out of the question)|[:?] (?:no|none|not)\b)"
)

_ZONE_IN_T = r"[ECMP][SD]T|[CEW]ES?T|[CEW]AT|[ABGIJK]ST|SAST|[EP]T|(?:SG|HK|PH|PK|BR)T|(?:A[CEKW]|NZ)[SD]T"
_OTHER_ZONE_CUES = (
    "utc",
    "gmt",
    "msk",
    " time",
    "eastern",
    "central",
    "mountain",
    "pacific",
)
_ZONE = (
    r"(?:(?:UTC|GMT)(?: ?(?:\+/-|[+−±-]) ?\d{1,2}(?::\d\d)?)?"
    rf"|MSK|{_ZONE_IN_T}"
    r"|(?:US |Central |Eastern |Western )?(?:Eastern|Central|Mountain|Pacific|European|India)(?: Standard)? Time"
    r"|US (?:Eastern|Central|Mountain|Pacific)|(?:Eastern|Pacific)(?= (?:\w+ )?hours))"
)
_ZONE_LINK = r"(?:,? (?:to|and|or|through) |, | ?[/–] ?| ?- ?(?=\p{L}))"
# Avoid false positives on abbreviations that are also ordinary words: 'we eat', 'the west coast'.
_ZONES = (
    r"(?i)\b(?!(?<=\bwe |\byou |\bto |\bwill |\ba )(?-i:eat|cat)\b(?! hours| time)|(?-i:[Ww]est)\b(?! hours| time))"
    rf"{_ZONE}\b(?:{_ZONE_LINK}{_ZONE}\b)*+"
)

# A time zone is a requirement if its clause is about working hours or residence, unless it describes the employer or a system.
_WORKING_TIME = (
    r"\b(?:hours|overlap\w*|time ?zones?|zones?|work\w*|live|living|based|located|resid\w+|availab\w+|online|reachable"
    r"|shifts?|schedule|must|within|only)\b"
)
_OTHER_TIME = (
    r"\b(?:closes?|closing|deadline|apply by|due|servers?|logs?|timestamps?|interviews?|cron"
    r"|backups?)\b(?! to)"
)
_EMPLOYERS_TIME = r"\A\W*+(?:our|we|most of|the (?:\w+ )?(?:team|company|office|founders?)|head|hq|customers|clients)\b"
_ADDRESSES_APPLICANT = (
    r"\b(?:you|your|applicants?|candidates?|someone|people|only|remote|must|requir\w+|expect\w*|need|hir\w+"
    r"|(?:core|working) hours)\b"
)


def _classify_visa_sponsorship(lowered: Column) -> Column:
    is_statement = (
        _VISA_TOPIC.matches(lowered)
        & lowered.rlike(_SPONSORSHIP)
        & ~lowered.endswith("?")
    )
    return when(
        is_statement, when(lowered.rlike(_REFUSAL), "refused").otherwise("offered")
    )


def _mentions_timezone(clause: Column, lowered: Column) -> Column:
    """Check for a time zone. Most abbreviations are too short for a substring prefilter, so prefilter on their final 't'."""
    is_candidate = PrefilteredPattern(_ZONES, _OTHER_ZONE_CUES).may_match(
        lowered
    ) | clause.rlike(rf"(?i)t\b(?<=\b(?:{_ZONE_IN_T}))")
    return is_candidate & clause.rlike(_ZONES)


def _extract_required_timezone(clause: Column, lowered: Column) -> Column:
    """Extract the time zone, alternatives ('A or B') or range ('A to B') in which applicants must work or live."""
    is_requirement = (
        col("names_zone")
        & lowered.rlike(_WORKING_TIME)
        & ~lowered.rlike(_OTHER_TIME)
        & ~is_true(col("need").isin("waived", "preferred"))
        & (
            (col("need").isNotNull() & ~lowered.rlike(_EMPLOYERS_TIME))
            | lowered.rlike(_ADDRESSES_APPLICANT)
        )
    )
    zones = regexp_replace(
        upper(regexp_substr(clause, lit(_ZONES))),
        r"(?<=UTC|GMT) ?([+−±-]) ?(?=\d)",
        "$1",
    )
    is_range = zones.rlike(r" TO | THROUGH |–|-\s?\p{L}") | clause.rlike(
        rf"(?i)\bbetween (?:the )?{_ZONE}"
    )
    normalized_zones = regexp_replace(
        translate(zones, "−", "-"),
        rf"(?i)(?<!\+){_ZONE_LINK}",
        when(is_range, " to ").otherwise(" or "),
    )
    return when(is_requirement, normalized_zones)


def _aggregate_per_job(
    facts: DataFrame, passthrough_cols: list[str], skills: Iterable[str]
) -> DataFrame:
    # 'refused' sorts after 'offered', so max() gives a refusal precedence.
    job_terms = (
        facts.filter(col("place").isNotNull())
        .groupBy(*passthrough_cols)
        .agg(
            F.max("stance").alias("visa_stance"),
            min_by("zone", when(col("zone").isNotNull(), col("place"))).alias(
                "timezone_requirement"
            ),
        )
    )
    job_skills = skill_mentions.extract_skills_per_job(
        facts.filter(col("phrase").isNotNull()), skills
    )
    return job_terms.join(job_skills, "job_hash", "left").select(
        *passthrough_cols,
        *(
            coalesce(name, string_array(())).alias(name)
            for name in ("required_skills", "preferred_skills")
        ),
        "visa_stance",
        is_true(col("visa_stance") == "offered").alias("visa_sponsorship"),
        "timezone_requirement",
    )


def requirements(jobs: DataFrame, skills: Iterable[str] = KNOWN_SKILLS) -> DataFrame:
    """Extract requirements from the `description` of each `job_hash`, passing the other columns through.

    - `required_skills` and `preferred_skills`: a skill mentioned as both counts as required. Both
      cover the given `skills` plus any skills inferred from the descriptions.
    - `visa_stance`: 'offered', 'refused' or null. `visa_sponsorship` is true only for 'offered'.
    - `timezone_requirement`: the first time zones specified for work or residence, or null.

    Each description is parsed once, without being shuffled, into a few facts per clause.
    """
    skills = set(skills)
    clause = col("clause")
    passthrough_cols = jobs.drop("description").columns
    lowered = col("lowered")
    clauses_df = adverts.clauses(jobs).withColumn("lowered", lower(clause))
    terms = struct(
        _classify_visa_sponsorship(lowered).alias("stance"),
        _extract_required_timezone(clause, lowered).alias("zone"),
    )
    terms_df = with_column_once(
        clauses_df, "names_zone", _mentions_timezone(clause, lowered)
    ).select("*", inline(array(terms)))
    is_about_terms = col("names_zone") | contains_any(
        lowered, ("sponsor", "relocation")
    )
    phrases_df = skill_mentions.explode_phrases(
        terms_df, col("need").isin("required", "preferred") & ~is_about_terms, skills
    )

    # Always keep the first clause so that a job with no requirements still gets an output row.
    is_first_clause = (
        greatest(
            *(col("place")[name] for name in clauses_df.schema["place"].dataType.names)
        )
        == 0
    )
    has_terms = is_first_clause | col("stance").isNotNull() | col("zone").isNotNull()
    relevant_df = phrases_df.filter(has_terms | col("phrase").isNotNull()).select(
        *passthrough_cols,
        when(has_terms, col("place")).alias("place"),
        "need",
        "phrase",
        "slot",
        "stance",
        "zone",
    )
    with set_aside(relevant_df, "clauses") as facts:
        return materialize(_aggregate_per_job(facts, passthrough_cols, skills))
