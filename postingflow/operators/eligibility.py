"""Determine which countries a remote job accepts applicants from.

A 'Remote' location often omits a country restriction that is stated only in the description. A
country in the description is a restriction if the applicant must live or be authorized to work
there, but not if it refers to the employer's location, its customers or business travel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    when,
)

from postingflow.functions.columns import is_true, string_array
from postingflow.functions.countries import Gazetteer, world
from postingflow.operators import adverts
from postingflow.operators.skew import build_join_prefilter
from postingflow.session import repartition_if_small

_APPLICANT = r"(?:you|your|applicants?|candidates?|people|those|someone|anyone|residents?|citizens?|hires?|employees)"
_LEGAL_STATUS = (
    r"(?:residen(?:ts?|cy|ce)|citizens?(?:hip)?|nationals?|passports?|work (?:authori[sz]ation|permits?|visas?|rights)"
    r"|working rights)"
)

# Verbs like 'based' can have any subject. Match the applicant or job only if no unrelated word separates it from the verb.
_APPLICANT_SUBJECT = (
    rf"(?:\A|\b(?:{_APPLICANT}|must|should|needs?|have|required|expected|please|role|position|job)(?:['’]\w++)? "
    r"|\b(?:(?:looking|searching) for|seek(?:s|ing)?|hiring|we (?:need|want)) an? (?:(?!to |for )[\w-]++ ){1,4}?)"
    r"(?:(?:who|that|to|be|is|are|will|also|already|only|\w+ly) )*+"
)

# Phrases that come before (prefix) or after (suffix) the countries a clause restricts applicants to.
_RESTRICTION_PREFIX = (
    rf"\b(?:(?:{_APPLICANT_SUBJECT}(?:based|located|liv(?:e|es|ing)|resid(?:e|es|ing)|domiciled|situated|settled|present)"
    r"(?: and work\w*)?|must be|remote(?:ly| role| position| job)?|hir(?:e|ing)|employ"
    r"|applicants|candidates|applications|hir\w+ people"
    r"|(?:authori[sz]\w+|eligib\w+|rights?|entitled|permitted|permission|allowed|able|permit) (?:to"
    r"|for) (?:\w+ ){0,2}?(?:work|employment)|employable|(?:role|position|job|work) \w++ (?:be )?(?:performed|done)"
    r"|must work|work(?= (?:\w+ly )?from anywhere))(?: \w+ly| anywhere| somewhere| only)? "
    r"(?:in|within|inside|from|out of|across|throughout)"
    rf"|{_LEGAL_STATUS} (?:in|of|for)|(?:open|limited|restricted)(?: only)? (?:to|in)|countries:|location:) "
)
_RESTRICTION_SUFFIX = rf"(?:[- ]based {_APPLICANT}|[- ]only\b| {_LEGAL_STATUS})"
_LOCATION_BASED = rf"{_APPLICANT_SUBJECT}(?<=be |are |is )([\w. ]{{1,40}}?)[- ]based\b"

# A restriction's country list ends at an exception or at a word that introduces unrelated locations.
_SCOPE_TERMINATOR = (
    r"\b(?:except|excluding|outside|other than|apart from|not|where|because|since|so|to|with|for"
    r"|travel\w*|visit\w*|trips?"
    r"|serv(?:e|ing)|support\w*|customers|clients|offices?|teams?)\b"
)

_NEGATED = r"(?:\b(?:not|cannot|never|unable|no|ineligible)\b|n['’]t\b)"
# A double negative states a requirement: 'we cannot hire outside Spain', 'do not apply unless you live in Spain'.
_NEGATED_OUTSIDE = rf"(?i)^.*?{_NEGATED}.*?\b(?:outside(?: of)?|unless .*? in) |^.*?\boutside(?: of)? (?=.*{_NEGATED})"

_NEGATED_CONDITIONAL = (
    rf"(?i)^if you\b[^,]*?{_NEGATED}[^,]*? in ([^,]++),.*{_NEGATED}.*"
)

# A condition only scopes the rest of the clause and excludes no applicants: 'if you live in Spain, you get a pension'.
_CONDITION = r"(?i)^(?:if|for|where|when)\b(?:(?!\b(?:must|only|need)\b)[^,])*+(?:,(?! (?:please )?apply\b) ?|\z)"

# Clauses about duties, benefits or products also mention countries. They are ignored unless they use mandatory terms.
_UNRELATED_TOPIC = (
    r"(?i)^you(?:['’]ll| will) (?:also |\w+ly )?+(?!(?:be|need|have|hold|live|reside|work|already)\b)"
    r"|\b(?:gets?|receives?|enjoys?)\b|^(?:our|the) (?:services?|apps?|platform|products?)\b"
)
_MANDATORY_TERMS = (
    rf"(?i)\b(?:must|required?|needs? to|have to|only {_APPLICANT}|{_APPLICANT} only)\b"
)

# Only sentences that contain one of these keywords are split into clauses.
_RESTRICTION_PREFILTER = (
    r"(?i)based|locat|liv|resid|domicil|situat|settled|present|must|remote|hir[ei]|employ|applica|candidate|people"
    r"|authori|eligib|right|entitled|permi|allowed|able to|citizen|national|passport|visa|open|limited|restricted|only"
    r"|countries|outside|anywhere|performed|done"
)


def _extract_required_countries(clause: Column, gazetteer: Gazetteer) -> Column:
    normalized = regexp_replace(clause, _NEGATED_CONDITIONAL, "you must be in $1")
    normalized = regexp_replace(normalized, _NEGATED_OUTSIDE, "you must be in ")
    affirmative_text = regexp_replace(
        normalized, rf"{_CONDITION}|{_NEGATED}(?! only).*", ""
    )
    is_unrelated = normalized.rlike(_UNRELATED_TOPIC) & ~normalized.rlike(
        _MANDATORY_TERMS
    )
    is_exclusion = (normalized == clause) & clause.rlike(
        rf"(?i){_NEGATED}(?: be)? (?:eligible|considered|accepted|apply)|ineligible"
    )
    candidate_spans = concat(
        regexp_extract_all(
            affirmative_text,
            lit(rf"(?i){_RESTRICTION_PREFIX}(.*?)(?={_SCOPE_TERMINATOR}|\z)"),
            1,
        ),
        regexp_extract_all(
            affirmative_text,
            lit(
                rf"(?i)(?<![\w.])((?:[\p{{L}}.]++,?[ /]){{0,4}}?[\p{{L}}.]++){_RESTRICTION_SUFFIX}"
            ),
            1,
        ),
        regexp_extract_all(affirmative_text, lit(f"(?i){_LOCATION_BASED}"), 1),
    )
    return when(
        ~is_exclusion & ~is_unrelated,
        gazetteer.named_in(array_join(candidate_spans, "; ")),
    )


def text_countries(descriptions: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Collect the countries required by any `description` of a `job_hash` as `text_countries`; omit jobs with none."""
    clause = col("clause")
    requirement_level = col("need")
    is_required = (requirement_level == "required") | (
        requirement_level.isNull()
        & clause.rlike(rf"(?i)\b(?:{_APPLICANT} must|only)\b")
    )
    required_clauses = adverts.clauses(
        descriptions, about=_RESTRICTION_PREFILTER
    ).filter(is_true(is_required))
    job_countries = required_clauses.select(
        "job_hash",
        explode(_extract_required_countries(clause, gazetteer)).alias("country"),
    )
    return job_countries.groupBy("job_hash").agg(
        sort_array(collect_set("country")).alias("text_countries")
    )


def with_eligibility(
    jobs: DataFrame, descriptions: DataFrame, country: str
) -> DataFrame:
    """Add `location_countries`, `text_countries` and an `eligible` flag for applicants in `country`.

    A job is eligible if each list is empty or contains the country. `descriptions` may have any number
    of rows per job. Descriptions are parsed map-side, and only the extracted countries are shuffled.
    """
    gazetteer, country = world(jobs.sparkSession), country.upper()
    if country not in gazetteer.names.values():
        raise ValueError(f"{country!r} is not an ISO 3166-1 alpha-2 country code")
    texts = descriptions.select("job_hash", "description")
    prefiltered_texts = repartition_if_small(
        build_join_prefilter(jobs, "job_hash")(texts), ["job_hash"], texts
    )
    jobs_with_countries = jobs.join(
        text_countries(prefiltered_texts, gazetteer), "job_hash", "left"
    ).withColumns(
        {
            "location_countries": gazetteer.of_location(col("location")),
            "text_countries": coalesce("text_countries", string_array(())),
        }
    )

    def allows_country(col_name: str) -> Column:
        return (size(col_name) == 0) | array_contains(col_name, country)

    return jobs_with_countries.withColumn(
        "eligible",
        allows_country("location_countries") & allows_country("text_countries"),
    )
