"""Extract skill mentions from job adverts without a complete skill vocabulary.

Each clause is split on stop words into candidate phrases. Context patterns identify some of them as skills:
those after 'experience with', before 'is a plus', or alone in a list of requirements. A phrase that often
appears in these contexts is learned as a skill, and is then also recognized where no pattern matches.
"""

import re
from collections.abc import Iterable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_position,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from postingflow.functions.columns import is_true, string_array, with_column_once
from postingflow.functions.text import PrefilteredPattern
from postingflow.operators.adverts import REQUIRED_TERMS, PREFERRED_TERMS
from postingflow.operators.skew import broadcast_if_small, lookup_join
from postingflow.session import materialize

MAX_NGRAM_WORDS = 3

# To be learned as a skill, a phrase needs this minimum count and share of mentions in high-confidence contexts.
_MIN_CONFIDENT_MENTIONS = 2
_MIN_CONFIDENT_SHARE = 0.1

# Domain stop words that introduce a skill, qualify it, or name a skill category.
_PROFICIENCY_WORDS = (
    "experience experienced knowledge expertise proficiency proficient familiarity familiar fluency fluent grasp "
    "command mastery understanding exposure comfort comfortable competence background skilled skill skills expert "
    "versed trained confident certification certified know-how adept conversant competent knowledgeable grounding "
    "competency"
).split()
_QUALIFIER_WORDS = (
    "strong solid good great excellent deep advanced basic proven practical professional hands-on working prior "
    "previous past extensive demonstrated modern daily some the both either also ideally preferably especially "
    "in-depth thorough outstanding exceptional demonstrable significant substantial idiomatic intermediate expert-level"
).split()
_ADVERT_STOP_WORDS = (
    "year years know knows knowing use uses used using work worked need needs require requires must bring expect "
    "like including includes e.g etc via well inside plus bonus points advantage asset nice would "
    "help helps counts earns "
    "ability able practice similar related relevant equivalent tools tooling technologies frameworks stack least "
    "one two three four five several every day required essential mandatory needed necessary expected crucial vital "
    "non-negotiable must-have preferred desirable desired optional helpful useful beneficial advantageous welcome "
    "appreciated valued highly strongly nice-to-have someone"
).split()

# Verbs that start a responsibility, and endings of phrases that describe people, employment terms or traits.
_VERBS = (
    r"(?:build|maintain|develop|deliver|own|lead|support|mentor|monitor|review|deploy|extend|document)(?:ing)?"
    r"|(?:writ|creat|manag|improv|operat|tun|optimi[sz]|automat|driv|defin|analy[sz]|migrat|measur)(?:e|ing)"
    r"|run(?:ning)?|ship(?:ping)?|designing|built|written"
)
_NON_SKILL_TERMS = (
    r"\b(?:teams?|colleagues|customers|clients|users|people|partners|engineers?|analysts|scientists|managers?|designers"
    r"|developers|leadership|peers|player|degree|diploma|languages?|english|authori[sz]ation|permits?|visas?"
    r"|sponsorship|travel|relocation|hours|remote|(?:full|part)-time|attitude|mindset|curiosity|ambiguity|detail"
    r"|environments?|compan(?:y|ies)|start-?ups?|industry|field|time|production|call|letter|cv"
    r"|references|applicants|candidates|applications|platforms|providers|protocols|libraries|spirit"
    r"|communication|communicator|interpersonal|organi[sz]ational|analytical|verbal|problem.solving|teamwork|ethic"
    r"|self-\w+(?:ed|er)|\w+-(?:oriented|minded|driven|focused|paced)"
    r"|curious|humble|kind|friendly|reliable|independent|proactive|motivated|passionate|enthusias(?:m|tic)|organi[sz]ed"
    r"|\A(?:systems|programming|coding|software|technical)"
    r"|arabic|chinese|dutch|french|german|hindi|italian|japanese|mandarin|polish|portuguese|russian|spanish)\z"
)

# Nouns that follow a skill without being part of its name, and category nouns that introduce examples.
_ASPECT_NOUNS = (
    r"principles|concepts|fundamentals|basics|internals|(?:best §)?practices|methodolog(?:y|ies)|ecosystem"
    r"|playbooks|scripts|clusters|charts"
)
_CATEGORY_NOUNS = r"(?:tool|system|platform|database|language|framework|provider|engine|solution)s?|libraries|technologies"
_EXAMPLE_PREFIX = r"(?:such as|like|e\.g\.?|for example|for instance),? "

# Rules applied before parsing a clause, to normalize its wording or remove text that does not name a skill.
# Each rule is (pattern, prefilter substrings, replacement).
_NORMALIZATION_RULES = (
    # A slash between longer words separates alternatives ('Java/Scala') rather than being part of a name ('CI/CD').
    (r"(?<=\w{3}|[+#])/(?=\w{3})|(?<=\band)/", ("/",), " / "),
    (
        r"\b(?:degrees?|diploma|ph\.?d|[bm]sc|(?:bachelor|master)'s(?: degree)?"
        r"|based|located|live|living|reside|residing) in "
        r"(?:(?!\b(?:with|and (?:have|know|\d)|plus|experience|knowledge|is)\b)[^()])*+"
        r"|\((?:at least |min\w*+\.? )?\d[^()]{0,10}years?\)",
        (" in ", "year)", "years)"),
        " ",
    ),
    (
        r"\b(?:way around|at ease with|(?:firm )?grip on|you understand(?! the\b)"
        r"|foundations? in|(?:track )?record (?:of \w+ing|with|in)"
        r"|(?:least (?:one|two)|one or more) of(?: the following:)?"
        r"|(?<=ve |has |having |also |already |ly )"
        r"(?:mastered|touched|tried|studied|practi[cs]ed|administered|programmed|coded|dabbled)(?: with| in)?"
        r"|experience(?: in| of)? (?!(?:includ|market|account|learn|operat)ing)\w{3,}ing(?: in| with)?"
        r"(?= (?!and\b|or\b|is\b)\w)) ",
        (
            "way around",
            "at ease",
            "grip on",
            "understand",
            "foundation",
            "record ",
            "least ",
            "or more",
            "ed ",
            "ing ",
        ),
        "experience with ",
    ),
    (
        r"\b(?:closely|collaborat\w++|partner(?:ing)?|liais\w++|coordinat\w++|communicat\w++) with ",
        ("closely", "collaborat", "partner", "liais", "coordinat", "communicat"),
        " , ",
    ),
    (
        r"\b(with|of|in) (?!\w++ databases)((?:(?!and |or |with |of |in )[\w-]++ ){0,4}?"
        rf"(?:{_CATEGORY_NOUNS}|\w++(?<=s)(?=,? {_EXAMPLE_PREFIX}))),? (?:\(?{_EXAMPLE_PREFIX}|including |\()",
        ("such as", "like", "e.g", "for example", "for instance", "including", "("),
        " , $2 , experience $1 ",
    ),
    (
        r"\b(?:(?:will be |is |are )?considered )?an? (?:\w++ ){0,2}?(?:plus|advantage|asset|bonus|extra)\b",
        ("plus", "advantage", "asset", "bonus", "extra"),
        "a plus",
    ),
)

_TOKEN = r"\.?[\p{L}\p{N}]++(?:[-/.&_'’][\p{L}\p{N}]++)*+[+#]*+|[,:()/&]"

# These patterns match a tagged clause, in which every word except stop words is prefixed with '§'.
_PHRASE = r"§\S++(?: §\S++)*+"
_QUALIFIER_PREFIX = rf"(?:(?:{'|'.join(_QUALIFIER_WORDS)}) )*+"
_PHRASE_LIST = rf"{_QUALIFIER_PREFIX}({_PHRASE}(?:(?: (?:[,/&()]|(?:and|or|plus|as well as)\b))++ {_QUALIFIER_PREFIX}{_PHRASE})*+)"
_PLATFORM = rf" (?:in|on) (?!the ){_PHRASE_LIST}"
_PLATFORM_CUES = (" in ", " on ")
_CONFIDENT_CONTEXTS = (
    PrefilteredPattern(
        rf"(?<!\S)(?:(?:{'|'.join(_PROFICIENCY_WORDS)}|years?|use|past work|worked|at §home) (?:with|in|of|using|at)|exposure "
        rf"to|know(?:s|ing)?) {_PHRASE_LIST}",
        (" with ", " in ", " of ", " using ", " at ", "exposure to", "know"),
    ),
    PrefilteredPattern(
        rf"\A{_PHRASE_LIST}(?: \))?(?: (?:{'|'.join(_PROFICIENCY_WORDS)})\b| (?:is |are |would be |\w+ly |also "
        rf"|not )*+(?:{REQUIRED_TERMS}|{PREFERRED_TERMS})\b| would be \S++\z)",
        (" ",),
    ),
)
_LIKELY_CONTEXTS = (
    PrefilteredPattern(
        r"(?<!\S)(?:with|us(?:e|es|ed|ing)|via|through|such as|like|e\.g|includ(?:es|ing)|stack is|needs?"
        r"|requires?|bring|ideally"
        rf"|preferably|points for|strong|solid|advanced|experience) {_PHRASE_LIST}",
        (" §",),
    ),
    PrefilteredPattern(
        rf"(?<!\S)§(?:{_VERBS}|cod(?:e|ing)|program(?:ming)?|runs)\b.{{0,60}}?{_PLATFORM}",
        _PLATFORM_CUES,
    ),
    PrefilteredPattern(
        rf"(?:\A| (?!§)\S++ ){_PHRASE_LIST} (?:{'|'.join(_PROFICIENCY_WORDS)})\b",
        sorted({f" {word[:3]}" for word in _PROFICIENCY_WORDS}),
    ),
    PrefilteredPattern(
        rf"\A{_PHRASE_LIST} (?:is|are|will be) (?:the|our|your) (?:\S++ )?(?:§?tools?|tooling|technologies|stack)\b",
        ("tool", "technologies", "stack"),
    ),
)
_CONTEXT_PATTERNS = {
    "sure": _CONFIDENT_CONTEXTS,
    "likely": _LIKELY_CONTEXTS,
    "alone": (PrefilteredPattern(rf"(?:\A|: ){_PHRASE_LIST}(?: \))?\z", ("§",)),),
    "last": (PrefilteredPattern(rf"{_PLATFORM}\z", _PLATFORM_CUES),),
}


def find_mentioned_skills(lowercase_text: Column, skills: Iterable[str]) -> Column:
    """Return a sorted array of the `skills` found as whole words in the text, including plural and '-ing' forms."""
    alternation = "|".join(
        map(re.escape, sorted(set(skills), key=lambda skill: (-len(skill), skill)))
    )
    pattern = rf"(?<![\p{{L}}\p{{N}}])({alternation or '(?!)'})(?:s|es|ing)?(?![\p{{L}}\p{{N}}])"
    return sort_array(
        array_distinct(regexp_extract_all(lowercase_text, lit(pattern), 1))
    )


def _stem(phrase: Column) -> Column:
    """Reduce spelling variants to a common stem, e.g. 'okrs' and 'okr', or 'modelling' and 'modeling'."""
    normalized = phrase
    for variant, canonical in (("-", " "), ("z", "s"), ("elling", "eling")):
        normalized = replace(normalized, lit(variant), lit(canonical))
    return regexp_replace(
        normalized, r"(?=e?s\z)(?<=\p{L}{3})(?:(?<=ch|sh|x)es|(?<!s)s)\z", ""
    )


def _with_tagged_clause(
    clauses: DataFrame, should_parse: Column, known_skills: Iterable[str]
) -> DataFrame:
    """Add `tagged` where `should_parse` is true: the normalized clause with every word except stop words tagged."""
    stop_words = {
        *StopWordsRemover.loadDefaultStopWords("english"),
        *_PROFICIENCY_WORDS,
        *_QUALIFIER_WORDS,
        *_ADVERT_STOP_WORDS,
    }
    clause, text = col("clause"), col("tagged")
    lowercase_clause = when(
        (clause != "") & should_parse, replace(lower(clause), lit("’"), lit("'"))
    )
    normalized_df = with_column_once(clauses, "tagged", lowercase_clause)
    for pattern, cues, replacement in _NORMALIZATION_RULES:
        normalized_df = normalized_df.withColumn(
            "tagged", PrefilteredPattern(pattern, cues).replaced(text, replacement)
        )
    for skill in sorted(
        skill
        for skill in known_skills
        if " " in skill and stop_words & set(skill.split())
    ):
        text = replace(text, lit(skill), lit(skill.replace(" ", "_")))

    def tag_token(token: Column) -> Column:
        has_letter = token.between("a", "z") | token.rlike(r"\p{L}")
        return when(token.isin(sorted(stop_words)) | ~has_letter, token).otherwise(
            concat(lit("§"), token)
        )

    tokens = regexp_extract_all(text, lit(_TOKEN), 0)
    return with_column_once(
        normalized_df, "tagged", array_join(transform(tokens, tag_token), " ")
    )


def explode_phrases(
    clauses: DataFrame, should_parse: Column, known_skills: Iterable[str]
) -> DataFrame:
    """Explode the clauses matching `should_parse` into one row per `phrase`.

    `slot` is the confidence that the phrase is a skill, based on its context: 'sure', 'likely' or null.
    A clause with no phrases keeps one row, with both columns null.
    """
    tagged = col("tagged")
    tagged_phrase = col("marked")
    phrase = col("phrase")
    section = col("section")

    def extract_phrase_lists(context: PrefilteredPattern) -> Column:
        return when(
            context.may_match(tagged),
            regexp_extract_all(tagged, lit(context.pattern), 1),
        )

    context_df = _with_tagged_clause(clauses, should_parse, known_skills)
    for name, contexts in _CONTEXT_PATTERNS.items():
        phrase_lists = concat_ws(" , ", *map(extract_phrase_lists, contexts))
        matches = when(
            tagged.contains("§") & (section != "heading"),
            regexp_extract_all(phrase_lists, lit(_PHRASE), 0),
        )
        context_df = with_column_once(context_df, name, matches)

    phrases = array_distinct(regexp_extract_all(tagged, lit(_PHRASE), 0))
    exploded_df = context_df.withColumn("marked", explode_outer(phrases))
    stripped_phrase = regexp_replace(
        tagged_phrase, rf"\A§(?:{_VERBS})(?: |\z)|(?:\A| )§(?:{_ASPECT_NOUNS})\z|§", ""
    )
    phrases_df = with_column_once(
        exploded_df, "phrase", replace(stripped_phrase, lit("_"), lit(" "))
    )
    is_responsibility = tagged_phrase.rlike(rf"\A§(?:{_VERBS})\b")
    is_standalone = array_contains("alone", tagged_phrase)
    slot = (
        when(section == "heading", None)
        .when(array_contains("sure", tagged_phrase) & ~is_responsibility, "sure")
        .when(section == "terms", None)
        .when(
            is_standalone & ~is_responsibility & section.isin("asked", "wished"), "sure"
        )
        .when(
            array_contains("likely", tagged_phrase)
            | array_contains("sure", tagged_phrase),
            "likely",
        )
        .when(col("is_item") & is_standalone & ~tagged_phrase.contains(" "), "likely")
        .when(
            col("is_item")
            & (section != "other")
            & array_contains("last", tagged_phrase),
            "likely",
        )
    )
    is_non_skill = (
        (phrase == "")
        | (regexp_count(phrase, lit(" ")) >= MAX_NGRAM_WORDS)
        | phrase.rlike(_NON_SKILL_TERMS)
    )
    valid_slot = when(col("slot").isNotNull() & ~is_non_skill, col("slot"))
    return (
        with_column_once(phrases_df, "slot", slot)
        .withColumn("slot", valid_slot)
        .drop("tagged", "marked", *_CONTEXT_PATTERNS)
    )


def _explode_ngrams(phrases: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode phrases into n-grams (`run`) of up to `MAX_NGRAM_WORDS` words, at word offsets [`first`, `end`)."""
    words = col("words")
    return (
        phrases.withColumns(
            {"words": split("phrase", " "), "phrase_key": xxhash64("phrase")}
        )
        .withColumn("first", explode(sequence(lit(0), size(words) - 1)))
        .withColumn(
            "end",
            explode(
                sequence(
                    col("first") + 1, least(col("first") + MAX_NGRAM_WORDS, size(words))
                )
            ),
        )
        .withColumn(
            "run",
            concat_ws(" ", F.slice(words, col("first") + 1, col("end") - col("first"))),
        )
        .select(
            *passthrough_columns,
            "first",
            "end",
            "run",
            "phrase_key",
            _stem(col("run")).alias("stem"),
            when(col("run") == col("phrase"), col("slot")).alias("slot"),
        )
    )


def extract_skills_per_job(
    phrases: DataFrame, known_skills: Iterable[str]
) -> DataFrame:
    """Aggregate (`job_hash`, `need`, `phrase`, `slot`) rows into `required_skills` and `preferred_skills` per job.

    A phrase in a 'sure' slot is taken whole. Any other phrase yields the longest known or learned skills it
    contains; if it has none but is in a 'likely' slot, it is also taken whole. Skills keep the advert's spelling.
    """
    is_confident = is_true(col("slot") == "sure")
    frequency = col("count")
    ngram_counts = _explode_ngrams(phrases.groupBy("phrase", "slot").count(), "count")
    stem_counts = ngram_counts.groupBy("stem").agg(
        F.sum(when(is_confident, frequency)).alias("sure_uses"),
        F.sum(frequency).alias("uses"),
    )
    learned_skills = stem_counts.filter(
        col("sure_uses")
        >= greatest(lit(_MIN_CONFIDENT_MENTIONS), col("uses") * _MIN_CONFIDENT_SHARE)
    )
    learned_skills = materialize(learned_skills)
    is_known = col("stem").isin(
        [
            _stem(lit(skill + suffix))
            for skill in sorted(set(known_skills))
            for suffix in ("", "ing")
        ]
    )
    candidates = (
        lookup_join(
            _explode_ngrams(phrases, "job_hash", "need"),
            broadcast_if_small(learned_skills, learned_skills.count()),
            ["stem"],
            "left",
        )
        .withColumn("is_skill", is_confident | is_known | col("uses").isNotNull())
        .filter(col("is_skill") | col("slot").isNotNull())
    )
    mention_struct = struct(
        "run", "stem", "need", "phrase_key", "first", "end", "is_skill"
    )
    mentions_per_job = candidates.groupBy("job_hash").agg(
        sort_array(collect_set(mention_struct)).alias("mentions")
    )

    def is_best_match(mention: Column) -> Column:
        def supersedes(other: Column) -> Column:
            contains_mention = (
                (other["first"] <= mention["first"])
                & (other["end"] >= mention["end"])
                & (other.run != mention.run)
            )
            same_phrase = (other.phrase_key == mention.phrase_key) & (
                other.need == mention.need
            )
            return same_phrase & other.is_skill & (contains_mention | ~mention.is_skill)

        return ~exists("mentions", supersedes)

    def get_distinct_skills(need: str, excluded_stems: Column) -> Column:
        matches = F.filter(
            "standing",
            lambda x: (x.need == need) & ~array_contains(excluded_stems, x.stem),
        )
        return F.filter(
            matches,
            lambda x, index: array_position(matches["stem"], x.stem) == index + 1,
        )["run"]

    required_stems = F.filter("standing", lambda x: x.need == "required")["stem"]
    return with_column_once(
        mentions_per_job, "standing", F.filter("mentions", is_best_match)
    ).select(
        "job_hash",
        get_distinct_skills("required", string_array(())).alias("required_skills"),
        get_distinct_skills("preferred", required_stems).alias("preferred_skills"),
    )
