"""Parse job adverts into clauses, each labelled with its section type and requirement level.

Section boundaries come from the markup: every heading starts a new section, and its text only determines
the section type. A requirement level stated in a clause takes precedence over the one its heading implies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    lower,
    ltrim,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    trim,
    when,
)

from postingflow.functions.columns import case_when, is_true, with_column_once
from postingflow.functions.html import HEADING, ITEM, outline_text
from postingflow.functions.text import PrefilteredPattern

# Phrases that mark a clause as preferred, required or waived.
PREFERRED_TERMS = (
    r"(?:an? (?:\w+ ){0,2}?)(?:plus|advantage|asset|bonus|benefit)|(?:nice|good|great).to.haves?|preferred|preferable"
    r"|an? (?:nice|welcome|useful) (?:extra|addition)"
    r"|desirable|desired|optional|helpful|useful|beneficial|advantageous|welcomed?|appreciated|valued|handy"
)
REQUIRED_TERMS = (
    r"required|essential|mandatory|needed|necessary|expected|crucial|vital|non-negotiable"
    r"|(?:a )?must(?:.haves?)?"
)
_PREFERRED_PATTERN = (
    rf"\b(?:(?!welcome to|a yearly|an annual)(?:{PREFERRED_TERMS})|(?:bonus|extra|brownie) (?:points|skills"
    r"|credit|if)|preferably"
    r"|ideally|optionally|(?:not|n['’]t) (?:\w+ly )?(?:required|essential|mandatory|a must|a requirement)|stands? out"
    r"|sets? you apart|an edge|even better|would (?:be (?:nice|great|good|ideal)|help|love)|['’]d love|helps\W*+\z"
    r"|(?:would|['’]d) be (?:\w+ly )?(?!required|needed|essential|necessary|expected)\w++(?= if\b|\W*+\z)"
    r"|be (?:thrilled|delighted|impressed)|(?:given?|have a) preference|preference (?:is|will|goes)|favou?rabl[ey]"
    r"|(?:highly|well) regarded|we prefer|\w+n['’]t hurt)\b|\A(?:bonus|plus):"
)
_PREFERRED_CUES = (
    "plus",
    "advantage",
    "asset",
    "bonus",
    "benefi",
    "have",
    "prefer",
    "nice",
    "welcome",
    "useful",
    "desir",
    "optional",
    "help",
    "appreciated",
    "valued",
    "handy",
    "extra",
    "brownie",
    "ideally",
    "not ",
    "'",
    "’",
    "stand",
    "apart",
    "an edge",
    "better",
    "would",
    "thrilled",
    "delighted",
    "impressed",
    "favo",
    "regarded",
)
_REQUIRED_PATTERN = rf"\b(?:{REQUIRED_TERMS}|needs?|requires?|have to)\b"
_NOT_REQUIRED_PATTERN = (
    r"\b(?:no|neither)\b.{0,200}\b(?:needed|required|necessary|expected|assumed)\b|\bno (?:need|requirement)\b"
    r"|(?:\bnot|n['’]t|\bnever|\bno longer) (?:be )?(?:need(?:ed)?|necessary|us(?:e|ed|ing)|require"
    r"|expect(?:ed)?|ask|involve"
    r"|touch|have to|required to|part of|matter|work with)\b|\bneed(?: not|n['’]t)\b|\b(?:unnecessary|irrelevant)\b"
    r"|\b(?:worry|worries|fine|ok(?:ay)?|no problem) if\b|\bwe(?:['’]ll| will| can) (?:teach|train) you\b"
    r"|\byou(?:['’]ll| will| can) (?:learn|pick up)\b"
)
_NOT_REQUIRED_CUES = (
    "no",
    "neither",
    "never",
    "n't",
    "n’t",
    "unnecessary",
    "irrelevant",
    " if",
    " teach",
    " train",
    " learn",
    " pick up",
)

# Heading patterns by section type. The first match wins, and unmatched headings start an 'other' section.
_SECTION_PATTERNS = {
    "told": (
        r"\b(?:benefits|perks|compensation|salary|rewards|package|in it for you|in return|life at|equal opportunit\w+"
        r"|we (?:\w+ )?(?:offer|provide|give)|our offer|on offer|you(?:['’]ll| will)? (?:get|receive"
        r"|enjoy)\W*+\z|who we are"
        r"|who are we|what we do|why (?:join|work|us|you['’]ll love)|(?:our|the) (?:story|company"
        r"|history|culture|values)"
        r"|our mission|company (?:overview|description|profile)|apply|(?:hiring|interview|application) process"
        r"|about (?!you|(?:the|this) (?:job|role|position|work|opportunity))\w+|promise|(?:to|for) you)\b"
        r"|\A(?:meet|company|why(?! you\b))\b|(?:\bnot|n['’]t) need"
    ),
    "terms": (
        r"\A(?:(?:job|work|working|employment|contract|office|the) )?(?:locations?|contract|type|terms|conditions"
        r"|hours|schedule|time ?zones?|department|reports to|start date|logistics|eligibility)\W*+\z"
    ),
    "wished": rf"{_PREFERRED_PATTERN}|\b(?:nice|bonus\w*|plus(?:es|ses)?|extras?|wish\w*|icing|cherry|great if|impress)\b",
    "duties": r"\b(?:responsibilit\w+|duties|tasks|do|doing|day|mission|impact|role|work|job|position)\b",
    "asked": (
        rf"{_REQUIRED_PATTERN}|\b(?:requirements?|qualifications?|skill\w*|experience|expertise|profile|background|competenc\w+"
        r"|essentials|prerequisites|you|bring|look(?:ing)? for|expect|candidate|stack|tool\w*|tech\w*|languages)\b"
    ),
}

# Sentences that describe the employer or its benefits, in any section.
_EMPLOYER_STATEMENT = (
    r"\A\W*+(?:we(?:['’]ll| will| also)? (?:offer|provide|give|make|sell|pay|fund|cover|started|began|were founded)"
    r"|you(?: will|['’]ll)? (?:get|receive|enjoy)(?! to)|(?:our )?(?:benefits|perks)|founded|enjoy"
    r"|our (?:company|founders?|ceo|cto|story|mission|blog|customers|clients|investors|products?))\b"
)
_BENEFIT_PATTERN = PrefilteredPattern(
    r"\b(?:free|paid) (?:\w+ )?(?:courses?|training|certifications?|credits)\b|\b(?:budget|allowance|stipend) for\b",
    ("free ", "paid ", "budget for", "allowance for", "stipend for"),
)

# Patterns that detect headings and list items in text without such markup.
_BULLET = r"(?m)^(?:[-*•·–▪] |\d{1,2}[.)] )"
_HEADING_WORD = (
    r"(?i:what|who|about|we(?:['’]re)?|you(?:['’]ll)?|us|our|your|the|and|&|to|for|are|will|do|offer|need|bring|looking"
    r"|nice|good|must|haves?|bonus|points|key|basic|minimum|required|essential|preferred|desirable|requirements"
    r"|qualifications|skills|profile|responsibilities|duties|role|benefits|perks)\b"
)
_UNMARKED_HEADING = (
    rf"(?m)^(?![{HEADING}{ITEM}])(?:#++ |\*\*(?=[^*\n.]{{1,80}}+\*\*:?$)"
    rf"|(?=[^\n:.!?]{{1,60}}+(?::$|\n{ITEM})|.{{1,150}}:\n{ITEM}|(?:{_HEADING_WORD}[ -]?){{1,6}}+\n))"
)

# A heading that starts a sentence, which each of its list items completes.
_LIST_INTRO = rf"(?i)^{HEADING}(.*\b(?:in|with|of|from|following|countries)):\n"

_SENTENCE_END = PrefilteredPattern(
    r"(?<=[.!?;])(?<!\b(?i:e\.g|i\.e|u\.s|u\.k|u\.s\.a|st|vs|incl)\.) |(?<=。) ?"
    r"|(?<=[^,:]) (?=(?:You|We|Our|Applicants|Candidates) \p{Ll})",
    (
        ". ",
        "! ",
        "? ",
        "; ",
        "。",
        " You ",
        " We ",
        " Our ",
        " Applicants ",
        " Candidates ",
    ),
)

# Split clauses around a parenthesised requirement level, at a contrasting conjunction, after a requirement
# level, and before a new subject or a preference.
_REQUIREMENT_LEVEL = (
    rf"(?:not )?(?:\w+ly )?(?:{REQUIRED_TERMS}|{PREFERRED_TERMS}|bonus)"
)
_CLAUSE_START = (
    r"(?:ideally|preferably|optionally|bonus|we|you|there|no (?!\w+ (?:or|and) ))"
)
_CLAUSE_SPLIT_RULES = (
    (
        rf"\b(?:is|are) ({_REQUIREMENT_LEVEL}),? (?:as|and so) (?:is|are) ([^.\n]++)",
        "is $1\n$2 is $1",
    ),
    (rf"(?:,| and) ([^,()\n]{{1,60}}\({_REQUIREMENT_LEVEL}\))", "\n$1"),
    (rf"\(({_REQUIREMENT_LEVEL})\)", "$1\n"),
    (
        rf"\((?=[^()\n]{{0,200}}?(?:{_PREFERRED_PATTERN}|{_REQUIRED_PATTERN}))([^()\n]{{1,200}}+)\)",
        "\n$1\n",
    ),
    (r",? (?:but|whereas|while|although|though|however)\b,? ", "\n"),
    (rf"(?<=\S )({_REQUIREMENT_LEVEL})(?:,? and|,| [-–—]) ", "$1\n"),
    (rf"(?:,? and|(?<!ly),| [-–—]) (?={_CLAUSE_START}\b)", "\n"),
    (r", (?:and )?(?=(?:visa )?sponsorship (?:is|will|can)\b)", "\n"),
    (
        rf"(\b(?:must|needs?|requires?)\b[^\n]{{0,200}}?), and (?=[^,\n]{{0,200}}(?:{_PREFERRED_PATTERN}))",
        "$1\n",
    ),
    (rf", with (?=[^,\n]{{0,200}}(?:{_PREFERRED_PATTERN}))", "\n"),
)

# Unstructured text has no heading to end the employer section, so explicit requirements and preferences in it still count.
_EXPLICIT_REQUIREMENT = PrefilteredPattern(
    rf"\b(?:you|applicants|candidates) (?:must|need)\b|\b(?:is|are|be) {_REQUIREMENT_LEVEL}\b",
    (" must", " need", "is ", "are ", "be "),
)


def _classify_section(heading_lower: Column) -> Column:
    return when(
        heading_lower != "",
        case_when(
            (heading_lower.rlike(pattern), section_type)
            for section_type, pattern in _SECTION_PATTERNS.items()
        ),
    )


def _split_sections(html: Column) -> Column:
    text_with_item_markers = regexp_replace(outline_text(html), _BULLET, ITEM)
    return split(
        regexp_replace(text_with_item_markers, _UNMARKED_HEADING, HEADING),
        f"(?={HEADING})",
    )


def _last_item_index(body: Column) -> Column:
    def line_count(text: Column) -> Column:
        return size(split(text, "\n"))

    return when(
        body.contains(ITEM),
        line_count(body) - line_count(substring_index(body, ITEM, -1)),
    )


def _split_sentences(line: Column) -> Column:
    """Split a line into sentences. Uses `regexp_replace` because `split` would recompile the pattern for every line."""
    text = ltrim(line, lit(HEADING + ITEM))
    sentences = split(regexp_replace(text, _SENTENCE_END.pattern, "\n"), "\n")
    return when(_SENTENCE_END.may_match(line), sentences).otherwise(array(text))


def _split_clauses(sentence: Column) -> Column:
    delimited = sentence
    for pattern, replacement in _CLAUSE_SPLIT_RULES:
        delimited = regexp_replace(delimited, f"(?i){pattern}", replacement)
    has_separator = sentence.rlike(
        r"(?i)[,(]| (?:[-–—]|and|but|whereas|while|although|though|however) "
    )
    return when(has_separator, split(delimited, "\n")).otherwise(array(sentence))


def clauses(postings: DataFrame, about: str | None = None) -> DataFrame:
    """Explode `description` into one row per clause and drop it. An empty description yields one empty clause.

    If the regex `about` is given, only the sentences that match it are parsed.

    - `clause` is the visible text, and `place` is the sort key of the clause within its advert.
    - `section` is 'asked' (requirements), 'wished' (nice-to-haves), 'duties', 'told' (employer description
      or benefits), 'terms' (location, hours or contract) or 'other', and 'heading' for the heading itself.
      `is_item` indicates whether the clause is part of a list item.
    - `need` is 'required', 'preferred', 'waived', or null if the clause asks nothing of the applicant.
    """
    line = col("line")
    sentence = col("sentence")
    lowered = col("lowered")
    section = col("section")
    passthrough_cols = postings.drop("description").columns
    sections = postings.select(
        *passthrough_cols,
        posexplode(_split_sections(col("description"))).alias("section_no", "body"),
    )
    sections_with_heading = sections.withColumn(
        "heading", lower(regexp_extract("body", f"^{HEADING}(.*)", 1))
    )
    classified_sections = with_column_once(
        sections_with_heading, "kind", _classify_section(col("heading"))
    )
    list_intro = ltrim(concat(regexp_extract("body", _LIST_INTRO, 1), lit(" ")))
    expanded_body = when(
        col("body").contains(":\n"),
        replace("body", lit(ITEM), concat(lit(ITEM), list_intro)),
    )
    body_lines = split(coalesce(expanded_body, "body"), "\n")
    lines = classified_sections.withColumn(
        "last_item_no", when(col("kind") == "wished", _last_item_index(col("body")))
    ).select(
        *passthrough_cols,
        "section_no",
        "kind",
        "last_item_no",
        posexplode(body_lines).alias("line_no", "line"),
    )
    # A nice-to-have section ends at its last list item.
    type_after_preferred_list = when(
        (col("kind") == "wished") & (col("line_no") > col("last_item_no")), "terms"
    )

    # An inline label such as 'Benefits:' acts as a heading for its own line. In a nice-to-have list,
    # a label such as 'Tools:' only groups the items, so it is ignored.
    is_preferred_item = line.startswith(ITEM) & is_true(col("kind") == "wished")
    label = when(
        ~is_preferred_item & line.contains(": "),
        lower(regexp_extract(line, r"^([^:.!?]{1,40}+): ", 1)),
    )
    line_section_type = coalesce(
        _classify_section(col("heading")),
        type_after_preferred_list,
        "kind",
        lit("other"),
    )
    sentences = with_column_once(
        lines.withColumn("heading", label), "section", line_section_type
    ).select(
        *passthrough_cols,
        "section_no",
        "line_no",
        "section",
        line.startswith(ITEM).alias("is_item"),
        line.startswith(HEADING).alias("is_heading"),
        posexplode(_split_sentences(line)).alias("sentence_no", "sentence"),
    )
    filtered_sentences = sentences.filter(sentence.rlike(about)) if about else sentences
    is_employer_statement = lowered.rlike(
        _EMPLOYER_STATEMENT
    ) | _BENEFIT_PATTERN.matches(lowered)
    clause_rows = (
        filtered_sentences.withColumn("lowered", lower(sentence))
        .withColumn("is_told", is_employer_statement)
        .select("*", posexplode(_split_clauses(sentence)).alias("clause_no", "clause"))
        .withColumn("lowered", lower("clause"))
    )
    requirement_level = (
        when(
            col("is_told")
            | ((section == "told") & ~_EXPLICIT_REQUIREMENT.matches(lowered)),
            None,
        )
        .when(
            PrefilteredPattern(_NOT_REQUIRED_PATTERN, _NOT_REQUIRED_CUES).matches(
                lowered
            ),
            "waived",
        )
        .when(
            PrefilteredPattern(_PREFERRED_PATTERN, _PREFERRED_CUES).matches(lowered)
            | ((section == "wished") & ~lowered.rlike(_REQUIRED_PATTERN)),
            "preferred",
        )
        .otherwise("required")
    )
    return with_column_once(clause_rows, "need", requirement_level).select(
        *passthrough_cols,
        struct("section_no", "line_no", "sentence_no", "clause_no").alias("place"),
        when(col("is_heading"), "heading").otherwise(section).alias("section"),
        "is_item",
        "need",
        trim("clause").alias("clause"),
    )
