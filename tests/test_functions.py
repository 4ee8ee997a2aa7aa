"""Unit tests for the row-level column functions."""

import hashlib
import html
import random
from datetime import UTC, date, datetime
from html.entities import html5
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_max, array_min, col, concat_ws, lit

from postingflow import rules
from postingflow.functions import (
    identity,
    labels,
    payloads,
    points,
    salary,
    text,
    times,
)
from postingflow.functions.html import (
    block_text,
    decode_entities,
    inline_text,
    visible_text,
)
from postingflow.operators.scoring import with_skills
from tests.support import evaluate_expression, collect_sorted

DE, PM = "data engineering", "product management"


def assert_cases(spark, function, cases: dict) -> None:
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(
                    spark, "input string", cases, function(col("input"))
                ),
            )
        )
        == cases
    )


def parsed_salary(column):
    amounts = salary.extract_salary_amounts(column)
    return concat_ws(
        " ",
        array_min(amounts).cast("int"),
        array_max(amounts).cast("int"),
        salary.salary_currency(column),
    )


def test_parses_salary_range_and_currency(spark):
    cases = {
        "50000-70000 USD": "50000 70000 USD",
        "80k-100k": "80000 100000 USD",
        "60000": "60000 60000 USD",
        "$80,000 - $120,000": "80000 120000 USD",
        "£40000-£60000": "40000 60000 GBP",
        "€40000-€60000": "40000 60000 EUR",
        "£40k / €50k": "40000 50000 GBP",
        "90K CAD": "90000 90000 CAD",
        "60000 gbp": "60000 60000 USD",
        "E U R 20 000": "20000 20000 EUR",
        "80-100k": "100000 100000 USD",
        "32.3k": "32299 32299 USD",
        "45.k": "45000 45000 USD",
        "1M": "1000000 1000000 USD",
        "0.05kK": "50000 50000 USD",
        "1.2.30k": "USD",
        "50000-70000 MXN": "50000 50000 USD",
        "9999-10000": "10000 10000 USD",
        "000000000000000000000020000": "20000 20000 USD",
        "1.2M": "USD",
        "50000 monthly": "USD",
        "80k 100k": "USD",
        "€50.000": "EUR",
        "20\u00a0000": "USD",
        "5-10": "USD",
        "9" * 400 + "k": "USD",
        "": "USD",
        None: "USD",
    }
    assert_cases(spark, parsed_salary, cases)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.text("0123456789.,- kKmM$€x\n") | st.text(), min_size=30, max_size=60)
)
def test_salary_amounts_are_integers_within_bounds_for_any_text(spark, texts):
    for amounts in evaluate_expression(
        spark, "input string", texts, salary.extract_salary_amounts(col("input"))
    ):
        assert all(
            10_000 <= amount <= 1_000_000 and amount.is_integer() for amount in amounts
        )


def test_classifies_locations(spark):
    categories = {
        None: "blank",
        "": "blank",
        " \t\u00a0": "blank",
        "Remote - US": "remote",
        " REMOTE ": "remote",
        "Worldwide": "worldwide",
        "Remote (Africa friendly)": "worldwide",
        "International": "worldwide",
        "Onsite - New York": "onsite",
        "Hybrid - London": "onsite",
        "Remote or Hybrid": "onsite",
        "Global HQ": "onsite",
        "Nigeria": "other",
    }
    assert_cases(spark, labels.location_verdict, categories)
    assert_cases(
        spark,
        labels.is_accessible,
        {
            location: category not in ("onsite", "other")
            for location, category in categories.items()
        },
    )
    assert_cases(
        spark,
        labels.is_unrestricted,
        {
            "REMOTE": True,
            "Remote ": False,
            "Remote - US": False,
            "Global HQ": True,
            "International": False,
            None: False,
        },
    )


def test_classifies_titles(spark):
    cases = {
        "Data Engineer": (True, "mid", DE, [DE]),
        "Junior Data Engineer": (True, "junior", DE, [DE]),
        "Jr Analytics Engineer": (True, "junior", DE, [DE]),
        "Analytics Engineer Jr": (True, "mid", DE, [DE]),
        "Sr. Data Platform Engineer": (True, "senior", DE, [DE]),
        "Data Engineering Intern": (True, "intern", DE, [DE]),
        "Data Engineer, International": (True, "intern", DE, [DE]),
        "Data Warehouse Engineer": (True, "mid", DE, []),
        "Product Manager, Growth": (True, "manager", PM, [PM]),
        "SENIOR PRODUCT MANAGER": (True, "senior", PM, [PM]),
        "Head of Product Management": (True, "senior", PM, []),
        "Product Manager, Data Platform": (True, "manager", DE, [DE, PM]),
        "Engineering Manager": (False, "manager", DE, []),
        "Data-Engineer": (False, "mid", DE, []),
        "": (False, "mid", DE, []),
        None: (False, "mid", DE, []),
    }
    for index, function in enumerate(
        (
            labels.is_relevant,
            labels.experience_level,
            points.role_type,
            labels.audiences_of,
        )
    ):
        assert_cases(
            spark,
            function,
            {title: expected[index] for title, expected in cases.items()},
        )
    assert_cases(
        spark,
        lambda title: labels.is_relevant(title, ["Chef"]),
        {"Pastry CHEF": True, "Data Engineer": False},
    )


def test_default_rubric_is_consistent():
    for role in rules.DEFAULT_RUBRIC:
        assert role.keywords and role.priority_skills
        assert set(role.priority_skills) < set(role.skills)
        assert len(set(role.skills)) == len(role.skills)


def test_content_hash_normalizes_padding_and_case_but_preserves_url_case(spark):
    inputs = [
        ("Data Engineer", "Acme", "https://jobs.example/a"),
        ("\tDATA ENGINEER\u00a0", "\u2003acme\x1f\n", " https://jobs.example/a "),
        ("Data Engineera", "cme", "https://jobs.example/a"),
        ("Data Engineer", "Acme", "https://jobs.example/A"),
        ("Senior Data Engineer", "Acme", "https://jobs.example/a"),
        ("İΣ ΟΔΟΣ 🚀", "STRAẞE\u200b", "u"),
    ]
    hashes = evaluate_expression(
        spark,
        "title string, company string, url string",
        inputs,
        identity.content_hash(),
    )
    assert (
        hashes[0]
        == hashes[1]
        == hashes[2]
        == hashlib.sha256(b"data engineeracmehttps://jobs.example/a").hexdigest()
    )
    assert len(set(hashes)) == 4
    assert (
        hashes[-1]
        == hashlib.sha256("i\u0307ς οδος 🚀straße\u200bu".encode()).hexdigest()
    )


def test_extracts_text_from_html(spark):
    cases = {
        '<p>a  b</p><script>x="</p>"</script><!-- c --><p>&lt;d&gt;</p>': "a  b <d>",
        "<!DOCTYPE html><?xml x?><STYLE>a > b {}</STYLE ><P>Hi</P>": "Hi",
        """<img alt="team > 9" title='a > b'>x<a title=it's>y</a>it's""": "x y it's",
        "<scripted>kept</scripted>": "kept",
        "1 < 2 <3 and a & b": "1 < 2 <3 and a & b",
        "&amp;amp; &amp;lt; &#38;gt;": "&amp; &lt; &gt;",
        "<li>&nbsp;caf&eacute;&#32;</li><li>&nbsp;</li><li>&#x1F34E;&#8211;</li>": "café 🍎–",
        "&bogus; &#0; &#x110000; &#99999999999; &#150;": "&bogus; \ufffd \ufffd \ufffd –",
        "cut <a href='": "cut",
        "": "",
        None: "",
    }
    assert_cases(spark, visible_text, cases)
    assert_cases(
        spark,
        inline_text,
        {"<b>Data</b> Engi<i>neer</i> &#8211;&nbsp;": "Data Engineer –\u00a0"},
    )
    assert_cases(
        spark,
        block_text,
        {
            "<p>A <em>b</em></p><li>c": "\nA b\n\nc",
            "&lt;p&gt;R&amp;amp;D&lt;/p&gt;": "\nR&D\n",
            "<p>&lt;name&gt;": "\n<name>",
        },
    )


def test_decodes_all_named_entities(spark):
    assert_cases(
        spark,
        decode_entities,
        {f"&{name}": decoded for name, decoded in html5.items() if name.endswith(";")},
    )


def test_visible_text_matches_stdlib_html_parser(spark):
    class TextCollector(HTMLParser):
        def __init__(self, markup):
            super().__init__()
            self.pieces = [""]
            self.feed(markup)
            self.close()

        def cut(self, *_):
            self.pieces.append("")

        handle_starttag = handle_endtag = handle_comment = handle_decl = cut

        def handle_data(self, data):
            if self.cdata_elem is None:
                self.pieces[-1] += data

    fragments = [
        "<p>",
        "</P>",
        "<br/>",
        '<a href="x?a=1&amp;b=>">',
        "<!-- <b>note</b> -->",
        "<script>if (a<b) '</p>'</script>",
        "<style>p>b{}</style>",
        "<!DOCTYPE html>",
        "word",
        "two  words",
        " ",
        "\n",
        "\u00a0",
        "&nbsp;",
        "&amp;",
        "lt;",
        "&lt;",
        "&#233;",
        "&#x1F680;",
        "& ",
        "< 3",
        ">",
        "日本語",
    ]
    rng = random.Random(1)
    documents = {
        "".join(rng.choices(fragments, k=rng.randrange(1, 15))) for _ in range(1_000)
    }
    expected = {
        document: " ".join(filter(None, map(str.strip, TextCollector(document).pieces)))
        for document in documents
    }
    assert_cases(spark, visible_text, expected)


def test_matches_keyword_at_end_of_very_long_text(spark):
    # Synthetic inputs that would overflow the stack or take quadratic time in a backtracking regex engine.
    long_texts = [
        "<b>x</b>" * 50_000 + "beginner",
        "<a " + 'k="v" ' * 50_000 + ">beginner",
        "<i></i>" * 50_000 + "< " * 50_000 + html.escape("&") * 50_000 + "beginner",
    ]
    flag = labels.is_beginner_friendly(lit(""), col("input"))
    assert evaluate_expression(spark, "input string", long_texts, flag) == [True] * 3


def test_beginner_flag_uses_visible_text_and_warning_uses_raw_html(spark):
    cases = {
        "<b>Entry</b> <i>level</i>": (True, False),
        "the associated costs": (True, False),
        '<!-- junior --><div class="hybrid">x</div>': (False, True),
        "Visa Sponsorship is available": (False, True),
        "must be <em>based</em> in Peru": (False, False),
        None: (False, False),
    }
    beginner_cases = {description: flags[0] for description, flags in cases.items()}
    assert_cases(
        spark,
        lambda description: labels.is_beginner_friendly(lit(None), description),
        beginner_cases,
    )
    assert_cases(
        spark,
        labels.has_warning,
        {description: flags[1] for description, flags in cases.items()},
    )


@pytest.mark.parametrize(
    "title, description, skills, score",
    [
        (
            "Data Engineer",
            "<p>Python, SQL and Airflow</p>",
            ["airflow", "python", "sql"],
            15,
        ),
        ("Data Engineer", "PostgreSQL", ["postgres", "postgresql", "sql"], 9),
        ("Data Engineer", "a digital team", ["git"], 2),
        ("ETL Developer", None, ["etl"], 0),
        ("ETL Developer", " ", ["etl"], 2),
        (
            "Product Manager, Product",
            "strategy and SQL",
            ["product strategy", "sql"],
            7,
        ),
        (
            None,
            " ".join(rules.DEFAULT_RUBRIC[0].skills),
            sorted(rules.DEFAULT_RUBRIC[0].skills),
            40,
        ),
    ],
)
def test_extracts_and_scores_skills(spark, title, description, skills, score):
    scored_df = with_skills(
        spark.createDataFrame(
            [(title, description)], "title string, description string"
        )
    )
    assert collect_sorted(scored_df, "skills", "skill_score") == [(skills, score)]


def test_scores_experience_and_quality(spark):
    assert_cases(
        spark,
        points.experience_points,
        {"intern": 20, "JUNIOR": 30, "manager": 0, "mid ": 15, "": 25, None: 25},
    )
    jobs = [
        (1.0, 2.0, "u", "greenhouse", True),
        (0.0, 2.0, "", "himalayas", False),
        (None, None, None, None, None),
    ]
    schema = "salary_min double, salary_max double, url string, source string, is_remote boolean"
    assert evaluate_expression(spark, schema, jobs, points.quality_points()) == [
        30,
        8,
        5,
    ]


def test_parses_iso_timestamps(spark):
    nine_utc = datetime(2026, 7, 1, 9, tzinfo=UTC)
    valid_cases = {
        "2026-07-01T05:00:00-04:00": nine_utc,
        "2026-07-02T08:30:00+23:30": nine_utc,
        "2026-07-01T09:00:00Z": nine_utc,
        "2026-07-01 09:00:00": nine_utc,
        "2026-07-01T05:30-0330": nine_utc,
        "2026-07-01T11:00:00+02": nine_utc,
        "2026-07-01": nine_utc.replace(hour=0),
        "2026-07-01T09:00:00.1234569Z": nine_utc.replace(microsecond=123456),
    }
    invalid_inputs = [
        "soon",
        "2026",
        "2026-02-30",
        "2026-07-01T24:00:00",
        "2026-07-01Z",
        "2026-07-01-05",
        "2026-07-01\n",
        "01/07/2026",
        "0000-01-01",
        "",
        None,
    ]
    assert_cases(spark, times.from_iso, valid_cases | dict.fromkeys(invalid_inputs))
    naive_only_cases = {
        "2026-07-01T09:00:00": nine_utc,
        "2026-07-01T09:00:00Z": None,
        "2026-07-01T09:00:00+00:00": None,
    }
    assert_cases(
        spark, lambda column: times.from_iso(column, allow_zone=False), naive_only_cases
    )


def test_date_and_week_start_use_utc(spark):
    timestamps = [
        datetime(2026, 8, 30, 23, 59, 59, 999_999, UTC),
        datetime(2026, 8, 31, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    assert evaluate_expression(
        spark, "moment timestamp", timestamps, times.utc_date(col("moment"))
    ) == [timestamp.date() for timestamp in timestamps]
    mondays = [date(2026, 8, 24), date(2026, 8, 31), date(1969, 12, 29)]
    assert (
        evaluate_expression(
            spark, "moment timestamp", timestamps, times.week_start(col("moment"))
        )
        == mondays
    )


def test_strip_matches_python_str_strip(spark):
    padded = [
        f"{character}{character}a b{character}"
        for character in map(chr, [*range(0x3100), 0xFEFF, 0x1F680])
    ]
    padded += [
        "",
        " ",
        "x",
        " 🚀 ",
        " " * 100_000 + "a" + " " * 100_000 + "b" + " " * 100_000,
    ]
    assert_cases(
        spark, text.strip, {value: value.strip() for value in padded} | {None: None}
    )


def test_title_case(spark):
    assert_cases(
        spark,
        text.title_case,
        {"ab-cd2go": "Ab-Cd2Go", "ACME_labs": "Acme_Labs", "o'éa x": "O'Éa X", "": ""},
    )


def test_extracts_objects_only_from_valid_json(spark):
    valid_cases = {
        '{"jobs":[{"a":1},"{}",null,3,[]]}': ['{"a":1}', None, None, None, None],
        ' {"more":{"jobs":1},"jobs":[]}\n': [],
        '{"jobs":[{"a":1,"a":"{"},"\\u007b}"]}': ['{"a":1,"a":"{"}', None],
    }
    # Synthetic response bodies that are deliberately malformed or have the wrong structure.
    invalid_bodies = [
        '{"jobs":[{"a":1}]',
        '{"jobs":[]} x',
        '{"jobs":[]}}',
        '{"jobs":[]},{"jobs":[]}',
        '{"jobs":[1,]}',
        "{'jobs':[]}",
        '{"jobs":[NaN]}',
        '{"jobs":[],"a":tru}',
        '{"jobs":{}}',
        '{"jobs":"[]"}',
        '{"jobs":null}',
        '{"JOBS":[]}',
        '[{"jobs":[]}]',
        "<html></html>",
        "null",
        "",
        None,
        '{"jobs":[{"title":"x"}]}],"x":[1',
        '{"jobs":[{}]}],"x":[',
        '{"jobs":[{}]}]},"x":{"y":[',
        '{"jobs":[{}]}]}}',
    ]
    assert_cases(
        spark,
        lambda body: payloads.extract_json_objects(body, "jobs"),
        valid_cases | dict.fromkeys(invalid_bodies),
    )
    assert_cases(
        spark,
        lambda body: payloads.extract_json_objects(body, None),
        {"[1,{}]": [None, "{}"], "[{}": None, "{}": None},
    )
