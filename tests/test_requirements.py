"""Tests for requirement extraction, using hand-written cases and precision and recall. All adverts are synthetic."""

import pytest
from pyspark.sql.functions import lit

from postingflow.functions.text import PrefilteredPattern
from postingflow.operators.requirements import requirements
from postingflow.plans import enrichment
from postingflow.schemas import JOB_ADVERTS
from postingflow.session import set_aside
from tests.advert_cases import IDIOMATIC_ADVERTS, UNFAMILIAR_ADVERTS
from tests.support import frame, job, seed, collect_sorted

SKILL_COLUMNS = ("required_skills", "preferred_skills")


def read(spark, descriptions, *columns):
    descriptions_df = spark.createDataFrame(
        list(enumerate(descriptions)), "job_hash int, description string"
    ).coalesce(2)
    return dict(
        zip(
            descriptions,
            (
                values[1:]
                for values in collect_sorted(
                    requirements(descriptions_df), "job_hash", *columns
                )
            ),
        )
    )


def test_extracts_required_and_preferred_skills(spark):
    cases = {
        "<p>Daily use of SQL and <b>Python</b>. Kafka, SQL is a plus.</p>": (
            ["python", "sql"],
            ["kafka"],
        ),
        "<h3>Nice to have</h3><ul><li>dbt</li><li>OKRs</li></ul><h3>Requirements</h3><ul><li>A/B testing</li></ul>": (
            ["a/b testing"],
            ["dbt", "okrs"],
        ),
        "Bonus points for:\nFlink\nYou bring:\nJava": (["java"], ["flink"]),
        "&lt;p&gt;Airflow&lt;/p&gt;&lt;p&gt;Ideally Docker&lt;/p&gt;": (
            ["airflow"],
            ["docker"],
        ),
        "A digital, scalable team on GitHub and PostgreSQL<!-- spark -->": (
            ["github", "postgresql"],
            [],
        ),
        "No Spark experience is needed. Terraform is not required.": (
            [],
            ["terraform"],
        ),
        "Python is required and Kafka is a plus.": (["python"], ["kafka"]),
        "Scala is nice to have, but Java and Git are essential.": (
            ["git", "java"],
            ["scala"],
        ),
        "You need dbt, and ideally Looker. You must know SQL; Avro would be a bonus.": (
            ["dbt", "sql"],
            ["avro", "looker"],
        ),
        "You must know Jira, Scrum, and SQL, and Tableau is an advantage.": (
            ["jira", "scrum", "sql"],
            ["tableau"],
        ),
        "No degree is required, but you must know Python and SQL.": (
            ["python", "sql"],
            [],
        ),
        "You don&rsquo;t need to know Java, although we use Scala daily.": (
            ["scala"],
            [],
        ),
        "This role does not involve Spark. Past work with C++ is preferred, but not required.": (
            [],
            ["c++"],
        ),
        "<h3>Benefits</h3><p>Free AWS credits and fair pricing.</p><h3>Must have</h3>Git": (
            ["git"],
            [],
        ),
        "<p><b>Who we are:</b></p><p>Makers of a Kafka console.</p><p><b>About you:</b></p>Azure": (
            ["azure"],
            [],
        ),
        "We offer courses on Docker. Our founders wrote a book on Flink. Tune Snowflake.": (
            ["snowflake"],
            [],
        ),
        "<h3>About us</h3><p>We like Java.</p><h3>Key skills</h3><p>Python, SQL</p>": (
            ["python", "sql"],
            [],
        ),
        "<h3>Nice to have</h3><p>Kafka</p><h3>Your profile</h3><p>Python</p>": (
            ["python"],
            ["kafka"],
        ),
        "<h3>Nice to have</h3><p>Kafka</p><h3>Zzyzx</h3><p>Python</p>": (
            ["python"],
            ["kafka"],
        ),
        "<h3>Requirements</h3><p>Python</p><h3>Extra credit</h3><p>Kafka</p>": (
            ["python"],
            ["kafka"],
        ),
        "<h3>Nice to have</h3><ul><li>OKRs</li><li>Each OKR you set must use Jira.</li></ul>": (
            ["jira", "okr"],
            [],
        ),
        "Python required, Kafka preferred.": (["python"], ["kafka"]),
        "Strong SQL (Snowflake is a plus).": (["sql"], ["snowflake"]),
        "<p>You know Python, SQL,\nKafka (preferred) and Git.</p>": (
            ["git", "python", "sql"],
            ["kafka"],
        ),
        "Experience with Rust, Go, Redis and MongoDB is required.": (
            ["go", "mongodb", "redis", "rust"],
            [],
        ),
        "Experience with Avro is required and a second language is a plus.": (
            ["avro"],
            [],
        ),
        "Knowing Kafka won't hurt. Don't worry if you haven't used Spark.": (
            [],
            ["kafka"],
        ),
        "<h3>Requirements</h3><ul><li>A degree in Physics and experience with Nim</li></ul>": (
            ["nim"],
            [],
        ),
        "<h3>Location</h3><ul><li>Lisbon</li></ul><p>You have steered large rewrites.</p>": (
            [],
            [],
        ),
        "<ul>"
        + "<li>Plan and tune, with Spark, (and more)</li>" * 3_000
        + "</ul>": (["spark"], []),
        "": ([], []),
        None: ([], []),
    }
    assert read(spark, cases, *SKILL_COLUMNS) == cases


def test_extracts_skills_from_tables_plain_headings_labels_and_examples(spark):
    cases = {
        "<table><tr><th>Must have:</th> <td>Swift, Xcode</td></tr><tr><td>Nice to have</td><td>Vite</td></tr>": (
            ["swift", "xcode"],
            ["vite"],
        ),
        "REQUIREMENTS\nJAX\nNICE TO HAVE\nCUDA\nTriton\nWHAT WE OFFER\nA Docker course": (
            ["jax"],
            ["cuda", "triton"],
        ),
        "**Our wish list**\nElixir\n**What you bring**\nRuby on Rails": (
            ["ruby on rails"],
            ["elixir"],
        ),
        "<h3>Desirable</h3><ul><li>Tools: Jenkins, Bamboo</li><li>Required: Git</li></ul>": (
            ["git"],
            ["bamboo", "jenkins"],
        ),
        "Experience with orchestration tools such as Dagster or Prefect.": (
            ["dagster", "prefect"],
            [],
        ),
        "Knowledge of ETL tools (e.g. Matillion) is required.": (
            ["etl", "matillion"],
            [],
        ),
        "A grasp of relational databases like MariaDB.": (
            ["mariadb", "relational databases"],
            [],
        ),
        "Understanding of Kanban principles. Experience writing Ansible playbooks.": (
            ["ansible", "kanban"],
            [],
        ),
        "<h3>Duties</h3><ul><li>Work closely with Sales and Marketing, using Figma</li></ul>": (
            ["figma"],
            [],
        ),
    }
    assert read(spark, cases, *SKILL_COLUMNS) == cases


def test_skill_learned_from_other_adverts_is_matched_without_context_cues(spark):
    advert_without_cues = "Our Trino clusters will be yours, and so will the data."
    training_adverts = [
        "<h3>Requirements</h3><ul><li>Trino</li><li>Data</li></ul>",
        "Experience with Trino and data.",
    ]
    background_adverts = [
        f"All our data is in {number} places." for number in range(30)
    ]
    assert read(
        spark,
        [advert_without_cues, *training_adverts, *background_adverts],
        *SKILL_COLUMNS,
    )[advert_without_cues] == (["trino"], [])


def test_extracts_visa_stance(spark):
    cases = {
        "Visa sponsorship is available. No agencies.": ("offered", True),
        "We sponsor work visas.": ("offered", True),
        "We sponsor visas at no cost to you.": ("offered", True),
        "No permit yet? We offer visa sponsorship.": ("offered", True),
        "<table><tr><td>Visa sponsorship</td><td>No</td></tr></table>": (
            "refused",
            False,
        ),
        "We cannot sponsor visas.": ("refused", False),
        "We don&rsquo;t offer sponsorship": ("refused", False),
        "Visa sponsorship is <em>not</em> available.": ("refused", False),
        "Proof of work authorization is needed.": (None, False),
        "We sponsor the local chess club. Expenses go on a company Visa card.": (
            None,
            False,
        ),
        "Visa sponsorship is available, no agencies please.": ("offered", True),
        "We can sponsor your work permit, but we don't pay for the move.": (
            "offered",
            True,
        ),
        "Relocation help is available, but visa sponsorship is not.": (
            "refused",
            False,
        ),
        "You must be able to work without visa sponsorship.": ("refused", False),
        "Experience selling event sponsorship packages.": (None, False),
        "You will grow our sponsorship revenue.": (None, False),
        None: (None, False),
    }
    assert read(spark, cases, "visa_stance", "visa_sponsorship") == cases


def test_extracts_timezone_requirement(spark):
    cases = {
        "Work between UTC-3 and UTC+2. You must be based in Spain.": (
            "UTC-3 to UTC+2",
        ),
        "Four hours of overlap with Pacific Time.": ("PACIFIC TIME",),
        "<table><tr><td>Time zone</td><td>CET</td></tr></table>": ("CET",),
        "Core hours are 10-16 CET": ("CET",),
        "you must keep either eat or utc+5:30 office hours.": ("EAT or UTC+5:30",),
        "You will work EST/PST hours.": ("EST or PST",),
        "Applicants must live in the WAT time zone.": ("WAT",),
        "Applications close at noon EST; your working day follows GMT+2.": ("GMT+2",),
        "<h3>Nice to have</h3><ul><li>dbt</li></ul><p>You will work CET hours.</p>": (
            "CET",
        ),
        "<h3>Nice to have</h3><ul><li>dbt</li><li>You work CET hours</li></ul>": (
            None,
        ),
        "Our servers work in UTC. We eat together during work hours.": (None,),
        "Our head office is located in the CET zone.": (None,),
        "You don't have to work CET hours. Work from any time zone.": (None,),
        "The best team, est. 2020": (None,),
    }
    assert read(spark, cases, "timezone_requirement") == cases


@pytest.mark.parametrize(
    "cases", [UNFAMILIAR_ADVERTS, IDIOMATIC_ADVERTS], ids=["other trades", "idiomatic"]
)
def test_precision_and_recall_on_unfamiliar_adverts(spark, cases):
    extracted = read(
        spark,
        [markup for markup, *_ in cases],
        *SKILL_COLUMNS,
        "visa_stance",
        "timezone_requirement",
    )
    precision_recall, errors = [], []
    for column_index in range(4):
        expected = {
            (index, entry)
            for index, case in enumerate(cases)
            for entry in (case[1 + column_index] or "").split(", ")
            if entry
        }
        cells = [
            values[column_index] if column_index < 2 else [values[column_index]]
            for values in extracted.values()
        ]
        actual = {
            (index, entry)
            for index, cell in enumerate(cells)
            for entry in cell
            if entry
        }
        precision_recall.append(
            (
                len(actual & expected) / len(actual),
                len(actual & expected) / len(expected),
            )
        )
        errors.append((actual - expected, expected - actual))
    assert min(map(min, precision_recall)) >= 0.9, f"{precision_recall} {errors}"


def test_regex_prefilter_does_not_change_results(spark, monkeypatch):
    texts = [markup for markup, *_ in (*UNFAMILIAR_ADVERTS, *IDIOMATIC_ADVERTS)]
    columns = ("visa_stance", "timezone_requirement")
    prefiltered_results = read(spark, texts, *SKILL_COLUMNS, *columns)
    monkeypatch.setattr(PrefilteredPattern, "may_match", lambda *_: lit(True))
    assert read(spark, texts, *SKILL_COLUMNS, *columns) == prefiltered_results


def test_clauses_without_requirements_are_not_materialized(spark, monkeypatch):
    materialized_counts = []

    def spy_set_aside(df, label):
        materialized_counts.append(df.count())
        return set_aside(df, label)

    monkeypatch.setattr("postingflow.operators.requirements.set_aside", spy_set_aside)
    advert = (
        "<h3>Benefits</h3>"
        + "<li>Fresh fruit</li>" * 100
        + "<h3>Requirements</h3><li>SQL</li>"
    )
    assert read(spark, [advert], *SKILL_COLUMNS) == {advert: (["sql"], [])}
    assert materialized_counts[0] <= 3


def test_requirements_use_first_non_blank_text_source(spark, store):
    jobs = [
        job(1, description="Java"),
        job(2, description="Java"),
        job(3, description=" "),
        job(4),
    ]
    adverts_df = frame(
        spark,
        JOB_ADVERTS,
        [job(1, description="SQL"), job(2, description=" "), job(9, description="dbt")],
    )
    requirements_df = enrichment.populate_requirements(
        seed(store, jobs[:3], jobs), adverts=adverts_df
    )
    by_hash = {
        job_hash: rest
        for job_hash, *rest in collect_sorted(
            requirements_df, "job_hash", "text_source", "required_skills"
        )
    }
    assert [by_hash[record["job_hash"]] for record in jobs] == [
        ["advert", ["sql"]],
        ["raw", ["java"]],
        [None, []],
        [None, []],
    ]
