"""Tests for extracting country restrictions from job locations and descriptions. All texts are synthetic."""

import html
import re

import pytest
from pyspark.sql.functions import col, upper

from postingflow.functions.countries import world
from postingflow.operators.eligibility import text_countries, with_eligibility
from postingflow.queries.enrichment import country_eligibility
from postingflow.schemas import JOBS, RAW_JOBS
from tests.advert_cases import COUNTRY_SENTENCES
from tests.support import (
    run_duckdb_query,
    evaluate_expression,
    frame,
    job,
    rows,
    collect_sorted,
)


def test_extracts_country_codes_from_locations(spark):
    cases = {
        "Remote - US": "US",
        "Remote (U.S. only)": "US",
        "remote, usa": "US",
        "UK or Ireland": "GB IE",
        "Remote - DE/FR, NLD": "DE FR NL",
        "NIGERIA (Remote)": "NG",
        "Remote - Niger": "NE",
        "Papua New Guinea": "PG",
        "Côte d’Ivoire, Cote d'Ivoire": "CI",
        "Trinidad and Tobago or St. Lucia": "LC TT",
        "South Africa": "ZA",
        "Remote - Africa": "",
        "REMOTE IN EUROPE": "",
        "San Francisco, CA or Remote": "",
        "Remote, CA": "CA",
        "Albuquerque, New Mexico": "",
        "Latin America, EMEA, NA": "",
        "Remote (US time zones)": "",
        "Remote - EST": "",
        "": "",
        None: "",
    }
    actual = evaluate_expression(
        spark, "location string", cases, world(spark).of_location(col("location"))
    )
    assert dict(zip(cases, map(" ".join, actual))) == cases


def test_recognizes_all_country_names(spark):
    code_by_name = {name: code for name, code in world(spark).names.items() if code}
    assert len(set(code_by_name.values())) >= 249
    actual = evaluate_expression(
        spark, "name string", code_by_name, world(spark).named_in(upper("name"))
    )
    assert actual == [[code] for code in code_by_name.values()]


def test_extracts_only_countries_that_restrict_applicants(spark):
    cases = {
        "You must be <em>based</em> in the United Kingdom.": "GB",
        "applicants must reside in kenya, ghana or south africa": "GH KE ZA",
        "&lt;p&gt;You are authorized to work in the U.S. already.&lt;/p&gt;": "US",
        "<h3>Benefits</h3><p>We offer share options You must be based in Brazil.</p>": "BR",
        "Candidates need the right to work in Japan.": "JP",
        "Open to residents of Chile and Peru only.": "CL PE",
        "This role is for US-based candidates. Australian customers love us.": "US",
        "You must be Canada-based.": "CA",
        "We cannot hire outside of Portugal.": "PT",
        "Applicants outside Poland will not be considered.": "PL",
        "We are based in Germany, but you must live in Austria.": "AT",
        "You must live in Spain and travel to France twice a year.": "ES",
        "Our customers are based in India. We have an office in Mexico.": "",
        "You will work with a team located in Egypt.": "",
        "You don't need to live in Germany. Residency in Italy is not required.": "",
        "Ideally you live in Norway.": "",
        "Only candidates currently residing in Argentina or Uruguay will be considered.": "AR UY",
        "We can only employ people who live in Denmark, Sweden, or Finland.": "DK FI SE",
        "Applicants should be physically located in Viet Nam. UK work authorisation is required.": "GB VN",
        "<p>You must live in one of these countries:</p><ul><li>Uganda</li><li>Rwanda</li></ul>": "RW UG",
        "We are a Netherlands-based company. Acme is a fintech based in Lithuania.": "",
        "You'll report to a director based in Hungary, though many of us live in Serbia.": "",
        "If you are not based in Malta, please do not apply.": "MT",
        "If you live in Malta, you get a pension.": "",
        "We cannot hire in Russia. Residents of Cuba are not eligible.": "",
        "You must live in Europe, in a US time zone, or in New Mexico.": "",
        "<script>'You must be based in Finland.'</script><!-- must live in Sweden -->": "",
        None: "",
    }
    descriptions_df = spark.createDataFrame(
        list(enumerate(cases)), "job_hash int, description string"
    )
    codes_by_index = dict(collect_sorted(text_countries(descriptions_df, world(spark))))
    assert {
        text: " ".join(codes_by_index.get(index, []))
        for index, text in enumerate(cases)
    } == cases


def test_precision_and_recall_on_varied_phrasing(spark):
    descriptions_df = spark.createDataFrame(
        [(text, text) for text in COUNTRY_SENTENCES], ["job_hash", "description"]
    )
    actual = {
        (text, code)
        for text, codes in collect_sorted(text_countries(descriptions_df, world(spark)))
        for code in codes
    }
    expected = {
        (text, code)
        for text, codes in COUNTRY_SENTENCES.items()
        for code in codes.split()
    }
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected)), (
        actual ^ expected
    )


def test_eligibility_requires_matching_location_and_text_countries(spark):
    jobs = [
        job(1),
        job(2, location="Remote - Nigeria"),
        job(3, location="Remote - US"),
        job(4),
        job(5, location=None),
    ]
    restrictions = [(2, "Ghana"), (3, "Nigeria"), (4, "Nigeria"), (4, "Ghana")]
    raw_jobs = [
        job(job_id, description=f"You must live in {name}.")
        for job_id, name in restrictions
    ]
    input_dfs = frame(spark, JOBS, jobs), frame(
        spark, RAW_JOBS, [*raw_jobs, job(1), job(9, description="US only")]
    )
    assert collect_sorted(
        with_eligibility(*input_dfs, "ng"),
        "id",
        "location_countries",
        "text_countries",
        "eligible",
    ) == [
        (1, [], [], True),
        (2, ["NG"], ["GH"], False),
        (3, ["US"], ["NG"], False),
        (4, [], ["GH", "NG"], True),
        (5, [], [], True),
    ]
    with pytest.raises(ValueError, match="country code"):
        with_eligibility(*input_dfs, "Nigeria")


def test_sample_data_restrictions_match_reference_regex(spark, data_root):
    sample_dir, code_by_name, expected = data_root / "sf0.01", world(spark).names, set()
    descriptions = run_duckdb_query(
        "SELECT job_hash, description FROM raw_jobs UNION ALL SELECT job_hash, description FROM job_adverts",
        sample_dir,
    )
    for row in descriptions.to_pylist():
        plain_text = re.sub(
            r"</?[a-z][^>]*>", "", html.unescape(row["description"] or "").lower()
        )
        country_names = re.findall(
            r"(?:must be based|must reside|authorized to work) in (?:the )?([a-z ]+)\.",
            plain_text,
        )
        expected |= {(row["job_hash"], code_by_name[name]) for name in country_names}
    result_rows = rows(country_eligibility(spark, str(sample_dir)))
    result_hashes = {row["job_hash"] for row in result_rows}
    actual = {
        (row["job_hash"], code) for row in result_rows for code in row["text_countries"]
    }
    assert actual == {pair for pair in expected if pair[0] in result_hashes} != set()
