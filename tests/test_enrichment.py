"""Tests for description-based enrichment: handcrafted cases, held-out accuracy and data leakage checks.

The scam phrases in this module are synthetic.
"""

import random
import threading

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from postingflow.learning import features, pay, resume, scam_signals, trust
from postingflow.operators import reposts, requirements
from postingflow.plans import enrichment, maintenance
from postingflow.queries import catalog
from postingflow.rules import Role
from postingflow.schemas import (
    COMPANIES,
    JOB_ADVERTS,
    JOBS,
    PAY_ESTIMATES,
    RAW_JOBS,
    RESUMES,
    TRUST_RECORDS,
)
from postingflow.sources.tables import read_table
from tests.support import day, run_duckdb_query, frame, job, rows, seed, collect_sorted


@pytest.fixture
def sample(data_root, store):
    maintenance.register_tables(str(data_root / "sf0.1"), store, RAW_JOBS, JOBS)
    return store


@pytest.fixture
def sample_verdicts(spark, data_root):
    return read_table(spark, str(data_root / "sf0.1"), TRUST_RECORDS)


def patch_with_barrier(monkeypatch, *targets):
    """Patch each (module, function name) target to block until all targets have been called."""
    barrier = threading.Barrier(len(targets), timeout=300)

    def wrap_with_barrier(func):
        def wrapper(*args):
            barrier.wait()
            return func(*args)

        return wrapper

    for module, name in targets:
        monkeypatch.setattr(module, name, wrap_with_barrier(getattr(module, name)))


def test_label_is_latest_valid_classification(spark):
    trust_records = [
        (1, "a", "scam", day(2)),
        (2, "a", "trusted", day(1)),
        (3, "a", None, day(3)),
        (4, "a", "trusted", None),
        (5, "b", "scam", day(1)),
        (6, "b", "trusted", day(1)),
        (7, "c", "scam", None),
        (8, "d", "unsure", day(1)),
        (9, "gone", "scam", None),
    ]
    jobs_df = spark.createDataFrame(
        [(job_hash,) for job_hash in "abcd"], "job_hash string"
    )
    labelled_df = features.with_label(
        jobs_df, spark.createDataFrame(trust_records, TRUST_RECORDS.ddl())
    )
    assert collect_sorted(labelled_df) == [
        ("a", "scam"),
        ("b", "trusted"),
        ("c", "scam"),
        ("d", None),
    ]


def test_trust_model_ranks_held_out_jobs_and_scores_new_jobs(sample, sample_verdicts):
    scored_rows = rows(enrichment.train_trust(sample_verdicts, sample))
    assert len(scored_rows) == sample.read(JOBS).count()
    assert all(
        0 <= row["trust_score"] <= 100
        and (row["trust_score"] >= 40) == (row["trust_classification"] == "trusted")
        for row in scored_rows
    )
    trusted_scores, scam_scores = (
        [
            row["trust_score"]
            for row in scored_rows
            if row["held_out"] and row["label"] == label
        ]
        for label in ("trusted", "scam")
    )
    auc = sum(
        (pos > neg) + (pos == neg) / 2 for pos in trusted_scores for neg in scam_scores
    ) / (len(trusted_scores) * len(scam_scores))
    assert auc >= 0.8
    assert sample.snapshot().marks["trust_model_quality"]["auc"] == pytest.approx(auc)

    least_trusted = min(scored_rows, key=lambda row: row["trust_score"])
    with sample.transaction() as transaction:
        for table in (RAW_JOBS, JOBS):
            duplicate_df = (
                transaction.read(table)
                .filter(col("job_hash") == least_trusted["job_hash"])
                .withColumn("job_hash", lit("twin"))
            )
            transaction.append(
                table, duplicate_df.drop("trust_score", "trust_classification")
            )
    assert collect_sorted(enrichment.apply_trust(sample)) == [
        ("twin", least_trusted["trust_score"], "scam")
    ]


def test_pay_model_beats_median_baseline_and_estimates_new_jobs(sample):
    estimates = enrichment.train_salary_model(sample).toPandas()
    assert (estimates.estimated_pay > 0).all()
    held_out = estimates[estimates.held_out].dropna()
    mae = (held_out.stated_pay - held_out.estimated_pay).abs().mean()
    assert (
        mae
        <= 0.7
        * (held_out.stated_pay - estimates[~estimates.held_out].stated_pay.median())
        .abs()
        .mean()
    )
    assert sample.snapshot().marks["pay_model_quality"]["mean_error"] == pytest.approx(
        mae
    )

    new_jobs = [
        job(1, title="Data Engineer Intern", experience_level="intern"),
        job(2, title="Senior Data Engineer", experience_level="senior"),
    ]
    new_estimates = dict(
        collect_sorted(
            enrichment.apply_pay(seed(sample, jobs=new_jobs)),
            "job_hash",
            "estimated_pay",
        )
    )
    assert (
        new_estimates[new_jobs[0]["job_hash"]] * 2
        < new_estimates[new_jobs[1]["job_hash"]]
    )
    assert sample.read(PAY_ESTIMATES).count() == len(estimates) + 2


def test_models_recover_synthetic_effects_on_held_out_jobs(spark, store):
    rng = random.Random(9)
    jobs, trust_records = [], []
    for job_id in range(400):
        is_senior, mentions_kafka, is_scam = (
            rng.random() < probability for probability in (0.5, 0.5, 0.2)
        )
        salary = 60_000.0 * (1 + is_senior) * (1 + mentions_kafka / 2)
        description = (
            f"<p>{'Kafka' * mentions_kafka}</p><p>{'Pay a joining fee' * is_scam}</p>"
        )
        jobs.append(
            job(
                job_id,
                title="Senior Data Engineer" if is_senior else None,
                company_name=rng.choice(["Acme", None]),
                description=description if mentions_kafka or is_scam else None,
                salary_min=salary,
                salary_max=salary,
                salary_currency="USD",
            )
        )
        trust_records.append(
            dict(
                id=job_id,
                job_hash=jobs[-1]["job_hash"],
                classification="scam" if is_scam else "trusted",
            )
        )
    seed(store, jobs, jobs)

    scored_df = enrichment.train_trust(
        frame(spark, TRUST_RECORDS, trust_records), store
    ).filter("held_out")
    assert set(collect_sorted(scored_df, "label", "trust_classification")) == {
        ("scam", "scam"),
        ("trusted", "trusted"),
    }
    stated, estimated = zip(
        *collect_sorted(
            enrichment.train_salary_model(store).filter("held_out"),
            "stated_pay",
            "estimated_pay",
        )
    )
    assert estimated == pytest.approx(stated, rel=0.1)


def test_applying_untrained_model_raises(store):
    for apply_model in (enrichment.apply_trust, enrichment.apply_pay):
        with pytest.raises(LookupError, match="train one first"):
            apply_model(store)


def test_held_out_labels_do_not_leak_into_predictions(spark, data_root):
    jobs_df, raw_jobs_df, trust_records_df = (
        read_table(spark, str(data_root / "sf0.01"), table)
        for table in (JOBS, RAW_JOBS, TRUST_RECORDS)
    )

    def overwrite_held_out(df, column, value):
        return df.withColumn(
            column, when(features.is_held_out(), value).otherwise(col(column))
        )

    def compute_trust_scores(labels_df):
        terms_df = trust.job_terms(
            features.with_label(jobs_df, labels_df), raw_jobs_df, "label"
        )
        return collect_sorted(
            trust.rate(terms_df, trust.train(terms_df)), "job_hash", "trust_score"
        )

    def compute_pay_estimates(df):
        terms_df = pay.job_terms(df, raw_jobs_df)
        return collect_sorted(
            pay.estimate(terms_df, pay.train(terms_df)), "job_hash", "estimated_pay"
        )

    assert compute_trust_scores(trust_records_df) == compute_trust_scores(
        overwrite_held_out(trust_records_df, "classification", "scam")
    )
    assert compute_pay_estimates(jobs_df) == compute_pay_estimates(
        overwrite_held_out(jobs_df, "salary_max", 900_000.0).withColumn(
            "ranking_score", lit(1.0)
        )
    )


@pytest.mark.parametrize(
    "verdict, classification",
    [(None, "trusted"), ("trusted", "trusted"), ("scam", "scam")],
)
def test_models_handle_minimal_training_data(spark, store, verdict, classification):
    salary_fields = (
        dict(salary_min=50_000.0, salary_max=70_000.0, salary_currency="USD")
        if verdict
        else {}
    )
    seed(store, jobs=[job(1, job_hash="f", **salary_fields), dict(job_hash="0", id=2)])
    trust_records_df = frame(
        spark, TRUST_RECORDS, [dict(id=1, job_hash="f", classification=verdict)]
    )
    assert (
        collect_sorted(
            enrichment.train_trust(trust_records_df, store), "trust_classification"
        )
        == [(classification,)] * 2
    )
    assert (
        collect_sorted(enrichment.train_salary_model(store), "estimated_pay")
        == [(60_000 if verdict else None,)] * 2
    )


def test_injected_scam_markers_are_flagged_per_job_and_employer(spark, store):
    rng = random.Random(6)
    benign_sentences = [
        "We build maps.",
        "You will own the roadmap.",
        "Our team is small.",
        "We offer a learning budget.",
    ]
    jobs, trust_records = [], []
    for job_id in range(300):
        is_scam = job_id % 10 == 0
        scam_phrase = f"Offer {job_id}, wire a joining fee at once!" if is_scam else ""
        company, tagline = (
            ("Fleece Ltd", "Proudly spun from wool.")
            if job_id % 20 == 0
            else (f"Agency {job_id % 3}", "")
        )
        description = f"<p>{' '.join(rng.sample(benign_sentences, 2))} {scam_phrase} {tagline}</p>"
        jobs.append(job(job_id, company_name=company, description=description))
        if job_id < 250:
            trust_records.append(
                dict(
                    id=job_id,
                    job_hash=jobs[-1]["job_hash"],
                    classification="scam" if is_scam else "trusted",
                )
            )
    jobs.append(job(301, company_name=None, description=None))

    enrichment.flag_scams(
        frame(spark, TRUST_RECORDS, trust_records), seed(store, jobs, jobs)
    )
    signals_by_id = dict(collect_sorted(store.read(JOBS), "id", "scam_signals"))
    assert {job_id for job_id, signals in signals_by_id.items() if signals} == set(
        range(0, 300, 10)
    )
    assert signals_by_id[290] == ["wire a joining fee at once"]
    assert collect_sorted(store.read(COMPANIES), "name", "scam_flags") == [
        ("Agency 0", []),
        ("Agency 1", []),
        ("Agency 2", []),
        ("Fleece Ltd", ["employer: fleece ltd", "wire a joining fee at once"]),
    ]


def test_scam_markers_count_each_labelled_job_once(spark):
    scam_jobs = [
        job(job_id, company_name=f"Firm {job_id}", description="Act now! ACT NOW!")
        for job_id in range(12)
    ]
    trusted_jobs = [
        job(job_id, description="Act now" if job_id == 12 else "We build maps")
        for job_id in range(12, 120)
    ]
    jobs = [
        *scam_jobs,
        *trusted_jobs,
        job(120, description="Act now"),
        job(121, description=None),
    ]
    trust_records = [
        dict(
            id=index,
            job_hash=record["job_hash"],
            classification="scam" if record in scam_jobs else "trusted",
        )
        for index, record in enumerate(scam_jobs * 2 + trusted_jobs)
    ]
    input_dfs = (
        frame(spark, JOBS, jobs),
        frame(spark, RAW_JOBS, jobs),
        frame(spark, TRUST_RECORDS, trust_records),
    )
    assert collect_sorted(
        scam_signals.discover_markers(*input_dfs).drop("strength")
    ) == [("phrase", "act now", 13, 12, 12)]


def test_scam_signals_precision_and_recall_on_held_out_jobs(sample, sample_verdicts):
    flagged_df = enrichment.flag_scams(
        sample_verdicts.filter(~features.is_held_out()), sample
    )
    labelled_df = features.with_label(
        flagged_df.filter(features.is_held_out()), sample_verdicts
    ).dropna(subset="label")
    outcomes = [
        (label == "scam", bool(signals))
        for label, signals in collect_sorted(labelled_df, "label", "scam_signals")
    ]
    true_positives = outcomes.count((True, True))
    assert true_positives >= 0.6 * sum(is_scam for is_scam, _ in outcomes)
    assert true_positives >= 0.6 * sum(is_flagged for _, is_flagged in outcomes)


def test_resume_match_scores_related_skills_missing_from_profile(spark):
    rng = random.Random(7)
    skill_groups = (
        ["Kafka", "Flink", "Avro", "Pulsar"],
        ["baking", "icing", "dough", "ovens"],
        ["welding", "lathes", "steel", "rivets"],
    )
    jobs = [
        job(
            job_id,
            description=f"We use {', '.join(rng.sample(skill_groups[job_id % 3], 3))}.",
        )
        for job_id in range(300)
    ]
    cases = {
        "literal": "Kafka, Flink",
        "related": "Pulsar, Flink",
        "unrelated": "steel, rivets",
        "other role": "dough",
        "empty": None,
    }
    jobs += [
        job(-1 - index, job_hash=name, description=text)
        for index, (name, text) in enumerate(cases.items())
    ]
    profile = (
        Role("streaming", (), ("kafka",), ("kafka",)),
        Role("baker", (), ("baking",)),
        Role("blank", (), ()),
    )

    matches = {
        row["job_hash"]: row
        for row in rows(
            resume.match_resumes(
                frame(spark, JOBS, jobs), frame(spark, RAW_JOBS, jobs), profile
            )
        )
    }
    literal, related, unrelated, other_role, empty = (matches[name] for name in cases)
    assert len(matches) == len(jobs)
    assert 100 >= literal["resume_match_score"] > related["resume_match_score"] > 0
    assert unrelated["resume_match_score"] == empty["resume_match_score"] == 0
    assert (literal["matched_skills"], literal["related_terms"]) == (
        ["kafka"],
        ["flink"],
    )
    assert (
        related["role_name"],
        related["matched_skills"],
        sorted(related["related_terms"]),
    ) == ("streaming", [], ["flink", "pulsar"])
    assert (other_role["role_name"], empty["role_name"]) == ("baker", None)


def test_resume_scores_match_numpy_reference(spark):
    rng = random.Random(12)
    skill_groups = (
        ["kafka", "flink", "avro", "java", "lunch"],
        ["dough", "icing", "ovens", "java", "lunch"],
    )
    documents = [
        rng.sample(skill_groups[job_id % 2], rng.choice([0, 3, 4]))
        for job_id in range(400)
    ]
    jobs = [
        job(job_id, title=None, description=" ".join(doc) or None)
        for job_id, doc in enumerate(documents)
    ]
    profile = (Role("streaming", (), ("kafka", "avro"), ("kafka",)),)

    vocabulary = sorted({word for doc in documents for word in doc})
    term_matrix = np.array(
        [[word in doc for word in vocabulary] for doc in documents], dtype=float
    )
    coverage = (
        np.array([5 * ("kafka" in doc) + 2 * ("avro" in doc) for doc in documents]) / 20
    )
    weights = np.array(
        [np.corrcoef(column, coverage)[0, 1] for column in term_matrix.T]
    )
    weights[weights < 3 / np.sqrt(len(documents))] = 0
    cosine = (
        term_matrix
        @ weights
        / np.linalg.norm(weights)
        / np.sqrt(term_matrix.sum(axis=1).clip(1))
    )

    matches_df = resume.match_resumes(
        frame(spark, JOBS, jobs), frame(spark, RAW_JOBS, jobs), profile
    )
    scores = dict(collect_sorted(matches_df, "job_hash", "resume_match_score"))
    assert [scores[record["job_hash"]] for record in jobs] == pytest.approx(
        list(50 * (coverage + cosine)), abs=0.006
    )


def test_profiles_rank_direct_skill_matches_first_and_related_skills_next(
    spark, data_root
):
    sample_dir = data_root / "sf0.1"

    def query_as_dict(sql):
        return dict(
            tuple(row.values()) for row in run_duckdb_query(sql, sample_dir).to_pylist()
        )

    roles = query_as_dict(
        "SELECT 'role:' || role_name, list_transform(skills, lambda skill: lower(skill)) FROM role_rubrics"
    )
    resumes = query_as_dict(
        "SELECT 'resume:' || resume_id, lower(coalesce(resume_text, '')) FROM resumes"
    )
    texts = query_as_dict(
        "SELECT job_hash, lower(concat(j.title, ' ', description)) FROM jobs j LEFT JOIN raw_jobs USING (job_hash)"
    )
    skills = sorted(
        {skill for role_skills in roles.values() for skill in role_skills if skill}
    )
    mentions = np.array(
        [[skill in text for skill in skills] for text in texts.values()]
    )
    scores = catalog()["resume_match_scores"](spark, str(sample_dir)).toPandas()
    scores = scores.pivot(
        index="job_hash", columns="profile", values="resume_match_score"
    ).loc[list(texts)]
    assert (
        sorted(scores) == sorted(roles | resumes)
        and scores.stack().between(0, 100).all()
    )
    assert (
        not scores[[name for name, text in resumes.items() if not text]]
        .to_numpy()
        .any()
    )

    def compute_auc(positives, negatives):
        negatives = np.sort(negatives)
        return np.mean(
            [np.searchsorted(negatives, positives, side) for side in ("left", "right")]
        ) / len(negatives)

    direct_aucs, related_aucs = [], []
    for name, profile_content in (roles | resumes).items():
        has_skill = np.array([skill in profile_content for skill in skills])
        job_scores = scores[name].to_numpy()
        is_direct = mentions[:, has_skill].any(axis=1)
        if min(is_direct.sum(), (~is_direct).sum()) >= 50:
            direct_aucs.append(
                compute_auc(job_scores[is_direct], job_scores[~is_direct])
            )
            related_counts = mentions[
                :,
                ~has_skill
                & (
                    mentions[is_direct].mean(axis=0)
                    > 2 * mentions[~is_direct].mean(axis=0)
                ),
            ].sum(axis=1)
            related = job_scores[~is_direct & (related_counts >= 2)]
            unrelated = job_scores[~is_direct & (related_counts == 0)]
            related_aucs += (
                [compute_auc(related, unrelated)]
                if min(len(related), len(unrelated)) >= 50
                else []
            )
    assert np.mean(direct_aucs) >= 0.85 and np.mean(related_aucs) >= 0.75


def test_pay_model_learns_rare_term_in_large_vocabulary(store):
    rng = random.Random(13)
    filler_words = [f"w{index}" for index in range(3_000)]
    jobs = []
    for job_id in range(600):
        has_rare_term = job_id % 20 == 0
        salary = 60_000.0 * (1 + has_rare_term)
        description = " ".join(
            [*rng.sample(filler_words, 450), *["cobol"] * has_rare_term]
        )
        jobs.append(
            job(
                job_id,
                description=description,
                salary_min=salary,
                salary_max=salary,
                salary_currency="USD",
            )
        )
    estimates = collect_sorted(
        enrichment.train_salary_model(seed(store, jobs, jobs)).filter("held_out"),
        "stated_pay",
        "estimated_pay",
    )
    assert estimates[-1][0] == 120_000
    assert [estimated for _, estimated in estimates] == pytest.approx(
        [stated for stated, _ in estimates], rel=0.2
    )


def test_profile_retains_all_correlated_terms(spark):
    related_terms = [f"w{index}" for index in range(300)]
    jobs = [
        job(
            job_id,
            description=f"Kafka {' '.join(related_terms)}" if job_id % 2 else "icing",
        )
        for job_id in range(40)
    ]
    profile = (Role("streaming", (), ("kafka",)),)
    matches_df = resume.match_resumes(
        frame(spark, JOBS, jobs), frame(spark, RAW_JOBS, jobs), profile
    )
    assert sorted(
        matches_df.filter("resume_match_score > 0").first().related_terms
    ) == sorted(related_terms)


def test_vetted_jobs_contain_no_known_scams_or_duplicate_pairs(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    queries = catalog()
    jobs_df = features.with_label(
        read_table(spark, data_dir, JOBS), read_table(spark, data_dir, TRUST_RECORDS)
    )
    vetted_rows = rows(
        jobs_df.join(queries["vetted_jobs"](spark, data_dir), "job_hash", "left_semi")
    )
    assert {row["label"] for row in vetted_rows} == {"trusted", None}
    hashes, ids = ({row[name] for row in vetted_rows} for name in ("job_hash", "id"))
    for name in ("repost_confidence", "duplicate_clusters"):
        links = collect_sorted(
            queries[name](spark, data_dir), "job_hash", "original_job_id"
        )
        assert not [link for link in links if link[0] in hashes and link[1] in ids]


def test_vetting_runs_trust_training_and_repost_detection_concurrently(
    spark, tmp_path, monkeypatch
):
    patch_with_barrier(monkeypatch, (reposts, "find_reposts"), (trust, "job_terms"))
    jobs = [
        job(1, classification="trusted"),
        job(2, classification="trusted", ranking_score=60.0),
    ]
    for table in (JOBS, RAW_JOBS, TRUST_RECORDS):
        frame(spark, table, jobs).write.parquet(str(tmp_path / f"{table.name}.parquet"))
    assert collect_sorted(
        catalog()["vetted_jobs"](spark, str(tmp_path)), "job_hash"
    ) == [(jobs[1]["job_hash"],)]


def test_enrich_all_runs_steps_concurrently_and_parses_html_once_for_all_models(
    spark, store, monkeypatch
):
    calls, block_text = [], features.block_text
    monkeypatch.setattr(
        features, "block_text", lambda html: calls.append(html) or block_text(html)
    )
    patch_with_barrier(
        monkeypatch,
        (reposts, "find_reposts"),
        (requirements, "requirements"),
        (trust, "job_terms"),
    )
    jobs = [
        job(1, description="<p>Kafka</p>", classification="trusted"),
        job(2, description="<!-- Kafka -->SQL"),
    ]
    resume_df = frame(spark, RESUMES, [dict(resume_id=1, resume_text="Kafka")])
    enrichment.enrich_all(
        seed(store, jobs, jobs),
        resume_df,
        day(1),
        frame(spark, TRUST_RECORDS, jobs[:1]),
    )
    assert len(calls) == 1
    assert collect_sorted(
        store.read(JOBS), "id", "required_skills", col("resume_match_score") > 0
    ) == [(1, ["kafka"], True), (2, ["sql"], False)]


def test_enrich_all_sets_updated_at_only_for_changed_jobs(spark, store, monkeypatch):
    text = " ".join(f"w{index}" for index in range(30))
    jobs = [
        job(1, title="One", description=f"Python {text}"),
        job(2, title="Two", description=f"Python {text} more"),
        job(3, title="Three", url="https://jobs.example/2", description="Kafka"),
        job(4, title="Four", company_name=None, ranking_score=None),
    ]
    seed(store, jobs, jobs)

    def run_enrichment(as_of, advert_text):
        adverts_df = frame(
            spark,
            JOB_ADVERTS,
            [job(3, description=advert_text), job(1, description=" ")],
        )
        resume_df = frame(
            spark, RESUMES, [dict(resume_id=1, resume_text="Ran KAFKA for years.")]
        )
        trust_records_df = frame(
            spark,
            TRUST_RECORDS,
            [{**record, "classification": "trusted"} for record in jobs],
        )
        enrichment.enrich_all(store, resume_df, as_of, trust_records_df, adverts_df)
        return collect_sorted(store.read(JOBS))

    first_run_rows = run_enrichment(day(1), "You must know SQL. We sponsor visas.")
    columns = [
        "id",
        "company_id",
        "original_job_id",
        "duplicate_confidence",
        "required_skills",
        "visa_sponsorship",
    ]
    assert collect_sorted(
        store.read(JOBS),
        *columns,
        col("resume_match_score") > 0,
        "ranking_score",
        "updated_at",
    ) == [
        (1, 1, None, 0, ["python"], False, False, 50, day(1)),
        (2, 1, 1, 29 / 30, ["python"], False, False, 50, day(1)),
        (3, 1, 2, 0, ["sql"], True, True, 50, day(1)),
        (4, None, None, 0, [], False, False, None, day(1)),
    ]
    enrichment.link_duplicates(store, day(2))
    assert collect_sorted(store.read(JOBS)) == first_run_rows

    run_enrichment(day(3), "You must know dbt.")
    assert collect_sorted(store.read(JOBS), "id", "updated_at") == [
        (1, day(1)),
        (2, day(1)),
        (3, day(3)),
        (4, day(1)),
    ]

    def failing_step(*_):
        raise OSError("stopped")

    monkeypatch.setattr("postingflow.operators.reposts.find_reposts", failing_step)
    version = store.snapshot().version
    with pytest.raises(OSError, match="stopped"):
        run_enrichment(day(4), "Java")
    assert store.snapshot().version == version
