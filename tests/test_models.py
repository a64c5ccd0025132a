"""Tests that evaluate models and estimates against exact results or holdout data."""

from collections import defaultdict
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from hirelake import schemas
from hirelake.functions.dates import column_as_date
from hirelake.models import forecast, outcomes, recommend, segments, status_chain
from hirelake.queries import demand, predictions
from hirelake.queries.common import WITH_CLEAN
from hirelake.queries.predictions import CUTOFF
from hirelake.sources.lake import Extract
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    create_df,
    count_shuffled_rows,
    settings,
    stages_run,
)

OUTCOMES_SQL = f"""{WITH_CLEAN}
SELECT application_id, min(apply_date) >= '{CUTOFF}' AS is_recent,
    max(CASE WHEN new_status = 'Hired' THEN 1
        WHEN new_status IN ('Rejected', 'Withdrawn') THEN 0 END) AS outcome,
    min(event_date) FILTER (new_status = 'Hired') - min(apply_date) AS days_taken
FROM clean_applications LEFT JOIN clean_events USING (application_id)
WHERE application_id IS NOT NULL AND apply_date IS NOT NULL GROUP BY application_id
"""

SKILLS_SQL = """
FROM (SELECT DISTINCT candidate_id, lower(trim(unnest(skills), ' ')) AS skill FROM candidates)
WHERE candidate_id IS NOT NULL AND skill <> ''
"""


@pytest.fixture(scope="module")
def sample(samples):
    return str(samples / "sf0.1")


def query_duckdb(sql, folder):
    return connect_duckdb(folder).sql(sql).to_arrow_table().to_pandas()


def join_with_outcomes(scores, folder):
    labels = query_duckdb(OUTCOMES_SQL, folder)
    scores = scores.toArrow().to_pandas()
    assert sorted(scores.application_id) == sorted(
        labels[labels.is_recent].application_id
    )
    return scores.merge(labels), labels[~labels.is_recent]


def collect_model_scores(extract, applications, events):
    candidate_tables = extract.candidates, extract.education
    probabilities_df = outcomes.hire_probabilities(
        applications, extract.jobs, *candidate_tables, events, CUTOFF
    )
    predicted_days_df = outcomes.predicted_days_to_hire(
        applications, extract.jobs, events, CUTOFF
    )
    return dict(probabilities_df.collect()), dict(predicted_days_df.collect())


def test_hire_model_meets_auc_threshold_on_holdout(spark, sample):
    holdout, _ = join_with_outcomes(predictions.predict_hire(spark, sample), sample)
    assert holdout.hire_probability.between(0, 1).all()
    labeled = holdout.dropna(subset="outcome")
    hire_ranks = labeled.hire_probability.rank()[labeled.outcome == 1]
    num_hires = labeled.outcome.sum()
    auc = (hire_ranks.mean() - (num_hires + 1) / 2) / (len(labeled) - num_hires)
    assert auc >= 0.68


def test_time_to_hire_model_outperforms_mean_baseline(spark, sample):
    holdout, train = join_with_outcomes(
        predictions.predict_time_to_hire(spark, sample), sample
    )
    assert holdout.predicted_days.between(0, 1000).all()
    hired = holdout[holdout.days_taken >= 0]
    train_mean = train.days_taken[train.days_taken >= 0].mean()
    mae = (hired.days_taken - hired.predicted_days).abs().mean()
    assert mae <= 0.85 * (hired.days_taken - train_mean).abs().mean()


def test_models_recover_synthetic_channel_effect_in_edge_case_data(spark, odd):
    application_rows, event_rows = [], []
    for channel, num_hires, event_date in [
        ("Campus", 360, "2024-01-06"),
        ("Internal", 40, "2024-02-20"),
    ]:
        for i in range(400):
            application_rows.append(
                (f"{channel}{i}", None, None, "2024-01-01", channel)
            )
            event_rows.append(
                (
                    application_rows[-1][0],
                    None,
                    "Hired" if i < num_hires else "Rejected",
                    event_date,
                )
            )
        application_rows.append((channel, "unknown job", None, "2024-07-01", channel))
    applications = odd.applications.union(
        create_df(spark, schemas.APPLICATIONS, *application_rows)
    )
    events = odd.workflow_events.union(
        create_df(spark, schemas.WORKFLOW_EVENTS, *event_rows)
    )
    probabilities, predicted_days = collect_model_scores(odd, applications, events)
    assert (probabilities["Campus"], probabilities["Internal"]) == pytest.approx(
        (0.9, 0.1), abs=0.05
    )
    assert (predicted_days["Campus"], predicted_days["Internal"]) == pytest.approx(
        (5, 50), rel=0.1
    )


def test_time_to_hire_model_recovers_title_effect_with_large_vocabulary(spark):
    rare_titles = {f"word{i}": (1, 20) for i in range(5000)}
    job_rows = []
    application_rows = []
    event_rows = []
    for title, (num_hires, days) in {
        "quick": (400, 5),
        "slow": (400, 100),
        **rare_titles,
    }.items():
        job_rows.append((title, title))
        application_rows.append((title, title, None, "2024-07-01"))
        for i in range(num_hires):
            application_rows.append((f"{title}-{i}", title, None, "2024-01-01"))
            event_rows.append(
                (
                    application_rows[-1][0],
                    None,
                    "Hired",
                    str(date(2024, 1, 1) + timedelta(days)),
                )
            )
    rows_by_table = {
        "applications": application_rows,
        "jobs": job_rows,
        "workflow_events": event_rows,
    }
    tables = [
        create_df(spark, schemas.TABLES[name], *rows)
        for name, rows in rows_by_table.items()
    ]
    days = dict(outcomes.predicted_days_to_hire(*tables, CUTOFF).collect())
    assert (days["quick"], days["slow"]) == pytest.approx((5, 100), rel=0.1)


def test_skill_title_matching_does_not_shuffle_one_row_per_token(spark):
    title, unrelated_skill = (
        " ".join(f"{prefix}{i}" for i in range(60)) for prefix in "ts"
    )
    candidate_rows = []
    application_rows = []
    event_rows = []
    for i in range(200):
        candidate_id, is_match = f"c{i}", i % 2 == 0
        candidate_rows += [
            (candidate_id, [unrelated_skill, None]),
            (candidate_id, ["Senior T7"] if is_match else None),
        ]
        application_rows.append(
            (candidate_id, "job", candidate_id, "2024-07-01" if i < 2 else "2024-01-01")
        )
        event_rows.append((candidate_id, None, "Hired" if is_match else "Rejected"))
    tables = [
        create_df(spark, schemas.APPLICATIONS, *application_rows),
        create_df(spark, schemas.TABLES["jobs"], ("job", title)),
        create_df(spark, "candidate_id string, skills array<string>", *candidate_rows),
        create_df(spark, schemas.TABLES["education"]),
        create_df(spark, schemas.WORKFLOW_EVENTS, *event_rows),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), stages_run(
        spark
    ) as stages:
        probabilities = dict(outcomes.hire_probabilities(*tables, CUTOFF).collect())
    assert probabilities["c0"] > 0.8 > 0.2 > probabilities["c1"]
    assert 0 < count_shuffled_rows(stages) < 15 * len(application_rows)


def test_holdout_events_do_not_leak_into_scores(odd):
    probabilities, predicted_days = collect_model_scores(
        odd, odd.applications, odd.workflow_events
    )
    non_holdout_events = odd.workflow_events.where(
        ~col("application_id").isin(*probabilities)
    )
    recomputed_scores = collect_model_scores(odd, odd.applications, non_holdout_events)
    assert probabilities and recomputed_scores == (
        pytest.approx(probabilities),
        pytest.approx(predicted_days),
    )


@pytest.mark.parametrize(("status", "chance"), [("Hired", 1), ("Rejected", 0)])
def test_hire_model_handles_single_class_training_data(spark, status, chance):
    application_rows = [
        ("old", None, None, "2024-01-01"),
        ("new", None, None, "2024-07-01"),
    ]
    tables = [
        create_df(spark, schemas.TABLES[name])
        for name in ("jobs", "candidates", "education")
    ]
    events = create_df(spark, schemas.WORKFLOW_EVENTS, ("old", None, status))
    applications = create_df(spark, schemas.APPLICATIONS, *application_rows)
    scores_df = outcomes.hire_probabilities(applications, *tables, events, CUTOFF)
    assert dict(scores_df.collect()) == {"new": pytest.approx(chance, abs=0.01)}


def test_forecast_error_is_within_tolerance_on_four_week_holdout(spark, sample):
    forecasts = (
        predictions.forecast_application_volume(spark, sample).toArrow().to_pandas()
    )
    assert len(forecasts) == 28
    assert (
        forecasts.forecast_count - forecasts.row_count
    ).abs().sum() <= 0.12 * forecasts.row_count.sum()


def test_forecast_ignores_historical_outlier_and_holdout_actuals(spark):
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(98)]
    baseline = {day: 10 if day.weekday() < 5 else 2 for day in days}
    volumes = {**baseline, days[60]: 4000, **dict.fromkeys(days[-28:], 99)}
    df = create_df(
        spark, "apply_date date", *((day,) for day in days for _ in range(volumes[day]))
    )
    forecasts = dict(forecast.forecast_daily_volume(df).drop("row_count").collect())
    assert forecasts == pytest.approx({day: baseline[day] for day in days[-28:]})


def test_forecast_uses_history_older_than_one_year(spark):
    def compute_mean_forecast(old_volume):
        dates_df = spark.range(800).selectExpr(
            "date_add(DATE '2022-01-01', int(id)) apply_date", "id"
        )
        repeat_col = explode(
            sequence(lit(1), when(col("id") < 400, old_volume).otherwise(9))
        )
        forecast_df = forecast.forecast_daily_volume(
            dates_df.select("apply_date", repeat_col)
        )
        return forecast_df.agg(avg("forecast_count")).first()[0]

    assert (
        compute_mean_forecast(9) == pytest.approx(9) and compute_mean_forecast(6) > 9.5
    )


def test_segments_reduce_variance_and_group_identical_skill_sets(spark, sample):
    segment_ids = pd.Series(
        dict(predictions.candidate_skill_segments(spark, sample).collect())
    )
    features = query_duckdb(SKILLS_SQL, sample).value_counts().unstack(fill_value=0)
    assert set(segment_ids.index) == set(features.index) and set(segment_ids) <= set(
        range(12)
    )
    assert len(features.assign(segment=segment_ids).drop_duplicates()) == len(
        features.drop_duplicates()
    )
    within_cluster_sse = (
        ((features - features.groupby(segment_ids).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse
        <= 0.85 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("others", ["", "de"])
def test_segmentation_handles_fewer_skill_sets_than_segments(spark, others):
    candidate_rows = [
        ("a", ["SQL", "x"]),
        ("b", ["x", None]),
        ("b", [" sql"]),
        ("c", [""]),
        (None, ["x"]),
    ]
    candidate_rows += [(candidate_id, [candidate_id]) for candidate_id in others]
    candidates = create_df(
        spark, "candidate_id string, skills array<string>", *candidate_rows
    )
    segment_ids = dict(segments.skill_segments(candidates).collect())
    assert (
        set(segment_ids) == {"a", "b", *others} and segment_ids["a"] == segment_ids["b"]
    )
    assert len(set(segment_ids.values())) == 1 + len(others)


@pytest.mark.parametrize("extract", ["sample", "odd_folder"])
def test_approx_distinct_applicants_is_within_five_percent(spark, request, extract):
    folder = str(request.getfixturevalue(extract))
    exact_rows = (
        connect_duckdb(folder).sql(demand.EXACT_DISTINCT_APPLICANTS_SQL).fetchall()
    )
    exact_counts = {row[:3]: row[3] for row in exact_rows}
    estimates = demand.approx_distinct_applicants(spark, folder).collect()
    assert {row[:3]: row[3] for row in estimates} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_status_chain_solves_cycle_with_low_exit_probability(spark):
    cycle_df = spark.range(200_000).selectExpr(
        "string(id div 2)", "if(id % 2 = 0, 'A', 'B')", "if(id % 2 = 0, 'B', 'A')", "''"
    )
    exits_df = create_df(
        spark, schemas.STATUS_CHANGES, ("x", "A", "Hired"), ("x", "A", "Rejected")
    )
    probabilities = dict(
        status_chain.hire_probability_by_status(exits_df.union(cycle_df)).collect()
    )
    assert probabilities == pytest.approx(
        {"A": 0.5, "B": 0.5, "Hired": 1, "Rejected": 0}, abs=1e-9
    )


def test_hire_probability_by_status(spark):
    transition_counts = {
        ("Applied", "Offer"): 1,
        ("Applied", "Lost"): 1,
        ("Applied", "Applied"): 5,
        ("Offer", "Hired"): 3,
        ("Offer", "Rejected"): 1,
        ("Rejected", "Hired"): 1,
        ("Hired", "Applied"): 1,
        ("Lost", "Astray"): 1,
        ("Astray", "Lost"): 1,
        (None, "Unseen"): 1,
    }
    rows = [
        (f"a{i}", *transition)
        for transition, count in transition_counts.items()
        for i in range(count)
    ]
    events = create_df(
        spark, schemas.STATUS_CHANGES, *rows, *rows[:1] * 9, (None, "Lost", "Hired")
    )
    zero_probability_rows = [(status, 0.0) for status in ("Rejected", "Lost", "Astray")]
    assert_rows_equal(
        status_chain.hire_probability_by_status(events),
        [("Applied", 0.375), ("Offer", 0.75), ("Hired", 1.0), *zero_probability_rows],
    )


def test_hire_probability_by_status_matches_fixed_point_iteration(odd):
    transitions = {
        row[:3] for row in odd.workflow_events.collect() if None not in row[:3]
    }
    successors = defaultdict(list)
    for _, source, target in (
        row for row in transitions if row[1] not in schemas.TERMINAL_STATUSES
    ):
        successors[source].append(target)
    expected = {
        status: float(status == "Hired") for row in transitions for status in row[1:]
    }
    for _ in range(300):
        expected |= {
            source: sum(map(expected.get, targets)) / len(targets)
            for source, targets in successors.items()
        }
    result_df = status_chain.hire_probability_by_status(odd.workflow_events)
    assert dict(result_df.collect()) == pytest.approx(expected)


def test_recommendations_match_brute_force_scoring(odd):
    postings_df = recommend.job_postings(odd.jobs)
    applied_df = recommend.applied_jobs(odd.applications, postings_df)
    popularity_rows = recommend.score_job_popularity(
        postings_df, applied_df, half_life_days=14
    ).collect()
    applied_pairs = set(odd.applications.select("candidate_id", "job_id").collect())
    affinities_df = recommend.department_affinities(odd.candidates, applied_df)
    scores = defaultdict(lambda: defaultdict(float))
    for candidate_id, affinity_department, affinity, _ in affinities_df.collect():
        for department, job_id, popularity in popularity_rows:
            if (
                department == affinity_department
                and (candidate_id, job_id) not in applied_pairs
            ):
                scores[candidate_id][job_id] = max(
                    scores[candidate_id][job_id], affinity * popularity
                )
    expected = [
        (candidate_id, rank, job_id, job_scores[job_id])
        for candidate_id, job_scores in scores.items()
        for rank, job_id in enumerate(
            sorted(job_scores, key=lambda job_id: (-job_scores[job_id], job_id))[:2], 1
        )
    ]
    assert_rows_equal(
        recommend.recommend_jobs(odd.applications, odd.candidates, odd.jobs, 2),
        expected,
    )
    assert set(scores) == {row.candidate_id for row in odd.candidates.collect()} - {
        None
    }
    open_job_ids = {row.job_id for row in odd.jobs.where("status = 'Open'").collect()}
    assert {row.job_id for row in popularity_rows} == open_job_ids - {None}


def test_ranking_parallelism_scales_with_candidate_count(spark, monkeypatch):
    monkeypatch.setattr(recommend, "_ROWS_PER_TASK", 500, raising=False)
    candidate_ids = [f"c{i}" for i in range(2000)]
    job_ids = [f"j{i}" for i in range(9)]
    candidates = create_df(
        spark, "candidate_id string, skills array<string>", *zip(candidate_ids)
    )
    jobs = create_df(
        spark,
        schemas.TABLES["jobs"],
        *[(job_id, "", "IT", None, "Open") for job_id in job_ids],
    )
    applications = create_df(
        spark, schemas.APPLICATIONS, *[(job_id, job_id, "c0") for job_id in job_ids[:3]]
    )
    recommendations_df = recommend.recommend_jobs(applications, candidates, jobs)
    pdf = (
        recommendations_df.withColumn("task", spark_partition_id())
        .toArrow()
        .to_pandas()
    )
    assert len(pdf) == 5 * len(candidate_ids) and pdf.task.value_counts().max() < 750
    assert sorted(pdf[pdf.candidate_id == "c0"].job_id) == job_ids[3:8]


def test_recommendations_outperform_popularity_baseline(spark, samples):
    extract = Extract(spark, samples / "sf0.01")
    apply_date = column_as_date(extract.applications, "apply_date")
    join_keys = ["candidate_id", "job_id"]
    train_df = extract.applications.where(apply_date < CUTOFF)
    holdout_df = extract.applications.where(
        apply_date.between(CUTOFF, CUTOFF + timedelta(days=21))
    )
    new_pairs_df = holdout_df.select(join_keys).subtract(train_df.select(join_keys))
    open_job_applications = train_df.join(
        extract.jobs.where("status = 'Open'"), "job_id", "semi"
    )
    popular_jobs = (
        open_job_applications.groupBy("job_id")
        .count()
        .orderBy(desc("count"), "job_id")
        .limit(5)
    )
    hits = new_pairs_df.join(
        recommend.recommend_jobs(train_df, extract.candidates, extract.jobs), join_keys
    ).count()
    assert hits > 1.5 * new_pairs_df.join(popular_jobs, "job_id").count()
