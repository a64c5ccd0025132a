"""Predict hire probability and time to hire from features known at application time.

Each application has a short array of categorical features (``traits``) such as
``channel=Referral``. Applications with identical features are aggregated before training, so solver
iterations scale with the distinct arrays rather than the number of applications. Each feature has
its own coefficient. Events are used only to label the applications before the cutoff.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    arrays_overlap,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    datediff,
    expm1,
    greatest,
    lit,
    log1p,
    struct,
    when,
)

from hirelake.functions.dates import with_valid_date
from hirelake.functions.text import normalize_text, words
from hirelake.models.features import fit_multi_hot_encoder
from hirelake.operators.frames import union_all
from hirelake.operators.skew import lookup_join
from hirelake.operators.time_to_hire import hire_dates
from hirelake.schemas import TERMINAL_STATUSES, HIRED
from hirelake.sources.scratch import materialize, materialized

# Degrees ordered from lowest to highest.
DEGREES = ("certificate", "associate", "bachelor", "master", "doctorate")

# L2 penalty, expressed in rows: it shrinks rare features' coefficients and weakens as data grows.
_PENALTY_ROWS = 5.0


def hire_probabilities(
    applications: DataFrame,
    jobs: DataFrame,
    candidates: DataFrame,
    education: DataFrame,
    events: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Predict the hire probability of each application on or after ``cutoff``.

    Trains a logistic regression on earlier applications that reached a terminal status.
    """
    # Force a sort-merge join: Spark underestimates array sizes and would broadcast the profiles
    # even when they far exceed the broadcast threshold.
    profiles = _build_candidate_profiles(candidates, education).hint("merge")
    enriched = lookup_join(
        _join_job_features(applications, jobs), profiles, "candidate_id", "left"
    )
    skills_match_title = when(arrays_overlap("title_words", "skill_words"), True)
    train_df, scoring_df = _split_features_by_cutoff(
        enriched, cutoff, degree=col("degree"), fits=skills_match_title
    )

    outcomes = (
        events.filter(col("new_status").isin(*TERMINAL_STATUSES))
        .groupBy("application_id")
        .agg(bool_or(col("new_status") == HIRED).cast("double").alias("label"))
    )
    labelled = (
        train_df.join(outcomes, "application_id").groupBy("traits", "label").count()
    )
    probability = vector_to_array("probability")[1]
    scored = _fit_and_predict(
        LogisticRegression(family="binomial"),
        labelled,
        scoring_df,
        probability,
        default=0.5,
    )
    return scored.select("application_id", col("prediction").alias("hire_probability"))


def predicted_days_to_hire(
    applications: DataFrame, jobs: DataFrame, events: DataFrame, cutoff: date
) -> DataFrame:
    """Predict days to hire for applications on or after ``cutoff``, training on earlier hired ones.

    The target is log-transformed, so features act multiplicatively and a few very slow hires do
    not inflate typical predictions.
    """
    train_df, scoring_df = _split_features_by_cutoff(
        _join_job_features(applications, jobs), cutoff
    )
    days = datediff("hire_date", "apply_date")
    hired = train_df.join(hire_dates(events), "application_id").filter(days >= 0)
    agg_exprs = [avg(log1p(days)).alias("label"), count("*").alias("count")]
    estimator = LinearRegression(solver="l-bfgs")
    labelled = hired.groupBy("traits").agg(*agg_exprs)
    scored = _fit_and_predict(
        estimator, labelled, scoring_df, col("prediction"), default=0.0
    )
    predicted_days = greatest(expm1("prediction"), lit(0.0)).alias("predicted_days")
    return scored.select("application_id", predicted_days)


def _join_job_features(applications: DataFrame, jobs: DataFrame) -> DataFrame:
    """Keep the earliest dated row per application and join its job's department and title words."""
    earliest_applications = (
        with_valid_date(
            applications.filter(col("application_id").isNotNull()), "apply_date"
        )
        .groupBy("application_id")
        .agg(
            F.min(struct("apply_date", "job_id", "candidate_id", "channel")).alias(
                "first"
            )
        )
        .select("application_id", "first.*")
    )
    postings = jobs.groupBy("job_id").agg(
        F.max(normalize_text("department")).alias("department"),
        array_distinct(words(F.max("title"))).alias("title_words"),
    )
    return lookup_join(earliest_applications, postings, "job_id", "left")


def _build_candidate_profiles(candidates: DataFrame, education: DataFrame) -> DataFrame:
    """Return one row per candidate with the highest ``degree`` and distinct ``skill_words``."""
    degree_rank = array_position(lit(list(DEGREES)), normalize_text("degree"))
    profile_dfs = [
        candidates.select("candidate_id", array_join("skills", " ").alias("skills")),
        education.select("candidate_id", degree_rank.alias("degree")),
    ]
    skill_words = array_distinct(words(array_join(collect_set("skills"), " ")))
    return (
        union_all(profile_dfs)
        .filter(col("candidate_id").isNotNull())
        .groupBy("candidate_id")
        .agg(F.max("degree").alias("degree"), skill_words.alias("skill_words"))
    )


def _split_features_by_cutoff(
    df: DataFrame, cutoff: date, **extra_features: Column
) -> tuple[DataFrame, DataFrame]:
    """Build the ``traits`` feature array and split rows into (before, on or after) ``cutoff``."""
    feature_cols = {
        "channel": normalize_text("channel"),
        "department": col("department"),
        **extra_features,
    }
    tokens = [
        concat_ws("=", lit(name), value.cast("string"))
        for name, value in feature_cols.items()
    ]
    features = concat(array(*tokens), coalesce("title_words", array()))
    features_df = materialize(
        df.select("application_id", "apply_date", features.alias("traits"))
    )
    is_before_cutoff = col("apply_date") < cutoff
    return features_df.filter(is_before_cutoff), features_df.filter(~is_before_cutoff)


def _fit_and_predict(
    estimator: LinearRegression | LogisticRegression,
    labelled: DataFrame,
    wanted: DataFrame,
    prediction: Column,
    default: float,
) -> DataFrame:
    """Fit on ``labelled`` (``traits``, ``label``, ``count``) and add ``prediction`` to ``wanted``.

    The prediction falls back to ``default`` if there is no training data.
    """
    with materialized(labelled) as train_df:
        (total_weight,) = train_df.agg(F.sum("count")).first()
        if not total_weight:
            return wanted.withColumn("prediction", lit(default))
        encoder = fit_multi_hot_encoder(train_df, "traits")
        estimator.setWeightCol("count").setRegParam(_PENALTY_ROWS / total_weight)
        model = estimator.setStandardization(False).fit(encoder.transform(train_df))
    return model.transform(encoder.transform(wanted)).withColumn(
        "prediction", prediction
    )
