"""Cluster candidates with similar skills into talent pools using k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, lit, sort_array

from hirelake.concurrency import run_concurrently
from hirelake.models.features import fit_multi_hot_encoder
from hirelake.operators.candidates import explode_skills
from hirelake.sources.scratch import materialize, materialized


def skill_segments(
    candidates: DataFrame, num_segments: int = 12, num_runs: int = 2
) -> DataFrame:
    """Assign a zero-based ``segment`` to each candidate id with at least one skill.

    K-means runs on the distinct skill sets, weighted by candidate count, so identical sets share a
    segment. The lowest-cost model of ``num_runs`` runs is used. Initialization is random because
    choosing far-apart centroids would waste segments on the few outliers who list every skill.
    """
    candidate_skills = materialize(
        explode_skills(candidates)
        .groupBy("candidate_id")
        .agg(sort_array(collect_set("skill")).alias("skills"))
    )
    if candidate_skills.isEmpty():
        return candidate_skills.select("candidate_id", lit(0).alias("segment"))
    encoder = fit_multi_hot_encoder(candidate_skills, "skills")
    with materialized(
        encoder.transform(candidate_skills.groupBy("skills").count())
    ) as skill_sets:
        fit_tasks = [
            partial(_build_kmeans(num_segments, seed).fit, skill_sets)
            for seed in range(num_runs)
        ]
        models = run_concurrently(candidates.sparkSession, fit_tasks)
        best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(encoder.transform(candidate_skills)).select(
        "candidate_id", "segment"
    )


def _build_kmeans(num_segments: int, seed: int) -> KMeans:
    return KMeans(
        k=num_segments,
        seed=seed,
        maxIter=12,
        initMode="random",
        # The default solver fails if there are fewer distinct skill sets than segments.
        solver="row",
        weightCol="count",
        predictionCol="segment",
    )
