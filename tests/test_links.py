"""Tests comparing connected components and related jobs with brute-force implementations."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from hirelake.operators.components import find_connected_components
from hirelake.operators.overlap import related_jobs
from tests.support import assert_rows_equal, create_df


def reference_connected_components(edges):
    components = []
    for edge in (set(edge) for edge in edges if None not in edge):
        overlapping = [nodes for nodes in components if nodes & edge]
        components = [nodes for nodes in components if not nodes & edge] + [
            edge.union(*overlapping)
        ]
    return [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]


def test_connected_components_for_chain_star_and_random_edges(spark):
    rng = Random(2)
    # The last two characters sort differently by code point than by UTF-16 code unit.
    nodes = [f"{rng.choice('aZéﬁ𝒜')}{number}" for number in rng.sample(range(999), 140)]
    edges = [
        *pairwise(nodes[:40]),
        *((nodes[40], node) for node in nodes[41:80]),
        *(tuple(rng.choices(nodes[80:], k=2)) for _ in range(40)),
        ("loop", "loop"),
        (nodes[0], None),
    ]
    edges_df = create_df(spark, "one string, other string", *edges, *edges[:5])
    assert_rows_equal(
        find_connected_components(edges_df, "one", "other"),
        reference_connected_components(edges),
    )


def reference_related_jobs(applications, top_n):
    candidates_by_job = defaultdict(set)
    for job, candidate in (pair for pair in applications if None not in pair):
        candidates_by_job[job].add(candidate)
    for job, candidates in candidates_by_job.items():
        ranked = sorted(
            (
                -len(candidates & other_candidates)
                / len(candidates | other_candidates),
                other_job,
                len(candidates & other_candidates),
            )
            for other_job, other_candidates in candidates_by_job.items()
            if other_job != job and len(candidates & other_candidates) >= 2
        )
        for rank, (neg_similarity, other_job, shared_count) in enumerate(
            ranked[:top_n], start=1
        ):
            yield job, rank, other_job, shared_count, -neg_similarity


@pytest.mark.parametrize("busy_from", [1, 2, 10, 1000])
def test_related_jobs_are_independent_of_pruning_threshold(spark, busy_from):
    rng = Random(busy_from)
    jobs_per_candidate = [80, 80, 60, 40, 20, 12, *rng.choices([1, 2, 3, 5], k=70)]
    applications = [
        (f"j{job}", f"c{candidate}")
        for candidate, job_count in enumerate(jobs_per_candidate)
        for job in rng.sample(range(80), job_count)
    ]
    applications += [*applications[:9], (None, "c1"), ("j1", None), ("j2", None)]
    applications_df = create_df(
        spark, "job_id string, candidate_id string", *applications
    )
    assert_rows_equal(
        related_jobs(applications_df, 3, busy_from),
        reference_related_jobs(applications, 3),
    )


def test_related_jobs_with_many_high_volume_applicants(spark):
    rng = Random(5)
    applications = [
        (f"j{job}", f"c{candidate}")
        for candidate in range(20)
        for job in rng.sample(range(400), 120)
    ]
    applications_df = create_df(
        spark, "job_id string, candidate_id string", *applications
    )
    assert_rows_equal(
        related_jobs(applications_df), reference_related_jobs(applications, 5)
    )


def test_applicants_to_every_job_do_not_cause_join_explosion(spark):
    # A full pairwise self-join of these jobs would produce 1.2 billion rows.
    applications_df = spark.range(60_000).selectExpr(
        "string(id div 3) job_id", "string(id % 3) candidate_id"
    )
    counts_df = (
        related_jobs(applications_df).groupBy("shared_candidates", "similarity").count()
    )
    assert_rows_equal(counts_df, [(3, 1.0, 5 * 20_000)])
