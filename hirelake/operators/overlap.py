"""Exact top-N job similarity by applicant overlap, without a cross join of all jobs.

Job pairs are generated by a self-join on shared applicants. This is cheap for an applicant with few
jobs, but quadratic for a high-degree applicant, who may have applied to every job.

Each job's highest-degree applicants therefore form its *head*, and two heads are never joined on
applicant. If all of a pair's shared applicants are in both heads, they form a subset of each head.
Among jobs whose heads contain that subset, those with the fewest applicants are at least as similar
as any other job sharing only that subset. Each subset thus keeps only its few smallest jobs. These
lists also give a lower bound on a job's Nth-best similarity, which prunes most remaining pairs.

An applicant is added to a head only if that creates fewer subsets than the pairs it avoids.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    getbit,
    inline,
    lit,
    monotonically_increasing_id,
    nvl,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from hirelake.functions.columns import all_not_null
from hirelake.operators.ranking import top_n_per_group
from hirelake.operators.skew import lookup_join
from hirelake.sources.scratch import materialize

MIN_SHARED_APPLICANTS = 2

_LINK_KEYS = ["job_id", "candidate_id"]
_PAIR_KEYS = ["job_id", "related_job_id"]
_RELATED_ALIASES = {name: f"related_{name}" for name in ("job_id", "size", "head")}
# Beyond this rank, the job count an applicant needs to enter a head would overflow a long.
_MAX_HEAD_SIZE = 62


def related_jobs(
    applications: DataFrame, top_n: int = 5, min_degree: int = 2
) -> DataFrame:
    """Return each job's ``top_n`` related jobs, ranked by Jaccard similarity of applicants.

    A job's highest-degree applicant needs at least ``min_degree`` jobs to enter its head, the next
    needs twice as many, and so on. This threshold affects only performance, never the result.
    """
    distinct_links = materialize(
        applications.select(*_LINK_KEYS).filter(all_not_null(_LINK_KEYS)).distinct()
    )
    links = materialize(_index_candidate_links(distinct_links))
    jobs = distinct_links.groupBy("job_id").agg(count("*").alias("size"))
    jobs = jobs.join(_build_job_heads(links, min_degree), "job_id", "left")
    jobs = materialize(jobs.withColumn("head", coalesce("head", array())))

    matches = _pairs_beyond_heads(links, jobs).unionByName(
        _pairs_within_heads(jobs, top_n), True
    )
    pairs = matches.groupBy(*_PAIR_KEYS).agg(count("person").alias("beyond_heads"))
    pairs = lookup_join(
        lookup_join(pairs, jobs, "job_id"),
        jobs.withColumnsRenamed(_RELATED_ALIASES),
        _PAIR_KEYS[1],
    )
    shared_count = col("beyond_heads") + size(array_intersect("head", "related_head"))
    scored = pairs.withColumn("shared_candidates", shared_count).filter(
        shared_count >= MIN_SHARED_APPLICANTS
    )
    scored = scored.withColumn(
        "similarity", _jaccard_similarity(shared_count, col("related_size"))
    )
    top_pairs = top_n_per_group(
        scored, ["job_id"], [desc("similarity"), "related_job_id"], top_n
    )
    return top_pairs.select(
        "job_id", "position", "related_job_id", "shared_candidates", "similarity"
    )


def _jaccard_similarity(shared_count: Column, related_size: Column) -> Column:
    return shared_count / (col("size") + related_size - shared_count)


def _index_candidate_links(distinct_links: DataFrame) -> DataFrame:
    """Keep links of candidates with multiple ``jobs``, assigning each a numeric ``person`` ID."""
    candidates = (
        distinct_links.groupBy("candidate_id")
        .agg(count("*").alias("jobs"))
        .filter("jobs > 1")
    )
    candidates = materialize(
        candidates.withColumn("person", monotonically_increasing_id())
    )
    return lookup_join(distinct_links, candidates, "candidate_id").drop("candidate_id")


def _build_job_heads(links: DataFrame, min_degree: int) -> DataFrame:
    high_degree_links = links.filter(col("jobs") >= min_degree)
    return (
        top_n_per_group(
            high_degree_links, ["job_id"], [desc("jobs"), "person"], _MAX_HEAD_SIZE
        )
        .filter(col("jobs") >= min_degree * F.pow(2, col("position") - 1))
        .groupBy("job_id")
        .agg(sort_array(collect_list("person")).alias("head"))
    )


def _pairs_beyond_heads(links: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return one row per job pair and shared ``person``, excluding applicants in both heads."""
    flagged_links = lookup_join(
        links, jobs.filter(col("size") >= MIN_SHARED_APPLICANTS), "job_id"
    )
    in_head = array_contains("head", col("person")).alias("in_head")
    flagged_links = materialize(flagged_links.select("job_id", "person", in_head))
    tail_links = flagged_links.filter("NOT in_head").selectExpr(
        "job_id AS related_job_id", "person"
    )
    matches = lookup_join(flagged_links, tail_links, "person").filter(
        "job_id != related_job_id"
    )
    pair = struct(*_PAIR_KEYS)
    reverse_pair = expr("struct(related_job_id job_id, job_id related_job_id)")
    directed_pairs = when(col("in_head"), array(pair, reverse_pair)).otherwise(
        array(pair)
    )
    return matches.select(inline(directed_pairs), "person")


def _pairs_within_heads(jobs: DataFrame, top_n: int) -> DataFrame:
    """Return job pairs that could rank in the top N based on a shared head subset alone."""
    bitmasks = sequence(lit(0).cast("long"), expr("shiftleft(1L, size(head)) - 1"))
    head_subset = F.filter("head", lambda _, index: getbit("choice", index) == 1)
    subsets = (
        jobs.withColumn("choice", explode(bitmasks))
        .filter(bit_count("choice") >= MIN_SHARED_APPLICANTS)
        .select("job_id", "size", head_subset.alias("subset"))
    )
    # Keep ``top_n + 1`` jobs per subset, since one of them may be a self-match.
    smallest_jobs = (
        top_n_per_group(subsets, ["subset"], ["size", "job_id"], top_n + 1)
        .groupBy("subset")
        .agg(sort_array(collect_list(struct("size", "job_id"))).alias("smallest"))
        .filter(size("smallest") > 1)
    )
    lower_bound = _jaccard_similarity(size("subset"), get("smallest", top_n)["size"])
    return (
        lookup_join(subsets, smallest_jobs, "subset")
        .withColumn("floor", F.max(lower_bound).over(Window.partitionBy("job_id")))
        .select("*", inline("smallest").alias("related_size", "related_job_id"))
        .filter(
            _jaccard_similarity(size("subset"), col("related_size"))
            >= nvl("floor", lit(0))
        )
        .filter("job_id != related_job_id")
        .select(*_PAIR_KEYS)
    )
