"""Candidate skills, hire rates and identity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
)

from hirelake.functions.text import normalize_email, normalize_text, normalize_phone
from hirelake.operators import time_to_hire
from hirelake.operators.components import find_connected_components
from hirelake.operators.skew import lookup_join
from hirelake.schemas import HIRED


def explode_skills(candidates: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``candidate_id``, ``extra_cols`` and a normalized ``skill`` per non-empty skill."""
    return (
        candidates.filter(col("candidate_id").isNotNull())
        .select("candidate_id", *extra_cols, explode("skills").alias("skill"))
        .withColumn("skill", normalize_text("skill"))
        .filter(col("skill") != "")
    )


def skill_hire_rates(
    candidates: DataFrame, applications: DataFrame, events: DataFrame
) -> DataFrame:
    """Return candidate, applicant and hired counts and the hire rate for each skill."""
    hires = (
        events.filter(col("new_status") == HIRED).select("application_id").distinct()
    )
    applicants = (
        lookup_join(
            applications, hires.withColumn("won", lit(True)), "application_id", "left"
        )
        .groupBy("candidate_id")
        .agg(bool_or(col("won").isNotNull()).alias("was_hired"))
    )
    return (
        explode_skills(
            lookup_join(candidates, applicants, "candidate_id", "left"), "was_hired"
        )
        .distinct()
        .groupBy("skill")
        .agg(
            count("*").alias("candidates"),
            count("was_hired").alias("applicants"),
            count_if("was_hired").alias("hired"),
        )
        .withColumn("hire_rate", try_divide("hired", "applicants"))
    )


def education_hire_rates(education: DataFrame, hire_times: DataFrame) -> DataFrame:
    """Return application and hire counts, hire rate and mean days to hire for each degree."""
    degrees = education.select(
        "candidate_id", normalize_text("degree").alias("degree")
    ).distinct()
    applications = F.sum("applications")
    hires = F.sum("hires")
    return (
        lookup_join(
            degrees,
            time_to_hire.aggregate_totals(hire_times, "candidate_id"),
            "candidate_id",
        )
        .groupBy("degree")
        .agg(
            applications.alias("applications"),
            hires.alias("hires"),
            (hires / applications).alias("hire_rate"),
            try_divide(F.sum("total_days"), hires).alias(time_to_hire.AVG_DAYS_TO_HIRE),
        )
    )


def resolve_identities(candidates: DataFrame) -> DataFrame:
    """Group candidate ids that are transitively linked by shared emails or phone numbers.

    Each candidate is linked only to the minimum candidate id with the same contact, so an email
    shared by n candidates produces n edges rather than n squared.
    """
    valid_candidates = candidates.filter(col("candidate_id").isNotNull())
    # Email keys contain "@" and phone keys do not, so they can share a column without colliding.
    contact_keys = array(normalize_email(col("email")), normalize_phone(col("phone")))
    contacts = valid_candidates.select(
        "candidate_id", explode(contact_keys).alias("contact")
    )
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("candidate_id").alias("first"), F.max("candidate_id").alias("last"))
        .filter(col("first") != col("last"))
    )
    roots = find_connected_components(
        lookup_join(contacts, shared_contacts, "contact"), "candidate_id", "first"
    )
    sizes = roots.groupBy("root").agg((count("*") + 1).alias("size"))
    members = lookup_join(roots, sizes, "root").unionByName(
        sizes.withColumn("node", col("root"))
    )
    return (
        valid_candidates.select("candidate_id")
        .distinct()
        .join(members, col("candidate_id") == col("node"), "left")
        .select(
            "candidate_id",
            coalesce("root", "candidate_id").alias("group_id"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )
