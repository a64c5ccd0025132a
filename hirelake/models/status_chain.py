"""Probability of eventually reaching Hired from each status, using an absorbing Markov chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, least, lit, when

from hirelake.functions.columns import all_not_null
from hirelake.operators.skew import lookup_join
from hirelake.operators.workflow import count_transitions
from hirelake.schemas import TERMINAL_STATUSES, HIRED
from hirelake.sources.scratch import materialize, temporary_folder

_CONVERGENCE_TOLERANCE = 1e-13


def hire_probability_by_status(events: DataFrame) -> DataFrame:
    """Return the probability that a random walk from each status ends at Hired.

    Transitions are weighted by distinct application count. A walk ends at a terminal status or one
    with no outgoing transitions. The transition matrix is repeatedly squared with a self-join,
    doubling the walk length, until the probability mass that can still reach Hired is negligible.
    A cycle with a one-in-a-million exit probability therefore costs only twenty extra joins.
    """
    valid_events = events.filter(all_not_null(["old_status", "new_status"]))
    with temporary_folder(events.sparkSession, "moves") as temp_dir:
        transitions = materialize(
            count_transitions(valid_events).drop("event_count"), temp_dir
        )
        matrix = materialize(_transition_probabilities(transitions), temp_dir)
        while _has_unconverged_walks(matrix):
            matrix = materialize(_square_transition_matrix(matrix), temp_dir)
        statuses = transitions.select(
            explode(array("old_status", "new_status")).alias("start")
        )
        probability = least(coalesce("hired", lit(0.0)), lit(1.0))
        return materialize(
            statuses.distinct()
            .join(_hire_probabilities(matrix), "start", "left")
            .select(
                col("start").alias("status"),
                when(col("start") == HIRED, 1.0)
                .otherwise(probability)
                .alias("hire_probability"),
            )
        )


def _transition_probabilities(transitions: DataFrame) -> DataFrame:
    """Return the transition matrix as ``start``, ``end`` and probability (``chance``).

    Self-transitions are dropped because they only delay absorption.
    """
    outgoing = transitions.selectExpr(
        "old_status AS start", "new_status AS end", "applications"
    )
    outgoing = outgoing.filter(
        ~col("start").isin(*TERMINAL_STATUSES) & (col("start") != col("end"))
    )
    totals = outgoing.groupBy("start").agg(F.sum("applications").alias("total"))
    probability = (col("applications") / col("total")).alias("chance")
    return lookup_join(outgoing, totals, "start").select("start", "end", probability)


def _square_transition_matrix(matrix: DataFrame) -> DataFrame:
    """Square the matrix, keeping walks absorbed at Hired and dropping those absorbed elsewhere."""
    extended_walks = lookup_join(matrix, matrix.toDF("end", "next", "onward"), "end")
    return (
        matrix.filter(col("end") == HIRED)
        .union(extended_walks.selectExpr("start", "next", "chance * onward"))
        .groupBy("start", "end")
        .agg(F.sum("chance").alias("chance"))
    )


def _hire_probabilities(matrix: DataFrame) -> DataFrame:
    return matrix.filter(col("end") == HIRED).selectExpr("start", "chance AS hired")


def _has_unconverged_walks(matrix: DataFrame) -> bool:
    """Return whether any start status has pending probability mass above the relative tolerance.

    Only walks that can still reach Hired count as pending. Walks in a cycle with no path to Hired
    never terminate, so they are ignored.
    """
    can_reach_hired = lookup_join(
        matrix, _hire_probabilities(matrix).toDF("end", "hired"), "end", "semi"
    )
    pending = can_reach_hired.groupBy("start").agg(F.sum("chance").alias("pending"))
    comparison = pending.join(_hire_probabilities(matrix), "start", "left").fillna(
        {"hired": 0.0}
    )
    return not comparison.filter(
        col("pending") > _CONVERGENCE_TOLERANCE * col("hired")
    ).isEmpty()
