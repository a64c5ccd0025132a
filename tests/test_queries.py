"""Run every catalog query on sample, edge-case and empty data, checking any reference SQL."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from hirelake.queries.catalog import QUERIES, get_reference_sql
from tests.odd_extract import write_edge_case_extract
from tests.support import assert_matches_sql, get_executed_plans

# Results must not depend on these settings, so the edge-case runs override all of them.
NON_DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.legacy.timeParserPolicy": "EXCEPTION",
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def check(query, session, folder):
    result_df = query(session, str(folder))
    if sql := get_reference_sql(query):
        assert_matches_sql(result_df, sql, folder)
    else:
        result_df.toArrow()


@pytest.fixture(scope="module")
def extracts(spark, samples, odd_folder, tmp_path_factory):
    non_default_session = spark.newSession()
    for key, value in NON_DEFAULT_CONF.items():
        non_default_session.conf.set(key, value)
    return {
        "sample": (spark, samples / "sf0.01"),
        "odd": (non_default_session, odd_folder),
        "empty": (
            spark,
            write_edge_case_extract(tmp_path_factory.mktemp("empty"), scale=0),
        ),
    }


@pytest.fixture(scope="module")
def checks(request, extracts):
    """Run the selected cases concurrently, since a single query would leave most cores idle."""
    cases = [
        item.callspec.params for item in request.session.items if item.obj is test_query
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["extract"]): pool.submit(
            check, QUERIES[case["name"]], *extracts[case["extract"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("extract", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name, extract):
    checks[name, extract].result()


def test_query_plans_have_no_unscalable_operators(spark, checks):
    """Inspect every executed plan, since most queries materialize their results."""
    wait(checks.values())
    assert not [
        plan
        for plan in get_executed_plans(spark)
        if any(map(plan.count, UNSCALABLE_OPERATORS))
    ]
