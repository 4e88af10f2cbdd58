"""Test that each plan with a reference SQL query returns exactly the same result as that query."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from dewpoint.cli import find_plans
from tests.comparing import assert_matches_sql

PLANS = find_plans()
STATEMENTS = {
    name: getattr(module, name.upper())
    for name, plan in PLANS.items()
    if hasattr(
        module := importlib.import_module(f"{plan.__module__}_sql"), name.upper()
    )
}


def run_plans_concurrently(spark, plan_names, data_dir):
    """Run plans in a thread pool, because small jobs mostly wait on stage scheduling."""

    def run_plan(name):
        return PLANS[name](spark.newSession(), data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_plan, name) for name in plan_names}


def get_selected_names(request, plan_names):
    """Return the subset of `plan_names` used by the tests selected in this pytest session."""
    callspecs = (
        item.callspec for item in request.session.items if hasattr(item, "callspec")
    )
    selected = {callspec.params.get("plan") for callspec in callspecs}
    return [name for name in plan_names if name in selected]


@pytest.fixture(scope="module", params=["small", "awkward", "empty"])
def data_dir(request, fleets):
    return fleets[request.param]


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    return run_plans_concurrently(
        spark, get_selected_names(request, STATEMENTS), data_dir
    )


@pytest.mark.parametrize("plan", STATEMENTS)
def test_plan_matches_reference_sql(plan, results, data_dir):
    assert_matches_sql(results[plan].result(), STATEMENTS[plan], data_dir)
