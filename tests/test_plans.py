"""Every plan with reference SQL matches its results on both recorded and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from wordtide.plans.catalog import get_all_plans, get_reference_sql
from wordtide.session import settings
from wordtide.sources.capture import MIN_SLICES

PLANS = {
    name: plan for name, plan in get_all_plans().items() if get_reference_sql(plan)
}

# The edge-case capture also uses more micro-batches and a time zone with a half-hour offset and DST.
CAPTURE_SETTINGS = {
    "small_capture": {},
    "awkward_capture": {
        MIN_SLICES: "3",
        "spark.sql.session.timeZone": "America/St_Johns",
    },
}


def check(session, plan, folder, options):
    with settings(session, options):
        assert_matches_sql(plan(session, folder), get_reference_sql(plan), folder)


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases concurrently, since query planning dominates at this data size."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for case in cases:
        plan, capture = case["plan"], case["capture"]
        folder = request.getfixturevalue(capture)
        options = CAPTURE_SETTINGS[capture]
        futures[plan, capture] = pool.submit(
            check, spark.newSession(), plan, folder, options
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("capture", CAPTURE_SETTINGS)
@pytest.mark.parametrize("plan", PLANS.values(), ids=PLANS)
def test_plan_matches_reference_sql(checks, plan, capture):
    checks[plan, capture].result()
