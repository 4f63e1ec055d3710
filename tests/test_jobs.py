"""Run every job on sample, edge-case and empty data, checking it against its reference SQL if any."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from cuadre.jobs import all_jobs
from cuadre.statements import statement_files
from tests.support.compare import assert_matches_reference_sql, get_executed_plan

UNSCALABLE_OPERATORS = re.compile("CartesianProduct|BroadcastNestedLoopJoin|EvalPython")

# The output schema of each job, which downstream consumers rely on.
RESULT_TYPES = dict(
    line.split(": ")
    for line in (Path(__file__).parent / "support" / "result_types.txt")
    .read_text()
    .splitlines()
)


def check_job(spark, name, folder):
    result_df = all_jobs()[name](spark, folder)
    assert ", ".join(map(" ".join, result_df.dtypes)) == RESULT_TYPES[name]
    assert not UNSCALABLE_OPERATORS.search(get_executed_plan(result_df))
    if name in statement_files():
        assert_matches_reference_sql(result_df, name, folder)


@pytest.fixture(scope="module", params=["sample_books", "awkward_books", "empty_books"])
def checks(request, spark):
    """Yield a future per selected job on one dataset. Checks are small, so they run concurrently."""
    folder = request.getfixturevalue(request.param)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            case["job"]: pool.submit(check_job, spark, case["job"], folder)
            for case in selected_cases
            if case["checks"] == request.param
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", all_jobs())
def test_job(checks, job):
    checks[job].result()
