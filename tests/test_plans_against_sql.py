"""Compare each job with its reference SQL, if any, on sample, messy, broken and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import assert_same_rows, collect_sorted_rows, run_sql, write_tables


def get_jobs_with_sql() -> dict:
    jobs = {}
    for module_name in ("runs", "loads", "feeds", "fraud", "analytics", "streams"):
        plans = import_module(f"cardwarden.plans.{module_name}")
        for name, sql in vars(
            import_module(f"cardwarden.plans.{module_name}_sql")
        ).items():
            if name.isupper() and callable(job := getattr(plans, name.lower(), None)):
                jobs[name.lower()] = job, sql
    return {
        name: pair for name, pair in jobs.items() if ".plans." in pair[0].__module__
    }


JOBS = get_jobs_with_sql()


@pytest.fixture(scope="module", params=["sample", "messy", "broken", "empty"])
def started_jobs(request, spark, shuffling_spark, tmp_path_factory):
    """Yield a dataset folder and the selected jobs' futures, run concurrently as each uses few cores."""
    if request.param == "sample":
        folder = request.getfixturevalue("sample_tables") / "sf0.001"
    elif request.param == "empty":
        folder = write_tables(tmp_path_factory.mktemp("empty"), {})
    else:
        folder = request.getfixturevalue(f"{request.param}_tables")
    session = shuffling_spark if request.param == "messy" else spark

    def run_job(name):
        result_df = JOBS[name][0](session, str(folder))
        return result_df.columns, collect_sorted_rows(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    job_names = [
        case["name"] for case in cases if case.get("started_jobs") == request.param
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield folder, {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(started_jobs, name):
    folder, futures = started_jobs
    expected_columns, expected_rows = run_sql(folder, JOBS[name][1])
    columns, rows = futures[name].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
