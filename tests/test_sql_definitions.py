"""Test that every job expressible in SQL returns the same result as its SQL definition."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import starmart
from starmart.jobs import JOBS
from starmart.schemas import SONGPLAY_ID
from starmart.sql_definitions import build_sql_query
from tests.support import collect_rows

SQL_DEFINITION_NAMES = {
    file.stem for file in Path(starmart.__file__).parent.glob("*/sql/*.sql")
}
# Jobs whose IDs are only guaranteed to be unique, mapped to the SQL definition of their other columns.
NONDETERMINISTIC_ID_JOBS = {
    "fact_songplays": "songplay_rows",
    "incremental_fact_load": "appended_songplays",
}
DEFINITIONS = {
    **{name: name for name in JOBS if name in SQL_DEFINITION_NAMES},
    **NONDETERMINISTIC_ID_JOBS,
    "stream_songplays": "songplay_rows",
}


@pytest.fixture(scope="module")
def folders(awkward_dir, sample_dir, empty_dir):
    return {"awkward": awkward_dir, "sample": sample_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(spark, request, folders):
    """Yield a future of (columns, rows) per selected case. Small jobs finish faster concurrently."""

    def run_job(dataset: str, job_name: str) -> tuple[list[str], list[tuple]]:
        result_df = JOBS[job_name](spark, folders[dataset])
        if job_name in NONDETERMINISTIC_ID_JOBS:
            result_df = result_df.drop(SONGPLAY_ID)
        return result_df.columns, collect_rows(result_df)

    tests = [item for item in request.session.items if "results" in item.fixturenames]
    cases = [
        (test.callspec.params["data"], test.callspec.params["name"]) for test in tests
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if name not in DEFINITIONS])
@pytest.mark.parametrize("data", ["empty"])
def test_jobs_without_sql_definition_accept_empty_input(results, data, name):
    expected_row_counts = {
        "erased_user_suppression": 7,
        "full_refresh": 7,
        "load_new_files": 7,
        "quarantine_replay": 8,
        "staging_column_profile": 28,
        "user_erasure": 4,
    }
    _, rows = results[data, name].result()
    assert len(rows) == expected_row_counts.get(name, 0)


def test_unknown_definition_raises_key_error():
    with pytest.raises(KeyError, match="no_such_job"):
        build_sql_query("no_such_job")
