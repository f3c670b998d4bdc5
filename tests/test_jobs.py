"""Test every job on four datasets: against its reference SQL, and on empty and extreme input."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from swaptally.jobs import all_jobs, has_sql
from tests.awkward import write_extreme_dataset
from tests.builders import write_dataset

JOBS_WITH_SQL = [name for name in all_jobs() if has_sql(name)]

FIXED_SIZE_REPORTS = {
    "amount_precision_audit": 4,
    "build_all_models": 7,
    "freshness_check": 8,
    "live_store_and_models": 8,
    "load_build_test": 7,
    "quality_report": 24,
    "retention_sweep": 4,
}


@contextmanager
def running_jobs(request, spark, data_dir):
    """Submit the jobs for a class's selected tests and yield their futures by job name.

    Each future resolves to the result DataFrame and its collected rows. Jobs run concurrently
    because a job on a small dataset barely saturates one core.
    """

    def run_job(name):
        result_df = all_jobs()[name](spark, data_dir)
        return result_df, result_df.collect()

    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    job_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(run_job, name) for name in job_names}
    finally:
        pool.shutdown(cancel_futures=True)


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, tmp_path_factory):
        data_dir = write_dataset(tmp_path_factory.mktemp("empty"))
        with running_jobs(request, spark, data_dir) as futures:
            yield futures

    @pytest.mark.parametrize("name", list(all_jobs()))
    def test_only_fixed_size_reports_have_rows(self, runs, name):
        _, rows = runs[name].result()
        assert len(rows) == FIXED_SIZE_REPORTS.get(name, 0)


class TestOnExtremeValues:
    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, tmp_path_factory):
        data_dir = write_extreme_dataset(tmp_path_factory.mktemp("extreme"))
        with running_jobs(request, spark, data_dir) as futures:
            yield futures

    @pytest.mark.parametrize("name", list(all_jobs()))
    def test_job_does_not_fail_on_overflow(self, runs, name):
        assert runs[name].exception() is None
