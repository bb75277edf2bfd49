"""Check that each job with reference SQL matches its query result on realistic and edge-case feeds."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from operator import itemgetter

import pytest

from morrow.cli import JOBS
from morrow.streaming import final_tables_sql
from tests.support import assert_same_rows, run_duckdb_query


def get_job_sql(name: str) -> str | None:
    sql_module = f"{JOBS[name].__module__}_sql"
    return getattr(
        import_module(sql_module) if find_spec(sql_module) else final_tables_sql,
        name.upper(),
        None,
    )


JOBS_WITH_SQL = [name for name in JOBS if get_job_sql(name)]


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Yield result futures for the selected jobs. Jobs are mostly idle on small feeds, so they run concurrently."""

    def run_job(name: str, data_dir: str, output_dir: str):
        output_kwargs = (
            {"output_dir": output_dir}
            if "output_dir" in JOBS[name].__annotations__
            else {}
        )
        return JOBS[name](spark, data_dir, **output_kwargs).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job_equals_its_sql
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, feeds): pool.submit(
            run_job,
            name,
            request.getfixturevalue(feeds),
            str(tmp_path_factory.mktemp(name)),
        )
        for name, feeds in map(itemgetter("name", "feeds"), cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("feeds", ["medium_feeds", "odd_feeds"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_equals_its_sql(results, request, name, feeds):
    assert_same_rows(
        results[name, feeds].result(),
        run_duckdb_query(get_job_sql(name), request.getfixturevalue(feeds)),
    )
