"""Compare every job that has an exact result with its SQL or sequential reference."""

import pytest

from haberdash.crosscheck import list_checked_jobs, load_statement
from haberdash.jobs import all_jobs
from tests.support.expected import REFERENCE_IMPLEMENTATIONS
from tests.support.one_by_one import PlainShop
from tests.support.tables import assert_same_rows, read_shop, run_sql

DATASETS = ("messy", "sample", "empty")


@pytest.mark.parametrize("shop", DATASETS)
@pytest.mark.parametrize("job", list_checked_jobs())
def test_job_matches_sql_reference(run, data_dir, job, shop):
    expected = run_sql(data_dir, load_statement(job))
    assert expected or shop == "empty"
    assert_same_rows(run(job, data_dir).rows, expected)


@pytest.mark.parametrize("shop", DATASETS)
@pytest.mark.parametrize("job", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_sequential_reference(run, data_dir, job, shop):
    expected = REFERENCE_IMPLEMENTATIONS[job](PlainShop(read_shop(data_dir)))
    assert expected or shop == "empty"
    assert_same_rows(run(job, data_dir).rows, expected)


@pytest.mark.parametrize("shop", ["empty"])
@pytest.mark.parametrize(
    "job", sorted(set(all_jobs()) - {*list_checked_jobs(), *REFERENCE_IMPLEMENTATIONS})
)
def test_job_handles_empty_input(run, data_dir, job, shop):
    assert all(row.get("row_count") == 0 for row in run(job, data_dir).rows)
