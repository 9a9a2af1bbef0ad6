"""Every job whose result the tables fully determine, compared with an
independent DuckDB statement of that result."""

import pytest

from listsync import jobs
from listsync.reference_sql import STATEMENT_BY_JOB
from tests.compare import assert_same, duck

JOB_FOR = {"epoch_seconds": jobs.epoch_seconds_of_subscriptions}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENT_BY_JOB))
def test_matches_reference_sql(spark, root, size, name):
    data_dir = f"{root}/{size}" if size != "odd" else f"{root}/odd"
    job = JOB_FOR.get(name) or getattr(jobs, name)
    assert_same(job(spark, data_dir), duck(data_dir), STATEMENT_BY_JOB[name])
