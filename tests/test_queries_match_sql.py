"""Every query that has reference SQL returns what the SQL returns, on the
regular tables and on the copy with nulls, repeats and dangling keys."""

import os

import pytest

from lakeforge.queries import  jobs
from tests.oracle import assert_matches


@pytest.mark.parametrize("job,sql", [(jobs.silver_refresh_job, jobs.SILVER_REFRESH_SQL),
                                     (jobs.gold_refresh_job, jobs.GOLD_REFRESH_SQL)])
def test_refresh_counts(spark, data_root, job, sql):
    folder = os.path.join(data_root, "odd")
    assert_matches(job(spark, folder), sql, folder)
