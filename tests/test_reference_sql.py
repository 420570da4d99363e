"""Every job with reference SQL returns exactly the rows that SQL returns (DuckDB over
the same bronze tables), on the small scale and on the table copy with odd rows."""

import pytest

from tessera.jobs import JOBS
from tests.support import assert_same, duck

WITH_SQL = sorted(name for name, job in JOBS.items() if job.reference_sql)


@pytest.fixture(scope="module")
def connections(sf_tiny, sf_odd):
    return {"tiny": (sf_tiny, duck(sf_tiny)), "odd": (sf_odd, duck(sf_odd))}


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_job_matches_reference_sql(spark, connections, name, scale):
    folder, con = connections[scale]
    assert_same(JOBS[name].run(spark, folder), con, JOBS[name].reference_sql)
