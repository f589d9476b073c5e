"""Every job that has reference SQL returns exactly the rows the SQL returns, on the regular tables
and on the odd copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from bidmetrics.plans.catalog import JOBS
from bidmetrics.plans.oracle import reference_sql, reference_sql_names
from tests.conftest import data_folder
from tests.frames import assert_same_rows, duckdb_result

NAMES = reference_sql_names()


def test_every_reference_names_a_job():
    assert set(NAMES) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, folder):
    path = data_folder(folder)
    got = JOBS[name](spark, path).toPandas()
    expected = duckdb_result(reference_sql(name), path)
    assert_same_rows(got, expected)
