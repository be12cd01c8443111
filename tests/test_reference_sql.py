"""Each job against its reference SQL, run by DuckDB on the same tables."""

import pytest

from canlens.plans import jobs, reference_sql

from compare import diff, duck_connection, rows_of_duck, rows_of_spark, same_rows

JOBS = {
    "unknown_units": jobs.unknown_units_report,
}


def _job(name):
    return JOBS.get(name) or getattr(jobs, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.ALL))
def test_job_equals_reference_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    got = rows_of_spark(_job(name)(spark, tables))
    want = rows_of_duck(duck_connection(tables), reference_sql.ALL[name])
    assert same_rows(got, want), diff(got, want)
