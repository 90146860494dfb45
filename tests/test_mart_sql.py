"""Each job with reference SQL equals that SQL run by DuckDB over the same tables."""

import os

import pytest

from martkit.jobs import commerce, ingest, mart
from tests.compare import assert_same_rows, sql_rows

SQL_DIR = os.path.join(os.path.dirname(mart.__file__), "sql")
MODULES = (mart, ingest, commerce)


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    return None


NAMES = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and _job(f[:-4]))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        names, rows = sql_rows(folder, fh.read())
    assert_same_rows(_job(name)(spark, folder), names, rows)
