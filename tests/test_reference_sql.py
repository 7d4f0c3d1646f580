"""Every catalog query that has reference SQL returns exactly what the SQL states."""

from __future__ import annotations

import os

import pytest

from strata import catalog
from tests.compare import diff, duckdb_over, spark_rows, sql_rows

REFERENCE = catalog.reference_sql()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_over(folder)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference(spark, folder, con, name):
    df = getattr(catalog, name)(spark, folder)
    expected = sql_rows(con, REFERENCE[name])
    got = spark_rows(df)
    assert len(df.columns) == len(con.execute(REFERENCE[name]).description)
    assert got == expected, diff(got, expected)
