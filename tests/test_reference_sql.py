"""Every query with reference SQL returns the same bag of rows as DuckDB."""

import pytest

from wardflow import warehouse as wh
from wardflow.sql import available, reference_sql

from tests.conftest import data_dir, duckdb_rows, normalized_rows

QUERIES = available()


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, name, sf):
    folder = data_dir(sf)
    df = getattr(wh, name)(spark, folder)
    cols, expected = duckdb_rows(reference_sql(name), folder)
    assert df.columns == cols
    got = df.collect()
    assert normalized_rows(got) == normalized_rows(expected)
