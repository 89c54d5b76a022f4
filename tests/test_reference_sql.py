"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows
from tripwise.plans import QUERIES
from tripwise.plans import sql as reference_sql


@pytest.mark.parametrize("name", reference_sql.available())
@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, name, size):
    data_dir = f"{data_root}/{size}"
    expected = duck_rows(duck(data_dir), reference_sql.load(name))
    actual = spark_rows(QUERIES[name](spark, data_dir))
    assert_same_rows(actual, expected)
