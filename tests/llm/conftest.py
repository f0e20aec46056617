"""Helpers of the corpus operator tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def frame(spark):
    """Build a DataFrame from rows and a DDL schema, spread over a few partitions."""

    def build(rows, schema):
        return spark.createDataFrame(rows, schema).repartition(3)

    return build
