"""Every query over tables with no rows: an empty result (or zero counts) with its usual columns."""

from __future__ import annotations

import pytest

from rentlens.__main__ import available
from tiny_tables import SCHEMAS

COUNTING = {"catalog_incremental_load", "catalog_table_load", "clean_database_build", "referential_integrity_report", "report_suite_run"}


@pytest.fixture(scope="module")
def empty_folder(spark, scratch):
    folder = str(scratch / "empty_tables")
    for name, ddl in SCHEMAS.items():
        spark.createDataFrame([], ddl).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(available()))
def test_query_on_empty_tables(spark, empty_folder, name):
    df = available()[name](spark, empty_folder)
    rows = df.collect()
    if name in COUNTING:
        assert all(v == 0 for r in rows for v in r if isinstance(v, int))
    else:
        assert rows == []
    assert df.columns
