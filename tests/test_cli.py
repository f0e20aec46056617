"""The command-line runner lists the queries and writes a query's result."""

from __future__ import annotations

from rentlens.__main__ import available, main
from tiny_tables import write_tiny


def test_every_job_is_listed():
    names = available()
    assert "films_per_category" in names and "late_rental_versions_stream" in names
    assert len(names) >= 100


def test_runs_a_query_into_parquet(spark, scratch, capsys):
    folder = write_tiny(spark, str(scratch / "cli_tiny"))
    out = str(scratch / "cli_out")
    assert main(["films_per_category", folder, "--out", out]) == 0
    rows = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert rows == [("Children", 3), ("Drama", 2), ("Drama", 2)]
    assert main(["--list"]) == 0
    assert "top_category_by_revenue" in capsys.readouterr().out
