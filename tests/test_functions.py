"""Column expressions on awkward text and timestamps."""

from __future__ import annotations

import datetime as dt


from rentlens.functions import hours_between, month_start, normalized_text, trimmed_lower


def test_text_normal_forms(spark):
    # made-up titles with tabs, no-break and ideographic spaces, and mixed case
    rows = [(" Harbor\tOF\u00a0 the  SEA ",), ("\u3000\u00c9COLE  d'\u00e9t\u00e9\n",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [tuple(r) for r in df.select(normalized_text("t"), trimmed_lower("t")).collect()]
    assert got[0] == ("harbor of the sea", "harbor\tof\u00a0 the  sea")
    assert got[1] == ("\u00e9cole d'\u00e9t\u00e9", "\u00e9cole  d'\u00e9t\u00e9")
    assert got[2] == (None, None)


def test_hours_and_months(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 31, 23, 0), dt.datetime(2024, 2, 1, 1, 30))], "a timestamp_ntz, b timestamp_ntz"
    )
    row = df.select(hours_between("a", "b").alias("h"), hours_between("b", "a").alias("neg"), month_start("b").alias("m")).first()
    assert row["h"] == 2.5 and row["neg"] == -2.5 and row["m"] == dt.date(2024, 2, 1)
