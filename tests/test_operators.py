"""Building blocks against brute-force answers computed in plain Python."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentlens.operators import (
    co_occurrence_pairs,
    group_prefix_sums,
    newest_versions,
    order_statistics,
    smaller_counts,
    split_join,
    top_k_with_ties,
    top_values,
)


def skewed_rows(seed: int, n: int = 400):
    """Made-up (group, value, weight) rows where group 'hot' holds about half the rows."""
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        group = "hot" if rnd.random() < 0.5 else rnd.choice(["a", "b", "c", None])
        out.append((group, rnd.randint(0, 30), rnd.choice([-1, 1, 2])))
    return out


def test_group_prefix_sums_match_brute_force(spark):
    data = skewed_rows(1)
    df = spark.createDataFrame(data, "g string, v int, w int")
    got = {
        (r["g"], r["v"]): (r["weight"], r["before"], r["through"])
        for r in group_prefix_sums(df, ["g"], "v", "w", partitions=7).collect()
    }
    expected = {}
    for g in {d[0] for d in data}:
        values = sorted({d[1] for d in data if d[0] == g})
        before = 0
        for v in values:
            w = sum(d[2] for d in data if d[0] == g and d[1] == v)
            expected[(g, v)] = (w, before, before + w)
            before += w
    assert got == expected


def test_prefix_sums_without_groups(spark):
    data = [(v,) for v in [5, 1, 1, 3, 9, 9, 9, 2]]
    df = spark.createDataFrame(data, "v int").withColumn("w", F.lit(1))
    got = sorted((r["v"], r["before"]) for r in group_prefix_sums(df, [], "v", "w", partitions=3).collect())
    assert got == [(1, 0), (2, 2), (3, 3), (5, 4), (9, 5)]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(-5, 5)), min_size=1, max_size=40))
def test_smaller_counts_property(spark, data):
    df = spark.createDataFrame(data, "g string, v int")
    got = Counter((r["g"], r["v"], r["smaller"]) for r in smaller_counts(df, "v", ["g"], partitions=4).collect())
    expected = Counter((g, v, sum(1 for g2, v2 in data if g2 == g and v2 < v)) for g, v in data)
    assert got == expected


def test_order_statistics_match_sorting(spark):
    data = [(g, v) for g, v, _ in skewed_rows(2)]
    df = spark.createDataFrame(data, "g string, v int")
    stats = order_statistics(
        df, ["g"], "v", {"median": lambda n: F.ceil(n / F.lit(2)), "first": lambda n: F.lit(1)}, partitions=5
    )
    got = {r["g"]: (r["n"], r["median"], r["first"]) for r in stats.collect()}
    groups = defaultdict(list)
    for g, v in data:
        groups[g].append(v)
    for g, values in groups.items():
        values.sort()
        assert got[g] == (len(values), values[math.ceil(len(values) / 2) - 1], values[0])


def test_co_occurrence_pairs_with_blocks_match_all_pairs(spark):
    rnd = random.Random(3)
    links = [(rnd.choice(["big", "big", "big", "s1", "s2"]), rnd.randint(1, 40)) for _ in range(300)]
    links += links[:20]  # repeated links count once
    df = spark.createDataFrame(links, "grp string, item int")
    got = {
        (r["item_a"], r["item_b"]): r["shared"]
        for r in co_occurrence_pairs(df, "grp", "item", block_size=4).collect()
    }
    members = defaultdict(set)
    for g, i in links:
        members[g].add(i)
    expected = Counter()
    for items in members.values():
        for a, b in itertools.combinations(sorted(items), 2):
            expected[(a, b)] += 1
    assert got == dict(expected)


def test_newest_versions_keep_largest_version(spark):
    df = spark.createDataFrame(
        [(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 5, "x"), (2, 5, "x")], "k int, ver int, payload string"
    )
    got = sorted((r["k"], r["payload"]) for r in newest_versions(df, "k", "ver").collect())
    assert got == [(1, "c"), (2, "x")]


def test_top_k_with_ties_keeps_everyone_at_the_cut(spark):
    df = spark.createDataFrame([(1, 10), (2, 9), (3, 9), (4, 8), (5, 8)], "id int, score int").withColumn("g", F.lit(1))
    got = sorted(r["id"] for r in top_k_with_ties(df, 2, [F.desc("score")], ["g"]).collect())
    assert got == [1, 2, 3]
    dense = sorted(r["id"] for r in top_k_with_ties(df, 2, [F.desc("score")], ["g"], dense=True).collect())
    assert dense == [1, 2, 3]


@pytest.mark.parametrize(("k", "expected"), [(1, [1]), (2, [1, 2, 3]), (3, [1, 2, 3]), (4, [1, 2, 3, 4, 5]), (9, [1, 2, 3, 4, 5])])
def test_top_values_keeps_everyone_at_the_cut(spark, k, expected):
    df = spark.createDataFrame([(1, 10), (2, 9), (3, 9), (4, 8), (5, 8), (6, None)], "id int, score int")
    assert sorted(r["id"] for r in top_values(df, k, "score").collect()) == expected
    assert top_values(df.where("id = 6"), k, "score").count() == 0


def test_pairs_are_listed_only_after_the_last_shuffle(spark):
    links = spark.range(50).select((F.col("id") % 5).alias("grp"), F.col("id").alias("item"))
    text = co_occurrence_pairs(links, "grp", "item")._jdf.queryExecution().executedPlan().toString()
    # a plan starts with its last step
    assert text.index("Generate explode") < text.index("Exchange")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_split_join_equals_a_plain_join_on_hot_and_missing_keys(spark, how):
    keys = [1] * 200 + [None] * 50 + [2, 3, 3, 4]
    rows = spark.createDataFrame(list(enumerate(keys)), "id int, k int")
    lookup = spark.createDataFrame([(1, "a"), (3, "b"), (3, "c"), (5, "d"), (None, "e")], "k int, name string")
    got = split_join(rows, lookup, "k", "id", how)
    plain = rows.join(lookup, "k", how)
    assert got.columns == plain.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, plain.collect()))


def test_split_join_never_broadcasts_repeated_rows(spark):
    lookup = spark.range(3).withColumnRenamed("id", "k")
    joined = split_join(spark.range(9).withColumn("k", F.col("id") % 3), lookup, "k", "id")
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_order_statistics_without_groups(spark):
    values = [5, 3, 9, 3, 1, 7, 7, 2]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    stats = order_statistics(
        df, [], "v", {"lower_median": lambda n: F.ceil(n / F.lit(2)), "top": lambda n: n}, partitions=3
    ).first()
    ordered = sorted(values)
    assert stats["n"] == len(values)
    assert stats["lower_median"] == ordered[math.ceil(len(values) / 2) - 1]
    assert stats["top"] == ordered[-1]
