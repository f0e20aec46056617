"""Exact ranks, running totals and order statistics that stay balanced under skew.

A window partitioned by a group key sends the whole group to one task. When
one group holds a third of the rows (a house account, a best-selling film, a
big category), that task does a third of the work. The functions here split
every group across partitions instead:

1. rows are first collapsed to one row per distinct (group, value) with a
   map-side partial aggregate, so repeated values cost nothing;
2. the collapsed rows are range-partitioned on (group, value), which cuts a
   large group into consecutive value ranges spread over many tasks;
3. each task computes running totals inside its own range, and the totals of
   earlier ranges of the same group are added from a summary that holds one
   row per (range, group).

The range-partitioned histogram is checkpointed together with its range
number, so the running totals and the summary read the same stored ranges and
the upstream plan is not evaluated twice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.operators.lineage import cut_lineage
from rentlens.operators.skew import every_part, part_of


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL, keeping one copy of each key."""
    lft = left.alias("_l")
    rgt = right.alias("_r")
    cond = reduce(
        lambda acc, k: acc & F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")),
        keys[1:],
        F.col(f"_l.{keys[0]}").eqNullSafe(F.col(f"_r.{keys[0]}")),
    )
    right_only = [c for c in right.columns if c not in keys]
    return lft.join(rgt, cond, how).select("_l.*", *[F.col(f"_r.{c}") for c in right_only])


def group_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    weight_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Running totals of ``weight_col`` by ascending ``order_col`` inside each group.

    Returns one row per distinct (group, order value) with ``weight`` (the
    summed weight at that value), ``before`` (sum over strictly smaller values
    of the group) and ``through`` (``before + weight``). NULL order values are
    the caller's to remove.
    """
    groups = list(group_cols)
    n = _partitions(df, partitions)
    hist = df.groupBy(*groups, order_col).agg(F.sum(weight_col).alias("weight"))
    ranged = cut_lineage(
        hist.repartitionByRange(n, *groups, order_col).withColumn("_range", F.spark_partition_id())
    )

    in_range = ["_range", *groups]
    running = Window.partitionBy(*in_range).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    detail = ranged.withColumn("_local", F.coalesce(F.sum("weight").over(running), F.lit(0)))

    totals = ranged.groupBy(*in_range).agg(F.sum("weight").alias("_range_total"))
    earlier = Window.orderBy("_range") if not groups else Window.partitionBy(*groups).orderBy("_range")
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(F.sum("_range_total").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select(*in_range, "_offset")

    joined = _null_safe_join(detail, offsets, in_range)
    before = F.col("_offset") + F.col("_local")
    return joined.select(
        *groups,
        order_col,
        "weight",
        before.alias("before"),
        (before + F.col("weight")).alias("through"),
    )


def smaller_counts(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    out_col: str = "smaller",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: how many rows of the same group have a strictly smaller value.

    This is ``rank() - 1`` computed without a window that holds a whole group
    (or, without groups, the whole table) in one task.
    """
    groups = list(group_cols)
    counted = group_prefix_sums(
        df.select(*groups, value_col).withColumn("_one", F.lit(1)),
        groups, value_col, "_one", partitions,
    ).select(*groups, value_col, F.col("before").alias(out_col), every_part().alias("_part"))
    # many rows may share one value, so each value is joined in parts
    dealt = df.withColumn("_part", part_of(*df.columns))
    return _null_safe_join(dealt, counted, [*groups, value_col, "_part"], how="left").drop("_part")


def order_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    positions: Mapping[str, Callable[[Column], Column]],
    size_col: str = "n",
    partitions: int | None = None,
) -> DataFrame:
    """Exact order statistics per group.

    ``positions`` maps an output column name to a function of the group size
    ``n`` that gives the wanted 1-based position in ascending order, e.g.
    ``{"median": lambda n: F.ceil(n / 2)}``. Returns one row per group with
    ``size_col`` and one column per statistic holding the value at that
    position.
    """
    groups = list(group_cols)
    sums = group_prefix_sums(
        df.where(F.col(value_col).isNotNull()).select(*groups, value_col).withColumn("_one", F.lit(1)),
        groups, value_col, "_one", partitions,
    )
    if groups:
        sizes = sums.groupBy(*groups).agg(F.max("through").alias(size_col))
        targets = sizes.select(*groups, size_col, *[fn(F.col(size_col)).alias(f"_k_{name}") for name, fn in positions.items()])
        located = _null_safe_join(sums, targets, groups)
    else:
        size = sums.select(F.max("through")).scalar()
        located = sums.withColumn(size_col, size)
        for name, fn in positions.items():
            located = located.withColumn(f"_k_{name}", fn(F.col(size_col)))
    picks = [
        F.max(
            F.when((F.col("before") < F.col(f"_k_{name}")) & (F.col(f"_k_{name}") <= F.col("through")), F.col(value_col))
        ).alias(name)
        for name in positions
    ]
    return located.groupBy(*groups).agg(F.max(size_col).alias(size_col), *picks)
