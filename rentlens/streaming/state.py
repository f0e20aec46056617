"""Replay-safe table maintenance for micro-batches: versioned state and per-batch deltas."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import cut_lineage, newest_versions
from rentlens.plans.quality import in_blocks, touched_blocks, upsert_current_state
from rentlens.sources.tablestore import TableStore


def write_batch_partition(df: DataFrame, table: str, batch_id: int, store: TableStore | None = None) -> None:
    """Store ``df`` as partition ``batch_id`` of ``table``, replacing that partition only.

    Writing the same batch again replaces its rows instead of adding to them.
    """
    tables = store or TableStore(df.sparkSession)
    tagged = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    tables.overwrite_partitions(table, tagged, ["batch_id"])


def _has_batch(tables: TableStore, table: str, batch_id: int) -> bool:
    if not tables.exists(table):
        return False
    return tables.read(table).where(F.col("batch_id") == batch_id).limit(1).count() > 0


def merge_with_deltas(
    batch: DataFrame,
    batch_id: int,
    state_table: str,
    delta_table: str,
    contribution: Callable[[DataFrame], DataFrame],
    group_cols: Sequence[str],
    key: str = "rental_id",
    version: str = "last_update",
) -> None:
    """Fold a batch of row versions into ``state_table`` and log what it changed per group.

    ``contribution`` maps current-state rows to ``group_cols`` plus a
    ``weight`` column (for example one per rental under its store and day).
    For every key the batch touches, the contribution of its old newest
    version is subtracted and that of its new newest version added; the
    non-zero sums per group go to partition ``batch_id`` of ``delta_table``.
    Deltas are computed and stored before the state changes, and a batch
    whose deltas are already stored is not recomputed, so replaying a batch
    neither loses nor double counts. Any aggregate of the results is then the
    sum of ``weight`` per group over the delta log.
    """
    tables = TableStore(batch.sparkSession)
    tables.finish_write(state_table, ["id_block"])
    incoming = cut_lineage(in_blocks(newest_versions(batch, key, version), key))
    if not _has_batch(tables, delta_table, batch_id):
        if tables.exists(state_table):
            state = touched_blocks(tables.read(state_table), incoming)
            old = state.join(incoming.select("id_block", key), ["id_block", key], "left_semi")
        else:
            old = incoming.limit(0)
        new = newest_versions(old.unionByName(incoming.select(*old.columns)), key, version)
        plus = contribution(new)
        minus = contribution(old).withColumn("weight", -F.col("weight"))
        deltas = (
            plus.unionByName(minus)
            .groupBy(*group_cols)
            .agg(F.sum("weight").alias("weight"))
            .where(F.col("weight") != 0)
        )
        write_batch_partition(cut_lineage(deltas), delta_table, batch_id, tables)
    upsert_current_state(incoming.drop("id_block"), state_table, key, version, store=tables)


def totals_from_deltas(
    spark: SparkSession,
    delta_table: str,
    group_cols: Sequence[str],
    value_name: str,
    empty: DataFrame,
    batch_id: int | None = None,
    rollup_every: int = 20,
) -> DataFrame:
    """Sum of logged deltas per group, keeping groups whose total is positive.

    ``empty`` has the shape of a contribution (``group_cols`` and ``weight``)
    and stands in for the log while no batch has logged a change yet.

    So that the work per batch does not grow with the age of the stream,
    every ``rollup_every`` batches the totals so far are stored as partition
    ``batch_id`` of ``<delta_table>_rollup``; totals are then the newest
    rollup plus the deltas logged after it. A rollup is derived from stored
    deltas only, so writing it again on a replayed batch gives the same rows.
    """
    tables = TableStore(spark)
    rollups = f"{delta_table}_rollup"
    log = tables.read(delta_table) if tables.exists(delta_table) else empty.withColumn("batch_id", F.lit(-1).cast("bigint"))
    base = None
    if tables.exists(rollups):
        newest = tables.read(rollups).agg(F.max("batch_id")).first()[0]
        if newest is not None:
            base = tables.read(rollups).where(F.col("batch_id") == newest).select(*group_cols, "weight")
            log = log.where(F.col("batch_id") > newest)
    recent = log.select(*group_cols, "weight")
    combined = recent if base is None else base.unionByName(recent)
    totals = combined.groupBy(*group_cols).agg(F.sum("weight").alias("weight"))
    if batch_id is not None and rollup_every > 0 and batch_id % rollup_every == rollup_every - 1:
        write_batch_partition(cut_lineage(totals), rollups, batch_id, tables)
        totals = tables.read(rollups).where(F.col("batch_id") == batch_id).select(*group_cols, "weight")
    return totals.select(*group_cols, F.col("weight").cast("bigint").alias(value_name)).where(F.col(value_name) > 0)
