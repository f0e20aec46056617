"""Cutting lineage in iterative jobs with reliable checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The folder must be on storage that every executor and the driver can
    reach; the session's setting is used as given. When the SparkContext has
    no checkpoint folder yet it is set from that setting.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative and streaming jobs need a "
            "shared folder for checkpoints"
        )
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared checkpoint folder and return it.

    A reliable checkpoint survives the loss of the executors that computed it,
    and the plan of later iterations starts from it instead of growing.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
