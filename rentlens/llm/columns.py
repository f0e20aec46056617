"""Column helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from rentlens.operators.lineage import checkpoint_dir


def spare_names(df: DataFrame, *wanted: str) -> list[str]:
    """Names for working columns that no column of ``df`` has, in any letter case."""
    taken = {c.lower() for c in df.columns}
    names = []
    for name in wanted:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        names.append(name)
    return names


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Like a checkpoint it survives lost executors, but the files are compressed
    and later steps read only the columns they need.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
