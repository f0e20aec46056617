"""Named Parquet tables under one root folder, registered in the session catalog.

Tables live at ``<root>/<name>``; the root defaults to the session's
``spark.sql.warehouse.dir``, which a cluster points at shared storage. Data
is always read back from the folder, so a job that starts in a new session
finds the tables an earlier session wrote, and each written table is also
registered as ``name`` in the catalog for SQL users.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class TableStore:
    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        base = root or spark.conf.get("spark.sql.warehouse.dir")
        self.root = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
        except AnalysisException:
            return False
        return True

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """Read the table, or an empty frame of ``schema`` when nothing was ever stored.

        A partitioned write of no rows leaves no files to read a schema from.
        """
        if self.exists(name):
            return self.read(name)
        return self.spark.createDataFrame([], schema)

    def overwrite(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Replace the whole table with ``df``."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        self._register(name, partition_by)

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Replace only the partitions that ``df`` has rows for; create the table if needed.

        The rows are first written whole to ``<name>_pending``, then put in
        place. A stop in between loses nothing: :meth:`finish_write` puts the
        pending rows in place again. ``df`` may read the table itself.
        """
        df.write.mode("overwrite").parquet(self.path(f"{name}_pending"))
        self.finish_write(name, partition_by)

    def finish_write(self, name: str, partition_by: Sequence[str]) -> None:
        """Put completely written pending rows of ``name`` in place, if a stop left any."""
        pending = self.path(f"{name}_pending")
        if not self._complete(pending):
            return
        rows = self.spark.read.parquet(pending)
        if not rows.isEmpty():
            writer = rows.hint("rebalance", *partition_by).write.mode("overwrite")
            writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(self.path(name))
            self._register(name, partition_by)
            self.spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(pending)

    def _complete(self, path: str) -> bool:
        """Whether a write to ``path`` has ended, as the marker file written last says."""
        marker = self.spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
        return marker.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(marker)

    def _register(self, name: str, partition_by: Sequence[str] = ()) -> None:
        """Make ``name`` and its partitions visible in the session catalog once the folder holds data."""
        if not self.exists(name):
            return
        location = self.path(name).replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` USING parquet LOCATION '{location}'")
        if partition_by:
            self.spark.catalog.recoverPartitions(name)
        self.spark.catalog.refreshTable(name)
