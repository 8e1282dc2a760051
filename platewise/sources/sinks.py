"""Layer tables: bronze, silver and gold databases over Parquet folders.

Each layer is a catalog database whose tables are Parquet folders under one
root on shared storage.  Every written table carries the table property
``quality`` = its layer.  A table that is rewritten in full gets a new version
folder, and the catalog then points to it, so readers see the old rows or the new
ones and a write that fails halfway changes nothing.  Streams append with a
checkpoint so a restart neither loses nor repeats rows.

Older versions stay for readers that still use them; remove them by the storage's
own retention rules.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("bronze", "silver", "gold")


@contextmanager
def _partitions_from_folders(spark: SparkSession) -> Iterator[None]:
    """Tables created meanwhile find their partitions by listing their folder, so
    new ones need no registration."""
    name = "spark.sql.hive.manageFilesourcePartitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Lakehouse:
    """The three layer databases of one deployment.

    ``root`` is a folder on shared storage; ``prefix`` namespaces the
    databases (``{prefix}bronze`` and so on) so that several deployments can
    share one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._made: set[str] = set()
        for layer in LAYERS:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` "
                f"LOCATION '{self.root}/{layer}'"
            )

    def database(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.prefix}{layer}"

    def table(self, layer: str, name: str) -> str:
        return f"`{self.database(layer)}`.`{name}`"

    def _version(self, layer: str, name: str) -> str | None:
        """Folder name of the latest version that was written to the end."""
        done = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{layer}/{name}/version-*/_SUCCESS")
        found = done.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(done)
        return max((one.getPath().getParent().getName() for one in found), default=None)

    def path(self, layer: str, name: str) -> str:
        """Folder with the table's current rows."""
        version = self._version(layer, name)
        return f"{self.root}/{layer}/{name}" + (f"/{version}" if version else "")

    def mark(self, layer: str, name: str) -> str | None:
        """The ``mark`` with which the current version was written."""
        return (self._version(layer, name) or "--").split("-", 2)[2] or None

    def checkpoint(self, layer: str, name: str) -> str:
        return f"{self.root}/_checkpoints/{layer}/{name}"

    def register(
        self, layer: str, name: str, columns: Sequence[tuple[str, str]] = (), partition_by: Sequence[str] | None = None
    ) -> None:
        """Expose the folder as a catalog table tagged with its layer.  Without
        ``columns`` they are read from its files; a table whose columns have
        changed is declared anew."""
        table, path = self.table(layer, name), self.path(layer, name)
        exists = self.spark.catalog.tableExists(table)
        if exists and columns and sorted(self.spark.table(table).dtypes) != sorted(columns):
            self.spark.sql(f"DROP TABLE {table}")
            exists = False
        if exists:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        else:
            with _partitions_from_folders(self.spark):
                declared = ", ".join(f"`{column}` {kind}" for column, kind in columns)
                self.spark.sql(
                    f"CREATE TABLE {table} {f'({declared})' if declared else ''} USING parquet "
                    f"{f'PARTITIONED BY ({", ".join(partition_by)})' if declared and partition_by else ''} "
                    f"LOCATION '{path}' TBLPROPERTIES ('quality' = '{layer}')"
                )
        self.spark.sql(f"REFRESH TABLE {table}")

    def write(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: Sequence[str] | None = None,
        mode: str = "overwrite",
        only_new_partitions: bool = False,
        mark: str = "",
    ) -> str:
        """Write ``df`` as the table ``name`` of ``layer``.

        ``mode="overwrite"`` rewrites the table in full, as a new version that may
        carry a ``mark``; with ``only_new_partitions`` it replaces just the
        partitions present in ``df`` and keeps the others.
        """
        path = self.path(layer, name)
        if mode == "overwrite" and not only_new_partitions:
            number = int((self._version(layer, name) or "version-0").split("-")[1]) + 1
            path = f"{self.root}/{layer}/{name}/version-{number:08d}-{mark}"
        writer = df.write.mode(mode).format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if only_new_partitions:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        self._made.add(path)
        writer.save(path)
        self.register(layer, name, df.dtypes, partition_by)
        return self.table(layer, name)

    def has(self, layer: str, name: str) -> bool:
        """Whether the table was written, by this application or an earlier one."""
        return self.spark.catalog.tableExists(self.table(layer, name)) or self._version(layer, name) is not None

    def drop_old_versions(self, layer: str, name: str) -> list[str]:
        """Remove replaced versions that this object wrote itself, and return the
        folders of those left from earlier runs, for the storage's retention."""
        table = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{layer}/{name}/version-*")
        files = table.getFileSystem(self.spark._jsc.hadoopConfiguration())
        current, left = self.path(layer, name), []
        for found in files.globStatus(table):
            path = f"{self.root}/{layer}/{name}/{found.getPath().getName()}"
            if path in self._made and path != current:
                files.delete(found.getPath(), True)
            elif path != current:
                left.append(path)
        return left

    def read(self, layer: str, name: str) -> DataFrame:
        """Rows of a written table, by its name in the catalog.  A table that an
        earlier application wrote under the same root is found again."""
        if not self.spark.catalog.tableExists(self.table(layer, name)):
            self.register(layer, name)
        return self.spark.table(self.table(layer, name))

    def read_stream(self, layer: str, name: str, like: DataFrame) -> DataFrame:
        """Rows appended to a layer table since the stream's last checkpoint."""
        return self.spark.readStream.schema(like.schema).parquet(self.path(layer, name))

    def append_stream(self, stream: DataFrame, layer: str, name: str, checkpoint: str | None = None) -> dict:
        """Append a stream to the table and process everything available now.

        Progress is recorded in the checkpoint, so a later call appends only
        input that arrived since.  Returns the observed metrics of the run,
        summed over all of its micro-batches, as name -> metric -> value.
        """
        query = (
            stream.writeStream.format("parquet")
            .outputMode("append")
            .option("path", self.path(layer, name))
            .option("checkpointLocation", checkpoint or self.checkpoint(layer, name))
            .trigger(availableNow=True)
            .start()
        )
        # Spark remembers only the latest batches, so they are noted as they come.
        batches: dict[int, dict] = {}
        running = True
        while running:
            running = not query.awaitTermination(1)
            for progress in query.recentProgress:
                batches[progress.batchId] = progress.observedMetrics or {}
        if query.exception() is not None:
            raise query.exception()
        self.register(layer, name, stream.dtypes)
        totals: dict = {}
        for observed in batches.values():
            for metric_set, row in observed.items():
                bucket = totals.setdefault(metric_set, {})
                for key, value in row.asDict().items():
                    bucket[key] = bucket.get(key, 0) + (value or 0)
        return totals
