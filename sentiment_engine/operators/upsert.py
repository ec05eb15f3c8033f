"""A curated table holding only the latest version of each key.

Each merge writes a complete new snapshot next to the old ones and records it
by a ``_COMMITTED`` marker; readers take the newest committed snapshot. A
failed merge leaves no marker and is ignored, and a merge never overwrites
the snapshot it reads, so the table survives lost executors and restarts.
The merge is ``latest(current snapshot ∪ batch)``: idempotent and independent
of batch order, because the newest version of a key wins however often or in
whatever order its rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .reviews import latest_versions

MARKER = "_COMMITTED"


class LatestTable:
    def __init__(self, spark: SparkSession, root: str, key: str, version: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.version = version

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(conf), jvm

    def snapshots(self) -> list[int]:
        """Committed snapshot numbers, oldest first."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("snapshot="):
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)
                if fs.exists(marker):
                    found.append(int(name.split("=", 1)[1]))
        return sorted(found)

    def _path(self, n: int) -> str:
        return f"{self.root}/snapshot={n:08d}"

    def read(self) -> DataFrame:
        snaps = self.snapshots()
        if not snaps:
            raise FileNotFoundError(f"no committed snapshot under {self.root}")
        return self.spark.read.parquet(self._path(snaps[-1]))

    def merge(self, batch: DataFrame) -> int:
        """Merge a batch of rows; returns the new snapshot number."""
        snaps = self.snapshots()
        combined = batch
        if snaps:
            combined = self.read().select(*batch.columns).unionByName(batch)
        merged = latest_versions(combined, self.key, self.version)
        n = (snaps[-1] + 1) if snaps else 1
        path = self._path(n)
        merged.write.mode("overwrite").parquet(path)
        fs, jvm = self._fs()
        fs.create(jvm.org.apache.hadoop.fs.Path(path, MARKER), True).close()
        return n
