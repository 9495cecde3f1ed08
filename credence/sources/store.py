"""Snapshot-per-write table folders.

Each table of a store lives under ``<root>/<table>/``.  Every write goes to
a new ``snapshot-<n>`` folder; only after Spark committed it does a new small
``_CURRENT-<n>`` file name it, or several folders of which the table consists.  Readers follow the highest of these files and
none is ever deleted, so a write or a switch that stops at any point leaves the
table as it was, and the previous snapshot stays available for restore.  Tables that must
change together are named by one ``_TABLES-<n>`` file of the store instead.  File operations go through Hadoop's FileSystem API
and work on any storage Spark can write to.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

POINTER = "_CURRENT-"
TOGETHER = "_TABLES-"
SCHEMA = "_SCHEMA"
# Folders that one table may consist of before they are merged.
MAX_FOLDERS = 50


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(self._conf)

    # -- pointer files -------------------------------------------------------
    def _last(self, folder: str, prefix: str) -> int:
        """The highest number of the files in ``folder`` that are named by ``prefix`` and a number; -1 without any."""
        base = self._Path(folder)
        if not self._fs.exists(base):
            return -1
        names = [status.getPath().getName() for status in self._fs.listStatus(base)]
        return max((int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit()), default=-1)

    def _together(self) -> dict[str, list]:
        """Number and folders of each table as of the last switch of several tables."""
        last = self._last(self.root, TOGETHER)
        return json.loads(self._read_text(self._Path(f"{self.root}/{TOGETHER}{last:06d}"))) if last >= 0 else {}

    def _newest(self, table: str) -> tuple[int, str | None]:
        """Number and folders of what was published last, by the table's own files or with other tables."""
        own = self._last(f"{self.root}/{table}", POINTER)
        number, path = self._together().get(table, (-1, None))
        return (own, self._read_text(self._Path(f"{self.root}/{table}/{POINTER}{own:06d}"))) if own > number else (number, path)

    def current(self, table: str) -> str | None:
        """Folder of the published snapshot of ``table``, or None; a table of several folders has a line for each."""
        return self._newest(table)[1]

    def publish(self, table: str, path: str) -> None:
        """Point ``table`` at ``path``: a complete pointer file gets the next number by a rename."""
        self._put(f"{self.root}/{table}", f"{POINTER}{self._newest(table)[0] + 1:06d}", path)

    def publish_together(self, paths: Mapping[str, str]) -> None:
        """Point every table of ``paths`` at its folder in one step: readers find all of them switched or none."""
        switched = {table: [self._newest(table)[0] + 1, path] for table, path in paths.items()}
        self._put(self.root, f"{TOGETHER}{self._last(self.root, TOGETHER) + 1:06d}", json.dumps(self._together() | switched))

    def _put(self, folder: str, name: str, text: str) -> None:
        """A new file that is complete as soon as it has its name."""
        written = self._Path(f"{folder}/_{uuid.uuid4().hex}.tmp")
        self._write_text(written, text)
        if not self._fs.rename(written, self._Path(f"{folder}/{name}")):
            raise RuntimeError(f"another writer published {folder}/{name} at the same time")

    # -- snapshots -----------------------------------------------------------
    def _next_snapshot(self, table: str) -> str:
        base = self._Path(f"{self.root}/{table}")
        n = 0
        if self._fs.exists(base):
            for status in self._fs.listStatus(base):
                name = status.getPath().getName()
                if name.startswith("snapshot-"):
                    try:
                        n = max(n, int(name.split("-", 1)[1]) + 1)
                    except ValueError:
                        pass
        return f"{self.root}/{table}/snapshot-{n:06d}"

    def write(self, table: str, df: DataFrame, publish: bool = True, sort_within=None, cluster_by=None) -> str:
        """Write ``df`` as a new snapshot of ``table``; publish it unless told not to.

        ``cluster_by`` range-partitions the rows on those columns first (files
        then hold narrow key ranges); ``sort_within`` orders rows inside files.
        """
        path = self._next_snapshot(table)
        writer_df = df
        if cluster_by:
            n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            writer_df = writer_df.repartitionByRange(n, *cluster_by)
        if sort_within:
            writer_df = writer_df.sortWithinPartitions(*sort_within)
        writer_df.write.mode("errorifexists").parquet(path)
        if publish:
            self.publish(table, path)
        return path

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows to ``table`` by a new folder beside those it has; once there are ``MAX_FOLDERS``, they become one."""
        folders = (self.current(table) or "").splitlines()
        if len(folders) >= MAX_FOLDERS:
            stored = self.read(table)
            self.write(table, stored.unionByName(df.select(stored.columns)))
        else:
            self.publish(table, "\n".join([*folders, self.write(table, df, publish=False)]))

    def _write_text(self, path, text: str) -> None:
        out = self._fs.create(path, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _read_text(self, path) -> str | None:
        if not self._fs.exists(path):
            return None
        jvm = self.spark.sparkContext._jvm
        stream = self._fs.open(path)
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return "\n".join(lines)

    def create_if_absent(self, table: str, schema: StructType) -> bool:
        """Create an empty typed table when the store has none yet; True when it was created.

        The table is its declared schema (``_SCHEMA``) until the first
        snapshot is published, so creating it runs no Spark job.
        """
        if self.current(table) is not None or self._fs.exists(self._Path(f"{self.root}/{table}/{SCHEMA}")):
            return False
        self._write_text(self._Path(f"{self.root}/{table}/{SCHEMA}"), schema.json())
        return True

    def read(self, table: str) -> DataFrame | None:
        """The published snapshot; an empty typed frame for a created table without one; else None."""
        folders = self.current(table)
        if folders:
            return self.spark.read.parquet(*folders.splitlines())
        declared = self._read_text(self._Path(f"{self.root}/{table}/{SCHEMA}"))
        if declared:
            return self.spark.createDataFrame([], StructType.fromJson(json.loads(declared)))
        return None

    def read_path(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)
