"""Stored tables with atomic replacement, and a log of finished stages.

A table lives in a folder with two data slots, ``slot-a`` and ``slot-b``, and a
``_commits`` folder of empty marker files named ``<version>-<slot>``.
Writing goes to the slot that is not live (Spark replaces that slot's
old files), and only then creates the next marker, so a reader always
resolves the newest marker to a complete slot: a write that dies half
way leaves the previous version readable. Markers are created, never
rewritten, which is atomic on HDFS, object stores and local disks alike.

A table that ``upsert`` keeps is cut into parts, by a hash of its first key or
as its caller says (by month, say). Each part has two slots and markers of its own (``_parts``), so an update rewrites only
the parts it touches.

File-system calls go through Hadoop's ``FileSystem`` so the same code
works on any path Spark can write.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SLOTS = ("slot-a", "slot-b")
PARTS = 16


class _FS:
    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_cls(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, p: str):
        return self._path_cls(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self.path(p)))

    def names(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self.path(folder))]

    def touch(self, p: str) -> bool:
        """Create an empty file; False if it already exists."""
        try:
            self._fs.create(self.path(p), False).close()
            return True
        except Exception:
            if self.exists(p):
                return False
            raise

    def mkdirs(self, p: str) -> None:
        self._fs.mkdirs(self.path(p))


class TableStore:
    """Named tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FS(spark, self.root)

    def beside(self, df: DataFrame) -> "TableStore":
        """The same store for queries that also read ``df``. A micro-batch has a session
        of its own, and only queries of that session find it in its cache."""
        return TableStore(df.sparkSession, self.root)

    # Tables

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _live(self, name: str) -> tuple[int, str] | None:
        markers = []
        for marker in self._fs.names(f"{self._table_dir(name)}/_commits"):
            version, _, slot = marker.partition("-")
            if version.isdigit() and slot in _SLOTS:
                markers.append((int(version), slot))
        return max(markers) if markers else None

    def exists(self, name: str) -> bool:
        return self._live(name) is not None or bool(self._live_parts(name))

    def tables(self) -> list[str]:
        """The tables that ``write`` stored."""
        return sorted(name for name in self._fs.names(self.root) if self._live(name))

    def partition_columns(self, name: str) -> list[str]:
        """The column that a table's folders are named for, if it has such folders."""
        return sorted({f.partition("=")[0] for f in self._fs.names(self.location(name)) if "=" in f})

    def location(self, name: str) -> str:
        live = self._live(name)
        if live is None:
            raise FileNotFoundError(f"table {name!r} has not been stored under {self.root}")
        return f"{self._table_dir(name)}/{live[1]}"

    def read(self, name: str, schema: T.StructType | str | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        parts = self._live_parts(name)
        if parts:
            return reader.parquet(*self._part_paths(name, parts))
        return reader.parquet(self.location(name))

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
              sort_within: list[str] | None = None) -> DataFrame:
        """Replace table ``name`` with ``df`` atomically; return the stored rows."""
        live = self._live(name)
        version = live[0] + 1 if live else 1
        slot = _SLOTS[version % 2]
        target = f"{self._table_dir(name)}/{slot}"
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        self._fs.mkdirs(f"{self._table_dir(name)}/_commits")
        if not self._fs.touch(f"{self._table_dir(name)}/_commits/{version:012d}-{slot}"):
            raise RuntimeError(f"table {name!r} was replaced concurrently")
        return self.read(name, df.schema)

    def _live_parts(self, name: str) -> dict[int, int]:
        """The newest version of each part of a table that ``upsert`` keeps."""
        found: dict[int, int] = {}
        for marker in self._fs.names(f"{self._table_dir(name)}/_parts"):
            part, version = map(int, marker.split("-"))
            found[part] = max(version, found.get(part, 0))
        return found

    def _part_paths(self, name: str, parts: dict[int, int]) -> list[str]:
        return [f"{self._table_dir(name)}/{_SLOTS[version % 2]}/_part={part}" for part, version in sorted(parts.items())]

    def upsert(self, name: str, updates: DataFrame, keys: list[str], part: Column | None = None) -> None:
        """Replace the stored rows of ``updates``' keys with ``updates``, rewriting only
        the parts that hold them. NULL keys equal each other. ``part`` is a whole
        number that follows from the keys. ``updates`` is read several times: persist it.

        Every part is replaced atomically. An upsert that stopped between parts may
        simply be called again.
        """
        part = (F.pmod(F.xxhash64(keys[0]), F.lit(PARTS)) if part is None else part).cast("int")
        new, live = updates.withColumn("_part", part), self._live_parts(name)
        touched = [r._part for r in new.select("_part").distinct().collect()]
        for slot in (0, 1):
            into = {p: live.get(p, 0) + 1 for p in touched if (live.get(p, 0) + 1) % 2 == slot}
            if not into:
                continue
            rows = new.where(F.col("_part").isin(list(into)))
            known = {p: live[p] for p in into if p in live}
            if known:
                current = self.spark.read.schema(updates.schema).parquet(*self._part_paths(name, known))
                replaced = updates.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
                same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys])
                rows = current.join(replaced, same, "left_anti").withColumn("_part", part).unionByName(rows)
            (rows.repartition("_part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("_part").parquet(f"{self._table_dir(name)}/{_SLOTS[slot]}"))
            self._fs.mkdirs(f"{self._table_dir(name)}/_parts")
            for p, version in into.items():
                self._fs.touch(f"{self._table_dir(name)}/_parts/{p}-{version}")

    def write_batch(self, name: str, batch: int, df: DataFrame) -> DataFrame:
        """Store ``df`` as what micro-batch ``batch`` adds to ``name``, in place of what an
        earlier try of it left; return the stored rows."""
        path = f"{self._table_dir(name)}/batch={batch}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read_batches(self, name: str, last: int, schema: T.StructType) -> DataFrame:
        """What micro-batches up to ``last`` added to ``name``."""
        found = [f for f in self._fs.names(self._table_dir(name)) if int(f.partition("=")[2]) <= last]
        return self.spark.read.schema(schema).parquet(*[f"{self._table_dir(name)}/{f}" for f in sorted(found)])

    # Stage log

    def new_run(self, job: str) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        run_id = f"{stamp}-{uuid.uuid4().hex[:8]}"
        self._fs.mkdirs(f"{self.root}/_runs/{job}/{run_id}")
        return run_id

    def latest_run(self, job: str) -> str | None:
        runs = sorted(self._fs.names(f"{self.root}/_runs/{job}"))
        return runs[-1] if runs else None

    def mark_done(self, job: str, run_id: str, stage: str) -> None:
        self._fs.touch(f"{self.root}/_runs/{job}/{run_id}/{stage}")

    def done_stages(self, job: str, run_id: str) -> set[str]:
        return set(self._fs.names(f"{self.root}/_runs/{job}/{run_id}"))

    # Plain markers

    def touch(self, relative: str) -> bool:
        return self._fs.touch(f"{self.root}/{relative}")

    def names(self, relative: str) -> list[str]:
        return self._fs.names(f"{self.root}/{relative}")

    def mkdirs(self, relative: str) -> None:
        self._fs.mkdirs(f"{self.root}/{relative}")
