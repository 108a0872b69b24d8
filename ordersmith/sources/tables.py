"""Parquet tables in a folder, and the target tables that loads add to.

A target is a folder that loads append Parquet files to.  It may sit on top of read-only
snapshot folders (for example the rows an earlier system loaded); reading the target
reads the snapshots and the appended files together, so a load never copies what is
already stored.

All that loads have added can also be restated: the rows are written anew to a folder of
their own, which readers and later loads use from the moment it is complete.

Stored rows change without being rewritten: a change is a small row of its own, with the
key, a version and the new values, and reading the target takes the latest version of
each key.  Changes written together become visible together, because readers only look at
folders that Spark has marked as complete.
"""

from __future__ import annotations

import threading
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def few_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType | str) -> DataFrame:
    """A handful of values as a table of one partition, which Spark makes without starting Python workers."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields, strict=True)]) for row in rows]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def complete_writes(spark: SparkSession, folder: str) -> list[str]:
    """The folders directly below ``folder`` that Spark has finished writing, by name."""
    return [path.rpartition("/")[0] for path in _matching(spark, f"{folder}/*/_SUCCESS")]


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().toString() for status in fs.globStatus(hpath) or [])


@dataclass
class ReplacedTable:
    """A table that is only ever replaced whole.

    Each version has a folder of its own, and the last complete one is the table.  So
    readers switch over in one step, and a write that stops part way changes nothing.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(complete_writes(spark, self.path)[-1])

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows``, which may come from the present version, as the next one."""
        taken = _matching(rows.sparkSession, f"{self.path}/version=*")
        last = int(taken[-1].rpartition("=")[2]) if taken else 0
        rows.write.parquet(f"{self.path}/version={last + 1:08d}")


@dataclass
class Target:
    """An append folder over optional read-only snapshots, and the changes to its rows."""

    path: str
    schema: T.StructType
    snapshots: tuple[str, ...] = field(default_factory=tuple)
    key: tuple[str, ...] = ()

    def ensure(self, spark: SparkSession) -> "Target":
        """Create the append folder, empty, if it does not exist yet."""
        if not path_exists(spark, self.path):
            few_rows(spark, [], self.schema).write.mode("append").parquet(self.path)
        return self

    def append_folder(self, spark: SparkSession) -> str:
        """The folder that loads append to: ``path``, or the latest restatement."""
        return (complete_writes(spark, f"{self.path}_restated") or [self.path])[-1]

    def appended(self, spark: SparkSession) -> DataFrame:
        """The rows that loads have added, without the snapshots."""
        self.ensure(spark)
        return spark.read.schema(self.schema).parquet(self.append_folder(spark))

    def inserted(self, spark: SparkSession) -> DataFrame:
        """The rows as they were inserted: enough for keys, and for columns that never change."""
        self.ensure(spark)
        return spark.read.schema(self.schema).parquet(*self.snapshots, self.append_folder(spark))

    def latest_changes(self, spark: SparkSession) -> DataFrame | None:
        """The latest change of each changed row: its key, ``version`` and ``changed`` values.

        None where no row has ever changed.
        """
        runs = complete_writes(spark, f"{self.path}_changes")
        if not runs:
            return None
        latest = spark.read.parquet(*runs).groupBy(*self.key).agg(F.max(F.struct("version", "changed")).alias("latest"))
        return latest.select(*self.key, "latest.version", "latest.changed")

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows as they are now, the latest changes included."""
        rows, changes = self.inserted(spark), self.latest_changes(spark)
        if changes is None:
            return rows
        changing = changes.schema["changed"].dataType.names
        now = {c: F.when(F.col("changed").isNull(), F.col(c)).otherwise(F.col(f"changed.{c}")) for c in changing}
        return rows.join(changes, list(self.key), "left").withColumns(now).select(*self.schema.names)

    def append(self, df: DataFrame) -> None:
        df.select(*self.schema.names).write.mode("append").parquet(self.append_folder(df.sparkSession))

    def restate(self, rows: DataFrame) -> None:
        """Let ``rows`` take the place of all that loads have added; snapshots stay."""
        ReplacedTable(f"{self.path}_restated").replace(rows.select(*self.schema.names))

    def change(self, changes: DataFrame) -> None:
        """Change stored rows: ``changes`` has their key, a comparable ``version`` and the struct ``changed``."""
        changes.select(*self.key, "version", "changed").write.parquet(f"{self.path}_changes/run={uuid.uuid4().hex}")


class LockLost(RuntimeError):
    """Another writer took the lock over, because it wasn't renewed in time."""


class TargetLock:
    """Mutual exclusion for writers of one target, through a lock file next to it.

    Only one writer can create the file.  It holds the writer's token and the end of its
    lease.  While the lock is held, a thread renews the lease, so a load may take any time;
    a writer that died blocks others only until its lease runs out.  A load holds the lock
    from reading the target's keys until its append is committed, and calls ``check`` right
    before the append, so two runs never both insert the same new key.
    """

    def __init__(self, spark: SparkSession, target_path: str, lease_seconds: float = 600, poll_seconds: float = 0.5):
        self.jvm = spark.sparkContext._jvm
        self.file = self.jvm.org.apache.hadoop.fs.Path(f"{target_path.rstrip('/')}.lock")
        self.fs = self.file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.lease, self.poll, self.token = lease_seconds, poll_seconds, uuid.uuid4().hex
        self.stopped = threading.Event()

    def acquire(self) -> None:
        self.fs.mkdirs(self.file.getParent())
        while not self._create():
            holder, ends = self._note()
            if ends < time.time():
                self._set_aside(holder)
            else:
                time.sleep(self.poll)
        self.stopped.clear()
        threading.Thread(target=self._renew, daemon=True).start()

    def check(self) -> None:
        """Raise LockLost unless this writer still holds the lock."""
        if self._note()[0] != self.token:
            raise LockLost(f"{self.file} belongs to another writer")

    def release(self) -> None:
        """Remove the lock file, if it is this writer's."""
        self.stopped.set()
        if self._note()[0] == self.token:
            self.fs.delete(self.file, False)

    def _renew(self) -> None:
        while not self.stopped.wait(self.lease / 3):
            if self._note()[0] != self.token:
                return
            self._write(self.fs.create(self.file, True))

    def _text(self) -> str:
        return f"{self.token} {time.time() + self.lease}"

    def _write(self, out) -> None:
        out.writeBytes(self._text())
        out.close()

    def _create(self) -> bool:
        """Create the lock file in one atomic step; False if there is one."""
        if self.fs.getScheme() == "file":
            # The local file system's create first checks and then creates.
            try:
                with open(self.file.toUri().getPath(), "x") as out:
                    out.write(self._text())
                return True
            except FileExistsError:
                return False
        try:
            self._write(self.fs.create(self.file, False))
            return True
        except Exception:
            if self.fs.exists(self.file):
                return False
            raise

    def _note(self, path=None) -> tuple[str, float]:
        """(token, end of the lease) in the lock file.

        A file that is being written counts from its time of change; none has no holder.
        """
        path = path or self.file
        try:
            changed = self.fs.getFileStatus(path).getModificationTime() / 1000
            stream = self.fs.open(path)
            text = bytes(stream.readAllBytes()).decode().split()
            stream.close()
        except Exception:
            return "", time.time() + self.poll
        return (text[0], float(text[1])) if len(text) == 2 else ("", changed + self.lease)

    def _set_aside(self, holder: str) -> None:
        """Move an expired lock away; a lock that another waiting writer has just taken goes back."""
        aside = self.jvm.org.apache.hadoop.fs.Path(f"{self.file}.{self.token}")
        if self.fs.rename(self.file, aside):
            if self._note(aside)[0] != holder:
                self.fs.rename(aside, self.file)
            else:
                self.fs.delete(aside, False)

    def __enter__(self) -> "TargetLock":
        self.acquire()
        return self

    def __exit__(self, *exc) -> None:
        self.release()
