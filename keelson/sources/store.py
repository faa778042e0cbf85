"""Where jobs keep their tables, and a small versioned Parquet table.

Output tables go under ``<spark.sql.warehouse.dir>/keelson`` unless the
session sets ``spark.keelson.output.dir``. Lineage cuts go under the
application's folder inside the cluster's ``spark.checkpoint.dir``, and
streaming checkpoints directly under that setting, so that a new application
resumes them; only when the session has none is one set, next to the output
tables.

A table fed by upserts is a folder of numbered versions. A merge reads the
newest complete version, writes the merged rows as the next version and
reads that back, which also cuts the lineage. Versions are never rewritten in
place, so a reader always sees a complete table and a failed write leaves the
previous version intact.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{8})$")
# Layout version of streaming state; a change to what the streams keep in
# their checkpoints gets a new number and so a fresh folder.
STREAM_STATE_VERSION = 3


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.keelson.output.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/keelson"
    return root.rstrip("/")


def default_checkpoints(spark: SparkSession) -> str:
    """The checkpoint folder of a session that configures none, next to the output tables.

    On a cluster a folder of one machine would lose data, so there the setting is required.
    """
    path = output_root(spark) + "/_checkpoints"
    if not spark.sparkContext.master.startswith("local") and path.startswith(("/", "file:")):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    return path


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder for lineage cuts; set one only when none is configured.

    Spark gives every application its own subfolder of the configured
    ``spark.checkpoint.dir``; that is where ``DataFrame.checkpoint`` writes.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or default_checkpoints(spark))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def shared_checkpoint_root(spark: SparkSession) -> str:
    """The configured checkpoint folder itself, the same for every application.

    Streams keep their checkpoints here so that a new application resumes
    them; without a configured folder the output root is used.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return (configured or default_checkpoints(spark)).rstrip("/")


def source_slug(source: str) -> str:
    """A folder name that identifies an input location."""
    tail = re.sub(r"[^A-Za-z0-9]+", "_", source.rstrip("/").split("/")[-1]).strip("_")
    digest = hashlib.md5(source.encode("utf-8")).hexdigest()[:10]
    return f"{tail or 'root'}-{digest}"


def job_table_path(spark: SparkSession, job: str, source: str, table: str | None = None) -> str:
    """Folder of a job's output table for one input location."""
    path = f"{output_root(spark)}/{job}/{source_slug(source)}"
    return f"{path}/{table}" if table else path


def stream_path(spark: SparkSession, job: str, source: str) -> str:
    """Folder holding a streaming job's checkpoint and its sink tables."""
    root = shared_checkpoint_root(spark)
    return f"{root}/keelson-streams/v{STREAM_STATE_VERSION}/{job}/{source_slug(source)}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


class VersionedTable:
    """A Parquet table stored as numbered, immutable versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _listed(self) -> list[tuple[int, bool]]:
        fs, jpath = _fs(self.spark, self.path)
        if not fs.exists(jpath):
            return []
        found = []
        for status in fs.listStatus(jpath):
            m = _VERSION.match(status.getPath().getName())
            if m:
                done = _exists(self.spark, f"{status.getPath().toString()}/_SUCCESS")
                found.append((int(m.group(1)), done))
        return sorted(found)

    def versions(self) -> list[int]:
        """Complete versions, oldest first."""
        return [v for v, done in self._listed() if done]

    def next_path(self) -> str:
        """Folder for a new version, numbered above every existing folder.

        A folder left by an interrupted write is skipped, never reused, so a
        write never replaces data it did not create.
        """
        listed = self._listed()
        return self._version_path((listed[-1][0] + 1) if listed else 1)

    def _version_path(self, v: int) -> str:
        return f"{self.path}/v{v:08d}"

    def read(self) -> DataFrame | None:
        vs = self.versions()
        return self.spark.read.parquet(self._version_path(vs[-1])) if vs else None

    def write(self, df: DataFrame) -> DataFrame:
        target = self.next_path()
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage by checkpointing into the cluster's checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a job's result as the next version of its table and read it back."""
    return VersionedTable(spark, path).write(df)
