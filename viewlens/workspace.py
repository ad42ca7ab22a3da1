"""Where jobs keep what they write: run tables, models, quarantine and stream output.

Everything goes under one shared folder.  It is taken from the session setting
``spark.viewlens.workspace`` when present, else from the folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session with neither setting gets a
folder of its own, because on one machine a local folder is shared by all tasks.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.viewlens.workspace"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local one only in local mode when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="viewlens-checkpoints-"))
    return sc.getCheckpointDir()


def workspace(spark: SparkSession) -> str:
    """Root folder for tables and artefacts the jobs write."""
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/viewlens"


def workspace_path(spark: SparkSession, *parts: str) -> str:
    """A path under the workspace, e.g. ``workspace_path(spark, "runs")``."""
    return "/".join([workspace(spark), *[p.strip("/") for p in parts]])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder path under the workspace for one run of a job."""
    return workspace_path(spark, *parts, uuid.uuid4().hex)


def write_fresh(spark: SparkSession, rows: DataFrame, *parts: str) -> DataFrame:
    """The rows, written to a new folder and read from there."""
    path = fresh_path(spark, *parts)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to this folder and the writing came to its end."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def remove_path(spark: SparkSession, path: str) -> None:
    """Removes a folder that the calling job wrote itself, in whatever file system it is."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def source_name(tables_dir: str) -> str:
    """A folder name for what is kept about one source, so that sources do not mix."""
    return hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]


@dataclass
class StandingTable:
    """A table that is replaced as a whole, one version after another.

    A version counts once all of it is written, so readers never see half of one.  A
    version that this object wrote is removed once two newer ones exist; versions
    of earlier runs are left to the owner of the folder.
    """

    spark: SparkSession
    path: str
    _written: list[int] = field(default_factory=list)

    def versions(self) -> list[int]:
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/version=*/_SUCCESS")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        return sorted(int(f.getPath().getParent().getName().partition("=")[2]) for f in found or [])

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest version, on request only below ``before``; None when there is none."""
        known = [v for v in self.versions() if before is None or v < before]
        return self.spark.read.parquet(f"{self.path}/version={known[-1]}") if known else None

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Writes the next version, or a given one again."""
        version = max([-1, *self.versions()]) + 1 if version is None else version
        rows.write.mode("overwrite").parquet(f"{self.path}/version={version}")
        self._written.append(version)
        if len(self._written) > 2:
            remove_path(self.spark, f"{self.path}/version={self._written.pop(0)}")
