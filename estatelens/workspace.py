"""Where jobs write their tables, models and stream state.

Outputs go under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), read from the session, so every executor and a
restarted driver see the same files. A folder of our own is created only
for a local session that has none, as in tests.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
        root = tempfile.mkdtemp(prefix="estatelens-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def job_dir(spark: SparkSession, source: str, *parts: str) -> str:
    """A folder for one job's outputs over one source folder.

    It sits in a folder of this application run, so jobs only ever replace
    files that the same run wrote.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    run = spark.sparkContext.applicationId
    return "/".join([shared_root(spark), "estatelens", run, tag, *parts])


def published_dir(spark: SparkSession, source: str, *parts: str) -> str:
    """A folder for outputs over one source folder that later sessions find too.

    What lies there is built once and never replaced, so ``parts`` must name the
    state of the data it comes from.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_root(spark)
    return "/".join([root.rstrip("/"), "estatelens", "published", tag, *parts])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder.

    Reliable checkpoints survive the loss of executors, unlike cached or
    locally checkpointed data.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write a table to the shared folder and read it back, so that it is computed once and outlives any executor."""
    path = f"{shared_root(df.sparkSession)}/estatelens/{df.sparkSession.sparkContext.applicationId}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def folder_state(spark: SparkSession, path: str) -> str:
    """A short hash of the names, sizes and times of the files at a path; it changes when they do."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        raise FileNotFoundError(f"nothing found at {path}")
    files = [hpath] if fs.getFileStatus(hpath).isFile() else [s.getPath() for s in fs.listStatus(hpath)]
    state = sorted((f.getName(), s.getLen(), s.getModificationTime()) for f in files for s in [fs.getFileStatus(f)])
    return hashlib.sha1(repr(state).encode()).hexdigest()[:12]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def build_once(spark: SparkSession, path: str, build: Callable[[str], None], marker: str = "_SUCCESS") -> str:
    """Build an output folder once, safely when several jobs ask for it at the same time.

    ``build`` writes into a fresh temporary folder next to ``path``, which is
    then renamed into place. If another job finished first, the temporary
    folder (made by this call) is removed and the existing output is kept.
    A half-written output never appears at ``path``.
    """
    if path_exists(spark, f"{path}/{marker}"):
        return path
    tmp = f"{path}.building-{uuid.uuid4().hex[:12]}"
    build(tmp)
    fs, src = _fs(spark, tmp)
    _, dst = _fs(spark, path)
    if path_exists(spark, path) or not fs.rename(src, dst):
        fs.delete(src, True)
    return path
