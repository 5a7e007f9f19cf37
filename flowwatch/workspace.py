"""Where jobs keep what they write: prepared tables, models, sinks and stream state.

Everything lives under the shared folder that the cluster names in
``spark.checkpoint.dir``, so that executors on any machine can read it and a
lost executor never takes written work with it. What follows from input tables
gets a subfolder for each state of these tables, so jobs over different data never
mix their outputs, and tables and models are built anew once a table they depend
on has changed, but not when others do. Archives and stores, which each run adds
to, stay in one place.
"""

from __future__ import annotations

import functools
import hashlib
import pathlib

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, the jobs set their own beside the SQL
    warehouse, which a cluster keeps on shared storage, as the context's
    checkpoint folder, so that ``DataFrame.checkpoint`` uses it too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/flowwatch-checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


@functools.lru_cache(maxsize=1)
def code_version() -> str:
    """A digest of this library's source, so that saved models and tables
    written by other code are never mistaken for current ones. The operators on
    text keep nothing here."""
    digest = hashlib.sha1()
    package = pathlib.Path(__file__).resolve().parent
    for path in sorted(p for p in package.rglob("*.py") if p.parent.name != "llm"):
        digest.update(path.relative_to(package).as_posix().encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()[:10]


def input_version(spark: SparkSession, *paths: str) -> str:
    """A digest of the names, sizes and modification times of all files at or
    below some paths, read through Spark's file systems. It changes as soon as a
    table there grows or is replaced."""
    starts = [spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in paths]
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    digest, folders = hashlib.sha1(repr(paths).encode()), [p for p in starts if p.getFileSystem(conf).exists(p)]
    while folders:
        folder = folders.pop()
        for status in sorted(folder.getFileSystem(conf).listStatus(folder), key=lambda s: s.getPath().toString()):
            if status.isDirectory():
                folders.append(status.getPath())
            else:
                seen = (status.getPath().toString(), status.getLen(), status.getModificationTime())
                digest.update(repr(seen).encode())
    return digest.hexdigest()[:12]


class Workspace:
    """Paths for what follows from some ``tables`` of an input folder as they are
    now; from the labelled connections, if none are named."""

    def __init__(self, spark: SparkSession, data_dir: str, *tables: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        inputs = [f"{self.data_dir}/{t}.parquet" for t in tables or ("connections",)]
        self.root = f"{checkpoint_root(spark)}/flowwatch/{input_version(spark, *inputs)}-{code_version()}"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, name: str) -> str:
        return self.path("tables", name)

    def model(self, name: str) -> str:
        return self.path("models", name)

    def store(self, name: str) -> str:
        """Where an archive is that grows with each run over the input folder."""
        folder = hashlib.sha1(self.data_dir.encode()).hexdigest()[:12]
        return f"{checkpoint_root(self.spark)}/flowwatch/stores/{folder}/{name}"

    def exists(self, path: str) -> bool:
        return path_exists(self.spark, path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
