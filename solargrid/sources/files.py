"""Small file-system queries through the session's Hadoop configuration."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Files that one batch of a stream takes together. An upsert has a fixed cost and rewrites every partition that its
# batch touches, so a batch for each file would make the work grow with the number of files.
BATCH_BYTES = 1_000_000_000


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (metadata only)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly below ``path``; none if there is no such folder."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def create_marker(spark: SparkSession, path: str) -> None:
    """An empty file whose presence says that a step is over."""
    fs, p = _fs_and_path(spark, path)
    fs.create(p, True).close()


def stream_source(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a glob.

    File streams list a folder; a table stored as one file is addressed by a
    glob of exactly its own name in its parent folder.
    """
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def remove_tree(spark: SparkSession, path: str) -> None:
    """Deletes a folder this process created (callers pass only their own)."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)
