"""File-system questions asked from the driver (metadata only, no data)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file."""
    fs, hpath = _fs_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that does not exist yet."""
    fs, hpath = _fs_path(spark, path)
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def move_new(spark: SparkSession, source: str, target: str) -> bool:
    """Move a file to a name that nothing has yet; False if something has it.

    The move is one step on file systems with atomic renames, such as HDFS.
    """
    fs, hsource = _fs_path(spark, source)
    htarget = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(htarget.getParent())
    return not fs.exists(htarget) and bool(fs.rename(hsource, htarget))
