"""File-system helpers that work on any Hadoop-compatible store.

Spark's own Hadoop client is used, so the same code lists and renames files
on a local disk, HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str, dirs_only: bool = False) -> list[str]:
    """Names of the entries directly below ``path``; empty when it is missing."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(jpath)
        if not dirs_only or status.isDirectory()
    )


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or overwrite) a small marker file holding ``text``."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, jsrc = _fs(spark, src)
    _, jdst = _fs(spark, dst)
    return bool(fs.rename(jsrc, jdst))


def files_matching(spark: SparkSession, path: str, suffix: str) -> list[str]:
    """Full paths of the files directly below ``path`` ending in ``suffix``."""
    fs, jpath = _fs(spark, path)
    return sorted(
        status.getPath().toString()
        for status in fs.listStatus(jpath)
        if status.isFile() and status.getPath().getName().endswith(suffix)
    )
