"""Small file-system helpers on the Hadoop FileSystem of the session.

They work for any Hadoop path (local, HDFS, object stores) and are used only
for markers and for removing staging folders a job created itself.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _resolve(spark, path)
    return bool(fs.exists(hpath))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when the folder exists and holds at least one visible entry."""
    fs, hpath = _resolve(spark, path)
    if not fs.exists(hpath):
        return False
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder (and its parents) if it does not exist yet."""
    fs, hpath = _resolve(spark, path)
    fs.mkdirs(hpath)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write (or overwrite) a small text file, such as a state marker."""
    fs, hpath = _resolve(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _resolve(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created in the same run (staging output)."""
    fs, hpath = _resolve(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of ``column`` that have a ``column=value`` sub-folder under ``path``."""
    from urllib.parse import unquote

    fs, hpath = _resolve(spark, path)
    if not fs.exists(hpath):
        return []
    prefix = f"{column}="
    values = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            values.append(unquote(name[len(prefix):]))
    return sorted(values)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it does not exist)."""
    fs, hpath = _resolve(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))
