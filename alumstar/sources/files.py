"""Small files beside the tables: listing, reading and exclusive creation.

Goes through Hadoop's file system, so it reaches every store that Spark reads, and starts no
Spark job.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _place(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, length and modification time (ms) of each file at or below ``path``, by path;
    nothing if ``path`` does not exist."""
    files, place = _place(spark, path)
    if not files.exists(place):
        return []
    found, entries = [], files.listFiles(place, True)
    while entries.hasNext():
        entry = entries.next()
        found.append((entry.getPath().toString(), entry.getLen(), entry.getModificationTime()))
    return sorted(found)


def read_text(spark: SparkSession, path: str) -> str:
    """The whole UTF-8 text of a small file."""
    files, place = _place(spark, path)
    stream = files.open(place)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create the file at ``path``; False if there is one already, which stays as it is.

    Where the store creates files exclusively (HDFS does), of two writers exactly one succeeds.
    """
    files, place = _place(spark, path)
    if files.exists(place):
        return False
    try:
        stream = files.create(place, False)
    except Exception:
        if files.exists(place):
            return False
        raise
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    return True
