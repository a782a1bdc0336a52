"""Writing tables, and publishing versioned tables that readers switch to atomically.

Parquet has no transactions and Spark cannot overwrite a folder it is reading, so a
published table is never rewritten in place. Each build goes to a new folder; only
after that write has committed is a record added to the table's publication log.
Readers take the newest record, so they see the previous build or the new one, never a
mix, and a build that fails leaves no record behind.

The log is a folder of numbered files, each created exclusively. A writer that finds its
number taken reads what its rival recorded: a build from older data then gives way.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from alumstar.sources.files import create_text, list_files, read_text


@dataclass(frozen=True)
class Buckets:
    """A layout in which rows with equal ``column`` share one of ``count`` files, so tables
    with the same buckets join and aggregate on that column without a shuffle."""
    column: str
    count: int


def write_table(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] = (),
                buckets: Buckets | None = None, dealt: bool = False) -> str:
    """Write ``df`` as Parquet at ``path``, optionally partitioned by columns or in buckets.

    Nothing is ever replaced: the job fails if ``path`` holds a table already. With
    ``partition_by`` the rows are rebalanced on the partition columns first: adaptive execution
    then sizes the write tasks from the actual data, merging small partitions and splitting a
    value that holds a large share of the rows, so each value gets few, reasonably sized files.
    ``dealt`` says that tasks hold a bounded number of rows already: each then writes a file for
    every value it has, and no row is shuffled.
    For ``buckets``, deal the rows by ``repartition(count, column)``: each task then writes one file.
    """
    if buckets:
        (df.write.bucketBy(buckets.count, buckets.column).sortBy(buckets.column).mode("errorifexists")
         .option("path", path).saveAsTable(_table_name(path)))
        return path
    if partition_by and not dealt:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.mode("errorifexists").parquet(path)
    return path


def _table_name(path: str) -> str:
    return f"bucketed_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"


def read_buckets(spark: SparkSession, path: str, buckets: Buckets) -> DataFrame:
    """A table written in ``buckets``; the session's catalogue tells Spark of its layout."""
    name = _table_name(path)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({buckets.column}) "
                  f"SORTED BY ({buckets.column}) INTO {buckets.count} BUCKETS LOCATION '{path}'")
    return spark.table(name)


def _log_path(root: str, name: str) -> str:
    return f"{root}/{name}/published"


def publications(spark: SparkSession, root: str, name: str, after: int = -1) -> list[dict]:
    """The publication records of ``name`` under ``root`` numbered above ``after``, oldest first.

    Each holds ``number``, ``data_version``, ``location``, ``published_at``, ``definition`` and
    ``buckets``.
    """
    records = []
    for path, length, _ in list_files(spark, _log_path(root, name)):
        file = path.rsplit("/", 1)[-1]
        # A file without content is being written: it is not recorded yet.
        if length and file.endswith(".json") and int(file[:-5]) > after:
            record = json.loads(read_text(spark, path))
            for field in ("data_version", "published_at"):
                record[field] = record[field] and dt.datetime.fromisoformat(record[field])
            record["buckets"] = record["buckets"] and Buckets(*record["buckets"])
            records.append({"number": int(file[:-5]), **record})
    return records


def latest_publication(spark: SparkSession, root: str, name: str) -> dict | None:
    """The newest publication record of ``name`` under ``root``, or None."""
    numbers = [int(path.rsplit("/", 1)[-1][:-5]) for path, length, _ in list_files(spark, _log_path(root, name))
               if length and path.endswith(".json")]
    return publications(spark, root, name, max(numbers) - 1)[-1] if numbers else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The currently published rows of ``name``, or None if it was never published."""
    record = latest_publication(spark, root, name)
    return None if record is None else spark.read.parquet(record["location"])


def publish(df: DataFrame, root: str, name: str, data_version, partition_by=(), definition: str | None = None,
            buckets: Buckets | None = None, seen: dict | None | bool = False, dealt: bool = False) -> str:
    """Write a new build of ``name`` and then record it as the published one, with the
    data version it was built from and a fingerprint of its definition.

    ``seen`` is the record (None: there was none) that was published when the caller read
    ``data_version``; without it, the one published now. If a rival has recorded a build from
    newer data since then, this build is not recorded. Returns the location of this build in
    either case. ``dealt``: see :func:`write_table`.
    """
    spark = df.sparkSession
    if seen is False:
        seen = latest_publication(spark, root, name)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    location = f"{root}/{name}/builds/{now.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
    write_table(df, location, partition_by, buckets, dealt)
    record = json.dumps({
        "data_version": data_version and data_version.isoformat(), "location": location, "published_at": now.isoformat(),
        "definition": definition, "buckets": buckets and [buckets.column, buckets.count]})
    number, tries = seen["number"] if seen else -1, 0
    while True:
        for rival in publications(spark, root, name, number):
            number, tries = rival["number"], 0
            if data_version and rival["data_version"] and rival["data_version"] > data_version:
                return location
        # A number whose writer died before writing its record is passed over in the end.
        if create_text(spark, f"{_log_path(root, name)}/{number + 1 + tries // 100:012d}.json", record):
            return location
        tries += 1
        time.sleep(0.1)
