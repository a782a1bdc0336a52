"""Validated readers for the warehouse tables, and the warehouse as a set of DataFrames."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alumstar.sources.schemas import (
    COPIES_BY_KEY, FIXED_SIZE_TABLES, KEYS, LOAD_SCHEMAS, LOADED_CHANGES, LOADED_ROWS, LOADED_WHOLE, SCHEMAS,
)


class SchemaMismatch(ValueError):
    """A table file whose columns or types differ from the declared schema."""


def check_schema(name: str, actual: StructType, declared: StructType) -> None:
    """Raise :class:`SchemaMismatch` naming ``name`` unless columns and types agree."""
    got = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    missing = [c for c in want if c not in got]
    extra = [c for c in got if c not in want]
    mistyped = [f"{c} is {got[c].simpleString()}, declared {want[c].simpleString()}"
                for c in want if c in got and got[c] != want[c]]
    if missing or extra or mistyped:
        parts = []
        if missing:
            parts.append("missing " + ", ".join(missing))
        if extra:
            parts.append("unexpected " + ", ".join(extra))
        parts.extend(mistyped)
        raise SchemaMismatch(f"table {name}: " + "; ".join(parts))


# Largest dimension (in rows) that is broadcast; larger ones are shuffle-joined. The
# session setting overrides the default.
BROADCAST_ROWS_CONF = "alumstar.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000
# Largest projected dimension (in bytes of its values) that is broadcast.
BROADCAST_BYTES_CONF = "alumstar.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
# Most rows of a fact that a task should get on average, so that its memory is bounded.
TASK_ROWS = 2_000_000
# Facts dealt by graduate when repeats are dropped. Responses are fewer and wider, and most
# reports on them never read the graduate.
MANY_PER_GRADUATE = ("fact_range_evaluasi", "fact_multi_select")


def _is_partitioned(spark: SparkSession, path: str, column: str) -> bool:
    """Whether the table at ``path`` keeps ``column`` in its folder names."""
    return any(f"/{column}=" in file for file in spark.read.parquet(path).inputFiles()[:1])


def read_table(spark: SparkSession, path: str, schema: StructType, name: str | None = None) -> DataFrame:
    """Read a Parquet table with its declared schema, rejecting a file that differs.

    The file's own schema comes from its footer (no data is read); the scan then uses
    the declared schema, so every job sees the same names and types.
    """
    stored = spark.read.parquet(path).schema
    folders = {c for c in schema.fieldNames() if c in stored.names and c == stored.names[-1]
               and stored[c].dataType != schema[c].dataType and _is_partitioned(spark, path, c)}
    # A partition column is stored in folder names, so its type is the declared one.
    check_schema(name or path, StructType([schema[f.name] if f.name in folders else f for f in stored]), schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def drop_repeats(df: DataFrame, key: str | None = None) -> DataFrame:
    """Keep one row of each set of exact repeats.

    With ``key``, rows sharing the key are known to be copies, so grouping on the key
    alone is enough; this lets the optimizer prune unused columns below the
    de-duplication and keeps map-side combining. Without it every column is compared,
    NULL equal to NULL.
    """
    return df.dropDuplicates([key]) if key else df.dropDuplicates()


def apply_changed_rows(table: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """``table`` with the rows of ``changed`` in place of those with the same ``key``, or added."""
    return table.join(changed.select(key), key, "left_anti").select(*table.columns).unionByName(changed)


class Warehouse:
    """The warehouse tables under one folder, each read once with its declared schema.

    ``table(name)`` returns the raw validated table; ``clean(name)`` the table with
    repeated rows removed. ``small(name)`` is a proven size bound used to decide
    broadcasting: it counts the table's rows (a bound on any filtered or de-duplicated
    form of it) against ``broadcast_rows``.

    With ``clean_root`` (where a clean-load job publishes), a table whose clean copy was
    published for the current data version is read from that copy: already free of
    repeats, so no de-duplication shuffle runs. Facts there are partitioned by snapshot, so
    snapshot slices prune partitions, or kept in buckets by graduate, so joins and
    aggregates on the graduate need no shuffle.

    ``loads`` are the folders of weekly loads made since, oldest first. Their new responses
    and graduates are read together with those under ``root``. Of the versioned dimensions a
    load holds the rows it changed or added, which replace those with the same key; of those
    it writes as a whole, the newest one counts.
    """

    def __init__(self, spark: SparkSession, root: str, broadcast_rows: int | None = None,
                 clean_root: str | None = None, loads: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.loads = tuple(folder.rstrip("/") for folder in loads)
        if broadcast_rows is None:
            broadcast_rows = int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))
        self.broadcast_rows = broadcast_rows
        self.broadcast_bytes = int(spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))
        self.clean_root = clean_root
        self._tables: dict[str, DataFrame] = {}
        self._clean: dict[str, DataFrame | None] = {}
        self._rows: dict[str, int] = {}
        self._bytes: dict[str, dict[str, int]] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: str | Warehouse) -> Warehouse:
        """The warehouse in folder ``source``, or ``source`` itself if it is one already.

        Every report accepts either, so reports can share one warehouse that reads the
        published clean copies.
        """
        return source if isinstance(source, cls) else cls(spark, source)

    def path(self, name: str) -> str:
        folder = self.loads[-1] if self.loads and name in LOADED_WHOLE else self.root
        return f"{folder}/{name}.parquet"

    def with_load(self, folder: str) -> Warehouse:
        """This warehouse with one more weekly load."""
        return Warehouse(self.spark, self.root, self.broadcast_rows, self.clean_root, (*self.loads, folder))

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            schema = SCHEMAS.get(name) or LOAD_SCHEMAS[name]
            first, *more = [read_table(self.spark, path, schema, name) for path in self._paths(name)]
            if name in LOADED_CHANGES and more:
                numbered = [part.withColumn("__load", F.lit(n)) for n, part in enumerate(more)]
                last = F.max_by(F.struct(*schema.fieldNames()), "__load")
                changed = reduce(DataFrame.unionAll, numbered).groupBy(KEYS[name]).agg(last.alias("__row")).select("__row.*")
                self._tables[name] = apply_changed_rows(first, changed, KEYS[name])
            else:
                self._tables[name] = reduce(DataFrame.unionAll, more, first)
        return self._tables[name]

    def clean(self, name: str, where=None) -> DataFrame:
        """The table with exact repeated rows counted once.

        ``where`` (a function of the raw table) filters before de-duplication; copies
        agree in every column, so this is the same as filtering afterwards but shuffles
        fewer rows.
        """
        copy = self.clean_copy(name)
        if copy is not None:
            return where(copy) if where is not None else copy
        df = self.table(name)
        if where is not None:
            df = where(df)
        if name in MANY_PER_GRADUATE:
            return self.by_graduate(name, df).dropDuplicates(["id_alumni", KEYS[name]])
        return drop_repeats(df, KEYS[name]) if name in COPIES_BY_KEY else df

    def by_graduate(self, name: str, df: DataFrame) -> DataFrame:
        """``df``, rows of the fact ``name``, with all rows of a graduate in one task.

        Comparing rows after this shuffle instead of before it keeps no map task's keys in
        memory, and joins and aggregates on the graduate then need no shuffle of their own.
        Adaptive execution merges partitions by compressed size, which says little about the
        number of rows; a large fact therefore gets a fixed number of partitions.
        """
        rows = self.rows(name)
        if rows <= TASK_ROWS:
            return df.repartition("id_alumni")
        return df.repartition(max(-(-rows // TASK_ROWS), int(self.spark.conf.get("spark.sql.shuffle.partitions"))), "id_alumni")

    def clean_copy(self, name: str) -> DataFrame | None:
        """The published clean copy of ``name`` for the current data version, if any."""
        if self.clean_root is None or name not in COPIES_BY_KEY:
            return None
        if name not in self._clean:
            from alumstar.sources.sinks import latest_publication, read_buckets

            record = latest_publication(self.spark, self.clean_root, name)
            version = self.table("dim_waktu").agg({"tanggal_refresh": "max"}).first()[0]
            if record is None or record["data_version"] != version:
                self._clean[name] = None
            else:
                schema = SCHEMAS[name]
                stored = (read_buckets(self.spark, record["location"], record["buckets"]) if record["buckets"]
                          else self.spark.read.schema(schema).parquet(record["location"]))
                self._clean[name] = stored.select(*schema.fieldNames())
        return self._clean[name]

    def _paths(self, name: str) -> list[str]:
        """The folders or files that hold ``name``: the warehouse's, then those of the loads."""
        more = self.loads if name in LOADED_ROWS or name in LOADED_CHANGES else ()
        return [self.path(name), *[f"{folder}/{name}.parquet" for folder in more]]

    def _measured(self, name: str, kind: str, measure: DataFrame) -> dict[str, int]:
        """The one row of ``measure``, counts over the table ``name``, stored for later sessions.

        It is stored under a digest of the table's file names, lengths and times, so a table
        whose files changed is measured again.
        """
        from alumstar.session import store_root
        from alumstar.sources.files import create_text, list_files, read_text

        files = [file for path in self._paths(name) for file in list_files(self.spark, path)]
        digest = hashlib.sha1(repr(files).encode()).hexdigest()
        path = f"{store_root(self.spark, self)}/statistics/{name}/{kind}-{digest}.json"
        if list_files(self.spark, path):
            stored = read_text(self.spark, path)
            if stored:
                return json.loads(stored)
        found = {c: int(n) for c, n in measure.first().asDict().items()}
        create_text(self.spark, path, json.dumps(found))
        return found

    def rows(self, name: str) -> int:
        if name not in self._rows:
            if name in FIXED_SIZE_TABLES:
                self.column_bytes(name)
            else:
                self._rows[name] = self._measured(name, "rows", self.table(name).agg(F.count(F.lit(1)).alias("rows")))["rows"]
        return self._rows[name]

    def small(self, name: str) -> bool:
        """At most ``broadcast_rows`` rows: enough for broadcasting keys alone."""
        return self.rows(name) <= self.broadcast_rows

    def column_bytes(self, name: str) -> dict[str, int]:
        """Total bytes of each column's values (as text), measured with the row count once for
        each state of the table's files. Growing tables are counted first and measured only when
        within the row bound; fixed-size tables are measured and counted in one pass."""
        if name not in self._bytes:
            df = self.table(name)
            sizes = self._measured(name, "bytes", df.agg(
                F.count(F.lit(1)).alias("__rows"),
                *[F.coalesce(F.sum(F.octet_length(F.col(c).cast("string"))), F.lit(0)).alias(c) for c in df.columns]))
            self._rows[name] = sizes.pop("__rows")
            self._bytes[name] = sizes
        return self._bytes[name]

    def fits(self, name: str, columns) -> bool:
        """Whether the key plus ``columns`` (names, or expressions over the table) of
        ``name`` may be broadcast: within both the row and the byte bound. An expression
        is charged the bytes of every column of the table."""
        if not self.small(name):
            return False
        sizes = self.column_bytes(name)
        named = [c for c in columns if isinstance(c, str)]
        total = self.rows(name) * 16 + sum(sizes.get(c, 0) for c in named)
        if len(named) < len(list(columns)):
            total += sum(sizes.values())
        return total <= self.broadcast_bytes

    # Facts, repeats removed.
    @cached_property
    def responses(self) -> DataFrame:
        return self.clean("fact_survei_alumni")

    @cached_property
    def ratings(self) -> DataFrame:
        return self.clean("fact_range_evaluasi")

    @cached_property
    def choices(self) -> DataFrame:
        return self.clean("fact_multi_select")

    # Dimensions.
    @cached_property
    def graduates(self) -> DataFrame:
        return self.clean("dim_alumni")

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.table("dim_waktu")

    @cached_property
    def programmes(self) -> DataFrame:
        return self.table("dim_prodi")

    @cached_property
    def employers(self) -> DataFrame:
        return self.table("dim_perusahaan")

    @cached_property
    def businesses(self) -> DataFrame:
        return self.table("dim_wirausaha")

    @cached_property
    def studies(self) -> DataFrame:
        return self.table("dim_studi_lanjut")

    @cached_property
    def statuses(self) -> DataFrame:
        return self.table("dim_status_alumni")

    @cached_property
    def field_fits(self) -> DataFrame:
        return self.table("dim_kesesuaian_bidang")

    @cached_property
    def indicators(self) -> DataFrame:
        return self.table("dim_indikator_evaluasi")
