"""Copying warehouse tables out of a relational database with partitioned parallel reads."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alumstar.sources.schemas import FACT_TABLES, KEYS, SCHEMAS
from alumstar.sources.sinks import write_table
from alumstar.sources.tables import SchemaMismatch


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              num_partitions: int = 8, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` over JDBC. With ``partition_column`` (numeric), its range is fetched
    first and split into ``num_partitions`` parallel range queries."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = (spark.read.format("jdbc").options(url=url, **props)
              .option("query", f"SELECT min({partition_column}) AS lo, max({partition_column}) AS hi FROM {table}")
              .load().first())
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(bounds[0]),
                           upperBound=int(bounds[1]) + 1, numPartitions=num_partitions, properties=props)


def copy_tables(spark: SparkSession, url: str, out_root: str, tables=tuple(SCHEMAS),
                num_partitions: int = 8, properties: Mapping[str, str] | None = None) -> dict[str, str]:
    """Copy warehouse tables into Parquet under ``out_root``, each read in parallel by ranges
    of its key, checked against its declared schema and cast to it; facts are partitioned
    by snapshot. Tables already there are not replaced; copy into a new folder each time.
    Returns the written path per table."""
    written = {}
    for name in tables:
        schema = SCHEMAS[name]
        df = read_jdbc(spark, url, name, KEYS[name], num_partitions, properties)
        missing = [f.name for f in schema.fields if f.name not in df.columns]
        if missing:
            raise SchemaMismatch(f"table {name}: missing " + ", ".join(missing))
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        written[name] = write_table(df, f"{out_root}/{name}.parquet", ["id_waktu"] if name in FACT_TABLES else ())
    return written
