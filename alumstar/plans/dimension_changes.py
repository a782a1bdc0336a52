"""Applying change batches to the employer (versioned) and further-study (overwrite)
dimensions, and publishing the new dimension version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alumstar.operators.dimensions import check_unique_keys, scd1_upsert, scd2_apply
from alumstar.operators.measures import data_version
from alumstar.session import store_root
from alumstar.sources.sinks import publish
from alumstar.sources.tables import Warehouse


def apply_employer_changes(spark: SparkSession, sf_dir: str, changes: DataFrame, at,
                           out_root: str | None = None) -> DataFrame:
    """Apply ``changes`` (``id_perusahaan`` plus new values of any employer attributes)
    at time ``at`` as versioned history; publish and return the whole new dimension."""
    wh = Warehouse.of(spark, sf_dir)
    dim = wh.employers
    new = scd2_apply(dim, changes, "id_perusahaan", "perusahaan_sk", at, "flag_perusahaan",
                     small_changes=wh.small("dim_perusahaan"))
    check_unique_keys(new, "perusahaan_sk")
    location = publish(new, out_root or store_root(spark, sf_dir), "dim_perusahaan", data_version(wh.snapshots))
    return spark.read.parquet(location).select(*dim.columns)


def upsert_study_changes(spark: SparkSession, sf_dir: str, changes: DataFrame,
                         out_root: str | None = None) -> DataFrame:
    """Upsert ``changes`` (university, major, new attributes) into the further-study
    dimension without history; publish and return the whole new dimension."""
    wh = Warehouse.of(spark, sf_dir)
    dim = wh.studies
    new = scd1_upsert(dim, changes, ["perguruan_tinggi", "program_studi"], "id_studi_lanjut",
                      small_changes=wh.small("dim_studi_lanjut"))
    check_unique_keys(new, "id_studi_lanjut")
    location = publish(new, out_root or store_root(spark, sf_dir), "dim_studi_lanjut", data_version(wh.snapshots))
    return spark.read.parquet(location).select(*dim.columns)
