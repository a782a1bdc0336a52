"""Data-quality jobs against their oracle SQL, and schema rejection."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from alumstar.sources.schemas import SCHEMAS
from alumstar.sources.tables import SchemaMismatch, read_table


def test_mistyped_column_is_rejected(spark, sf_small):
    scratch = tempfile.mkdtemp(prefix="alumstar-schema-")
    path = os.path.join(scratch, "dim_waktu.parquet")
    (spark.read.parquet(os.path.join(sf_small, "dim_waktu.parquet"))
     .withColumn("id_waktu", F.col("id_waktu").cast("int"))
     .write.parquet(path))
    with pytest.raises(SchemaMismatch, match="dim_waktu"):
        read_table(spark, path, SCHEMAS["dim_waktu"], "dim_waktu")


def test_tables_are_never_replaced(spark, tmp_path):
    from pyspark.errors import AnalysisException

    from alumstar.sources.sinks import write_table

    path = write_table(spark.range(3), str(tmp_path / "t"))
    with pytest.raises(AnalysisException):
        write_table(spark.range(1), path)
    assert spark.read.parquet(path).count() == 3
