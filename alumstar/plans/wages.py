"""The minimum-wage flag: is a response's pay at least a factor times the provincial
minimum wage of the graduate's graduation year?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alumstar.operators.joins import lookup
from alumstar.plans.model import WAGE_FACTOR
from alumstar.sources.schemas import DIM_UMP
from alumstar.sources.tables import Warehouse, read_table


def wage_flag(fact: DataFrame, wages: DataFrame, factor: str = WAGE_FACTOR, *, small: bool,
              out: str = "flag_above_ump") -> DataFrame:
    """Add ``out``: 1 if ``take_home_pay >= factor * nilai_ump`` of the wage row ``ump_sk``
    names, 0 if below, NULL if either is missing. Compared in decimal, never in floating
    point, so a pay exactly at the threshold counts as above."""
    df = lookup(fact.drop(out) if out in fact.columns else fact, wages, "ump_sk",
                {"__ump": "nilai_ump"}, small=small)
    threshold = F.col("__ump") * F.lit(factor).cast("decimal(12,6)")
    flag = (F.when(F.col("take_home_pay").isNull() | F.col("__ump").isNull(), F.lit(None))
            .when(F.col("take_home_pay") >= threshold, F.lit(1)).otherwise(F.lit(0)))
    return df.withColumn(out, flag.cast("int")).drop("__ump")


def responses_with_wage_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct response with the minimum wage its ``ump_sk`` names, the flag derived from
    it, and the flag as stored, for comparison."""
    wh = Warehouse.of(spark, sf_dir)
    wages = read_table(spark, wh.path("dim_ump"), DIM_UMP, "dim_ump")
    small = wages.count() <= wh.broadcast_rows
    df = lookup(wh.responses.select("id_fact", "ump_sk", "take_home_pay", "flag_above_ump"), wages, "ump_sk",
                {"nilai_ump": "nilai_ump"}, small=small)
    df = wage_flag(df, wages, small=small, out="derived_flag")
    return df.select("id_fact", "take_home_pay", "nilai_ump", "derived_flag", "flag_above_ump")


WAGE_FLAG_SQL = """
SELECT f.id_fact, f.take_home_pay, u.nilai_ump,
  CAST(CASE WHEN f.take_home_pay >= 1.2 * u.nilai_ump THEN 1 WHEN f.take_home_pay < 1.2 * u.nilai_ump THEN 0 END AS INTEGER)
    AS derived_flag, f.flag_above_ump
FROM (SELECT DISTINCT * FROM fact_survei_alumni) f LEFT JOIN dim_ump u ON f.ump_sk = u.ump_sk
"""
