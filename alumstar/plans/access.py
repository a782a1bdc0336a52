"""Row-level scoping: outcome counts limited to the programmes each viewer may see."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alumstar.operators.joins import scope_rows
from alumstar.operators.measures import aggregate, count_rows, count_where
from alumstar.functions.predicates import code_in
from alumstar.plans.model import ABSORBED, with_programme, with_status
from alumstar.sources.tables import Warehouse


def outcomes_for_viewers(spark: SparkSession, sf_dir: str, grants: DataFrame) -> DataFrame:
    """Responses and absorbed responses per (viewer, programme name), counting only
    responses on a current programme version whose ``id_prodi`` the viewer was granted.

    ``grants`` holds (viewer, id_prodi) pairs. Responses are first counted per programme,
    so the grant join multiplies programme groups, not responses, by the viewers.
    """
    wh = Warehouse.of(spark, sf_dir)
    df = with_status(wh, with_programme(wh, wh.responses, {"id_prodi": "id_prodi", "nama_prodi": "nama_prodi"}),
                     label=None).where(F.col("id_prodi").isNotNull())
    per_programme = aggregate(df, [count_rows("count_alumni"),
                                   count_where("count_terserap", code_in(F.col("status_code"), ABSORBED))],
                              by=["id_prodi", "nama_prodi"])
    # Grants are (viewer, key) pairs; broadcast them only under the row bound.
    scoped = scope_rows(per_programme, grants, "id_prodi", small=grants.count() <= wh.broadcast_rows)
    return (scoped.groupBy("viewer", "nama_prodi")
            .agg(F.sum("count_alumni").cast("bigint").alias("count_alumni"),
                 F.sum("count_terserap").cast("bigint").alias("count_terserap")))
