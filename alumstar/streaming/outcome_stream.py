"""Running outcome counts per snapshot, with the response table read as a stream of loads.

Each weekly load lands as new files; a micro-batch picks them up, drops responses already
seen (a reload may resend rows of any earlier batch, so the de-duplication state keeps every
response key, with no watermark), labels them with the static status dimension, and updates
the per-snapshot counts. The checkpoint records progress and state, so a stopped job resumes
without losing or repeating rows. Each batch publishes the complete count table (one row per
snapshot) as a new table version, so readers never see a half-written result.

At scale the de-duplication state holds one entry per response; run with the RocksDB state
store so it lives on local disk of the executors rather than in their heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alumstar.functions.predicates import code_in, option_code
from alumstar.plans.model import ABSORBED
from alumstar.session import store_root
from alumstar.sources.schemas import DIM_STATUS_ALUMNI, FACT_SURVEI_ALUMNI
from alumstar.sources.sinks import publish, read_published
from alumstar.sources.tables import read_table

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def exact_path_glob(path: str) -> str:
    """A glob matching exactly ``path``, so a stream can read a single file as well as a
    folder of load files."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def running_outcome_counts(spark: SparkSession, source: str, statuses: DataFrame, checkpoint: str,
                           out_root: str, name: str = "outcome_counts_stream",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every load file under ``source`` not yet recorded in ``checkpoint`` and
    return the published running counts (id_waktu, count_alumni, count_terserap)."""
    reader = spark.readStream.schema(FACT_SURVEI_ALUMNI)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    loads = reader.parquet(source)
    codes = statuses.select("status_alumni_sk", option_code("id_status_alumni").alias("status_code"))
    counts = (loads.select("id_fact", "id_waktu", "status_alumni_sk")
              .dropDuplicates(["id_fact"])
              .join(F.broadcast(codes), "status_alumni_sk", "left")
              .groupBy("id_waktu")
              .agg(F.count(F.lit(1)).alias("count_alumni"),
                   F.count_if(code_in(F.col("status_code"), ABSORBED)).alias("count_terserap")))

    def publish_batch(batch: DataFrame, epoch_id: int) -> None:
        publish(batch.repartition(1), out_root, name, None)

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    result = read_published(spark, out_root, name)
    if result is None:
        result = spark.createDataFrame([], "id_waktu bigint, count_alumni bigint, count_terserap bigint")
    return result.select("id_waktu", "count_alumni", "count_terserap")


def outcome_counts_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running responses and absorbed responses per snapshot over the warehouse's response
    loads; progress is kept below the session's shared folder, so a re-run resumes."""
    root = f"{store_root(spark, sf_dir)}/streams/outcome_counts"
    statuses = read_table(spark, f"{sf_dir}/dim_status_alumni.parquet", DIM_STATUS_ALUMNI, "dim_status_alumni")
    return running_outcome_counts(spark, exact_path_glob(f"{sf_dir}/fact_survei_alumni.parquet"), statuses,
                                  f"{root}/checkpoint", root)


# The same counts in one batch over the whole table.
OUTCOME_COUNTS_STREAM_SQL = """
SELECT f.id_waktu, count(*) AS count_alumni,
  count(*) FILTER (WHERE split_part(s.id_status_alumni, ':', 3) IN ('1','3','4','6','7')) AS count_terserap
FROM (SELECT DISTINCT * FROM fact_survei_alumni) f
LEFT JOIN dim_status_alumni s ON f.status_alumni_sk = s.status_alumni_sk
GROUP BY 1
"""
