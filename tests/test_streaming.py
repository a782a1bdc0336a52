"""The streamed running counts equal one batch over the whole table, whatever the batch
boundaries, with copies split across loads and a restart in the middle."""

import os
import tempfile

from pyspark.sql import functions as F

from alumstar.plans.model import outcome, with_status
from alumstar.operators.measures import aggregate
from alumstar.sources.tables import Warehouse
from alumstar.streaming.outcome_stream import running_outcome_counts
from tests.conftest import assert_same_rows


def test_stream_equals_batch_across_restarts(spark, sf_odd):
    wh = Warehouse(spark, sf_odd)
    raw = wh.table("fact_survei_alumni")
    scratch = tempfile.mkdtemp(prefix="alumstar-stream-")
    loads = os.path.join(scratch, "loads")
    # Four loads cut by a hash of the whole row, so exact copies can land in different loads.
    bucket = F.pmod(F.xxhash64(*raw.columns, F.monotonically_increasing_id()), F.lit(4))
    parts = [raw.where(bucket == i) for i in range(4)]
    for part in parts[:2]:
        part.coalesce(1).write.mode("append").parquet(loads)
    ckpt, out = os.path.join(scratch, "ckpt"), os.path.join(scratch, "out")
    running_outcome_counts(spark, loads, wh.statuses, ckpt, out, max_files_per_trigger=1)
    for part in parts[2:]:
        part.coalesce(1).write.mode("append").parquet(loads)
    streamed = running_outcome_counts(spark, loads, wh.statuses, ckpt, out, max_files_per_trigger=1)

    batch = aggregate(with_status(wh, wh.responses, label=None), outcome("count_alumni", "count_terserap"),
                      by=["id_waktu"])
    assert_same_rows(streamed.toPandas(), batch.toPandas())
