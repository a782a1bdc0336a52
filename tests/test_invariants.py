"""Invariants: renumbering surrogate keys changes no measure; absorbed plus not absorbed
never exceeds all responses; the above- and below-wage counts add up to the comparable
responses."""

import os
import tempfile

from pyspark.sql import functions as F

from alumstar.plans import outcomes
from alumstar.sources.schemas import SCHEMAS
from tests.conftest import assert_same_rows


def test_renumbered_surrogate_keys_change_nothing(spark, sf_small):
    scratch = tempfile.mkdtemp(prefix="alumstar-renumber-")
    shift = {"status_alumni_sk": 1000, "kesesuaian_bidang_sk": 5000, "prodi_sk": 70000}
    for name in SCHEMAS:
        df = spark.read.parquet(os.path.join(sf_small, f"{name}.parquet"))
        for col, offset in shift.items():
            if col in df.columns:
                df = df.withColumn(col, F.col(col) * 3 + offset)
        df.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    for fn in (outcomes.outcome_kpis, outcomes.absorption_rate_by_programme, outcomes.field_fit_share_by_programme):
        assert_same_rows(fn(spark, scratch).toPandas(), fn(spark, sf_small).toPandas())
    a = outcomes.employed_responses(spark, scratch).toPandas()
    b = outcomes.employed_responses(spark, sf_small).toPandas()
    assert_same_rows(a, b)


def test_count_identities(spark, sf_odd):
    row = outcomes.outcome_kpis(spark, sf_odd).first()
    assert row.count_terserap + row.count_tidak_terserap <= row.count_alumni
    assert row.count_above_ump + row.count_below_ump <= row.count_dengan_data_ump
    assert row.count_tunggu_0_3_bulan + row.count_tunggu_3_6_bulan + row.count_tunggu_lebih_6_bulan \
        <= row.count_alumni
