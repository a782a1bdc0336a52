"""With broadcasting switched off, every dimension goes through the shuffle-join path
(NULL keys routed around it); results must not change."""

import pytest

from alumstar.plans import employers, marts, rollups
from alumstar.sources.tables import BROADCAST_ROWS_CONF, Warehouse


def build_employer_rollup(spark, sf_dir):
    """Build (not read from the store) so the joins really run."""
    return rollups.ROLLUPS["rollup_employer"].build(Warehouse(spark, sf_dir))


def build_business_rollup(spark, sf_dir):
    return rollups.ROLLUPS["rollup_business"].build(Warehouse(spark, sf_dir))


def build_outcome_mart(spark, sf_dir):
    return marts.build_outcome_mart(Warehouse(spark, sf_dir))


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set(BROADCAST_ROWS_CONF, "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset(BROADCAST_ROWS_CONF)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_byte_bound_stops_a_wide_broadcast(spark, sf_small):
    from alumstar.sources.tables import BROADCAST_BYTES_CONF
    wh = Warehouse(spark, sf_small)
    assert wh.fits("dim_perusahaan", ["company_name"]) and wh.small("dim_perusahaan")
    width = wh.column_bytes("dim_perusahaan")["company_name"]
    spark.conf.set(BROADCAST_BYTES_CONF, str(width))
    try:
        tight = Warehouse(spark, sf_small)
        assert tight.small("dim_perusahaan")
        assert not tight.fits("dim_perusahaan", ["company_name"])
        assert tight.fits("dim_status_alumni", ["label"])
    finally:
        spark.conf.unset(BROADCAST_BYTES_CONF)
