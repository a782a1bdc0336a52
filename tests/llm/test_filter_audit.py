"""The filter audit against its SQL on the given tables, and on odd rows made up for the test."""

import duckdb

from alumstar.llm import filter_audit
from tests.conftest import assert_same_rows, data_root


def test_audit_equals_sql(spark):
    folder = f"{data_root()}/sf0.001"
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"create view {name} as select * from '{folder}/{name}.parquet'")
    want = con.execute(filter_audit.DOCUMENT_FILTER_AUDIT_SQL).fetchdf()
    got = filter_audit.document_filter_audit(spark, folder)
    assert set(dict(got.dtypes).values()) == {"string", "int", "bigint"}
    assert_same_rows(got.toPandas(), want)


def test_odd_rows(spark):
    rows = [(1, None, None, 9), (2, "", "s", 9), (2, "", "s", 9), (3, "A#", "s", 9), (4, "A#", "s", 9), (None, "A#", "s", 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, part int")
    labels = spark.createDataFrame([(3, 1, None), (77, 1, 1)], "doc_id bigint, quality int, toxic int")
    found = filter_audit.failure_combinations(docs, labels).collect()
    a, c, d, e = 1, 4, 8, 16
    assert sorted(map(tuple, found)) == [("", a, 1, 0, 0), ("s", a + c + d, 2, 1, 0), ("s", a + e, 1, 0, 0), ("s", a + c + d + e, 1, 0, 0)]
    audit = filter_audit.audit_orders(filter_audit.failure_combinations(docs, labels))
    assert audit.count() == 2 * 120 * 5 and audit.where("part = '' and step = 1 and kept = 0 and removed = 1").count() == 24
    assert filter_audit.audit_orders(filter_audit.failure_combinations(docs.limit(0), labels)).isEmpty()
