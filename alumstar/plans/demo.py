"""Demo orders: an inline relation of orders, with order count and total amount
by status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alumstar.operators.measures import aggregate, count_rows, total

# The five demo orders (id, amount, status) as a literal relation.
DEMO_ORDERS_SQL = """
SELECT 1 AS id, 100 AS amount, 'new' AS status
UNION ALL SELECT 2 AS id, 200 AS amount, 'new' AS status
UNION ALL SELECT 3 AS id, 300 AS amount, 'processed' AS status
UNION ALL SELECT 4 AS id, 500 AS amount, 'processed' AS status
UNION ALL SELECT 5 AS id, 600 AS amount, 'shipped' AS status
"""


def demo_orders(spark: SparkSession) -> DataFrame:
    """The inline demo orders, read from their SQL text."""
    return spark.sql(DEMO_ORDERS_SQL)


def order_totals(orders: DataFrame) -> DataFrame:
    """Order count and total amount by status over (id, amount, status) rows."""
    return aggregate(orders, [count_rows("order_count"), total("total_amount", "amount")], by=["status"])
