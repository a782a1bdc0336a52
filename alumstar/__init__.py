"""Star-schema analytics for a graduate-outcome survey warehouse, on PySpark.

Layers:

* ``alumstar.sources``   declared table schemas, validated readers, JDBC copy, sinks
  that publish tables atomically, the inline demo relation.
* ``alumstar.functions`` column builders: predicates, option codes, safe ratios.
* ``alumstar.operators`` generic DataFrame operators: dimension lookups and star joins,
  mergeable measures, rollup state and re-aggregation, slowly changing dimensions,
  drill-down, shares and paired gaps.
* ``alumstar.plans``     the survey model on top: outcome, rating and choice measures,
  the nine rollups, reports, audits and marts.
* ``alumstar.streaming`` the response table read as a stream of weekly loads.
"""

__version__ = "0.1.0"
