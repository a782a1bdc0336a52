"""Shared fragments of the oracle SQL (DuckDB dialect) the tests compare queries with.

Each query module states its own SQL as a constant built from these fragments. Tables are
addressed by their warehouse names; repeated fact and graduate rows count once.
"""

RESPONSES = "(SELECT DISTINCT * FROM fact_survei_alumni)"
RATINGS = "(SELECT DISTINCT * FROM fact_range_evaluasi)"
CHOICES = "(SELECT DISTINCT * FROM fact_multi_select)"
GRADUATES = "(SELECT DISTINCT * FROM dim_alumni)"
CURRENT_PRODI = "(SELECT * FROM dim_prodi WHERE flag_prodi)"
CURRENT_EMPLOYERS = "(SELECT * FROM dim_perusahaan WHERE flag_perusahaan)"
CURRENT_BUSINESSES = "(SELECT * FROM dim_wirausaha WHERE flag_wirausaha)"
STATUS = ("(SELECT status_alumni_sk, label, split_part(id_status_alumni, ':', 3) AS code "
          "FROM dim_status_alumni)")
FIT = ("(SELECT kesesuaian_bidang_sk, label, split_part(id_kesesuaian_bidang, ':', 3) AS code "
       "FROM dim_kesesuaian_bidang)")


def status_in(codes: str) -> str:
    """Predicate on a response row ``f``: its status row's option code is in ``codes``."""
    return (f"f.status_alumni_sk IN (SELECT status_alumni_sk FROM dim_status_alumni "
            f"WHERE split_part(id_status_alumni, ':', 3) IN ({codes}))")


def fit_in(codes: str) -> str:
    return (f"f.kesesuaian_bidang_sk IN (SELECT kesesuaian_bidang_sk FROM dim_kesesuaian_bidang "
            f"WHERE split_part(id_kesesuaian_bidang, ':', 3) IN ({codes}))")


ABSORBED = status_in("'1','3','4','6','7'")
WORKING = status_in("'1','3','6','7'")
EMPLOYED = status_in("'1','6'")
IN_FIELD = fit_in("'1','2'") + " AND " + EMPLOYED
OUT_OF_FIELD = fit_in("'4','5'") + " AND " + EMPLOYED
FAST = f"f.masa_tunggu_bekerja > 0 AND f.masa_tunggu_bekerja <= 6 AND {WORKING}"


def count_filter(cond: str) -> str:
    return f"count(*) FILTER (WHERE {cond})"


def mean(col: str) -> str:
    """Exact mean: the sum cast to double over the count of non-NULL values."""
    return f"CAST(sum({col}) AS DOUBLE) / nullif(count({col}), 0)"
