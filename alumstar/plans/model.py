"""The survey's semantic model: code lists, dimension attachments and measures.

Rules test the option code, the third ``:`` field of an answer's business key, never a
surrogate key. The code sets are parameters with the survey's defaults below.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alumstar.functions.predicates import code_in, in_range, option_code
from alumstar.operators.joins import lookup
from alumstar.operators.measures import (
    Measure, State, count_rows, count_values, count_where, maximum, mean, minimum, total,
)
from alumstar.sources.schemas import ALWAYS_FILLED, COPIES_BY_KEY, KEYS
from alumstar.sources.tables import Warehouse

# Status option codes: 1 employed, 2 not yet able to work, 3 self-employed, 4 studying,
# 5 looking for work, 6 studying and employed, 7 studying and self-employed, 0 unanswered.
ABSORBED = ("1", "3", "4", "6", "7")      # working, self-employed or studying
WORKING = ("1", "3", "6", "7")            # wait counts include the self-employed
EMPLOYED = ("1", "6")
UNANSWERED = ("0",)
# Field-fit option codes run from 1 (very close) to 5 (unrelated); 3 is on neither side.
IN_FIELD = ("1", "2")
OUT_OF_FIELD = ("4", "5")
# Share of the minimum wage a pay must reach to count as above it.
WAGE_FACTOR = "1.2"

CURRENT_FLAG = {"dim_prodi": "flag_prodi", "dim_perusahaan": "flag_perusahaan",
                "dim_wirausaha": "flag_wirausaha"}

PROGRAMME = {"jenjang": "jenjang", "jurusan": "jurusan", "nama_prodi": "nama_prodi"}


def dimension(wh: Warehouse, table: str, current: bool = False) -> DataFrame:
    """A dimension table, its repeated rows dropped, optionally its current versions only."""
    dim = wh.graduates if table == "dim_alumni" else wh.table(table)
    if current and table in CURRENT_FLAG:
        dim = dim.where(F.col(CURRENT_FLAG[table]))
    return dim


def attach(wh: Warehouse, df: DataFrame, table: str, columns: Mapping[str, "str | Column"],
           on: str | None = None, current: bool = False, how: str = "left") -> DataFrame:
    """Join attributes of ``table`` to ``df`` by the key column the fact shares
    (``how="inner"`` keeps only rows whose key names a dimension row)."""
    key = KEYS[table]
    copies = table in COPIES_BY_KEY and wh.clean_copy(table) is None
    dim = wh.table(table) if copies else dimension(wh, table, current)
    return lookup(df, dim, on or key, columns, small=wh.fits(table, list(columns.values())), dim_on=key,
                  how=how, copies=copies, always_keyed=(on or key) in ALWAYS_FILLED)


def with_programme(wh: Warehouse, df: DataFrame, columns=PROGRAMME, current: bool = True) -> DataFrame:
    """Programme hierarchy of the version ``prodi_sk`` names; current versions only by default."""
    return attach(wh, df, "dim_prodi", columns, current=current)


def with_snapshot(wh: Warehouse, df: DataFrame, columns=("tahun_snapshot", "minggu_snapshot")) -> DataFrame:
    return attach(wh, df, "dim_waktu", {c: c for c in columns})


def with_graduate(wh: Warehouse, df: DataFrame, columns=("tahun_lulus",)) -> DataFrame:
    return attach(wh, df, "dim_alumni", {c: c for c in columns})


def with_status(wh: Warehouse, df: DataFrame, code: str = "status_code",
                label: str | None = "status_label") -> DataFrame:
    """Status option code (and label) of the row ``status_alumni_sk`` names; NULL if none."""
    cols = {code: option_code("id_status_alumni")}
    if label:
        cols[label] = F.col("label")
    return attach(wh, df, "dim_status_alumni", cols)


def with_fit(wh: Warehouse, df: DataFrame, code: str = "fit_code", label: str | None = None) -> DataFrame:
    """Field-fit option code (and label) of the row ``kesesuaian_bidang_sk`` names."""
    cols = {code: option_code("id_kesesuaian_bidang")}
    if label:
        cols[label] = F.col("label")
    return attach(wh, df, "dim_kesesuaian_bidang", cols)


def at_snapshot(wh: Warehouse, fact: str, week: str | None = None, year: str | None = None,
                latest: bool = False) -> DataFrame:
    """A fact's distinct rows at the snapshots matching ``week`` and ``year`` (both compared
    as strings, since week labels repeat every year), or at the latest-loaded snapshot.

    The slice is applied to the bounded snapshot table and reaches the fact as a broadcast
    semi join before de-duplication; on facts partitioned by snapshot it prunes partitions.
    """
    cond = F.lit(True)
    if week is not None:
        cond = cond & (F.col("minggu_snapshot") == week)
    if year is not None:
        cond = cond & (F.col("tahun_snapshot") == year)
    snaps = wh.snapshots.where(cond)
    if latest:
        last = snaps.agg(F.max(F.struct("tanggal_refresh", "id_waktu")).alias("__last")).select("__last.id_waktu")
        snaps = snaps.join(last, "id_waktu", "left_semi")
    return wh.clean(fact, lambda f: f.join(F.broadcast(snaps.select("id_waktu")), "id_waktu", "left_semi"))


def with_indicator(wh: Warehouse, df: DataFrame, columns) -> DataFrame:
    return attach(wh, df, "dim_indikator_evaluasi", {c: c for c in columns})


# Outcome measures read these columns of responses (status_code and fit_code attached).
STATUS = "status_code"
FIT = "fit_code"
WAIT = "masa_tunggu_bekerja"


def outcome_measures(absorbed=ABSORBED, working=WORKING, employed=EMPLOYED,
                     in_field=IN_FIELD, out_of_field=OUT_OF_FIELD) -> dict[str, Measure]:
    """The 23 outcome measures, keyed by name, in their declared order."""
    excluded = tuple(UNANSWERED) + tuple(absorbed)
    STATUS, FIT, WAIT = F.col("status_code"), F.col("fit_code"), F.col("masa_tunggu_bekerja")
    ms = [
        count_rows("count_alumni"),
        mean("avg_masa_tunggu_bekerja", WAIT),
        minimum("min_masa_tunggu_bekerja", WAIT),
        maximum("max_masa_tunggu_bekerja", WAIT),
        mean("avg_masa_tunggu_wirausaha", "masa_tunggu_wirausaha"),
        minimum("min_masa_tunggu_wirausaha", "masa_tunggu_wirausaha"),
        maximum("max_masa_tunggu_wirausaha", "masa_tunggu_wirausaha"),
        mean("avg_bulan_sebelum_lulus", "bulan_sebelum_lulus"),
        mean("avg_bulan_sesudah_lulus", "bulan_sesudah_lulus"),
        mean("avg_take_home_pay", "take_home_pay"),
        minimum("min_take_home_pay", "take_home_pay"),
        maximum("max_take_home_pay", "take_home_pay"),
        count_where("count_above_ump", F.col("flag_above_ump") == 1),
        count_where("count_below_ump", F.col("flag_above_ump") == 0),
        count_values("count_dengan_data_ump", "flag_above_ump"),
        count_where("count_terserap", code_in(STATUS, absorbed)),
        # Not the complement of absorbed: NULL (no status row) and code 0 are on neither side.
        count_where("count_tidak_terserap", STATUS.isNotNull() & code_in(STATUS, excluded, negate=True)),
        # Fast excludes a wait of 0, which the first bucket includes.
        count_where("count_masa_tunggu_cepat", (WAIT > 0) & (WAIT <= 6) & code_in(STATUS, working)),
        count_where("count_tunggu_0_3_bulan", in_range(WAIT, 0, 3, "left") & code_in(STATUS, working)),
        count_where("count_tunggu_3_6_bulan", in_range(WAIT, 3, 6, "both") & code_in(STATUS, working)),
        count_where("count_tunggu_lebih_6_bulan", (WAIT > 6) & code_in(STATUS, working)),
        count_where("count_sesuai_bidang", code_in(FIT, in_field) & code_in(STATUS, employed)),
        count_where("count_tidak_sesuai_bidang", code_in(FIT, out_of_field) & code_in(STATUS, employed)),
    ]
    return {m.name: m for m in ms}


def outcome(*names: str) -> list[Measure]:
    """Outcome measures by name (all 23 when none is named), built for the active session."""
    ms = outcome_measures()
    return [ms[n] for n in names] if names else list(ms.values())


def rating_measures() -> dict[str, Measure]:
    skor = F.col("skor")
    ms = [
        count_rows("rating_count"),
        mean("avg_skor", skor),
        minimum("min_skor", skor),
        maximum("max_skor", skor),
        total("sum_skor", skor, cast="bigint"),
    ]
    return {m.name: m for m in ms}


def rating(*names: str) -> list[Measure]:
    ms = rating_measures()
    return [ms[n] for n in names] if names else list(ms.values())


def choice_measures() -> dict[str, Measure]:
    """Options ticked, and distinct graduates ticking (exact, not re-addable)."""
    distinct = Measure("count_alumni_unik",
                       (State("count_alumni_unik", F.count_distinct("id_alumni"), "distinct"),),
                       lambda s: s["count_alumni_unik"].cast("bigint"))
    return {"count_pilihan": count_rows("count_pilihan"), "count_alumni_unik": distinct}


def choice(*names: str) -> list[Measure]:
    ms = choice_measures()
    return [ms[n] for n in names] if names else list(ms.values())
