"""The nine survey rollups, their mergeable forms, refresh, and answers served from them.

Each rollup is one stored GROUP BY at a single grain. Every grain includes the programme
hierarchy (current version), the graduation cohort and the snapshot week. Rollups are
published below the session's shared folder, one store per source warehouse, each build
tagged with the data version (latest snapshot load time) it was built from; a refresh
rebuilds only rollups whose stored version differs, and always in full, because expiring
a dimension version relabels old snapshots.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alumstar.functions.predicates import contains, ratio
from alumstar.operators.measures import (
    Measure, aggregate, build_state, data_version, derived, finish, merge_states, nulls_last, reaggregate,
)
from alumstar.operators.joins import lookup
from alumstar.operators.rollups import (
    StoredState, distinct_state, fingerprint, merge_distinct, merge_sketches, refresh_rollup, sketch_state,
    smallest_state, store_states,
)
from alumstar.plans import sql as S
from alumstar.plans.model import (
    attach, choice, dimension, outcome, rating, with_fit, with_graduate, with_programme, with_snapshot, with_status,
)
from alumstar.plans.outcomes import (
    ABSORPTION_BY_PROGRAMME_SQL, RESPONSES_BY_PROGRAMME_YEAR_SQL, WAIT_BY_PROGRAMME_SQL,
)
from alumstar.session import store_root
from alumstar.sources.schemas import KEYS
from alumstar.sources.sinks import latest_publication
from alumstar.sources.tables import Warehouse

BASE = ("jenjang", "jurusan", "nama_prodi", "tahun_lulus", "minggu_snapshot")


EMPLOYER = ("label_jenis_perusahaan", "label_tingkat_instansi", "nama_kota", "nama_provinsi")
BUSINESS = ("label_tingkat_instansi", "jabatan", "nama_provinsi", "nama_kota")
STUDY = ("perguruan_tinggi", "program_studi", "sumber_biaya")
INDICATOR = ("kode_field", "label_pertanyaan", "kategori_pertanyaan", "grup_gap")


@dataclass(frozen=True)
class RollupSpec:
    """A rollup's labels and measures, and the dimension table that gives the labels beyond ``BASE``.

    Facts are grouped by the dimensions' keys first. Labels are then attached to the groups
    instead of to every fact row, and groups that share all labels are merged.
    """
    name: str
    grain: tuple[str, ...]
    measures: Callable[[], list[Measure]]
    table: str | None = None
    labels: Mapping[str, str] = field(default_factory=dict)
    fact: str = "fact_survei_alumni"
    keep: tuple[str, ...] = ()  # grain columns that the fact holds itself

    @property
    def keys(self) -> list[str]:
        """The columns that facts are grouped by."""
        return ["prodi_sk", "tahun_lulus", "id_waktu", *([KEYS[self.table]] if self.table else []), *self.keep]

    def states(self, wh: Warehouse, measures: list[Measure], shared: Sequence[StoredState] = ()) -> DataFrame:
        """The measures' mergeable states per group of the grain, from the smallest table of
        ``shared`` that holds the rollup's keys, else from the facts."""
        stored = smallest_state(shared, self.keys) if self.name in RESPONSE_ROLLUPS else None
        groups = build_state(facts_to_measure(wh, self.fact), self.keys, measures) if stored is None else stored
        groups = with_programme(wh, groups)
        groups = with_snapshot(wh, groups, [c for c in self.grain if c in ("minggu_snapshot", "tahun_snapshot")])
        if self.table:
            groups = attach(wh, groups, self.table, self.labels, current=True)
        return merge_states(groups, self.grain, measures)

    def build(self, wh: Warehouse, shared: Sequence[StoredState] = ()) -> DataFrame:
        return finish(self.states(wh, self.measures(), shared), self.grain, self.measures())


def facts_to_measure(wh: Warehouse, fact: str) -> DataFrame:
    """A fact's distinct rows with the cohort and, for responses, the option codes that measures test."""
    facts = with_graduate(wh, wh.clean(fact))
    return with_fit(wh, with_status(wh, facts, label=None)) if fact == "fact_survei_alumni" else facts


def share_response_states(wh: Warehouse, names: Iterable[str]) -> list[StoredState]:
    """States from which all the named response rollups can be built, in one pass over the responses."""
    specs = [ROLLUPS[name] for name in names]
    measures = [m for spec in specs for m in spec.measures()]
    return store_states(facts_to_measure(wh, "fact_survei_alumni"), [spec.keys for spec in specs], measures,
                        f"{store_root(wh.spark, wh)}/shared_states/{uuid.uuid4().hex}")


# Dimension tables that label a ticked reason, and the labels that the choices rollup takes from each.
CHOICE_LABELS = {
    "dim_prodi": ("jenjang", "jurusan", "nama_prodi"),
    "dim_waktu": ("minggu_snapshot",),
    "dim_indikator_evaluasi": INDICATOR[:3],
}


def _choices_by_label_key(wh: Warehouse) -> DataFrame:
    """Ticked options with, for each dimension, the least key among the rows with equal labels.

    Distinct graduates can then be counted per group of labels while rows carry only keys. A
    key without (current) labels becomes NULL.
    """
    rows = with_graduate(wh, wh.choices)
    for table, labels in CHOICE_LABELS.items():
        key = KEYS[table]
        least = F.when(F.coalesce(*labels).isNotNull(), F.min(key).over(Window.partitionBy(*labels)))
        same = dimension(wh, table, current=True).select(key, least.alias("least"))
        rows = lookup(rows, same, key, {"__least": "least"}, small=wh.fits(table, labels)).drop(key).withColumnRenamed("__least", key)
    return rows


def _with_choice_labels(wh: Warehouse, groups: DataFrame) -> DataFrame:
    for table, labels in CHOICE_LABELS.items():
        groups = attach(wh, groups, table, {c: c for c in labels}, current=True)
    return groups


CHOICE_KEYS = [*map(KEYS.get, CHOICE_LABELS), "tahun_lulus"]


class ChoicesRollup(RollupSpec):
    def build(self, wh: Warehouse, shared: Sequence[StoredState] = ()) -> DataFrame:
        counted = aggregate(_choices_by_label_key(wh), self.measures(), by=CHOICE_KEYS)
        return _with_choice_labels(wh, counted).select(*self.grain, *[m.name for m in self.measures()])


MAIN_MEASURES = ("count_alumni", "count_terserap", "count_masa_tunggu_cepat", "avg_masa_tunggu_bekerja",
                 "avg_take_home_pay", "count_sesuai_bidang", "count_tidak_sesuai_bidang")

SAME = lambda columns: {c: c for c in columns}

ROLLUPS: dict[str, RollupSpec] = {s.name: s for s in [
    RollupSpec("rollup_main", BASE + ("tahun_snapshot", "status_label"), lambda: outcome(*MAIN_MEASURES),
               "dim_status_alumni", {"status_label": "label"}),
    RollupSpec("rollup_wait", BASE,
               lambda: outcome("count_tunggu_0_3_bulan", "count_tunggu_3_6_bulan", "count_tunggu_lebih_6_bulan",
                               "avg_masa_tunggu_bekerja", "min_masa_tunggu_bekerja", "max_masa_tunggu_bekerja")),
    RollupSpec("rollup_pay", BASE + ("status_label",),
               lambda: outcome("count_alumni", "avg_take_home_pay", "min_take_home_pay", "max_take_home_pay",
                               "count_above_ump", "count_below_ump", "count_dengan_data_ump"),
               "dim_status_alumni", {"status_label": "label"}),
    RollupSpec("rollup_fit", BASE + ("bidang_label", "kesesuaian_level_sk"),
               lambda: outcome("count_alumni", "count_sesuai_bidang", "count_tidak_sesuai_bidang"),
               "dim_kesesuaian_bidang", {"bidang_label": "label"}, keep=("kesesuaian_level_sk",)),
    RollupSpec("rollup_employer", BASE + EMPLOYER, lambda: outcome("count_alumni"), "dim_perusahaan", SAME(EMPLOYER)),
    RollupSpec("rollup_business", BASE + BUSINESS,
               lambda: outcome("count_alumni", "avg_masa_tunggu_wirausaha", "min_masa_tunggu_wirausaha",
                               "max_masa_tunggu_wirausaha"),
               "dim_wirausaha", SAME(BUSINESS)),
    RollupSpec("rollup_study", BASE + STUDY, lambda: outcome("count_alumni"), "dim_studi_lanjut", SAME(STUDY)),
    RollupSpec("rollup_ratings", BASE + INDICATOR,
               lambda: rating("rating_count", "avg_skor", "min_skor", "max_skor"),
               "dim_indikator_evaluasi", SAME(INDICATOR), fact="fact_range_evaluasi"),
    ChoicesRollup("rollup_choices", BASE + INDICATOR[:3], lambda: choice(), fact="fact_multi_select"),
]}

# Rollups built from the response fact; a batch refresh shares their states.
RESPONSE_ROLLUPS = tuple(name for name, spec in ROLLUPS.items() if spec.fact == "fact_survei_alumni")

# Mergeable form of the main rollup: counts, and sum plus non-NULL count for each mean.
MAIN_STATE_MEASURES = ("count_alumni", "count_terserap", "count_masa_tunggu_cepat", "count_sesuai_bidang",
                       "count_tidak_sesuai_bidang", "avg_masa_tunggu_bekerja", "avg_take_home_pay")
MAIN_STATE = "rollup_main_state"
CHOICES_STATE = "rollup_choices_state"


CHOICES_SKETCH = "rollup_choices_sketch"


def build_main_state(wh: Warehouse, shared: Sequence[StoredState] = ()) -> DataFrame:
    return ROLLUPS["rollup_main"].states(wh, outcome(*MAIN_STATE_MEASURES), shared)


def build_choices_state(wh: Warehouse, shared: Sequence[StoredState] = ()) -> DataFrame:
    return distinct_state(_choices_by_label_key(wh), CHOICE_KEYS, "id_alumni")


def build_choices_sketch(wh: Warehouse, shared: Sequence[StoredState] = ()) -> DataFrame:
    return sketch_state(_choices_by_label_key(wh), CHOICE_KEYS, "id_alumni")


BUILDERS: dict[str, Callable[[Warehouse, Sequence[StoredState]], DataFrame]] = {
    **{name: spec.build for name, spec in ROLLUPS.items()},
    MAIN_STATE: build_main_state,
    CHOICES_STATE: build_choices_state,
    CHOICES_SKETCH: build_choices_sketch,
}


def definition(name: str) -> str:
    """Fingerprint of a rollup's grain and measure expressions: a changed definition is
    rebuilt even when the data version has not moved."""
    if name in ROLLUPS:
        spec = ROLLUPS[name]
        return fingerprint(name, spec.grain, *[s.agg for m in spec.measures() for s in m.states])
    if name == MAIN_STATE:
        return fingerprint(name, ROLLUPS["rollup_main"].grain,
                           *[s.agg for m in outcome(*MAIN_STATE_MEASURES) for s in m.states])
    return fingerprint(name, CHOICE_KEYS, CHOICE_LABELS, "id_alumni")


def ensure_published(spark: SparkSession, sf_dir: str, name: str, wh: Warehouse | None = None,
                     version=None, always: bool = False, shared: Sequence[StoredState] = (),
                     seen: dict | None | bool = False) -> tuple[str, object, bool]:
    """Publish rollup ``name`` for the warehouse at ``sf_dir``, if not ``always`` then only
    when its stored data version or definition is old. Returns (location, data version, rebuilt).

    ``version`` and ``seen``, the record published before it was read, save reading them again.
    """
    wh = wh or Warehouse.of(spark, sf_dir)
    root = store_root(spark, sf_dir)
    if version is None:
        seen = latest_publication(spark, root, name)
        version = data_version(wh.snapshots)
    location, rebuilt = refresh_rollup(spark, lambda: BUILDERS[name](wh, shared), root, name, version,
                                       definition=definition(name), always=always, seen=seen)
    return location, version, rebuilt


def published(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    location, _, _ = ensure_published(spark, sf_dir, name)
    return spark.read.parquet(location)


def built(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Rollup ``name`` over the tables as they are now, published as its newest build."""
    location, _, _ = ensure_published(spark, sf_dir, name, always=True)
    return spark.read.parquet(location)


def warehouse_data_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row: the warehouse data version, the latest snapshot load time (a late reload
    counts with its reload time)."""
    wh = Warehouse.of(spark, sf_dir)
    return wh.snapshots.agg(F.max("tanggal_refresh").alias("data_version"))


DATA_VERSION_SQL = "SELECT max(tanggal_refresh) AS data_version FROM dim_waktu"


# -- The rollups as tables --------------------------------------------------------------

def rollup_main(spark, sf_dir):
    """Main outcome rollup: responses, absorption, fast job finding, mean wait and pay, field
    fit, by programme, cohort, snapshot week and year, and status label."""
    return built(spark, sf_dir, "rollup_main")


def rollup_wait(spark, sf_dir):
    """Waiting-time buckets, mean, least and greatest job wait by programme, cohort, week."""
    return built(spark, sf_dir, "rollup_wait")


def rollup_pay(spark, sf_dir):
    """Pay and minimum-wage counts by programme, cohort, week and status label."""
    return built(spark, sf_dir, "rollup_pay")


def rollup_fit(spark, sf_dir):
    """In-field and out-of-field employment by programme, cohort, week, field-fit label and
    level-fit answer."""
    return built(spark, sf_dir, "rollup_fit")


def rollup_employer(spark, sf_dir):
    """Responses by programme, cohort, week and the current employer version's type, reach,
    city and province."""
    return built(spark, sf_dir, "rollup_employer")


def rollup_business(spark, sf_dir):
    """Responses and months to start a business by programme, cohort, week and current
    business attributes."""
    return built(spark, sf_dir, "rollup_business")


def rollup_study(spark, sf_dir):
    """Responses by programme, cohort, week, university, major and funding source."""
    return built(spark, sf_dir, "rollup_study")


def rollup_ratings(spark, sf_dir):
    """Rating count and mean, least and greatest score per indicator by programme, cohort, week."""
    return built(spark, sf_dir, "rollup_ratings")


def rollup_choices(spark, sf_dir):
    """Options ticked and distinct graduates ticking per reason by programme, cohort, week."""
    return built(spark, sf_dir, "rollup_choices")


def rollup_main_state(spark, sf_dir):
    """The main rollup in mergeable form (sums and non-NULL counts in place of means)."""
    return built(spark, sf_dir, MAIN_STATE)


def rollup_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild and publish the main rollup only if the data version moved; return the
    published rows, each carrying the data version they were built from."""
    location, version, _ = ensure_published(spark, sf_dir, "rollup_main")
    record = latest_publication(spark, store_root(spark, sf_dir), "rollup_main")
    return spark.read.parquet(location).withColumn(
        "data_version", F.lit(record["data_version"]).cast("timestamp_ntz"))


def refresh_all_rollups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh all nine rollups in one batch, checking the data version once; rollups whose
    stored version is current are left as they are. When several response rollups are
    stale, one pass over the responses stores the states that all of them are built from. A rollup
    that fails keeps its previous version published; the run still refreshes the others
    and then raises."""
    wh, root = Warehouse.of(spark, sf_dir), store_root(spark, sf_dir)
    seen = {name: latest_publication(spark, root, name) for name in ROLLUPS}
    version = data_version(wh.snapshots)
    stale = [name for name in RESPONSE_ROLLUPS if seen[name] is None or seen[name]["data_version"] != version
             or seen[name]["definition"] != definition(name)]
    shared = share_response_states(wh, stale) if len(stale) > 1 else []
    rows, failures = [], []
    for name in ROLLUPS:
        try:
            location, _, _ = ensure_published(spark, sf_dir, name, wh=wh, version=version, shared=shared, seen=seen[name])
        except Exception as exc:  # keep going: one broken rollup must not block the rest
            failures.append(f"{name}: {exc}")
            continue
        rows.append((name, version, spark.read.parquet(location).count()))
    if failures:
        raise RuntimeError("rollup refresh failed for " + "; ".join(failures))
    return spark.createDataFrame(rows, "rollup_name string, data_version timestamp_ntz, row_count bigint")


# -- Answers served from the stored mergeable main rollup ---------------------------------

def _absorption_rate() -> Measure:
    return derived("absorption_rate", outcome("count_terserap", "count_alumni"), ratio)


def responses_by_year_from_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Responses per programme and snapshot year, answered from the stored main state only."""
    state = published(spark, sf_dir, MAIN_STATE)
    return (reaggregate(state, outcome("count_alumni"), by=["nama_prodi", "tahun_snapshot"])
            .orderBy(F.col("count_alumni").desc(), nulls_last("nama_prodi"), nulls_last("tahun_snapshot")))


def wait_by_programme_from_rollup(spark: SparkSession, sf_dir: str, word: str = "bekerja") -> DataFrame:
    """Exact mean job wait per programme for statuses whose label contains ``word``, from
    the stored main state (total wait over non-NULL count, never a mean of means)."""
    state = published(spark, sf_dir, MAIN_STATE)
    return reaggregate(state, outcome("avg_masa_tunggu_bekerja"), by=["nama_prodi"],
                       where=contains("status_label", [word]))


def absorption_from_rollup(spark: SparkSession, sf_dir: str, year: str = "2024") -> DataFrame:
    """Absorption per programme for one snapshot year, from the stored main state."""
    state = published(spark, sf_dir, MAIN_STATE)
    return reaggregate(state, outcome("count_alumni", "count_terserap") + [_absorption_rate()],
                       by=["nama_prodi"], where=F.col("tahun_snapshot") == year)


def reaggregate_main_by_level(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Responses, absorption, exact mean wait and mean pay by degree level and cohort, from
    the stored main state."""
    state = published(spark, sf_dir, MAIN_STATE)
    return reaggregate(state, outcome("count_alumni", "count_terserap", "avg_masa_tunggu_bekerja",
                                      "avg_take_home_pay"), by=["jenjang", "tahun_lulus"])


def status_distribution_from_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Responses per status label and snapshot year, with each label's share of the year,
    answered from the stored main state."""
    from alumstar.operators.analysis import share_within

    state = published(spark, sf_dir, MAIN_STATE)
    counts = reaggregate(state, outcome("count_alumni"), by=["tahun_snapshot", "status_label"])
    return share_within(counts, "count_alumni", ["tahun_snapshot"])


def distinct_choosers_by_level(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact distinct graduates per degree level and reason category, merged from the
    graduate keys kept at the choices-rollup grain."""
    state = published(spark, sf_dir, CHOICES_STATE)
    return merge_distinct(_with_choice_labels(Warehouse.of(spark, sf_dir), state), ["jenjang", "kategori_pertanyaan"],
                          "count_alumni_unik")


def approx_choosers_from_rollup(spark: SparkSession, sf_dir: str,
                                by: Sequence[str] = ("jenjang", "kategori_pertanyaan")) -> DataFrame:
    """Estimated distinct graduates who ticked a reason, by any labels of the choices rollup,
    merged from the sketches stored at its grain (standard error 0.65%)."""
    state = published(spark, sf_dir, CHOICES_SKETCH)
    return merge_sketches(_with_choice_labels(Warehouse.of(spark, sf_dir), state), list(by), "approx_alumni_unik")


# -- Oracle SQL ----------------------------------------------------------------------

_BASE_SQL = f"""
FROM {{fact}} f
LEFT JOIN {S.CURRENT_PRODI} p ON f.prodi_sk = p.prodi_sk
LEFT JOIN {S.GRADUATES} a ON f.id_alumni = a.id_alumni
LEFT JOIN dim_waktu w ON f.id_waktu = w.id_waktu
"""
_GRAIN_SQL = "p.jenjang, p.jurusan, p.nama_prodi, a.tahun_lulus, w.minggu_snapshot"

ROLLUP_MAIN_SQL = f"""
SELECT {_GRAIN_SQL}, w.tahun_snapshot, s.label AS status_label, count(*) AS count_alumni,
  {S.count_filter(S.ABSORBED)} AS count_terserap, {S.count_filter(S.FAST)} AS count_masa_tunggu_cepat,
  {S.mean('f.masa_tunggu_bekerja')} AS avg_masa_tunggu_bekerja, {S.mean('f.take_home_pay')} AS avg_take_home_pay,
  {S.count_filter(S.IN_FIELD)} AS count_sesuai_bidang, {S.count_filter(S.OUT_OF_FIELD)} AS count_tidak_sesuai_bidang
{_BASE_SQL.format(fact=S.RESPONSES)}
LEFT JOIN dim_status_alumni s ON f.status_alumni_sk = s.status_alumni_sk
GROUP BY ALL
"""

ROLLUP_MAIN_STATE_SQL = f"""
SELECT {_GRAIN_SQL}, w.tahun_snapshot, s.label AS status_label, count(*) AS count_alumni,
  {S.count_filter(S.ABSORBED)} AS count_terserap, {S.count_filter(S.FAST)} AS count_masa_tunggu_cepat,
  {S.count_filter(S.IN_FIELD)} AS count_sesuai_bidang, {S.count_filter(S.OUT_OF_FIELD)} AS count_tidak_sesuai_bidang,
  CAST(sum(f.masa_tunggu_bekerja) AS BIGINT) AS sum_masa_tunggu_bekerja, count(f.masa_tunggu_bekerja) AS n_masa_tunggu_bekerja,
  sum(f.take_home_pay) AS sum_take_home_pay, count(f.take_home_pay) AS n_take_home_pay
{_BASE_SQL.format(fact=S.RESPONSES)}
LEFT JOIN dim_status_alumni s ON f.status_alumni_sk = s.status_alumni_sk
GROUP BY ALL
"""

ROLLUP_WAIT_SQL = f"""
SELECT {_GRAIN_SQL},
  {S.count_filter('f.masa_tunggu_bekerja >= 0 AND f.masa_tunggu_bekerja < 3 AND ' + S.WORKING)} AS count_tunggu_0_3_bulan,
  {S.count_filter('f.masa_tunggu_bekerja >= 3 AND f.masa_tunggu_bekerja <= 6 AND ' + S.WORKING)} AS count_tunggu_3_6_bulan,
  {S.count_filter('f.masa_tunggu_bekerja > 6 AND ' + S.WORKING)} AS count_tunggu_lebih_6_bulan,
  {S.mean('f.masa_tunggu_bekerja')} AS avg_masa_tunggu_bekerja,
  min(f.masa_tunggu_bekerja) AS min_masa_tunggu_bekerja, max(f.masa_tunggu_bekerja) AS max_masa_tunggu_bekerja
{_BASE_SQL.format(fact=S.RESPONSES)}
GROUP BY ALL
"""

ROLLUP_PAY_SQL = f"""
SELECT {_GRAIN_SQL}, s.label AS status_label, count(*) AS count_alumni,
  {S.mean('f.take_home_pay')} AS avg_take_home_pay, min(f.take_home_pay) AS min_take_home_pay,
  max(f.take_home_pay) AS max_take_home_pay, {S.count_filter('f.flag_above_ump = 1')} AS count_above_ump,
  {S.count_filter('f.flag_above_ump = 0')} AS count_below_ump, count(f.flag_above_ump) AS count_dengan_data_ump
{_BASE_SQL.format(fact=S.RESPONSES)}
LEFT JOIN dim_status_alumni s ON f.status_alumni_sk = s.status_alumni_sk
GROUP BY ALL
"""

ROLLUP_FIT_SQL = f"""
SELECT {_GRAIN_SQL}, k.label AS bidang_label, f.kesesuaian_level_sk, count(*) AS count_alumni,
  {S.count_filter(S.IN_FIELD)} AS count_sesuai_bidang, {S.count_filter(S.OUT_OF_FIELD)} AS count_tidak_sesuai_bidang
{_BASE_SQL.format(fact=S.RESPONSES)}
LEFT JOIN dim_kesesuaian_bidang k ON f.kesesuaian_bidang_sk = k.kesesuaian_bidang_sk
GROUP BY ALL
"""

ROLLUP_EMPLOYER_SQL = f"""
SELECT {_GRAIN_SQL}, e.label_jenis_perusahaan, e.label_tingkat_instansi, e.nama_kota, e.nama_provinsi,
  count(*) AS count_alumni
{_BASE_SQL.format(fact=S.RESPONSES)}
LEFT JOIN {S.CURRENT_EMPLOYERS} e ON f.perusahaan_sk = e.perusahaan_sk
GROUP BY ALL
"""

ROLLUP_BUSINESS_SQL = f"""
SELECT {_GRAIN_SQL}, b.label_tingkat_instansi, b.jabatan, b.nama_provinsi, b.nama_kota, count(*) AS count_alumni,
  {S.mean('f.masa_tunggu_wirausaha')} AS avg_masa_tunggu_wirausaha,
  min(f.masa_tunggu_wirausaha) AS min_masa_tunggu_wirausaha, max(f.masa_tunggu_wirausaha) AS max_masa_tunggu_wirausaha
{_BASE_SQL.format(fact=S.RESPONSES)}
LEFT JOIN {S.CURRENT_BUSINESSES} b ON f.wirausaha_sk = b.wirausaha_sk
GROUP BY ALL
"""

ROLLUP_STUDY_SQL = f"""
SELECT {_GRAIN_SQL}, t.perguruan_tinggi, t.program_studi, t.sumber_biaya, count(*) AS count_alumni
{_BASE_SQL.format(fact=S.RESPONSES)}
LEFT JOIN dim_studi_lanjut t ON f.id_studi_lanjut = t.id_studi_lanjut
GROUP BY ALL
"""

ROLLUP_RATINGS_SQL = f"""
SELECT {_GRAIN_SQL}, i.kode_field, i.label_pertanyaan, i.kategori_pertanyaan, i.grup_gap,
  count(*) AS rating_count, {S.mean('f.skor')} AS avg_skor, min(f.skor) AS min_skor, max(f.skor) AS max_skor
{_BASE_SQL.format(fact=S.RATINGS)}
LEFT JOIN dim_indikator_evaluasi i ON f.id_indikator_evaluasi = i.id_indikator_evaluasi
GROUP BY ALL
"""

ROLLUP_CHOICES_SQL = f"""
SELECT {_GRAIN_SQL}, i.kode_field, i.label_pertanyaan, i.kategori_pertanyaan,
  count(*) AS count_pilihan, count(DISTINCT f.id_alumni) AS count_alumni_unik
{_BASE_SQL.format(fact=S.CHOICES)}
LEFT JOIN dim_indikator_evaluasi i ON f.id_indikator_evaluasi = i.id_indikator_evaluasi
GROUP BY ALL
"""

ROLLUP_REFRESH_SQL = f"""
SELECT m.*, (SELECT max(tanggal_refresh) FROM dim_waktu) AS data_version FROM ({ROLLUP_MAIN_SQL}) m
"""

RESPONSES_BY_YEAR_FROM_ROLLUP_SQL = RESPONSES_BY_PROGRAMME_YEAR_SQL
WAIT_BY_PROGRAMME_FROM_ROLLUP_SQL = WAIT_BY_PROGRAMME_SQL
ABSORPTION_FROM_ROLLUP_SQL = ABSORPTION_BY_PROGRAMME_SQL

REAGGREGATE_MAIN_BY_LEVEL_SQL = f"""
SELECT p.jenjang, a.tahun_lulus, count(*) AS count_alumni, {S.count_filter(S.ABSORBED)} AS count_terserap,
  {S.mean('f.masa_tunggu_bekerja')} AS avg_masa_tunggu_bekerja, {S.mean('f.take_home_pay')} AS avg_take_home_pay
{_BASE_SQL.format(fact=S.RESPONSES)}
GROUP BY ALL
"""

STATUS_DISTRIBUTION_FROM_ROLLUP_SQL = f"""
SELECT w.tahun_snapshot, s.label AS status_label, count(*) AS count_alumni,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY w.tahun_snapshot) AS share
FROM {S.RESPONSES} f
LEFT JOIN dim_waktu w ON f.id_waktu = w.id_waktu
LEFT JOIN dim_status_alumni s ON f.status_alumni_sk = s.status_alumni_sk
GROUP BY 1, 2
"""

DISTINCT_CHOOSERS_BY_LEVEL_SQL = f"""
SELECT p.jenjang, i.kategori_pertanyaan, count(DISTINCT f.id_alumni) AS count_alumni_unik
FROM {S.CHOICES} f
LEFT JOIN {S.CURRENT_PRODI} p ON f.prodi_sk = p.prodi_sk
LEFT JOIN dim_indikator_evaluasi i ON f.id_indikator_evaluasi = i.id_indikator_evaluasi
GROUP BY ALL
"""

REFRESH_ALL_ROLLUPS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS rollup_name, (SELECT max(tanggal_refresh) FROM dim_waktu) AS data_version, "
    f"(SELECT count(*) FROM ({sql_text})) AS row_count"
    for name, sql_text in [
        ("rollup_main", ROLLUP_MAIN_SQL), ("rollup_wait", ROLLUP_WAIT_SQL), ("rollup_pay", ROLLUP_PAY_SQL),
        ("rollup_fit", ROLLUP_FIT_SQL), ("rollup_employer", ROLLUP_EMPLOYER_SQL),
        ("rollup_business", ROLLUP_BUSINESS_SQL), ("rollup_study", ROLLUP_STUDY_SQL),
        ("rollup_ratings", ROLLUP_RATINGS_SQL), ("rollup_choices", ROLLUP_CHOICES_SQL)])
