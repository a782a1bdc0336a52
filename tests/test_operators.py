"""Operators on small rows built here, with odd cases, against brute-force answers."""

import datetime as dt
import random
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from alumstar.functions.predicates import normalized_text, option_code
from alumstar.operators.analysis import drill, top_k_per_group
from alumstar.operators.dimensions import overlapping_pairs, scd1_upsert, scd2_apply
from alumstar.operators.joins import lookup, version_at
from alumstar.operators.measures import aggregate, build_state, count_rows, reaggregate
from alumstar.operators.rollups import distinct_state, merge_distinct
from alumstar.plans.demo import demo_orders, order_totals
from alumstar.plans.model import outcome
from alumstar.plans.wages import wage_flag
from tests.conftest import assert_same_rows

@pytest.fixture
def shuffle_to(spark):
    """Sets the number of shuffle partitions and turns off reused exchanges for one test."""
    keys = ("spark.sql.shuffle.partitions", "spark.sql.exchange.reuse")
    before = {key: spark.conf.get(key) for key in keys}

    def apply(partitions):
        spark.conf.set(keys[0], str(partitions))
        spark.conf.set(keys[1], "false")

    yield apply
    for key, value in before.items():
        spark.conf.set(key, value)



# Made-up survey answers covering every boundary of the outcome rules:
# (id, status key, wait, fit code, pay, wage flag).
EDGE_ROWS = [
    (1, "1:f8:1", 0, "1", Decimal("6000000.00"), 1),
    (2, "1:f8:1", 3, "3", Decimal("4000000.00"), 0),
    (3, "2:f8:1", 6, "4", Decimal("5000000.00"), None),
    (4, "1:f8:6", 7, "2", Decimal("9000000.00"), 1),
    (5, "1:f8:3", 2, "1", None, None),
    (6, "1:f8:7", None, None, None, None),
    (7, "1:f8:4", 2, None, None, None),
    (8, "1:f8:2", None, None, None, None),
    (9, "1:f8:5", None, None, None, None),
    (10, "1:f8:0", None, None, None, None),
    (11, "1", None, None, None, None),
    (12, None, None, None, None, None),
    (13, "1:f8:1", -1, "5", None, None),
]

EDGE_EXPECTED = {
    "count_alumni": 13, "avg_masa_tunggu_bekerja": 19 / 7, "min_masa_tunggu_bekerja": -1,
    "max_masa_tunggu_bekerja": 7, "avg_take_home_pay": 6000000.0, "min_take_home_pay": Decimal("4000000.00"),
    "max_take_home_pay": Decimal("9000000.00"), "count_above_ump": 2, "count_below_ump": 1,
    "count_dengan_data_ump": 3, "count_terserap": 8, "count_tidak_terserap": 3, "count_masa_tunggu_cepat": 3,
    "count_tunggu_0_3_bulan": 2, "count_tunggu_3_6_bulan": 2, "count_tunggu_lebih_6_bulan": 1,
    "count_sesuai_bidang": 2, "count_tidak_sesuai_bidang": 2,
}


def edge_frame(spark):
    schema = ("id_fact bigint, status_key string, masa_tunggu_bekerja int, fit_code string, "
              "take_home_pay decimal(15,2), flag_above_ump int")
    df = spark.createDataFrame(EDGE_ROWS, schema)
    return df.select("*", option_code("status_key").alias("status_code"),
                     F.lit(None).cast("int").alias("masa_tunggu_wirausaha"),
                     F.lit(None).cast("int").alias("bulan_sebelum_lulus"),
                     F.lit(None).cast("int").alias("bulan_sesudah_lulus"))


def test_outcome_measures_on_edge_rows(spark):
    row = aggregate(edge_frame(spark), outcome()).first().asDict()
    for name, want in EDGE_EXPECTED.items():
        got = row[name]
        if isinstance(want, float):
            assert got == pytest.approx(want), name
        else:
            assert got == want, name
    assert row["avg_masa_tunggu_wirausaha"] is None


def test_outcome_state_merges_to_direct_answer(spark):
    df = edge_frame(spark).withColumn("g", F.col("id_fact") % 3)
    ms = outcome()
    direct = aggregate(df, ms)
    merged = reaggregate(build_state(df, ["g"], ms), ms)
    assert_same_rows(merged.toPandas(), direct.toPandas())


def test_option_code(spark):
    df = spark.createDataFrame([("1",), ("1:f8:",), ("a:b:c:d",), (None,), ("2:f8:7",)], "k string")
    assert [r[0] for r in df.select(option_code("k")).collect()] == ["", "", "c", None, "7"]


def test_normalized_text(spark):
    # Made-up university spellings: case, tabs, doubled and non-breaking blanks.
    df = spark.createDataFrame([("  Universitas  Negeri\tX ",), ("UNIVERSITAS NEGERI X",),
                                ("Universitas Negeri X ",)], "t string")
    assert {r[0] for r in df.select(normalized_text("t")).collect()} == {"universitas negeri x"}


@pytest.mark.parametrize("small", [True, False])
def test_lookup_keeps_rows_and_routes_null_keys(spark, small):
    fact = spark.createDataFrame([(1, 10), (2, None), (3, 99), (4, 10)], "id long, k long")
    dim = spark.createDataFrame([(10, "a"), (11, "b")], "k long, label string")
    out = lookup(fact, dim, "k", {"label": "label"}, small=small).orderBy("id").collect()
    assert [(r.id, r.label) for r in out] == [(1, "a"), (2, None), (3, None), (4, "a")]


def test_drill_depths_sum_to_total(spark):
    rows = [(a, b, c) for a in ("D3", "S1", None) for b in ("x", None) for c in ("p", "q")] * 3
    df = spark.createDataFrame(rows, "a string, b string, c string")
    out = drill(df, ["a", "b", "c"], [count_rows("n")]).toPandas()
    total = out[out.depth == 0].n.sum()
    assert total == len(rows)
    for depth in (1, 2, 3):
        assert out[out.depth == depth].n.sum() == total
    # A NULL member at depth 1 is a group of its own, not the grand total.
    assert len(out[(out.depth == 1) & out.a.isna()]) == 1


def test_top_k_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["A", "B", None]), f"e{rng.randint(0, 40):02d}", rng.randint(1, 5)) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, item string, n int").groupBy("g", "item").agg(
        F.sum("n").alias("score"))
    got = top_k_per_group(df, ["g"], "item", "score", 5, buckets=4).toPandas()
    pdf = df.toPandas()
    pdf["gk"] = pdf.g.fillna("~")
    want = (pdf.sort_values(["gk", "score", "item"], ascending=[True, False, True])
            .groupby("gk").head(5))
    assert sorted(zip(got.g.fillna("~"), got.item, got["rank"])) == sorted(
        (g, i, r + 1) for g, grp in want.groupby("gk") for r, i in enumerate(grp.item))


def test_distinct_state_merges_exactly(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 3), rng.randint(1, 4), rng.randint(1, 90000)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "a int, b int, id long")
    state = distinct_state(df, ["a", "b"], "id")
    got = {r.a: r.n for r in merge_distinct(state, ["a"], "n").collect()}
    want = df.groupBy("a").agg(F.count_distinct("id").alias("n")).collect()
    assert got == {r.a: r.n for r in want}


def _t(day):
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=day)


@pytest.mark.parametrize("partitions", [1, 4, 16])
def test_overlapping_pairs_matches_brute_force(spark, partitions, shuffle_to):
    shuffle_to(partitions)
    rng = random.Random(11)
    rows = []
    for key in range(30):
        # Key 0 holds far more versions than the others.
        for sk in range(60 if key == 0 else rng.randint(1, 5)):
            start = rng.randint(0, 20)
            end = None if rng.random() < 0.3 else start + rng.randint(-2, 10)
            rows.append((f"k{key}", key * 10 + sk, _t(start), None if end is None else _t(end)))
    df = spark.createDataFrame(rows, "bk string, sk long, vf timestamp_ntz, vt timestamp_ntz")
    got = {r.bk: r.overlapping_pairs
           for r in overlapping_pairs(df, "bk", "vf", "vt", "sk").collect()}
    far = dt.datetime(9999, 1, 1)
    for key in {r[0] for r in rows}:
        vs = [r for r in rows if r[0] == key]
        want = 0
        for i in range(len(vs)):
            for j in range(i + 1, len(vs)):
                a1, b1 = vs[i][2], vs[i][3] or far
                a2, b2 = vs[j][2], vs[j][3] or far
                if a1 < b1 and a2 < b2 and a1 < b2 and a2 < b1:
                    want += 1
        assert got.get(key, 0) == want, key


def test_version_at_matches_brute_force(spark):
    versions = spark.createDataFrame([
        ("E1", 1, _t(0), _t(10)), ("E1", 2, _t(10), None), ("E2", 3, _t(0), None), ("E2", 4, _t(5), None),
        ("E3", 5, _t(8), _t(9))], "bk string, sk long, valid_from timestamp_ntz, valid_to timestamp_ntz")
    rows = spark.createDataFrame([(1, "E1", _t(3)), (2, "E1", _t(10)), (3, "E2", _t(6)), (4, "E2", _t(2)),
                                  (5, "E3", _t(20)), (6, "E9", _t(1)), (7, "E1", None)],
                                 "id_fact long, bk string, t timestamp_ntz")
    got = {r.id_fact: r.sk_in_force for r in version_at(rows, versions, "bk", "t", "sk", small=True).collect()}
    assert got == {1: 1, 2: 2, 3: 4, 4: 3, 5: None, 6: None, 7: None}


EMPLOYERS = [
    # (sk, key, city, type, valid_from, valid_to, flag); made-up employer history.
    (1, "C1", "Bandung", "Swasta", _t(0), None, True),
    (2, "C2", "Bogor", "BUMN", _t(0), None, True),          # old version never closed
    (3, "C2", "Depok", "BUMN", _t(5), None, True),
    (4, "C3", "Kota Contoh", "Swasta", _t(0), None, True),  # already in the target city
    (5, "C4", "Garut", "Swasta", _t(0), _t(3), False),
    (6, "C4", "Cimahi", "Swasta", _t(3), None, True),
]
EMP_SCHEMA = ("perusahaan_sk long, id_perusahaan string, nama_kota string, label_jenis_perusahaan string, "
              "valid_from timestamp_ntz, valid_to timestamp_ntz, flag_perusahaan boolean")


def test_scd2_apply_closes_opens_and_is_idempotent(spark):
    dim = spark.createDataFrame(EMPLOYERS, EMP_SCHEMA)
    changes = spark.createDataFrame([("C1", "Kota Contoh"), ("C2", "Kota Contoh"), ("C3", "Kota Contoh")],
                                    "id_perusahaan string, nama_kota string")
    at = _t(100)
    once = scd2_apply(dim, changes, "id_perusahaan", "perusahaan_sk", at, "flag_perusahaan")
    twice = scd2_apply(once, changes, "id_perusahaan", "perusahaan_sk", at, "flag_perusahaan")
    assert_same_rows(twice.toPandas(), once.toPandas())
    rows = once.toPandas()
    assert len(rows) == len(EMPLOYERS) + 2
    current = rows[rows.flag_perusahaan]
    assert sorted(current.id_perusahaan) == ["C1", "C2", "C3", "C4"]
    new_c2 = current[current.id_perusahaan == "C2"].iloc[0]
    assert new_c2.nama_kota == "Kota Contoh" and new_c2.valid_from == at and pd.isna(new_c2.valid_to)
    closed = rows[rows.id_perusahaan.isin(["C1", "C2"]) & ~rows.flag_perusahaan]
    assert len(closed) == 3 and (closed.valid_to == at).all()
    assert set(rows.perusahaan_sk).issuperset({1, 2, 3, 4, 5, 6}) and rows.perusahaan_sk.is_unique


def test_scd1_upsert_overwrites_adds_once_and_is_idempotent(spark):
    dim = spark.createDataFrame([(1, "Univ A", "Math", "Sendiri"), (2, "univ a", "Math", "Sendiri"),
                                 (3, "Univ B", "Law", None)], "id long, pt string, ps string, biaya string")
    changes = spark.createDataFrame([("Univ A", "Math", "Beasiswa"), ("Univ C", "Data", "Beasiswa")],
                                    "pt string, ps string, biaya string")
    once = scd1_upsert(dim, changes, ["pt", "ps"], "id")
    twice = scd1_upsert(once, changes, ["pt", "ps"], "id")
    assert_same_rows(twice.toPandas(), once.toPandas())
    got = {(r.pt, r.ps): (r.id, r.biaya) for r in once.collect()}
    assert got[("Univ A", "Math")] == (1, "Beasiswa")
    assert got[("univ a", "Math")] == (2, "Sendiri")
    assert got[("Univ C", "Data")][1] == "Beasiswa" and got[("Univ C", "Data")][0] not in (1, 2, 3)
    assert len(got) == 4


def test_demo_orders_totals(spark):
    got = {r.status: (r.order_count, r.total_amount) for r in order_totals(demo_orders(spark)).collect()}
    assert got == {"new": (2, 300), "processed": (2, 800), "shipped": (1, 600)}


def test_wage_flag_compares_exactly(spark):
    fact = spark.createDataFrame([(1, 1, Decimal("2400000.00")), (2, 1, Decimal("2399999.99")),
                                  (3, None, Decimal("9000000.00")), (4, 2, None), (5, 7, Decimal("1.00"))],
                                 "id_fact long, ump_sk long, take_home_pay decimal(15,2)")
    wages = spark.createDataFrame([(1, Decimal("2000000.00")), (2, Decimal("2100000.00"))],
                                  "ump_sk long, nilai_ump decimal(15,2)")
    got = {r.id_fact: r.flag_above_ump for r in wage_flag(fact, wages, small=True).collect()}
    assert got == {1: 1, 2: 0, 3: None, 4: None, 5: None}


def test_members_prefixes_shared_names(spark):
    from alumstar.operators.joins import members
    df = spark.createDataFrame([(1, "Bandung", "x")], "k long, nama_kota string, label string")
    assert members(df, ["nama_kota", "label"], "employer").columns == ["employer_nama_kota", "employer_label"]


def test_star_join_keeps_row_count(spark):
    from alumstar.operators.joins import Lookup, star_join
    fact = spark.createDataFrame([(i, i % 3, None if i % 4 == 0 else i % 5) for i in range(40)],
                                 "id long, a long, b long")
    da = spark.createDataFrame([(0, "x"), (1, "y")], "a long, la string")
    db = spark.createDataFrame([(1, "p"), (2, "q"), (3, "r")], "b long, lb string")
    out = star_join(fact, [Lookup(da, "a", {"la": "la"}, small=True), Lookup(db, "b", {"lb": "lb"}, small=False)])
    assert out.count() == 40 and out.where("la IS NULL").count() == len([i for i in range(40) if i % 3 == 2])


def test_version_at_shuffle_path_matches_broadcast(spark):
    versions = spark.createDataFrame([("E1", 1, _t(0), _t(10)), ("E1", 2, _t(10), None), ("E2", 3, _t(0), None)],
                                     "bk string, sk long, valid_from timestamp_ntz, valid_to timestamp_ntz")
    rows = spark.createDataFrame([(1, "E1", _t(3)), (2, None, _t(3)), (3, "E2", None), (4, "E1", _t(11))],
                                 "id_fact long, bk string, t timestamp_ntz")
    fast = version_at(rows, versions, "bk", "t", "sk", small=True).toPandas()
    slow = version_at(rows, versions, "bk", "t", "sk", small=False).toPandas()
    assert_same_rows(slow, fast)


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_consecutive_pairs_with_a_hot_entity(spark, partitions, shuffle_to):
    shuffle_to(partitions)
    from alumstar.operators.analysis import consecutive_pairs
    rng = random.Random(5)
    # One entity holds most rows; values include NULL.
    rows = [(0 if rng.random() < 0.6 else rng.randint(1, 8), rng.randint(0, 50), i,
             rng.choice(["1", "2", None])) for i in range(300)]
    df = spark.createDataFrame(rows, "e long, t long, k long, v string")
    got = sorted((r.e, r.from_value or "~", r.to_value or "~")
                 for r in consecutive_pairs(df, "e", ["t", "k"], "v").collect())
    want = []
    for e in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == e), key=lambda r: (r[1], r[2]))
        want += [(e, a[3] or "~", b[3] or "~") for a, b in zip(seq, seq[1:])]
    assert got == sorted(want)
