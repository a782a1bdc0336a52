"""Declared schemas of the warehouse tables.

The warehouse schema is fixed and declared by hand: every reader checks a file against
these declarations before using it. Key columns are ``bigint``; months, scores and flags
are ``int``; money is ``decimal(15,2)``; years, months and weeks are strings; validity
bounds and load times are timestamps without a zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
MONEY = DecimalType(15, 2)
TS = TimestampNTZType()
FLAG = BooleanType()


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FACT_SURVEI_ALUMNI = _schema(
    ("id_fact", BIGINT),
    ("id_alumni", BIGINT),
    ("id_waktu", BIGINT),
    ("prodi_sk", BIGINT),
    ("status_alumni_sk", BIGINT),
    ("kesesuaian_bidang_sk", BIGINT),
    ("kesesuaian_level_sk", BIGINT),
    ("perusahaan_sk", BIGINT),
    ("id_studi_lanjut", BIGINT),
    ("wirausaha_sk", BIGINT),
    ("ump_sk", BIGINT),
    ("masa_tunggu_bekerja", INT),
    ("bulan_sebelum_lulus", INT),
    ("bulan_sesudah_lulus", INT),
    ("masa_tunggu_wirausaha", INT),
    ("take_home_pay", MONEY),
    ("flag_above_ump", INT),
)

FACT_RANGE_EVALUASI = _schema(
    ("id_range_evaluasi", BIGINT),
    ("prodi_sk", BIGINT),
    ("id_alumni", BIGINT),
    ("id_waktu", BIGINT),
    ("id_indikator_evaluasi", BIGINT),
    ("skor", INT),
)

FACT_MULTI_SELECT = _schema(
    ("id_multi_select", BIGINT),
    ("id_alumni", BIGINT),
    ("prodi_sk", BIGINT),
    ("id_waktu", BIGINT),
    ("id_indikator_evaluasi", BIGINT),
)

DIM_ALUMNI = _schema(
    ("id_alumni", BIGINT),
    ("nama", TEXT),
    ("nim", TEXT),
    ("tahun_lulus", TEXT),
    ("label_sumber_biaya", TEXT),
)

DIM_WAKTU = _schema(
    ("id_waktu", BIGINT),
    ("minggu_snapshot", TEXT),
    ("bulan_snapshot", TEXT),
    ("tahun_snapshot", TEXT),
    ("tanggal_refresh", TS),
)

DIM_PRODI = _schema(
    ("prodi_sk", BIGINT),
    ("id_prodi", BIGINT),
    ("jenjang", TEXT),
    ("jurusan", TEXT),
    ("nama_prodi", TEXT),
    ("kode_prodi", TEXT),
    ("valid_from", TS),
    ("valid_to", TS),
    ("flag_prodi", FLAG),
)

DIM_PERUSAHAAN = _schema(
    ("perusahaan_sk", BIGINT),
    ("id_perusahaan", TEXT),
    ("company_name", TEXT),
    ("label_jenis_perusahaan", TEXT),
    ("label_tingkat_instansi", TEXT),
    ("nama_kota", TEXT),
    ("nama_provinsi", TEXT),
    ("valid_from", TS),
    ("valid_to", TS),
    ("flag_perusahaan", FLAG),
)

DIM_WIRAUSAHA = _schema(
    ("wirausaha_sk", BIGINT),
    ("id_wirausaha", TEXT),
    ("nama_provinsi", TEXT),
    ("nama_kota", TEXT),
    ("jabatan", TEXT),
    ("label_tingkat_instansi", TEXT),
    ("valid_from", TS),
    ("valid_to", TS),
    ("flag_wirausaha", FLAG),
)

DIM_STUDI_LANJUT = _schema(
    ("id_studi_lanjut", BIGINT),
    ("perguruan_tinggi", TEXT),
    ("program_studi", TEXT),
    ("sumber_biaya", TEXT),
)

DIM_STATUS_ALUMNI = _schema(
    ("status_alumni_sk", BIGINT),
    ("id_status_alumni", TEXT),
    ("label", TEXT),
)

DIM_KESESUAIAN_BIDANG = _schema(
    ("kesesuaian_bidang_sk", BIGINT),
    ("id_kesesuaian_bidang", TEXT),
    ("label", TEXT),
)

DIM_INDIKATOR_EVALUASI = _schema(
    ("id_indikator_evaluasi", BIGINT),
    ("kode_field", TEXT),
    ("label_pertanyaan", TEXT),
    ("kategori_pertanyaan", TEXT),
    ("jenis_skala", TEXT),
    ("grup_gap", TEXT),
)

# Minimum wage per province and year; the warehouse keys it by ump_sk.
DIM_UMP = _schema(
    ("ump_sk", BIGINT),
    ("id_ump", BIGINT),
    ("tahun", TEXT),
    ("nama_provinsi", TEXT),
    ("nilai_ump", MONEY),
)

DIM_KESESUAIAN_LEVEL = _schema(
    ("kesesuaian_level_sk", BIGINT),
    ("id_kesesuaian_level", TEXT),
    ("label", TEXT),
)

# The survey database: questionnaires submitted in a week, and programmes, employers and
# businesses as they stand at its end. Both carry business keys.
SRC_RESPON = _schema(
    ("id_respon", BIGINT),
    ("waktu_isi", TS),
    ("nim", TEXT),
    ("nama", TEXT),
    ("tahun_lulus", TEXT),
    ("label_sumber_biaya", TEXT),
    ("id_prodi", BIGINT),
    ("id_status_alumni", TEXT),
    ("id_kesesuaian_bidang", TEXT),
    ("id_kesesuaian_level", TEXT),
    ("id_perusahaan", TEXT),
    ("id_wirausaha", TEXT),
    ("perguruan_tinggi", TEXT),
    ("program_studi", TEXT),
    ("sumber_biaya", TEXT),
    ("nama_provinsi", TEXT),
    ("masa_tunggu_bekerja", INT),
    ("bulan_sebelum_lulus", INT),
    ("bulan_sesudah_lulus", INT),
    ("masa_tunggu_wirausaha", INT),
    ("take_home_pay", MONEY),
)

SRC_MASTER = _schema(
    ("id_master", BIGINT),
    ("id_prodi", BIGINT),
    ("id_perusahaan", TEXT),
    ("id_wirausaha", TEXT),
    ("jenjang", TEXT),
    ("jurusan", TEXT),
    ("nama_prodi", TEXT),
    ("kode_prodi", TEXT),
    ("company_name", TEXT),
    ("label_jenis_perusahaan", TEXT),
    ("label_tingkat_instansi", TEXT),
    ("nama_kota", TEXT),
    ("nama_provinsi", TEXT),
    ("jabatan", TEXT),
)

SCHEMAS: dict[str, StructType] = {
    "fact_survei_alumni": FACT_SURVEI_ALUMNI,
    "fact_range_evaluasi": FACT_RANGE_EVALUASI,
    "fact_multi_select": FACT_MULTI_SELECT,
    "dim_alumni": DIM_ALUMNI,
    "dim_waktu": DIM_WAKTU,
    "dim_prodi": DIM_PRODI,
    "dim_perusahaan": DIM_PERUSAHAAN,
    "dim_wirausaha": DIM_WIRAUSAHA,
    "dim_studi_lanjut": DIM_STUDI_LANJUT,
    "dim_status_alumni": DIM_STATUS_ALUMNI,
    "dim_kesesuaian_bidang": DIM_KESESUAIAN_BIDANG,
    "dim_indikator_evaluasi": DIM_INDIKATOR_EVALUASI,
}

# Tables that only the weekly load and the wage flag read.
LOAD_SCHEMAS: dict[str, StructType] = {
    "dim_ump": DIM_UMP,
    "dim_kesesuaian_level": DIM_KESESUAIAN_LEVEL,
    "src_respon": SRC_RESPON,
    "src_master": SRC_MASTER,
}

# First column of each table: the fact row key or the dimension key.
KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in (SCHEMAS | LOAD_SCHEMAS).items()}

FACT_TABLES = ("fact_survei_alumni", "fact_range_evaluasi", "fact_multi_select")
DIMENSION_TABLES = tuple(name for name in SCHEMAS if name.startswith("dim_"))

# Tables whose rows sharing a key are exact copies of one another (reloads of the
# same batch), so a repeat can be dropped by key alone.
COPIES_BY_KEY = FACT_TABLES + ("dim_alumni",)

# Keys that every fact row holds.
ALWAYS_FILLED = ("id_alumni", "id_waktu")

# Dimensions whose size does not grow with the responses: the snapshot calendar, the
# programme list, answer-option lists, indicators and the further-study list.
FIXED_SIZE_TABLES = ("dim_waktu", "dim_prodi", "dim_status_alumni", "dim_kesesuaian_bidang",
                     "dim_indikator_evaluasi", "dim_studi_lanjut")

# What a weekly load writes: new rows of the first tables, changed and new rows of the second,
# all rows of the others.
LOADED_ROWS = ("fact_survei_alumni", "dim_alumni")
LOADED_CHANGES = ("dim_prodi", "dim_perusahaan", "dim_wirausaha")
LOADED_WHOLE = ("dim_studi_lanjut", "dim_waktu")
