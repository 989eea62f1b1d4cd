"""Declared schemas of the raw racing sources.

Every source field is text (codes keep their leading zeros, numbers arrive as
text); only load audit columns, announcement instants and the job log carry
real types.  Sources are always read with these schemas, never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampType()


def _fields(*names: str, typed: dict | None = None) -> T.StructType:
    typed = typed or {}
    return T.StructType([T.StructField(n, typed.get(n, _S), True) for n in names])


# Workout slot field suffixes, in source order.
SLOT_PARTS = ["flag", "kijosha", "nengappi", "basho", "course", "babajotai", "8f", "7f", "6f",
              "5f", "4f", "3f", "1f", "ichidori", "ashiiro", "yajirushi", "reigai"]


def _slot_fields(k: int) -> list[str]:
    return [f"chokyo{k}_{p}" for p in SLOT_PARTS]

KOL_DEN1 = _fields(
    "race_code_kol", "kaisai_nengappi", "hasso_jikoku", "keibajo_code", "kaisai_kaiji",
    "kaisai_nichiji", "race_num", "kyori", "toroku_tosu", "torikeshi_tosu", "kyoso_joken_kubun",
    "kyoso_joken_age_limit", "grade_code", "heichi_shogai_kubun", "chuo_chiho_kubun", "jpn_flag",
    "bettei_barei_handicap_summary_code", "course_kubun", "pace", "kyosomei_15moji",
    "kyosomei_7moji", "bettei_barei_handicap_detail", "race_tanpyo",
)

KOL_DEN2 = _fields(
    "race_code_uma_kol", "kaisai_nengappi", "keibajo_code", "kaisai_kaiji", "kaisai_nichiji",
    "race_num", "umaban", "wakuban", "ketto_toroku_bango", "bamei", "seibetsu_code", "barei",
    "blinker_shiyo_kubun", "banushimei", "banushimei_ryakusho", "kyuyo_riyu",
    *[f"rotation{k}" for k in range(1, 9)],
    "futan_juryo", "rating", *[f"speed_shisu{k}" for k in range(1, 6)],
    "kishu_code", "kishumei", "kishumei_ryakusho", "kishu_tozai_shozoku_code", "kishu_minarai_code",
    "kishu_norikawari_kubun", "kishu_shozokubasho_code", "kishu_shozoku_chokyoshi_code",
    "chokyoshi_code", "chokyoshimei", "chokyoshimei_ryakusho", "chokyoshi_shozokubasho_code",
    "chokyoshi_tracen_kubun",
    *_slot_fields(1), *_slot_fields(2), *_slot_fields(3),
    "chokyo_awase", "chokyo_awase_flag", "chokyo_tanpyo", "chokyo_honsu_course",
    "chokyo_honsu_hanro", "chokyo_honsu_pool", "data_sakusei_ymd", "created", "modified",
    typed={"created": _TS, "modified": _TS},
)

KOL_SEI1 = _fields(
    "race_code_kol", "track_code1_dirtsiba", "track_code2_LRS", "track_code3_inout", "tenko_code",
    "babajotai_code", "pace",
    *[f"tansho{k}_{p}" for k in range(1, 4) for p in ("umaban", "haraimodoshikin")],
    *[f"fukusho{k}_{p}" for k in range(1, 6) for p in ("umaban", "haraimodoshikin")],
)

KOL_SEI2 = _fields(
    "race_code_uma_kol", "kakutei_chakujun", "nyusen_juni", "bataiju", "zogen_sa", "record_shisu",
    "record_flag", "tansho_ninkijun", "soha_time", "tansho_odds", "time_sa", "zenhan_3f",
    "kohan_3f", "corner4_ichidori", "ijo_kubun_code1", "ijo_kubun_code2", "chakusa_code1",
    "chakusa_code2", "corner1_juni", "corner2_juni", "corner3_juni", "corner4_juni",
)

KOL_KET = _fields(
    "ketto_toroku_bango_kol", "ketto1_f_hanshoku_toroku_bango", "ketto1_f_bamei",
    "ketto2_m_hanshoku_toroku_bango", "ketto2_m_bamei", "ketto5_mf_hanshoku_toroku_bango",
    "ketto5_mf_bamei",
)

KOL_COM1 = _fields("race_code_uma_kol", "comment_kishu_kyusha", "comment_next", "comment_last")

ODDS_FORECAST = _fields("RaceUmaCode", "YosouTanNinki", "YosouTanOdds")

ODDS_LIVE = _fields("RaceUmaCode", "TanshoNinkijun", "TanshoOdds", "HappyoTsukihiJifun",
                    typed={"HappyoTsukihiJifun": _TS})

JOB_LOG = _fields(
    "insert_id", "event_time", "resource_type", "method", "job_kind", "dataset_id", "table_id",
    "output_bytes", typed={"event_time": _TS, "output_bytes": T.LongType()},
)

SOURCES: dict[str, T.StructType] = {
    "kol_den1": KOL_DEN1,
    "kol_den2": KOL_DEN2,
    "kol_sei1": KOL_SEI1,
    "kol_sei2": KOL_SEI2,
    "kol_ket": KOL_KET,
    "kol_com1": KOL_COM1,
    "races_uma_odds_kol": ODDS_FORECAST,
    "races_uma_odds_jvd_new": ODDS_LIVE,
    "source_job_log": JOB_LOG,
}
