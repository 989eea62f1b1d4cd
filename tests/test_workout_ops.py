from pyspark.sql import functions as F

from furlong.operators import workout
from furlong.plans import marts
from tests.helpers import frame, one

HILL = {"chokyo1_flag": "1", "chokyo1_basho": "栗東", "chokyo1_course": "坂", "chokyo1_6f": "2回",
        "chokyo1_5f": "53.0", "chokyo1_4f": "38.5", "chokyo1_3f": "25.0", "chokyo1_1f": "12.3",
        "chokyo1_nengappi": "20240103"}


def entry(spark, **kw):
    base = {"race_code_uma_kol": "202401070501021101", "kaisai_nengappi": "20240107", "keibajo_code": "05",
            "kaisai_kaiji": "01", "kaisai_nichiji": "02", "race_num": "11", "umaban": "01",
            "ketto_toroku_bango": "h1"}
    base.update(kw)
    return frame(spark, "kol_den2", [base])


def selected(df):
    return workout.with_selected_slot(df)


def test_first_flagged_slot_is_taken_whole(spark):
    df = selected(entry(spark, chokyo1_flag="0", chokyo2_flag="1", chokyo3_flag="1",
                        chokyo2_kijosha=None, chokyo3_kijosha="助手", chokyo2_basho="美南"))
    assert one(df, "chokyo_slot", "chokyo_kijosha", "chokyo_basho") == (2, None, "美南")


def test_no_flag_gives_nulls_and_plain_course(spark):
    df = selected(entry(spark, chokyo1_flag="0"))
    got = one(df.select("chokyo_slot", *workout.workout_course_columns()), "*")
    assert got[0] is None and got[1] == "コース" and got[2] == "" and got[5] == "いいえ"


def test_hill_selected_layout(spark):
    df = selected(entry(spark, **HILL)).select(*workout.workout_time_columns())
    r = df.collect()[0]
    assert r["chokyo_hanro_pool_kaisu_int"] == 2
    assert (r["chokyo_4f"], r["chokyo_3f"], r["chokyo_2f_float"]) == ("53.0", "38.5", 25.0)
    assert r["chokyo_8f"] is None and r["chokyo_6f"] == "2回" and r["chokyo_1f_float"] == 12.3


def test_hill_long_layout(spark):
    w = marts.mart_workout(entry(spark, **HILL)).collect()[0]
    assert (w["chokyo_4f_float"], w["chokyo_3f_float"], w["chokyo_2f_float"]) == (38.5, 38.5, 24.0)
    assert w["hanro_pool_kaisu"] == "2回" and w["chokyo_course_kubun"] == "坂路"


def test_hill_laps_and_pattern(spark):
    df = selected(entry(spark, **HILL))
    laps = one(df.select(*workout.workout_lap_columns()), "chokyo_lap_4f", "chokyo_lap_3f", "chokyo_lap_2f", "chokyo_lap_5f")
    assert laps == (14.5, 13.5, 12.7, None)
    assert one(df.select(workout.lap_pattern_column()), "*")[0].startswith("A2")


def test_wood_laps(spark):
    df = selected(entry(spark, chokyo1_flag="1", chokyo1_basho="栗東", chokyo1_course="CW",
                        chokyo1_4f="52.0", chokyo1_3f="37.5", chokyo1_1f="11.6"))
    assert one(df.select(*workout.workout_time_columns()), "chokyo_2f_float") == (23.0,)
    assert one(df.select(*workout.workout_lap_columns()), "chokyo_lap_4f", "chokyo_lap_3f", "chokyo_lap_2f") == (14.5, 14.5, 11.4)


def test_lap_pattern_uses_double_arithmetic(spark):
    df = selected(entry(spark, chokyo1_flag="1", chokyo1_basho="栗東", chokyo1_course="坂",
                        chokyo1_3f="24.4", chokyo1_1f="12.4"))
    assert one(df.select(workout.lap_pattern_column()), "*")[0].startswith("B3")


def test_pool_blanks_times(spark):
    df = selected(entry(spark, chokyo1_flag="1", chokyo1_basho="プール", chokyo1_6f="3回", chokyo1_1f="12.0"))
    r = df.select(*workout.workout_time_columns(), *workout.workout_lap_columns()).collect()[0]
    assert r["chokyo_hanro_pool_kaisu_int"] == 3 and r["chokyo_1f"] == "12.0" and r["chokyo_1f_float"] is None
    assert r["chokyo_lap_2f"] is None and r["chokyo_4f"] is None


def test_unpivot_keeps_dated_slots_and_slot3_arrow_quirk(spark):
    df = entry(spark, chokyo1_nengappi="20240101", chokyo2_nengappi="", chokyo3_nengappi="20240102",
               chokyo1_yajirushi="1", chokyo3_yajirushi="1")
    rows = sorted(marts.mart_workout(df).collect(), key=lambda r: r["chokyo_data_kubun"])
    assert [r["chokyo_data_kubun"] for r in rows] == ["1", "3"]
    assert rows[0]["chokyo_yajirushi_label"] == "↑" and rows[1]["chokyo_yajirushi_label"] is None
    assert rows[0]["race_code_uma_chokyodatakubun_kol"] == "2024010705010211011"


def test_wide_slot1_effort_quirk(spark):
    df = entry(spark, chokyo1_ashiiro="直強目", chokyo2_ashiiro="直強目")
    assert one(df.select(*workout.workout_slots_wide_columns()), "chokyo1_ashiiro_label", "chokyo2_ashiiro_label") == ("強め", "直強め")


def test_rider_kind_and_jockey_match(spark):
    # made-up rider name, with the trailing ideographic space the feed sometimes carries
    df = selected(entry(spark, chokyo1_flag="1", chokyo1_kijosha="試験騎手　", kishumei_ryakusho=" 試験騎手"))
    assert one(df.select(*workout.workout_rider_columns()), "*") == ("騎手", "はい")


def slots(spark, rows):
    """Entries a, b, c, ... whose first slot is the selected one and holds the given parts."""
    base = {"kaisai_nengappi": "20240107", "keibajo_code": "05", "kaisai_kaiji": "01", "kaisai_nichiji": "02",
            "race_num": "11", "umaban": "01", "ketto_toroku_bango": "h1", "chokyo1_flag": "1"}
    return selected(frame(spark, "kol_den2", [
        {**base, "race_code_uma_kol": chr(97 + i), **{f"chokyo1_{k}": v for k, v in r.items()}} for i, r in enumerate(rows)]))


def values(df, *columns):
    return [tuple(r)[1:] for r in df.select("race_code_uma_kol", *columns).orderBy("race_code_uma_kol").collect()]


def test_lap_patterns(spark):
    # last furlong, last two furlongs, pattern
    cases = [("11.9", "24.0", "A3:終い1F11秒台の加速ラップ"), ("12.5", "24.4", "B3:2F11秒台減速ラップ"),
             ("12.5", "25.0", "C1:2F1F同タイム"), ("12.0", "24.9", "A2:終い2F各12秒台の加速ラップ"),
             ("12.9", "25.0", "B2:終い2F各12秒台の減速ラップ"), ("12.9", "26.0", "A1:終い1Fのみ12秒台の加速ラップ"),
             ("13.5", "26.0", "B1:2Fのみ12秒台の減速ラップ"), ("13.5", "27.5", None), (None, "25.0", None), ("12.5", "x", None)]
    hill = [{"basho": "美南", "course": "坂", "1f": a, "3f": b} for a, b, _ in cases]
    elsewhere = [{"basho": "函館", "course": "坂", "1f": "11.9", "3f": "24.0"},
                 {"basho": "栗東", "course": "CW", "1f": "11.9", "3f": "24.0"}]
    got = values(slots(spark, hill + elsewhere), workout.lap_pattern_column())
    assert [g for g, in got] == [*(c for *_, c in cases), None, None]


def test_wood_bands(spark):
    cases = [(("70.0", "56.0", "12.5"), ("70.0～", "56.0～", "12.5～")),
             (("69.9", "55.9", "12.4"), ("68.0～69.9", "54.0～55.9", "12.0～12.4")),
             (("66.0", "52.0", "11.5"), ("66.0～67.9", "52.0～53.9", "11.5～11.9")),
             (("64.0", "50.0", "11.0"), ("64.0～65.9", "50.0～51.9", "11.0～11.4")),
             (("63.9", "49.9", "10.9"), (None, None, None)), ((None, "x", ""), (None, None, None))]
    rows = [{"basho": "美南", "course": "Ｗ", "5f": a, "4f": b, "1f": c} for (a, b, c), _ in cases]
    other = {"basho": "美南", "course": "CW", "5f": "70.0", "4f": "56.0", "1f": "12.5"}
    got = values(slots(spark, [*rows, other]), *workout.workout_band_columns())
    assert got == [*((*want, None) for _, want in cases), (None,) * 4]


def test_hill_bands_have_gaps(spark):
    cases = [("57.9", "56.0～57.9"), ("55.95", None), ("54.0", "54.0～55.9"), ("53.9", "52.0～53.9"), ("50.0", "50.0～51.9"),
             ("49.9", None), ("58.0", None), (None, None)]
    rows = [{"basho": "栗東", "course": "坂", "5f": t} for t, _ in cases]
    assert values(slots(spark, rows), *workout.workout_band_columns()) == [(None, None, None, want) for _, want in cases]


def test_laps_lack_what_was_not_timed(spark):
    rows = [{"basho": "栗東", "course": "CW", "8f": "110.0", "7f": "95.5", "6f": "81.0", "5f": "66.4", "4f": "52.0"},
            {"basho": "栗東", "course": "坂", "8f": "110.0", "7f": "95.5", "5f": "53.0", "3f": "25.0"}]
    assert values(slots(spark, rows), *workout.workout_lap_columns()) == [
        (14.5, 14.5, 14.6, 14.4, None, None, None), (None,) * 7]
