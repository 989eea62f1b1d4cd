from pyspark.sql import functions as F

from furlong.functions.columns import parse_int
from furlong.operators import race
from furlong.plans import marts
from tests.helpers import frame, one


def card(spark, **kw):
    base = {"race_code_kol": "2024010705010211", "kaisai_nengappi": "20240107", "hasso_jikoku": "15:30",
            "keibajo_code": "05", "kaisai_kaiji": "01", "kaisai_nichiji": "02", "race_num": "11"}
    base.update(kw)
    return frame(spark, "kol_den1", [base])


def test_venue_ids_central_venue(spark):
    df = card(spark)
    assert one(df.select(*race.venue_columns()), "keibajo_code_jvd", "keibajo_name", "race_code_jvd") == \
        ("06", "中山", "2024010706010211")


def test_unknown_venue_gives_null_ids(spark):
    df = card(spark, keibajo_code="42")
    assert one(df.select(*race.venue_columns()), "keibajo_code_jvd", "keibajo_name", "race_code_jvd") == (None, None, None)
    # exact text: ' 5' and '5' are not '05'
    df = card(spark, keibajo_code="5")
    assert one(df.select(*race.venue_columns()), "keibajo_code_jvd") == (None,)


def test_race_name_open_class_with_grade(spark):
    df = card(spark, kyoso_joken_kubun="00004", kyosomei_15moji="試験杯", grade_code="2")
    assert one(df.select(race.race_name().alias("n")), "n") == ("試験杯(GⅢ)",)
    df = card(spark, kyoso_joken_kubun="00004", kyosomei_15moji=None, grade_code="2")
    assert one(df.select(race.race_name().alias("n")), "n") == (None,)


def test_race_name_jump_age_class(spark):
    df = card(spark, kyoso_joken_kubun="00003", heichi_shogai_kubun="1", kyoso_joken_age_limit="5")
    assert one(df.select(race.race_name().alias("n")), "n") == ("障害3歳以上未勝利",)
    df = card(spark, kyoso_joken_kubun=None)
    assert one(df.select(race.race_name().alias("n")), "n") == ("",)


def test_distance_classes(spark):
    rows = [{"race_code_kol": str(i), "kyori": k} for i, k in enumerate(["1399", "1400", "1700", "2100", "abc", " 1800 ", "1,800", ""])]
    df = frame(spark, "kol_den1", rows)
    got = [r[0] for r in df.orderBy("race_code_kol").select(race.distance_class(parse_int("kyori"))).collect()]
    assert got == ["短距離", "マイル", "中距離", "長距離", None, "中距離", None, None]


def test_start_time_and_null(spark):
    df = card(spark)
    ts, day = one(df.select(*race.start_columns()), "hasso_date", "hasso_day")
    assert str(ts) == "2024-01-07 15:30:00" and str(day) == "2024-01-07"
    df = card(spark, hasso_jikoku=None)
    assert one(df.select(*race.start_columns()), "hasso_date") == (None,)


def test_course_flags_null_counts_false(spark):
    c = card(spark, keibajo_code="04", kyori="2400", bettei_barei_handicap_summary_code="02")
    res = frame(spark, "kol_sei1", [{"race_code_kol": "2024010705010211", "track_code1_dirtsiba": "1"}])
    df = race.join_race_result(c, res).select(*race.course_flag_columns(parse_int("kyori")))
    assert one(df, "*") == ("いいえ", "いいえ", "はい", "いいえ", "はい")


def test_schedule_one_row_per_day(spark):
    rows = [{"race_code_kol": f"x{i}", "kaisai_nengappi": "20240107"} for i in range(3)]
    s = marts.mart_schedule(frame(spark, "kol_den1", rows))
    r = s.collect()
    assert len(r) == 1 and r[0]["year"] == "2024" and r[0]["month_day"] == "0107"
    assert str(r[0]["period2_end"]) == "2024-01-07 23:59:59"
    assert r[0]["created"] == r[0]["modified"]
