from pyspark.sql import functions as F

from furlong.operators import  runner
from tests.helpers import frame, one


def den2(spark, rows):
    base = {"kaisai_nengappi": "20240301", "keibajo_code": "05", "kaisai_kaiji": "01", "kaisai_nichiji": "01",
            "race_num": "01", "umaban": "01", "ketto_toroku_bango": "h"}
    return frame(spark, "kol_den2", [{**base, **r} for r in rows])


def test_rotation_layoff(spark):
    df = den2(spark, [{"race_code_uma_kol": "a", "rotation2": "03"}])
    assert one(df.select(*runner.rotation_columns()), "rotation2_label", "zensou_kankaku") == ("3", "中1週")


def test_final_odds_sentinel(spark):
    df = frame(spark, "kol_sei2", [{"race_code_uma_kol": "a", "kakutei_chakujun": "00", "tansho_ninkijun": "34"}])
    got = one(df.select(*runner.final_odds_columns()), "kakutei_tansho_ninkijun", "kakutei_tansho_ninkijun_num", "tansho_ninkijun_num")
    assert got == ("00", 0, 34)


def test_place_payout_slot_rule(spark):
    res = {"fukusho1_umaban": "03", "fukusho1_haraimodoshikin": "110", "fukusho2_umaban": "05",
           "fukusho2_haraimodoshikin": "250", "fukusho3_umaban": "09", "fukusho3_haraimodoshikin": "480"}
    rows = [{"race_code_uma_kol": k, "kakutei_chakujun": k} for k in ["01", "02", "03", "04"]]
    df = frame(spark, "kol_sei2", rows).crossJoin(frame(spark, "kol_sei1", [{"race_code_kol": "r", **res}]).drop("race_code_kol"))
    got = [r[0] for r in df.orderBy("race_code_uma_kol").select(runner.payout_columns()[3]).collect()]
    assert got == [480, 480, 480, 0]


def test_finish_time(spark):
    df = frame(spark, "kol_sei2", [{"race_code_uma_kol": "a", "kakutei_chakujun": "01", "soha_time": "1345"}])
    assert one(df.select(*runner.finish_time_columns()), "soha_time_float", "soha_time_label") == (94.5, "1分34.5秒")


def test_margin_labels(spark):
    cases = [("02", "3", "2馬身1/2"), (None, "2", "クビ"), (None, None, None), ("x", "2", None), ("0", "2", "0馬身クビ")]
    rows = [{"race_code_uma_kol": str(i), "kakutei_chakujun": "01", "chakusa_code1": a, "chakusa_code2": b}
            for i, (a, b, _) in enumerate(cases)]
    df = frame(spark, "kol_sei2", rows)
    got = [r[0] for r in df.orderBy("race_code_uma_kol").select(runner.margin_columns()[2]).collect()]
    assert got == [c[2] for c in cases]


def test_latest_live_odds_one_per_runner(spark):
    import datetime as dt
    t1, t2 = dt.datetime(2024, 1, 1, 1, 0), dt.datetime(2024, 1, 1, 2, 0)
    odds = frame(spark, "races_uma_odds_jvd_new", [
        {"RaceUmaCode": "a", "TanshoNinkijun": "01", "TanshoOdds": "2.0", "HappyoTsukihiJifun": t1},
        {"RaceUmaCode": "a", "TanshoNinkijun": "02", "TanshoOdds": "3.0", "HappyoTsukihiJifun": t2},
        {"RaceUmaCode": "a", "TanshoNinkijun": "02", "TanshoOdds": "3.0", "HappyoTsukihiJifun": t2}])
    assert one(runner.latest_live_odds(odds), "TanshoNinkijun", "TanshoOdds") == ("02", "3.0")


def test_result_labels(spark):
    rows = [{"race_code_uma_kol": "a", "ijo_kubun_code1": "1", "ijo_kubun_code2": "06", "corner4_ichidori": "5", "record_flag": "1",
             "nyusen_juni": "07", "corner1_juni": "3", "corner2_juni": "12", "corner3_juni": "123", "corner4_juni": "x"},
            {"race_code_uma_kol": "b", "ijo_kubun_code1": "0", "ijo_kubun_code2": "6", "corner4_ichidori": "", "nyusen_juni": "x"}]
    got = frame(spark, "kol_sei2", rows).orderBy("race_code_uma_kol").select(*runner.result_label_columns()).collect()
    assert [tuple(r) for r in got] == [("落馬", "発走除外", "大外", "はい", 7, "03", "12", "12", "x"),
                                       (None, None, None, "いいえ", None, None, None, None, None)]
