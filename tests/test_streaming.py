import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from furlong.streaming import odds
from tests.helpers import frame


def test_last_prices_do_not_depend_on_order_repeats_or_stops(spark, tmp_path):
    """The announcements are made up: two runners of one race that starts at 15:00 in Japan, 06:00 UTC."""
    day, race = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), "2024010101010101"
    card = frame(spark, "kol_den1", [{"race_code_kol": race, "kaisai_nengappi": "20240101", "hasso_jikoku": "15:00"}])
    forecast = frame(spark, "races_uma_odds_kol", [{"RaceUmaCode": race + "01", "YosouTanOdds": "4.0"}, {"RaceUmaCode": race + "02", "YosouTanOdds": "0"}])
    told = [("01", "8.0", 5.0), ("01", "2.0", 5.9), ("01", "9.9", 6.0), ("02", "6.0", 5.5), ("02", "7.0", 7.0), ("03", "---", 4.0), ("04", "3.0", 8.0)]
    rows = [{"RaceUmaCode": race + r, "TanshoOdds": odds, "HappyoTsukihiJifun": day + dt.timedelta(hours=h)} for r, odds, h in told]
    work = str(tmp_path)
    assert odds.last_prices(spark, f"{work}/prices", forecast).count() == 0
    for batch in (rows[1::2], rows[::2], rows[:3]):
        frame(spark, "races_uma_odds_jvd_new", batch).write.mode("append").parquet(f"{work}/live")
        odds.follow_odds(spark, f"{work}/live", card, f"{work}/prices", f"{work}/checkpoint", max_files_per_trigger=1)
    got = {r[0][-2:]: tuple(r)[2:] for r in odds.last_prices(spark, f"{work}/prices", forecast).collect()}
    assert got == {"01": (2.0, 0.75, 0.5), "02": (6.0, 0.25, None), "03": (None, None, None)}
