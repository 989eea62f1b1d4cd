-- Last announcement before the start, the market's share of it and its move against the forecast.
WITH last AS (
  SELECT o.RaceUmaCode, o.HappyoTsukihiJifun AS announced_at, TRY_CAST(o.TanshoOdds AS DOUBLE) AS odds
  FROM races_uma_odds_jvd_new o JOIN kol_den1 c ON c.race_code_kol = substr(o.RaceUmaCode, 1, 16)
  WHERE o.HappyoTsukihiJifun < timezone('Asia/Tokyo', strptime(c.kaisai_nengappi || replace(c.hasso_jikoku, ':', ''), '%Y%m%d%H%M'))
  QUALIFY row_number() OVER (PARTITION BY o.RaceUmaCode ORDER BY o.HappyoTsukihiJifun DESC, o.TanshoNinkijun DESC NULLS LAST,
                             o.TanshoOdds DESC NULLS LAST) = 1)
SELECT RaceUmaCode, announced_at, odds AS sokuhou_tansho_odds_float,
       CASE WHEN odds > 0 THEN 1 / odds / sum(1 / odds) FILTER (odds > 0) OVER (PARTITION BY substr(RaceUmaCode, 1, 16)) END AS market_share,
       CASE WHEN odds > 0 AND TRY_CAST(f.YosouTanOdds AS DOUBLE) > 0 THEN odds / TRY_CAST(f.YosouTanOdds AS DOUBLE) END AS odds_move
FROM last LEFT JOIN races_uma_odds_kol f USING (RaceUmaCode)
