-- Entries with every live-odds announcement.
SELECT d.race_code_uma_kol,
  (CASE WHEN regexp_matches(o.TanshoNinkijun, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(o.TanshoNinkijun) AS BIGINT) END) AS sokuhou_tansho_ninkijun_num,
  (CASE WHEN regexp_matches(o.TanshoOdds, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(o.TanshoOdds) AS DOUBLE) END) AS sokuhou_tansho_odds_float,
  strftime(o.HappyoTsukihiJifun AT TIME ZONE 'Asia/Tokyo', '%H:%M') AS sokuhou_happyo_tsukihi_jifun
FROM kol_den2 d LEFT JOIN races_uma_odds_jvd_new o ON o.RaceUmaCode = d.race_code_uma_kol
