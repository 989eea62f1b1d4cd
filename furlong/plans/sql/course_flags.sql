-- Five course-shape flags per card row (result left-joined).
SELECT d.race_code_kol,
  CASE WHEN d.bettei_barei_handicap_summary_code IN ('00', '01') THEN 'はい' ELSE 'いいえ' END AS juryo_handicap_flag,
  CASE WHEN d.keibajo_code IN ('08','09','06','03') AND (CASE WHEN regexp_matches(d.kyori, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(d.kyori) AS BIGINT) END) >= 1700 THEN 'はい' ELSE 'いいえ' END AS keibajo_komawari_curve4_flag,
  CASE WHEN (d.keibajo_code = '04' AND (CASE WHEN regexp_matches(d.kyori, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(d.kyori) AS BIGINT) END) >= 2100) OR (d.keibajo_code = '02' AND (CASE WHEN regexp_matches(d.kyori, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(d.kyori) AS BIGINT) END) >= 1800) OR (d.keibajo_code IN ('01','00','07') AND ((s.track_code1_dirtsiba = '0' AND (CASE WHEN regexp_matches(d.kyori, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(d.kyori) AS BIGINT) END) >= 1800) OR (s.track_code1_dirtsiba = '1' AND (CASE WHEN regexp_matches(d.kyori, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(d.kyori) AS BIGINT) END) >= 2000))) THEN 'はい' ELSE 'いいえ' END AS keibajo_omawari_curve4_flag,
  CASE WHEN (d.keibajo_code IN ('01','00','07') AND (s.track_code1_dirtsiba = '0' OR s.track_code3_inout = '0')) OR d.keibajo_code IN ('05','03','06','08','09') THEN 'はい' ELSE 'いいえ' END AS keibajo_straight_short_flag,
  CASE WHEN (d.keibajo_code = '04' AND s.track_code1_dirtsiba = '1') OR (d.keibajo_code IN ('01','07') AND s.track_code1_dirtsiba = '1' AND s.track_code3_inout = '1') THEN 'はい' ELSE 'いいえ' END AS keibajo_straight_long_flag
FROM kol_den1 d LEFT JOIN kol_sei1 s ON d.race_code_kol = s.race_code_kol
