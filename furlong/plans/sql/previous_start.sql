-- Previous start per horse.
WITH base AS (
  SELECT d.race_code_uma_kol, d.ketto_toroku_bango, s.bataiju,
    strptime(d.kaisai_nengappi || replace(c.hasso_jikoku, ':', ''), '%Y%m%d%H%M') AS hasso_date,
    (CASE WHEN regexp_matches(c.kyori, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(c.kyori) AS BIGINT) END) AS kyori,
    (CASE WHEN (CASE WHEN regexp_matches(c.kyori, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(c.kyori) AS BIGINT) END) <= 1399 THEN '短距離' WHEN (CASE WHEN regexp_matches(c.kyori, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(c.kyori) AS BIGINT) END) BETWEEN 1400 AND 1699 THEN 'マイル'
            WHEN (CASE WHEN regexp_matches(c.kyori, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(c.kyori) AS BIGINT) END) BETWEEN 1700 AND 2099 THEN '中距離' WHEN (CASE WHEN regexp_matches(c.kyori, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(c.kyori) AS BIGINT) END) >= 2100 THEN '長距離' END) AS kyori_kubun,
    CASE r.track_code1_dirtsiba WHEN '1' THEN '芝' WHEN '0' THEN 'ダ' END AS surface
  FROM kol_den2 d
  LEFT JOIN kol_den1 c ON substr(d.race_code_uma_kol, 1, 16) = c.race_code_kol
  LEFT JOIN kol_sei1 r ON substr(d.race_code_uma_kol, 1, 16) = r.race_code_kol
  LEFT JOIN kol_sei2 s ON d.race_code_uma_kol = s.race_code_uma_kol),
prev AS (
  SELECT *,
    lag(bataiju) OVER w AS bataiju_zensou, lag(kyori) OVER w AS kyori_zensou,
    lag(kyori_kubun) OVER w AS kyori_kubun_zensou, lag(surface) OVER w AS track_code1_label_dirtsiba_zensou
  FROM base
  WINDOW w AS (PARTITION BY ketto_toroku_bango ORDER BY hasso_date ASC NULLS FIRST, race_code_uma_kol ASC NULLS FIRST))
SELECT race_code_uma_kol, ketto_toroku_bango, bataiju_zensou, kyori_zensou, kyori_kubun_zensou, track_code1_label_dirtsiba_zensou
FROM prev
