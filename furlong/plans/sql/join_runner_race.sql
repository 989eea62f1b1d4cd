-- Finishers left-joined to cards on the JV-Data race id.
WITH f AS (
  SELECT d.race_code_uma_kol,
         d.kaisai_nengappi || (CASE d.keibajo_code WHEN '08' THEN '01' WHEN '09' THEN '02' WHEN '06' THEN '03' WHEN '07' THEN '04' WHEN '04' THEN '05' WHEN '05' THEN '06' WHEN '02' THEN '07' WHEN '00' THEN '08' WHEN '01' THEN '09' WHEN '03' THEN '10' ELSE NULL END) || d.kaisai_kaiji || d.kaisai_nichiji || d.race_num AS race_code_jvd
  FROM kol_den2 d LEFT JOIN kol_sei2 s ON d.race_code_uma_kol = s.race_code_uma_kol
  WHERE (CASE WHEN regexp_matches(s.kakutei_chakujun, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(s.kakutei_chakujun) AS BIGINT) END) >= 1),
c AS (
  SELECT c.race_code_kol, c.kyori,
         c.kaisai_nengappi || (CASE c.keibajo_code WHEN '08' THEN '01' WHEN '09' THEN '02' WHEN '06' THEN '03' WHEN '07' THEN '04' WHEN '04' THEN '05' WHEN '05' THEN '06' WHEN '02' THEN '07' WHEN '00' THEN '08' WHEN '01' THEN '09' WHEN '03' THEN '10' ELSE NULL END) || c.kaisai_kaiji || c.kaisai_nichiji || c.race_num AS race_code_jvd
  FROM kol_den1 c)
SELECT f.race_code_uma_kol, f.race_code_jvd, c.race_code_kol, c.kyori
FROM f LEFT JOIN c ON f.race_code_jvd = c.race_code_jvd
