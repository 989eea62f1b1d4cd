-- One row per entry and recorded workout slot.
WITH u AS (SELECT race_code_uma_kol, '1' AS k, kaisai_nengappi, keibajo_code, kaisai_kaiji, kaisai_nichiji, race_num, umaban, ketto_toroku_bango, bamei, chokyo1_nengappi AS nengappi, data_sakusei_ymd FROM kol_den2 WHERE chokyo1_nengappi IS NOT NULL AND chokyo1_nengappi <> '' UNION ALL SELECT race_code_uma_kol, '2' AS k, kaisai_nengappi, keibajo_code, kaisai_kaiji, kaisai_nichiji, race_num, umaban, ketto_toroku_bango, bamei, chokyo2_nengappi AS nengappi, data_sakusei_ymd FROM kol_den2 WHERE chokyo2_nengappi IS NOT NULL AND chokyo2_nengappi <> '' UNION ALL SELECT race_code_uma_kol, '3' AS k, kaisai_nengappi, keibajo_code, kaisai_kaiji, kaisai_nichiji, race_num, umaban, ketto_toroku_bango, bamei, chokyo3_nengappi AS nengappi, data_sakusei_ymd FROM kol_den2 WHERE chokyo3_nengappi IS NOT NULL AND chokyo3_nengappi <> '')
SELECT race_code_uma_kol || k AS race_code_uma_chokyodatakubun_kol, race_code_uma_kol, k AS chokyo_data_kubun,
  substr(race_code_uma_kol, 1, 16) AS race_code_kol,
  kaisai_nengappi || (CASE keibajo_code WHEN '08' THEN '01' WHEN '09' THEN '02' WHEN '06' THEN '03' WHEN '07' THEN '04' WHEN '04' THEN '05' WHEN '05' THEN '06' WHEN '02' THEN '07' WHEN '00' THEN '08' WHEN '01' THEN '09' WHEN '03' THEN '10' ELSE NULL END) || kaisai_kaiji || kaisai_nichiji || race_num AS race_code_jvd,
  kaisai_nengappi || (CASE keibajo_code WHEN '08' THEN '01' WHEN '09' THEN '02' WHEN '06' THEN '03' WHEN '07' THEN '04' WHEN '04' THEN '05' WHEN '05' THEN '06' WHEN '02' THEN '07' WHEN '00' THEN '08' WHEN '01' THEN '09' WHEN '03' THEN '10' ELSE NULL END) || kaisai_kaiji || kaisai_nichiji || race_num || umaban AS race_code_uma_jvd,
  ketto_toroku_bango AS ketto_toroku_bango_kol, bamei, nengappi AS chokyo_nengappi,
  (CASE WHEN regexp_matches(data_sakusei_ymd, '^[0-9]{8}$') THEN TRY_CAST(try_strptime(data_sakusei_ymd, '%Y%m%d') AS DATE) END) AS data_sakusei_date
FROM u
