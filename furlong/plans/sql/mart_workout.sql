-- Long workout table: one row per entry and recorded slot.
SELECT race_code_uma_kol || '1' AS race_code_uma_chokyodatakubun_kol,
  race_code_uma_kol,
  kaisai_nengappi || (CASE keibajo_code WHEN '08' THEN '01' WHEN '09' THEN '02' WHEN '06' THEN '03' WHEN '07' THEN '04' WHEN '04' THEN '05' WHEN '05' THEN '06' WHEN '02' THEN '07' WHEN '00' THEN '08' WHEN '01' THEN '09' WHEN '03' THEN '10' ELSE NULL END) || kaisai_kaiji || kaisai_nichiji || race_num || umaban AS race_code_uma_jvd,
  substr(race_code_uma_kol, 1, 16) AS race_code_kol,
  kaisai_nengappi || (CASE keibajo_code WHEN '08' THEN '01' WHEN '09' THEN '02' WHEN '06' THEN '03' WHEN '07' THEN '04' WHEN '04' THEN '05' WHEN '05' THEN '06' WHEN '02' THEN '07' WHEN '00' THEN '08' WHEN '01' THEN '09' WHEN '03' THEN '10' ELSE NULL END) || kaisai_kaiji || kaisai_nichiji || race_num AS race_code_jvd,
  '1' AS chokyo_data_kubun,
  ketto_toroku_bango AS ketto_toroku_bango_kol,
  bamei,
  data_sakusei_ymd,
  (CASE WHEN regexp_matches(data_sakusei_ymd, '^[0-9]{8}$') THEN TRY_CAST(try_strptime(data_sakusei_ymd, '%Y%m%d') AS DATE) END) AS data_sakusei_date,
  chokyo1_flag AS chokyo_flag,
  CASE WHEN chokyo1_flag = '1' THEN 'はい' ELSE 'いいえ' END AS chokyo_flag_label,
  chokyo1_kijosha AS chokyo_kijosha,
  chokyo1_nengappi AS chokyo_nengappi,
  (CASE WHEN regexp_matches(chokyo1_nengappi, '^[0-9]{8}$') THEN TRY_CAST(try_strptime(chokyo1_nengappi, '%Y%m%d') AS DATE) END) AS chokyo_nengappi_date,
  chokyo1_basho AS chokyo_basho,
  chokyo1_course AS chokyo_course,
  CASE WHEN chokyo1_course = '坂' THEN '坂路' ELSE 'コース' END AS chokyo_course_kubun,
  COALESCE(chokyo1_basho, '') || COALESCE(chokyo1_course, '') AS chokyo_basho_course_label,
  chokyo1_babajotai AS chokyo_babajotai,
  CASE WHEN chokyo1_course = '坂' OR chokyo1_basho = 'プール' THEN chokyo1_6f END AS hanro_pool_kaisu,
  CASE WHEN chokyo1_course = '坂' OR chokyo1_basho = 'プール' THEN NULL ELSE chokyo1_8f END AS chokyo_8f,
  (CASE WHEN regexp_matches((CASE WHEN chokyo1_course = '坂' OR chokyo1_basho = 'プール' THEN NULL ELSE chokyo1_8f END), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim((CASE WHEN chokyo1_course = '坂' OR chokyo1_basho = 'プール' THEN NULL ELSE chokyo1_8f END)) AS DOUBLE) END) AS chokyo_8f_float,
  CASE WHEN chokyo1_course = '坂' OR chokyo1_basho = 'プール' THEN NULL ELSE chokyo1_7f END AS chokyo_7f,
  (CASE WHEN regexp_matches((CASE WHEN chokyo1_course = '坂' OR chokyo1_basho = 'プール' THEN NULL ELSE chokyo1_7f END), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim((CASE WHEN chokyo1_course = '坂' OR chokyo1_basho = 'プール' THEN NULL ELSE chokyo1_7f END)) AS DOUBLE) END) AS chokyo_7f_float,
  CASE WHEN chokyo1_course = '坂' OR chokyo1_basho = 'プール' THEN NULL ELSE chokyo1_6f END AS chokyo_6f,
  (CASE WHEN regexp_matches((CASE WHEN chokyo1_course = '坂' OR chokyo1_basho = 'プール' THEN NULL ELSE chokyo1_6f END), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim((CASE WHEN chokyo1_course = '坂' OR chokyo1_basho = 'プール' THEN NULL ELSE chokyo1_6f END)) AS DOUBLE) END) AS chokyo_6f_float,
  CASE WHEN chokyo1_basho = 'プール' THEN NULL ELSE chokyo1_5f END AS chokyo_5f,
  (CASE WHEN regexp_matches((CASE WHEN chokyo1_basho = 'プール' THEN NULL ELSE chokyo1_5f END), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim((CASE WHEN chokyo1_basho = 'プール' THEN NULL ELSE chokyo1_5f END)) AS DOUBLE) END) AS chokyo_5f_float,
  CASE WHEN chokyo1_basho = 'プール' THEN NULL ELSE chokyo1_4f END AS chokyo_4f,
  (CASE WHEN regexp_matches((CASE WHEN chokyo1_basho = 'プール' THEN NULL ELSE chokyo1_4f END), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim((CASE WHEN chokyo1_basho = 'プール' THEN NULL ELSE chokyo1_4f END)) AS DOUBLE) END) AS chokyo_4f_float,
  (CASE WHEN chokyo1_course = '坂' THEN chokyo1_4f WHEN chokyo1_basho = 'プール' THEN NULL ELSE chokyo1_3f END) AS chokyo_3f,
  (CASE WHEN regexp_matches((CASE WHEN chokyo1_course = '坂' THEN chokyo1_4f WHEN chokyo1_basho = 'プール' THEN NULL ELSE chokyo1_3f END), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim((CASE WHEN chokyo1_course = '坂' THEN chokyo1_4f WHEN chokyo1_basho = 'プール' THEN NULL ELSE chokyo1_3f END)) AS DOUBLE) END) AS chokyo_3f_float,
  round(CASE WHEN chokyo1_basho = 'プール' THEN NULL WHEN chokyo1_course = '坂' THEN (CASE WHEN regexp_matches(chokyo1_4f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo1_4f) AS DOUBLE) END) - ((CASE WHEN regexp_matches(chokyo1_5f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo1_5f) AS DOUBLE) END) - (CASE WHEN regexp_matches(chokyo1_4f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo1_4f) AS DOUBLE) END)) ELSE (CASE WHEN regexp_matches(chokyo1_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo1_3f) AS DOUBLE) END) - ((CASE WHEN regexp_matches(chokyo1_4f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo1_4f) AS DOUBLE) END) - (CASE WHEN regexp_matches(chokyo1_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo1_3f) AS DOUBLE) END)) END, 1) AS chokyo_2f_float,
  CASE WHEN chokyo1_basho = 'プール' THEN NULL ELSE chokyo1_1f END AS chokyo_1f,
  (CASE WHEN regexp_matches((CASE WHEN chokyo1_basho = 'プール' THEN NULL ELSE chokyo1_1f END), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim((CASE WHEN chokyo1_basho = 'プール' THEN NULL ELSE chokyo1_1f END)) AS DOUBLE) END) AS chokyo_1f_float,
  chokyo1_ichidori AS chokyo_ichidori,
  (CASE chokyo1_ichidori WHEN '1' THEN '①' WHEN '2' THEN '②' WHEN '3' THEN '③' WHEN '4' THEN '④' WHEN '5' THEN '⑤' WHEN '6' THEN '⑥' WHEN '7' THEN '⑦' WHEN '8' THEN '⑧' WHEN '9' THEN '⑨' ELSE NULL END) AS chokyo_ichidori_label,
  chokyo1_ashiiro AS chokyo_ashiiro,
  (CASE chokyo1_ashiiro WHEN '馬なり' THEN '馬なり' WHEN '馬ナリ' THEN '馬なり' WHEN '一 杯' THEN '一杯' WHEN '一杯' THEN '一杯' WHEN '強 め' THEN '強め' WHEN '強め' THEN '強め' WHEN '強目' THEN '強め' WHEN '末強め' THEN '末強め' WHEN '末強目' THEN '末強め' WHEN '直強め' THEN '直強め' WHEN '直強目' THEN '直強め' WHEN '叩一杯' THEN '叩一杯' WHEN '稍一杯' THEN '稍一杯' WHEN '末一杯' THEN '末一杯' WHEN '直一杯' THEN '直一杯' WHEN 'バテる' THEN 'バテる' WHEN '不明' THEN '不明' WHEN '不　明' THEN '不明' WHEN '不 明' THEN '不明' WHEN 'Ｇ前追' THEN 'G前追' WHEN '楽 走' THEN '楽走' WHEN '向正面' THEN '向正面' WHEN 'ササる' THEN 'ササる' WHEN '稍強め' THEN '稍強め' WHEN '止める' THEN '止める' WHEN 'バカ付' THEN 'バカ付' WHEN '引掛る' THEN '引掛る' WHEN '末抑え' THEN '末抑え' WHEN '直抑え' THEN '直抑え' WHEN '外逃げ' THEN '外逃げ' WHEN 'ヨレる' THEN 'ヨレる' ELSE NULL END) AS chokyo_ashiiro_label,
  chokyo1_yajirushi AS chokyo_yajirushi,
  (CASE chokyo1_yajirushi WHEN '1' THEN '↑' WHEN '2' THEN '→' WHEN '3' THEN '↓' WHEN '4' THEN '／' WHEN '5' THEN '＼' ELSE NULL END) AS chokyo_yajirushi_label,
  chokyo1_reigai AS chokyo_reigai,
  created,
  modified
FROM kol_den2 WHERE chokyo1_nengappi IS NOT NULL AND chokyo1_nengappi <> ''
UNION ALL
SELECT race_code_uma_kol || '2' AS race_code_uma_chokyodatakubun_kol,
  race_code_uma_kol,
  kaisai_nengappi || (CASE keibajo_code WHEN '08' THEN '01' WHEN '09' THEN '02' WHEN '06' THEN '03' WHEN '07' THEN '04' WHEN '04' THEN '05' WHEN '05' THEN '06' WHEN '02' THEN '07' WHEN '00' THEN '08' WHEN '01' THEN '09' WHEN '03' THEN '10' ELSE NULL END) || kaisai_kaiji || kaisai_nichiji || race_num || umaban AS race_code_uma_jvd,
  substr(race_code_uma_kol, 1, 16) AS race_code_kol,
  kaisai_nengappi || (CASE keibajo_code WHEN '08' THEN '01' WHEN '09' THEN '02' WHEN '06' THEN '03' WHEN '07' THEN '04' WHEN '04' THEN '05' WHEN '05' THEN '06' WHEN '02' THEN '07' WHEN '00' THEN '08' WHEN '01' THEN '09' WHEN '03' THEN '10' ELSE NULL END) || kaisai_kaiji || kaisai_nichiji || race_num AS race_code_jvd,
  '2' AS chokyo_data_kubun,
  ketto_toroku_bango AS ketto_toroku_bango_kol,
  bamei,
  data_sakusei_ymd,
  (CASE WHEN regexp_matches(data_sakusei_ymd, '^[0-9]{8}$') THEN TRY_CAST(try_strptime(data_sakusei_ymd, '%Y%m%d') AS DATE) END) AS data_sakusei_date,
  chokyo2_flag AS chokyo_flag,
  CASE WHEN chokyo2_flag = '1' THEN 'はい' ELSE 'いいえ' END AS chokyo_flag_label,
  chokyo2_kijosha AS chokyo_kijosha,
  chokyo2_nengappi AS chokyo_nengappi,
  (CASE WHEN regexp_matches(chokyo2_nengappi, '^[0-9]{8}$') THEN TRY_CAST(try_strptime(chokyo2_nengappi, '%Y%m%d') AS DATE) END) AS chokyo_nengappi_date,
  chokyo2_basho AS chokyo_basho,
  chokyo2_course AS chokyo_course,
  CASE WHEN chokyo2_course = '坂' THEN '坂路' ELSE 'コース' END AS chokyo_course_kubun,
  COALESCE(chokyo2_basho, '') || COALESCE(chokyo2_course, '') AS chokyo_basho_course_label,
  chokyo2_babajotai AS chokyo_babajotai,
  CASE WHEN chokyo2_course = '坂' OR chokyo2_basho = 'プール' THEN chokyo2_6f END AS hanro_pool_kaisu,
  CASE WHEN chokyo2_course = '坂' OR chokyo2_basho = 'プール' THEN NULL ELSE chokyo2_8f END AS chokyo_8f,
  (CASE WHEN regexp_matches((CASE WHEN chokyo2_course = '坂' OR chokyo2_basho = 'プール' THEN NULL ELSE chokyo2_8f END), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim((CASE WHEN chokyo2_course = '坂' OR chokyo2_basho = 'プール' THEN NULL ELSE chokyo2_8f END)) AS DOUBLE) END) AS chokyo_8f_float,
  CASE WHEN chokyo2_course = '坂' OR chokyo2_basho = 'プール' THEN NULL ELSE chokyo2_7f END AS chokyo_7f,
  (CASE WHEN regexp_matches((CASE WHEN chokyo2_course = '坂' OR chokyo2_basho = 'プール' THEN NULL ELSE chokyo2_7f END), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim((CASE WHEN chokyo2_course = '坂' OR chokyo2_basho = 'プール' THEN NULL ELSE chokyo2_7f END)) AS DOUBLE) END) AS chokyo_7f_float,
  CASE WHEN chokyo2_course = '坂' OR chokyo2_basho = 'プール' THEN NULL ELSE chokyo2_6f END AS chokyo_6f,
  (CASE WHEN regexp_matches((CASE WHEN chokyo2_course = '坂' OR chokyo2_basho = 'プール' THEN NULL ELSE chokyo2_6f END), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim((CASE WHEN chokyo2_course = '坂' OR chokyo2_basho = 'プール' THEN NULL ELSE chokyo2_6f END)) AS DOUBLE) END) AS chokyo_6f_float,
  CASE WHEN chokyo2_basho = 'プール' THEN NULL ELSE chokyo2_5f END AS chokyo_5f,
  (CASE WHEN regexp_matches((CASE WHEN chokyo2_basho = 'プール' THEN NULL ELSE chokyo2_5f END), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim((CASE WHEN chokyo2_basho = 'プール' THEN NULL ELSE chokyo2_5f END)) AS DOUBLE) END) AS chokyo_5f_float,
  CASE WHEN chokyo2_basho = 'プール' THEN NULL ELSE chokyo2_4f END AS chokyo_4f,
  (CASE WHEN regexp_matches((CASE WHEN chokyo2_basho = 'プール' THEN NULL ELSE chokyo2_4f END), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim((CASE WHEN chokyo2_basho = 'プール' THEN NULL ELSE chokyo2_4f END)) AS DOUBLE) END) AS chokyo_4f_float,
  (CASE WHEN chokyo2_course = '坂' THEN chokyo2_4f WHEN chokyo2_basho = 'プール' THEN NULL ELSE chokyo2_3f END) AS chokyo_3f,
  (CASE WHEN regexp_matches((CASE WHEN chokyo2_course = '坂' THEN chokyo2_4f WHEN chokyo2_basho = 'プール' THEN NULL ELSE chokyo2_3f END), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim((CASE WHEN chokyo2_course = '坂' THEN chokyo2_4f WHEN chokyo2_basho = 'プール' THEN NULL ELSE chokyo2_3f END)) AS DOUBLE) END) AS chokyo_3f_float,
  round(CASE WHEN chokyo2_basho = 'プール' THEN NULL WHEN chokyo2_course = '坂' THEN (CASE WHEN regexp_matches(chokyo2_4f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo2_4f) AS DOUBLE) END) - ((CASE WHEN regexp_matches(chokyo2_5f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo2_5f) AS DOUBLE) END) - (CASE WHEN regexp_matches(chokyo2_4f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo2_4f) AS DOUBLE) END)) ELSE (CASE WHEN regexp_matches(chokyo2_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo2_3f) AS DOUBLE) END) - ((CASE WHEN regexp_matches(chokyo2_4f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo2_4f) AS DOUBLE) END) - (CASE WHEN regexp_matches(chokyo2_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo2_3f) AS DOUBLE) END)) END, 1) AS chokyo_2f_float,
  CASE WHEN chokyo2_basho = 'プール' THEN NULL ELSE chokyo2_1f END AS chokyo_1f,
  (CASE WHEN regexp_matches((CASE WHEN chokyo2_basho = 'プール' THEN NULL ELSE chokyo2_1f END), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim((CASE WHEN chokyo2_basho = 'プール' THEN NULL ELSE chokyo2_1f END)) AS DOUBLE) END) AS chokyo_1f_float,
  chokyo2_ichidori AS chokyo_ichidori,
  (CASE chokyo2_ichidori WHEN '1' THEN '①' WHEN '2' THEN '②' WHEN '3' THEN '③' WHEN '4' THEN '④' WHEN '5' THEN '⑤' WHEN '6' THEN '⑥' WHEN '7' THEN '⑦' WHEN '8' THEN '⑧' WHEN '9' THEN '⑨' ELSE NULL END) AS chokyo_ichidori_label,
  chokyo2_ashiiro AS chokyo_ashiiro,
  (CASE chokyo2_ashiiro WHEN '馬なり' THEN '馬なり' WHEN '馬ナリ' THEN '馬なり' WHEN '一 杯' THEN '一杯' WHEN '一杯' THEN '一杯' WHEN '強 め' THEN '強め' WHEN '強め' THEN '強め' WHEN '強目' THEN '強め' WHEN '末強め' THEN '末強め' WHEN '末強目' THEN '末強め' WHEN '直強め' THEN '直強め' WHEN '直強目' THEN '直強め' WHEN '叩一杯' THEN '叩一杯' WHEN '稍一杯' THEN '稍一杯' WHEN '末一杯' THEN '末一杯' WHEN '直一杯' THEN '直一杯' WHEN 'バテる' THEN 'バテる' WHEN '不明' THEN '不明' WHEN '不　明' THEN '不明' WHEN '不 明' THEN '不明' WHEN 'Ｇ前追' THEN 'G前追' WHEN '楽 走' THEN '楽走' WHEN '向正面' THEN '向正面' WHEN 'ササる' THEN 'ササる' WHEN '稍強め' THEN '稍強め' WHEN '止める' THEN '止める' WHEN 'バカ付' THEN 'バカ付' WHEN '引掛る' THEN '引掛る' WHEN '末抑え' THEN '末抑え' WHEN '直抑え' THEN '直抑え' WHEN '外逃げ' THEN '外逃げ' WHEN 'ヨレる' THEN 'ヨレる' ELSE NULL END) AS chokyo_ashiiro_label,
  chokyo2_yajirushi AS chokyo_yajirushi,
  (CASE chokyo2_yajirushi WHEN '1' THEN '↑' WHEN '2' THEN '→' WHEN '3' THEN '↓' WHEN '4' THEN '／' WHEN '5' THEN '＼' ELSE NULL END) AS chokyo_yajirushi_label,
  chokyo2_reigai AS chokyo_reigai,
  created,
  modified
FROM kol_den2 WHERE chokyo2_nengappi IS NOT NULL AND chokyo2_nengappi <> ''
UNION ALL
SELECT race_code_uma_kol || '3' AS race_code_uma_chokyodatakubun_kol,
  race_code_uma_kol,
  kaisai_nengappi || (CASE keibajo_code WHEN '08' THEN '01' WHEN '09' THEN '02' WHEN '06' THEN '03' WHEN '07' THEN '04' WHEN '04' THEN '05' WHEN '05' THEN '06' WHEN '02' THEN '07' WHEN '00' THEN '08' WHEN '01' THEN '09' WHEN '03' THEN '10' ELSE NULL END) || kaisai_kaiji || kaisai_nichiji || race_num || umaban AS race_code_uma_jvd,
  substr(race_code_uma_kol, 1, 16) AS race_code_kol,
  kaisai_nengappi || (CASE keibajo_code WHEN '08' THEN '01' WHEN '09' THEN '02' WHEN '06' THEN '03' WHEN '07' THEN '04' WHEN '04' THEN '05' WHEN '05' THEN '06' WHEN '02' THEN '07' WHEN '00' THEN '08' WHEN '01' THEN '09' WHEN '03' THEN '10' ELSE NULL END) || kaisai_kaiji || kaisai_nichiji || race_num AS race_code_jvd,
  '3' AS chokyo_data_kubun,
  ketto_toroku_bango AS ketto_toroku_bango_kol,
  bamei,
  data_sakusei_ymd,
  (CASE WHEN regexp_matches(data_sakusei_ymd, '^[0-9]{8}$') THEN TRY_CAST(try_strptime(data_sakusei_ymd, '%Y%m%d') AS DATE) END) AS data_sakusei_date,
  chokyo3_flag AS chokyo_flag,
  CASE WHEN chokyo3_flag = '1' THEN 'はい' ELSE 'いいえ' END AS chokyo_flag_label,
  chokyo3_kijosha AS chokyo_kijosha,
  chokyo3_nengappi AS chokyo_nengappi,
  (CASE WHEN regexp_matches(chokyo3_nengappi, '^[0-9]{8}$') THEN TRY_CAST(try_strptime(chokyo3_nengappi, '%Y%m%d') AS DATE) END) AS chokyo_nengappi_date,
  chokyo3_basho AS chokyo_basho,
  chokyo3_course AS chokyo_course,
  CASE WHEN chokyo3_course = '坂' THEN '坂路' ELSE 'コース' END AS chokyo_course_kubun,
  COALESCE(chokyo3_basho, '') || COALESCE(chokyo3_course, '') AS chokyo_basho_course_label,
  chokyo3_babajotai AS chokyo_babajotai,
  CASE WHEN chokyo3_course = '坂' OR chokyo3_basho = 'プール' THEN chokyo3_6f END AS hanro_pool_kaisu,
  CASE WHEN chokyo3_course = '坂' OR chokyo3_basho = 'プール' THEN NULL ELSE chokyo3_8f END AS chokyo_8f,
  (CASE WHEN regexp_matches((CASE WHEN chokyo3_course = '坂' OR chokyo3_basho = 'プール' THEN NULL ELSE chokyo3_8f END), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim((CASE WHEN chokyo3_course = '坂' OR chokyo3_basho = 'プール' THEN NULL ELSE chokyo3_8f END)) AS DOUBLE) END) AS chokyo_8f_float,
  CASE WHEN chokyo3_course = '坂' OR chokyo3_basho = 'プール' THEN NULL ELSE chokyo3_7f END AS chokyo_7f,
  (CASE WHEN regexp_matches((CASE WHEN chokyo3_course = '坂' OR chokyo3_basho = 'プール' THEN NULL ELSE chokyo3_7f END), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim((CASE WHEN chokyo3_course = '坂' OR chokyo3_basho = 'プール' THEN NULL ELSE chokyo3_7f END)) AS DOUBLE) END) AS chokyo_7f_float,
  CASE WHEN chokyo3_course = '坂' OR chokyo3_basho = 'プール' THEN NULL ELSE chokyo3_6f END AS chokyo_6f,
  (CASE WHEN regexp_matches((CASE WHEN chokyo3_course = '坂' OR chokyo3_basho = 'プール' THEN NULL ELSE chokyo3_6f END), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim((CASE WHEN chokyo3_course = '坂' OR chokyo3_basho = 'プール' THEN NULL ELSE chokyo3_6f END)) AS DOUBLE) END) AS chokyo_6f_float,
  CASE WHEN chokyo3_basho = 'プール' THEN NULL ELSE chokyo3_5f END AS chokyo_5f,
  (CASE WHEN regexp_matches((CASE WHEN chokyo3_basho = 'プール' THEN NULL ELSE chokyo3_5f END), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim((CASE WHEN chokyo3_basho = 'プール' THEN NULL ELSE chokyo3_5f END)) AS DOUBLE) END) AS chokyo_5f_float,
  CASE WHEN chokyo3_basho = 'プール' THEN NULL ELSE chokyo3_4f END AS chokyo_4f,
  (CASE WHEN regexp_matches((CASE WHEN chokyo3_basho = 'プール' THEN NULL ELSE chokyo3_4f END), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim((CASE WHEN chokyo3_basho = 'プール' THEN NULL ELSE chokyo3_4f END)) AS DOUBLE) END) AS chokyo_4f_float,
  (CASE WHEN chokyo3_course = '坂' THEN chokyo3_4f WHEN chokyo3_basho = 'プール' THEN NULL ELSE chokyo3_3f END) AS chokyo_3f,
  (CASE WHEN regexp_matches((CASE WHEN chokyo3_course = '坂' THEN chokyo3_4f WHEN chokyo3_basho = 'プール' THEN NULL ELSE chokyo3_3f END), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim((CASE WHEN chokyo3_course = '坂' THEN chokyo3_4f WHEN chokyo3_basho = 'プール' THEN NULL ELSE chokyo3_3f END)) AS DOUBLE) END) AS chokyo_3f_float,
  round(CASE WHEN chokyo3_basho = 'プール' THEN NULL WHEN chokyo3_course = '坂' THEN (CASE WHEN regexp_matches(chokyo3_4f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo3_4f) AS DOUBLE) END) - ((CASE WHEN regexp_matches(chokyo3_5f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo3_5f) AS DOUBLE) END) - (CASE WHEN regexp_matches(chokyo3_4f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo3_4f) AS DOUBLE) END)) ELSE (CASE WHEN regexp_matches(chokyo3_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo3_3f) AS DOUBLE) END) - ((CASE WHEN regexp_matches(chokyo3_4f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo3_4f) AS DOUBLE) END) - (CASE WHEN regexp_matches(chokyo3_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo3_3f) AS DOUBLE) END)) END, 1) AS chokyo_2f_float,
  CASE WHEN chokyo3_basho = 'プール' THEN NULL ELSE chokyo3_1f END AS chokyo_1f,
  (CASE WHEN regexp_matches((CASE WHEN chokyo3_basho = 'プール' THEN NULL ELSE chokyo3_1f END), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim((CASE WHEN chokyo3_basho = 'プール' THEN NULL ELSE chokyo3_1f END)) AS DOUBLE) END) AS chokyo_1f_float,
  chokyo3_ichidori AS chokyo_ichidori,
  (CASE chokyo3_ichidori WHEN '1' THEN '①' WHEN '2' THEN '②' WHEN '3' THEN '③' WHEN '4' THEN '④' WHEN '5' THEN '⑤' WHEN '6' THEN '⑥' WHEN '7' THEN '⑦' WHEN '8' THEN '⑧' WHEN '9' THEN '⑨' ELSE NULL END) AS chokyo_ichidori_label,
  chokyo3_ashiiro AS chokyo_ashiiro,
  (CASE chokyo3_ashiiro WHEN '馬なり' THEN '馬なり' WHEN '馬ナリ' THEN '馬なり' WHEN '一 杯' THEN '一杯' WHEN '一杯' THEN '一杯' WHEN '強 め' THEN '強め' WHEN '強め' THEN '強め' WHEN '強目' THEN '強め' WHEN '末強め' THEN '末強め' WHEN '末強目' THEN '末強め' WHEN '直強め' THEN '直強め' WHEN '直強目' THEN '直強め' WHEN '叩一杯' THEN '叩一杯' WHEN '稍一杯' THEN '稍一杯' WHEN '末一杯' THEN '末一杯' WHEN '直一杯' THEN '直一杯' WHEN 'バテる' THEN 'バテる' WHEN '不明' THEN '不明' WHEN '不　明' THEN '不明' WHEN '不 明' THEN '不明' WHEN 'Ｇ前追' THEN 'G前追' WHEN '楽 走' THEN '楽走' WHEN '向正面' THEN '向正面' WHEN 'ササる' THEN 'ササる' WHEN '稍強め' THEN '稍強め' WHEN '止める' THEN '止める' WHEN 'バカ付' THEN 'バカ付' WHEN '引掛る' THEN '引掛る' WHEN '末抑え' THEN '末抑え' WHEN '直抑え' THEN '直抑え' WHEN '外逃げ' THEN '外逃げ' WHEN 'ヨレる' THEN 'ヨレる' ELSE NULL END) AS chokyo_ashiiro_label,
  chokyo3_yajirushi AS chokyo_yajirushi,
  (CASE chokyo3_yajirushi WHEN '1Loop' THEN '↑' WHEN '2' THEN '→' WHEN '3' THEN '↓' WHEN '4' THEN '／' WHEN '5' THEN '＼' ELSE NULL END) AS chokyo_yajirushi_label,
  chokyo3_reigai AS chokyo_reigai,
  created,
  modified
FROM kol_den2 WHERE chokyo3_nengappi IS NOT NULL AND chokyo3_nengappi <> ''
