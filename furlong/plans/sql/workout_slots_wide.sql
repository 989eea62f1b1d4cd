-- The three workout slots side by side.
SELECT race_code_uma_kol,
  chokyo1_flag AS chokyo1_flag,
  CASE WHEN chokyo1_flag = '1' THEN 'はい' ELSE 'いいえ' END AS chokyo1_flag_label,
  chokyo1_kijosha AS chokyo1_kijosha,
  chokyo1_nengappi AS chokyo1_nengappi,
  (CASE WHEN regexp_matches(chokyo1_nengappi, '^[0-9]{8}$') THEN TRY_CAST(try_strptime(chokyo1_nengappi, '%Y%m%d') AS DATE) END) AS chokyo1_nengappi_date,
  chokyo1_basho AS chokyo1_basho,
  chokyo1_course AS chokyo1_course,
  CASE WHEN chokyo1_course = '坂' THEN '坂路' WHEN chokyo1_course = 'Ｐ' OR chokyo1_course = 'P' THEN 'ポリトラック' WHEN chokyo1_basho = 'プール' THEN 'プール' ELSE 'コース' END AS chokyo1_course_kubun,
  COALESCE(chokyo1_basho, '') || COALESCE(chokyo1_course, '') AS chokyo1_basho_course_label,
  chokyo1_babajotai AS chokyo1_babajotai,
  CASE WHEN chokyo1_basho = 'プール' OR chokyo1_course = '坂' THEN (CASE WHEN regexp_matches(regexp_replace(chokyo1_6f, '[^0-9]', '', 'g'), '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(regexp_replace(chokyo1_6f, '[^0-9]', '', 'g')) AS BIGINT) END) END AS chokyo1_hanro_pool_kaisu_int,
  CASE WHEN chokyo1_basho = 'プール' OR chokyo1_course = '坂' THEN NULL ELSE chokyo1_8f END AS chokyo1_8f,
  CASE WHEN chokyo1_basho = 'プール' OR chokyo1_course = '坂' THEN NULL ELSE (CASE WHEN regexp_matches(chokyo1_8f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo1_8f) AS DOUBLE) END) END AS chokyo1_8f_float,
  CASE WHEN chokyo1_basho = 'プール' OR chokyo1_course = '坂' THEN NULL ELSE chokyo1_7f END AS chokyo1_7f,
  CASE WHEN chokyo1_basho = 'プール' OR chokyo1_course = '坂' THEN NULL ELSE (CASE WHEN regexp_matches(chokyo1_7f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo1_7f) AS DOUBLE) END) END AS chokyo1_7f_float,
  CASE WHEN chokyo1_basho = 'プール' OR chokyo1_course = '坂' THEN NULL ELSE chokyo1_6f END AS chokyo1_6f,
  CASE WHEN chokyo1_basho = 'プール' OR chokyo1_course = '坂' THEN NULL ELSE (CASE WHEN regexp_matches(chokyo1_6f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo1_6f) AS DOUBLE) END) END AS chokyo1_6f_float,
  CASE WHEN chokyo1_basho = 'プール' THEN NULL ELSE chokyo1_5f END AS chokyo1_5f,
  CASE WHEN chokyo1_basho = 'プール' THEN NULL ELSE (CASE WHEN regexp_matches(chokyo1_5f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo1_5f) AS DOUBLE) END) END AS chokyo1_5f_float,
  CASE WHEN chokyo1_basho = 'プール' THEN NULL ELSE chokyo1_4f END AS chokyo1_4f,
  CASE WHEN chokyo1_basho = 'プール' THEN NULL ELSE (CASE WHEN regexp_matches(chokyo1_4f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo1_4f) AS DOUBLE) END) END AS chokyo1_4f_float,
  CASE WHEN chokyo1_course = '坂' THEN chokyo1_4f WHEN chokyo1_basho = 'プール' THEN NULL ELSE chokyo1_3f END AS chokyo1_3f,
  CASE WHEN chokyo1_course = '坂' THEN (CASE WHEN regexp_matches(chokyo1_4f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo1_4f) AS DOUBLE) END) WHEN chokyo1_basho = 'プール' THEN NULL ELSE (CASE WHEN regexp_matches(chokyo1_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo1_3f) AS DOUBLE) END) END AS chokyo1_3f_float,
  round(CASE WHEN chokyo1_basho = 'プール' THEN NULL WHEN chokyo1_course = '坂' THEN (CASE WHEN regexp_matches(chokyo1_4f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo1_4f) AS DOUBLE) END) - ((CASE WHEN regexp_matches(chokyo1_5f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo1_5f) AS DOUBLE) END) - (CASE WHEN regexp_matches(chokyo1_4f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo1_4f) AS DOUBLE) END)) ELSE (CASE WHEN regexp_matches(chokyo1_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo1_3f) AS DOUBLE) END) - ((CASE WHEN regexp_matches(chokyo1_4f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo1_4f) AS DOUBLE) END) - (CASE WHEN regexp_matches(chokyo1_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo1_3f) AS DOUBLE) END)) END, 1) AS chokyo1_2f_float,
  chokyo1_1f AS chokyo1_1f,
  CASE WHEN chokyo1_basho = 'プール' THEN NULL ELSE (CASE WHEN regexp_matches(chokyo1_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo1_1f) AS DOUBLE) END) END AS chokyo1_1f_float,
  chokyo1_ichidori AS chokyo1_ichidori,
  (CASE chokyo1_ichidori WHEN '1' THEN '①' WHEN '2' THEN '②' WHEN '3' THEN '③' WHEN '4' THEN '④' WHEN '5' THEN '⑤' WHEN '6' THEN '⑥' WHEN '7' THEN '⑦' WHEN '8' THEN '⑧' WHEN '9' THEN '⑨' ELSE chokyo1_ichidori END) AS chokyo1_ichidori_label,
  chokyo1_ashiiro AS chokyo1_ashiiro,
  (CASE chokyo1_ashiiro WHEN '馬なり' THEN '馬なり' WHEN '馬ナリ' THEN '馬なり' WHEN '一 杯' THEN '一杯' WHEN '一杯' THEN '一杯' WHEN '強 め' THEN '強め' WHEN '強め' THEN '強め' WHEN '強目' THEN '強め' WHEN '末強め' THEN '末強め' WHEN '末強目' THEN '末強め' WHEN '直強め' THEN '直強め' WHEN '直強目' THEN '強め' WHEN '叩一杯' THEN '叩一杯' WHEN '稍一杯' THEN '稍一杯' WHEN '末一杯' THEN '末一杯' WHEN '直一杯' THEN '直一杯' WHEN 'バテる' THEN 'バテる' WHEN '不明' THEN '不明' WHEN '不　明' THEN '不明' WHEN '不 明' THEN '不明' WHEN 'Ｇ前追' THEN 'G前追' WHEN '楽 走' THEN '楽走' WHEN '向正面' THEN '向正面' WHEN 'ササる' THEN 'ササる' WHEN '稍強め' THEN '稍強め' WHEN '止める' THEN '止める' WHEN 'バカ付' THEN 'バカ付' WHEN '引掛る' THEN '引掛る' WHEN '末抑え' THEN '末抑え' WHEN '直抑え' THEN '直抑え' WHEN '外逃げ' THEN '外逃げ' WHEN 'ヨレる' THEN 'ヨレる' ELSE chokyo1_ashiiro END) AS chokyo1_ashiiro_label,
  chokyo1_yajirushi AS chokyo1_yajirushi,
  (CASE chokyo1_yajirushi WHEN '1' THEN '一変(↑)' WHEN '2' THEN '平行(→)' WHEN '3' THEN '下降(↓)' WHEN '4' THEN '良化(／)' WHEN '5' THEN '下降気味(＼)' ELSE NULL END) AS chokyo1_yajirushi_label,
  chokyo1_reigai AS chokyo1_reigai,
  chokyo2_flag AS chokyo2_flag,
  CASE WHEN chokyo2_flag = '1' THEN 'はい' ELSE 'いいえ' END AS chokyo2_flag_label,
  chokyo2_kijosha AS chokyo2_kijosha,
  chokyo2_nengappi AS chokyo2_nengappi,
  (CASE WHEN regexp_matches(chokyo2_nengappi, '^[0-9]{8}$') THEN TRY_CAST(try_strptime(chokyo2_nengappi, '%Y%m%d') AS DATE) END) AS chokyo2_nengappi_date,
  chokyo2_basho AS chokyo2_basho,
  chokyo2_course AS chokyo2_course,
  CASE WHEN chokyo2_course = '坂' THEN '坂路' WHEN chokyo2_course = 'Ｐ' OR chokyo2_course = 'P' THEN 'ポリトラック' WHEN chokyo2_basho = 'プール' THEN 'プール' ELSE 'コース' END AS chokyo2_course_kubun,
  COALESCE(chokyo2_basho, '') || COALESCE(chokyo2_course, '') AS chokyo2_basho_course_label,
  chokyo2_babajotai AS chokyo2_babajotai,
  CASE WHEN chokyo2_basho = 'プール' OR chokyo2_course = '坂' THEN (CASE WHEN regexp_matches(regexp_replace(chokyo2_6f, '[^0-9]', '', 'g'), '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(regexp_replace(chokyo2_6f, '[^0-9]', '', 'g')) AS BIGINT) END) END AS chokyo2_hanro_pool_kaisu_int,
  CASE WHEN chokyo2_basho = 'プール' OR chokyo2_course = '坂' THEN NULL ELSE chokyo2_8f END AS chokyo2_8f,
  CASE WHEN chokyo2_basho = 'プール' OR chokyo2_course = '坂' THEN NULL ELSE (CASE WHEN regexp_matches(chokyo2_8f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo2_8f) AS DOUBLE) END) END AS chokyo2_8f_float,
  CASE WHEN chokyo2_basho = 'プール' OR chokyo2_course = '坂' THEN NULL ELSE chokyo2_7f END AS chokyo2_7f,
  CASE WHEN chokyo2_basho = 'プール' OR chokyo2_course = '坂' THEN NULL ELSE (CASE WHEN regexp_matches(chokyo2_7f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo2_7f) AS DOUBLE) END) END AS chokyo2_7f_float,
  CASE WHEN chokyo2_basho = 'プール' OR chokyo2_course = '坂' THEN NULL ELSE chokyo2_6f END AS chokyo2_6f,
  CASE WHEN chokyo2_basho = 'プール' OR chokyo2_course = '坂' THEN NULL ELSE (CASE WHEN regexp_matches(chokyo2_6f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo2_6f) AS DOUBLE) END) END AS chokyo2_6f_float,
  CASE WHEN chokyo2_basho = 'プール' THEN NULL ELSE chokyo2_5f END AS chokyo2_5f,
  CASE WHEN chokyo2_basho = 'プール' THEN NULL ELSE (CASE WHEN regexp_matches(chokyo2_5f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo2_5f) AS DOUBLE) END) END AS chokyo2_5f_float,
  CASE WHEN chokyo2_basho = 'プール' THEN NULL ELSE chokyo2_4f END AS chokyo2_4f,
  CASE WHEN chokyo2_basho = 'プール' THEN NULL ELSE (CASE WHEN regexp_matches(chokyo2_4f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo2_4f) AS DOUBLE) END) END AS chokyo2_4f_float,
  CASE WHEN chokyo2_course = '坂' THEN chokyo2_4f WHEN chokyo2_basho = 'プール' THEN NULL ELSE chokyo2_3f END AS chokyo2_3f,
  CASE WHEN chokyo2_course = '坂' THEN (CASE WHEN regexp_matches(chokyo2_4f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo2_4f) AS DOUBLE) END) WHEN chokyo2_basho = 'プール' THEN NULL ELSE (CASE WHEN regexp_matches(chokyo2_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo2_3f) AS DOUBLE) END) END AS chokyo2_3f_float,
  round(CASE WHEN chokyo2_basho = 'プール' THEN NULL WHEN chokyo2_course = '坂' THEN (CASE WHEN regexp_matches(chokyo2_4f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo2_4f) AS DOUBLE) END) - ((CASE WHEN regexp_matches(chokyo2_5f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo2_5f) AS DOUBLE) END) - (CASE WHEN regexp_matches(chokyo2_4f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo2_4f) AS DOUBLE) END)) ELSE (CASE WHEN regexp_matches(chokyo2_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo2_3f) AS DOUBLE) END) - ((CASE WHEN regexp_matches(chokyo2_4f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo2_4f) AS DOUBLE) END) - (CASE WHEN regexp_matches(chokyo2_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo2_3f) AS DOUBLE) END)) END, 1) AS chokyo2_2f_float,
  chokyo2_1f AS chokyo2_1f,
  CASE WHEN chokyo2_basho = 'プール' THEN NULL ELSE (CASE WHEN regexp_matches(chokyo2_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo2_1f) AS DOUBLE) END) END AS chokyo2_1f_float,
  chokyo2_ichidori AS chokyo2_ichidori,
  (CASE chokyo2_ichidori WHEN '1' THEN '①' WHEN '2' THEN '②' WHEN '3' THEN '③' WHEN '4' THEN '④' WHEN '5' THEN '⑤' WHEN '6' THEN '⑥' WHEN '7' THEN '⑦' WHEN '8' THEN '⑧' WHEN '9' THEN '⑨' ELSE chokyo2_ichidori END) AS chokyo2_ichidori_label,
  chokyo2_ashiiro AS chokyo2_ashiiro,
  (CASE chokyo2_ashiiro WHEN '馬なり' THEN '馬なり' WHEN '馬ナリ' THEN '馬なり' WHEN '一 杯' THEN '一杯' WHEN '一杯' THEN '一杯' WHEN '強 め' THEN '強め' WHEN '強め' THEN '強め' WHEN '強目' THEN '強め' WHEN '末強め' THEN '末強め' WHEN '末強目' THEN '末強め' WHEN '直強め' THEN '直強め' WHEN '直強目' THEN '直強め' WHEN '叩一杯' THEN '叩一杯' WHEN '稍一杯' THEN '稍一杯' WHEN '末一杯' THEN '末一杯' WHEN '直一杯' THEN '直一杯' WHEN 'バテる' THEN 'バテる' WHEN '不明' THEN '不明' WHEN '不　明' THEN '不明' WHEN '不 明' THEN '不明' WHEN 'Ｇ前追' THEN 'G前追' WHEN '楽 走' THEN '楽走' WHEN '向正面' THEN '向正面' WHEN 'ササる' THEN 'ササる' WHEN '稍強め' THEN '稍強め' WHEN '止める' THEN '止める' WHEN 'バカ付' THEN 'バカ付' WHEN '引掛る' THEN '引掛る' WHEN '末抑え' THEN '末抑え' WHEN '直抑え' THEN '直抑え' WHEN '外逃げ' THEN '外逃げ' WHEN 'ヨレる' THEN 'ヨレる' ELSE chokyo2_ashiiro END) AS chokyo2_ashiiro_label,
  chokyo2_yajirushi AS chokyo2_yajirushi,
  (CASE chokyo2_yajirushi WHEN '1' THEN '一変(↑)' WHEN '2' THEN '平行(→)' WHEN '3' THEN '下降(↓)' WHEN '4' THEN '良化(／)' WHEN '5' THEN '下降気味(＼)' ELSE NULL END) AS chokyo2_yajirushi_label,
  chokyo2_reigai AS chokyo2_reigai,
  chokyo3_flag AS chokyo3_flag,
  CASE WHEN chokyo3_flag = '1' THEN 'はい' ELSE 'いいえ' END AS chokyo3_flag_label,
  chokyo3_kijosha AS chokyo3_kijosha,
  chokyo3_nengappi AS chokyo3_nengappi,
  (CASE WHEN regexp_matches(chokyo3_nengappi, '^[0-9]{8}$') THEN TRY_CAST(try_strptime(chokyo3_nengappi, '%Y%m%d') AS DATE) END) AS chokyo3_nengappi_date,
  chokyo3_basho AS chokyo3_basho,
  chokyo3_course AS chokyo3_course,
  CASE WHEN chokyo3_course = '坂' THEN '坂路' WHEN chokyo3_course = 'Ｐ' OR chokyo3_course = 'P' THEN 'ポリトラック' WHEN chokyo3_basho = 'プール' THEN 'プール' ELSE 'コース' END AS chokyo3_course_kubun,
  COALESCE(chokyo3_basho, '') || COALESCE(chokyo3_course, '') AS chokyo3_basho_course_label,
  chokyo3_babajotai AS chokyo3_babajotai,
  CASE WHEN chokyo3_basho = 'プール' OR chokyo3_course = '坂' THEN (CASE WHEN regexp_matches(regexp_replace(chokyo3_6f, '[^0-9]', '', 'g'), '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(regexp_replace(chokyo3_6f, '[^0-9]', '', 'g')) AS BIGINT) END) END AS chokyo3_hanro_pool_kaisu_int,
  CASE WHEN chokyo3_basho = 'プール' OR chokyo3_course = '坂' THEN NULL ELSE chokyo3_8f END AS chokyo3_8f,
  CASE WHEN chokyo3_basho = 'プール' OR chokyo3_course = '坂' THEN NULL ELSE (CASE WHEN regexp_matches(chokyo3_8f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo3_8f) AS DOUBLE) END) END AS chokyo3_8f_float,
  CASE WHEN chokyo3_basho = 'プール' OR chokyo3_course = '坂' THEN NULL ELSE chokyo3_7f END AS chokyo3_7f,
  CASE WHEN chokyo3_basho = 'プール' OR chokyo3_course = '坂' THEN NULL ELSE (CASE WHEN regexp_matches(chokyo3_7f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo3_7f) AS DOUBLE) END) END AS chokyo3_7f_float,
  CASE WHEN chokyo3_basho = 'プール' OR chokyo3_course = '坂' THEN NULL ELSE chokyo3_6f END AS chokyo3_6f,
  CASE WHEN chokyo3_basho = 'プール' OR chokyo3_course = '坂' THEN NULL ELSE (CASE WHEN regexp_matches(chokyo3_6f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo3_6f) AS DOUBLE) END) END AS chokyo3_6f_float,
  CASE WHEN chokyo3_basho = 'プール' THEN NULL ELSE chokyo3_5f END AS chokyo3_5f,
  CASE WHEN chokyo3_basho = 'プール' THEN NULL ELSE (CASE WHEN regexp_matches(chokyo3_5f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo3_5f) AS DOUBLE) END) END AS chokyo3_5f_float,
  CASE WHEN chokyo3_basho = 'プール' THEN NULL ELSE chokyo3_4f END AS chokyo3_4f,
  CASE WHEN chokyo3_basho = 'プール' THEN NULL ELSE (CASE WHEN regexp_matches(chokyo3_4f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo3_4f) AS DOUBLE) END) END AS chokyo3_4f_float,
  CASE WHEN chokyo3_course = '坂' THEN chokyo3_4f WHEN chokyo3_basho = 'プール' THEN NULL ELSE chokyo3_3f END AS chokyo3_3f,
  CASE WHEN chokyo3_course = '坂' THEN (CASE WHEN regexp_matches(chokyo3_4f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo3_4f) AS DOUBLE) END) WHEN chokyo3_basho = 'プール' THEN NULL ELSE (CASE WHEN regexp_matches(chokyo3_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo3_3f) AS DOUBLE) END) END AS chokyo3_3f_float,
  round(CASE WHEN chokyo3_basho = 'プール' THEN NULL WHEN chokyo3_course = '坂' THEN (CASE WHEN regexp_matches(chokyo3_4f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo3_4f) AS DOUBLE) END) - ((CASE WHEN regexp_matches(chokyo3_5f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo3_5f) AS DOUBLE) END) - (CASE WHEN regexp_matches(chokyo3_4f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo3_4f) AS DOUBLE) END)) ELSE (CASE WHEN regexp_matches(chokyo3_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo3_3f) AS DOUBLE) END) - ((CASE WHEN regexp_matches(chokyo3_4f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo3_4f) AS DOUBLE) END) - (CASE WHEN regexp_matches(chokyo3_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo3_3f) AS DOUBLE) END)) END, 1) AS chokyo3_2f_float,
  chokyo3_1f AS chokyo3_1f,
  CASE WHEN chokyo3_basho = 'プール' THEN NULL ELSE (CASE WHEN regexp_matches(chokyo3_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(chokyo3_1f) AS DOUBLE) END) END AS chokyo3_1f_float,
  chokyo3_ichidori AS chokyo3_ichidori,
  (CASE chokyo3_ichidori WHEN '1' THEN '①' WHEN '2' THEN '②' WHEN '3' THEN '③' WHEN '4' THEN '④' WHEN '5' THEN '⑤' WHEN '6' THEN '⑥' WHEN '7' THEN '⑦' WHEN '8' THEN '⑧' WHEN '9' THEN '⑨' ELSE chokyo3_ichidori END) AS chokyo3_ichidori_label,
  chokyo3_ashiiro AS chokyo3_ashiiro,
  (CASE chokyo3_ashiiro WHEN '馬なり' THEN '馬なり' WHEN '馬ナリ' THEN '馬なり' WHEN '一 杯' THEN '一杯' WHEN '一杯' THEN '一杯' WHEN '強 め' THEN '強め' WHEN '強め' THEN '強め' WHEN '強目' THEN '強め' WHEN '末強め' THEN '末強め' WHEN '末強目' THEN '末強め' WHEN '直強め' THEN '直強め' WHEN '直強目' THEN '直強め' WHEN '叩一杯' THEN '叩一杯' WHEN '稍一杯' THEN '稍一杯' WHEN '末一杯' THEN '末一杯' WHEN '直一杯' THEN '直一杯' WHEN 'バテる' THEN 'バテる' WHEN '不明' THEN '不明' WHEN '不　明' THEN '不明' WHEN '不 明' THEN '不明' WHEN 'Ｇ前追' THEN 'G前追' WHEN '楽 走' THEN '楽走' WHEN '向正面' THEN '向正面' WHEN 'ササる' THEN 'ササる' WHEN '稍強め' THEN '稍強め' WHEN '止める' THEN '止める' WHEN 'バカ付' THEN 'バカ付' WHEN '引掛る' THEN '引掛る' WHEN '末抑え' THEN '末抑え' WHEN '直抑え' THEN '直抑え' WHEN '外逃げ' THEN '外逃げ' WHEN 'ヨレる' THEN 'ヨレる' ELSE chokyo3_ashiiro END) AS chokyo3_ashiiro_label,
  chokyo3_yajirushi AS chokyo3_yajirushi,
  (CASE chokyo3_yajirushi WHEN '1' THEN '一変(↑)' WHEN '2' THEN '平行(→)' WHEN '3' THEN '下降(↓)' WHEN '4' THEN '良化(／)' WHEN '5' THEN '下降気味(＼)' ELSE NULL END) AS chokyo3_yajirushi_label,
  chokyo3_reigai AS chokyo3_reigai
FROM kol_den2
