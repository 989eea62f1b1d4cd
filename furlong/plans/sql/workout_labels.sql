-- Labels of the selected workout.
WITH sel AS (
  SELECT *,
    CAST(CASE WHEN chokyo1_flag = '1' THEN 1 WHEN chokyo2_flag = '1' THEN 2 WHEN chokyo3_flag = '1' THEN 3 END AS INTEGER) AS s_slot,
    CASE WHEN chokyo1_flag = '1' THEN chokyo1_flag WHEN chokyo2_flag = '1' THEN chokyo2_flag WHEN chokyo3_flag = '1' THEN chokyo3_flag END AS s_flag,
    CASE WHEN chokyo1_flag = '1' THEN chokyo1_kijosha WHEN chokyo2_flag = '1' THEN chokyo2_kijosha WHEN chokyo3_flag = '1' THEN chokyo3_kijosha END AS s_kijosha,
    CASE WHEN chokyo1_flag = '1' THEN chokyo1_nengappi WHEN chokyo2_flag = '1' THEN chokyo2_nengappi WHEN chokyo3_flag = '1' THEN chokyo3_nengappi END AS s_nengappi,
    CASE WHEN chokyo1_flag = '1' THEN chokyo1_basho WHEN chokyo2_flag = '1' THEN chokyo2_basho WHEN chokyo3_flag = '1' THEN chokyo3_basho END AS s_basho,
    CASE WHEN chokyo1_flag = '1' THEN chokyo1_course WHEN chokyo2_flag = '1' THEN chokyo2_course WHEN chokyo3_flag = '1' THEN chokyo3_course END AS s_course,
    CASE WHEN chokyo1_flag = '1' THEN chokyo1_babajotai WHEN chokyo2_flag = '1' THEN chokyo2_babajotai WHEN chokyo3_flag = '1' THEN chokyo3_babajotai END AS s_babajotai,
    CASE WHEN chokyo1_flag = '1' THEN chokyo1_8f WHEN chokyo2_flag = '1' THEN chokyo2_8f WHEN chokyo3_flag = '1' THEN chokyo3_8f END AS s_8f,
    CASE WHEN chokyo1_flag = '1' THEN chokyo1_7f WHEN chokyo2_flag = '1' THEN chokyo2_7f WHEN chokyo3_flag = '1' THEN chokyo3_7f END AS s_7f,
    CASE WHEN chokyo1_flag = '1' THEN chokyo1_6f WHEN chokyo2_flag = '1' THEN chokyo2_6f WHEN chokyo3_flag = '1' THEN chokyo3_6f END AS s_6f,
    CASE WHEN chokyo1_flag = '1' THEN chokyo1_5f WHEN chokyo2_flag = '1' THEN chokyo2_5f WHEN chokyo3_flag = '1' THEN chokyo3_5f END AS s_5f,
    CASE WHEN chokyo1_flag = '1' THEN chokyo1_4f WHEN chokyo2_flag = '1' THEN chokyo2_4f WHEN chokyo3_flag = '1' THEN chokyo3_4f END AS s_4f,
    CASE WHEN chokyo1_flag = '1' THEN chokyo1_3f WHEN chokyo2_flag = '1' THEN chokyo2_3f WHEN chokyo3_flag = '1' THEN chokyo3_3f END AS s_3f,
    CASE WHEN chokyo1_flag = '1' THEN chokyo1_1f WHEN chokyo2_flag = '1' THEN chokyo2_1f WHEN chokyo3_flag = '1' THEN chokyo3_1f END AS s_1f,
    CASE WHEN chokyo1_flag = '1' THEN chokyo1_ichidori WHEN chokyo2_flag = '1' THEN chokyo2_ichidori WHEN chokyo3_flag = '1' THEN chokyo3_ichidori END AS s_ichidori,
    CASE WHEN chokyo1_flag = '1' THEN chokyo1_ashiiro WHEN chokyo2_flag = '1' THEN chokyo2_ashiiro WHEN chokyo3_flag = '1' THEN chokyo3_ashiiro END AS s_ashiiro,
    CASE WHEN chokyo1_flag = '1' THEN chokyo1_yajirushi WHEN chokyo2_flag = '1' THEN chokyo2_yajirushi WHEN chokyo3_flag = '1' THEN chokyo3_yajirushi END AS s_yajirushi,
    CASE WHEN chokyo1_flag = '1' THEN chokyo1_reigai WHEN chokyo2_flag = '1' THEN chokyo2_reigai WHEN chokyo3_flag = '1' THEN chokyo3_reigai END AS s_reigai
  FROM kol_den2)
SELECT race_code_uma_kol,
  (CASE s_ichidori WHEN '1' THEN '①' WHEN '2' THEN '②' WHEN '3' THEN '③' WHEN '4' THEN '④' WHEN '5' THEN '⑤' WHEN '6' THEN '⑥' WHEN '7' THEN '⑦' WHEN '8' THEN '⑧' WHEN '9' THEN '⑨' ELSE s_ichidori END) AS chokyo_ichidori_label,
  (CASE s_ashiiro WHEN '馬なり' THEN '馬なり' WHEN '馬ナリ' THEN '馬なり' WHEN '一 杯' THEN '一杯' WHEN '一杯' THEN '一杯' WHEN '強 め' THEN '強め' WHEN '強め' THEN '強め' WHEN '強目' THEN '強め' WHEN '末強め' THEN '末強め' WHEN '末強目' THEN '末強め' WHEN '直強め' THEN '直強め' WHEN '直強目' THEN '直強め' WHEN '叩一杯' THEN '叩一杯' WHEN '稍一杯' THEN '稍一杯' WHEN '末一杯' THEN '末一杯' WHEN '直一杯' THEN '直一杯' WHEN 'バテる' THEN 'バテる' WHEN '不明' THEN '不明' WHEN '不　明' THEN '不明' WHEN '不 明' THEN '不明' WHEN 'Ｇ前追' THEN 'G前追' WHEN '楽 走' THEN '楽走' WHEN '向正面' THEN '向正面' WHEN 'ササる' THEN 'ササる' WHEN '稍強め' THEN '稍強め' WHEN '止める' THEN '止める' WHEN 'バカ付' THEN 'バカ付' WHEN '引掛る' THEN '引掛る' WHEN '末抑え' THEN '末抑え' WHEN '直抑え' THEN '直抑え' WHEN '外逃げ' THEN '外逃げ' WHEN 'ヨレる' THEN 'ヨレる' ELSE s_ashiiro END) AS chokyo_ashiiro_label,
  (CASE s_yajirushi WHEN '1' THEN '一変(↑)' WHEN '2' THEN '平行(→)' WHEN '3' THEN '下降(↓)' WHEN '4' THEN '良化(／)' WHEN '5' THEN '下降気味(＼)' ELSE NULL END) AS chokyo_yajirushi_label,
  (CASE chokyo_awase_flag WHEN '1' THEN '調教2の併せ' WHEN '2' THEN '調教3の併せ' ELSE NULL END) AS chokyo_awase_flag_label,
  (CASE WHEN regexp_matches(chokyo_honsu_course, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(chokyo_honsu_course) AS BIGINT) END) AS chokyo_honsu_course_num,
  (CASE WHEN regexp_matches(chokyo_honsu_hanro, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(chokyo_honsu_hanro) AS BIGINT) END) AS chokyo_honsu_hanro_num,
  (CASE WHEN regexp_matches(chokyo_honsu_pool, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(chokyo_honsu_pool) AS BIGINT) END) AS chokyo_honsu_pool_num
FROM sel
