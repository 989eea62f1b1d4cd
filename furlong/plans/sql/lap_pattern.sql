-- Lap pattern of the last two furlongs of hill work at the two centres.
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
  CASE WHEN s_course = '坂' AND (s_basho LIKE '%栗東%' OR s_basho LIKE '%美南%') THEN
    CASE WHEN (CASE WHEN regexp_matches(s_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_1f) AS DOUBLE) END) < 12.0 AND (CASE WHEN regexp_matches(s_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_1f) AS DOUBLE) END) <= ((CASE WHEN regexp_matches(s_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_3f) AS DOUBLE) END) - (CASE WHEN regexp_matches(s_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_1f) AS DOUBLE) END)) THEN 'A3:終い1F11秒台の加速ラップ'
         WHEN ((CASE WHEN regexp_matches(s_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_3f) AS DOUBLE) END) - (CASE WHEN regexp_matches(s_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_1f) AS DOUBLE) END)) < 12.0 AND (CASE WHEN regexp_matches(s_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_1f) AS DOUBLE) END) > ((CASE WHEN regexp_matches(s_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_3f) AS DOUBLE) END) - (CASE WHEN regexp_matches(s_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_1f) AS DOUBLE) END)) THEN 'B3:2F11秒台減速ラップ'
         WHEN round((CASE WHEN regexp_matches(s_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_1f) AS DOUBLE) END), 1) = round(((CASE WHEN regexp_matches(s_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_3f) AS DOUBLE) END) - (CASE WHEN regexp_matches(s_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_1f) AS DOUBLE) END)), 1) AND (CASE WHEN regexp_matches(s_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_1f) AS DOUBLE) END) < 13.0 THEN 'C1:2F1F同タイム'
         WHEN (CASE WHEN regexp_matches(s_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_1f) AS DOUBLE) END) >= 12.0 AND (CASE WHEN regexp_matches(s_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_1f) AS DOUBLE) END) < 13.0 AND ((CASE WHEN regexp_matches(s_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_3f) AS DOUBLE) END) - (CASE WHEN regexp_matches(s_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_1f) AS DOUBLE) END)) >= 12.0 AND ((CASE WHEN regexp_matches(s_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_3f) AS DOUBLE) END) - (CASE WHEN regexp_matches(s_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_1f) AS DOUBLE) END)) < 13.0 AND (CASE WHEN regexp_matches(s_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_1f) AS DOUBLE) END) <= ((CASE WHEN regexp_matches(s_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_3f) AS DOUBLE) END) - (CASE WHEN regexp_matches(s_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_1f) AS DOUBLE) END)) THEN 'A2:終い2F各12秒台の加速ラップ'
         WHEN (CASE WHEN regexp_matches(s_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_1f) AS DOUBLE) END) >= 12.0 AND (CASE WHEN regexp_matches(s_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_1f) AS DOUBLE) END) < 13.0 AND ((CASE WHEN regexp_matches(s_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_3f) AS DOUBLE) END) - (CASE WHEN regexp_matches(s_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_1f) AS DOUBLE) END)) >= 12.0 AND ((CASE WHEN regexp_matches(s_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_3f) AS DOUBLE) END) - (CASE WHEN regexp_matches(s_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_1f) AS DOUBLE) END)) < 13.0 AND (CASE WHEN regexp_matches(s_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_1f) AS DOUBLE) END) > ((CASE WHEN regexp_matches(s_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_3f) AS DOUBLE) END) - (CASE WHEN regexp_matches(s_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_1f) AS DOUBLE) END)) THEN 'B2:終い2F各12秒台の減速ラップ'
         WHEN (CASE WHEN regexp_matches(s_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_1f) AS DOUBLE) END) >= 12.0 AND (CASE WHEN regexp_matches(s_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_1f) AS DOUBLE) END) < 13.0 AND ((CASE WHEN regexp_matches(s_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_3f) AS DOUBLE) END) - (CASE WHEN regexp_matches(s_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_1f) AS DOUBLE) END)) >= 13.0 THEN 'A1:終い1Fのみ12秒台の加速ラップ'
         WHEN ((CASE WHEN regexp_matches(s_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_3f) AS DOUBLE) END) - (CASE WHEN regexp_matches(s_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_1f) AS DOUBLE) END)) >= 12.0 AND ((CASE WHEN regexp_matches(s_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_3f) AS DOUBLE) END) - (CASE WHEN regexp_matches(s_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_1f) AS DOUBLE) END)) < 13.0 AND (CASE WHEN regexp_matches(s_1f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s_1f) AS DOUBLE) END) >= 13.0 THEN 'B1:2Fのみ12秒台の減速ラップ'
    END
  END AS chokyo_lap_group
FROM sel
