-- Three-year record (2022-2024) per trainer, workout rider, rider kind and surface.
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
  FROM kol_den2),
lo AS (
  SELECT RaceUmaCode FROM races_uma_odds_jvd_new),
own AS (
  SELECT d.kaisai_nengappi || (CASE d.keibajo_code WHEN '08' THEN '01' WHEN '09' THEN '02' WHEN '06' THEN '03' WHEN '07' THEN '04' WHEN '04' THEN '05' WHEN '05' THEN '06' WHEN '02' THEN '07' WHEN '00' THEN '08' WHEN '01' THEN '09' WHEN '03' THEN '10' END) || d.kaisai_kaiji || d.kaisai_nichiji || d.race_num AS jvd,
         CASE r.track_code1_dirtsiba WHEN '1' THEN '芝' WHEN '0' THEN 'ダ' END AS surface
  FROM kol_den1 d LEFT JOIN kol_sei1 r ON r.race_code_kol = d.race_code_kol),
x AS (
  SELECT sel.race_code_uma_kol, sel.chokyoshi_code, sel.chokyoshimei, sel.s_kijosha AS rider,
    strptime(sel.kaisai_nengappi || replace(c.hasso_jikoku, ':', ''), '%Y%m%d%H%M') AS hasso_date,
    (CASE WHEN regexp_matches(s2.kakutei_chakujun, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(s2.kakutei_chakujun) AS BIGINT) END) AS fin, s2.kakutei_chakujun AS fin_text,
    own.surface,
    r.*
  FROM sel
  JOIN kol_den1 c ON substr(sel.race_code_uma_kol, 1, 16) = c.race_code_kol
  LEFT JOIN kol_sei1 r ON substr(sel.race_code_uma_kol, 1, 16) = r.race_code_kol
  LEFT JOIN kol_sei2 s2 ON sel.race_code_uma_kol = s2.race_code_uma_kol
  LEFT JOIN (SELECT ketto_toroku_bango_kol FROM kol_ket) k ON sel.ketto_toroku_bango = k.ketto_toroku_bango_kol
  LEFT JOIN lo ON lo.RaceUmaCode = sel.race_code_uma_kol
  LEFT JOIN own ON own.jvd = sel.kaisai_nengappi || (CASE sel.keibajo_code WHEN '08' THEN '01' WHEN '09' THEN '02' WHEN '06' THEN '03' WHEN '07' THEN '04' WHEN '04' THEN '05' WHEN '05' THEN '06' WHEN '02' THEN '07' WHEN '00' THEN '08' WHEN '01' THEN '09' WHEN '03' THEN '10' END) || sel.kaisai_kaiji || sel.kaisai_nichiji || sel.race_num),
y AS (
  SELECT *,
    CASE WHEN fin_text = '01' THEN (CASE WHEN tansho3_umaban IS NOT NULL THEN tansho3_haraimodoshikin WHEN tansho2_umaban IS NOT NULL THEN tansho2_haraimodoshikin WHEN tansho1_umaban IS NOT NULL THEN tansho1_haraimodoshikin ELSE '0' END) ELSE '0' END AS win,
    CASE WHEN fin_text IN ('01','02','03') THEN (CASE WHEN fukusho5_umaban IS NOT NULL THEN fukusho5_haraimodoshikin WHEN fukusho4_umaban IS NOT NULL THEN fukusho4_haraimodoshikin WHEN fukusho3_umaban IS NOT NULL THEN fukusho3_haraimodoshikin WHEN fukusho2_umaban IS NOT NULL THEN fukusho2_haraimodoshikin WHEN fukusho1_umaban IS NOT NULL THEN fukusho1_haraimodoshikin ELSE '0' END) ELSE '0' END AS plc
  FROM x
  WHERE fin >= 1 AND hasso_date >= TIMESTAMP '2022-01-01 00:00:00' AND hasso_date < TIMESTAMP '2025-01-01 00:00:00'
    AND chokyoshimei IS NOT NULL AND rider IS NOT NULL)
SELECT chokyoshi_code,
  arg_max(chokyoshimei, strftime(hasso_date, '%Y%m%d%H%M') || race_code_uma_kol) AS chokyoshimei,
  rider AS chokyo_kijosha,
  CASE WHEN rider IN ('助手','調教師','見習','厩舎') THEN rider ELSE '騎手' END AS cross_kijosha_kubun,
  surface AS track_code1_dirtsiba_label,
  CAST(sum((CASE WHEN regexp_matches(win, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(win) AS BIGINT) END)) AS BIGINT) AS total_tansho_haraimodoshi,
  CAST(sum((CASE WHEN regexp_matches(plc, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(plc) AS BIGINT) END)) AS BIGINT) AS total_fukusho_haraimodoshi,
  CAST(count(*) FILTER (WHERE fin = 1) AS BIGINT) AS count_1chaku,
  CAST(count(*) FILTER (WHERE fin = 2) AS BIGINT) AS count_2chaku,
  CAST(count(*) FILTER (WHERE fin = 3) AS BIGINT) AS count_3chaku,
  CAST(count(*) FILTER (WHERE fin >= 4) AS BIGINT) AS count_4chaku_ika,
  CAST(count(*) AS BIGINT) AS count_total_races
FROM y
GROUP BY chokyoshi_code, rider, CASE WHEN rider IN ('助手','調教師','見習','厩舎') THEN rider ELSE '騎手' END, surface
