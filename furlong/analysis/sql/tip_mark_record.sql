-- Tip marks over the latest delivery of each runner, against results and payouts.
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
  FROM (SELECT * FROM kol_den2 QUALIFY row_number() OVER (PARTITION BY race_code_uma_kol ORDER BY modified DESC NULLS LAST) = 1)),
rows AS (
  SELECT sel.*, substr(sel.race_code_uma_kol, 1, 16) AS race
  FROM sel),
ranked AS (
  SELECT *,
    CASE WHEN s_course = '坂' AND s_4f IS NOT NULL THEN rank() OVER (PARTITION BY race, CASE WHEN s_course = '坂' THEN 1 ELSE 0 END ORDER BY (CASE WHEN regexp_matches(regexp_replace(s_4f, '[^0-9.]', '', 'g'), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(regexp_replace(s_4f, '[^0-9.]', '', 'g')) AS DOUBLE) END) ASC NULLS FIRST) END AS hanro_4f_rank,
    CASE WHEN s_course = '坂' AND s_1f IS NOT NULL THEN rank() OVER (PARTITION BY race, CASE WHEN s_course = '坂' THEN 1 ELSE 0 END ORDER BY (CASE WHEN regexp_matches(regexp_replace(s_1f, '[^0-9.]', '', 'g'), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(regexp_replace(s_1f, '[^0-9.]', '', 'g')) AS DOUBLE) END) ASC NULLS FIRST) END AS hanro_1f_rank,
    CASE WHEN ((s_basho = '栗東' AND s_course = 'CW') OR (s_basho = '美南' AND s_course = 'Ｗ')) AND s_6f IS NOT NULL THEN rank() OVER (PARTITION BY race, CASE WHEN ((s_basho = '栗東' AND s_course = 'CW') OR (s_basho = '美南' AND s_course = 'Ｗ')) THEN 1 ELSE 0 END ORDER BY (CASE WHEN regexp_matches(regexp_replace(s_6f, '[^0-9.]', '', 'g'), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(regexp_replace(s_6f, '[^0-9.]', '', 'g')) AS DOUBLE) END) ASC NULLS FIRST) END AS wood_6f_rank,
    CASE WHEN ((s_basho = '栗東' AND s_course = 'CW') OR (s_basho = '美南' AND s_course = 'Ｗ')) AND s_1f IS NOT NULL THEN rank() OVER (PARTITION BY race, CASE WHEN ((s_basho = '栗東' AND s_course = 'CW') OR (s_basho = '美南' AND s_course = 'Ｗ')) THEN 1 ELSE 0 END ORDER BY (CASE WHEN regexp_matches(regexp_replace(s_1f, '[^0-9.]', '', 'g'), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(regexp_replace(s_1f, '[^0-9.]', '', 'g')) AS DOUBLE) END) ASC NULLS FIRST) END AS wood_1f_rank
  FROM rows),
pointed AS (
  SELECT *,
    CAST((CASE WHEN hanro_4f_rank = 1 THEN 1 ELSE 0 END) + (CASE WHEN hanro_1f_rank = 1 THEN 1 ELSE 0 END)
       + (CASE WHEN wood_6f_rank = 1 THEN 1 ELSE 0 END) + (CASE WHEN wood_1f_rank = 1 THEN 1 ELSE 0 END) AS BIGINT) AS shirushi_point
  FROM ranked), banded AS (
  SELECT p.*, CAST(o.YosouTanNinki AS BIGINT) AS pop, CAST(o.YosouTanOdds AS DOUBLE) AS odds
  FROM pointed p LEFT JOIN races_uma_odds_kol o ON p.race_code_uma_kol = o.RaceUmaCode),
band AS (
  SELECT *, CASE WHEN pop BETWEEN 1 AND 3 THEN '1～3' WHEN pop BETWEEN 4 AND 6 THEN '4～6'
                 WHEN pop >= 7 OR odds >= 50.0 THEN '7以上' END AS b
  FROM banded),
br AS (
  SELECT *, rank() OVER (PARTITION BY race, b ORDER BY shirushi_point DESC, pop ASC NULLS FIRST) AS r FROM band),
m AS (SELECT race_code_uma_kol, race, umaban, substr(kaisai_nengappi, 1, 4) AS race_year,
  CASE WHEN b = '1～3' AND r = 1 THEN '◎' WHEN b = '4～6' AND r = 1 THEN '○' WHEN b = '4～6' AND r = 2 THEN '▲'
       WHEN b = '1～3' AND r = 2 THEN '△' WHEN b = '7以上' AND r = 1 THEN '★' WHEN b = '7以上' AND r = 2 THEN '×' END AS label FROM br),
st AS (
  SELECT m.race_year, m.label, TRY_CAST(s.kakutei_chakujun AS BIGINT) AS fin,
         CASE WHEN TRY_CAST(r.tansho1_umaban AS BIGINT) = TRY_CAST(m.umaban AS BIGINT) THEN coalesce(TRY_CAST(r.tansho1_haraimodoshikin AS BIGINT), 0) ELSE 0 END + CASE WHEN TRY_CAST(r.tansho2_umaban AS BIGINT) = TRY_CAST(m.umaban AS BIGINT) THEN coalesce(TRY_CAST(r.tansho2_haraimodoshikin AS BIGINT), 0) ELSE 0 END + CASE WHEN TRY_CAST(r.tansho3_umaban AS BIGINT) = TRY_CAST(m.umaban AS BIGINT) THEN coalesce(TRY_CAST(r.tansho3_haraimodoshikin AS BIGINT), 0) ELSE 0 END AS win,
         CASE WHEN TRY_CAST(r.fukusho1_umaban AS BIGINT) = TRY_CAST(m.umaban AS BIGINT) THEN coalesce(TRY_CAST(r.fukusho1_haraimodoshikin AS BIGINT), 0) ELSE 0 END + CASE WHEN TRY_CAST(r.fukusho2_umaban AS BIGINT) = TRY_CAST(m.umaban AS BIGINT) THEN coalesce(TRY_CAST(r.fukusho2_haraimodoshikin AS BIGINT), 0) ELSE 0 END + CASE WHEN TRY_CAST(r.fukusho3_umaban AS BIGINT) = TRY_CAST(m.umaban AS BIGINT) THEN coalesce(TRY_CAST(r.fukusho3_haraimodoshikin AS BIGINT), 0) ELSE 0 END + CASE WHEN TRY_CAST(r.fukusho4_umaban AS BIGINT) = TRY_CAST(m.umaban AS BIGINT) THEN coalesce(TRY_CAST(r.fukusho4_haraimodoshikin AS BIGINT), 0) ELSE 0 END + CASE WHEN TRY_CAST(r.fukusho5_umaban AS BIGINT) = TRY_CAST(m.umaban AS BIGINT) THEN coalesce(TRY_CAST(r.fukusho5_haraimodoshikin AS BIGINT), 0) ELSE 0 END AS place
  FROM m JOIN kol_sei2 s USING (race_code_uma_kol) LEFT JOIN kol_sei1 r ON r.race_code_kol = m.race
  WHERE coalesce(s.tansho_ninkijun, '') NOT IN ('34', '35'))
SELECT race_year, label AS shirushi_shirushi_label, count(*) AS starters, count(*) FILTER (fin = 1) AS wins,
       count(*) FILTER (fin BETWEEN 1 AND 3) AS top3, CAST(sum(win) AS BIGINT) AS win_payout, CAST(sum(place) AS BIGINT) AS place_payout,
       sum(win) / (100 * count(*)) AS win_return, sum(place) / (100 * count(*)) AS place_return
FROM st GROUP BY race_year, label
