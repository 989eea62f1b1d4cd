-- Partner's class against the runner's own class.
WITH p AS (
  SELECT race_code_uma_kol, kaisai_nengappi, NULLIF(regexp_extract(chokyo_awase, '^(.+?)に', 1), '') AS name FROM kol_den2),
m AS (
  SELECT p.race_code_uma_kol, c.race_code_uma_kol AS cand, c.kaisai_nengappi AS cday
  FROM p JOIN kol_den2 c ON c.bamei = p.name AND c.kaisai_nengappi < p.kaisai_nengappi
  WHERE p.name IS NOT NULL AND p.name <> ''),
best AS (
  SELECT race_code_uma_kol, cand FROM (
    SELECT *, row_number() OVER (PARTITION BY race_code_uma_kol ORDER BY cday DESC, cand DESC) AS rn FROM m)
  WHERE rn = 1),
lk AS (
  SELECT b.race_code_uma_kol, d.kyoso_joken_kubun AS pc
  FROM best b LEFT JOIN kol_den1 d ON substr(b.cand, 1, 16) = d.race_code_kol),
x AS (
  SELECT e.race_code_uma_kol, e.chokyo_awase, lk.pc, own.kyoso_joken_kubun AS oc
  FROM kol_den2 e
  LEFT JOIN kol_den1 own ON substr(e.race_code_uma_kol, 1, 16) = own.race_code_kol
  LEFT JOIN lk ON e.race_code_uma_kol = lk.race_code_uma_kol),
y AS (
  SELECT *, CASE WHEN (CASE pc WHEN '00004' THEN 5 WHEN '16000' THEN 4 WHEN '10000' THEN 3 WHEN '05000' THEN 2 WHEN '00003' THEN 1 WHEN '00002' THEN 1 WHEN '00001' THEN 1 END) IS NULL THEN NULL
                 WHEN (CASE pc WHEN '00004' THEN 5 WHEN '16000' THEN 4 WHEN '10000' THEN 3 WHEN '05000' THEN 2 WHEN '00003' THEN 1 WHEN '00002' THEN 1 WHEN '00001' THEN 1 END) > COALESCE((CASE oc WHEN '00004' THEN 5 WHEN '16000' THEN 4 WHEN '10000' THEN 3 WHEN '05000' THEN 2 WHEN '00003' THEN 1 WHEN '00002' THEN 1 WHEN '00001' THEN 1 END), 0) THEN '格上'
                 WHEN (CASE pc WHEN '00004' THEN 5 WHEN '16000' THEN 4 WHEN '10000' THEN 3 WHEN '05000' THEN 2 WHEN '00003' THEN 1 WHEN '00002' THEN 1 WHEN '00001' THEN 1 END) < COALESCE((CASE oc WHEN '00004' THEN 5 WHEN '16000' THEN 4 WHEN '10000' THEN 3 WHEN '05000' THEN 2 WHEN '00003' THEN 1 WHEN '00002' THEN 1 WHEN '00001' THEN 1 END), 0) THEN '格下' ELSE '同格' END AS kaku
  FROM x)
SELECT race_code_uma_kol, (CASE pc WHEN '00001' THEN '新馬' WHEN '00002' THEN '未出走' WHEN '00003' THEN '未勝利' WHEN '00004' THEN 'オープン' WHEN '05000' THEN '1勝クラス' WHEN '10000' THEN '2勝クラス' WHEN '16000' THEN '3勝クラス' ELSE NULL END) AS chokyo_awase_uma_class, kaku AS chokyo_awase_uma_kaku_kubun,
  CASE WHEN kaku = '格上' AND chokyo_awase LIKE '%先着%' THEN '先着' END AS chokyo_awase_uma_kakuue_win_flag
FROM y
