WITH latest AS (
  SELECT race_code_uma_kol AS id, ketto_toroku_bango AS horse, kaisai_nengappi AS d
  FROM kol_den2
  QUALIFY row_number() OVER (PARTITION BY race_code_uma_kol ORDER BY modified DESC NULLS LAST) = 1),
entry AS (
  SELECT l.*, CASE WHEN regexp_full_match(s.kakutei_chakujun, ' *[+-]?[0-9]+ *') AND CAST(trim(s.kakutei_chakujun) AS BIGINT) >= 1
                   THEN CAST(trim(s.kakutei_chakujun) AS BIGINT) END AS finish,
         CASE WHEN NOT regexp_full_match(c.kyori, ' *[+-]?[0-9]+ *') THEN NULL ELSE CAST(trim(c.kyori) AS BIGINT) END AS m
  FROM latest l LEFT JOIN kol_sei2 s ON s.race_code_uma_kol = l.id LEFT JOIN kol_den1 c ON c.race_code_kol = substr(l.id, 1, 16)),
classed AS (SELECT *, CASE WHEN m <= 1399 THEN '短距離' WHEN m <= 1699 THEN 'マイル' WHEN m <= 2099 THEN '中距離' WHEN m >= 2100 THEN '長距離' END AS k FROM entry),
pair AS (
  SELECT e.id, p.id AS pid, p.d, p.finish, p.k = e.k AS same
  FROM classed e JOIN classed p ON p.horse = e.horse AND p.d < e.d AND p.finish IS NOT NULL),
past AS (
  SELECT id, count(*) AS runs, count(*) FILTER (finish = 1) AS wins, count(*) FILTER (finish <= 3) AS top3,
         count(*) FILTER (same) AS same_runs, count(*) FILTER (same AND finish <= 3) AS same_top3, max(d) AS last_day,
         list(finish ORDER BY d DESC, pid DESC)[1:5] AS last5
  FROM pair GROUP BY id)
SELECT e.id AS race_code_uma_kol, e.horse AS ketto_toroku_bango, coalesce(runs, 0) AS runs, coalesce(wins, 0) AS wins,
       coalesce(top3, 0) AS top3, coalesce(same_runs, 0) AS same_class_runs, coalesce(same_top3, 0) AS same_class_top3,
       date_diff('day', CAST(try_strptime(last_day, '%Y%m%d') AS DATE), CAST(try_strptime(e.d, '%Y%m%d') AS DATE)) AS days_since_last,
       coalesce(last5, []) AS last5
FROM classed e LEFT JOIN past USING (id)
