WITH latest AS (
  SELECT race_code_uma_kol AS id, ketto_toroku_bango AS horse FROM kol_den2
  QUALIFY row_number() OVER (PARTITION BY race_code_uma_kol ORDER BY modified DESC NULLS LAST) = 1),
start AS (
  SELECT l.id, l.horse, CAST(trim(s.kakutei_chakujun) AS BIGINT) AS finish,
         CASE r.track_code1_dirtsiba WHEN '1' THEN '芝' WHEN '0' THEN 'ダ' END AS surface,
         CASE WHEN regexp_full_match(c.kyori, ' *[+-]?[0-9]+ *') THEN CAST(trim(c.kyori) AS BIGINT) END AS m
  FROM latest l JOIN kol_sei2 s ON s.race_code_uma_kol = l.id
  LEFT JOIN kol_sei1 r ON r.race_code_kol = substr(l.id, 1, 16) LEFT JOIN kol_den1 c ON c.race_code_kol = substr(l.id, 1, 16)
  WHERE regexp_full_match(s.kakutei_chakujun, ' *[+-]?[0-9]+ *') AND CAST(trim(s.kakutei_chakujun) AS BIGINT) >= 1),
parent AS (
  SELECT DISTINCT ketto_toroku_bango_kol AS horse, '父' AS role, ketto1_f_hanshoku_toroku_bango AS sid FROM kol_ket
  UNION ALL
  SELECT DISTINCT ketto_toroku_bango_kol, '母父', ketto5_mf_hanshoku_toroku_bango FROM kol_ket),
called AS (
  SELECT sid, max(n) AS name FROM (
    SELECT ketto1_f_hanshoku_toroku_bango AS sid, ketto1_f_bamei AS n FROM kol_ket
    UNION ALL SELECT ketto5_mf_hanshoku_toroku_bango, ketto5_mf_bamei FROM kol_ket) GROUP BY sid)
SELECT sid AS stallion_id, role, surface AS track_code1_dirtsiba_label,
       CASE WHEN m <= 1399 THEN '短距離' WHEN m <= 1699 THEN 'マイル' WHEN m <= 2099 THEN '中距離' WHEN m >= 2100 THEN '長距離' END AS kyori_kubun,
       any_value(name) AS stallion_name, count(DISTINCT horse) AS horses, count(*) AS starts,
       count(*) FILTER (finish = 1) AS wins, count(*) FILTER (finish <= 3) AS top3
FROM start JOIN parent USING (horse) LEFT JOIN called USING (sid)
WHERE sid <> ''
GROUP BY sid, role, surface, 4
