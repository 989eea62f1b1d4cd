-- Partner's latest entry strictly before the probe's date.
WITH p AS (
  SELECT race_code_uma_kol, kaisai_nengappi, NULLIF(regexp_extract(chokyo_awase, '^(.+?)に', 1), '') AS name FROM kol_den2),
m AS (
  SELECT p.race_code_uma_kol, c.race_code_uma_kol AS cand, c.kaisai_nengappi AS cday
  FROM p JOIN kol_den2 c ON c.bamei = p.name AND c.kaisai_nengappi < p.kaisai_nengappi
  WHERE p.name IS NOT NULL AND p.name <> ''),
best AS (
  SELECT race_code_uma_kol, cand FROM (
    SELECT *, row_number() OVER (PARTITION BY race_code_uma_kol ORDER BY cday DESC, cand DESC) AS rn FROM m)
  WHERE rn = 1)
SELECT b.race_code_uma_kol, b.cand AS race_code_uma_kol_partner,
       substr(b.cand, 1, 16) AS race_code_kol_partner, d.kyoso_joken_kubun
FROM best b LEFT JOIN kol_den1 d ON substr(b.cand, 1, 16) = d.race_code_kol
