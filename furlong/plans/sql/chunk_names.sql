-- File names and row counts of the race delta's chunks against an empty state.
WITH r AS (
  SELECT d.kaisai_nengappi || (CASE d.keibajo_code WHEN '08' THEN '01' WHEN '09' THEN '02' WHEN '06' THEN '03' WHEN '07' THEN '04' WHEN '04' THEN '05' WHEN '05' THEN '06' WHEN '02' THEN '07' WHEN '00' THEN '08' WHEN '01' THEN '09' WHEN '03' THEN '10' ELSE NULL END) || d.kaisai_kaiji || d.kaisai_nichiji || d.race_num AS k,
         strptime(d.kaisai_nengappi || replace(d.hasso_jikoku, ':', ''), '%Y%m%d%H%M') AS ts
  FROM kol_den1 d LEFT JOIN kol_sei1 s ON d.race_code_kol = s.race_code_kol),
g AS (
  SELECT k, min(ts) AS ts FROM r WHERE k IS NOT NULL GROUP BY k HAVING count(*) = 1),
st AS (SELECT count(*) AS n, strftime(min(ts), '%Y%m%d') AS lo, strftime(max(ts), '%Y%m%d') AS hi FROM g)
SELECT CASE WHEN st.n <= 1000 THEN 'race_' || lo || '_' || hi || '.csv'
            ELSE 'race_' || lo || '_' || hi || '_part' || lpad(CAST(c AS VARCHAR), 3, '0') || '.csv' END AS file_name,
       CAST(least(1000, st.n - (c - 1) * 1000) AS BIGINT) AS row_count
FROM st, range(1, CAST(ceil(st.n / 1000.0) AS BIGINT) + 1) t(c)
WHERE st.n > 0
