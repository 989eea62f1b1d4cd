-- Race rows the race export sets aside, with the reason.
WITH r AS (
  SELECT d.race_code_kol,
         d.kaisai_nengappi || (CASE d.keibajo_code WHEN '08' THEN '01' WHEN '09' THEN '02' WHEN '06' THEN '03'
           WHEN '07' THEN '04' WHEN '04' THEN '05' WHEN '05' THEN '06' WHEN '02' THEN '07' WHEN '00' THEN '08'
           WHEN '01' THEN '09' WHEN '03' THEN '10' END) || d.kaisai_kaiji || d.kaisai_nichiji || d.race_num AS race_code_jvd,
         strptime(d.kaisai_nengappi || replace(d.hasso_jikoku, ':', ''), '%Y%m%d%H%M') AS ts
  FROM kol_den1 d LEFT JOIN kol_sei1 s ON d.race_code_kol = s.race_code_kol),
c AS (SELECT *, count(*) OVER (PARTITION BY race_code_jvd) AS n FROM r)
SELECT race_code_kol, race_code_jvd,
       CASE WHEN race_code_jvd IS NULL THEN 'null key' WHEN n > 1 THEN 'repeated key' ELSE 'missing hasso_date' END AS reason
FROM c
WHERE race_code_jvd IS NULL OR n > 1 OR ts IS NULL
