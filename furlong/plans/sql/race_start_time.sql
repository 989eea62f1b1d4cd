-- Zone-less start date-time and its day.
SELECT race_code_kol,
       strptime(kaisai_nengappi || replace(hasso_jikoku, ':', ''), '%Y%m%d%H%M') AS hasso_date,
       CAST(strptime(kaisai_nengappi || replace(hasso_jikoku, ':', ''), '%Y%m%d%H%M') AS DATE) AS hasso_day
FROM kol_den1
