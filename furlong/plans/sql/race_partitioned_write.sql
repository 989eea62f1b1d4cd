-- Rows per start day of the race table (NULL start: one NULL day).
SELECT CAST(strptime(kaisai_nengappi || replace(hasso_jikoku, ':', ''), '%Y%m%d%H%M') AS DATE) AS hasso_day,
       CAST(count(*) AS BIGINT) AS row_count
FROM kol_den1
GROUP BY 1
