-- Files of the schedule delta against an empty state, with their data rows.
WITH s AS (SELECT DISTINCT kaisai_nengappi AS id FROM kol_den1),
st AS (SELECT count(*) AS n, min(id) AS lo, max(id) AS hi FROM s)
SELECT CASE WHEN st.n <= 1000 THEN 'schedule_' || lo || '_' || hi || '.csv'
            ELSE 'schedule_' || lo || '_' || hi || '_part' || lpad(CAST(c AS VARCHAR), 3, '0') || '.csv' END AS file_name,
       CAST(least(1000, st.n - (c - 1) * 1000) AS BIGINT) AS row_count
FROM st, range(1, CAST(ceil(st.n / 1000.0) AS BIGINT) + 1) t(c)
WHERE st.n > 0
