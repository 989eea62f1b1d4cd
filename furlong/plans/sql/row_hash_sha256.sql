-- SHA-256 of the schedule row's exported fields as JSON text in name order (audit columns excluded).
WITH s AS (SELECT DISTINCT kaisai_nengappi AS id FROM kol_den1),
t AS (
  SELECT id,
         strptime(id || ' 00:00:00', '%Y%m%d %H:%M:%S') AS p1,
         strptime(id || ' 23:59:59', '%Y%m%d %H:%M:%S') AS p2
  FROM s)
SELECT id AS schedule_id,
       sha256('{"month_day":"' || substr(id, 5, 4)
              || '","period1_start":"' || strftime(p1, '%Y-%m-%dT%H:%M:%S.%f')
              || '","period2_end":"' || strftime(p2, '%Y-%m-%dT%H:%M:%S.%f')
              || '","schedule_id":"' || id
              || '","year":"' || substr(id, 1, 4) || '"}') AS content_hash
FROM t
