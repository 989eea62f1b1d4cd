-- Finish time MSSt to a label and to seconds.
SELECT race_code_uma_kol,
  substr(soha_time, 1, 1) || '分' || substr(soha_time, 2, 2) || '.' || substr(soha_time, 4, 1) || '秒' AS soha_time_label,
  (CASE WHEN regexp_matches(substr(soha_time, 1, 1), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(substr(soha_time, 1, 1)) AS DOUBLE) END) * 60 + (CASE WHEN regexp_matches(substr(soha_time, 2, 2), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(substr(soha_time, 2, 2)) AS DOUBLE) END) + (CASE WHEN regexp_matches(substr(soha_time, 4, 1), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(substr(soha_time, 4, 1)) AS DOUBLE) END) / 10 AS soha_time_float
FROM kol_sei2
