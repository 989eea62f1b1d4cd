-- Numeric text in tenths to decimal values.
SELECT d.race_code_uma_kol,
  (CASE WHEN regexp_matches(d.futan_juryo, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(d.futan_juryo) AS DOUBLE) END) / 10 AS futan_juryo_float,
  (CASE WHEN regexp_matches(d.rating, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(d.rating) AS DOUBLE) END) / 10 AS rating_float,
  (CASE WHEN regexp_matches(d.speed_shisu1, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(d.speed_shisu1) AS DOUBLE) END) / 10 AS speed_shisu1_float,
  (CASE WHEN regexp_matches(d.speed_shisu2, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(d.speed_shisu2) AS DOUBLE) END) / 10 AS speed_shisu2_float,
  (CASE WHEN regexp_matches(d.speed_shisu3, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(d.speed_shisu3) AS DOUBLE) END) / 10 AS speed_shisu3_float,
  (CASE WHEN regexp_matches(d.speed_shisu4, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(d.speed_shisu4) AS DOUBLE) END) / 10 AS speed_shisu4_float,
  (CASE WHEN regexp_matches(d.speed_shisu5, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(d.speed_shisu5) AS DOUBLE) END) / 10 AS speed_shisu5_float,
  (CASE WHEN regexp_matches(s.time_sa, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s.time_sa) AS DOUBLE) END) / 10 AS time_sa_float,
  (CASE WHEN regexp_matches(s.zenhan_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s.zenhan_3f) AS DOUBLE) END) / 10 AS zenhan_3f_float,
  (CASE WHEN regexp_matches(s.kohan_3f, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(s.kohan_3f) AS DOUBLE) END) / 10 AS kohan_3f_float
FROM kol_den2 d LEFT JOIN kol_sei2 s ON d.race_code_uma_kol = s.race_code_uma_kol
