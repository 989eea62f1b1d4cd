-- Decoded result codes and padded corner positions.
SELECT race_code_uma_kol,
  (CASE ijo_kubun_code1 WHEN '1' THEN '落馬' WHEN '2' THEN '失格' WHEN '3' THEN '中止' WHEN '4' THEN '取消' WHEN '5' THEN '除外' WHEN '6' THEN '降着' WHEN '7' THEN '繰上げ' ELSE NULL END) AS ijo_kubun_code1_label,
  (CASE ijo_kubun_code2 WHEN '01' THEN '出走取消' WHEN '02' THEN '出走除外' WHEN '03' THEN '競走除外' WHEN '04' THEN '競走中止' WHEN '05' THEN '放馬' WHEN '06' THEN '発走除外' ELSE NULL END) AS ijo_kubun_code2_label,
  (CASE corner4_ichidori WHEN '1' THEN '最内' WHEN '2' THEN '内' WHEN '3' THEN '中' WHEN '4' THEN '外' WHEN '5' THEN '大外' ELSE NULL END) AS corner4_ichidori_label,
  CASE WHEN record_flag = '1' THEN 'はい' ELSE 'いいえ' END AS record_flag_label,
  (CASE WHEN regexp_matches(nyusen_juni, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(nyusen_juni) AS BIGINT) END) AS nyusen_juni_num,
  CASE WHEN (CASE WHEN regexp_matches(corner1_juni, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(corner1_juni) AS BIGINT) END) IS NULL THEN corner1_juni ELSE lpad(corner1_juni, 2, '0') END AS corner1_juni_label,
  CASE WHEN (CASE WHEN regexp_matches(corner2_juni, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(corner2_juni) AS BIGINT) END) IS NULL THEN corner2_juni ELSE lpad(corner2_juni, 2, '0') END AS corner2_juni_label,
  CASE WHEN (CASE WHEN regexp_matches(corner3_juni, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(corner3_juni) AS BIGINT) END) IS NULL THEN corner3_juni ELSE lpad(corner3_juni, 2, '0') END AS corner3_juni_label,
  CASE WHEN (CASE WHEN regexp_matches(corner4_juni, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(corner4_juni) AS BIGINT) END) IS NULL THEN corner4_juni ELSE lpad(corner4_juni, 2, '0') END AS corner4_juni_label
FROM kol_sei2
