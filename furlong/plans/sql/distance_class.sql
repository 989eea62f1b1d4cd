-- Parsed distance, field size and scratch count, and the distance class.
SELECT race_code_kol, (CASE WHEN regexp_matches(kyori, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(kyori) AS BIGINT) END) AS kyori_num, (CASE WHEN (CASE WHEN regexp_matches(kyori, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(kyori) AS BIGINT) END) <= 1399 THEN '短距離' WHEN (CASE WHEN regexp_matches(kyori, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(kyori) AS BIGINT) END) BETWEEN 1400 AND 1699 THEN 'マイル'
            WHEN (CASE WHEN regexp_matches(kyori, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(kyori) AS BIGINT) END) BETWEEN 1700 AND 2099 THEN '中距離' WHEN (CASE WHEN regexp_matches(kyori, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(kyori) AS BIGINT) END) >= 2100 THEN '長距離' END) AS kyori_kubun,
       (CASE WHEN regexp_matches(toroku_tosu, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(toroku_tosu) AS BIGINT) END) AS toroku_tosu_num, (CASE WHEN regexp_matches(torikeshi_tosu, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(torikeshi_tosu) AS BIGINT) END) AS torikeshi_tosu_num
FROM kol_den1
