-- Numeric finish, popularity and odds; sentinels 34/35 zeroed in the confirmed columns.
SELECT race_code_uma_kol,
  (CASE WHEN regexp_matches(kakutei_chakujun, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(kakutei_chakujun) AS BIGINT) END) AS kakutei_chakujun_num,
  (CASE WHEN regexp_matches(tansho_ninkijun, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(tansho_ninkijun) AS BIGINT) END) AS tansho_ninkijun_num,
  CASE WHEN tansho_ninkijun IN ('34','35') THEN '00' ELSE tansho_ninkijun END AS kakutei_tansho_ninkijun,
  CASE WHEN tansho_ninkijun IN ('34','35') THEN CAST(0 AS BIGINT) ELSE (CASE WHEN regexp_matches(tansho_ninkijun, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(tansho_ninkijun) AS BIGINT) END) END AS kakutei_tansho_ninkijun_num,
  (CASE WHEN regexp_matches(tansho_odds, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(tansho_odds) AS DOUBLE) END) / 10 AS tansho_odds_float,
  (CASE WHEN regexp_matches(zogen_sa, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(zogen_sa) AS BIGINT) END) AS zogen_sa_num,
  (CASE WHEN regexp_matches(record_shisu, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(record_shisu) AS BIGINT) END) AS record_shisu_num
FROM kol_sei2
