-- Rotation labels and the layoff label.
SELECT race_code_uma_kol,
  COALESCE(CAST((CASE WHEN regexp_matches(rotation1, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(rotation1) AS BIGINT) END) AS VARCHAR), rotation1) AS rotation1_label,
  COALESCE(CAST((CASE WHEN regexp_matches(rotation2, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(rotation2) AS BIGINT) END) AS VARCHAR), rotation2) AS rotation2_label,
  COALESCE(CAST((CASE WHEN regexp_matches(rotation3, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(rotation3) AS BIGINT) END) AS VARCHAR), rotation3) AS rotation3_label,
  COALESCE(CAST((CASE WHEN regexp_matches(rotation4, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(rotation4) AS BIGINT) END) AS VARCHAR), rotation4) AS rotation4_label,
  COALESCE(CAST((CASE WHEN regexp_matches(rotation5, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(rotation5) AS BIGINT) END) AS VARCHAR), rotation5) AS rotation5_label,
  COALESCE(CAST((CASE WHEN regexp_matches(rotation6, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(rotation6) AS BIGINT) END) AS VARCHAR), rotation6) AS rotation6_label,
  COALESCE(CAST((CASE WHEN regexp_matches(rotation7, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(rotation7) AS BIGINT) END) AS VARCHAR), rotation7) AS rotation7_label,
  COALESCE(CAST((CASE WHEN regexp_matches(rotation8, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(rotation8) AS BIGINT) END) AS VARCHAR), rotation8) AS rotation8_label,
  CASE WHEN rotation1 IS NOT NULL THEN '連闘' WHEN rotation2 IS NOT NULL THEN '中1週' WHEN rotation3 IS NOT NULL THEN '中2週' WHEN rotation4 IS NOT NULL THEN '中3週' WHEN rotation5 IS NOT NULL THEN '中4週' WHEN rotation6 IS NOT NULL THEN '中5週' WHEN rotation7 IS NOT NULL THEN '中6週' WHEN rotation8 IS NOT NULL THEN '中7週' END AS zensou_kankaku
FROM kol_den2
