-- Win and place payouts by the slot rule (never matched to the horse number).
SELECT s2.race_code_uma_kol,
  CASE WHEN s2.kakutei_chakujun = '01' THEN (CASE WHEN s1.tansho3_umaban IS NOT NULL THEN s1.tansho3_haraimodoshikin WHEN s1.tansho2_umaban IS NOT NULL THEN s1.tansho2_haraimodoshikin WHEN s1.tansho1_umaban IS NOT NULL THEN s1.tansho1_haraimodoshikin ELSE '0' END) ELSE '0' END AS tansho_haraimodoshi,
  (CASE WHEN regexp_matches((CASE WHEN s2.kakutei_chakujun = '01' THEN (CASE WHEN s1.tansho3_umaban IS NOT NULL THEN s1.tansho3_haraimodoshikin WHEN s1.tansho2_umaban IS NOT NULL THEN s1.tansho2_haraimodoshikin WHEN s1.tansho1_umaban IS NOT NULL THEN s1.tansho1_haraimodoshikin ELSE '0' END) ELSE '0' END), '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim((CASE WHEN s2.kakutei_chakujun = '01' THEN (CASE WHEN s1.tansho3_umaban IS NOT NULL THEN s1.tansho3_haraimodoshikin WHEN s1.tansho2_umaban IS NOT NULL THEN s1.tansho2_haraimodoshikin WHEN s1.tansho1_umaban IS NOT NULL THEN s1.tansho1_haraimodoshikin ELSE '0' END) ELSE '0' END)) AS BIGINT) END) AS tansho_haraimodoshi_num,
  CASE WHEN s2.kakutei_chakujun IN ('01','02','03') THEN (CASE WHEN s1.fukusho5_umaban IS NOT NULL THEN s1.fukusho5_haraimodoshikin WHEN s1.fukusho4_umaban IS NOT NULL THEN s1.fukusho4_haraimodoshikin WHEN s1.fukusho3_umaban IS NOT NULL THEN s1.fukusho3_haraimodoshikin WHEN s1.fukusho2_umaban IS NOT NULL THEN s1.fukusho2_haraimodoshikin WHEN s1.fukusho1_umaban IS NOT NULL THEN s1.fukusho1_haraimodoshikin ELSE '0' END) ELSE '0' END AS fukusho_haraimodoshi,
  (CASE WHEN regexp_matches((CASE WHEN s2.kakutei_chakujun IN ('01','02','03') THEN (CASE WHEN s1.fukusho5_umaban IS NOT NULL THEN s1.fukusho5_haraimodoshikin WHEN s1.fukusho4_umaban IS NOT NULL THEN s1.fukusho4_haraimodoshikin WHEN s1.fukusho3_umaban IS NOT NULL THEN s1.fukusho3_haraimodoshikin WHEN s1.fukusho2_umaban IS NOT NULL THEN s1.fukusho2_haraimodoshikin WHEN s1.fukusho1_umaban IS NOT NULL THEN s1.fukusho1_haraimodoshikin ELSE '0' END) ELSE '0' END), '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim((CASE WHEN s2.kakutei_chakujun IN ('01','02','03') THEN (CASE WHEN s1.fukusho5_umaban IS NOT NULL THEN s1.fukusho5_haraimodoshikin WHEN s1.fukusho4_umaban IS NOT NULL THEN s1.fukusho4_haraimodoshikin WHEN s1.fukusho3_umaban IS NOT NULL THEN s1.fukusho3_haraimodoshikin WHEN s1.fukusho2_umaban IS NOT NULL THEN s1.fukusho2_haraimodoshikin WHEN s1.fukusho1_umaban IS NOT NULL THEN s1.fukusho1_haraimodoshikin ELSE '0' END) ELSE '0' END)) AS BIGINT) END) AS fukusho_haraimodoshi_num
FROM kol_sei2 s2 LEFT JOIN kol_sei1 s1 ON substr(s2.race_code_uma_kol, 1, 16) = s1.race_code_kol
