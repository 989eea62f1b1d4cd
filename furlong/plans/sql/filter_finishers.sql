-- Entries whose finish is an integer of at least 1.
SELECT d.race_code_uma_kol, d.ketto_toroku_bango, (CASE WHEN regexp_matches(s.kakutei_chakujun, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(s.kakutei_chakujun) AS BIGINT) END) AS kakutei_chakujun_num
FROM kol_den2 d LEFT JOIN kol_sei2 s ON d.race_code_uma_kol = s.race_code_uma_kol
WHERE (CASE WHEN regexp_matches(s.kakutei_chakujun, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(s.kakutei_chakujun) AS BIGINT) END) >= 1
