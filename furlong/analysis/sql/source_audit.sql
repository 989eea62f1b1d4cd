WITH runner AS (SELECT DISTINCT race_code_uma_kol AS id FROM kol_den2),
entered AS (SELECT DISTINCT substr(race_code_uma_kol, 1, 16) AS id FROM kol_den2),
horse AS (SELECT DISTINCT ketto_toroku_bango AS id FROM kol_den2),
card AS (SELECT DISTINCT race_code_kol AS id FROM kol_den1)
SELECT 'kol_den1' AS table_name, (SELECT count(*) FROM kol_den1) AS row_count, (SELECT count(DISTINCT race_code_kol) FROM kol_den1) AS key_count,
       (SELECT count(*) FROM kol_den1) - (SELECT count(*) FROM (SELECT DISTINCT * FROM kol_den1)) AS copy_count,
       (SELECT count(*) FROM (SELECT race_code_kol FROM (SELECT DISTINCT * FROM kol_den1) GROUP BY race_code_kol HAVING count(*) > 1)) AS conflict_count,
       (SELECT count(*) FROM kol_den1 WHERE race_code_kol NOT IN (SELECT id FROM entered)) AS orphan_count
UNION ALL
SELECT 'kol_den2' AS table_name, (SELECT count(*) FROM kol_den2) AS row_count, (SELECT count(DISTINCT race_code_uma_kol) FROM kol_den2) AS key_count,
       (SELECT count(*) FROM kol_den2) - (SELECT count(*) FROM (SELECT DISTINCT * FROM kol_den2)) AS copy_count,
       (SELECT count(*) FROM (SELECT race_code_uma_kol FROM (SELECT DISTINCT * FROM kol_den2) GROUP BY race_code_uma_kol HAVING count(*) > 1)) AS conflict_count,
       (SELECT count(*) FROM kol_den2 WHERE substr(race_code_uma_kol, 1, 16) NOT IN (SELECT id FROM card)) AS orphan_count
UNION ALL
SELECT 'kol_sei1' AS table_name, (SELECT count(*) FROM kol_sei1) AS row_count, (SELECT count(DISTINCT race_code_kol) FROM kol_sei1) AS key_count,
       (SELECT count(*) FROM kol_sei1) - (SELECT count(*) FROM (SELECT DISTINCT * FROM kol_sei1)) AS copy_count,
       (SELECT count(*) FROM (SELECT race_code_kol FROM (SELECT DISTINCT * FROM kol_sei1) GROUP BY race_code_kol HAVING count(*) > 1)) AS conflict_count,
       (SELECT count(*) FROM kol_sei1 WHERE race_code_kol NOT IN (SELECT id FROM card)) AS orphan_count
UNION ALL
SELECT 'kol_sei2' AS table_name, (SELECT count(*) FROM kol_sei2) AS row_count, (SELECT count(DISTINCT race_code_uma_kol) FROM kol_sei2) AS key_count,
       (SELECT count(*) FROM kol_sei2) - (SELECT count(*) FROM (SELECT DISTINCT * FROM kol_sei2)) AS copy_count,
       (SELECT count(*) FROM (SELECT race_code_uma_kol FROM (SELECT DISTINCT * FROM kol_sei2) GROUP BY race_code_uma_kol HAVING count(*) > 1)) AS conflict_count,
       (SELECT count(*) FROM kol_sei2 WHERE race_code_uma_kol NOT IN (SELECT id FROM runner)) AS orphan_count
UNION ALL
SELECT 'kol_ket' AS table_name, (SELECT count(*) FROM kol_ket) AS row_count, (SELECT count(DISTINCT ketto_toroku_bango_kol) FROM kol_ket) AS key_count,
       (SELECT count(*) FROM kol_ket) - (SELECT count(*) FROM (SELECT DISTINCT * FROM kol_ket)) AS copy_count,
       (SELECT count(*) FROM (SELECT ketto_toroku_bango_kol FROM (SELECT DISTINCT * FROM kol_ket) GROUP BY ketto_toroku_bango_kol HAVING count(*) > 1)) AS conflict_count,
       (SELECT count(*) FROM kol_ket WHERE ketto_toroku_bango_kol NOT IN (SELECT id FROM horse)) AS orphan_count
UNION ALL
SELECT 'kol_com1' AS table_name, (SELECT count(*) FROM kol_com1) AS row_count, (SELECT count(DISTINCT race_code_uma_kol) FROM kol_com1) AS key_count,
       (SELECT count(*) FROM kol_com1) - (SELECT count(*) FROM (SELECT DISTINCT * FROM kol_com1)) AS copy_count,
       (SELECT count(*) FROM (SELECT race_code_uma_kol FROM (SELECT DISTINCT * FROM kol_com1) GROUP BY race_code_uma_kol HAVING count(*) > 1)) AS conflict_count,
       (SELECT count(*) FROM kol_com1 WHERE race_code_uma_kol NOT IN (SELECT id FROM runner)) AS orphan_count
UNION ALL
SELECT 'races_uma_odds_kol' AS table_name, (SELECT count(*) FROM races_uma_odds_kol) AS row_count, (SELECT count(DISTINCT RaceUmaCode) FROM races_uma_odds_kol) AS key_count,
       (SELECT count(*) FROM races_uma_odds_kol) - (SELECT count(*) FROM (SELECT DISTINCT * FROM races_uma_odds_kol)) AS copy_count,
       (SELECT count(*) FROM (SELECT RaceUmaCode FROM (SELECT DISTINCT * FROM races_uma_odds_kol) GROUP BY RaceUmaCode HAVING count(*) > 1)) AS conflict_count,
       (SELECT count(*) FROM races_uma_odds_kol WHERE RaceUmaCode NOT IN (SELECT id FROM runner)) AS orphan_count
UNION ALL
SELECT 'races_uma_odds_jvd_new' AS table_name, (SELECT count(*) FROM races_uma_odds_jvd_new) AS row_count, (SELECT count(DISTINCT RaceUmaCode) FROM races_uma_odds_jvd_new) AS key_count,
       (SELECT count(*) FROM races_uma_odds_jvd_new) - (SELECT count(*) FROM (SELECT DISTINCT * FROM races_uma_odds_jvd_new)) AS copy_count,
       (SELECT count(*) FROM (SELECT RaceUmaCode FROM (SELECT DISTINCT * FROM races_uma_odds_jvd_new) GROUP BY RaceUmaCode HAVING count(*) > 1)) AS conflict_count,
       (SELECT count(*) FROM races_uma_odds_jvd_new WHERE RaceUmaCode NOT IN (SELECT id FROM runner)) AS orphan_count
