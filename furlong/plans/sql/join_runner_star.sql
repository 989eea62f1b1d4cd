-- Entries left-joined to card, race result, runner result, comments, forecast odds and pedigree.
SELECT d.race_code_uma_kol, c.hasso_jikoku, r.track_code1_dirtsiba, s.kakutei_chakujun, m.comment_next,
       o.YosouTanNinki, k.ketto1_f_bamei
FROM kol_den2 d
LEFT JOIN kol_den1 c ON substr(d.race_code_uma_kol, 1, 16) = c.race_code_kol
LEFT JOIN kol_sei1 r ON substr(d.race_code_uma_kol, 1, 16) = r.race_code_kol
LEFT JOIN kol_sei2 s ON d.race_code_uma_kol = s.race_code_uma_kol
LEFT JOIN kol_com1 m ON d.race_code_uma_kol = m.race_code_uma_kol
LEFT JOIN races_uma_odds_kol o ON d.race_code_uma_kol = o.RaceUmaCode
LEFT JOIN kol_ket k ON d.ketto_toroku_bango = k.ketto_toroku_bango_kol
