-- Card rows left-joined with their race result.
SELECT d.race_code_kol, d.kaisai_nengappi, d.keibajo_code, s.track_code1_dirtsiba, s.tenko_code,
       s.babajotai_code, s.tansho1_umaban
FROM kol_den1 d LEFT JOIN kol_sei1 s ON d.race_code_kol = s.race_code_kol
