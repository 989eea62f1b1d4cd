-- Trainer travel flags from training centre and venue.
SELECT race_code_uma_kol,
  CASE WHEN chokyoshi_tracen_kubun = '1' AND keibajo_code IN ('04','05','07','06') THEN 'はい' ELSE 'いいえ' END AS ensei_kansai_to_kantou_flag,
  CASE WHEN chokyoshi_tracen_kubun IN ('2','3') AND keibajo_code IN ('00','01','03','02') THEN 'はい' ELSE 'いいえ' END AS ensei_kantou_to_kansai_flag,
  CASE WHEN (chokyoshi_tracen_kubun = '1' AND keibajo_code IN ('04','05','07','06')) OR (chokyoshi_tracen_kubun IN ('2','3') AND keibajo_code IN ('00','01','03','02')) THEN 'はい' ELSE 'いいえ' END AS ensei_flag
FROM kol_den2
