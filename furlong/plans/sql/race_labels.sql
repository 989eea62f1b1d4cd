-- Decoded race labels per card row (result left-joined).
SELECT d.race_code_kol,
  (CASE d.chuo_chiho_kubun WHEN '0' THEN '中央' WHEN '1' THEN '南関東' WHEN '2' THEN 'その他の公営' WHEN '3' THEN '道営' WHEN '4' THEN '外国' ELSE NULL END) AS chuo_chiho_kubun_label,
  (CASE d.grade_code WHEN '0' THEN 'GⅠ' WHEN '1' THEN 'GⅡ' WHEN '2' THEN 'GⅢ' WHEN '3' THEN 'JGⅠ' WHEN '4' THEN 'JGⅡ' WHEN '5' THEN 'JGⅢ' ELSE NULL END) AS grade_code_label,
  (CASE d.bettei_barei_handicap_summary_code WHEN '00' THEN '別定' WHEN '01' THEN '馬齢' WHEN '02' THEN 'ハンデ' WHEN '03' THEN '定量' WHEN '90' THEN '規定(道営のみ)' ELSE NULL END) AS bettei_barei_handicap_summary_code_label,
  (CASE d.kyoso_joken_age_limit WHEN '0' THEN '2歳' WHEN '1' THEN '3歳' WHEN '2' THEN '4歳' WHEN '3' THEN '3,4,5歳' WHEN '4' THEN '4,5,6歳' WHEN '5' THEN '3歳以上' WHEN '6' THEN '4歳以上' WHEN '7' THEN '3,4歳' WHEN '8' THEN '4,5歳' ELSE NULL END) AS kyoso_joken_age_limit_label,
  (CASE d.kyoso_joken_kubun WHEN '00001' THEN '新馬' WHEN '00002' THEN '未出走' WHEN '00003' THEN '未勝利' WHEN '00004' THEN 'オープン' WHEN '05000' THEN '1勝クラス' WHEN '10000' THEN '2勝クラス' WHEN '16000' THEN '3勝クラス' ELSE NULL END) AS kyoso_joken_kubun_label,
  (CASE d.heichi_shogai_kubun WHEN '0' THEN '平地' WHEN '1' THEN '障害' ELSE NULL END) AS heichi_shogai_kubun_label,
  (CASE s.track_code1_dirtsiba WHEN '1' THEN '芝' WHEN '0' THEN 'ダ' ELSE NULL END) AS track_code1_dirtsiba_label,
  (CASE s.track_code2_LRS WHEN '0' THEN '右' WHEN '1' THEN '左' WHEN '2' THEN '直線' ELSE NULL END) AS track_code2_LRS_label,
  (CASE s.track_code3_inout WHEN '0' THEN '内' WHEN '1' THEN '外' WHEN '2' THEN '外→内' WHEN '3' THEN 'タスキ' WHEN '4' THEN '大障害' WHEN '5' THEN '内２週' WHEN '6' THEN '内→外' ELSE NULL END) AS track_code3_inout_label,
  (CASE d.course_kubun WHEN '0' THEN 'A' WHEN '1' THEN 'B' WHEN '2' THEN 'C' WHEN '3' THEN 'D' WHEN '4' THEN 'A1' WHEN '5' THEN 'A2' WHEN '6' THEN 'E' ELSE NULL END) AS course_kubun_label,
  (CASE s.tenko_code WHEN '0' THEN '晴' WHEN '1' THEN '曇' WHEN '2' THEN '雨' WHEN '3' THEN '小雨' WHEN '4' THEN '雪' WHEN '5' THEN '風' WHEN '6' THEN '小雪' ELSE NULL END) AS tenko_code_label,
  (CASE s.babajotai_code WHEN '0' THEN '良' WHEN '1' THEN '稍' WHEN '2' THEN '重' WHEN '3' THEN '不良' ELSE NULL END) AS babajotai_code_label,
  (CASE d.pace WHEN '0' THEN 'H' WHEN '1' THEN 'M' WHEN '2' THEN 'S' ELSE NULL END) AS pace_yosou_label,
  (CASE s.pace WHEN '0' THEN 'H' WHEN '1' THEN 'M' WHEN '2' THEN 'S' ELSE NULL END) AS pace_kekka_label,
  CASE WHEN d.grade_code IS NOT NULL THEN '国際格付けレース(G)' ELSE 'それ以外の重賞(Jpn)' END AS jpn_flag_label
FROM kol_den1 d LEFT JOIN kol_sei1 s ON d.race_code_kol = s.race_code_kol
