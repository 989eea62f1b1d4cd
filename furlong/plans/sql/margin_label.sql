-- Margin to the horse ahead.
SELECT race_code_uma_kol,
  (CASE WHEN regexp_matches(chakusa_code1, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(chakusa_code1) AS BIGINT) END) AS chakusa_code1_num,
  (CASE chakusa_code2 WHEN '0' THEN 'ハナ' WHEN '1' THEN 'アタマ' WHEN '2' THEN 'クビ' WHEN '3' THEN '1/2' WHEN '4' THEN '1/4' WHEN '5' THEN '3/4' WHEN '7' THEN '大差' WHEN '8' THEN '同着' ELSE NULL END) AS chakusa_code2_label,
  NULLIF((CASE WHEN chakusa_code1 IS NULL OR chakusa_code1 = ' ' THEN ''
               ELSE CAST((CASE WHEN regexp_matches(chakusa_code1, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(chakusa_code1) AS BIGINT) END) AS VARCHAR) || '馬身' END)
         || (CASE chakusa_code2 WHEN '0' THEN 'ハナ' WHEN '1' THEN 'アタマ' WHEN '2' THEN 'クビ' WHEN '3' THEN '1/2' WHEN '4' THEN '1/4' WHEN '5' THEN '3/4' WHEN '7' THEN '大差' WHEN '8' THEN '同着' ELSE '' END), '') AS chakusa_label
FROM kol_sei2
