-- Decoded runner codes and pedigree names.
SELECT d.race_code_uma_kol,
  (CASE d.seibetsu_code WHEN '0' THEN '牡' WHEN '1' THEN '牝' WHEN '2' THEN 'せん' ELSE NULL END) AS seibetsu_code_label,
  (CASE d.kishu_tozai_shozoku_code WHEN '1' THEN '西' WHEN '2' THEN '東' WHEN '3' THEN '招待' ELSE NULL END) AS kishu_tozai_shozoku_code_label,
  (CASE d.kishu_minarai_code WHEN '1' THEN '1kg減' WHEN '2' THEN '2kg減' WHEN '3' THEN '3kg減' WHEN '4' THEN '4kg減' WHEN '5' THEN '女性2kg減' ELSE NULL END) AS kishu_minarai_code_label,
  (CASE d.kishu_shozokubasho_code WHEN '001' THEN '栗東' WHEN '002' THEN '美浦南' WHEN '003' THEN '美浦北' ELSE NULL END) AS kishu_shozokubasho_code_label,
  (CASE d.chokyoshi_shozokubasho_code WHEN '001' THEN '栗東' WHEN '002' THEN '美浦南' WHEN '003' THEN '美浦北' ELSE NULL END) AS chokyoshi_shozokubasho_code_label,
  (CASE d.chokyoshi_tracen_kubun WHEN '1' THEN '栗東' WHEN '2' THEN '美浦南' WHEN '3' THEN '美浦北' ELSE NULL END) AS chokyoshi_tracen_kubun_label,
  CASE WHEN d.blinker_shiyo_kubun = '1' THEN 'はい' ELSE 'いいえ' END AS blinker_shiyo_kubun_label,
  CASE WHEN d.kishu_norikawari_kubun = '1' THEN 'はい' ELSE 'いいえ' END AS kishu_norikawari_kubun_label,
  (CASE WHEN regexp_matches(d.barei, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(d.barei) AS BIGINT) END) AS barei_num,
  d.ketto_toroku_bango AS ketto_toroku_bango_kol, k.ketto1_f_bamei, k.ketto2_m_bamei, k.ketto5_mf_bamei
FROM kol_den2 d LEFT JOIN kol_ket k ON d.ketto_toroku_bango = k.ketto_toroku_bango_kol
