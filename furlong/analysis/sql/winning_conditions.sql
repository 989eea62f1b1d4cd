-- Wins against the wins that the odds let expect, per condition of a runner and per pair with another condition.
WITH latest AS (
  SELECT * FROM kol_den2 QUALIFY row_number() OVER (PARTITION BY race_code_uma_kol ORDER BY modified DESC NULLS LAST) = 1),
slot AS (
  SELECT *, substr(race_code_uma_kol, 1, 16) AS race,
    CASE WHEN chokyo1_flag = '1' THEN [chokyo1_kijosha, chokyo1_basho, chokyo1_course, chokyo1_6f, chokyo1_4f, chokyo1_3f, chokyo1_1f]
         WHEN chokyo2_flag = '1' THEN [chokyo2_kijosha, chokyo2_basho, chokyo2_course, chokyo2_6f, chokyo2_4f, chokyo2_3f, chokyo2_1f]
         WHEN chokyo3_flag = '1' THEN [chokyo3_kijosha, chokyo3_basho, chokyo3_course, chokyo3_6f, chokyo3_4f, chokyo3_3f, chokyo3_1f] END AS w
  FROM latest),
timed AS (
  SELECT *, w[1] AS rider, w[3] = '坂' AS hill, w[3] = '坂' AND (w[2] LIKE '%栗東%' OR w[2] LIKE '%美南%') AS centre_hill,
    (w[2] = '栗東' AND w[3] = 'CW') OR (w[2] = '美南' AND w[3] = 'Ｗ') AS wood,
    TRY_CAST(regexp_replace(w[4], '[^0-9.]', '', 'g') AS DOUBLE) AS t6, TRY_CAST(regexp_replace(w[5], '[^0-9.]', '', 'g') AS DOUBLE) AS t4,
    TRY_CAST(regexp_replace(w[7], '[^0-9.]', '', 'g') AS DOUBLE) AS t1,
    TRY_CAST(w[7] AS DOUBLE) AS a, TRY_CAST(w[6] AS DOUBLE) - TRY_CAST(w[7] AS DOUBLE) AS b
  FROM slot),
pointed AS (
  SELECT *,
    coalesce(CAST(hill AND t4 = min(t4) FILTER (hill) OVER (PARTITION BY race) AS INT), 0)
    + coalesce(CAST(hill AND t1 = min(t1) FILTER (hill) OVER (PARTITION BY race) AS INT), 0)
    + coalesce(CAST(wood AND t6 = min(t6) FILTER (wood) OVER (PARTITION BY race) AS INT), 0)
    + coalesce(CAST(wood AND t1 = min(t1) FILTER (wood) OVER (PARTITION BY race) AS INT), 0) AS points
  FROM timed),
odds AS (
  SELECT race_code_uma_kol, TRY_CAST(kakutei_chakujun AS BIGINT) AS finish, TRY_CAST(tansho_odds AS DOUBLE) / 10 AS odds
  FROM kol_sei2 WHERE coalesce(tansho_ninkijun, '') NOT IN ('34', '35')),
starters AS (
  SELECT race_code_uma_kol, finish, 1 / odds / sum(1 / odds) OVER (PARTITION BY substr(race_code_uma_kol, 1, 16)) AS p
  FROM odds WHERE odds > 0),
met AS (
  SELECT s.race_code_uma_kol, s.p, coalesce(s.finish = 1, false) AS won, unnest([
    {'n': 1, 'c': 'chokyo_kijosha_kubun', 'v': CASE WHEN rider IN ('助手', '調教師', '見習', '厩舎') THEN rider WHEN rider IS NOT NULL THEN '騎手' END},
    {'n': 2, 'c': 'chokyo_lap_group', 'v': CASE WHEN centre_hill IS NOT TRUE THEN NULL
         WHEN a < 12 AND a <= b THEN 'A3:終い1F11秒台の加速ラップ' WHEN b < 12 AND a > b THEN 'B3:2F11秒台減速ラップ'
         WHEN round(a, 1) = round(b, 1) AND a < 13 THEN 'C1:2F1F同タイム'
         WHEN a >= 12 AND a < 13 AND b >= 12 AND b < 13 AND a <= b THEN 'A2:終い2F各12秒台の加速ラップ'
         WHEN a >= 12 AND a < 13 AND b >= 12 AND b < 13 THEN 'B2:終い2F各12秒台の減速ラップ'
         WHEN a >= 12 AND a < 13 AND b >= 13 THEN 'A1:終い1Fのみ12秒台の加速ラップ'
         WHEN b >= 12 AND b < 13 AND a >= 13 THEN 'B1:2Fのみ12秒台の減速ラップ' END},
    {'n': 3, 'c': 'chokyoshi_code', 'v': e.chokyoshi_code},
    {'n': 4, 'c': 'kishu_code', 'v': e.kishu_code},
    {'n': 5, 'c': 'waku_kubun', 'v': CASE WHEN TRY_CAST(c.toroku_tosu AS BIGINT) <= 8 THEN '中' WHEN wakuban = '1' THEN '内枠'
                                          WHEN wakuban = '8' THEN '外枠' ELSE '中' END},
    {'n': 6, 'c': 'zensou_kankaku', 'v': CASE WHEN rotation1 IS NOT NULL THEN '連闘' WHEN rotation2 IS NOT NULL THEN '中1週' WHEN rotation3 IS NOT NULL THEN '中2週'
         WHEN rotation4 IS NOT NULL THEN '中3週' WHEN rotation5 IS NOT NULL THEN '中4週' WHEN rotation6 IS NOT NULL THEN '中5週'
         WHEN rotation7 IS NOT NULL THEN '中6週' WHEN rotation8 IS NOT NULL THEN '中7週' END},
    {'n': 7, 'c': 'shirushi_point', 'v': CAST(points AS VARCHAR)},
    {'n': 8, 'c': 'keibajo_code', 'v': e.keibajo_code},
    {'n': 9, 'c': 'kyori_kubun', 'v': CASE WHEN TRY_CAST(c.kyori AS BIGINT) <= 1399 THEN '短距離' WHEN TRY_CAST(c.kyori AS BIGINT) BETWEEN 1400 AND 1699 THEN 'マイル'
         WHEN TRY_CAST(c.kyori AS BIGINT) BETWEEN 1700 AND 2099 THEN '中距離' WHEN TRY_CAST(c.kyori AS BIGINT) >= 2100 THEN '長距離' END},
    {'n': 10, 'c': 'track_code1_dirtsiba_label', 'v': CASE r.track_code1_dirtsiba WHEN '1' THEN '芝' WHEN '0' THEN 'ダ' END},
    {'n': 11, 'c': 'babajotai_code_label', 'v': CASE r.babajotai_code WHEN '0' THEN '良' WHEN '1' THEN '稍' WHEN '2' THEN '重' WHEN '3' THEN '不良' END}
  ]) AS m
  FROM starters s JOIN pointed e USING (race_code_uma_kol)
       LEFT JOIN kol_den1 c ON c.race_code_kol = e.race LEFT JOIN kol_sei1 r ON r.race_code_kol = e.race),
pairs AS (
  SELECT m.c AS condition_1, m.v AS value_1, NULL AS condition_2, NULL AS value_2, p, won FROM met WHERE m.n <= 7 AND m.v IS NOT NULL
  UNION ALL
  SELECT x.m.c, x.m.v, y.m.c, y.m.v, x.p, x.won FROM met x JOIN met y USING (race_code_uma_kol)
  WHERE x.m.n <= 7 AND x.m.n < y.m.n AND x.m.v IS NOT NULL AND y.m.v IS NOT NULL)
SELECT condition_1, value_1, condition_2, value_2, count(*) AS starters, count(*) FILTER (won) AS wins, sum(p) AS expected_wins,
       count(*) FILTER (won) / sum(p) AS edge, sqrt(sum(p * (1 - p))) AS luck
FROM pairs GROUP BY ALL
