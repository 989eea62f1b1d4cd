-- Speed figures: lag behind the course's median time per 1,000 m, set against the day's median lag.
WITH runs AS (
  SELECT s.race_code_uma_kol, c.kaisai_nengappi AS day, c.keibajo_code AS venue, r.track_code1_dirtsiba AS surface,
         c.heichi_shogai_kubun AS jump, r.track_code3_inout AS inout, TRY_CAST(trim(c.kyori) AS BIGINT) AS metres,
         TRY_CAST(substr(s.soha_time, 1, 1) AS DOUBLE) * 60 + TRY_CAST(substr(s.soha_time, 2, 2) AS DOUBLE)
           + TRY_CAST(substr(s.soha_time, 4, 1) AS DOUBLE) / 10 AS seconds
  FROM kol_sei2 s JOIN kol_den1 c ON c.race_code_kol = substr(s.race_code_uma_kol, 1, 16)
                  JOIN kol_sei1 r ON r.race_code_kol = c.race_code_kol
  WHERE TRY_CAST(s.kakutei_chakujun AS BIGINT) >= 1 AND r.track_code1_dirtsiba IN ('0', '1')),
lagged AS (
  SELECT *, (seconds - par) * 1000 / metres AS lag
  FROM (SELECT *, median(seconds) OVER (PARTITION BY venue, jump, metres, surface, inout) AS par
        FROM runs WHERE metres > 0 AND seconds IS NOT NULL))
SELECT race_code_uma_kol, seconds AS soha_time_float, par AS par_time,
       100 + median(lag) OVER (PARTITION BY day, venue, surface) - lag AS speed_figure
FROM lagged
