-- Latest announcement per runner.
SELECT RaceUmaCode, TanshoNinkijun, TanshoOdds, HappyoTsukihiJifun
FROM (SELECT *, row_number() OVER (PARTITION BY RaceUmaCode
        ORDER BY HappyoTsukihiJifun DESC, TanshoNinkijun DESC NULLS LAST, TanshoOdds DESC NULLS LAST) AS rn
      FROM races_uma_odds_jvd_new)
WHERE rn = 1
