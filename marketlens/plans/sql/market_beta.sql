-- Regression of each symbol's returns on the fund's, between the days that both have a close.
WITH clean AS (
    SELECT * FROM adjusted_prices
    WHERE symbol = upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AND close > 0
      AND NOT (coalesce(high < low, false) OR (high IS NOT NULL AND low IS NOT NULL AND (close < low OR close > high)))
), days AS (
    SELECT symbol, CAST(date AS DATE) AS day, max(date) AS last_date FROM clean GROUP BY 1, 2
), closes AS (
    SELECT d.symbol, d.day, max(c.close) AS close
    FROM days d JOIN clean c ON c.symbol = d.symbol AND c.date = d.last_date GROUP BY 1, 2
), both_closed AS (
    SELECT s.symbol, s.day, s.close, m.close AS fund,
           row_number() OVER (PARTITION BY s.symbol ORDER BY s.day) AS place
    FROM closes s JOIN closes m ON m.day = s.day AND m.symbol = 'QZ' WHERE s.symbol <> 'QZ'
), pairs AS (
    SELECT b.symbol, b.close / a.close - 1 AS r, b.fund / a.fund - 1 AS m
    FROM both_closed a JOIN both_closed b ON b.symbol = a.symbol AND b.place = a.place + 1
)
SELECT symbol, count(*) AS n_returns, regr_slope(r, m) AS beta,
       CASE WHEN min(r) < max(r) THEN corr(r, m) END AS correlation, stddev_samp(r) AS volatility
FROM pairs GROUP BY symbol HAVING count(*) >= 2 AND min(m) < max(m)
