-- OLS of the first difference on its previous value, per symbol.
WITH s AS (
    SELECT symbol, date, max(close) AS y FROM adjusted_prices
    WHERE close IS NOT NULL AND date < TIMESTAMP '2016-12-15 00:00:00' GROUP BY 1, 2
), z AS (
    SELECT symbol, date, y - lag(y) OVER (PARTITION BY symbol ORDER BY date) AS z,
           count(*) OVER (PARTITION BY symbol) AS n
    FROM s
), pairs AS (
    SELECT symbol, n, z, lag(z) OVER (PARTITION BY symbol ORDER BY date) AS z_prev FROM z
)
SELECT symbol, any_value(n) AS n_obs, regr_slope(z, z_prev) AS phi, regr_intercept(z, z_prev) AS intercept
FROM pairs WHERE z IS NOT NULL AND z_prev IS NOT NULL
GROUP BY symbol HAVING count(*) >= 2 AND max(z_prev) > min(z_prev)
