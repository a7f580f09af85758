-- Eleven-step forecasts from the per-symbol ARIMA (1,1,0) fit.
WITH s AS (
    SELECT symbol, date, max(close) AS y FROM adjusted_prices
    WHERE close IS NOT NULL AND date < TIMESTAMP '2016-12-15 00:00:00' GROUP BY 1, 2
), z AS (
    SELECT symbol, date, y, y - lag(y) OVER (PARTITION BY symbol ORDER BY date) AS z FROM s
), pairs AS (
    SELECT symbol, date, y, z, lag(z) OVER (PARTITION BY symbol ORDER BY date) AS z_prev FROM z
), fit AS (
    SELECT symbol, regr_slope(z, z_prev) AS phi, regr_intercept(z, z_prev) AS c,
           arg_max(y, date) AS yn, arg_max(z, date) AS zn
    FROM pairs WHERE z IS NOT NULL AND z_prev IS NOT NULL
    GROUP BY symbol HAVING count(*) >= 2 AND max(z_prev) > min(z_prev)
)
SELECT symbol, CAST(h AS INTEGER) AS step,
       yn + h * (c / (1 - phi)) + (zn - c / (1 - phi)) * phi * (1 - pow(phi, h)) / (1 - phi) AS predicted
FROM fit, range(1, 12) t(h) WHERE phi <> 1
