-- Random walk with drift from the first and last training values.
WITH s AS (
    SELECT symbol, date, max(close) AS y FROM adjusted_prices
    WHERE close IS NOT NULL AND date < TIMESTAMP '2016-12-15 00:00:00' GROUP BY 1, 2
), f AS (
    SELECT symbol, count(*) AS n, arg_min(y, date) AS y1, arg_max(y, date) AS yn FROM s GROUP BY 1 HAVING count(*) >= 2
)
SELECT symbol, CAST(h AS INTEGER) AS step, yn + h * (yn - y1) / (n - 1) AS predicted
FROM f, range(1, 12) t(h)
