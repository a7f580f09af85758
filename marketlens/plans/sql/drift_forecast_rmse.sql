-- Root mean squared error of the drift forecast per symbol.
WITH s AS (
    SELECT symbol, date, max(close) AS y FROM adjusted_prices WHERE close IS NOT NULL GROUP BY 1, 2
), f AS (
    SELECT symbol, count(*) AS n, arg_min(y, date) AS y1, arg_max(y, date) AS yn
    FROM s WHERE date < TIMESTAMP '2016-12-15 00:00:00' GROUP BY 1 HAVING count(*) >= 2
), pred AS (
    SELECT symbol, h AS step, yn + h * (yn - y1) / (n - 1) AS predicted FROM f, range(1, 12) t(h)
), hold AS (
    SELECT symbol, date, y, row_number() OVER (PARTITION BY symbol ORDER BY date) AS step
    FROM s WHERE date >= TIMESTAMP '2016-12-15 00:00:00'
)
SELECT p.symbol, count(*) AS n_points, sqrt(avg((h.y - p.predicted) * (h.y - p.predicted))) AS rmse
FROM pred p JOIN hold h ON h.symbol = p.symbol AND h.step = p.step
GROUP BY p.symbol
