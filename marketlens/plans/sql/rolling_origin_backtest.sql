-- Drift forecast scored from five yearly cutoffs, one union branch per cutoff.
WITH s AS (
    SELECT symbol, date, max(close) AS y FROM adjusted_prices WHERE close IS NOT NULL GROUP BY 1, 2
), cuts AS (
    SELECT * FROM (VALUES (DATE '2012-01-01'), (DATE '2013-01-01'), (DATE '2014-01-01'),
                          (DATE '2015-01-01'), (DATE '2016-01-01')) c(cutoff)
), f AS (
    SELECT c.cutoff, s.symbol, count(*) AS n, arg_min(y, date) AS y1, arg_max(y, date) AS yn
    FROM cuts c JOIN s ON s.date < CAST(c.cutoff AS TIMESTAMP) GROUP BY 1, 2 HAVING count(*) >= 2
), pred AS (
    SELECT cutoff, symbol, n, h AS step, yn + h * (yn - y1) / (n - 1) AS predicted FROM f, range(1, 12) t(h)
), hold AS (
    SELECT c.cutoff, s.symbol, s.y, row_number() OVER (PARTITION BY c.cutoff, s.symbol ORDER BY s.date) AS step
    FROM cuts c JOIN s ON s.date >= CAST(c.cutoff AS TIMESTAMP)
)
SELECT p.cutoff, p.symbol, any_value(p.n) AS n_train, count(*) AS n_points,
       sqrt(avg((h.y - p.predicted) * (h.y - p.predicted))) AS rmse
FROM pred p JOIN hold h ON h.cutoff = p.cutoff AND h.symbol = p.symbol AND h.step = p.step
GROUP BY 1, 2
