-- Years missing strictly inside each symbol's priced history.
WITH y AS (SELECT DISTINCT symbol, CAST(year(date) AS INTEGER) AS year FROM adjusted_prices WHERE close IS NOT NULL),
span AS (SELECT symbol, min(year) AS lo, max(year) AS hi FROM y GROUP BY 1),
cand AS (SELECT symbol, CAST(generate_series AS INTEGER) AS missing_year
         FROM span, generate_series(span.lo, span.hi))
SELECT c.symbol, c.missing_year FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM y WHERE y.symbol = c.symbol AND y.year = c.missing_year)
