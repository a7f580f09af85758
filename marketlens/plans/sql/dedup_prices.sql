-- One close per symbol and quote time.
SELECT symbol, date, max(close) AS close, count(*) AS n_rows
FROM adjusted_prices WHERE close IS NOT NULL GROUP BY 1, 2
