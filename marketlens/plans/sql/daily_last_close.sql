-- End-of-day close per symbol and day: the latest quote time, highest close there.
WITH p AS (
    SELECT symbol, CAST(date AS DATE) AS trade_day, date, close FROM adjusted_prices WHERE close IS NOT NULL
), days AS (
    SELECT symbol, trade_day, max(date) AS last_date, count(*) AS n_quotes FROM p GROUP BY 1, 2
)
SELECT d.symbol, d.trade_day, d.last_date, max(p.close) AS close, d.n_quotes
FROM days d JOIN p ON p.symbol = d.symbol AND p.date = d.last_date
GROUP BY d.symbol, d.trade_day, d.last_date, d.n_quotes
