-- Sector counts among each year's 20 best listed returns.
WITH p AS (
    SELECT symbol, date, close FROM adjusted_prices WHERE close IS NOT NULL
), last_day AS (
    SELECT symbol, CAST(year(date) AS INTEGER) AS year, max(date) AS last_date FROM p GROUP BY 1, 2
), year_end AS (
    SELECT l.symbol, l.year, max(p.close) AS close
    FROM last_day l JOIN p ON p.symbol = l.symbol AND p.date = l.last_date
    GROUP BY 1, 2
), listed AS (
    SELECT a.year, a.symbol, b.close / nullif(a.close, 0) - 1 AS roi, s.sector
    FROM year_end a
    JOIN year_end b ON a.symbol = b.symbol AND b.year = a.year + 1
    JOIN securities s ON s.symbol = a.symbol
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY roi DESC NULLS LAST, symbol) AS rank FROM listed
)
SELECT year, sector, count(sector) AS n_companies FROM ranked WHERE rank <= 20 GROUP BY 1, 2
