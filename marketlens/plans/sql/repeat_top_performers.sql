-- How often each listed symbol reaches a year's top 20.
WITH p AS (
    SELECT symbol, date, close FROM adjusted_prices WHERE close IS NOT NULL
), last_day AS (
    SELECT symbol, CAST(year(date) AS INTEGER) AS year, max(date) AS last_date FROM p GROUP BY 1, 2
), year_end AS (
    SELECT l.symbol, l.year, l.last_date, max(p.close) AS close
    FROM last_day l JOIN p ON p.symbol = l.symbol AND p.date = l.last_date
    GROUP BY 1, 2, 3
), returns AS (
    SELECT a.year, a.symbol, a.last_date, a.close, b.year AS next_year, b.close AS next_close,
           b.close / nullif(a.close, 0) - 1 AS roi
    FROM year_end a JOIN year_end b ON a.symbol = b.symbol AND b.year = a.year + 1
), listed AS (
    SELECT r.*, s.sector FROM returns r JOIN securities s ON s.symbol = r.symbol
), top AS (
    SELECT * FROM (
        SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY roi DESC NULLS LAST, symbol) AS INTEGER) AS rank,
               symbol, roi, sector
        FROM listed
    ) WHERE rank <= 20
)
SELECT symbol, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year, min(rank) AS best_rank,
       avg(roi) AS mean_roi
FROM top GROUP BY 1
