-- Per-symbol profile of the price history.
WITH d AS (
    SELECT symbol, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM adjusted_prices) GROUP BY 1
)
SELECT p.symbol, count(*) AS n_rows,
       count(DISTINCT date) FILTER (WHERE close IS NOT NULL) AS n_dates,
       min(date) FILTER (WHERE close IS NOT NULL) AS first_date,
       max(date) FILTER (WHERE close IS NOT NULL) AS last_date,
       count(*) FILTER (WHERE close IS NULL) AS n_null_close,
       count(DISTINCT year(date)) FILTER (WHERE close IS NOT NULL) AS n_years,
       count(*) - any_value(d.n_distinct) AS n_repeats
FROM adjusted_prices p JOIN d ON d.symbol = p.symbol
GROUP BY p.symbol
