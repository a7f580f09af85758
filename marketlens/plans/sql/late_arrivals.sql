-- Rows, late rows (over three days) and worst delay per trading day.
WITH d AS (
    SELECT CAST(date AS DATE) AS trade_day,
           epoch_us(loaded_at - CAST(CAST(date AS DATE) AS TIMESTAMP)) / 86400000000.0 AS delay
    FROM adjusted_prices
)
SELECT trade_day, count(*) AS n_rows, count(*) FILTER (WHERE delay > 3) AS n_late, max(delay) AS max_delay_days
FROM d GROUP BY 1
