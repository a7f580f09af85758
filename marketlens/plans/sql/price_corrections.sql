-- Quote times delivered with more than one close, first and last version.
WITH p AS (SELECT * FROM adjusted_prices WHERE close IS NOT NULL),
firsts AS (
    SELECT symbol, date, loaded_at AS first_loaded_at, close AS first_close FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY loaded_at, close) AS rn FROM p
    ) WHERE rn = 1
), lasts AS (
    SELECT symbol, date, loaded_at AS last_loaded_at, close AS last_close FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY loaded_at DESC, close DESC) AS rn FROM p
    ) WHERE rn = 1
), versions AS (
    SELECT symbol, date, count(DISTINCT close) AS n_versions FROM p GROUP BY 1, 2 HAVING count(DISTINCT close) > 1
)
SELECT v.symbol, v.date, v.n_versions, f.first_loaded_at, f.first_close, l.last_loaded_at, l.last_close
FROM versions v
JOIN firsts f ON f.symbol = v.symbol AND f.date = v.date
JOIN lasts l ON l.symbol = v.symbol AND l.date = v.date
