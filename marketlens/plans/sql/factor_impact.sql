-- Yearly rank correlation of each filed figure with the following year's return.
WITH annual AS (
WITH p AS (
    SELECT symbol, date, close FROM adjusted_prices WHERE close IS NOT NULL
), last_day AS (
    SELECT symbol, CAST(year(date) AS INTEGER) AS year, max(date) AS last_date FROM p GROUP BY 1, 2
), year_end AS (
    SELECT l.symbol, l.year, l.last_date, max(p.close) AS close
    FROM last_day l JOIN p ON p.symbol = l.symbol AND p.date = l.last_date
    GROUP BY 1, 2, 3
)
SELECT a.year, a.symbol, a.last_date, a.close, b.year AS next_year, b.close AS next_close,
       b.close / nullif(a.close, 0) - 1 AS roi
FROM year_end a JOIN year_end b ON a.symbol = b.symbol AND b.year = a.year + 1
), filed AS (
    SELECT *, CASE WHEN regexp_full_match(regexp_replace(period_ending, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
        THEN year(try_strptime(regexp_replace(period_ending, '^\s+|\s+$', '', 'g'), '%m/%d/%Y')) END AS year
    FROM fundamentals
), joined AS (
    SELECT f.* EXCLUDE (filing_id, period_ending, for_year), a.roi
    FROM filed f JOIN annual a ON a.symbol = f.symbol AND a.year = f.year
    WHERE f.year > 2010 AND a.roi IS NOT NULL
), long AS (
    UNPIVOT joined ON * EXCLUDE (symbol, year, roi) INTO NAME factor VALUE value
), ranked AS (
    SELECT factor, year,
           rank() OVER v + (count(*) OVER (PARTITION BY factor, year, value) - 1) / 2.0 AS x,
           rank() OVER r + (count(*) OVER (PARTITION BY factor, year, roi) - 1) / 2.0 AS y
    FROM long WHERE NOT isnan(value)
    WINDOW v AS (PARTITION BY factor, year ORDER BY value), r AS (PARTITION BY factor, year ORDER BY roi)
), yearly AS (
    SELECT factor, year, count(*) AS n, corr(x, y) AS c FROM ranked GROUP BY 1, 2
    HAVING min(x) < max(x) AND min(y) < max(y)
)
SELECT factor, count(*) AS n_years, sum(n)::BIGINT AS n_filings, avg(c) AS mean_corr, min(c) AS min_corr, max(c) AS max_corr
FROM yearly GROUP BY factor
