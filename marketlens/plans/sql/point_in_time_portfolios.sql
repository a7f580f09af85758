-- Totals of portfolios picked on filings known at each year's end, beside those that look ahead.
WITH f AS (
    SELECT * REPLACE (CASE WHEN regexp_full_match(regexp_replace(period_ending, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
        THEN CAST(try_strptime(regexp_replace(period_ending, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') AS DATE) END AS period_ending)
    FROM fundamentals
), p AS (
    SELECT symbol, date, close FROM adjusted_prices WHERE close IS NOT NULL
), year_end AS (
    SELECT symbol, CAST(year(date) AS INTEGER) AS year, max(close) AS close FROM p
    WHERE (symbol, date) IN (SELECT symbol, max(date) FROM p GROUP BY symbol, year(date)) GROUP BY 1, 2
), returns AS (
    SELECT a.symbol, a.year, a.close, b.close / nullif(a.close, 0) - 1 AS roi
    FROM year_end a JOIN year_end b ON a.symbol = b.symbol AND b.year = a.year + 1
),
known AS (
    -- one look back for every year: the first filing received for each symbol and period, then the latest period
    SELECT * FROM (
        SELECT y.year, f.symbol, f.period_ending, f.filing_id, cash_ratio, after_tax_roe,
               row_number() OVER (PARTITION BY y.year, f.symbol, period_ending ORDER BY loaded_at, f.filing_id) AS place
        FROM f JOIN filing_receipts r ON r.filing_id = f.filing_id
        JOIN (SELECT DISTINCT year FROM returns) y ON r.loaded_at <= make_timestamp(y.year + 1, 1, 1, 0, 0, 0)
        WHERE period_ending IS NOT NULL
    ) WHERE place = 1 QUALIFY row_number() OVER (PARTITION BY year, symbol ORDER BY period_ending DESC) = 1
), figures AS (
    SELECT 'known' AS view, 'cash_ratio' AS factor, year, symbol, filing_id, cash_ratio AS v FROM known
    UNION ALL SELECT 'known', 'after_tax_roe', year, symbol, filing_id, after_tax_roe FROM known
    UNION ALL SELECT 'ahead', 'cash_ratio', year(period_ending), symbol, filing_id, cash_ratio FROM f
    UNION ALL SELECT 'ahead', 'after_tax_roe', year(period_ending), symbol, filing_id, after_tax_roe FROM f
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY view, factor, year ORDER BY v DESC, symbol, filing_id) AS rank_desc,
              row_number() OVER (PARTITION BY view, factor, year ORDER BY v, symbol, filing_id) AS rank_asc
    FROM figures WHERE year > 2010 AND v IS NOT NULL AND NOT isnan(v) AND v > 0
), spreads AS (
    SELECT view, factor, n, year, sum(roi) FILTER (rank_desc <= n) - sum(roi) FILTER (rank_asc <= n) AS spread
    FROM ranked JOIN returns USING (symbol, year), generate_series(5, 9) s(n)
    GROUP BY ALL HAVING count(*) FILTER (rank_desc <= n) > 0 AND count(*) FILTER (rank_asc <= n) > 0
), totals AS (
    SELECT view, factor, n, sum(spread) AS total FROM spreads GROUP BY ALL
)
SELECT k.factor, CAST(k.n AS INTEGER) AS n, k.total AS total_spread, a.total AS lookahead_spread
FROM totals k LEFT JOIN totals a ON a.view = 'ahead' AND a.factor = k.factor AND a.n = k.n WHERE k.view = 'known'
