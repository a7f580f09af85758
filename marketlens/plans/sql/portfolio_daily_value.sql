-- Both factor portfolios valued on every trading day of the year in which they are held.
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
figures AS (
    SELECT 'cash_ratio' AS factor, CAST(year(period_ending) AS INTEGER) AS year, symbol, filing_id, cash_ratio AS v FROM f
    UNION ALL SELECT 'after_tax_roe', year(period_ending), symbol, filing_id, after_tax_roe FROM f
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY factor, year ORDER BY v DESC, symbol, filing_id) AS rank_desc,
              row_number() OVER (PARTITION BY factor, year ORDER BY v, symbol, filing_id) AS rank_asc
    FROM figures WHERE year > 2010 AND v IS NOT NULL AND NOT isnan(v) AND v > 0
), picks AS (
    SELECT r.factor, n, r.year, r.symbol, x.close, x.roi, side
    FROM ranked r JOIN returns x USING (symbol, year), generate_series(5, 9) s(n), (VALUES (1), (-1)) d(side)
    WHERE CASE WHEN side = 1 THEN rank_desc ELSE rank_asc END <= n
), spreads AS (
    SELECT factor, n, year, sum(roi) FILTER (side = 1) - sum(roi) FILTER (side = -1) AS spread FROM picks GROUP BY ALL
), daily AS (
    SELECT symbol, CAST(date AS DATE) AS trade_day, arg_max(close, (date, close)) AS close FROM p GROUP BY 1, 2
), days AS (
    SELECT DISTINCT trade_day FROM daily
), open AS (
    SELECT k.factor, k.n, k.year, d.trade_day, sum(k.side * coalesce(q.close / k.close - 1, 0)) AS open_spread
    FROM picks k JOIN spreads s ON s.factor = k.factor AND s.n = k.n AND s.year = k.year AND s.spread IS NOT NULL
    JOIN days d ON year(d.trade_day) = k.year + 1
    ASOF LEFT JOIN daily q ON q.symbol = k.symbol AND q.trade_day <= d.trade_day AND year(q.trade_day) = k.year + 1
    WHERE k.roi IS NOT NULL GROUP BY ALL
), valued AS (
    SELECT *, open_spread + coalesce((SELECT sum(spread) FROM spreads s WHERE s.factor = o.factor AND s.n = o.n
                                      AND s.year < o.year), 0) AS value
    FROM open o
)
SELECT factor, CAST(n AS INTEGER) AS n, trade_day, open_spread, value,
       greatest(0, max(value) OVER (PARTITION BY factor, n ORDER BY trade_day)) - value AS drawdown
FROM valued
