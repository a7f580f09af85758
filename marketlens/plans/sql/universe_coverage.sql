-- Symbols surviving each stage per calendar year.
WITH loaded AS (
    SELECT filing_id, symbol, pe AS period_ending, CAST(year(pe) AS INTEGER) AS year, cash_ratio, after_tax_roe
    FROM (
        SELECT *, CASE WHEN regexp_full_match(regexp_replace(period_ending, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                       THEN CAST(try_strptime(regexp_replace(period_ending, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') AS DATE) END AS pe
        FROM fundamentals
    )
), p AS (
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
), priced AS (
    SELECT CAST(year(date) AS INTEGER) AS year, count(DISTINCT symbol) AS n_priced FROM p GROUP BY 1
)
SELECT pr.year, pr.n_priced,
       (SELECT count(*) FROM returns r WHERE r.year = pr.year) AS n_returns,
       (SELECT count(*) FROM listed l WHERE l.year = pr.year) AS n_listed_returns,
       (SELECT count(*) FROM loaded f WHERE f.year = pr.year AND f.year > 2010 AND f.cash_ratio IS NOT NULL
            AND NOT isnan(f.cash_ratio) AND f.cash_ratio > 0) AS n_cash_ratio,
       (SELECT count(*) FROM loaded f WHERE f.year = pr.year AND f.year > 2010 AND f.after_tax_roe IS NOT NULL
            AND NOT isnan(f.after_tax_roe) AND f.after_tax_roe > 0) AS n_roe
FROM priced pr
