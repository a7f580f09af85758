-- Long/short totals on cash_ratio, one branch per portfolio size.
WITH loaded AS (
WITH t AS (
    SELECT *, regexp_replace(period_ending, '^\s+|\s+$', '', 'g') AS txt FROM fundamentals
), parsed AS (
    SELECT filing_id, symbol,
           CASE WHEN regexp_full_match(txt, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(txt, '%m/%d/%Y') AS DATE) END AS period_ending,
           cash_ratio, after_tax_roe
    FROM t
)
SELECT filing_id, symbol, period_ending, CAST(year(period_ending) AS INTEGER) AS year, cash_ratio, after_tax_roe
FROM parsed
), p AS (
    SELECT symbol, date, close FROM adjusted_prices WHERE close IS NOT NULL
), last_day AS (
    SELECT symbol, CAST(year(date) AS INTEGER) AS year, max(date) AS last_date FROM p GROUP BY 1, 2
), year_end AS (
    SELECT l.symbol, l.year, max(p.close) AS close
    FROM last_day l JOIN p ON p.symbol = l.symbol AND p.date = l.last_date
    GROUP BY 1, 2
), returns AS (
    SELECT a.symbol, a.year, b.close / nullif(a.close, 0) - 1 AS roi
    FROM year_end a JOIN year_end b ON a.symbol = b.symbol AND b.year = a.year + 1
), screened AS (
    SELECT year, symbol, filing_id, cash_ratio AS v FROM loaded
    WHERE year > 2010 AND cash_ratio IS NOT NULL AND NOT isnan(cash_ratio) AND cash_ratio > 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY v DESC, symbol, filing_id) AS rank_desc,
              row_number() OVER (PARTITION BY year ORDER BY v ASC, symbol, filing_id) AS rank_asc
    FROM screened
), held AS (
    SELECT r.*, x.roi FROM ranked r JOIN returns x ON x.symbol = r.symbol AND x.year = r.year
), spreads AS (
    SELECT 5 AS n, l.year, l.s - s.s AS spread FROM
        (SELECT year, sum(roi) AS s FROM held WHERE rank_desc <= 5 GROUP BY year) l
        JOIN (SELECT year, sum(roi) AS s FROM held WHERE rank_asc <= 5 GROUP BY year) s ON l.year = s.year
    UNION ALL
    SELECT 6 AS n, l.year, l.s - s.s AS spread FROM
        (SELECT year, sum(roi) AS s FROM held WHERE rank_desc <= 6 GROUP BY year) l
        JOIN (SELECT year, sum(roi) AS s FROM held WHERE rank_asc <= 6 GROUP BY year) s ON l.year = s.year
    UNION ALL
    SELECT 7 AS n, l.year, l.s - s.s AS spread FROM
        (SELECT year, sum(roi) AS s FROM held WHERE rank_desc <= 7 GROUP BY year) l
        JOIN (SELECT year, sum(roi) AS s FROM held WHERE rank_asc <= 7 GROUP BY year) s ON l.year = s.year
    UNION ALL
    SELECT 8 AS n, l.year, l.s - s.s AS spread FROM
        (SELECT year, sum(roi) AS s FROM held WHERE rank_desc <= 8 GROUP BY year) l
        JOIN (SELECT year, sum(roi) AS s FROM held WHERE rank_asc <= 8 GROUP BY year) s ON l.year = s.year
    UNION ALL
    SELECT 9 AS n, l.year, l.s - s.s AS spread FROM
        (SELECT year, sum(roi) AS s FROM held WHERE rank_desc <= 9 GROUP BY year) l
        JOIN (SELECT year, sum(roi) AS s FROM held WHERE rank_asc <= 9 GROUP BY year) s ON l.year = s.year
)
SELECT CAST(n AS INTEGER) AS n, sum(spread) AS total_spread FROM spreads GROUP BY n
