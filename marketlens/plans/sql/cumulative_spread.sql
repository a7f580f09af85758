-- Running total of the yearly spreads, by self-join on earlier years.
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
), ranked_cr AS (
    SELECT year, symbol, filing_id, cash_ratio,
           CAST(row_number() OVER (PARTITION BY year ORDER BY cash_ratio DESC, symbol, filing_id) AS INTEGER) AS rank_desc,
           CAST(row_number() OVER (PARTITION BY year ORDER BY cash_ratio ASC, symbol, filing_id) AS INTEGER) AS rank_asc
    FROM loaded WHERE year > 2010 AND cash_ratio IS NOT NULL AND NOT isnan(cash_ratio) AND cash_ratio > 0
), ranked_roe AS (
    SELECT year, symbol, filing_id, after_tax_roe,
           CAST(row_number() OVER (PARTITION BY year ORDER BY after_tax_roe DESC, symbol, filing_id) AS INTEGER) AS rank_desc,
           CAST(row_number() OVER (PARTITION BY year ORDER BY after_tax_roe ASC, symbol, filing_id) AS INTEGER) AS rank_asc
    FROM loaded WHERE year > 2010 AND after_tax_roe IS NOT NULL AND NOT isnan(after_tax_roe) AND after_tax_roe > 0
), held AS (
    SELECT 'cash_ratio' AS factor, r.filing_id, r.year, r.symbol, r.cash_ratio AS factor_value, r.rank_desc, r.rank_asc, x.roi
    FROM ranked_cr r JOIN returns x ON x.symbol = r.symbol AND x.year = r.year
    UNION ALL
    SELECT 'after_tax_roe', r.filing_id, r.year, r.symbol, r.after_tax_roe, r.rank_desc, r.rank_asc, x.roi
    FROM ranked_roe r JOIN returns x ON x.symbol = r.symbol AND x.year = r.year
), spreads AS (
    SELECT 'cash_ratio' AS factor, 5 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 5 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 5 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 6 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 6 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 6 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 7 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 7 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 7 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 8 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 8 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 8 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 9 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 9 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 9 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 5 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 5 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 5 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 6 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 6 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 6 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 7 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 7 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 7 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 8 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 8 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 8 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 9 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 9 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 9 GROUP BY year) s
      ON l.year = s.year
)
SELECT a.factor, CAST(a.n AS INTEGER) AS n, a.year, any_value(a.spread) AS spread, sum(b.spread) AS cum_spread
FROM spreads a JOIN spreads b ON b.factor = a.factor AND b.n = a.n AND b.year <= a.year
GROUP BY a.factor, a.n, a.year
