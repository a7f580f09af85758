-- Long/short totals of both factors for sizes 1 to 50.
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
    SELECT 'cash_ratio' AS factor, 1 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 1 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 1 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 2 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 2 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 2 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 3 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 3 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 3 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 4 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 4 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 4 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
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
    SELECT 'cash_ratio' AS factor, 10 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 10 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 10 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 11 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 11 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 11 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 12 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 12 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 12 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 13 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 13 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 13 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 14 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 14 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 14 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 15 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 15 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 15 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 16 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 16 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 16 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 17 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 17 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 17 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 18 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 18 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 18 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 19 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 19 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 19 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 20 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 20 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 20 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 21 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 21 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 21 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 22 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 22 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 22 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 23 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 23 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 23 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 24 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 24 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 24 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 25 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 25 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 25 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 26 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 26 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 26 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 27 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 27 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 27 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 28 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 28 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 28 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 29 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 29 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 29 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 30 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 30 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 30 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 31 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 31 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 31 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 32 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 32 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 32 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 33 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 33 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 33 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 34 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 34 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 34 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 35 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 35 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 35 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 36 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 36 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 36 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 37 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 37 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 37 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 38 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 38 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 38 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 39 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 39 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 39 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 40 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 40 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 40 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 41 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 41 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 41 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 42 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 42 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 42 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 43 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 43 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 43 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 44 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 44 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 44 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 45 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 45 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 45 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 46 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 46 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 46 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 47 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 47 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 47 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 48 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 48 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 48 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 49 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 49 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 49 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'cash_ratio' AS factor, 50 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_desc <= 50 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'cash_ratio' AND rank_asc <= 50 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 1 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 1 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 1 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 2 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 2 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 2 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 3 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 3 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 3 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 4 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 4 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 4 GROUP BY year) s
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
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 10 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 10 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 10 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 11 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 11 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 11 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 12 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 12 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 12 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 13 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 13 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 13 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 14 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 14 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 14 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 15 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 15 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 15 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 16 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 16 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 16 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 17 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 17 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 17 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 18 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 18 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 18 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 19 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 19 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 19 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 20 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 20 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 20 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 21 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 21 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 21 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 22 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 22 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 22 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 23 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 23 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 23 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 24 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 24 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 24 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 25 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 25 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 25 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 26 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 26 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 26 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 27 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 27 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 27 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 28 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 28 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 28 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 29 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 29 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 29 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 30 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 30 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 30 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 31 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 31 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 31 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 32 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 32 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 32 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 33 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 33 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 33 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 34 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 34 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 34 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 35 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 35 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 35 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 36 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 36 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 36 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 37 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 37 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 37 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 38 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 38 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 38 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 39 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 39 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 39 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 40 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 40 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 40 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 41 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 41 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 41 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 42 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 42 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 42 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 43 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 43 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 43 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 44 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 44 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 44 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 45 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 45 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 45 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 46 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 46 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 46 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 47 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 47 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 47 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 48 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 48 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 48 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 49 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 49 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 49 GROUP BY year) s
      ON l.year = s.year
    UNION ALL
    SELECT 'after_tax_roe' AS factor, 50 AS n, l.year, l.c AS n_long, s.c AS n_short, l.s AS long_roi, s.s AS short_roi,
           l.s - s.s AS spread
    FROM (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_desc <= 50 GROUP BY year) l
    JOIN (SELECT year, count(*) AS c, sum(roi) AS s FROM held WHERE factor = 'after_tax_roe' AND rank_asc <= 50 GROUP BY year) s
      ON l.year = s.year
)
SELECT factor, CAST(n AS INTEGER) AS n, sum(spread) AS total_spread FROM spreads GROUP BY 1, 2
