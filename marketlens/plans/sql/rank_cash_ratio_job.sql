-- Cash Ratio ranks from both ends, ten highest and lowest per year.
WITH loaded AS (
    SELECT filing_id, symbol, pe AS period_ending, CAST(year(pe) AS INTEGER) AS year, cash_ratio, after_tax_roe
    FROM (
        SELECT *, CASE WHEN regexp_full_match(regexp_replace(period_ending, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                       THEN CAST(try_strptime(regexp_replace(period_ending, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') AS DATE) END AS pe
        FROM fundamentals
    )
), ranked AS (
    SELECT year, symbol, filing_id, cash_ratio,
           CAST(row_number() OVER (PARTITION BY year ORDER BY cash_ratio DESC, symbol, filing_id) AS INTEGER) AS rank_desc,
           CAST(row_number() OVER (PARTITION BY year ORDER BY cash_ratio ASC, symbol, filing_id) AS INTEGER) AS rank_asc
    FROM loaded WHERE year > 2010 AND cash_ratio IS NOT NULL AND NOT isnan(cash_ratio) AND cash_ratio > 0
)
SELECT * FROM ranked WHERE rank_desc <= 10 OR rank_asc <= 10
