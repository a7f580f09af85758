-- Screen outcome of every filing, per factor and year.
WITH loaded AS (
    SELECT filing_id, symbol, pe AS period_ending, CAST(year(pe) AS INTEGER) AS year, cash_ratio, after_tax_roe
    FROM (
        SELECT *, CASE WHEN regexp_full_match(regexp_replace(period_ending, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                       THEN CAST(try_strptime(regexp_replace(period_ending, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') AS DATE) END AS pe
        FROM fundamentals
    )
), per_factor AS (
    SELECT 'cash_ratio' AS factor, year, cash_ratio AS v FROM loaded
    UNION ALL
    SELECT 'after_tax_roe', year, after_tax_roe FROM loaded
)
SELECT factor, year,
       CASE WHEN year IS NULL THEN 'unparsed' WHEN year <= 2010 THEN 'before_bound' WHEN v IS NULL THEN 'null'
            WHEN isnan(v) THEN 'nan' WHEN v <= 0 THEN 'nonpositive' ELSE 'kept' END AS outcome,
       count(*) AS n_filings
FROM per_factor GROUP BY 1, 2, 3
