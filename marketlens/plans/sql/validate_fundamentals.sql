-- Quarantined filings with the first reason that applies.
WITH loaded AS (
    SELECT filing_id, symbol, pe AS period_ending, CAST(year(pe) AS INTEGER) AS year, cash_ratio, after_tax_roe
    FROM (
        SELECT *, CASE WHEN regexp_full_match(regexp_replace(period_ending, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                       THEN CAST(try_strptime(regexp_replace(period_ending, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') AS DATE) END AS pe
        FROM fundamentals
    )
), raw AS (
    SELECT l.*, f.period_ending AS period_text FROM loaded l JOIN fundamentals f ON f.filing_id = l.filing_id
), tagged AS (
    SELECT filing_id, symbol, period_text AS period_ending, CASE
        WHEN period_ending IS NULL THEN 'bad_period'
        WHEN EXISTS (SELECT 1 FROM loaded o WHERE o.symbol = raw.symbol AND o.period_ending = raw.period_ending
                     AND o.filing_id < raw.filing_id) THEN 'refiled'
        WHEN isnan(cash_ratio) OR isnan(after_tax_roe) THEN 'nan_factor'
    END AS reason
    FROM raw
)
SELECT * FROM tagged WHERE reason IS NOT NULL
