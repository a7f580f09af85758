-- Filings with the period end parsed only from exact MM/dd/yyyy text naming a real date.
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
