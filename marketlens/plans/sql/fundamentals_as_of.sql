-- First filing of each symbol and period received by 2014-01-01.
WITH f AS (
    SELECT * REPLACE (CASE WHEN regexp_full_match(regexp_replace(period_ending, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
        THEN CAST(try_strptime(regexp_replace(period_ending, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') AS DATE) END AS period_ending)
    FROM fundamentals
), known AS (
    SELECT f.*, r.loaded_at, row_number() OVER (PARTITION BY symbol, period_ending ORDER BY loaded_at, f.filing_id) AS place
    FROM f JOIN filing_receipts r ON r.filing_id = f.filing_id
    WHERE loaded_at <= TIMESTAMP '2014-01-01 00:00:00' AND period_ending IS NOT NULL
)
SELECT symbol, period_ending, CAST(year(period_ending) AS INTEGER) AS year, filing_id, loaded_at,
       * EXCLUDE (symbol, period_ending, filing_id, loaded_at, place)
FROM known WHERE place = 1
